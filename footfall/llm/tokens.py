"""Token IDs of whole texts by the byte-pair vocabulary of a tokenizer file, faster than the tokenizers library.

The vocabulary and its merges are handed to tiktoken, which gives the same IDs. It numbers merges by
their rank, so it takes only files whose IDs follow the order of the merges, as those of common tokenizers do.
"""

from __future__ import annotations

import json
from array import array
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

#: Words kept by each Python worker, at some 150 bytes each; beyond it, all are forgotten.
MOST_WORDS = 1_000_000
#: Byte-level tokenizers split texts by this pattern unless told otherwise.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORD_END = "</w>"


def _bytes_of_characters() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 characters as they are, and the other bytes as characters from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _encoding(path: str, pattern: str) -> tuple[tiktoken.Encoding, list[str]]:
    """The vocabulary as a tiktoken encoding and its special tokens. A token that ends a word ends in a zero byte."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    merged = [content["model"]["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in content["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"the IDs of {path} don't follow the order of its merges")
    characters = _bytes_of_characters()
    ranks = {}
    for token, i in content["model"]["vocab"].items():
        if token not in special:
            word = token.removesuffix(WORD_END)
            ranks[bytes(map(characters.__getitem__, word)) + (b"\0" if word != token else b"")] = i
    return tiktoken.Encoding(path, pat_str=pattern, mergeable_ranks=ranks, special_tokens=special), [*special]


class ByteEncoder:
    """Encodes texts by a byte-level tokenizer to little-endian unsigned 32-bit IDs."""

    def __init__(self, path: str):
        self.encoding, _ = _encoding(path, BYTE_LEVEL)

    def encode(self, text: str) -> bytes:
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()


class WordEncoder:
    """Encodes texts by a lower-casing tokenizer that drops white space and marks the ends of words.

    A word has the same IDs wherever it stands, so they are kept for its next occurrence. Words of other than printable
    Latin characters, whose normal form the tokenizers library knows best, and texts with special tokens are left to that library.
    """

    _PLAIN = regex.compile(r"[!-~¡-įı-ɏ]+")

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.encoding, self.special = _encoding(path, r"[^\x00\n]+\x00|\n")
        self.line_end = self.encoding.encode_single_token(b"\n")
        with open(path, encoding="utf-8") as file:
            self.piece = regex.compile(json.load(file)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.words: dict[str, bytes] = {"": b""}

    def _plainly(self, texts: list[str]) -> list[bytes]:
        return [array("I", encoded.ids).tobytes() for encoded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        if len(self.words) > MOST_WORDS:
            self.words = {"": b""}
        new = [*set(words).difference(self.words)]
        plain = new if self._PLAIN.fullmatch("".join(new)) else [word for word in new if self._PLAIN.fullmatch(word)]
        if plain:
            # All in one go, a line each; the IDs of the line ends then tell the words apart.
            lines = self.piece.sub(r"\g<0>" + "\0", "\n".join(plain).lower())
            ids = self.encoding.encode_to_numpy(lines).astype("<u4", copy=False)
            ends = (4 * np.flatnonzero(ids == self.line_end)).tolist()
            raw = ids.tobytes()
            self.words.update(zip(plain, map(raw.__getitem__, map(slice, [0, *(end + 4 for end in ends)], [*ends, len(raw)]))))
        if len(plain) < len(new):
            others = [word for word in new if word not in self.words]
            self.words.update(zip(others, self._plainly(others)))

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            return self._plainly([text])[0]
        words = text.replace("\n", " ").split(" ")
        try:
            return b"".join(map(self.words.__getitem__, words))
        except KeyError:
            self._learn(words)
            return b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> ByteEncoder:
    """The encoder of this Python worker, which later tasks use again."""
    return ByteEncoder(path)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)
