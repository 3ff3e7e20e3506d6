"""Token operators: round trips, full coverage and full sequences."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from footfall.llm.balanced_packing import pack, packed_documents
from footfall.llm.queries import document_segmentations
from footfall.llm.segment_sampling import Vocabulary, sample_segmentations, sample_texts, sampled_segmentations
from footfall.llm.token_archive import decode_segment, encode_segment, read_archive, write_archive
from footfall.llm.tokens import ByteEncoder, WordEncoder

ODD = ["", " ", "  a", "a  b ", "\n", "a\n b", "a \nb\n\n", "it's 's", "x\x1cy", "a\xa0b", "é ́", "<|endoftext|> x", "ΑΣ Σ", "日本 語", "\ta\t b"]


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name,encoder", [("byte_bpe_50k.json", ByteEncoder), ("word_bpe_49k.json", WordEncoder)])
def test_encoders_equal_the_tokenizer(odd_docs, name, encoder):
    encoder, plain = encoder(_path(name)), Tokenizer.from_file(_path(name))
    odd = ODD + ["a<|endoftext|>b<|startoftext|>", "İI ıŒ Ǆ ß ſ K", "x\x00y \x00", "can't CAN'T 12a3 ½ ²", "e\u0301 \ud7a3 \u1100\u1161", "\xad \u200b a\u200bb", "</w> a</w>"]
    texts = odd * 2 + [r.text or "" for r in odd_docs.collect()] + ["".join(map(chr, range(i, i + 500))) + " x" for i in range(0, 12000, 500)]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_packing_covers_every_token_once(odd_docs, no_docs):
    used, seen = {}, {}
    for document, start, length, sequence, offset in pack([5, 1024, 2500, 1, 700, 700, 700], 1024):
        used.setdefault(sequence, []).append((offset, length))
        seen.setdefault(document, []).append((start, length))
    for pieces in [*used.values(), *seen.values()]:
        ends = 0
        for at, length in sorted(pieces):
            assert at == ends
            ends += length
    assert all((size := sum(n for _, n in p)) == 1024 or size & (size - 1) == 0 for p in used.values())
    rows = packed_documents(odd_docs, _path("byte_bpe_50k.json")).collect()
    assert [r.doc_tokens for r in rows if r.doc_id in (4, 5)] == [1, 1]
    assert packed_documents(no_docs, _path("byte_bpe_50k.json")).count() == 0


def test_archive_round_trip(spark, odd_docs, tmp_path):
    ids = np.random.default_rng(1).zipf(1.3, 600_000).clip(0, 49_000).astype("<u4")
    coded = encode_segment(ids)
    assert np.array_equal(decode_segment(coded), ids) and np.array_equal(decode_segment(encode_segment(ids[:1])), ids[:1])
    coded["blocks"][0]["crc32"] ^= 1  # deliberately corrupted for the test
    with pytest.raises(ValueError):
        decode_segment(coded)
    write_archive(odd_docs, str(tmp_path / "archive"), _path("word_bpe_49k.json"))
    rows = sorted(read_archive(spark, str(tmp_path / "archive")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 5, 6, 7, 7, 8, 9]
    assert all(b.start == a.start + a.n_tokens for a, b in zip(rows, rows[1:]))


def test_sampled_segmentations(odd_docs):
    vocabulary = Vocabulary(_path("piece_bpe_32k.model"))
    firsts = 0
    for seed in range(400):
        samples = sample_segmentations(vocabulary, "the thing é", 3, str(seed))
        assert len({tuple(ids) for ids, _, _ in samples}) == 3
        assert all(vocabulary.decode(ids) == "the thing é" and 0 < inclusion <= 1 for ids, _, inclusion in samples)
        firsts += samples[0][1] > np.log(0.5)
    assert firsts > 200
    assert sampled_segmentations(odd_docs.where("doc_id <= 8"), ["doc_id"], _path("piece_bpe_32k.model")).where("doc_id = 4").count() == 1


def test_every_document_is_segmented(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    vocabulary = Vocabulary(_path("piece_bpe_32k.model"))
    firsts = document_segmentations(spark, str(tmp_path)).where("sample = 0").collect()
    assert sorted(str(r.doc_id) for r in firsts) == sorted(str(r.doc_id) for r in odd_docs.collect())
    assert vocabulary.decode(next(r.ids for r in firsts if r.doc_id == 9)).split() == "naïve café 日本".split() * 3000


def test_segmentations_are_drawn_without_replacement():
    """The first two samples are as frequent as the probabilities of all segmentations say."""
    vocabulary = Vocabulary(_path("piece_bpe_32k.model"), sharpness=0.3)

    def cuts(word):
        if not word:
            return [((), 1.0)]
        return [(ids + rest, np.exp(p) * share) for n, ids, p in vocabulary.pieces_at(word, 0) for rest, share in cuts(word[n:])]

    weights = {a + b: p * q for a, p in cuts("▁ab") for b, q in cuts("▁é")}
    chance = {ids: w / sum(weights.values()) for ids, w in weights.items()}
    second = {b: sum(chance[a] * chance[b] / (1 - chance[a]) for a in chance if a != b) for b in chance}
    runs = [sample_segmentations(vocabulary, "ab é", 2, str(seed)) for seed in range(5000)]
    for place, expected in enumerate((chance, second)):
        drawn = [tuple(samples[place][0]) for samples in runs]
        assert all(abs(drawn.count(ids) / len(runs) - expected[ids]) < 0.03 for ids in chance)
    every = sample_segmentations(vocabulary, "ab é", 50, "0")
    assert {tuple(ids) for ids, _, _ in every} == set(chance) and all(inclusion == 1 for _, _, inclusion in every)


def test_texts_searched_together_get_the_samples_they_get_alone():
    vocabulary = Vocabulary(_path("piece_bpe_32k.model"))
    texts = [*ODD, "x" * 3000, "the old garden " * 500]
    rows, samples = sample_texts(vocabulary, texts, 3, [str(i) for i in range(len(texts))])
    together = list(zip(rows.tolist(), *(samples[c].to_pylist() for c in ("ids", "log_probability", "inclusion"))))
    for i, text in enumerate(texts):
        own, alone = [row[1:] for row in together if row[0] == i], sample_segmentations(vocabulary, text, 3, str(i))
        assert [ids for ids, *_ in own] == [ids for ids, *_ in alone] and len({tuple(ids) for ids, *_ in own}) == len(own)
        assert np.allclose([p for _, *p in own], [p for _, *p in alone]) and all(vocabulary.decode(ids) == text for ids, *_ in own)
