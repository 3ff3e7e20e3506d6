"""Sampled SentencePiece segmentations: Gumbel top-k without replacement.

All ways to cut a text into pieces of the vocabulary form a lattice. Each has a log probability, to
which a Gumbel variable is added; the k best perturbed scores are k distinct samples (Kool et al.
2019). An A-star search finds them without listing the others. Its queue holds disjoint sets of
segmentations, each with the perturbed score of its best member (Maddison et al. 2014). The best set
gives up that member; the rest of it splits by the place where a segmentation first leaves the member.
The best score in such a part is one Gumbel variable, cut off at the member's score.

Many texts are searched side by side: the lattices of their distinct words are built once, as arrays,
and the words of all texts are drawn together, piece by piece.

The random numbers follow from the row's key, so a row gets the same samples in every run.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from math import exp, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: Bytes of the texts that are searched side by side; their lattices take up to about 50 bytes for each.
SLICE = 5_000_000
#: Places of a path that are looked at first for ways to leave it. Later ones get less likely; those whose
#: chance is lower by this many powers of e than that of the best never win.
FIRST_ARCS, HOPELESS = 256, 60.0


class Vocabulary:
    """Pieces with log probabilities, and how to cut a text into them or join them again.

    ``sharpness`` multiplies the log probabilities: the higher, the more the likeliest cuts prevail.
    """

    def __init__(self, path: str, sharpness: float = 1.0):
        self.model = SentencePieceProcessor(model_file=path)
        n = self.model.get_piece_size()
        usable = [i for i in range(n) if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) or self.model.is_unused(i))]
        # A BPE model has merge ranks for scores, not probabilities; word frequencies fall about as 1 / rank.
        self.pieces = {piece: (len(piece), (i,), sharpness * (-log(rank + 10) - 2)) for rank, i in enumerate(usable) if (piece := self.model.id_to_piece(i))}
        self.longest = max(map(len, self.pieces))
        self.unknown = sharpness * -20.0
        self.bytes = np.array([self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self._grow_trie()

    def _grow_trie(self) -> None:
        """Number the beginnings of pieces, 0 being the empty one, and list how a character leads from one to the next.

        Those that a longer piece goes on from come first. Pieces that span words are left out.
        """
        pieces = {piece: (ids[0], weight) for piece, (_, ids, weight) in self.pieces.items() if SPACE not in piece[1:]}
        starts = dict.fromkeys(piece[:end] for piece in pieces for end in range(len(piece)))
        self.inner = len(starts)
        nodes = {start: i for i, start in enumerate([*starts, *(p for p in pieces if p not in starts)])}
        edges = sorted((nodes[start[:-1]] << 21 | ord(start[-1]), node) for start, node in nodes.items() if node)
        self.edges, self.reached = np.array([e for e, _ in edges]), np.array([n for _, n in edges], np.int32)
        self.initial = np.zeros(0x110000, np.int32)
        roots = self.edges < 1 << 21
        self.initial[self.edges[roots]] = self.reached[roots]
        # The characters that most often go on have a table; the others are searched among the edges.
        chars, uses = np.unique(self.edges[~roots] & (1 << 21) - 1, return_counts=True)
        self.column = np.zeros(0x110000, np.uint8)
        common = chars[np.argsort(-uses)[:127]]
        self.column[common] = np.arange(1, len(common) + 1)
        self.by_column = np.zeros((self.inner, 128), np.int32)
        self.by_column[self.edges >> 21, self.column[self.edges & (1 << 21) - 1]] = self.reached
        self.by_column[:, 0] = 0
        self.piece, self.weight = np.full(len(nodes), -1, np.int32), np.zeros(len(nodes))
        for piece, (id_, weight) in pieces.items():
            self.piece[nodes[piece]], self.weight[nodes[piece]] = id_, weight

    def step(self, node: np.ndarray, char: np.ndarray) -> np.ndarray:
        """The beginnings of pieces that are one character longer, or 0."""
        column = self.column[char]
        out = self.by_column[node, column]
        rare = np.flatnonzero(column == 0)
        if len(rare):
            key = node[rare].astype(np.int64) << 21 | char[rare]
            edge = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            out[rare] = np.where(self.edges[edge] == key, self.reached[edge], 0)
        return out

    def pieces_at(self, word: str, start: int) -> list[tuple[int, tuple[int, ...], float]]:
        """The pieces that start at a place in a word: length, IDs, log weight."""
        pieces = self.pieces
        own = [pieces[piece] for end in range(start + 1, min(start + self.longest, len(word)) + 1) if (piece := word[start:end]) in pieces]
        if not own or own[0][0] > 1:
            own.append((1, tuple(self.bytes[[*word[start].encode()]].tolist()), self.unknown))
        return own

    def decode(self, ids: list[int]) -> str:
        """The text that the IDs stand for, with all its spaces; a space mark in the text itself comes back as a space."""
        out = bytearray()
        for i in ids:
            piece = self.model.id_to_piece(i)
            out += bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.encode()
        return out.decode().replace(SPACE, " ")[1:]


class Lattices:
    """All ways to cut each of some distinct words, given from long to short.

    Places are numbered by the characters left in the word, then by the word; 0 is the end of every
    word. So places with equally many characters left stand side by side. The arcs of a place are the
    pieces that may follow there, the longest first.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        self.vocabulary = vocabulary
        #: Characters of each word with its space mark.
        self.sizes = sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), pa.scalar(SPACE, words.type))[0].as_py()
        codes = np.frombuffer("".join([SPACE, joined, SPACE]).encode("utf-32-le"), np.int32)
        ends = np.cumsum(sizes)
        at_least = len(sizes) - np.searchsorted(sizes[::-1], np.arange(1, sizes[0] + 1))
        blocks = np.concatenate([[0, 1], 1 + np.cumsum(at_least)])
        places = np.zeros(len(codes), np.int32)
        for left, (begin, n) in enumerate(zip(blocks[1:].tolist(), at_least.tolist()), 1):
            places[ends[:n] - left] = np.arange(begin, begin + n)
        self.start = places[ends - sizes]
        self._find_arcs(codes, places)
        self._weigh(blocks)

    def _find_arcs(self, codes: np.ndarray, places: np.ndarray) -> None:
        v, following = self.vocabulary, places.copy()
        following[self.sizes.cumsum() - self.sizes] = 0
        at, node = np.arange(len(codes) - 1), v.initial[codes[:-1]]
        piece = v.piece[node]
        # A character that is no piece goes by its bytes; until then it stands as a negative number.
        found = [(places[:-1], following[1:], np.where(piece >= 0, piece, -1 - codes[:-1]), np.where(piece >= 0, v.weight[node], v.unknown))]
        count = np.ones(len(codes), np.int32)
        count[0] = 0
        for n in range(2, v.longest + 1):
            open_ = np.flatnonzero((node > 0) & (node < v.inner))
            at = at[open_]
            node = v.step(node[open_], codes[at + (n - 1)])
            on = np.flatnonzero(node)
            at, node = at[on], node[on]
            piece = v.piece[node]
            own = np.flatnonzero(piece >= 0)
            place = places[at[own]]
            count[place] += 1
            found.append((place, following[at[own] + n], piece[own], v.weight[node[own]]))
        self.last = np.cumsum(count)
        self.first, free = self.last - count, self.last.copy()
        self.next, self.ids, self.log_p = np.empty(self.last[-1], np.int32), np.empty(self.last[-1], np.int32), np.empty(self.last[-1])
        for place, after, ids, weight in found:
            arc = free[place] - 1
            free[place] = arc
            self.next[arc], self.ids[arc], self.log_p[arc] = after, ids, weight

    def _weigh(self, blocks: np.ndarray) -> None:
        """Turn the weights of arcs into probabilities, given that a segmentation gets to their place."""
        ahead = np.zeros(blocks[-1])  # log of the summed weights of all ways to the end
        for begin, end in zip(blocks[1:].tolist(), blocks[2:].tolist()):
            low, high = self.first[begin], self.last[end - 1]
            self.log_p[low:high] += ahead[self.next[low:high]]
            ahead[begin:end] = np.logaddexp.reduceat(self.log_p[low:high], self.first[begin:end] - low)
        self.log_p -= np.repeat(ahead[1:], (self.last - self.first)[1:])
        self.p = np.exp(self.log_p)
        #: For each place after 0, the summed probability of the arcs beside a likely one; and the place of each arc there.
        self.unlikely = np.add.reduceat(np.where(self.p > 0.5, 0, self.p), self.first[1:])
        self.place = np.repeat(np.arange(len(self.unlikely), dtype=np.int32), (self.last - self.first)[1:])

    def log_others(self, arcs: np.ndarray) -> np.ndarray:
        """For each arc the log probability of the others at its place."""
        p = self.p[arcs]
        with np.errstate(divide="ignore"):
            return np.log(np.where(p > 0.5, self.unlikely[self.place[arcs]], 1 - p))

    def draw(self, place: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a way to the end of the word from each place: all arcs in order, and how many each way has.

        A way uses the random numbers from its own of ``numbers`` on, one for each arc.
        """
        steps, way, count = [], np.arange(len(place)), np.zeros(len(place), np.int64)
        while len(way):
            beyond = uniform(numbers[way] + np.array([len(steps)], np.uint64) * STRIDE)
            arc = self.first[place]
            beyond -= self.p[arc]
            over = np.flatnonzero(beyond >= 0)
            while len(over := over[arc[over] + 1 < self.last[place[over]]]):
                arc[over] += 1
                beyond[over] -= self.p[arc[over]]
                over = over[beyond[over] >= 0]
            steps.append((way, arc))
            count[way] += 1
            place = self.next[arc]
            on = np.flatnonzero(place)
            way, place = way[on], place[on]
        begin, arcs = np.cumsum(count) - count, np.empty(count.sum(), np.int64)
        for i, (way, arc) in enumerate(steps):
            arcs[begin[way] + i] = arc
        return arcs, count

    def piece_ids(self, paths: list[np.ndarray]) -> pa.ListArray:
        """The IDs of the pieces of each path."""
        ids, ends = self.ids[np.concatenate(paths)], np.cumsum([0, *map(len, paths)])
        unknown = ids < 0
        if unknown.any():
            chars = -1 - ids
            sizes = np.where(unknown, 1 + (chars >= 0x80) + (chars >= 0x800) + (chars >= 0x10000), 1)
            encoded = chars[unknown].astype("<u4").tobytes().decode("utf-32-le").encode()
            ids, ends = np.repeat(ids, sizes), np.concatenate([[0], np.cumsum(sizes)])[ends]
            ids[np.repeat(unknown, sizes)] = self.vocabulary.bytes[np.frombuffer(encoded, np.uint8)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))


#: Step between the states of the SplitMix64 generator (Steele et al. 2014), whose numbers can be had in any order.
STRIDE = np.uint64(0x9E3779B97F4A7C15)


def uniform(state: np.ndarray) -> np.ndarray:
    """The random number between 0 and 1 for each state."""
    x = (state ^ state >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return ((x ^ x >> np.uint64(31)) >> np.uint64(12)) * 2.0**-52 + 2.0**-53


def gumbels(n: int, rng: random.Random) -> np.ndarray:
    return -np.log(-np.log(uniform(np.uint64(rng.getrandbits(64)) + np.arange(n, dtype=np.uint64) * STRIDE)))


class Search:
    """The search for the samples of one text, whose words are given by their numbers in the lattices."""

    def __init__(self, lattices: Lattices, words: np.ndarray, k: int, seed: str):
        self.lattices, self.words, self.k, self.rng = lattices, words, k, random.Random(seed)
        sizes = lattices.sizes[words]
        self.numbers = (np.cumsum(sizes) - sizes).astype(np.uint64) * STRIDE
        # A set: minus its best score, tie-break, a path whose first arcs all members share, how many, their
        # log probability, and the arcs that no member takes next.
        self.queue: list = [(-float(gumbels(1, self.rng)[0]), 0, np.zeros(0, np.int64), 0, 0.0, [])]
        self.made, self.found = 1, []

    def begin(self) -> tuple[np.ndarray, np.ndarray]:
        """Take the best set; the places from which its best member is still to be drawn, and their random numbers."""
        all_ = self.lattices
        self.best, _, path, self.n, self.before, self.barred = heappop(self.queue)
        path, self.others = path[:self.n], None
        following = all_.next[path]
        word = int(np.count_nonzero(following == 0))
        place = following[-1] if self.n and following[-1] else None
        if self.barred:
            at = all_.start[self.words[word]] if place is None else place
            free = [a for a in range(all_.first[at], all_.last[at]) if a not in self.barred]
            shares = all_.p[free].tolist()
            chosen = self.rng.choices(range(len(free)), shares)[0]
            self.others = math.fsum(shares[:chosen] + shares[chosen + 1:])
            path = np.append(path, free[chosen])
            place = all_.next[free[chosen]]
            if not place:
                word, place = word + 1, None
        self.path = path
        places = all_.start[self.words[word:]]
        if place is not None:
            places[0] = place
        return places, self.numbers[word:] + np.uint64(self.rng.getrandbits(64))

    def end(self, drawn: np.ndarray) -> None:
        """Add the member that goes on with the drawn arcs to the samples, and split the rest of its set."""
        path, n = np.concatenate([self.path, drawn]), self.n
        logs = self.lattices.log_p[path[n:]]
        ends = self.before + np.cumsum(logs)
        self.found.append((path, float(ends[-1]) if len(ends) else self.before))
        # No more than the wanted samples and the first one left out can come from here.
        most, size = self.k + 1 - len(self.found), FIRST_ARCS
        while True:
            reached = ends[:size] - logs[:size]
            chances = reached + self.lattices.log_others(path[n:n + size])
            if self.others is not None:
                chances[0] = log(self.others) if self.others else -math.inf
            if size >= len(logs) or len(chances) >= most and ends[size - 1] < np.partition(chances, -most)[-most] - HOPELESS:
                break
            size *= 4
        scores = chances + gumbels(len(chances), self.rng)
        for i in np.argsort(-scores)[:most].tolist():
            if chances[i] > -math.inf:
                score = float(np.logaddexp(self.best, -scores[i]))
                heappush(self.queue, (score, self.made, path, n + i, float(reached[i]), [*(self.barred if i == 0 else ()), int(path[n + i])]))
                self.made += 1

    def samples(self) -> list[tuple[np.ndarray, float, float]]:
        """The paths found, each with its log probability and inclusion."""
        left_out = -self.queue[0][0] if self.queue else -math.inf
        return [(path, log_p, 1.0 if left_out == -math.inf else -math.expm1(-exp(min(700.0, log_p - left_out)))) for path, log_p in self.found]


def sample_texts(vocabulary: Vocabulary, texts: list[str], k: int, seeds: list[str]) -> tuple[np.ndarray, pa.RecordBatch]:
    """For each text up to ``k`` distinct segmentations, best perturbed score first: the texts' places, and
    ``sample, ids, log_probability, inclusion``.

    ``inclusion`` is the probability that a segmentation is among the samples, given the score of the
    first one left out; a text with no more than ``k`` segmentations gets all of them, at 1.
    """
    # A word starts at each space mark; the few pieces that span words are not used. An empty text has no word.
    split = pc.split_pattern(pc.replace_substring(pa.array([t or None for t in texts], pa.large_string()), SPACE, " "), " ")
    words = pa.concat_arrays([split.flatten(), pa.array([""], pa.large_string())]).dictionary_encode()
    order = np.argsort(-pc.utf8_length(words.dictionary).to_numpy(), kind="stable")
    numbers = np.empty(len(order), np.int64)
    numbers[order] = np.arange(len(order))
    lattices, numbers = Lattices(vocabulary, words.dictionary.take(pa.array(order))), numbers[words.indices.to_numpy()[:-1]]
    bounds = np.cumsum(pc.fill_null(pc.list_value_length(split), 0).to_numpy())
    searches = [Search(lattices, own, k, seed) for own, seed in zip(np.split(numbers, bounds[:-1]), seeds)]
    for _ in range(k):
        going = [s for s in searches if s.queue]
        if not going:
            break
        begun = [s.begin() for s in going]
        arcs, count = lattices.draw(*(np.concatenate(x) for x in zip(*begun)))
        ends = np.concatenate([[0], np.cumsum(count)])[np.cumsum([len(places) for places, _ in begun])]
        for search, drawn in zip(going, np.split(arcs, ends[:-1])):
            search.end(drawn)
    rows = [(text, i, *sample) for text, search in enumerate(searches) for i, sample in enumerate(search.samples())]
    text, sample, paths, log_p, inclusion = zip(*rows)
    columns = [pa.array(sample, pa.int32()), lattices.piece_ids(paths), pa.array(log_p), pa.array(inclusion)]
    return np.array(text), pa.RecordBatch.from_arrays(columns, names=["sample", "ids", "log_probability", "inclusion"])


def sample_segmentations(vocabulary: Vocabulary, text: str, k: int, seed: str) -> list[tuple[list[int], float, float]]:
    """The samples of one text as ``(ids, log probability, inclusion)``; see ``sample_texts``."""
    return list(zip(*(c.to_pylist() for c in sample_texts(vocabulary, [text], k, [seed])[1].columns[1:])))


@lru_cache(maxsize=2)
def _vocabulary(path: str, sharpness: float) -> Vocabulary:
    return Vocabulary(path, sharpness)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if len(batch):
        total = np.cumsum(pc.binary_length(batch["text"]).to_numpy().astype(np.int64))
        bounds = [0, *(np.flatnonzero(np.diff(total // SLICE)) + 1).tolist(), len(batch)]
        for begin, end in zip(bounds, bounds[1:]):
            yield batch.slice(begin, end - begin)


def sampled_segmentations(rows: DataFrame, key: list[str], model: str, k: int = 2, sharpness: float = 1.0) -> DataFrame:
    """Sampled segmentations of ``text`` for each row: ``key..., sample, ids, log_probability, inclusion``.

    ``model`` is the path of a SentencePiece file. Rows with equal keys and texts get equal samples.
    A NULL or empty text has one segmentation, without pieces.
    """
    types = {f.name: f.dataType.simpleString() for f in rows.schema}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model, sharpness)
        for batch in batches:
            for part in _slices(batch):
                seeds = [repr([*own]) for own in zip(*(part[c].to_pylist() for c in key))]
                rows, samples = sample_texts(vocabulary, part["text"].to_pylist(), k, seeds)
                yield pa.RecordBatch.from_arrays([*(part[c].take(pa.array(rows)) for c in key), *samples.columns], names=[*key, *samples.schema.names])

    schema = ", ".join(f"`{c}` {types[c]}" for c in key) + ", sample int, ids array<int>, log_probability double, inclusion double"
    return rows.select(*key, F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, schema)
