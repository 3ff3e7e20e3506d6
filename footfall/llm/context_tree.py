"""Language-model scores by context-tree weighting (Willems, Shtarkov and Tjalkens 1995) over bytes.

A byte is eight binary decisions. Each decision has a tree of contexts, the up to ``DEPTH`` bytes
before it, and every context keeps a Krichevsky-Trofimov estimate. Context-tree weighting mixes the
estimates of all depths by how well each coded the whole training part.

Spark counts all byte sequences and the words of the training part. What a context weighs depends only
on the longer contexts that end in it. So sequences are dealt out by the last ``BRANCH`` bytes of their
contexts, and each such branch is weighted by itself. Contexts shorter than that are few, however
large the corpus; they are weighted in one place, from the sums of their branches, and then
tell all branches how much of a prediction is left to them. A byte that never followed its context gets
what the bytes seen there leave, shared out as the next shorter context predicts.

Frequent sequences and words, whose number is bounded, go to every task with their scores; all others
meet their scores in a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.common import stored, texts

DEPTH = 5
BRANCH = 3
#: A sequence that makes up at least one in so many of all, or a word likewise, goes to every task.
MOST_SEQUENCES = 1 << 24
MOST_WORDS = 1 << 19
#: Bytes looked up at once, and distinct words held, by one task.
SLICE = 1 << 21
HELD_WORDS = 400_000
#: Sequences weighted at once by one task, unless a single branch has more.
HELD_SEQUENCES = 1 << 19
#: Stands before and after each text; no UTF-8 text has it.
EDGE = b"\xff" * DEPTH


def sequences(batch: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each text byte, and one end for each text, with the ``DEPTH`` bytes before it as one number; the texts' lengths."""
    joined = np.frombuffer(EDGE + b"".join(t + EDGE for t in batch), np.uint8)
    sizes = np.array([len(t) + 1 for t in batch])
    codes = np.zeros(len(joined) - DEPTH, np.int64)
    for i in range(DEPTH + 1):
        codes = codes << 8 | joined[i:i + len(codes)]
    begins = np.cumsum(sizes + DEPTH - 1) - (sizes + DEPTH - 1)
    real = np.repeat(begins - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    return codes[real], sizes


def slices(batch: list[bytes]) -> Iterator[list[bytes]]:
    part, size = [], 0
    for text in batch:
        part.append(text)
        size += len(text)
        if size >= SLICE:
            yield part
            part, size = [], 0
    if part:
        yield part


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a sequence with so many zeros and ones."""
    def log_gamma(x: np.ndarray) -> np.ndarray:
        y = x + 6
        series = (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
        return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))

    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _ending(codes: np.ndarray, bits: int) -> np.ndarray:
    return codes & (1 << bits) - 1


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of a sorted array, and the place of each element among them."""
    new = np.diff(values, prepend=-1) != 0
    return values[new], np.cumsum(new) - 1


class Contexts:
    """The contexts of ``first`` to ``last`` bytes, from sequences of ``last`` bytes and the byte that followed ``n`` times.

    A sequence that came 0 times changes no weight and gets a score like the others.
    """

    def __init__(self, codes: np.ndarray, n: np.ndarray, first: int, last: int):
        order = np.argsort(codes)
        self.first, self.codes, self.n, self.shorter = first, [codes[order]], [n[order].astype(np.float64)], []
        for depth in range(last - 1, first - 1, -1):
            own, place = np.unique(_ending(self.codes[0], 8 * (depth + 1)), return_inverse=True)
            self.n.insert(0, np.bincount(place, self.n[0], len(own)))
            self.codes.insert(0, own)
            self.shorter.insert(0, place)
        self.decisions = [self._decision(bit) for bit in range(8)]

    def _decision(self, bit: int) -> tuple[list, list, list, list, list]:
        """For each depth: the nodes of one binary decision, each sequence's node, each node's parent, its zeros and its ones."""
        nodes, places, parents, zeros, ones = [], [], [], [], []
        for i, (codes, n) in enumerate(zip(self.codes, self.n)):
            node, place = _runs(codes >> 8 - bit)
            one = codes >> 7 - bit & 1
            parents.append(np.searchsorted(nodes[-1], _ending(node, 8 * (self.first + i - 1) + bit)) if i else None)
            nodes.append(node)
            places.append(place)
            zeros.append(np.bincount(place, n * (1 - one), len(node)))
            ones.append(np.bincount(place, n * one, len(node)))
        return nodes, places, parents, zeros, ones

    def weights(self, bit: int, below: np.ndarray | None = None) -> tuple[np.ndarray, list[np.ndarray]]:
        """Log weights of the shortest contexts' nodes, and for each depth the share of a node's own estimate in its weight.

        ``below`` has the summed log weights of what is longer than the longest contexts here, if anything is.
        """
        _, _, parents, zeros, ones = self.decisions[bit]
        stop, weighted = [], None
        for i in reversed(range(len(zeros))):
            own = log_kt(zeros[i], ones[i])
            deeper = below if weighted is None else np.bincount(parents[i + 1], weighted, len(own))
            weighted = own if deeper is None else np.logaddexp(own, deeper) + math.log(0.5)
            stop.insert(0, np.ones(len(own)) if deeper is None else np.exp(own + math.log(0.5) - weighted))
        return weighted, stop

    def scores(self, opened: list[tuple[np.ndarray, np.ndarray]], shorter: np.ndarray, below: list[np.ndarray] | None = None) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Log10 probabilities of the longest sequences' last bytes, and what is open to longer contexts.

        ``opened`` has for each decision what shorter contexts gathered and left open for the nodes of the shortest ones here,
        ``shorter`` the scores of the shortest sequences here by one context byte less.
        """
        logs, left_open = [np.zeros(len(codes)) for codes in self.codes], []
        for bit, (gathered, rest) in enumerate(opened):
            _, places, parents, zeros, ones = self.decisions[bit]
            stop = self.weights(bit, below and below[bit])[1]
            for i, codes in enumerate(self.codes):
                if i:
                    gathered, rest = gathered[parents[i]], rest[parents[i]]
                estimate = (ones[i] + 0.5) / (zeros[i] + ones[i] + 1)
                one = (gathered + rest * estimate)[places[i]]
                logs[i] += np.log10(np.where(codes >> 7 - bit & 1, one, 1 - one))
                gathered, rest = gathered + rest * stop[i] * estimate, rest * (1 - stop[i])
            left_open.append((gathered, rest))
        for i, (codes, n, own) in enumerate(zip(self.codes, self.n, logs)):
            shorter = shorter[self.shorter[i - 1]] if i else shorter
            context, place = _runs(codes >> 8)
            seen = np.bincount(place, n, len(context))
            mine, theirs = (np.clip(1 - np.bincount(place, np.where(n > 0, 10**s, 0), len(context)), 1e-9, 1) for s in (own, shorter))
            left = np.where(seen > 0, np.log10(mine / theirs), 0)
            shorter = np.where(n > 0, own, shorter + left[place])
        return shorter, left_open


def _corpus_counts(docs: DataFrame) -> DataFrame:
    """``(word, code, n)``: how often each word, or else each byte sequence, comes where ``held_out`` is false.

    The empty word is the end of a text. Sequences of held-out texts alone come 0 times; their words are left out.
    """
    schema = pa.schema([("word", pa.binary()), ("code", pa.int64()), ("n", pa.int64())])

    def rows(words: list, codes: list, n: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip((words, codes, n), schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        codes, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            known = pc.fill_null(pc.invert(batch["held_out"]), False)
            learned, others = (slices([t.lower() for t in batch["text"].filter(mask).to_pylist()]) for mask in (known, pc.invert(known)))
            for part, learn in chain(zip(learned, repeat(1)), zip(others, repeat(0))):
                if learn:
                    for text in part:
                        words.update(text.split())
                    words[b""] += len(part)
                new, n = np.unique(sequences(part)[0], return_counts=True)
                n *= learn
                codes, place = np.unique(np.concatenate([codes, new]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([counts, n]), len(codes)).astype(np.int64)
                if len(words) > HELD_WORDS:
                    yield rows(list(words), [None] * len(words), list(words.values()))
                    words.clear()
                if len(codes) > 4 * HELD_WORDS:
                    yield rows([None] * len(codes), codes, counts)
                    codes, counts = codes[:0], counts[:0]
        yield rows(list(words), [None] * len(words), list(words.values()))
        yield rows([None] * len(codes), codes, counts)

    return docs.select("held_out", "text").mapInArrow(run, "word binary, code bigint, n bigint").groupBy("word", "code").agg(F.sum("n").alias("n"))


def _whole_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sequences and counts, sorted by branch, in parts that end where a branch ends."""
    held, size, enough = [], 0, HELD_SEQUENCES
    for batch in batches:
        held.append((batch["code"].to_numpy(), batch["n"].to_numpy()))
        size += len(batch)
        if size >= enough:
            codes, n = map(np.concatenate, zip(*held))
            branch = _ending(codes >> 8, 8 * BRANCH)
            end = np.searchsorted(branch, branch[-1])
            if end:
                yield codes[:end], n[:end]
            held, size = [(codes[end:], n[end:])], len(codes) - end
            enough = max(HELD_SEQUENCES, 2 * size)
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def _sequence_scores(counts: DataFrame) -> DataFrame:
    """``(code, n, score)``: the log10 probability of each sequence's last byte after those before it."""
    branch = F.shiftright("code", 8).bitwiseAND(F.lit((1 << 8 * BRANCH) - 1))
    branches = counts.where("code IS NOT NULL").select("code", "n", branch.alias("branch")).repartition("branch").sortWithinPartitions("branch").select("code", "n")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, n in _whole_branches(batches):
            contexts = Contexts(codes, n, BRANCH, DEPTH)
            for bit in range(8):
                node, place = np.unique(_ending(contexts.decisions[bit][0][0], 8 * (BRANCH - 1) + bit), return_inverse=True)
                weight = np.bincount(place, contexts.weights(bit)[0], len(node))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(node), bit)), pa.array(node), pa.array(weight)], ["bit", "node", "weight"])

    sums = branches.mapInArrow(weigh, "bit bigint, node bigint, weight double").groupBy("bit", "node").agg(F.sum("weight").alias("weight")).toArrow()
    bits, nodes, weights = (sums[c].to_numpy() for c in ("bit", "node", "weight"))
    order = np.lexsort((nodes, bits))
    below = np.split(weights[order], np.searchsorted(bits[order], np.arange(1, 8)))
    short = counts.where("code IS NOT NULL").groupBy(F.col("code").bitwiseAND(F.lit((1 << 8 * BRANCH) - 1)).alias("code")).agg(F.sum("n").alias("n")).toArrow()
    top = Contexts(short["code"].to_numpy(), short["n"].to_numpy(), 0, BRANCH - 1)
    start = [(np.zeros(len(d[0][0])), np.ones(len(d[0][0]))) for d in top.decisions]
    top_scores, left_open = top.scores(start, np.full(len(top.codes[0]), -math.log10(256)), below)
    shared = counts.sparkSession.sparkContext.broadcast((top.codes[-1], top_scores, [(d[0][-1], *o) for d, o in zip(top.decisions, left_open)]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, known_scores, above = shared.value
        for codes, n in _whole_branches(batches):
            contexts = Contexts(codes, n, BRANCH, DEPTH)
            opened = []
            for bit, (node, gathered, rest) in enumerate(above):
                at = np.searchsorted(node, _ending(contexts.decisions[bit][0][0], 8 * (BRANCH - 1) + bit))
                opened.append((gathered[at], rest[at]))
            shorter = known_scores[np.searchsorted(known, _ending(contexts.codes[0], 8 * BRANCH))]
            scores = contexts.scores(opened, shorter)[0]
            yield pa.RecordBatch.from_arrays([pa.array(contexts.codes[-1]), pa.array(contexts.n[-1].astype(np.int64)), pa.array(scores)], ["code", "n", "score"])

    return branches.mapInArrow(score, "code bigint, n bigint, score double")


def _sequence_keys(codes: np.ndarray) -> pa.Array:
    """Sequences as keys beside words: a space, which no word has, and the sequence."""
    keys = np.full((len(codes), DEPTH + 2), 32, np.uint8)
    keys[:, 1:] = codes.astype(">i8").view(np.uint8).reshape(-1, 8)[:, 7 - DEPTH:]
    offsets = np.arange(len(codes) + 1, dtype=np.int32) * (DEPTH + 2)
    return pa.Array.from_buffers(pa.binary(), len(codes), [None, pa.py_buffer(offsets), pa.py_buffer(keys)])


def _sequence_key(code: Column) -> Column:
    """The same key as a column."""
    return F.unhex(F.concat(F.lit("20"), F.lpad(F.hex(code), 2 * (DEPTH + 1), "0")))


def model_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores of all documents by models of those where ``held_out`` is false.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for each row.
    A-Z are lower-cased first. ``score`` is the context tree's log10 probability of the text and its
    end; ``base_score`` that of its words and end by smoothed counts. NULL is the empty text. Without
    any document to learn from, each byte and end has a probability of 1/256.
    """
    rows = texts(docs, held_out.alias("held_out")).withColumns({"text": F.col("text").cast("binary"), "row": F.monotonically_increasing_id()})
    counts = stored(_corpus_counts(rows), "corpus-counts")
    words = counts.where("word IS NOT NULL").select("word", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    mass = total + 0.1 * (distinct + 1)
    sequence_scores = stored(_sequence_scores(counts), "sequence-scores")
    often = (F.col("n") > 0) & (F.col("n") * MOST_SEQUENCES >= sequence_scores.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
    common = sequence_scores.where(often).select("code", "score").toArrow().sort_by("code")
    frequent = words.where(F.col("n") * MOST_WORDS >= total).toArrow()
    base = {w: math.log10((n + 0.1) / mass) for w, n in zip(frequent["word"].to_pylist(), frequent["n"].to_pylist())}
    shared = docs.sparkSession.sparkContext.broadcast((common["code"].to_numpy(), common["score"].to_numpy(), base))
    summary = "held_out: boolean, doc_id: bigint, n_tokens: bigint, n_known: bigint, base: double, score: double"
    fields = [("held_out", pa.bool_()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("score", pa.float64())]
    schema = pa.schema([("row", pa.int64()), ("word", pa.binary()), ("times", pa.int32()), ("summary", pa.struct(fields))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, common_scores, base = shared.value
        for batch in batches:
            at = 0
            for part in slices([t.lower() for t in batch["text"].to_pylist()]):
                codes, sizes = sequences(part)
                place = np.searchsorted(common, codes)
                place[place == len(common)] = 0
                found = common[place] == codes if len(common) else np.zeros(len(codes), bool)
                scores = np.add.reduceat(np.where(found, common_scores[place], 0) if len(common) else np.zeros(len(codes)), np.cumsum(sizes) - sizes)
                own = batch.slice(at, len(part))
                rest = np.flatnonzero(~found)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(own["row"].to_numpy(), sizes)[rest]), _sequence_keys(codes[rest]), pa.array(np.ones(len(rest), np.int32)),
                    pa.nulls(len(rest), schema.field("summary").type)], schema=schema)
                at += len(part)
                out: list[list] = [[], [], [], []]
                for row, doc_id, held, text, score in zip(own["row"].to_pylist(), own["doc_id"].to_pylist(), own["held_out"].to_pylist(), part, scores.tolist()):
                    tokens = [*text.split(), b""]
                    logs = list(map(base.get, tokens))
                    rare = Counter(t for t, log in zip(tokens, logs) if log is None) if None in logs else {}
                    known = [log for log in logs if log is not None] if rare else logs
                    # Neither a word nor a sequence's key starts with a tab, so this one meets no count and carries the document's sums.
                    out[0] += [row] * (len(rare) + 1)
                    out[1] += [b"\t%d" % row, *rare]
                    out[2] += [0, *(rare.values() if rare else ())]
                    out[3] += [{"held_out": held, "doc_id": doc_id, "n_tokens": len(tokens), "n_known": len(known), "base": math.fsum(known), "score": score}, *[None] * len(rare)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(out, schema)], schema=schema)

    scored = rows.mapInArrow(run, f"row bigint, word binary, times int, summary struct<{summary}>")
    rare = sequence_scores.where(~often).select(_sequence_key(F.col("code")).alias("word"), F.lit(None).cast("long").alias("n"), "score")
    known = words.withColumn("score", F.lit(None).cast("double")).unionByName(rare)
    n = F.coalesce("n", F.lit(0))
    return (scored.join(known, "word", "left").groupBy("row").agg(
        F.max("summary").alias("s"), F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("known"),
        F.sum(F.when(F.col("score").isNull(), F.col("times") * F.log10((n + 0.1) / mass)).otherwise(0)).alias("rare"),
        F.coalesce(F.sum("score"), F.lit(0)).alias("rest"))
        .select("s.doc_id", "s.held_out", "s.n_tokens", (F.col("s.n_known") + F.col("known")).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                (F.col("s.base") + F.col("rare")).alias("base_score"), (F.col("s.score") + F.col("rest")).alias("score")))
