"""Secrets in texts: fixed patterns, and formats learned from what the patterns find.

The patterns' finds are labelled credentials. For each kind, a bounded sample of them is read into
a prefix tree of character classes, whose statistically compatible states are merged (ALERGIA,
Carrasco and Oncina 1994) into a probabilistic automaton. Every other long token with letters and
digits is then scored: it is a secret if an automaton finds it about as likely as the credentials it
learned from, and much likelier than random characters.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.common import mapped, texts

KINDS = ("assign", "access", "hex", "format")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_DIGIT = re.compile(rb"[0-9]")
_KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_HEX_RUNS = bytes(48 if chr(c) in "0123456789abcdef" else 32 for c in range(256))

#: Most labelled credentials that each kind's automaton learns from.
SAMPLE = 400
#: Risk of keeping two equal states apart, for the merge test.
MERGE_RISK = 0.01
#: Least log2 likelihood ratio to random characters of the candidates' alphabet.
MIN_BITS = 12.0
#: Share of the labelled credentials that score lower than what counts as their format.
ATYPICAL = 0.02

_CLASSES = {**dict.fromkeys("0123456789", ("0", 10)), **dict.fromkeys("abcdef", ("a", 6)), **dict.fromkeys("ghijklmnopqrstuvwxyz", ("g", 20)),
            **dict.fromkeys("ABCDEF", ("A", 6)), **dict.fromkeys("GHIJKLMNOPQRSTUVWXYZ", ("G", 20))}
_RANDOM_BITS = math.log2(66)


def pattern_spans(text: str) -> list[tuple[int, str, int, str]]:
    """``(start, kind, end, value)`` of the fixed patterns' finds, leftmost and apart for each kind."""
    raw, found = text.encode(), []
    low = raw.lower()
    if any(k in low for k in _KEYWORDS):
        found += [(m.start(), "assign", m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if b"AKIA" in raw:
        found += [(m.start(), "access", m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    if b"0" * 32 in raw.translate(_HEX_RUNS):
        found += [(m.start(), "hex", m.end(), m[0]) for m in _HEX.finditer(text)]
    return found


def candidates(text: str) -> list[re.Match]:
    """Long tokens with letters and digits."""
    if not _DIGIT.search(text.encode()):
        return []
    return [m for m in _CANDIDATE.finditer(text) if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])]


class Automaton:
    """A probabilistic automaton over character classes, learned by merging prefix-tree states."""

    def __init__(self, samples: list[str]):
        self.ends = [0]
        self.arcs: list[dict[str, list[int]]] = [{}]  # of each state: class -> [next state, strings]
        for text in samples:
            state = 0
            for char in text:
                arc = self.arcs[state].setdefault(_CLASSES.get(char, (char, 1))[0], [len(self.ends), 0])
                if arc[0] == len(self.ends):
                    self.ends.append(0)
                    self.arcs.append({})
                arc[1] += 1
                state = arc[0]
            self.ends[state] += 1
        self._merge_states()
        scores = sorted(self.bits(text) for text in samples)
        self.least_bits = scores[int(ATYPICAL * len(scores))] - 0.05

    def _total(self, state: int) -> int:
        return self.ends[state] + sum(n for _, n in self.arcs[state].values())

    def _compatible(self, a: int, b: int) -> bool:
        """Whether no share of ends or classes differs by more than chance, here and further down (Hoeffding)."""
        bound = math.sqrt(0.5 * math.log(2 / MERGE_RISK))
        open_ = [(a, b)]
        while open_:
            a, b = open_.pop()
            n, m = self._total(a), self._total(b)
            if not n or not m:
                continue
            most = bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > most:
                return False
            for symbol in self.arcs[a].keys() | self.arcs[b].keys():
                (s, x), (t, y) = self.arcs[a].get(symbol, (None, 0)), self.arcs[b].get(symbol, (None, 0))
                if abs(x / n - y / m) > most:
                    return False
                if x and y:
                    open_.append((s, t))
        return True

    def _fold(self, into: int, state: int) -> None:
        open_ = [(into, state)]
        while open_:
            into, state = open_.pop()
            self.ends[into] += self.ends[state]
            for symbol, (target, n) in self.arcs[state].items():
                if arc := self.arcs[into].get(symbol):
                    arc[1] += n
                    open_.append((arc[0], target))
                else:
                    self.arcs[into][symbol] = [target, n]

    def _merge_states(self) -> None:
        """Each state next to the settled ones joins the first compatible one, or settles itself."""
        settled = [0]
        while arc := next((x for s in settled for x in self.arcs[s].values() if x[0] not in settled), None):
            state = arc[0]
            if (same := next((s for s in settled if self._compatible(s, state)), None)) is None:
                settled.append(state)
            else:
                arc[0] = same
                self._fold(same, state)
        self.ends = [n if s in settled else 0 for s, n in enumerate(self.ends)]
        self.arcs = [x if s in settled else {} for s, x in enumerate(self.arcs)]

    def bits(self, text: str) -> float:
        """Mean log2 likelihood of a character; what was never seen counts as a fiftieth of a string."""
        state, total = 0, 0.0
        for char in text:
            symbol, size = _CLASSES.get(char, (char, 1))
            target, n = self.arcs[state].get(symbol, (state, 0))
            total += math.log2((n + 0.02) / (self._total(state) + 1) / size)
            state = target
        return total / max(1, len(text))

    def accepts(self, text: str) -> bool:
        bits = self.bits(text)
        return bits >= self.least_bits and len(text) * (bits + _RANDOM_BITS) >= MIN_BITS


def learned_formats(docs: DataFrame) -> list[Automaton]:
    """An automaton for each kind, from a sample of at most ``SAMPLE`` distinct credentials.

    The sample is the values with the least hashes, so it doesn't depend on how rows are stored.
    """
    def rows(batch):
        found = [(kind, value) for text in batch["text"] for _, kind, _, value in pattern_spans(text)]
        return {"kind": [k for k, _ in found], "value": [v for _, v in found]}

    values = mapped(texts(docs).select("text"), rows, "kind string, value string").distinct()
    first = Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")
    sample = values.withColumn("place", F.row_number().over(first)).where(F.col("place") <= SAMPLE).orderBy("kind", "place").collect()
    return [Automaton([r.value for r in sample if r.kind == kind]) for kind in KINDS[:3] if any(r.kind == kind for r in sample)]


def secret_spans(text: str, formats: list[Automaton]) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of all secrets by start, then by kind as in ``KINDS``.

    A token that an automaton accepts counts where it touches no find of the fixed patterns.
    """
    fixed = pattern_spans(text)
    learned = [(m.start(), "format", m.end()) for m in candidates(text)
               if not any(s < m.end() and m.start() < e for s, _, e, _ in fixed) and any(f.accepts(m[0]) for f in formats)]
    return sorted([(s, k, e) for s, k, e, _ in fixed] + learned, key=lambda x: (x[0], KINDS.index(x[1])))


def joined(spans: list[tuple[int, str, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``(doc_id, secrets)``: the secrets of each text as an array of ``kind, start, end`` in code points.

    NULL and empty texts have none.
    """
    formats = learned_formats(docs)

    def rows(batch):
        spans = [secret_spans(text, formats) for text in batch["text"]]
        return {"doc_id": batch["doc_id"], "secrets": [[{"kind": k, "start": s, "end": e} for s, k, e in own] for own in spans]}

    return mapped(texts(docs), rows, "doc_id bigint, secrets array<struct<kind: string, start: bigint, end: bigint>>")


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mask``; touching secrets share one.

    NULL texts stay NULL; all other columns stay as they are.
    """
    formats = learned_formats(docs)

    def masked(text: str | None) -> str | None:
        out, end = [], 0
        for start, _, stop in secret_spans(text or "", formats):
            if start >= end:
                out += [text[end:start], mask]
            end = max(end, stop)
        return "".join(out) + text[end:] if out else text

    place = docs.columns.index("text")

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            yield batch.set_column(place, batch.schema.field(place), pa.array(map(masked, batch.column(place).to_pylist()), batch.schema.field(place).type))

    return docs.mapInArrow(run, docs.schema)
