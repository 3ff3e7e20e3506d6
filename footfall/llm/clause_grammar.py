"""Toxicity by a weighted finite-state grammar over clauses.

Words become symbols: insult, threat, target (who is meant), negation, report (of what others said).
Three small transducers are composed into one: the first marks what a negation covers, the second
what is reported speech, the third reads a clause and tells at its end what was matched, such as an
insult with a target. A text's score sums the weights of its matched clauses; a word alone has none.
Quoted clauses count as reported if a word of saying stands in the same sentence before the quote or in the clause after it.

Word stems that mark insults in labelled texts join the word list. The clause weights are fitted to a sample of
at most ``SAMPLE`` labelled rows, those with the least hashes. The stems are learned from as many toxic texts and tested for
significance against the others of that sample, so that a language with few labels is learned too.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import product
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.common import mapped, stored, texts

SAMPLE = 20_000
#: How much likelier an insult's stem must be in toxic texts than in others, and the expected number of stems learned by chance.
MIN_LIFT = 50.0
CHANCE = 0.01
STEM_BYTES = (4, 5, 6, 7, 8)

INSULTS = "idiot moron stupid scum trash loser pathetic worthless disgusting clown dumb imbecile coward vermin".split()
THREATS = "kill hurt destroy beat stab shoot strangle smash punish".split()
TARGETS = "you your yours he him his she her they them their these those people".split()
NEGATIONS = "not no never neither nor without isn't aren't wasn't don't doesn't didn't won't".split()
REPORTS = "said says say wrote writes told tells claimed claims called quoted quote according".split()
_WORDS = {w.encode(): symbol for symbol, words in (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS)) for w in words}
_CLAUSE = re.compile(rb"[.,;:!?\n()|]+")
_SENTENCE_END = re.compile(rb"[.!?]")
_QUOTE_MARKS = re.compile("[\u201c\u201d\u201e\u201f\u00ab\u00bb]")
_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() or c == 39 else 32 for c in range(256))

#: What a clause can match, with the weight before any label is seen.
KINDS = {"insult": 3.0, "insult+target": 4.0, "threat": 0.3, "threat+target": 2.5, "denied": 0.5, "reported": 1.0}
PRIOR_BIAS = -4.0

Arcs = dict[tuple[int, str], tuple[int, str]]


def compose(first: Arcs, second: Arcs) -> Arcs:
    """The transducer that gives ``second`` what ``first`` puts out; both start in state 0."""
    out: Arcs = {}
    pairs, open_ = {(0, 0): 0}, [(0, 0)]
    while open_:
        a, b = pair = open_.pop()
        for (state, symbol), (next_a, middle) in first.items():
            if state == a:
                next_b, result = second[b, middle]
                if (next_a, next_b) not in pairs:
                    pairs[next_a, next_b] = len(pairs)
                    open_.append((next_a, next_b))
                out[pairs[pair], symbol] = (pairs[next_a, next_b], result)
    return out


def _negation() -> Arcs:
    """A negation denies insults and threats among the next three words."""
    arcs: Arcs = {}
    for left, symbol in product(range(4), ("word", "target", "report", "negation", "insult", "threat", "end")):
        after = {"negation": 3, "end": 0}.get(symbol, max(0, left - 1))
        harm = symbol in ("insult", "threat")
        arcs[left, symbol] = (after, "denied" if harm and left else "word" if symbol == "negation" else symbol)
    return arcs


def _reported() -> Arcs:
    """After a word of saying, insults and threats are another's up to the clause's end."""
    arcs: Arcs = {}
    for said, symbol in product((0, 1), ("word", "target", "report", "denied", "insult", "threat", "end")):
        after = 0 if symbol == "end" else 1 if symbol == "report" else said
        arcs[said, symbol] = (after, "reported" if said and symbol in ("insult", "threat") else "word" if symbol == "report" else symbol)
    return arcs


def _clause() -> Arcs:
    """At a clause's end, puts out its strongest match; insults and threats count more with a target."""
    harms = ["", "denied", "reported", "threat", "insult"]
    arcs: Arcs = {}
    for state, symbol in product(range(2 * len(harms)), ("word", "target", "denied", "reported", "threat", "insult", "end")):
        harm, target = divmod(state, 2)
        if symbol == "end":
            arcs[state, symbol] = (0, harms[harm] + "+target" * (target and harm > 2))
        else:
            harm = max(harm, harms.index(symbol)) if symbol in harms else harm
            arcs[state, symbol] = (2 * harm + (target or symbol == "target"), "")
    return arcs


GRAMMAR = compose(compose(_negation(), _reported()), _clause())


def _reports(words: bytes) -> bool:
    return any(_WORDS.get(w) == "report" for w in words.translate(_LETTERS).split())


def clauses(text: str) -> tuple[list[bytes], list[bytes]]:
    """The lower-cased clauses of a text: its own, and those that it quotes as said by someone."""
    if '"' not in (text := _QUOTE_MARKS.sub('"', text)):
        return _CLAUSE.split(text.encode().lower()), []
    own, quoted = [], []
    for line in text.encode().lower().split(b"\n"):
        parts = line.split(b'"')
        for i in range(1, len(parts) - 1, 2):
            before, after = _SENTENCE_END.split(parts[i - 1])[-1], _CLAUSE.split(parts[i + 1].lstrip(b" ,"))[0]
            if _reports(before) or _reports(after):
                quoted += _CLAUSE.split(parts[i])
                parts[i] = b","
        own += _CLAUSE.split(b" ".join(parts))
    return own, quoted


class Lexicon:
    """Symbols of words; insults and threats are told by how a word begins."""

    def __init__(self, learned: list[bytes] = ()):
        self.stems = {w.encode(): "threat" for w in THREATS} | {w.encode(): "insult" for w in INSULTS} | dict.fromkeys(learned, "insult")
        self.sizes = sorted({len(s) for s in self.stems})
        self.starts = {s[:4] for s in self.stems}

    def symbol(self, word: bytes) -> str:
        if word[:4] in self.starts:
            for size in self.sizes:
                if found := self.stems.get(word[:size]):
                    return found
        return _WORDS.get(word, "word")

    def matches(self, text: str) -> list[int]:
        """How often the text's clauses match each of ``KINDS``."""
        found = Counter()
        if not self.starts.isdisjoint([w[:4] for w in set(text.encode().lower().translate(_LETTERS).split())]):
            own, quoted = clauses(text)
            for clause, said in [*((c, []) for c in own), *((c, ["report"]) for c in quoted)]:
                state = 0
                for symbol in [*said, *map(self.symbol, clause.translate(_LETTERS).split()), "end"]:
                    state, result = GRAMMAR[state, symbol]
                    if result:
                        found[result] += 1
        return [found[kind] for kind in KINDS]


def _learned_stems(labelled: DataFrame) -> list[bytes]:
    """Stems that more toxic and fewer other labelled texts have than chance explains; of nested ones the shortest.

    Texts count only as far as the stem follows different words in them, so a much-copied text teaches as one.
    """
    def rows(batch):
        clean, toxic, before = Counter(), Counter(), Counter()
        for text, label in zip(batch["text"], batch["toxic"]):
            words = text.encode().lower().translate(_LETTERS).split()
            (toxic if label else clean).update({w[:n] for w in set(words) for n in STEM_BYTES if len(w) >= n})
            if label:
                for previous, word in zip(words, words[1:]):
                    bit = 1 << crc32(previous) % 63
                    for n in STEM_BYTES:
                        if len(word) >= n:
                            before[word[:n]] |= bit
        stems = list(clean.keys() | toxic.keys())
        return {"stem": stems} | {name: [counts[s] for s in stems] for name, counts in (("clean", clean), ("toxic", toxic), ("before", before))}

    totals = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return []
    counts = stored(mapped(labelled.select("text", "toxic"), rows, "stem binary, clean bigint, toxic bigint, before bigint")
                    .groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"), F.bit_count(F.bit_or("before")).alias("before"))
                    .where("toxic > 0"), "stem-counts")
    expected = (F.col("clean") + 0.5) * (totals[1] / totals[0])
    seen = F.least("toxic", "before")
    # Chernoff's bound of the probability that a Poisson number with this mean comes to as many
    chance = seen - expected + seen * F.log(expected / seen)
    found = (counts.where((seen > expected) & (F.col("toxic") >= MIN_LIFT * expected) & (chance <= float(np.log(CHANCE / max(1, counts.count())))))
             .select("stem").collect())
    stems: set[bytes] = set()
    for stem in sorted((bytes(r.stem) for r in found), key=lambda s: (len(s), s)):
        if not any(stem[:n] in stems for n in STEM_BYTES):
            stems.add(stem)
    return sorted(stems)


def fitted_weights(matches: np.ndarray, toxic: np.ndarray, strength: float = 1.0) -> np.ndarray:
    """Bias and clause weights by logistic regression that is pulled to the prior weights."""
    x = np.column_stack([np.ones(len(matches)), np.log1p(matches)])
    prior = np.array([PRIOR_BIAS, *KINDS.values()])

    def loss(weights):
        z = x @ weights
        return np.logaddexp(0, z).sum() - z @ toxic + strength / 2 * ((weights - prior) ** 2).sum()

    weights = prior.copy()
    while True:
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - toxic) + strength * (weights - prior)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + strength * np.eye(len(prior)), gradient)
        # a whole Newton step can overshoot where the labels are cleanly separated
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-9:
            step /= 2
        if np.abs(step).max() <= 1e-9 or loss(weights) - loss(weights - step) <= 1e-9:
            return weights
        weights -= step


def toxicity(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row of ``docs``; NULL is the empty text.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows where ``held_out`` is true teach nothing.
    Without labels of both kinds, the word list and the prior weights alone decide.
    """
    rows = texts(docs, held_out.alias("held_out"))
    known = (labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"), held_out.alias("held_out"))
             .where("NOT held_out").drop("held_out"))

    def sampled(labelled: DataFrame) -> DataFrame:
        chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
        return stored(rows.where("NOT held_out").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled-texts")

    sample = sampled(known)
    lexicon = Lexicon(_learned_stems(sample.where("toxic = 0").unionByName(sampled(known.where("toxic = 1")))))

    def matched(batch):
        return {"toxic": batch["toxic"], "matches": [lexicon.matches(t) for t in batch["text"]]}

    seen = mapped(sample, matched, "toxic int, matches array<int>").groupBy("toxic", "matches").count().collect()
    weights = np.array([PRIOR_BIAS, *KINDS.values()])
    if len({r.toxic for r in seen}) == 2:
        repeats = [r["count"] for r in seen]
        weights = fitted_weights(np.repeat([r.matches for r in seen], repeats, axis=0), np.repeat([r.toxic for r in seen], repeats))

    def scored(batch):
        matches = np.array([lexicon.matches(t) for t in batch["text"]], float).reshape(-1, len(KINDS))
        score = 1 / (1 + np.exp(-np.clip(weights[0] + np.log1p(matches) @ weights[1:], -30, 30)))
        return {"doc_id": batch["doc_id"], "held_out": batch["held_out"], "score": score, "predicted": (score >= 0.5).astype(int)}

    return mapped(rows, scored, "doc_id bigint, held_out boolean, score double, predicted int")
