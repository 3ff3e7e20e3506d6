"""Exact, near and line-chunk deduplication against brute force on small built rows."""

import random

from footfall.llm.bloom_dedup import exact_duplicates
from footfall.llm.line_chunks import chunks, without_repeated_chunks
from footfall.llm.signature_join import near_duplicates


def test_exact_copies(odd_docs, no_docs):
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(odd_docs).collect()}
    assert found[1] == (1, 2, True) and found[2] == (1, 2, False)
    assert found[4] == (4, 2, True) and found[5] == (4, 2, False)  # NULL is the empty text
    assert found[6] == (6, 1, True) and found[7] == (7, 2, True) and found[8] == (8, 1, True)
    assert exact_duplicates(no_docs).count() == 0


def _shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_near_copies_equal_all_pairs(spark, odd_docs, no_docs):
    random.seed(5)
    rows = []
    for group in range(12):  # made-up words; each group is a chain of edits of one text
        words = [f"w{random.randrange(5000)}" for _ in range(120)]
        for _ in range(12):
            words[random.randrange(120)] = f"w{random.randrange(5000)}"
            rows.append((len(rows), " ".join(words)))
    sets = {i: _shingles(t, 5) for i, t in rows}
    component = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == component
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in found)
    odd = [(r.doc_id, r.component_id, r.n_shingles) for r in near_duplicates(odd_docs).collect()]
    assert {(2, 1, 20), (4, 4, 0), (5, 5, 0), (6, 6, 0), (8, 7, 1), (7, 7, 1)} <= set(odd) and len(odd) == 11
    assert near_duplicates(no_docs).count() == 0


def test_repeated_chunks_go_wherever_they_stand(spark, odd_docs):
    passage = "\n".join(f"shared line {i}" for i in range(60))  # made-up passage
    docs = spark.createDataFrame([(1, "a\n" + passage), (2, "b\nc\nd\n" + passage + "\nend"), (3, "own\nlines")], "doc_id long, text string")
    found = {r.doc_id: r for r in without_repeated_chunks(docs).collect()}
    assert found[1].text == "a\n" + passage and found[3].text == "own\nlines"
    assert found[2].n_chunks_removed > 0 and found[2].text == "b\nc\nd\nend"
    assert chunks(["a", "", "b", "w " * 51, " "]) == [(0, 2), (2, 3), (3, 3)]
    assert without_repeated_chunks(odd_docs).count() == 11


def test_short_passages_go_whole(spark):
    rows = []
    for n in range(1, 6):  # made-up passages of one to five lines and 60 words
        passage = "\n".join(" ".join(f"p{n}l{line}w{word}" for word in range(60 // n)) for line in range(n))
        rows += [(n, f"before {n}\n{passage}\nafter {n}"), (n + 10, f"other\n\nstart {n}\n{passage}\nother end {n}")]
    rows += [(20, "same\nsame\nsame"), (21, "short\nown 21"), (22, "own 22\nshort")]
    found = {r.doc_id: r.text for r in without_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    expected = dict(rows) | {n + 10: f"other\n\nstart {n}\nother end {n}" for n in range(1, 6)}
    assert found == expected
