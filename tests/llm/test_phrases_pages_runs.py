"""Collocations, main text and periodic runs against brute force on small built rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from footfall.llm import collocations as mining
from footfall.llm import periodic_runs as periodic
from footfall.llm.collocations import collocations
from footfall.llm.main_text import main_texts, page_blocks
from footfall.llm.periodic_runs import periodic_runs, run_summaries, runs_of


def _brute_phrases(rows, least):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        plain = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", plain):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        scored = []
        for phrase, a in f.items():
            around = [b for longer, b in f.items() if len(longer) == 3 and b >= least and phrase in (longer[:2], longer[1:])]
            if len(phrase) > 1 and a >= least and not any(100 * b >= 50 * a for b in around):
                score, k = min((1000000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        found += [(lang, rank, p.decode(), -a, left, right, n[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(scored), 1)]
    return found


@pytest.mark.parametrize("frequent", [500, 5])
def test_phrases_equal_brute_force(spark, odd_docs, no_docs, monkeypatch, frequent):
    monkeypatch.setattr(mining, "FREQUENT", frequent)
    monkeypatch.setattr(mining, "BLOCK_WORDS", 300)
    random.seed(3)
    words = ["New", "york", "the", "of", "ΑΣ", "naïve", "city\x00", "new"]  # made-up texts of few words
    rows = [(random.choice(["en", "de", None]), "".join(random.choice(words) + random.choice([" ", " ", "\t ", ", ", "\n", " ", "  "]) for _ in range(40))) for _ in range(120)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, lang string, text string")
    found = [tuple(row) for row in collocations(docs, least=6, best=10**6).collect()]
    assert found and sorted(found) == sorted(_brute_phrases(rows, 6))
    assert {r.lang for r in collocations(odd_docs).collect()} <= {"en", "fr", "und"} and collocations(no_docs).count() == 0


def test_blocks_of_a_page():
    page = ("<html><head><title>t</title><style>p{}</style></head><body class='has-sidebar'><nav><a>Home</a></nav><div class='cookieNotice'>We use cookies</div>"
            "<article><header><h1>A &amp; B</h1></header><p>one <b>two</b>three<br>four<p>five<!-- no --><script>if (a<b) '</p>'</script><div class='ad'>buy</div>"
            "<section id='comments'><p>nice</section></article><footer>&copy;</footer>")  # made-up page
    assert page_blocks(page) == ["A & B", "one twothree four", "five"]
    assert page_blocks("") == [] and page_blocks("1 < 2 &#233; <b") == ["1 < 2 é"] and page_blocks("<p>a<p>b<td>c</table>d") == ["a", "b cd"]


def test_text_that_a_host_repeats_goes(spark):
    random.seed(4)
    prose = lambda n: " ".join(f"w{random.randrange(900)}" for _ in range(n))  # made-up words
    own = {i: prose(40) for i in range(12)}
    page = "<div><span>Our daily offers</span><p>Start here today now</p></div><div><p>{}</p></div><div>All rights are with us</div>"
    rows = [(i, f"https://a.example/{i}", page.format(text)) for i, text in own.items()]
    rows += [(20, "https://b.example/", page.format("alone")), (21, None, None), (22, "https://a.example/22", page.format(own[0])), (23, "x", "")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "page_id long, url string, html string, text int")
    found = {r.page_id: r.text for r in main_texts(docs).collect()}
    assert {i: found[i] for i in own} == own and found[22] == own[0]
    assert found[20] == "Our daily offers\nStart here today now\nalone\nAll rights are with us" and found[21] == "" == found[23]
    assert main_texts(docs.limit(0)).count() == 0


def _brute_runs(words, exponent, shortest):
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if i - start >= period:
                    runs.setdefault((start, i + period), period)
                start = i + 1
    return sorted(((s, e - s, p) for (s, e), p in runs.items() if e - s >= max(shortest, exponent * p)), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("stretch", [40, 1 << 18])
def test_runs_equal_brute_force(monkeypatch, stretch):
    monkeypatch.setattr(periodic, "STRETCH", stretch)
    random.seed(1)
    for _ in range(60):
        group = []
        for _ in range(3):
            words = [b"%d" % random.randrange(random.choice((1, 2, 6))) for _ in range(random.randrange(60))]
            group.append(words[:20] + words[:random.randrange(1, 12)] * random.randrange(6) + words[20:])
        for exponent, shortest in ((4, 6), (2, 2)):
            assert runs_of(group, exponent, shortest) == [_brute_runs(words, exponent, shortest) for words in group]


def test_texts_lose_their_repeats(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(1, "x " + "a b " * 5 + "y\tz"), (2, "no no no no no"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert [tuple(run) for run in found[1].runs] == [(1, 10, 2)] and found[1].text == "x a b y z" and found[2].runs == [] == found[3].runs
    sums = {r.doc_id: r for r in run_summaries(docs).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(sums[1]) == (1, 1, 1, 10, 2, 5000, digest("1,10,2\n"), digest("x a b y z"))
    assert tuple(sums[3]) == (3, 0, None, None, None, None, digest(""), digest(""))
    assert periodic_runs(odd_docs).where("doc_id = 9").first().text == "naïve café 日本" and periodic_runs(no_docs).count() == 0
