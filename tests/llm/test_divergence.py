"""Vocabulary differences between sources against a plain Python version, on small texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pytest

from shelfline.llm import divergence


def expected(rows, least, top):
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ([x or "" for x in row] for row in rows):
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        groups[lang].add(source)
        counts[lang, source].update(found)
        documents[lang].update(set(found))
    out = []
    for lang, sources in groups.items():
        terms = [t for t, n in documents[lang].items() if n >= least]
        share = lambda count, total: 1 + 1_000_000_000 * (count + 2) // (total + 2 * len(terms))
        total = {s: sum(counts[lang, s][t] for t in terms) for s in sources}
        measure = lambda p, q: (p - q) ** 2 // (p + q)
        for s in sources:
            p = {t: share(counts[lang, s][t], total[s]) for t in terms}
            pairs = [(sum(measure(p[t], share(counts[lang, o][t], total[o])) for t in terms), o) for o in sources if o != s]
            q = {t: share(sum(counts[lang, o][t] for o in sources), sum(total.values())) for t in terms}
            typical = [(measure(p[t], q[t]), t) for t in terms if counts[lang, s][t] and p[t] > q[t]]
            for part, found in (("pair", pairs), ("term", typical)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:top if part == "term" else None]
                out += [(lang, s, part, item, value, k) for k, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    words = ["sun", "Sun,", "(SUN)", "sun-dial", "dial", "x1y", "été", "Été", "世界", "a b", "9", "--", "rare", "KelvinK", "🎉"]
    rows = [(draw.choice(["en", "fr", None]), draw.choice(["a", "a", "b", "c", None]),
             draw.choice([" ", "\n", "\t ", "\x0b"]).join(draw.choices(words[:draw.randint(1, 15)], k=draw.randint(1, 12)))) for _ in range(150)]
    return rows + [("en", "empty", None), ("en", "blank", " \n"), ("lone", "a", "one"), ("lone", "b", None), ("en", "a", "sun " * 30_000), rows[0], rows[0]]


@pytest.mark.parametrize("least,cells", [(10, 1 << 21), (4, 20)])
def test_divergence_equals_plain_counting(spark, rows, monkeypatch, least, cells):
    monkeypatch.setattr(divergence, "COUNTED_BYTES", 100)
    monkeypatch.setattr(divergence, "CELLS", cells)
    documents = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, source string, text string, n int, chunk string").repartition(3)
    assert sorted(map(tuple, divergence.source_divergence(documents, least, 3).collect())) == expected(rows, least, 3)


def test_spread_over_spellings_decides_exactly(spark):
    """Ten documents hold 'sun', in two spellings; nine hold 'dial', some in both of its spellings."""
    texts = ["sun"] * 5 + ["sun!"] * 5 + ["dial dial!"] * 5 + ["dial!"] * 4
    documents = spark.createDataFrame([("en", "a", t) for t in texts], "lang string, source string, text string")
    assert [tuple(r) for r in divergence.term_counts(documents, 10).collect()] == [("en", "a", "sun", 10)]


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
