"""Differences between sources against brute force over small invented rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from roadwx.llm import source_audit
from roadwx.llm.source_audit import share, source_divergences

SCHEMA = "doc_id long, text string, lang string, source string, term string, count long, total string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, top):
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    found = []
    for lang in {group[0] for group in counts}:
        kept = [term for term, docs in holders[lang].items() if docs >= 3]
        sources = {group[1]: counts[group] for group in counts if group[0] == lang}
        whole = sum(sources.values(), Counter())

        def shares(count):
            total = sum(count[term] for term in kept) + len(kept)
            return {term: 1 + 10**9 * (count[term] + 1) // total for term in kept}

        q = shares(whole)
        for source, count in sources.items():
            p = shares(count)
            pairs = {other: sum((p[t] - r[t]) ** 2 // r[t] for t in kept) for other in sources if other != source for r in [shares(sources[other])]}
            terms = {t: (p[t] - q[t]) ** 2 // q[t] for t in kept if count[t] and p[t] > q[t]}
            for part, values, limit in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(values.items(), key=lambda pair: (-pair[1], pair[0].encode()))[:limit]
                found += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ordered, 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    vocabulary = [a + b for a in "abcdeéßЖ" for b in ("ka", "LO", "mi", "né", "")]

    def text():
        return "".join(rng.choice(vocabulary[rng.randrange(20):]) + rng.choice(" .,1-_\n@[`") for _ in range(rng.randint(0, 60)))

    rows = [(i, text(), ["en", "de", "en", None][i % 4], f"s{min(i % 9, i % 7)}", "t", 1, "x") for i in range(150)]
    rows += [(200, None, "en", None, None, None, None), (201, "alone here", "fr", "only", "t", 1, "x"), (202, "", "fr", "", "t", 1, "x"),
             (203, "word " * 3000, "de", "s1", "t", 1, "x")]
    return rows + rows[:10]


@pytest.mark.parametrize("slice_terms", [4, 1000])
def test_source_divergences(spark, rows, monkeypatch, slice_terms):
    monkeypatch.setattr(source_audit, "SLICE_TERMS", slice_terms)
    got = source_divergences(spark.createDataFrame(rows, SCHEMA).repartition(3), top_terms=12)
    assert sorted(map(tuple, got.collect())) == expected(rows, 12)


def test_no_documents(spark):
    assert source_divergences(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_of_huge_counts_are_exact():
    count, total = np.array([0, 8 * 10**12, 10**15]), np.array([7, 9 * 10**12, 10**15 + 3])
    assert share(count, total).tolist() == [1 + 10**9 * (int(c) + 1) // int(t) for c, t in zip(count, total)]
