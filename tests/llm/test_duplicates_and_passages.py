"""Copies, near copies and repeated passages against brute force over small invented texts."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from roadwx.llm.duplicates import exact_copies
from roadwx.llm.hashing import window_hashes, word_hashes
from roadwx.llm.near_copies import near_copies
from roadwx.llm.passages import ANCHOR_WORDS, without_repeats
from roadwx.llm.texts import ASCII_LOWER, WORD

SCHEMA = "doc_id long, text string, key string, spans string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = [a + b for a in "abcdefghij" for b in ("ka", "LO", "mi.", "né")]

    def words(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    passage, base = words(60), words(120)
    texts = [None, "", " \n\t", "one", "One", "a b c d", "a b c d", "x " * 300]
    texts += [" ".join(words(rng.randint(1, 90))) for _ in range(40)]
    texts += [" ".join(words(rng.randint(0, 20)) + passage + words(rng.randint(0, 20))) for _ in range(12)]
    for _ in range(40):
        edited = list(base)
        for _ in range(rng.randint(0, 6)):
            edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
        texts.append(" ".join(edited))
    texts += texts[20:30] + [" ".join(base)] * 20
    rng.shuffle(texts)
    return [(i * 3, text, "k", "s") for i, text in enumerate(texts)]


def test_exact_copies(spark, rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    expected = {i: (max(group), len(group), i == max(group)) for group in groups.values() for i in group}
    for counters in (3, 1000):
        got = exact_copies(spark.createDataFrame(rows, SCHEMA).repartition(5), counters=counters).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == expected and len(got) == len(rows)


def test_near_copies(spark, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall((text or "").translate(ASCII_LOWER))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        changed = False
        for a in sets:
            for b in sets:
                if root[a] > root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a], changed = root[b], True
        if not changed:
            break
    got = near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), root[i]) for i in sets}


def test_near_copies_among_many_unlike_texts_of_one_template(spark):
    # Made-up form letters: of the 14 that share a form, only the last two are alike enough to link.
    rng = random.Random(3)

    def words(n):
        return "".join(f" w{rng.randrange(10**9)}" for _ in range(n))

    texts, expected = [], {}
    for first in range(0, 300 * 14, 14):
        form = words(113)
        texts += [(first + i, form + words(15 if i < 12 else 13)) for i in range(14)]
        expected |= {first + i: first + min(i, 12) for i in range(14)}
    got = near_copies(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == expected


def test_repeated_passages(spark, rows):
    seen, expected = set(), {}
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = [tuple(words[i:i + 50]) for i in range(len(words) - 49)]
        cut = {j for i, window in enumerate(windows) if window in seen for j in range(i, i + 50)}
        seen.update(windows)
        expected[doc_id] = (len(words), len(cut), [word for i, word in enumerate(words) if i not in cut])
    got = without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.cut.n_words, r.cut.n_removed, WORD.findall(r.cut.kept_text)) for r in got} == expected


def test_a_common_phrase_is_no_repeated_passage(spark):
    # Made-up texts that share one phrase. Of many phrases, the one of smallest hash marks all windows around it.
    rng = random.Random(6)
    phrases = [[f"p{rng.randrange(10**9)}" for _ in range(ANCHOR_WORDS)] for _ in range(20_000)]
    words, begins = word_hashes(pa.array([" ".join(phrase) for phrase in phrases]))
    phrase = phrases[window_hashes(words, ANCHOR_WORDS)[begins[:-1]].argmin()]

    def around():
        return [f"w{rng.randrange(10**9)}" for _ in range(34)]

    texts = [(i, " ".join(around() + phrase + around())) for i in range(12_000)]
    cut = without_repeats(spark.createDataFrame(texts, "doc_id long, text string"))
    assert cut.where("cut.n_removed > 0 OR cut.kept_text != text OR cut.n_words != 84").isEmpty()


@pytest.mark.parametrize("operator", [exact_copies, near_copies, without_repeats])
def test_empty_tables_null_ids_and_repeated_rows(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
    odd = [(None, "a b", "", ""), (None, None, None, None), (1, "a b", "", ""), (1, "a b", "", "")]
    assert operator(spark.createDataFrame(odd, SCHEMA)).count() == 4
