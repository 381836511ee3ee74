"""Near duplicates by min-max hashing against brute force over small invented texts."""

import random

import pytest

from roadwx.llm.minmax_copies import minmax_copies
from roadwx.llm.texts import ASCII_LOWER, WORD

SCHEMA = "doc_id long, text string, band string, root string, a string"


def shingles(text):
    words = WORD.findall((text or "").translate(ASCII_LOWER))
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def components(sets):
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in sets}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    vocabulary = [a + b for a in "abcdefghij" for b in ("ka", "LO", "mi.", "né")]

    def words(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    texts = [None, "", " \n\t", "one", "One", "a b", "A b", "a b c", "a b c d", "x " * 3000]
    texts += [" ".join(words(rng.randint(1, 90))) for _ in range(40)]
    for length in (12, 40, 150, 150, 900):
        base = words(length)
        for _ in range(25):
            edited = list(base)
            for _ in range(rng.randint(0, 1 + length // 25)):
                edited[rng.randrange(length)] = rng.choice(vocabulary)
            texts.append(" ".join(edited[:length - rng.randint(0, length // 12)]))
        texts += [" ".join(base)] * 20
    rng.shuffle(texts)
    return texts


def test_near_duplicates(spark, texts):
    rows = [(i * 3, text, "b", "r", "a") for i, text in enumerate(texts)]
    sets = {doc_id: shingles(text) for doc_id, text, *_ in rows}
    roots = components(sets)
    got = minmax_copies(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, got)) == [(i, len(sets[i]), roots[i], roots[i] == i) for i in sorted(sets)]


def test_null_and_repeated_ids(spark):
    text = "the same few words in a row"
    rows = [(None, text), (None, None), (4, text), (4, text), (4, "other words that share an id"), (9, "other words that share an id"), (2, None)]
    got = minmax_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(None, 5, None, True), (None, 0, None, True), (4, 5, 4, True), (4, 5, 4, True), (4, 4, 4, True), (9, 4, 4, False), (2, 0, 2, True)]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_no_documents(spark):
    assert minmax_copies(spark.createDataFrame([], SCHEMA)).count() == 0
