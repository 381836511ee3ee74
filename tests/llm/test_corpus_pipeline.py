"""Every stage of the corpus pipeline on small invented rows, and a whole run."""

import contextlib
import io
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline as pipeline
from roadwx.llm.wordpieces import tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts):
    return spark.createDataFrame([(i, text, "en", "s", None if text is None else len(text)) for i, text in texts], SCHEMA)


def left(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def words():
    rng = random.Random(9)
    return lambda n: [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.randrange(10**6)}" for _ in range(n)]


def test_language_stage_keeps_texts_with_letters_when_nothing_is_labelled(spark):
    docs = table(spark, [(1, "some words"), (2, None), (3, "12 34"), (4, "")]).drop("lang").selectExpr(
        "doc_id", "text", "CAST(NULL AS STRING) AS lang", "source", "n_chars")
    assert left(pipeline.in_a_language(spark, docs, "")) == [(1, "some words")]


def test_exact_copies_never_take_other_texts_along(spark):
    docs = table(spark, [(1, "a b"), (1, "only here"), (2, "a b"), (3, "twice"), (3, "twice"), (None, "x"), (None, "x"), (None, "y"), (5, None), (6, "")])
    got = left(pipeline.one_of_equal_texts(spark, docs, ""))
    assert got == sorted([(1, "only here"), (2, "a b"), (3, "twice"), (None, "x"), (None, "y"), (6, "")], key=str)


def test_near_copies_leave_one_document(spark, words):
    base = words(100)
    near, far = [*base[:-1], "changed"], words(100)
    docs = table(spark, [(1, " ".join(far)), (4, " ".join(base)), (7, " ".join(near)), (8, " ".join(far[::-1])), (8, " ".join(base)), (9, ""), (10, None)])
    got = pipeline.one_of_near_copies(spark, docs, "").collect()
    assert sorted(r.doc_id for r in got if set((r.text or "").split()) & set(base)) in ([4], [8]) and len(got) == 5


def test_repeated_passages_are_cut_once(spark, words):
    passage, own = words(60), words(20)
    docs = table(spark, [(1, " ".join(passage)), (2, " ".join(own + passage)), (3, " ".join(passage)), (4, ""), (5, None), (None, "no id")])
    cut = pipeline.without_repeated_passages(spark, docs, "")
    assert left(cut.selectExpr("doc_id", "trim(text) AS text")) == sorted([(1, " ".join(passage)), (2, " ".join(own)), (None, "no id")], key=str)
    assert all(r.n_chars == len(r.text) for r in cut.collect())
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        cut.select("*").explain()
    assert plan.getvalue().count("ArrowEvalPython") == 1


def test_packing_counts_tokens_and_keeps_texts(spark, words):
    library = Tokenizer.from_file(tokenizer_path())
    library.no_truncation()
    texts = [(1, "a few words, unlike tokens: 1234567"), (1, "another text"), (2, None), (3, " ".join(words(3000))), (None, "no id")]
    rows = pipeline.packed(spark, table(spark, texts), "").collect()
    tokens = {text or "": len(library.encode(text or "", add_special_tokens=False).ids) + 1 for _, text in texts}
    assert sum(r.n_tokens for r in rows) == sum(tokens.values())
    assert {r.text for r in rows if r.doc_start == 0} == set(tokens)
    assert all(r.n_tokens == tokens[r.text] for r in rows if r.text is not None and len(r.text) < 99)


def test_whole_run(spark, words, tmp_dir):
    english = "the quick brown fox and the lazy dog walk over to the river when it is warm and they rest there until the evening comes"
    passage = " ".join(words(70))
    texts = [(i, f"{english} {' '.join(words(40))}") for i in range(20)]
    texts += [(30, texts[3][1]), (31, f"{english} {passage}"), (32, f"{' '.join(words(30))} {english} {passage}"), (33, None), (34, "!?"), (33, "a text with the id of another")]
    table(spark, texts).write.parquet(f"{tmp_dir}/some/documents.parquet")
    found = {r.doc_id: r.text for r in pipeline.run(spark, f"{tmp_dir}/some").collect()}
    assert found.keys() == {*range(20), 30, 31, 32, 33} - {3}
    assert found[30] == texts[3][1] and passage in found[31] and passage not in found[32] and found[33].startswith("a text")
    table(spark, []).write.parquet(f"{tmp_dir}/none/documents.parquet")
    assert pipeline.run(spark, f"{tmp_dir}/none").count() == 0
