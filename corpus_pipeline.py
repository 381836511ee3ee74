"""Turns a table of raw documents into packed training sequences, one stored stage after another.

All stages but the last take and return the columns of the documents table. They decide on rows, not on ids, so a
text is never lost because another one has the same id. Null texts count as empty; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwx.llm.duplicates import exact_copies
from roadwx.llm.languages import UNDETERMINED, learn_languages, main_language
from roadwx.llm.near_copies import near_copies
from roadwx.llm.packing import pack_sequences, token_lengths
from roadwx.llm.passages import without_repeats
from roadwx.llm.texts import documents, with_row_keys
from roadwx.llm.wordpieces import tokenizer_path
from roadwx.session import configure, ship_package, stored

#: Number of a row within a stage.
ROW = "__row"


def in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a recognisable language; those without text or letters go, repeated rows stay.

    Without any labelled document there is no language to recognise, so all texts with letters stay.
    """
    configure(spark)
    ship_package(spark)
    languages, probabilities = learn_languages(docs)
    if not languages:
        return docs.where(docs.text.rlike(r"\p{L}"))
    return docs.where(main_language(docs.text, languages, probabilities) != UNDETERMINED)


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    return rows.join(dropped.select(ROW), ROW, "left_anti").drop(ROW)


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of identical texts, the document with the largest id. Null and empty texts are identical.

    Of repeated rows one is left. Where rows share an id or have none, any one of a group stays.
    """
    rows = with_row_keys(docs, ROW)
    return without(rows, exact_copies(rows, ROW).where("NOT kept"))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id.

    Texts without words are near nothing and stay. Of repeated rows one is left. Where rows share an id or
    have none, any one of a group stays.
    """
    rows = with_row_keys(docs, ROW)
    return without(rows, near_copies(rows, ROW).where(f"{ROW} != component_id"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those with nothing left go, as do texts without words.

    Rows that share an id count as one document, and rows without an id stay whole.
    """
    cut = without_repeats(docs, result="__cut").where("__cut.n_removed < __cut.n_words")
    changed = F.col("__cut.n_removed") > 0
    return cut.withColumns({
        "text": F.when(changed, F.col("__cut.kept_text")).otherwise(F.col("text")),
        "n_chars": F.when(changed, F.length("__cut.kept_text").cast("long")).otherwise(F.col("n_chars")),
    }).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's place in the training sequences, in tokens, and its cleaned text.

    A document in several pieces has its text in the first one. An empty text is one token, its end mark. Of
    repeated rows one is left.
    """
    rows = with_row_keys(docs, ROW)
    pieces = pack_sequences(token_lengths(rows, tokenizer_path(), ROW), ROW)
    return pieces.join(rows.select(ROW, "doc_id", "text"), ROW).select(
        "sequence_id", "sequence_length", "sequence_offset", "doc_id", "doc_start", "n_tokens",
        F.when(F.col("doc_start") == 0, F.coalesce("text", F.lit(""))).alias("text"))


STAGES = [
    ("language", in_a_language),
    ("exact copies", one_of_equal_texts),
    ("near copies", one_of_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, storing each result before the next stage."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
