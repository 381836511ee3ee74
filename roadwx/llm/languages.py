"""Language identification: each text as a mixture of languages, fitted by expectation-maximisation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwx.llm.hashing import scramble
from roadwx.llm.texts import by_batch, documents, text_rows, training_rows

#: Letter trigrams are hashed into this many buckets; a model holds one number per bucket and language.
BUCKETS = 1 << 15
UNDETERMINED = "und"
ROUNDS = 12
#: Log-likelihood that a further language must add for each log of the text's length. Trigrams
#: overlap and so repeat evidence, hence more than the usual half.
PENALTY = 3.0
FOLDS, HELD_OUT = 4, 2


def letter_trigrams(text: str) -> np.ndarray:
    """Buckets of all trigrams that hold a letter; all else counts as a blank."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    ascii_other = (codes < 128) & ((codes < 97) | (codes > 122))
    codes[ascii_other] = 32
    middle = ~ascii_other[1:-1]
    mixed = (codes[:-2] << np.uint64(42)) ^ (codes[1:-1] << np.uint64(21)) ^ codes[2:]
    return (scramble(mixed[middle]) >> np.uint64(49)).astype(np.int64)


def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            own = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            own += np.bincount(letter_trigrams(text), minlength=BUCKETS)
    for lang, own in counts.items():
        used = np.flatnonzero(own)
        yield pa.record_batch([pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(own[used])],
                              ["lang", "bucket", "seen"])


def learn_languages(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text") -> tuple[list[str], np.ndarray]:
    """Languages in name order and their trigram probabilities, from all rows that have a label.

    Tasks count trigrams by language; only the sums, at most ``BUCKETS`` numbers a language, reach the driver.
    """
    rows = labelled.select(labelled[lang_col].alias("lang"), labelled[text_col].alias("text")).dropna()
    sums = by_batch(rows, count_trigrams, "lang string, bucket int, seen long").groupBy("lang", "bucket").agg(F.sum("seen").alias("seen"))
    table = sums.toArrow().to_pydict()
    languages = sorted(set(table["lang"]))
    counts = np.full((len(languages), BUCKETS), 0.5)
    counts[[languages.index(lang) for lang in table["lang"]], table["bucket"]] += table["seen"]
    return languages, counts / counts.sum(axis=1, keepdims=True)


def fit_mixture(chances: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, float]:
    """Proportions of the languages (rows of ``chances``) and the log-likelihood they reach."""
    shares = np.full(len(chances), 1 / len(chances))
    if len(chances) > 1:
        for _ in range(ROUNDS):
            shares = shares * (chances @ (seen / (shares @ chances))) / seen.sum()
    return shares, float(seen @ np.log(shares @ chances))


def identify(text: str, probabilities: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Languages of a text by falling share, and their shares; none for a text without letters."""
    if not len(probabilities) or not any(map(str.isalpha, text)):
        return [], np.empty(0)
    found = np.bincount(letter_trigrams(text), minlength=BUCKETS)
    used = np.flatnonzero(found)
    seen, chances = found[used].astype(float), probabilities[:, used]
    order = np.argsort(-fit_mixture(chances, seen)[0], kind="stable")
    single = np.argmax(np.log(chances) @ seen)
    chosen, (shares, best) = [int(single)], fit_mixture(chances[[single]], seen)
    for size in range(2, len(order) + 1):
        trial = fit_mixture(chances[order[:size]], seen)
        if trial[1] - best <= PENALTY * np.log(seen.sum() + 1):
            break
        chosen, (shares, best) = [int(i) for i in order[:size]], trial
    ranked = np.argsort(-shares, kind="stable")
    return [chosen[i] for i in ranked], shares[ranked]


def identify_languages(
    docs: DataFrame, languages: list[str], probabilities: np.ndarray, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The set of languages that explains each text best, each with its share of the text.

    Expectation-maximisation estimates the shares of all languages from trigram likelihoods. Then
    languages join the set by falling share while the likelihood gain exceeds a penalty.
    Returns ``id_col``, ``lang_pred`` (largest share), ``score`` (that share, 0 to 1) and ``languages``
    (name and share). A text that is null or has no letter, or a model without languages, gives ``und``,
    score 0 and no languages. Repeated rows get equal answers.
    """
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [identify(text, probabilities) for text in batch.column(1).to_pylist()]
            yield pa.record_batch([
                batch.column(0),
                pa.array([languages[own[0]] if own else UNDETERMINED for own, _ in found], pa.string()),
                pa.array([min(1.0, float(shares[0])) if own else 0.0 for own, shares in found], pa.float64()),
                pa.array([[(languages[i], float(share)) for i, share in zip(own, shares)] for own, shares in found],
                         pa.map_(pa.string(), pa.float64())),
            ], ["doc_id", "lang_pred", "score", "languages"])

    rows = text_rows(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    found = by_batch(rows, answer, "doc_id long, lang_pred string, score double, languages map<string, double>")
    return found.withColumnRenamed("doc_id", id_col)


def main_language(text: Column, languages: list[str], probabilities: np.ndarray) -> Column:
    """The language with the largest share of a text, ``und`` for none, as a column expression."""
    def answer(texts: pa.Array) -> pa.Array:
        found = (identify(text or "", probabilities)[0] for text in texts.to_pylist())
        return pa.array([languages[own[0]] if own else UNDETERMINED for own in found], pa.string())

    return F.arrow_udf(answer, "string")(text)


def held_out(id_col: Column) -> Column:
    return ~training_rows(id_col, FOLDS, HELD_OUT)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    docs = documents(spark, folder)
    model = learn_languages(docs.where(~held_out(docs.doc_id)))
    found = identify_languages(docs, *model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "languages")
