"""Quality rules: word counts, repetition and how well a text compresses."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from roadwx.llm.texts import WORD, by_batch, documents, text_rows

#: Permitted bytes per compressed byte, by length in bytes: below the first bound a text is
#: too noisy or scrambled, above the second too repetitive. Short texts compress less.
RATIO_BANDS = (
    (128, 0.0, 2.2),
    (512, 1.0, 2.8),
    (2048, 1.3, 3.5),
    (8192, 1.6, 4.5),
    (32768, 1.8, 5.5),
    (float("inf"), 1.9, 6.5),
)
CHUNK_BYTES = 4096
#: A text fails when more than this share of its bytes is in chunks outside the band of their length.
BAD_CHUNK_SHARE = 0.25
LEVEL = 3

SYMBOLS = re.compile(r"[#*$%&|<>]+")
QUALITY_COLUMNS = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, compression_ratio double, bad_chunk_share double"
)


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Judge every text by word counts and by zstandard ratios of the whole and of fixed chunks.

    ``base_failed``: fewer than 50 words, or over half of the words lie in three-word windows
    found twice or more. ``kept`` is false for these, and for texts whose whole-document ratio
    leaves the band of their length or with too many such chunks. A null or empty text has no
    words and fails; its ratio is 0. Repeated rows are judged alike. The id must be a whole number.
    """
    judged = by_batch(text_rows(docs, id_col, text_col), judge_batches, QUALITY_COLUMNS)
    return judged.withColumnRenamed("doc_id", id_col)


def repeated_words(words: list[str]) -> int:
    """Words covered by three-word windows that occur twice or more, first occurrences included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    covered = free = 0
    for at, window in enumerate(windows):
        if seen[window] > 1:
            covered += at + 3 - max(at, free)
            free = at + 3
    return covered


def repeated_lines(text: str) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(lines) - len(set(lines))


def outside_band(size: int, compressed: int) -> bool:
    ratio = size / compressed
    low, high = next((low, high) for bound, low, high in RATIO_BANDS if size < bound)
    return not low <= ratio <= high


def compression_verdict(data: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """Whole-text ratio, share of bytes in chunks outside their band, and whether the text passes."""
    if not data:
        return 0.0, 0.0, False
    whole = len(compressor.compress(data))
    chunks = [data[at:at + CHUNK_BYTES] for at in range(0, len(data), CHUNK_BYTES)] if len(data) > CHUNK_BYTES else []
    share = sum(len(chunk) for chunk in chunks if outside_band(len(chunk), len(compressor.compress(chunk)))) / len(data)
    return len(data) / whole, share, not outside_band(len(data), whole) and share <= BAD_CHUNK_SHARE


def judge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    for batch in batches:
        out = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = WORD.findall(text)
            repeats = repeated_words(words)
            failed = len(words) < 50 or 100 * repeats > 50 * len(words)
            ratio, share, passes = compression_verdict(text.encode(), compressor)
            out.append((doc_id, len(words), sum(map(len, words)), sum(map(len, SYMBOLS.findall(text))),
                        repeated_lines(text), repeats, failed, passes and not failed, ratio, share))
        kinds = (*[pa.int64()] * 6, pa.bool_(), pa.bool_(), pa.float64(), pa.float64())
        names = [column.split()[0] for column in QUALITY_COLUMNS.split(", ")]
        yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*out), kinds)], names)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts and the compression verdict of every document."""
    return quality_rules(documents(spark, folder))
