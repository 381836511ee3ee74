"""Token ids in Parquet: documents in id order, laid out for reading single documents or columns."""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwx.llm.texts import by_batch, documents, text_rows
from roadwx.llm.wordpieces import WordEncoder, id_lists, read_vocabulary, tokenizer_path
from roadwx.session import scratch_dir

END_ID = 2
#: Ids come from a small vocabulary, so a dictionary packs them into its bit width. Ascending
#: columns are delta encoded. Small row groups and pages let a reader skip by statistics.
LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#part_start": "false",
}
STORED = "doc_id long, part int, part_start long, n_tokens int, token_ids array<int>"


@lru_cache(maxsize=1)
def library_encoder(path: str) -> WordEncoder:
    """Encodes single pieces with the tokenizers library; splitting into words is done once outside."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer, models, pre_tokenizers

    model, special = read_vocabulary(path)
    tokenizer = Tokenizer(models.BPE(
        vocab=model["vocab"], merges=[tuple(pair) for pair in model["merges"]],
        end_of_word_suffix=model["end_of_word_suffix"], cache_capacity=0))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def encode_piece(piece: str) -> bytes:
        return array("I", tokenizer.encode_batch_fast([piece], add_special_tokens=False)[0].ids).tobytes()

    return WordEncoder(encode_piece, special)


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text, end each with ``end_id`` and write the ids in ascending id order.

    ``path`` must not exist yet. A null or empty text holds the end id alone; null ids come first,
    and rows that share an id are ordered by text. Each file notes its place (``part``) and
    each row the ids before it in that file, so global positions need no second pass over the ids.
    """
    end = np.uint32(end_id).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = library_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            encoded = [ids + end for ids in encoder.encode(batch.column(1).to_pylist())]
            counts = np.array([len(ids) // 4 for ids in encoded], np.int64)
            starts = start + np.cumsum(counts) - counts
            start += int(counts.sum())
            yield pa.record_batch(
                [batch.column(0), pa.array(np.full(len(counts), part, np.int32)), pa.array(starts),
                 pa.array(counts.astype(np.int32)), id_lists(encoded)],
                ["doc_id", "part", "part_start", "n_tokens", "token_ids"])

    rows = text_rows(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    by_batch(ordered, encode, STORED).write.options(**LAYOUT).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``token_ids``.

    Filters on ``doc_id`` skip row groups and pages; without ``token_ids`` only the small columns are read.
    """
    stored = spark.read.schema(STORED).parquet(path)
    sizes = stored.groupBy("part").agg(F.sum("n_tokens").alias("size")).collect()
    before, offsets = 0, []
    for part, size in sorted(sizes):
        offsets.append((part, before))
        before += size
    offsets = spark.createDataFrame(offsets, "part int, before long")
    return stored.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"),
        F.col("n_tokens").cast("long").alias("n_tokens"), "token_ids")


def id_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the id lists by the crc32 of their little-endian 32-bit form."""
    for batch in batches:
        lists = batch.column(3)
        values, at = lists.values.to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(at[:-1], at[1:])]
        yield pa.record_batch([*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def stored_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids, read the files back and give each document's place and checksum."""
    path = scratch_dir(spark, "token-files") + "/tokens"
    write_tokens(documents(spark, folder), path, tokenizer_path())
    return by_batch(read_tokens(spark, path), id_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
