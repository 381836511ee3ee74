"""Best-fit packing of documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwx.llm.texts import by_batch, documents, text_rows
from roadwx.llm.token_files import library_encoder
from roadwx.llm.wordpieces import TOKEN_BYTES, tokenizer_path

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
#: Attention makes long sequences dearer: a sequence of this length costs twice as much a token.
ATTENTION_SCALE = 32768
#: Documents that are packed together; bounds a task's memory, not the result.
BLOCK_ROWS = 50_000

PACKED = (
    "sequence_id long, sequence_length int, sequence_offset int, doc_id long, doc_start long, n_tokens int"
)


def pack_sequences(
    lengths: DataFrame, id_col: str = "doc_id", length_col: str = "n_tokens",
    sizes: tuple[int, ...] = SEQUENCE_LENGTHS,
) -> DataFrame:
    """Place every document in sequences whose length is one of ``sizes``.

    A document longer than the largest size is cut into full sequences and a rest. Each sequence
    starts with the longest piece left and takes the longest ones that still fit. This is tried
    for every size that holds the first piece, with the pieces really left, and the size of least
    cost for each token held is kept.
    Tasks pack their own rows in blocks, so nothing is shuffled.

    One row per piece: ``sequence_id``, ``sequence_length``, ``sequence_offset``, ``id_col``,
    ``doc_start`` (first token of the piece in its document) and ``n_tokens``. The pieces of a
    document cover it exactly. A null or non-positive length gives no piece; repeated rows
    are packed each for itself.
    """
    sizes = tuple(sorted(sizes))
    rows = lengths.select(lengths[id_col].cast("long").alias("doc_id"), lengths[length_col].cast("long").alias("n"))
    packed = by_batch(rows.where("n > 0"), lambda batches: pack_batches(batches, sizes), PACKED)
    return packed.withColumnRenamed("doc_id", id_col)


def sequence_cost(size: int) -> float:
    return size * (1 + size / ATTENTION_SCALE)


def best_filling(size: int, lengths: list[int], left: dict[int, list[int]]) -> tuple[int, list[tuple[int, int]]]:
    """Tokens held, and (length, pieces) taken, when a sequence takes the longest piece that fits until none does."""
    room, taken = size, []
    at = bisect_right(lengths, room)
    while at:
        length = lengths[at - 1]
        count = min(len(left[length]), room // length)
        taken.append((length, count))
        room -= count * length
        at = bisect_right(lengths, room, 0, at - 1)
    return size - room, taken


def pack(pieces: list[int], sizes: tuple[int, ...]) -> list[tuple[int, int, list[int]]]:
    """(size, tokens held, piece indexes) of each sequence for pieces no longer than the largest size."""
    left: dict[int, list[int]] = {}
    for at in reversed(range(len(pieces))):
        left.setdefault(pieces[at], []).append(at)
    lengths = sorted(left)
    bins = []
    while lengths:
        choices = []
        for size in sizes[bisect_left(sizes, lengths[-1]):]:
            used, taken = best_filling(size, lengths, left)
            fitting = sizes[bisect_left(sizes, used)]
            choices.append((sequence_cost(fitting) / used, fitting, used, taken))
        _, size, used, taken = min(choices)
        held = []
        for length, count in taken:
            held += [left[length].pop() for _ in range(count)]
            if not left[length]:
                del lengths[bisect_left(lengths, length)]
        bins.append((size, used, held))
    return bins


def cut(length: int, largest: int) -> list[tuple[int, int]]:
    """(start, tokens) of the pieces of one document."""
    return [(start, min(largest, length - start)) for start in range(0, length, largest)]


def pack_batches(batches: Iterator[pa.RecordBatch], sizes: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    next_id = TaskContext.get().partitionId() << 40
    names = [column.split()[0] for column in PACKED.split(", ")]

    def packed(block: list[tuple[int, int, int]]) -> pa.RecordBatch:
        nonlocal next_id
        out = []
        for size, _, held in pack([piece[2] for piece in block], sizes):
            offset = 0
            for doc_id, start, tokens in (block[at] for at in held):
                out.append((next_id, size, offset, doc_id, start, tokens))
                offset += tokens
            next_id += 1
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32())
        return pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*out), kinds)], names)

    block: list[tuple[int, int, int]] = []
    for batch in batches:
        for doc_id, length in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            block += [(doc_id, start, tokens) for start, tokens in cut(length, sizes[-1])]
            if len(block) >= BLOCK_ROWS:
                yield packed(block)
                block = []
    if block:
        yield packed(block)


def length_batches(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    """Count tokens. Words met on the way are forgotten in the end, as later steps need the worker's memory."""
    encoder = library_encoder(tokenizer)
    try:
        for batch in batches:
            lengths = [len(ids) // TOKEN_BYTES + 1 for ids in encoder.encode(batch.column(1).to_pylist())]
            yield pa.record_batch([batch.column(0), pa.array(lengths, pa.int64())], ["doc_id", "n_tokens"])
    finally:
        encoder.forget()


def token_lengths(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of each document, by the vocabulary file ``tokenizer``, with one end mark."""
    rows = text_rows(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    counted = by_batch(rows, lambda batches: length_batches(batches, tokenizer), "doc_id long, n_tokens long")
    return counted.withColumnRenamed("doc_id", id_col)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into training sequences."""
    return pack_sequences(token_lengths(documents(spark, folder), tokenizer_path()))
