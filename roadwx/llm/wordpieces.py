"""Byte-pair encoding of whole texts with a word-level vocabulary, and decoding.

Works with vocabularies whose words lose their case and white space before merging and
whose last symbol carries an end-of-word mark. Since no merge crosses white space, each
distinct word is encoded once per worker and reused.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwx.llm.texts import by_batch, documents, text_rows

TOKENIZER_FILE = "word_bpe_49k.json"
#: Encoders return ids as bytes; each id takes so many.
TOKEN_BYTES = 4
#: Words after which a worker sets its memory aside for a new one; bounds memory, not the result.
REMEMBERED_WORDS = 600_000

PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
WHITE_SPACE = regex.compile(r"\p{White_Space}+")
#: str.split() cuts at these too, although they aren't white space in Unicode.
SEPARATOR_CONTROLS = regex.compile("[\x1c-\x1f]")


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def normal_words(text: str) -> list[str]:
    """Words of a text after canonical composition and lower-casing character by character."""
    text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
    return WHITE_SPACE.split(text) if SEPARATOR_CONTROLS.search(text) else text.split()


def pieces_of(word: str) -> list[str]:
    """Runs of letters, single digits, contractions and runs of other characters, in order."""
    if word.isalpha():
        return [word]
    if word[-1] in ".,;:!?" and word[:-1].isalpha():
        return [word[:-1], word[-1]]
    return PIECE.findall(word)


class KnownWords(dict):
    """Ids of words as bytes of 32-bit numbers, worked out when a word is first asked for."""

    def __init__(self, encode_piece: Callable[[str], bytes], older: dict[str, bytes]):
        super().__init__()
        self.encode_piece = encode_piece
        self.older = older

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            pieces = pieces_of(word) if word else []
            ids = self.encode_piece(word) if pieces == [word] else b"".join([self[piece] for piece in pieces])
        self[word] = ids
        return ids


class WordEncoder:
    """Turns texts into ids, as bytes of 32-bit numbers, through an encoder of single pieces.

    The last REMEMBERED_WORDS words are kept, and older ones as long as they come up again.
    """

    def __init__(self, encode_piece: Callable[[str], bytes], special: dict[str, int]):
        self.encode_piece = encode_piece
        self.special = {token: np.uint32(token_id).tobytes() for token, token_id in special.items()}
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.forget()

    def forget(self) -> None:
        """Give back the memory that known words take."""
        self.known = KnownWords(self.encode_piece, {})
        pa.default_memory_pool().release_unused()

    def encode_plain(self, text: str) -> bytes:
        return b"".join(map(self.known.__getitem__, normal_words(text)))

    def encode_text(self, text: str) -> bytes:
        """Ids of a text. A special token counts only where it is spelled exactly, capitals included."""
        if not any(token in text for token in self.special):
            return self.encode_plain(text)
        return b"".join([self.special.get(part) or self.encode_plain(part) for part in self.splitter.split(text)])

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED_WORDS:
            self.known = KnownWords(self.encode_piece, dict(self.known))
        return [self.encode_text(text) for text in texts]


def byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else 256 and up."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(byte if byte in plain else next(spare)) for byte in range(256)]


class PairMerger:
    """Merges the byte symbols of a piece, always the pair of lowest rank and then the leftmost."""

    def __init__(self, vocab: dict[str, int], merges: list, suffix: str):
        letters = byte_letters()
        self.inner = [vocab[letter] for letter in letters]
        self.last = [vocab[letter + suffix] for letter in letters]
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [vocab[a + b] for a, b in merges]

    def merge(self, piece: str) -> list[int]:
        """Ids of a piece. The queue keeps outdated pairs; they are skipped when they come up.

        A queue entry is one number, the rank of a pair above the position of its left symbol.
        """
        ranks, data = self.ranks, piece.encode()
        ids = [self.inner[byte] for byte in data]
        ids[-1] = self.last[data[-1]]
        end = len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        queue = [ranks[pair] << 32 | at for at, pair in enumerate(zip(ids, ids[1:])) if pair in ranks]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            rank, left = entry >> 32, entry & 0xFFFFFFFF
            right = after[left]
            if right == end or ranks.get((ids[left], ids[right])) != rank:
                continue
            ids[left], ids[right] = self.merged[rank], -1
            after[left] = right = after[right]
            if right < end:
                before[right] = left
                if (pair := (ids[left], ids[right])) in ranks:
                    heappush(queue, ranks[pair] << 32 | left)
            left = before[left]
            if left >= 0 and (pair := (ids[left], ids[after[left]])) in ranks:
                heappush(queue, ranks[pair] << 32 | left)
        return [token for token in ids if token >= 0]

    def encode_piece(self, piece: str) -> bytes:
        return array("I", self.merge(piece)).tobytes()


@lru_cache(maxsize=1)
def read_vocabulary(path: str) -> tuple[dict, dict[str, int]]:
    """The merge model of a vocabulary file and its special tokens."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    return content["model"], {token["content"]: token["id"] for token in content["added_tokens"]}


@lru_cache(maxsize=1)
def merging_encoder(path: str) -> WordEncoder:
    model, special = read_vocabulary(path)
    merger = PairMerger(model["vocab"], model["merges"], model["end_of_word_suffix"])
    return WordEncoder(merger.encode_piece, special)


@lru_cache(maxsize=1)
def token_strings(path: str) -> list[str]:
    model, special = read_vocabulary(path)
    strings = {token_id: token for token, token_id in (model["vocab"] | special).items()}
    return [strings.get(token_id, "") for token_id in range(max(strings) + 1)]


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """An Arrow list column from the ids' bytes, without a Python object per id."""
    offsets = np.cumsum([0, *map(len, encoded)]) // 4
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text by byte-pair merging; no special tokens are added.

    ``tokenizer`` is the path of the vocabulary file on every machine. Special tokens that a
    text spells out get their own ids. Returns ``id_col`` and ``token_ids`` (array<int>), one row
    per input row. A null or empty text has no ids. The id must be a whole number.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = merging_encoder(tokenizer)
        for batch in batches:
            ids = id_lists(encoder.encode(batch.column(1).to_pylist()))
            yield pa.record_batch([batch.column(0), ids], ["doc_id", "token_ids"])

    rows = text_rows(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    return by_batch(rows, encode, "doc_id long, token_ids array<int>").withColumnRenamed("doc_id", id_col)


def decode_ids(encoded: DataFrame, tokenizer: str, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the vocabulary strings of the ids, joined by one space.

    The vocabulary drops white space, so the text comes back as its tokens, each last one of a
    word with its end-of-word mark. Null and empty lists decode to the empty text.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = pa.array(token_strings(tokenizer))
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index(ids_col))
            texts = pc.binary_join(pa.ListArray.from_arrays(lists.offsets, strings.take(lists.values)), " ")
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    schema = encoded.drop("decoded").schema.add("decoded", "string")
    return by_batch(encoded.drop("decoded"), decode, schema)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    path = tokenizer_path()
    decoded = decode_ids(encode_texts(documents(spark, folder), path), path)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
