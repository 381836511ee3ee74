"""Encoding against the tokenizers library, token files by round trip, and packing."""

import os
import random

import pyarrow as pa
import pytest

from roadwx.llm.packing import SEQUENCE_LENGTHS, cut, length_batches, pack, pack_sequences
from roadwx.llm.token_files import library_encoder, read_tokens, write_tokens
from roadwx.llm.wordpieces import decode_ids, encode_texts, merging_encoder, tokenizer_path

PARTS = ["a", "THE", "ontion", " ", "  ", "\n", "\x1c", "\x85", "\xa0", "'s", "'LL", "Σ", "ς", "İ", "é", "é", "٣", "½", "!?", "字", "\U0001f600",
         "<|endoftext|>", "<|ENDOFTEXT|>", "<|EndOfText|>", "<|startoftext|>", "<|StartOfText|>x", "<|", "aaaaaaa"]


@pytest.fixture(scope="module")
def library():
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    return [None, "", "word " * 20_000] + ["".join(rng.choices(PARTS, k=rng.randint(1, 25))) for _ in range(500)]


def test_encoding_and_decoding_equal_the_library(spark, library, texts):
    encoded = encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tokenizer_path())
    for row in decode_ids(encoded, tokenizer_path()).collect():
        expected = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == expected
        assert row.decoded == library.decode(expected, skip_special_tokens=False)


def test_both_encoders_agree(texts):
    given = [text or "" for text in texts]
    assert merging_encoder(tokenizer_path()).encode(given) == library_encoder(tokenizer_path()).encode(given)


def test_counting_tokens_leaves_no_words_in_memory():
    batch = pa.record_batch([pa.array([1, 2]), pa.array(["some words", ""])], ["doc_id", "text"])
    counted = [count.column(1).to_pylist() for count in length_batches(iter([batch]), tokenizer_path())]
    assert counted == [[len(library_encoder(tokenizer_path()).encode_text("some words")) // 4 + 1, 1]]
    library_encoder(tokenizer_path()).encode(["some words"])
    list(length_batches(iter([batch]), tokenizer_path()))
    assert not library_encoder(tokenizer_path()).known


def test_token_files_round_trip(spark, library, texts, tmp_dir):
    docs = spark.createDataFrame([(len(texts) - i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    write_tokens(docs.repartition(4), f"{tmp_dir}/tokens", tokenizer_path())
    start = 0
    for row in read_tokens(spark, f"{tmp_dir}/tokens").orderBy("doc_id").collect():
        expected = library.encode(texts[len(texts) - row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens, row.token_ids) == (start, len(expected), expected)
        start += len(expected)
    write_tokens(docs.limit(0), f"{tmp_dir}/none", tokenizer_path())
    assert read_tokens(spark, f"{tmp_dir}/none").count() == 0


def test_packing_covers_every_document_once(spark):
    rng = random.Random(4)
    lengths = [(i, rng.choice([1, 5, 40, 100, 512, 9000, 20_000])) for i in range(300)] + [(900, None), (901, 0)]
    rows = pack_sequences(spark.createDataFrame(lengths, "doc_id long, n_tokens long")).collect()
    covered, used = {}, {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.doc_start)):
        assert row.doc_start == covered.get(row.doc_id, 0)
        covered[row.doc_id] = row.doc_start + row.n_tokens
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.sequence_offset)):
        assert row.sequence_offset == used.get(row.sequence_id, 0)
        used[row.sequence_id] = row.sequence_offset + row.n_tokens
        assert used[row.sequence_id] <= row.sequence_length
    assert covered == {i: n for i, n in lengths if n}


def test_sequences_shrink_to_their_contents():
    assert pack([600], (512, 1024, 8192)) == [(1024, 600, [0])]
    assert cut(20_000, 8192) == [(0, 8192), (8192, 8192), (16384, 3616)]
    filled = pack([100] * 500, (512, 1024))
    assert sum(size for size, *_ in filled) < 1.1 * 50_000


def test_middling_documents_share_longer_sequences():
    filled = pack([600] * 390, SEQUENCE_LENGTHS)
    assert sorted(at for *_, held in filled for at in held) == list(range(390))
    assert sum(size for size, *_ in filled) < 1.15 * 600 * 390
