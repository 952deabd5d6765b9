import hashlib
import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corate.llm import decode_ids, encode_texts, read_token_files, write_token_files
from corate.llm.bpe import EncodedChunk, split_into_leaves, merge_chunks
from corate.llm.queries import bpe_round_trip, token_file_index
from corate.llm.range_coder import CorruptBlockError, decode_block, encode_block
from corate.llm.tokenizer import Codec
from tests.llm.corpus import (
    TEXT_SCHEMA,
    EDGE_CASE_ROWS,
    library,
    reference_token_ids,
    prose,
    load_sample_rows,
    tokenizer_path,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, to_tuples

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [
    *"aeZ.,!-'1 \n\xa0\x00\x1fÉßàíµªİΣ漢🙂\u0301\u0316\u0323\u1100\u1161\u11a8",
    *("'s", "'re", "the", "<|endoftext|>", "<|ENDOFTEXT|>", "internationalisation"),
]
FRAGMENT_RUNS = st.tuples(
    st.sampled_from(EDGE_CASE_FRAGMENTS), st.sampled_from([1, 1, 1, 1, 2, 5, 40, 300])
)
TEXTS = st.lists(FRAGMENT_RUNS, max_size=30).map(
    lambda runs: "".join(fragment * n for fragment, n in runs)
)


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def codec(request):
    return Codec(library(request.param).to_str())


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None)
@given(st.lists(TEXTS | st.text(), max_size=4))
def test_cached_encoding_matches_reference_tokenizer(codec, texts):
    ids, offsets = codec.encode([text.encode() for text in texts])
    for text, start, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
        assert (
            ids[start:end].tolist()
            == codec.library.encode(text, add_special_tokens=False).ids
        )


@settings(deadline=None)
@given(TEXTS, st.sampled_from([30, 200, 700]))
def test_merged_chunks_match_full_text_encoding(codec, text, leaf_bytes):
    leaves = [
        EncodedChunk(leaf.decode(), codec.encode([leaf])[0])
        for leaf in split_into_leaves(text, leaf_bytes)
    ]
    expected = codec.library.encode(text, add_special_tokens=False).ids
    assert merge_chunks(leaves, codec).ids.tolist() == expected


def test_round_trip_matches_reference_tokenizer_on_sample_corpus(spark, medium_dir):
    expected = []
    for doc_id, text in load_sample_rows(medium_dir, "documents", "doc_id", "text"):
        ids = reference_token_ids(text)
        decoded = library().decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert_same_rows(bpe_round_trip(spark, medium_dir), expected)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_round_trip_handles_edge_cases_with_small_leaf_size(spark, name):
    rows = [
        *EDGE_CASE_ROWS,
        (1, prose(3000, 5).replace(" ", "")),
        (2, "<|endoftext|>it's " * 200),
    ]
    docs = add_conflicting_columns(
        spark.createDataFrame(rows, TEXT_SCHEMA), "IDS", "decoded", "text_no"
    )
    encoded_df = encode_texts(docs, tokenizer_path(name), leaf_bytes=400)
    actual = decode_ids(encoded_df, tokenizer_path(name)).select(
        "doc_id", "text_no", "ids", "decoded"
    )
    ids = [reference_token_ids(text, name) for _, text in rows]
    texts = library(name).decode_batch(ids, skip_special_tokens=False)
    assert_same_rows(
        actual, [(row[0], "extra", *rest) for row, *rest in zip(rows, ids, texts)]
    )


def test_handles_null_ids_and_empty_input(spark):
    assert to_tuples(
        decode_ids(spark.createDataFrame([(None,)], "ids array<int>"))
    ) == [(None, "")]
    assert decode_ids(encode_texts(spark.createDataFrame([], TEXT_SCHEMA))).count() == 0


@settings(deadline=None, max_examples=25)
@given(
    st.sampled_from([1, 2, 256, 49_408, 200_000]),
    st.integers(0, 5000),
    st.floats(1.05, 6),
)
def test_block_round_trip_is_lossless(vocab_size, count, skew):
    ids = vocab_size - 1 - np.random.default_rng(count).zipf(skew, count) % vocab_size
    assert decode_block(encode_block(ids, vocab_size)).tolist() == ids.tolist()


@pytest.mark.parametrize("order, most_bits", [(0, 5.5), (1, 2), (2, 2)])
def test_range_coder_compresses_each_context_order(order, most_bits):
    ids = np.random.default_rng(0).integers(0, 32, 1_000_000).tolist()
    for pos in range(2, len(ids) if order else 0):
        if pos % 10:
            ids[pos] = (5 * ids[pos - 1] + (ids[pos - 2] if order == 2 else 1)) % 32
    block = encode_block(np.array(ids), 1000)
    assert 8 * len(block) / len(ids) < most_bits
    assert decode_block(block).tolist() == ids


def test_block_encoding_is_byte_stable():
    # With so few distinct IDs, many lanes update the same context at every step.
    block = encode_block(np.array([n * n % 13 + n // 500 for n in range(3000)]), 20)
    expected = "42f57079c9d91237d196a72ecad7101690e40fee4320b55446b7fc950a40d6e0"
    assert hashlib.sha256(block).hexdigest() == expected


def test_detects_corrupt_blocks():
    block = encode_block(np.arange(1000), 1000)
    # Deliberately corrupt blocks. The last has a valid body CRC but a wrong token ID checksum.
    body = block[8:20] + b"1234" + block[24:]
    bad_checksum_block = block[:4] + struct.pack("<I", zlib.crc32(body)) + body
    for corrupt_block in (
        b"",
        block[:-4],
        block[:99] + bytes([block[99] ^ 1]) + block[100:],
        bad_checksum_block,
    ):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)


def test_token_files_round_trip_sample_corpus(spark, small_dir, tmp_path):
    expected, start = [], 0
    for doc_id, text in sorted(
        load_sample_rows(small_dir, "documents", "doc_id", "text")
    ):
        ids = [*reference_token_ids(text), 1]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert_same_rows(token_file_index(spark, small_dir, str(tmp_path)), expected)
    assert read_token_files(spark, str(tmp_path)).count() == len(expected)


def test_token_files_handle_edge_cases_across_shards_and_blocks(
    spark, tmp_path, many_partitions
):
    rows = [*EDGE_CASE_ROWS, *((n, prose(40, n)) for n in range(60, 0, -1))]
    docs = add_conflicting_columns(
        spark.createDataFrame(rows, TEXT_SCHEMA), "ids", "start", "shard"
    )
    write_token_files(docs, str(tmp_path), end_id=70_000, block_ids=500)
    blocks_df = spark.read.parquet(f"{tmp_path}/blocks")
    assert blocks_df.count() > blocks_df.select("shard").distinct().count() > 3

    stored_rows = sorted(
        to_tuples(read_token_files(spark, str(tmp_path))), key=lambda row: row[1]
    )
    doc_ids, starts, *_, token_lists = zip(*stored_rows)
    assert list(doc_ids) == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert list(starts) == list(accumulate(map(len, token_lists[:-1]), initial=0))
    assert_same_rows(
        zip(doc_ids, token_lists),
        [(i, [*reference_token_ids(text), 70_000]) for i, text in rows],
    )

    write_token_files(docs.limit(0), str(tmp_path / "none"), end_id=1)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_ids_are_hashed_without_casting_to_string_array(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, "the"), (4, prose(20_000, 2))]
    spark.createDataFrame(rows, TEXT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = bpe_round_trip(spark, str(tmp_path)).select("doc_id", "ids_sha256")
    assert (
        "array<string>" not in actual._jdf.queryExecution().optimizedPlan().toString()
    )
    serialized_ids = (
        (n, " ".join(map(str, reference_token_ids(text, TOKENIZER_FILES[0]))))
        for n, text in rows
    )
    assert_same_rows(
        actual,
        [(n, hashlib.sha256(ids.encode()).hexdigest()) for n, ids in serialized_ids],
    )
