"""Tests for token counts and the token store against full-text tokenization."""

import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from careframe.llm import queries
from careframe.llm.patched_blocks import BLOCK_SIZE, BlockReader, BlockWriter
from careframe.llm.piece_table import PieceTable, encode_keys, decode_keys
from careframe.llm.pretokens import CachingEncoder, resolve_tokenizer_path
from careframe.llm.token_counts import build_token_length_cache, with_token_counts
from careframe.llm.token_store import Shard, read_token_store, write_token_store
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    read_rows,
    table,
)
from tests.support import to_multiset, physical_plan

BYTES = queries.TRAINING_TOKENIZER
WORDS = queries.COUNTING_TOKENIZER

FRAGMENTS = [*"aZ1 \t\n\r\x0b\x1c\x00.,!'é\x85\xa0\u0301  \u3000Σ中😀", "'s"]
FRAGMENTS.append("<|endoftext|>")


@cache
def tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def forgetful_encoder(name):
    return CachingEncoder.from_file(resolve_tokenizer_path(name), capacity=50)


def encode_full_text(name, text):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def pack_values(values, percentile=90, parts=1):
    writer = BlockWriter(percentile)
    for chunk in np.array_split(np.array(values, np.uint32), parts):
        writer.append(chunk)
    return b"".join(map(bytes, writer.sections()))


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=4)
)
def test_caching_encoder_matches_full_text_encoding(name, texts):
    ids, counts = forgetful_encoder(name).encode_texts(pa.array(texts, pa.string()))
    expected = [encode_full_text(name, text) for text in texts]
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_rejects_tokenizer_that_cannot_encode_pieces_independently(tmp_path):
    prefix_space_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTES))
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    prefix_space_tokenizer.save(str(tmp_path / "prefixing.json"))
    with pytest.raises(ValueError, match="independently"):
        CachingEncoder.from_file(tmp_path / "prefixing.json")


@settings(deadline=None)
@given(st.lists(st.binary(max_size=26), unique=True))
def test_piece_table_finds_only_inserted_keys(pieces):
    short_indices, keys = encode_keys(pa.array(pieces, pa.binary()))
    assert decode_keys(keys).to_pylist() == [
        piece for piece in pieces if len(piece) < 24
    ]
    piece_table = PieceTable(len(keys[::2]))
    piece_table.add(keys[::2], short_indices[::2])
    assert piece_table.find(keys).tolist() == [
        -1 if n % 2 else value for n, value in enumerate(short_indices)
    ]


@settings(deadline=None)
@given(
    st.integers(0, 3 * BLOCK_SIZE),
    st.integers(0, 32),
    st.sampled_from([1, 90, 100]),
    st.data(),
)
def test_packed_values_round_trip_for_any_range(size, bits, percentile, data):
    rng = np.random.default_rng(size)
    values = np.where(
        rng.random(size) < 0.05, 2**32 - 1, rng.integers(0, 2**bits, size)
    )
    reader = BlockReader(pack_values(values, percentile, parts=3))
    start, stop = sorted(data.draw(st.integers(0, size)) for _ in range(2))
    assert reader.read(0, size).tolist() == values.tolist()
    assert reader.read(start, stop).tolist() == values[start:stop].tolist()


def test_outlier_is_stored_as_exception_without_increasing_bit_width():
    values = [1000 + i % 8 for i in range(BLOCK_SIZE - 1)] + [4_000_000_000]
    assert BlockReader(pack_values(values)).index.tolist() == [(1000, 0, 0), (0, 3, 1)]
    assert BlockReader(pack_values(values, percentile=100)).index.tolist() == [
        (1000, 0, 0),
        (0, 32, 0),
    ]


def test_token_store_contains_every_row_in_order(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "x"), (3, "same id")]
    rows.append((-9, "a b " * 600_000))
    documents = table(spark, DOCUMENTS_SCHEMA, rows[::-1]).selectExpr(
        "*", "1 AS start", "2 AS origin"
    )
    store_dir = f"{tmp_path}/a b"
    manifest = write_token_store(
        documents, store_dir, resolve_tokenizer_path(BYTES), 2, shard_tokens=9
    )
    stored_rows = read_token_store(spark, store_dir).orderBy("start").collect()

    assert manifest.count() == len(list(tmp_path.glob("a b/*.pfor"))) > 2
    assert [row.doc_id for row in stored_rows] == [None, -9, 0, 1, 2, 3, 3, 3, 4, 5, 6]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    expected = [
        (n, np.array([*encode_full_text(BYTES, text), 2], "<u4").tobytes())
        for n, text in rows
    ]
    assert to_multiset(
        (row.doc_id, bytes(row.ids)) for row in stored_rows
    ) == to_multiset(expected)

    shard_bytes = bytearray(next(tmp_path.glob("a b/*.pfor")).read_bytes())
    shard_bytes[-1] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        Shard(shard_bytes)


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    write_args = (
        table(spark, DOCUMENTS_SCHEMA, []),
        f"{tmp_path}/store",
        resolve_tokenizer_path(BYTES),
        2,
    )
    write_token_store(*write_args)
    assert read_token_store(spark, f"{tmp_path}/store").isEmpty()
    with pytest.raises(FileExistsError):
        write_token_store(*write_args)


def test_sample_data_round_trips_through_token_store(spark, sample_source):
    expected, start = [], 0
    for doc_id, text in sorted(read_rows(sample_source, "documents", "doc_id", "text")):
        ids = np.array([*encode_full_text(BYTES, text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert to_multiset(
        queries.token_store_round_trip(spark, sample_source)
    ) == to_multiset(expected)


def test_edge_case_token_counts_match_with_and_without_cache(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (None, random_text(0, 900, 50)),
        (3, "x"),
        (9, "a b " * 600_000),
    ]
    documents = table(spark, DOCUMENTS_SCHEMA, rows).selectExpr(
        "*", "'stale' AS n_tokens"
    )
    length_cache = build_token_length_cache(
        documents, resolve_tokenizer_path(WORDS), entries=2
    )
    assert length_cache.find(encode_keys(pa.array([" a", " b", "x"]))[1]).tolist() == [
        1,
        1,
        -1,
    ]
    expected = to_multiset(
        (doc_id, text, len(encode_full_text(WORDS, text))) for doc_id, text in rows
    )
    for optional_cache in (length_cache, None):
        counts_df = with_token_counts(
            documents, resolve_tokenizer_path(WORDS), optional_cache
        )
        assert to_multiset(counts_df) == expected
        assert "Exchange" not in physical_plan(counts_df)


def test_empty_input_returns_no_token_counts(spark):
    assert with_token_counts(
        table(spark, DOCUMENTS_SCHEMA, []), resolve_tokenizer_path(WORDS)
    ).isEmpty()


def test_sample_token_counts_match_full_text_encoding(spark, sample_source):
    documents = read_rows(sample_source, "documents", "doc_id", "text")
    counts = [
        (doc_id, len(text.encode()), len(encode_full_text(WORDS, text)))
        for doc_id, text in documents
    ]
    expected = [(*row, row[-1] > 2048) for row in counts]
    assert to_multiset(queries.token_counts(spark, sample_source)) == to_multiset(
        expected
    )
