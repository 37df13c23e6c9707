"""Tests that results are unchanged when tasks fail partway through and are retried."""

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from careframe.llm import (
    digests,
    token_store,
    top_k,
    vector_grid,
    warc_reader,
    warc_writer,
)
from careframe.llm.hard_negatives import mine_hard_negatives
from careframe.llm.pretokens import resolve_tokenizer_path
from careframe.llm.queries import END_ID, TRAINING_TOKENIZER, summarize_prefix_trie
from careframe.llm.workers import map_batches, map_groups
from tests.llm.support import DOCUMENTS_SCHEMA, random_text, table
from tests.support import to_multiset


def stored_tokens(spark, folder):
    documents = table(
        spark, DOCUMENTS_SCHEMA, [(n % 90, random_text(n, 40)) for n in range(100)]
    )
    tokenizer_path = resolve_tokenizer_path(TRAINING_TOKENIZER)
    token_store.write_token_store(
        documents, folder, tokenizer_path, END_ID, shard_tokens=1000
    )
    return token_store.read_token_store(spark, folder).withColumn("ids", F.hex("ids"))


def archived_pages(spark, folder):
    rows = [
        (n, f"http://example.org/{n}", random_text(n % 30, 200)) for n in range(100)
    ]
    pages = table(spark, "page_id long, url string, html string", rows)
    warc_writer.write_warc(pages, folder, segment_bytes=500, archive_bytes=2000)
    return warc_reader.resolve_revisits(warc_reader.read_warc(spark, folder))


def nearest_vectors(spark, folder):
    values = np.random.default_rng(0).integers(-9, 9, (100, 4)).tolist()
    vectors = table(
        spark, "vec_id long, vector array<long>", enumerate(values)
    ).coalesce(1)
    return top_k.top_k_search(vectors.where("vec_id < 5"), vectors, k=3)


def hard_negatives(spark, folder):
    values = np.random.default_rng(0).integers(-9, 9, (100, 4)).tolist()
    vectors = table(
        spark, "vec_id long, vector array<long>", enumerate(values)
    ).coalesce(1)
    labelled = vectors.withColumn("label", F.col("vec_id") % 3)
    return mine_hard_negatives(labelled.where("vec_id < 5"), labelled)


def prefix_trie(spark, folder):
    columns = (
        "id % 9 AS conv_id",
        "id AS turn",
        "'user' AS role",
        "string(id % 2) AS text",
    )
    return summarize_prefix_trie(spark.range(12).selectExpr(*columns))


@pytest.mark.parametrize(
    "job", [stored_tokens, archived_pages, nearest_vectors, hard_negatives, prefix_trie]
)
def test_task_retries_do_not_change_results(
    spark, configure, monkeypatch, tmp_path, job
):
    def inject_first_attempt_failure(transform):
        def fail_after_first_batch(batches):
            for batch in transform(batches):
                yield batch
                if TaskContext.get().attemptNumber() == 0:
                    (tmp_path / "was lost").touch()
                    raise InterruptedError

        return fail_after_first_batch

    def flaky_map_batches(df, transform, schema):
        return map_batches(df, inject_first_attempt_failure(transform), schema)

    def flaky_map_groups(df, key, transform, schema):
        return map_groups(df, key, inject_first_attempt_failure(transform), schema)

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 10})
    expected = to_multiset(job(spark, f"{tmp_path}/undisturbed"))
    for module in (digests, token_store, warc_reader, warc_writer):
        monkeypatch.setattr(module, "map_batches", flaky_map_batches)
    monkeypatch.setattr(vector_grid, "map_groups", flaky_map_groups)
    assert to_multiset(job(spark, f"{tmp_path}/disturbed")) == expected
    assert expected and (tmp_path / "was lost").exists()
