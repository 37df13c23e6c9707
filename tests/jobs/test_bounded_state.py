"""Tests that streaming state stays bounded while arbitrarily late rows are still processed."""

import datetime as dt
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from careframe.catalog import JOBS
from careframe.settings import FILES_PER_BATCH, PAGE_FILTER_BYTES
from careframe.sources.merged_table import MergedTable
from careframe.streaming.deadlines import emit_when_due
from careframe.streaming.deliveries import for_each_new_batch
from careframe.streaming.runner import StreamJob, build_partition_filters
from tests.jobs.test_event_time import (
    ONE_MICROSECOND,
    IncrementalFeeds,
    make_claims,
    notices,
    make_stays,
)
from tests.support import (
    assert_matches_sql_spec,
    to_multiset,
    noon,
    records,
    write_rows,
)


def test_each_record_is_emitted_only_in_its_first_batch(spark, tmp_path, configure):
    configure({FILES_PER_BATCH.name: 1, PAGE_FILTER_BYTES.name: 0})
    rng = random.Random(0)
    seen_ids = set()
    expected = []
    arrival_times = {n: None if n % 17 == 0 else noon(n // 2) for n in range(120)}
    for part in range(1, 6):
        ids = rng.choices(range(24 * part), k=60)
        rows = records("claim_id received_at", *((n, arrival_times[n]) for n in ids))
        write_rows(
            tmp_path / "claims.parquet" / f"{part}.parquet",
            "claims",
            rows,
            written=part,
        )
        expected.append(to_multiset((n, arrival_times[n]) for n in set(ids) - seen_ids))
        seen_ids.update(ids)

    def capture_batch(batch_df, _):
        assert batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        batches.append(to_multiset(batch_df))

    job = StreamJob(spark, tmp_path, None, "claims")
    batches = []
    feed = job.feed("claims", "claim_id", "received_at")
    for_each_new_batch(
        job, feed, capture_batch, key="claim_id", arrival="received_at", memory_days=3
    )
    assert batches == expected


def test_totals_ignore_redelivery_after_state_eviction(spark, tmp_path):
    feeds = IncrementalFeeds(spark, tmp_path, "stream_daily_claim_totals")
    state_sizes = []
    for month in range(3):
        totals_df = feeds.run(
            {"memory_days": 5},
            claims=make_claims(*((n, 1, 0, n) for n in range(30 * month + 30))),
        )
        state_sizes.append(feeds.state_rows())
    assert to_multiset(totals_df["claim_count", "late_count"]) == to_multiset(
        [(90, 59)]
    )
    # State holds the latest delivery plus the preceding six days, which the next delivery evicts.
    assert state_sizes == [30, 36, 36]


def test_rejects_negative_memory_days(spark, odd_source):
    with pytest.raises(ValueError, match="memory_days"):
        JOBS["stream_unknown_npis"](spark, odd_source, memory_days=-1)


def test_due_rows_are_emitted_unchanged_and_evicted_from_state(spark, tmp_path):
    def append_and_run(*rows):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(
            f"{tmp_path}/feed"
        )
        feed = spark.readStream.schema(schema).parquet(f"{tmp_path}/feed")
        emitted_rows = []
        due_df = emit_when_due(feed, "clock", "due")
        job.for_each_batch(
            due_df, lambda batch_df, _: emitted_rows.extend(batch_df.collect())
        )
        return to_multiset(emitted_rows)

    def count_buffered_rows():
        state_df = spark.read.load(job.checkpoint, "statestore", stateVarName="waiting")
        frames = state_df.select("list_element.frame").collect()
        return sum(len(pa.ipc.deserialize_pandas(frame)) for (frame,) in frames)

    job = StreamJob(spark, tmp_path, tmp_path, "released")
    schema = "parcel long, row string, clock timestamp_ntz, due timestamp_ntz"
    overdue = (2**63 - 1, ' "é"\n', noon(1), noon(3) - ONE_MICROSECOND)
    at_deadline = (None, "", noon(1), noon(3))
    very_late = (3, None, dt.datetime.min, dt.datetime.min)
    heartbeat = (4, "tick", noon(3), None)
    null_event_time = (5, "untimed", None, noon(1))
    assert append_and_run(
        overdue, overdue, at_deadline, heartbeat, null_event_time
    ) == to_multiset([overdue] * 2)
    assert count_buffered_rows() == 1
    assert append_and_run(
        very_late, (6, "tick", noon(3) + ONE_MICROSECOND, None)
    ) == to_multiset([at_deadline, very_late])
    assert count_buffered_rows() == 0


def test_alerts_match_spec_when_both_feeds_are_skewed_to_one_patient(
    spark, source_of, configure, hot_keys
):
    configure({PAGE_FILTER_BYTES.name: 0})

    def make_row(row_id):
        start = rng.randrange(400)
        end = start + rng.choice([-2, 0, 1, 3])
        arrival_day = start + rng.choice([0, 1, 5, 200])
        return row_id, rng.choice([1, 1, 1, 2, None]), start, end, noon(arrival_day)

    rng = random.Random(0)
    job = JOBS["stream_overdue_notice_alerts"]
    notice_rows = notices(
        *(make_row(n)[1:] for n in range(200)), (1, 100, 30_000, noon(500))
    )
    source = source_of(
        admissions=make_stays(*map(make_row, range(400))),
        hie_encounters=notice_rows * 2,
    )
    assert_matches_sql_spec(job(spark, source), job, source)


def test_large_batch_reads_only_dense_partitions_in_full(spark, tmp_path):
    partition_expr = F.expr("id div 10000")
    table = MergedTable(spark, str(tmp_path), (), part=partition_expr, sorted_by="id")
    table.merge(spark.range(40_000))
    batch_df = spark.range(30_000, 35_000).union(spark.range(7, 20_000, 20))
    result = table.read(parts=build_partition_filters(batch_df, partition_expr, "id"))
    assert to_multiset(result) == to_multiset(
        (n,) for n in [*range(7, 20_000, 20), *range(30_000, 40_000)]
    )
