"""Compare span merging and daily counts with a day-by-day reference implementation."""

from collections import Counter

from hypothesis import example, given, settings
from hypothesis import strategies as st

from careframe.functions.dates import Span
from careframe.operators.overlap import Ranges
from careframe.operators.spans import count_per_day, merge_spans
from tests.support import to_multiset, day

day_numbers = st.none() | st.integers(1, 20)
range_lists = st.lists(st.tuples(day_numbers, day_numbers), max_size=12)
few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)

NESTED_ADJACENT_AND_DISJOINT_RANGES = [
    (1, 9),
    (2, 3),
    (5, 5),
    (10, 10),
    (12, 14),
    (12, 14),
    (20, 16),
]


def make_ranges(spark, ranges):
    rows = [("a", day(start), day(end)) for start, end in ranges]
    df = spark.createDataFrame(rows, "key string, first date, last date")
    return Ranges(df, Span("first", "last"))


def filter_valid_ranges(ranges):
    return [(start, end) for start, end in ranges if start and end and start <= end]


@few_examples
@given(ranges=range_lists)
@example(ranges=NESTED_ADJACENT_AND_DISJOINT_RANGES)
def test_merges_overlapping_and_adjacent_spans(spark, ranges):
    covered_days = {
        n for start, end in filter_valid_ranges(ranges) for n in range(start, end + 1)
    }
    span_starts = sorted(n for n in covered_days if n - 1 not in covered_days)
    span_ends = sorted(n for n in covered_days if n + 1 not in covered_days)
    expected = []
    for span_start, span_end, prev_end in zip(
        span_starts, span_ends, [None, *span_ends]
    ):
        range_count = sum(
            span_start <= start <= span_end for start, _ in filter_valid_ranges(ranges)
        )
        gap_days = prev_end and span_start - prev_end - 1
        expected.append(("a", day(span_start), day(span_end), range_count, gap_days))
    assert to_multiset(merge_spans(make_ranges(spark, ranges), ["key"])) == to_multiset(
        expected
    )


@few_examples
@given(ranges=range_lists)
@example(ranges=NESTED_ADJACENT_AND_DISJOINT_RANGES)
def test_daily_counts(spark, ranges):
    valid_ranges = filter_valid_ranges(ranges)
    active_counts = Counter(
        n for start, end in valid_ranges for n in range(start, end + 1)
    )
    starts = Counter(start for start, _ in valid_ranges)
    ends = Counter(end for _, end in valid_ranges)
    expected = [
        ("a", day(n), count, starts[n], ends[n]) for n, count in active_counts.items()
    ]
    assert to_multiset(
        count_per_day(make_ranges(spark, ranges), ["key"])
    ) == to_multiset(expected)
