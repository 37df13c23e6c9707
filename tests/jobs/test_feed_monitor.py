"""Tests for feed monitor state size and consistent counts with one- and two-stage deduplication."""

import pytest

from careframe.settings import HOT_KEY_ROWS
from careframe.streaming import feed_monitor
from tests.jobs.test_event_time import IncrementalFeeds
from tests.support import to_multiset, day, noon, records


def make_notices(*rows):
    return records("hie_encounter_id facility notified_at", *rows)


@pytest.fixture
def feeds(spark, tmp_path, configure):
    configure({HOT_KEY_ROWS.name: 5})
    return IncrementalFeeds(spark, tmp_path, "stream_facility_feed_monitor")


def test_unskewed_feed_uses_single_stage_dedup_across_restarts(feeds):
    edge_cases = [
        (1, "N", noon(1)),
        (1, None, noon(1)),
        (None, "N", noon(1)),
        (2, "N", None),
    ]
    feeds.run(
        {"period_days": 1},
        hie_encounters=make_notices(*edge_cases, (3, "N", noon(2))) * 2,
    )
    later_notices = make_notices(
        *[(3, "N", noon(2))] * 20, (4, "N", noon(1)), (5, "N", noon(3))
    )
    first_day = [("N", day(1), 2, 0, None), (None, day(1), 1, 0, None)]
    second_day = [("N", day(2), 1, 2, -50.0), (None, day(2), 0, 1, -100.0)]
    assert to_multiset(
        feeds.run({"period_days": 1}, hie_encounters=later_notices)
    ) == to_multiset(first_day + second_day)
    assert to_multiset(feeds.stored("late_notices")) == to_multiset([(4, "N", noon(1))])
    # State holds the latest notice, its daily count, and the open window covering the previous day.
    assert feeds.state_rows() == 3


@pytest.mark.parametrize(("copies", "expected"), [(20, False), (1, True)])
def test_detected_or_expected_skew_uses_two_stage_dedup(feeds, copies, expected):
    notices = make_notices(
        *((n, "N", noon(1)) for n in range(10)), *[(0, "N", noon(1))] * copies
    )
    feeds.run({"expect_floods": expected}, hie_encounters=notices)
    assert feeds.state_rows() == 2 * 10 + 1


def test_checkpoint_without_recorded_strategy_keeps_two_stage_dedup(feeds, monkeypatch):
    notices = make_notices(*((n, "N", noon(1)) for n in range(10)))
    with monkeypatch.context() as patch:
        patch.setattr(
            feed_monitor, "_guards_against_floods", lambda job, expected: True
        )
        feeds.run(hie_encounters=notices)
    result = feeds.run(hie_encounters=notices + make_notices((10, "N", noon(2))))
    assert to_multiset(result) == to_multiset([("N", day(1), 10, 0, None)])
