"""Tests for deduplication and shuffle count in the claim NPI repair job."""

import re

import pytest

from careframe.plans.claims import repair
from careframe.settings import HOT_KEY_ROWS
from tests.support import to_multiset, physical_plan, records

# These provider ids are synthetic.
OLD, NEW = "9000000001", "9000000002"
PROVIDERS = records("npi replaced_by_npi", (OLD, NEW), (NEW, None), (None, NEW))


@pytest.fixture
def repaired(spark, source_of, configure, monkeypatch):
    """Runner that repairs (id, NPI, procedure) claims and returns outcomes and the output plan."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    original_publish, plans = repair.publish, []

    def capture_plan_and_publish(df, *args, **kwargs):
        plans.append(physical_plan(df))
        return original_publish(df, *args, **kwargs)

    def run_repair(rows, hot_rows):
        configure({HOT_KEY_ROWS.name: hot_rows})
        claims = records("claim_id npi procedure_code", *rows)
        source = source_of(claims=claims, reference_providers=PROVIDERS)
        result = repair.claim_npi_repair(spark, source)
        return (
            to_multiset(result.select("claim_id", "current_npi", "outcome")),
            plans[-1],
        )

    monkeypatch.setattr(repair, "publish", capture_plan_and_publish)
    return run_repair


@pytest.mark.parametrize("hot_rows", [50, 10_000])
def test_claims_are_shuffled_and_sorted_once(repaired, hot_rows):
    outcomes, plan = repaired([(n, OLD, "P") for n in range(150)] * 2, hot_rows)
    assert outcomes == to_multiset((n, NEW, "replaced") for n in range(150))
    plan_above_scan = plan[: plan.index("FileScan")]
    assert re.findall(r"\b(Exchange|Sort|HashAggregate)\b", plan_above_scan) == [
        "Sort",
        "Exchange",
    ]


@pytest.mark.parametrize("hot_rows", [50, 10_000])
def test_removes_only_exact_duplicates_and_preaggregates_hot_keys(repaired, hot_rows):
    edge_cases = [
        (1, NEW, "P"),
        (1, NEW, None),
        (1, f" {NEW}", "P"),
        (2, None, None),
        (None, "", None),
    ]
    outcomes, plan = repaired(edge_cases * 2 + [(3, OLD, "P")] * 300, hot_rows)
    valid_outcomes = [
        (1, NEW, "ok"),
        (1, NEW, "ok"),
        (1, NEW, "cleaned"),
        (3, NEW, "replaced"),
    ]
    assert outcomes == to_multiset(
        [*valid_outcomes, (2, None, "missing"), (None, None, "missing")]
    )
    assert bool(re.search(r"HashAggregate.*claim_id", plan)) == (hot_rows == 50)
