"""Tests for physical plan properties that affect performance at scale."""

import re
from itertools import takewhile

import pytest

from careframe.catalog import JOBS
from tests.support import physical_plan

JOBS_WITH_JOINS = [
    "hierarchy_report",
    "three_way_match",
    "overlap_join_open_ended",
    "claims_to_events",
    "near_miss_claims",
    "out_of_network_claims",
    "percent_of_total",
    "crm_name_candidates",
    "approx_payer_overlap",
]


@pytest.fixture
def plan_of(spark, odd_source, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    configure({"spark.sql.maxMetadataStringLength": 999})
    return lambda name: physical_plan(JOBS[name](spark, odd_source))


@pytest.mark.parametrize("name", JOBS_WITH_JOINS)
def test_uses_equi_joins_and_no_python_udfs(plan_of, name):
    assert not re.search("Cartesian|NestedLoop|Python|InArrow|InPandas", plan_of(name))


def test_pushes_down_filters_and_prunes_columns(plan_of):
    plan = plan_of("overlap_join_filtered")
    assert (
        "EqualTo(event_type,ADMISSION)" in plan
        and "EqualTo(auth_type,INPATIENT)" in plan
    )
    assert not re.search("diagnosis|cost|payer", plan)


def test_classification_prunes_unused_source_columns(plan_of):
    plan = plan_of("hierarchy_report")
    assert not re.search("claim_id|amount|facility|auth_type|diagnosis", plan)


@pytest.mark.parametrize(
    "name", ["latest_record", "first_admission", "provider_attribution"]
)
def test_applies_window_group_limit_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit .* Partial", plan_of(name))


@pytest.mark.parametrize(
    "name", ["npi_presence_matrix", "npi_summary", "payer_reconciliation"]
)
def test_compares_systems_with_one_shuffle_and_no_join(plan_of, name):
    plan = plan_of(name)
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


@pytest.mark.parametrize(
    "name", ["hierarchy_report", "executive_report", "three_way_match"]
)
def test_claims_are_shuffled_once(spark, odd_source, configure, name):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    lines = physical_plan(JOBS[name](spark, odd_source)).splitlines()
    (scan_index,) = (
        i for i, line in enumerate(lines) if re.search("FileScan.*service_date", line)
    )
    lines_below_join = takewhile(
        lambda line: not re.search("Join|FileScan", line), lines[scan_index - 1 :: -1]
    )
    assert sum("Exchange" in line for line in lines_below_join) == 1


@pytest.mark.parametrize("name", ["rankings", "quartile_tiers"])
def test_ranks_offices_without_intermediate_materialization(spark, odd_source, name):
    assert all(
        odd_source in file for file in JOBS[name](spark, odd_source).inputFiles()
    )
