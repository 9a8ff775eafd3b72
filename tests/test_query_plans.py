"""Tests for physical plan properties that determine how the jobs scale."""

import re

import pytest

from gatehouse.plans.login_table import latest_logins
from gatehouse.plans.records import clean_logins, decode_messages, read_login_csv
from gatehouse.plans.traffic import user_login_profile


@pytest.fixture
def plan_of(spark, large_dir, capsys):
    def explain(job) -> str:
        job(spark, large_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_cleaning_uses_no_python_udf_or_shuffle(plan_of):
    plan = plan_of(clean_logins)
    assert "Python" not in plan
    assert count_nodes(plan, "Exchange") == 0
    assert "ReadSchema: struct<msg_offset:bigint,msg_value:binary>" in plan


def test_latest_logins_uses_partial_aggregation_before_single_shuffle(plan_of):
    plan = plan_of(latest_logins)
    assert count_nodes(plan, "Exchange") == 1
    assert "partial_max_by" in plan


@pytest.mark.parametrize("job", [latest_logins])
def test_filters_do_not_duplicate_json_parsing(plan_of, job):
    assert plan_of(job).count("from_json") == plan_of(decode_messages).count(
        "from_json"
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(user_login_profile)
    assert "PushedFilters: [IsNotNull(user_id)]" in plan
    assert "region_name" not in plan


def test_reading_accepted_records_prunes_quarantine_partition(plan_of):
    assert re.search(r"PartitionFilters: \[.*outcome", plan_of(read_login_csv))
