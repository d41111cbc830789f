"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from ordermill.operators.images import field_usage
from ordermill.plans.feed import fields, routing, volume
from ordermill.plans.golden import backlog, build, items
from ordermill.plans.mirrors import states
from ordermill.plans.supply import quantities
from ordermill.sources.tables import read_feed


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain_job(job, *args):
        job(spark, str(data_root / "sf0.001"), *args).explain("formatted")
        return capsys.readouterr().out

    return explain_job


def test_order_number_filter_is_pushed_down_to_all_five_mirrors(plan_of):
    pushed_filters = re.findall(
        r"PushedFilters: .*EqualTo\(ebeln,42\)",
        plan_of(build.golden_single_order, "42"),
    )
    assert len(pushed_filters) == 5


def test_wide_mirror_scan_prunes_unused_columns(plan_of):
    (schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(items.item_price_amounts)
    )
    assert re.findall(r"(\w+):", schema) == ["ebeln", "ebelp", "menge", "netpr"]


@pytest.mark.parametrize(
    "job",
    [
        routing.validation_field_errors,
        routing.project_configured_fields,
        volume.approx_replication_lag,
    ],
)
def test_envelopes_are_parsed_once_without_python_udfs(plan_of, job):
    plan = plan_of(job)
    assert plan.count("from_json(") == 1 and "Python" not in plan


def test_row_versions_are_partially_deduplicated_before_shuffle(plan_of):
    plan = plan_of(states.shipping_mirror_as_of)
    assert "row_number(), 1, Partial" in plan and "LessThan(arrived_at" in plan


@pytest.mark.parametrize(
    "job",
    [
        lambda *args: field_usage(read_feed(*args)),
        fields.field_value_profile,
        volume.approx_hot_rows,
    ],
)
def test_profiles_scan_feed_once_without_shuffling_by_value_or_row_key(plan_of, job):
    plan = plan_of(job)
    assert plan.count("ReadSchema") == 1 and not re.search(
        r"hashpartitioning\(.*\b(value|row_key)#", plan
    )


@pytest.mark.parametrize(
    "job", [backlog.golden_relevant_changes, quantities.delivery_date_slippage]
)
def test_only_changed_mirror_rows_are_sorted(plan_of, job):
    plan_tree = plan_of(job).split("\n\n")[0]
    assert plan_tree.index("Window") < plan_tree.index("LeftSemi")
