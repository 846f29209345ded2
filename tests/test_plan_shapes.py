"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from caretally.operators.dedupe import first_per_key
from caretally.operators.joins import join_null_safe
from caretally.operators.ordering import top_per_group
from caretally.plans.checkups.attainment import build_period_matrix
from caretally.plans.intake.monitoring import report_freshness
from caretally.plans.prescriptions.compliance import (
    compute_compliance_by_facility,
    build_measured_days,
)
from caretally.plans.prescriptions.exceptions import find_unbooked_from_log
from caretally.settings import DEFAULTS
from caretally.sources.loads import LoadLedger
from caretally.sources.tables import read_table, read_tables


def test_reconciliation_shuffles_each_side_once_and_prunes_columns(
    spark, sample_dir, plan_of
):
    days_df = build_measured_days(
        *read_tables(spark, sample_dir, "prescriptions", "bookings"), DEFAULTS
    )
    plan = plan_of(compute_compliance_by_facility(days_df))
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == [
        "facility",
        "patient",
        "patient",
    ]
    assert not re.search("Broadcast|Window|Python|Cartesian", plan)
    scanned_columns = {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }
    assert scanned_columns == {
        "seq",
        "facility",
        "issued_on",
        "patient",
        "unit",
        "slot_ts",
        "status",
    }


def test_bookings_are_filtered_to_current_patients_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        find_unbooked_from_log(
            *read_tables(spark, sample_dir, "prescriptions", "bookings"),
            DEFAULTS.run_date,
        )
    )
    assert re.search(
        r"Exchange hashpartitioning\(patient\S* slot_date(?s:.*)BroadcastHashJoin .*LeftSemi",
        plan,
    )


def test_filters_are_pushed_down_and_date_is_parsed_once(spark, sample_dir, plan_of):
    plan = plan_of(
        build_period_matrix(read_table(spark, sample_dir, "checkups"), DEFAULTS)
    )
    (pushed_filters,) = re.findall(r"PushedFilters: (.*), ReadSchema", plan)
    assert all(
        predicate in pushed_filters
        for predicate in ("EqualTo(org_id", "EqualTo(close_reason", "In(exam_type")
    )
    assert plan.count("RLIKE(closed_at") == 1


def test_load_time_range_is_pushed_down(store, sample_dir, plan_of):
    cutoffs = [DEFAULTS.period_start, DEFAULTS.run_date]
    _, (_, load_df), _ = LoadLedger(store, "loads", sample_dir, "checkups").pending(
        None, cutoffs
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(loaded_at.*LessThan\(loaded_at",
        plan_of(load_df),
    )


def test_freshness_reads_no_file_content(spark, sample_dir, plan_of):
    assert "content" not in plan_of(report_freshness(spark, sample_dir))


def test_top_per_group_applies_partial_limit_before_shuffle(spark, plan_of):
    df = spark.range(100).withColumn("key", col("id") % 2)
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial",
        plan_of(top_per_group(df, ["key"], [col("id")], 10)),
    )


@pytest.mark.parametrize(
    "forced", ["true", "false"], ids=["library session", "plain session"]
)
@pytest.mark.parametrize("how", ["left", "inner", "left_anti", "left_semi"])
def test_lookup_with_hot_key_uses_skew_join_optimization(
    spark, configure, plan_of, how, forced
):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": forced,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id AS seq", "if(id % 4 = 0, id, null) AS key", "xxhash64(id)"
    )
    lookup_df = first_per_key(skewed_df, ["key"]).select(
        "key", col("seq").alias("first_seq")
    )
    result_df = join_null_safe(skewed_df, lookup_df, ["key"], how).agg(
        F.max(xxhash64("*"))
    )
    result_df.collect()
    assert "skew=true" in plan_of(result_df)
