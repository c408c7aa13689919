"""Invariants that must hold across job results for any input."""

import random

from pyspark.sql import functions as F

from climbout.model import SOURCES
from climbout.plans.quality import jobs as quality
from climbout.plans.quality import suite
from climbout.plans.recovery import jobs as recovery
from climbout.plans.star.jobs import surrogate_key
from climbout.plans.star.model import Star
from tests.support import read_table, collect_sorted_rows


def test_reconciliation_counts_match_staging_row_counts(spark, messy_dir):
    reconciliation_df = quality.dq_row_reconciliation(spark, messy_dir)
    row_counts = dict(
        reconciliation_df.groupBy("source_name").sum("row_count").collect()
    )
    assert row_counts == {
        source.name: len(read_table(messy_dir, f"stg_{source.name}"))
        for source in SOURCES
    }


def test_missing_months_minus_orphans_equals_net_missing_count(spark, messy_dir):
    net_missing_count = (
        suite.run_monthly_checks(Star(spark, messy_dir))
        .first()
        .missing_airport_month_rows
    )
    (orphan_count,) = quality.dq_orphan_monthly_dates(spark, messy_dir).first()
    assert (
        quality.dq_missing_airport_months(spark, messy_dir).count() - orphan_count
        == net_missing_count
    )


def test_recovery_bridge_reconciles_with_system_totals(spark, messy_dir):
    bridge_df = recovery.recovery_bridge(spark, messy_dir)
    bridge_total = F.expr("baseline_pax + change_pax + new_pax - silent_pax")
    system_totals = collect_sorted_rows(
        recovery.recovery_system(spark, messy_dir), "year", "total_pax", "recovery_pct"
    )
    assert (
        collect_sorted_rows(bridge_df, "year", bridge_total, "recovery_pct")
        == system_totals
    )
    assert (system_totals[0][0], system_totals[0][2]) == (2019, 100)


def test_rollup_totals_match_across_aggregation_levels(spark, messy_dir):
    levels = recovery.recovery_rollup(spark, messy_dir).groupBy(
        "scope", F.col("quarter") == 0
    )
    totals = [row[2:] for row in levels.sum("total_pax", "baseline_pax").collect()]
    assert len(totals) == 6 and len(set(totals)) == 1


def test_surrogate_keys_do_not_depend_on_row_order_or_partitioning(
    spark, tables, messy_dir
):
    rng = random.Random(1)
    inputs = {
        name: read_table(messy_dir, name) for name in ("stg_monthly", "airport_list")
    }
    reordered_dir = tables(
        **{name: rng.sample(rows, len(rows)) for name, rows in inputs.items()}
    )
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "11")
    assert collect_sorted_rows(
        surrogate_key(other_session, reordered_dir)
    ) == collect_sorted_rows(surrogate_key(spark, messy_dir))
