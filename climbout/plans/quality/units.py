"""Completeness check for monthly totals that are non-null but have missing reporting units."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climbout.functions.numbers import exact_sum
from climbout.functions.periods import month_index_to_date_key, month_index
from climbout.model import MONTHLY
from climbout.operators.pivot import pivot_metrics, with_date_key
from climbout.plans.star import facts


def find_partial_totals(stg_monthly: DataFrame, airports: DataFrame) -> DataFrame:
    """Return airport-months whose total omits units, with the sum of those units' latest prior values.

    A unit is expected from its first reported month through its last. Each value is forward-filled until
    the unit's next report, so the check needs only one scan and one window, partitioned by geo and unit.
    """
    pax_rows = with_date_key(
        facts.filter_by_measures(stg_monthly, MONTHLY, ["total_pax"]), MONTHLY
    )
    unit_totals = pivot_metrics(
        pax_rows,
        [*facts.PLACE_MONTH_KEY, "unit_id"],
        facts.TOTAL_PASSENGERS,
        total=exact_sum,
    )
    report_month = month_index()
    pax = F.col("total_pax")
    next_report_month = F.lead(report_month).over(
        Window.partitionBy("geo", "unit_id").orderBy("date_key")
    )
    is_missing = F.col("month") > report_month
    partial_totals = (
        unit_totals.filter(pax.isNotNull())
        .withColumn(
            "through",
            F.coalesce(
                F.when(F.isnotnull("unit_id"), next_report_month - 1), report_month
            ),
        )
        .withColumn("month", F.explode(F.sequence(report_month, "through")))
        .groupBy("geo", month_index_to_date_key("month").alias("date_key"))
        .agg(
            F.sum(F.when(~is_missing, pax)).alias("total_pax"),
            F.count("unit_id").alias("expected_units"),
            F.count_if(is_missing).alias("missing_units"),
            F.sum(F.when(is_missing, pax)).alias("missing_pax"),
        )
        .filter("missing_units > 0 AND total_pax IS NOT NULL")
    )
    airport_totals = facts.truncate_measures(
        facts.resolve_airports(partial_totals, airports, MONTHLY), ["total_pax"]
    )
    return airport_totals.select("airport_id", *partial_totals.drop("geo").columns)
