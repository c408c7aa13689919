"""Revision history of published values and point-in-time recovery metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climbout.functions import numbers
from climbout.functions.columns import alias_columns
from climbout.functions.ratios import percent
from climbout.model import CELL, FIRST_MONTH, MONTHLY
from climbout.operators.baseline import baseline_month_value
from climbout.operators.frames import latest_per_key, union_all
from climbout.operators.ordering import with_position_and_neighbours
from climbout.operators.pivot import pivot_metrics, with_date_key
from climbout.operators.skew import with_bloom_match_flag
from climbout.plans.releases.notices import RELEASE_ORDER
from climbout.plans.star.facts import PLACE_MONTH_KEY, TOTAL_PASSENGERS, place_names

INITIAL_VINTAGE = 0


def build_revision_history(notices: DataFrame) -> DataFrame:
    """Return each notice as a numbered version of its cell, with its validity range and revision amount.

    The number of notices per cell is unbounded, so they are sequenced in chunks rather than in a single window.
    """
    value = F.when(~F.col("withdrawn"), numbers.number("raw_value"))
    versions = notices.select(
        *RELEASE_ORDER, *CELL, "withdrawn", value.alias("value_num")
    )
    sequenced = with_position_and_neighbours(
        versions.distinct(), CELL, RELEASE_ORDER, carry=["released_at", "value_num"]
    )
    revision = F.col("value_num") - F.col("previous.value_num")
    return sequenced.select(
        "notice_id",
        *CELL,
        "withdrawn",
        F.col("position").cast("int").alias("version_no"),
        F.col("released_at").alias("valid_from"),
        F.col("following.released_at").alias("valid_to"),
        "value_num",
        revision.cast(numbers.NUMBER_TYPE).alias("revision"),
    )


def recovery_by_vintage(
    staging: DataFrame, notices: DataFrame, airports: DataFrame
) -> DataFrame:
    """Compute system-wide monthly recovery as of each vintage (a calendar month of releases).

    Merging and pivoting once per vintage would scan staging repeatedly. Instead, this computes deltas for
    each place and month, only in the vintages that change it, and then sums those deltas.
    """
    vintage_key = F.year("released_at") * 100 + F.month("released_at")
    notices = notices.withColumn("vintage_key", vintage_key)
    airport_counts = (
        place_names(airports, MONTHLY).groupBy("geo").agg(F.count("*").alias("copies"))
    )
    versioned_totals = _totals_by_validity_range(
        _filter_to_calendar(staging), _filter_to_calendar(notices)
    )

    delta_cols = ("facts", "totals", "total_pax")
    system_deltas = (
        _place_deltas_by_vintage(versioned_totals.join(airport_counts, "geo"))
        .groupBy("date_key", "since")
        .agg(*(F.sum(F.col(name) * F.col("copies")).alias(name) for name in delta_cols))
    )
    vintages = notices.agg(F.collect_set("vintage_key")).scalar()
    return (
        system_deltas.withColumn("vintages", vintages)
        .withColumn("vintage_key", F.explode("vintages"))
        .filter(F.col("since") <= F.col("vintage_key"))
        .groupBy("vintage_key", "date_key")
        .agg(
            F.sum("facts").alias("facts"),
            F.when(F.sum("totals") > 0, F.sum("total_pax")).alias("total_pax"),
        )
        .filter(F.col("facts") > 0)
        .drop("facts")
        .withColumn("baseline_pax", baseline_month_value("total_pax", ["vintage_key"]))
        .withColumn("recovery_pct", percent("total_pax", "baseline_pax"))
    )


def _filter_to_calendar(df: DataFrame) -> DataFrame:
    """Keep rows from ``FIRST_MONTH`` onward and replace ``ref_date`` with ``date_key``."""
    return (
        with_date_key(df, MONTHLY)
        .filter(F.col("date_key") >= FIRST_MONTH)
        .drop("ref_date")
    )


def _totals_by_validity_range(staging: DataFrame, notices: DataFrame) -> DataFrame:
    """Sum passengers by place, month and validity range, from vintage ``since`` to ``until`` (exclusive).

    Cells that the Bloom filter shows to have no notice are pre-aggregated by place and month before the shuffle.
    """
    cell_key = [*PLACE_MONTH_KEY, "unit_id", "metric"]

    # Deduplicating to the latest notice per cell and vintage keeps the window partitions small.
    cell_window = Window.partitionBy(*cell_key).orderBy("since")
    released_versions = (
        latest_per_key(notices, [*cell_key, "vintage_key"], RELEASE_ORDER)
        .withColumnRenamed("vintage_key", "since")
        .withColumn("until", F.lead("since").over(cell_window))
        .filter(~F.col("withdrawn"))
    )

    def sum_passengers(
        df: DataFrame, group_cols: list[str], *extra_aggs: Column
    ) -> DataFrame:
        return pivot_metrics(
            df,
            [*PLACE_MONTH_KEY, *group_cols],
            TOTAL_PASSENGERS,
            *extra_aggs,
            total=numbers.exact_sum,
        )

    # Union with the notices so that a single shuffle both sums each cell and finds its first notice.
    unit_metric = F.struct("unit_id", "metric")
    flagged = with_bloom_match_flag(staging, notices, cell_key, "is_noticed")
    staged = flagged.withColumns(
        {
            "figure": F.when(F.col("is_noticed"), unit_metric),
            "since": F.lit(INITIAL_VINTAGE),
        }
    )
    combined = union_all(
        [
            staged,
            notices.select(
                *PLACE_MONTH_KEY, unit_metric.alias("figure"), "vintage_key"
            ),
        ]
    )
    cell_totals = sum_passengers(
        combined,
        ["figure"],
        F.min("since").alias("since"),
        F.min("vintage_key").alias("until"),
    )
    initial_totals = cell_totals.filter(F.isnotnull("since")).drop("figure")

    all_totals = union_all(
        [initial_totals, sum_passengers(released_versions, ["since", "until"])]
    )
    return all_totals.groupBy(*PLACE_MONTH_KEY, "since", "until").agg(
        F.sum("total_pax").alias("total_pax")
    )


def _place_deltas_by_vintage(versioned_totals: DataFrame) -> DataFrame:
    """Compute deltas by place, month and vintage (``since``). ``copies`` counts the airports sharing the place.

    ``facts`` and ``totals`` are 1 when the month gains a fact row or a non-null total, respectively, and -1
    when it loses one. ``total_pax`` is the change in the truncated total.
    """
    events = versioned_totals.select(
        *PLACE_MONTH_KEY,
        "copies",
        "total_pax",
        F.posexplode(F.array("since", "until")).alias("ends", "since"),
    ).filter(F.col("since").isNotNull())

    place_month_window = Window.partitionBy(*PLACE_MONTH_KEY).orderBy("since")

    def running_net_sum(value: Column) -> Column:
        return F.sum(F.when(F.col("ends") == 1, -value).otherwise(value)).over(
            place_month_window
        )

    state_exprs = {
        "facts": (running_net_sum(F.lit(1)) > 0).cast("int"),
        "totals": (
            running_net_sum(F.col("total_pax").isNotNull().cast("int")) > 0
        ).cast("int"),
        "total_pax": F.zeroifnull(
            numbers.truncate_toward_zero(running_net_sum(F.col("total_pax")))
        ),
    }
    states = events.select(
        *PLACE_MONTH_KEY, "copies", "since", *alias_columns(state_exprs)
    )
    return states.withColumns(
        {
            name: F.col(name) - F.lag(name, 1, 0).over(place_month_window)
            for name in state_exprs
        }
    )
