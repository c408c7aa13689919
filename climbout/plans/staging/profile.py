"""Profile the staging tables: row counts, status flags, periods, metric labels and duplicates."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climbout.functions.numbers import is_number, number
from climbout.functions.periods import is_valid_period, period_key, year_of
from climbout.functions.ratios import percent
from climbout.model import (
    AIRLINE,
    ANNUAL,
    CELL,
    MONTHLY,
    NOT_AVAILABLE,
    SUPPRESSED,
    Source,
)
from climbout.operators.frames import union_all
from climbout.operators.pivot import with_period_key
from climbout.operators.skew import (
    KEY_ROW_COUNT,
    skew_safe_lookup_join,
    apply_bloom_filter,
    salted_join,
)
from climbout.session import run_concurrently
from climbout.sources.scratch import materialize_with_stats

# Identifies a filing: the few rows, one per metric, that a reporting unit submits for a period.
FILING_KEY = ("ref_date", "geo", "unit_id")

# 2^14 buckets give a distinct-count sketch a standard error of 0.8 percent.
SKETCH_BITS = 14


def for_each_source(
    staging: Mapping[Source, DataFrame],
    transform: Callable[[DataFrame, Source], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to each staging table and union the results, tagged with ``source_name``."""

    def transform_source(source: Source) -> DataFrame:
        return transform(staging[source], source).select(
            F.lit(source.name).alias("source_name"), "*"
        )

    spark = next(iter(staging.values())).sparkSession
    return union_all(run_concurrently(spark, transform_source, staging))


def validate(rows: DataFrame, source: Source) -> DataFrame:
    """Return one summary row counting rows, missing values by flag, invalid periods and duplicates.

    Distinct cells are counted exactly. Each filing's mapped metrics are shuffled as one bitmask instead
    of one row per metric, which makes the shuffle several times smaller.
    """
    is_flagged = F.coalesce(
        F.col("status").isin(SUPPRESSED, NOT_AVAILABLE), F.lit(False)
    )
    is_numeric = F.col("numeric")
    counts = {
        "row_count": F.count("*"),
        "suppressed_rows": F.count_if(F.col("status") == SUPPRESSED),
        "unavailable_rows": F.count_if(F.col("status") == NOT_AVAILABLE),
        "unexplained_rows": F.count_if(~is_numeric & ~is_flagged),
        "flagged_number_rows": F.count_if(is_flagged & is_numeric),
    }
    filings = (
        rows.withColumns(
            {"numeric": is_number("raw_value"), "bit": _metric_bit(source)}
        )
        .groupBy(*FILING_KEY, F.when(F.col("bit") == 1, F.col("metric")))
        .agg(
            F.bit_or("bit").alias("bits"),
            *(count.alias(name) for name, count in counts.items()),
        )
    )
    totals = {
        **{name: F.col(name) for name in counts},
        "unreadable_period_rows": F.when(~is_valid_period(source), F.col("row_count")),
        "surplus_rows": F.col("row_count") - F.bit_count("bits"),
    }
    return filings.agg(
        *(F.zeroifnull(F.sum(value)).alias(name) for name, value in totals.items())
    )


def repeated_cells(rows: DataFrame, source: Source) -> DataFrame:
    """Find duplicate cells and count their rows and distinct values, treating null as a value.

    Duplicates are rare, so a cheap first pass finds the filings that have more rows than metrics, and
    only their rows are grouped by cell and value.
    """
    metric_count = F.bit_count(F.bit_or(_metric_bit(source)))
    filings = rows.groupBy(*FILING_KEY).agg(
        F.count("*").alias(KEY_ROW_COUNT), metric_count.alias("metrics")
    )
    candidate_filings = materialize_with_stats(
        filings.filter(F.col(KEY_ROW_COUNT) > F.col("metrics"))
    )
    candidate_rows = apply_bloom_filter(
        rows.select(*CELL, "raw_value"), candidate_filings, FILING_KEY
    )
    return (
        salted_join(
            candidate_rows,
            candidate_filings.select(*FILING_KEY),
            FILING_KEY,
            "left_semi",
            census=candidate_filings,
        )
        .groupBy(*CELL, "raw_value")
        .count()
        .groupBy(*CELL)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_values"))
        .filter(F.col("row_count") > 1)
    )


def normalize(rows: DataFrame, source: Source) -> DataFrame:
    """Parse each row's period key and numeric value, adding a ``gap_reason`` when the value is null."""
    reason = (
        F.when(F.col("status") == SUPPRESSED, "suppressed")
        .when(F.col("status") == NOT_AVAILABLE, "not_available")
        .when(F.trim("raw_value") != "", "not_a_number")
        .otherwise("blank")
    )
    typed = with_period_key(rows, source).withColumn("value_num", number("raw_value"))
    return typed.select(
        "period_key",
        "geo",
        "unit_id",
        "metric",
        "value_num",
        F.when(F.col("value_num").isNull(), reason).alias("gap_reason"),
    )


def audit_statuses(rows: DataFrame) -> DataFrame:
    """Count rows per raw status flag, keeping suppressed and not-available values separate."""
    flagged = rows.filter(F.col("status").isNotNull())
    return flagged.groupBy("status").agg(F.count("*").alias("row_count"))


def audit_periods(rows: DataFrame) -> DataFrame:
    """Compare how each period string parses under the monthly (always 20YY) and airline century rules."""
    outcome = (
        F.when(F.col("plain_key").isNull(), "unparseable")
        .when(F.col("plain_key") != F.col("windowed_key"), "previous_century")
        .otherwise("ok")
    )
    return (
        rows.groupBy("ref_date")
        .agg(F.count("*").alias("row_count"))
        .withColumns(
            {"plain_key": period_key(MONTHLY), "windowed_key": period_key(AIRLINE)}
        )
        .select(
            "ref_date",
            "plain_key",
            "windowed_key",
            outcome.alias("outcome"),
            "row_count",
        )
    )


def metric_labels(rows: DataFrame, source: Source) -> DataFrame:
    """List each metric label and unit with its target fact column and the unit's share of the label's rows."""
    measure = F.coalesce(
        *(
            F.when(F.col("metric") == label, name)
            for name, label in source.metrics.items()
        )
    )
    unit_counts = rows.groupBy("metric", "scalar_factor").agg(
        F.count("*").alias("row_count")
    )
    label_counts = unit_counts.groupBy("metric").agg(
        F.sum("row_count").alias("label_rows")
    )
    return skew_safe_lookup_join(unit_counts, label_counts, ["metric"]).select(
        "metric",
        "scalar_factor",
        measure.alias("measure"),
        "row_count",
        percent("row_count", "label_rows").alias("factor_share_pct"),
    )


def approx_coverage(rows: DataFrame, source: Source) -> DataFrame:
    """Count rows and estimate distinct places and series, per year and overall (null year).

    One scan builds HyperLogLog sketches per year, which are then merged for the overall row.
    """
    year = F.col("period_key") if source is ANNUAL else year_of("period_key")
    valid_rows = with_period_key(rows, source).filter(F.col("period_key").isNotNull())

    def build_sketch(*columns: str) -> Column:
        all_non_null = F.least(
            F.lit(True), *(F.col(name).isNotNull() for name in columns)
        )
        return F.hll_sketch_agg(F.when(all_non_null, F.xxhash64(*columns)), SKETCH_BITS)

    def estimate_distinct(name: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)

    return (
        valid_rows.groupBy(year.alias("year"))
        .agg(
            F.count("*").alias("row_count"),
            build_sketch("geo").alias("places"),
            build_sketch("geo", "unit_id", "metric").alias("series"),
        )
        .rollup("year")
        .agg(
            F.sum("row_count").alias("row_count"),
            estimate_distinct("places"),
            estimate_distinct("series"),
        )
    )


def _metric_bit(source: Source) -> Column:
    """Assign a unique bit flag to each mapped metric. Unmapped labels share the lowest bit."""
    labels = enumerate(source.metrics.values(), start=1)
    bits = (
        F.when(F.col("metric") == label, 1 << position) for position, label in labels
    )
    return F.coalesce(*bits, F.lit(1))
