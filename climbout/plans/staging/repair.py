"""Clean staging: standardize periods, place names and metrics, strip thousands separators and deduplicate.

A string is corrected only if the match is unambiguous. A cell whose rows have conflicting numeric
values is set to null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climbout.functions.names import normalize_name
from climbout.functions.numbers import number
from climbout.model import CELL, NATION, Source
from climbout.operators.constraints import find_duplicate_keys
from climbout.operators.frames import union_all
from climbout.operators.pivot import MONTHS_PER_CENTURY
from climbout.operators.skew import (
    KEY_ROW_COUNT,
    skew_safe_lookup_join,
    with_bloom_match_flag,
    salted_join,
    split_by_bloom_filter,
)
from climbout.plans.star.facts import listed_names
from climbout.schemas import STAGING_COLUMNS
from climbout.sources.scratch import materialize_with_stats
from climbout.sources.warehouse import TableFiles, Warehouse

CLEAN_TABLE = "clean_staging"
QUARANTINE_TABLE = "quarantine_conflicting_cells"
CLEAN_CELL_KEY = ("source_name", *CELL)

# Partition values for rows with a unique cell key and for possible duplicates.
UNIQUE = "alone"
DUPLICATE_CANDIDATE = "suspect"

# Supported month formats; the first is the canonical format used by the publisher.
MONTH_FORMATS = ("MMM-yy", "yy-MMM", "MMM-yyyy", "yyyy-MM")
GROUPED_DIGITS_PATTERN = r"\A *-?[0-9]{1,3}(?:,[0-9]{3})++(?:\.[0-9]+)? *\z"


def repair_rows(rows: DataFrame, source: Source, airports: DataFrame) -> DataFrame:
    """Standardize each row's cell key and parse ``value_num``, keeping the original row in ``published``."""
    rows = rows.select(
        *CELL, "raw_value", F.struct(*STAGING_COLUMNS).alias("published")
    )
    value = F.col("raw_value")
    cleaned_value = F.when(
        value.rlike(GROUPED_DIGITS_PATTERN), F.replace(value, F.lit(","))
    ).otherwise(value)
    repaired = _with_repaired_months(
        _with_repaired_places(rows, source, airports), source
    )
    repaired = repaired.withColumns(
        {"metric": _repaired_metric(source), "raw_value": cleaned_value}
    )
    return repaired.select(*CELL, number("raw_value").alias("value_num"), "published")


def write_clean_copy(
    warehouse: Warehouse, repaired: DataFrame
) -> dict[str, TableFiles]:
    """Deduplicate by source and repaired cell key, and quarantine the original rows of conflicting cells.

    Only the cell key hashes are shuffled to detect duplicates. A single pass writes unique rows directly and
    routes possible duplicates to a separate partition for merging. Both tables are written but not published.
    """
    hashed = repaired.withColumn("cell_hash", F.xxhash64(*CLEAN_CELL_KEY))
    duplicate_hashes = materialize_with_stats(
        find_duplicate_keys(hashed, ["cell_hash"]).select("cell_hash")
    )
    flagged = with_bloom_match_flag(
        hashed, duplicate_hashes, ["cell_hash"], "is_suspect"
    )

    is_corrected = F.struct(*CELL) != F.struct(*(f"published.{name}" for name in CELL))
    rows = flagged.select(
        *CLEAN_CELL_KEY,
        "value_num",
        F.lit(False).alias("is_conflict"),
        F.lit(1).cast("bigint").alias("source_rows"),
        is_corrected.cast("bigint").alias("respelt_rows"),
        F.when(F.col("is_suspect"), F.col("published")).alias("published"),
    )
    routed_files = warehouse.write(
        CLEAN_TABLE,
        rows,
        F.when(F.isnull("published"), UNIQUE).otherwise(DUPLICATE_CANDIDATE),
        gather=False,
    )
    candidates = warehouse.load(routed_files.holding([DUPLICATE_CANDIDATE]))

    is_conflict = F.coalesce(F.min("value_num") < F.max("value_num"), F.lit(False))
    deduplicated = candidates.groupBy(*CLEAN_CELL_KEY).agg(
        F.when(~is_conflict, F.min("value_num")).alias("value_num"),
        is_conflict.alias("is_conflict"),
        F.count("*").alias("source_rows"),
        F.sum("respelt_rows").alias("respelt_rows"),
    )
    merged_files = warehouse.write("merged_cells", deduplicated)
    clean_files = TableFiles(
        merged_files.schema,
        {**routed_files.holding([UNIQUE]).folders, **merged_files.folders},
    ).unsplit()

    conflicting_cells = warehouse.load(merged_files).filter("is_conflict")
    conflict_keys = materialize_with_stats(
        conflicting_cells.select(
            *CLEAN_CELL_KEY, F.col("source_rows").alias(KEY_ROW_COUNT)
        )
    )
    quarantined = salted_join(
        candidates, conflict_keys, CLEAN_CELL_KEY, "left_semi", census=conflict_keys
    )
    return {
        CLEAN_TABLE: clean_files,
        QUARANTINE_TABLE: warehouse.write(
            QUARANTINE_TABLE, quarantined.select("source_name", "published.*")
        ),
    }


def _with_repaired_places(
    rows: DataFrame, source: Source, airports: DataFrame
) -> DataFrame:
    """Standardize ``geo``, normalizing each distinct name once and joining only the rows that may need correction."""
    if source.name_column is None:
        canonical_names = rows.sparkSession.range(1).select(F.lit(NATION).alias("geo"))
    else:
        canonical_names = listed_names(airports, source)
    name_lookup = (
        canonical_names.groupBy(normalize_name("geo").alias("form"))
        .agg(F.min("geo").alias("place"), F.count("*").alias("names"))
        .filter("names = 1 AND form != ''")
    )
    geo_counts = (
        rows.groupBy("geo")
        .agg(F.count("*").alias(KEY_ROW_COUNT))
        .withColumn("form", normalize_name("geo"))
    )
    corrections = materialize_with_stats(
        skew_safe_lookup_join(geo_counts, name_lookup, ["form"])
        .filter("geo != place")
        .select("geo", "place", KEY_ROW_COUNT)
    )

    candidates, unaffected = split_by_bloom_filter(rows, corrections, ["geo"])
    joined = salted_join(
        candidates, corrections.drop(KEY_ROW_COUNT), ["geo"], "left", census=corrections
    )
    return union_all([unaffected, joined]).withColumn("geo", F.coalesce("place", "geo"))


def _with_repaired_months(rows: DataFrame, source: Source) -> DataFrame:
    """Standardize ``ref_date`` using a lookup of every month in the source's century in each supported format."""
    if source.century_start is None:
        return rows
    month_start = F.add_months(
        F.make_date(F.lit(source.century_start), F.lit(1), F.lit(1)),
        F.col("id").cast("int"),
    )
    month_strings = [F.date_format(month_start, pattern) for pattern in MONTH_FORMATS]
    month_lookup = rows.sparkSession.range(
        0, MONTHS_PER_CENTURY, numPartitions=1
    ).select(
        month_strings[0].alias("month"),
        F.explode(F.array(*map(F.lower, month_strings))).alias("spelling"),
    )
    joined = rows.join(
        F.broadcast(month_lookup),
        F.lower(F.trim("ref_date")) == F.col("spelling"),
        "left",
    )
    return joined.withColumn("ref_date", F.coalesce("month", "ref_date"))


def _repaired_metric(source: Source) -> Column:
    metric = F.col("metric")
    labels = list(source.metrics.values())
    label_lookup = F.create_map(
        *(
            expr
            for label in labels
            for expr in (normalize_name(F.lit(label)), F.lit(label))
        )
    )
    return F.coalesce(
        F.when(
            ~metric.isin(labels), F.try_element_at(label_lookup, normalize_name(metric))
        ),
        metric,
    )
