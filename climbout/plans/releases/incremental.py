"""Incrementally update stored fact tables without a full rebuild."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climbout.functions.numbers import exact_sum
from climbout.functions.periods import year_of
from climbout.model import MONTHLY, Source
from climbout.operators.constraints import conform_to_schema, validate_constraints
from climbout.operators.frames import revise, union_all
from climbout.operators.pivot import pivot_metrics, with_date_key
from climbout.operators.skew import apply_bloom_filter, split_by_bloom_filter
from climbout.plans.star import facts
from climbout.plans.star.rebuild import (
    partition_column,
    with_fact_id,
    write_and_validate,
)
from climbout.schemas import FACT_AIRPORT_MONTHLY, FACTS, Table
from climbout.sources.scratch import materialize_with_stats
from climbout.sources.warehouse import TableFiles, Warehouse, collect_partition_values

FACT_TABLE = FACT_AIRPORT_MONTHLY.name
CHANGES_TABLE = f"{FACT_TABLE}_changes"
GRAIN = ["airport_id", "date_key"]
PLACE_PERIOD_KEY = ["ref_date", "geo"]


def recompute_affected_sums(merged_staging: DataFrame, notices: DataFrame) -> DataFrame:
    """Recompute exact sums and the staging row count (``rows_left``) for each place and month in ``notices``.

    Sums are recomputed rather than adjusted by deltas, so applying a batch is idempotent.
    """
    combined = union_all(
        [
            merged_staging.withColumn("is_row", F.lit(True)),
            notices.select(*PLACE_PERIOD_KEY),
        ]
    )
    count_exprs = (
        F.count("is_row").alias("rows_left"),
        F.count_if(F.isnull("is_row")).alias("notices"),
    )
    sums = pivot_metrics(
        with_date_key(combined, MONTHLY),
        facts.PLACE_MONTH_KEY,
        MONTHLY.metrics,
        *count_exprs,
        total=exact_sum,
    )
    return sums.filter("notices > 0").drop("notices")


def compute_fact_changes(
    existing_facts: DataFrame, sums: DataFrame, airports: DataFrame
) -> DataFrame:
    """Derive monthly fact inserts, updates and deletes from the output of ``recompute_affected_sums``.

    Existing facts are pruned with a Bloom filter to avoid shuffling unaffected rows.
    """
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    resolved = facts.resolve_airports(sums, airports, MONTHLY).drop("geo")
    recomputed = materialize_with_stats(
        facts.truncate_measures(resolved, MONTHLY.metrics)
    )
    candidates = apply_bloom_filter(existing_facts, recomputed, GRAIN)
    return (
        recomputed.withColumn(
            "new", F.when(F.col("rows_left") > 0, F.struct(*MONTHLY.metrics))
        )
        .join(
            candidates.select(*GRAIN, F.struct(*MONTHLY.metrics).alias("old")),
            GRAIN,
            "left",
        )
        .filter(~old.eqNullSafe(new))
        .select(
            *GRAIN,
            change_kind.alias("change_kind"),
            old["total_pax"].alias("old_total_pax"),
            "new.*",
        )
    )


def write_changed_months(warehouse: Warehouse, changes: DataFrame) -> TableFiles:
    """Merge ``compute_fact_changes`` output into the monthly fact, rewriting and validating only affected years."""
    years = collect_partition_values(changes, year_of())
    table = FACT_AIRPORT_MONTHLY

    def merge_changes(df: DataFrame) -> DataFrame:
        upserts = _assign_fact_ids(
            changes.filter(F.col("change_kind") != "deleted"), df, warehouse, table
        )
        return conform_to_schema(
            union_all([df.join(changes, GRAIN, "left_anti"), upserts]),
            table.with_fact_id(),
        )

    files = warehouse.rewrite(
        FACT_TABLE,
        years,
        year_of(),
        lambda df: revise(df, changes, GRAIN, merge_changes, "date_key"),
    )
    validate_constraints(warehouse.load(files.holding(years)), table.with_fact_id())
    return files


def write_renamed_airports(
    warehouse: Warehouse,
    source: Source,
    read_staging: Callable[[DataFrame], DataFrame],
    old_airports: DataFrame,
    new_airports: DataFrame,
) -> dict[str, TableFiles]:
    """Rewrite an airport fact after a dimension change. No-op if no names used by ``source`` changed.

    Facts for added, removed or renamed airports are deleted, then rebuilt from the new name, if any.
    ``read_staging`` returns the staging rows for the given places and may include false positives.
    """
    old_names = facts.place_names(old_airports, source).withColumnRenamed(
        "geo", "old_geo"
    )
    name_pairs = facts.place_names(new_airports, source).join(
        old_names, "airport_id", "full"
    )
    renamed = materialize_with_stats(
        name_pairs.filter(~F.col("geo").eqNullSafe(F.col("old_geo")))
    )
    if renamed.isEmpty():
        return {}
    table = FACTS[source]
    existing_facts = warehouse.read(FACTS[source].name)
    airports = renamed.withColumnRenamed("geo", source.name_column)
    rebuilt_facts = facts.build_fact(source, read_staging(renamed), airports)
    candidates, unaffected = split_by_bloom_filter(
        existing_facts, renamed, ["airport_id"]
    )
    false_positives = candidates.join(renamed, "airport_id", "left_anti")
    merged = union_all(
        [
            unaffected,
            false_positives,
            _assign_fact_ids(rebuilt_facts, candidates, warehouse, table),
        ]
    )
    return {
        table.name: write_and_validate(
            warehouse, table.with_fact_id(), merged, partition_column(table)
        )
    }


def _assign_fact_ids(
    upserts: DataFrame, existing_facts: DataFrame, warehouse: Warehouse, table: Table
) -> DataFrame:
    """Assign surrogate keys: updates keep their ``fact_id``, and inserts continue from the current maximum."""
    (grain,) = table.keys
    joined = materialize_with_stats(
        conform_to_schema(upserts, table).join(
            existing_facts.select(*grain, "fact_id"), list(grain), "left"
        )
    )
    inserts = with_fact_id(joined.filter(F.isnull("fact_id")).drop("fact_id"), table)
    max_id = warehouse.read(table.name).agg(F.zeroifnull(F.max("fact_id"))).scalar()
    renumbered_inserts = inserts.withColumn("fact_id", F.col("fact_id") + max_id)
    return union_all([joined.filter(F.isnotnull("fact_id")), renumbered_inserts])
