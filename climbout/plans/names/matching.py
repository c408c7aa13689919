"""Fuzzy matching and entity resolution for place names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climbout.functions.names import normalize_name
from climbout.functions.ratios import percent
from climbout.model import ANNUAL, MONTHLY
from climbout.operators.components import connected_components
from climbout.operators.edit_distance import find_nearest_within_two_edits
from climbout.operators.frames import union_all
from climbout.operators.pivot import pivot_metrics, with_date_key
from climbout.operators.skew import skew_safe_lookup_join
from climbout.plans.quality.dropped_rows import find_unmatched_names
from climbout.plans.star import facts
from climbout.plans.star.joins import with_airport
from climbout.sources.scratch import materialize


def suggest_airports(stg_monthly: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the best-matching airport within an edit distance of two for each unmatched name.

    Names are compared without normalization. Ties are broken by the lowest ``airport_id``.
    """
    name_col = MONTHLY.name_column
    unmatched = materialize(find_unmatched_names(stg_monthly, MONTHLY, airports))
    candidates = airports.groupBy(F.col(name_col).alias("text")).agg(
        F.min("airport_id").alias("target_id")
    )
    matches = find_nearest_within_two_edits(
        unmatched.select(F.col("geo").alias("text")), candidates
    )
    suggestions = matches.withColumnsRenamed({"text": "geo", "target_id": "airport_id"})
    enriched = with_airport(suggestions.join(unmatched, "geo"), airports, name_col)
    return enriched.select("geo", "airport_id", name_col, "distance", "row_count")


def compute_dropped_traffic(stg_monthly: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute the passengers per airport that the monthly load drops because of name variants.

    A variant is an unlisted name with the same normalized form as one of the airport's two names. Forms
    shared by several airports are ambiguous and excluded. Use the result to prioritize fixes by impact.
    """
    pax_rows = with_date_key(
        facts.filter_by_measures(stg_monthly, MONTHLY, ["total_pax"]), MONTHLY
    )
    place_totals = pivot_metrics(pax_rows, ["geo"], facts.TOTAL_PASSENGERS).dropna()
    loaded = facts.resolve_airports(place_totals, airports, MONTHLY)
    listed = facts.listed_names(airports, MONTHLY).withColumn("listed", F.lit(True))
    variants = place_totals.join(listed, "geo", "left").filter(F.col("listed").isNull())
    airport_lookup = (
        _explode_place_names(airports)
        .groupBy(normalize_name("place_name").alias("form"))
        .agg(
            F.min("airport_id").alias("airport_id"),
            F.max("airport_id").alias("last_id"),
        )
        .filter((F.col("airport_id") == F.col("last_id")) & (F.col("form") != ""))
    )
    dropped = (
        skew_safe_lookup_join(
            variants.withColumn("form", normalize_name("geo")), airport_lookup, ["form"]
        )
        .groupBy("airport_id")
        .agg(F.count("*").alias("spellings"), F.sum("total_pax").alias("dropped_pax"))
    )
    combined_pax = F.col("dropped_pax") + F.zeroifnull("total_pax")
    return dropped.join(loaded, "airport_id", "left").select(
        *dropped.columns,
        F.col("total_pax").alias("loaded_pax"),
        percent("dropped_pax", combined_pax).alias("dropped_pct"),
    )


def group_name_variants(
    staging_tables: Iterable[DataFrame], airport_tables: Iterable[DataFrame]
) -> DataFrame:
    """Assign each name to a group of names linked by a shared airport or normalized form.

    Names with the same normalized form start as a single node, and only forms used by an airport can
    add links. The graph therefore has one node per airport, with edges only where airports share a form.
    """
    mentions = union_all(
        [_explode_place_names(df) for df in airport_tables]
        + [df.select(F.col("geo").alias("place_name")) for df in staging_tables]
    )
    # Fall back to the raw name if it has no letters or digits; it cannot collide with a normalized form.
    match_key = F.when(F.col("form") == "", F.col("place_name")).otherwise(
        F.col("form")
    )
    distinct_mentions = mentions.filter(F.col("place_name").isNotNull()).distinct()
    mentions = materialize(
        distinct_mentions.withColumn("form", normalize_name("place_name")).withColumn(
            "form", match_key
        )
    )

    airport_names = mentions.filter(F.col("airport_id").isNotNull())
    form_nodes = airport_names.groupBy("form").agg(F.min("airport_id").alias("node"))
    components = connected_components(
        skew_safe_lookup_join(airport_names, form_nodes, ["form"]).select(
            "airport_id", "node"
        )
    )
    nodes_with_roots = skew_safe_lookup_join(form_nodes, components, ["node"], "left")
    form_roots = nodes_with_roots.select(
        "form", F.coalesce("root", "node").alias("root")
    )
    group_key = F.struct(
        "root", F.when(F.col("root").isNull(), F.col("form")).alias("form")
    )
    mentions_with_roots = skew_safe_lookup_join(mentions, form_roots, ["form"], "left")
    members = materialize(
        mentions_with_roots.select("place_name", "airport_id", group_key.alias("group"))
    )
    groups = members.groupBy("group").agg(
        F.min("place_name").alias("group_name"),
        F.count_distinct("place_name").alias("group_size"),
        F.count_distinct("airport_id").alias("airports"),
    )
    names = members.select("group", "place_name").distinct()
    return skew_safe_lookup_join(names, groups, ["group"]).drop("group")


def _explode_place_names(airports: DataFrame) -> DataFrame:
    place_names = F.array(ANNUAL.name_column, MONTHLY.name_column)
    return airports.select("airport_id", F.explode(place_names).alias("place_name"))
