import random
from statistics import median

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from climbout.operators import ordering
from climbout.operators.components import connected_components
from climbout.operators.constraints import (
    ConstraintError,
    validate_constraints,
    find_constraint_violations,
)
from climbout.operators.edit_distance import find_nearest_within_two_edits
from climbout.operators.kmeans import with_cluster
from climbout.operators.raking import fit_margins
from climbout.operators.skew import skew_safe_lookup_join, salted_join
from climbout.schemas import Table
from tests import brute_force
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame with a hot group key, a null group key and one value in about half the rows."""
    rng = random.Random(1)
    groups = ["hot"] * 6 + [None, "a", "z"]
    rows = [
        (
            rng.choice([*groups, f"g{i}"]),
            rng.choice([5.0, rng.choice([-0.0, 0.0, rng.random() * 9])]),
            i,
        )
        for i in rng.sample(range(10_000), 600)
    ]
    return spark.createDataFrame(rows, "g string, v double, id long")


@pytest.mark.parametrize("slices", [None, 1, 23])
class TestOrdering:
    def test_row_numbers_are_consecutive_and_ordered(self, skewed, slices):
        actual_df = ordering.with_row_number(skewed, ["g", "id"], "n", slices)
        expected_df = skewed.select(F.row_number().over(Window.orderBy("g", "id")), "*")
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)

    def test_ranks_match_window_rank(self, skewed, slices):
        actual_df = ordering.with_group_rank(skewed, ["g"], "v", "id", "rank", slices)
        expected_df = skewed.select(
            "*", F.rank().over(Window.partitionBy("g").orderBy("v"))
        )
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)

    def test_neighbours_match_window_lag_and_lead(self, skewed, slices):
        actual_df = ordering.with_position_and_neighbours(
            skewed, ["g"], ["v", "id"], ["id"], slices
        )
        window = Window.partitionBy("g").orderBy("v", "id")
        window_cols = (
            column.over(window)
            for column in (F.row_number(), F.lag("id"), F.lead("id"))
        )
        expected = collect_sorted_rows(skewed.select("id", *window_cols))
        assert (
            collect_sorted_rows(
                actual_df, "id", "position", "previous.id", "following.id"
            )
            == expected
        )

    def test_medians_are_exact(self, skewed, slices):
        actual_df = ordering.summarize_with_median(
            skewed, ["g"], "v", "id", {"n": F.count("*")}, slices
        )
        groups = skewed.groupBy("g").agg(F.collect_list("v")).collect()
        assert_same_rows(
            actual_df.collect(),
            [(g, len(values), median(values)) for g, values in groups],
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(("null_safe", "spread_by"), [(True, None), (False, "id")])
def test_salted_join_matches_unsalted_join(large, skewed, how, null_safe, spread_by):
    skewed_df = large.createDataFrame(skewed.collect(), skewed.schema)
    lookup_df = large.createDataFrame(
        [("hot", 1), ("hot", 2), (None, 3), ("a", 4), ("?", 5)], "g string, w int"
    )
    actual_df = salted_join(
        skewed_df,
        lookup_df,
        ["g"],
        how,
        null_safe=null_safe,
        spread_by=spread_by,
        rows_per_shard=20,
    )
    join_condition = (
        skewed_df.g.eqNullSafe(lookup_df.g) if null_safe else skewed_df.g == lookup_df.g
    )
    assert "_salt" in get_physical_plan(actual_df)
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, join_condition, how).select(
            skewed_df.g, *actual_df.columns[1:]
        )
    )


def test_salting_distributes_duplicate_rows_across_partitions(large):
    df = large.range(0, 90_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k"
    )
    joined_df = salted_join(df, df.distinct(), ["k"], "left_semi", rows_per_shard=1_000)
    hot_key_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("k") == 0).alias("n")
    )
    partition_counts = [row.n for row in hot_key_counts_df.collect()]
    assert sum(partition_counts) == 30_000
    assert max(partition_counts) <= 15_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_aqe_splits_skewed_partition_in_lookup_join(spark, how, hot_key):
    session = spark.newSession()
    for key, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }.items():
        session.conf.set(key, value)
    df = session.range(0, 60_000, numPartitions=8).selectExpr(
        "id", f"IF(id % 3 = 0, {hot_key}, id) k"
    )
    joined_df = skew_safe_lookup_join(
        df, df.groupBy("k").agg(F.min("id").alias("first")), ["k"], how
    )
    assert len(joined_df.collect()) == (0 if how == "left_anti" else 60_000)
    assert "skew=true" in get_physical_plan(joined_df)


def test_connected_components_handles_long_chains_and_high_degree_nodes(spark):
    rng = random.Random(2)
    chain = rng.sample(range(200), 200)
    edges = (
        list(zip(chain, chain[1:]))
        + [(999, leaf) for leaf in range(300, 400)]
        + [(7_000, 7_000)]
    )
    edges += [
        (rng.randrange(1_000, 1_150), rng.randrange(1_000, 1_150)) for _ in range(100)
    ]
    expected = {
        node: min(component)
        for component in brute_force.merge_overlapping_sets(edges)
        for node in component
    }
    actual_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert collect_sorted_rows(actual_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def find_nearest_matches(spark, probes, targets):
    matches_df = find_nearest_within_two_edits(
        spark.createDataFrame([(text,) for text in probes], "text string"),
        spark.createDataFrame(list(enumerate(targets)), "target_id long, text string"),
    )
    return collect_sorted_rows(matches_df, "text", "distance", "target_id")


@pytest.mark.parametrize("target_count", [2, 15, 90])
def test_fuzzy_lookup_matches_brute_force_search(spark, target_count):
    rng = random.Random(3)
    alphabet = "aabé\N{AIRPLANE DEPARTURE}" + chr(0)

    def generate_texts(count):
        stems = {
            "".join(rng.choices(alphabet, k=rng.randint(0, 7))) for _ in range(count)
        }
        return (
            stems
            | {stem + " Field, North" for stem in stems}
            | {"x" * 300 + min(stems)}
        )

    def add_typos(text):
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randint(0, 1) :]
            )
        return text

    targets = sorted(generate_texts(target_count))
    rng.shuffle(targets)
    probes = (
        generate_texts(90) | set(map(add_typos, rng.choices(targets, k=200)))
    ) - set(targets)
    best_matches = (
        (
            probe,
            *min(
                (brute_force.edit_distance(probe, text), i)
                for i, text in enumerate(targets)
            ),
        )
        for probe in probes
    )
    assert find_nearest_matches(spark, probes, targets) == sorted(
        row for row in best_matches if row[1] <= 2
    )


def test_fuzzy_lookup_handles_many_long_near_duplicates(spark):
    targets = ["x" * 1_200 + f"{number:03d}" * 5 + "y" * 1_200 for number in range(100)]
    probes = [text[1:] + "z" for text in targets]
    assert find_nearest_matches(spark, probes, targets) == [
        (text, 2, i) for i, text in enumerate(probes)
    ]


@pytest.mark.parametrize("digits", [1, 6, 15])
def test_raking_fits_both_margins_of_poorly_scaled_tables(digits):
    rng = np.random.default_rng(4)
    tables, weights, totals = (
        np.ceil(10 ** rng.uniform(0, digits, shape))
        for shape in [(3_000, 12, 3), (3_000, 12), (3_000, 3)]
    )
    fitted = fit_margins(tables, weights, totals)
    np.testing.assert_allclose(fitted.sum(axis=1), totals, rtol=1e-10)
    shares = fitted.sum(axis=2) / totals.sum(axis=1, keepdims=True)
    np.testing.assert_allclose(
        shares, weights / weights.sum(axis=1, keepdims=True), rtol=1e-10
    )
    factors = fitted / tables
    outer_product = factors[:, :, :1] * factors[:, :1, :] / factors[:, :1, :1]
    np.testing.assert_allclose(factors, outer_product, rtol=1e-9)


def test_kmeans_recovers_well_separated_clusters(spark):
    rng = random.Random(5)
    centroids = [(0, 0), (0, 50), (50, 0), (90, 90)]
    rows = [
        (i % 4, *(rng.gauss(coord, 3) for coord in centroids[i % 4]))
        for i in range(200)
    ]
    points_df = spark.createDataFrame(rows, "cloud int, x double, y double")
    assignments = set(
        collect_sorted_rows(
            with_cluster(points_df, ["x", "y"], 4, "cluster"), "cloud", "cluster"
        )
    )
    assert sorted(cluster for _, cluster in assignments) == [0, 1, 2, 3]


@pytest.mark.parametrize(
    ("values", "used"),
    [([1.0] * 5, 1), ([1.0, 1.0, 2.0], 2), ([1.0] * 50 + [1.001, 1.002, 200.0], 4)],
)
def test_kmeans_has_no_empty_clusters_given_enough_distinct_points(spark, values, used):
    points_df = spark.createDataFrame([(value,) * 5 for value in values], list("abcde"))
    assignments = set(
        collect_sorted_rows(
            with_cluster(points_df, list("abcde"), 4, "cluster"), "a", "cluster"
        )
    )
    assert sorted(cluster for _, cluster in assignments) == list(range(used))


def test_reports_unique_and_not_null_constraint_violations(spark):
    table = Table(
        "t", {"id": "int", "name": "string"}, keys=(("id",),), required=("id", "name")
    )
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (3, "")], table.ddl)
    assert collect_sorted_rows(find_constraint_violations(df, table)) == [
        ("(id) must be unique", 2),
        ("name is required", 1),
    ]
    with pytest.raises(ConstraintError, match="must be unique"):
        validate_constraints(df, table)
    validate_constraints(df.filter("id = 3"), table)
