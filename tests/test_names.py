from collections import Counter, defaultdict

import pytest

from climbout.plans.names import jobs
from tests import brute_force
from tests.brute_force import fold
from tests.support import sort_rows, read_table, collect_sorted_rows, query_reference

pytestmark = pytest.mark.parametrize("dataset", ["small_dir", "messy_dir"])


def test_suggestions_match_brute_force_search(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    airports = [(row[0], row[6]) for row in read_table(data_dir, "airport_list")]
    geo_counts = Counter(
        row[1] for row in read_table(data_dir, "stg_monthly") if row[1] is not None
    )
    expected = []
    for geo, count in geo_counts.items():
        distance, *nearest = min(
            (brute_force.edit_distance(geo, name), i, name) for i, name in airports
        )
        if distance in (1, 2):
            expected.append((geo, *nearest, distance, count))
    assert expected and collect_sorted_rows(
        jobs.suggest_airport_names(spark, data_dir)
    ) == sort_rows(expected)


def test_name_groups_match_reference_set_merge(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    names_by_airport = defaultdict(set)
    names_by_match_key = defaultdict(set)
    for row in read_table(data_dir, "airport_list") + read_table(
        data_dir, "airport_edits"
    ):
        names_by_airport[row[-7]] |= set(row[-2:]) - {None}
    staging_rows = read_table(data_dir, "stg_annual") + read_table(
        data_dir, "stg_monthly"
    )
    for name in {row[1] for row in staging_rows}.union(*names_by_airport.values()) - {
        None
    }:
        names_by_match_key[fold(name) or (name,)].add(name)

    expected = [
        (
            name,
            min(group),
            len(group),
            sum(bool(names & group) for names in names_by_airport.values()),
        )
        for group in brute_force.merge_overlapping_sets(
            [*names_by_airport.values(), *names_by_match_key.values()]
        )
        for name in group
    ]
    assert collect_sorted_rows(jobs.group_place_names(spark, data_dir)) == sort_rows(
        expected
    )


def test_unmatched_traffic_matches_reference_aggregation(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    pax_by_geo = Counter()
    columns = "source_name, measure, geo, period_key, value_num"
    for source, measure, geo, period, value in query_reference(
        columns, "typed_staging", data_dir
    ):
        if (source, measure) == ("monthly", "total_pax") and None not in (
            geo,
            period,
            value,
        ):
            pax_by_geo[geo] += value
    airports = read_table(data_dir, "airport_list")
    dropped_pax_by_airport = defaultdict(list)
    for geo in set(pax_by_geo) - {row[6] for row in airports}:
        matches = [
            row for row in airports if fold(geo) and fold(geo) in map(fold, row[5:])
        ]
        if len(matches) == 1:
            dropped_pax_by_airport[matches[0]].append(int(pax_by_geo[geo]))

    expected = [
        (
            row[0],
            len(dropped_pax),
            sum(dropped_pax),
            int(pax_by_geo[row[6]]) if row[6] in pax_by_geo else None,
        )
        for row, dropped_pax in dropped_pax_by_airport.items()
    ]
    actual_df = jobs.traffic_lost_to_spelling(spark, data_dir).drop("dropped_pct")
    assert expected and collect_sorted_rows(actual_df) == sort_rows(expected)
