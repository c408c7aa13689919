from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from climbout.model import MONTHLY
from climbout.operators.constraints import ConstraintError
from climbout.plans.quality.jobs import check_integer_measures
from climbout.plans.staging.jobs import validate_staging
from climbout.plans.star import jobs, rebuild
from climbout.plans.star.model import Star
from climbout.schemas import DIMENSIONS, FACTS, INVALID_PERIODS
from climbout.sources.major_airports import MAJOR_AIRPORTS
from climbout.sources.tables import SchemaError, Tables
from climbout.sources.warehouse import Warehouse
from tests.support import (
    airport,
    make_annual_total,
    assert_matches_reference_sql,
    figure,
    make_monthly_total,
    collect_sorted_rows,
)


def test_truncates_annual_values_before_sum_and_monthly_values_after(spark, tables):
    data_dir = tables(
        airport_list=[airport(1, "Avon")],
        stg_annual=[
            make_annual_total(2019, "Avon", value) for value in ("10.9", "5.9", "n/a")
        ],
        stg_monthly=[
            make_monthly_total("Jan-19", "Avon", value)
            for value in ("10.9", "5.9", "n/a")
        ]
        + [make_monthly_total("Feb-19", "Avon", value) for value in ("-3", "0.5")],
    )
    assert collect_sorted_rows(
        jobs.fact_airport_annual(spark, data_dir), "total_pax", "intl_pax"
    ) == [(15, None)]
    monthly_df = jobs.fact_airport_monthly(spark, data_dir)
    assert collect_sorted_rows(monthly_df, "date_key", "total_pax") == [
        (201901, 16),
        (201902, -2),
    ]


def test_bigint_overflow_fails_load_only_for_listed_airports(spark, tables):
    def make_raw_values(geo):
        return ["9" * 15] * 9_300 + ["0.5"] if geo == "Huge" else ["7"]

    staging_rows = {
        "stg_annual": [
            make_annual_total(2019, geo, value)
            for geo in ("Avon", "Huge")
            for value in make_raw_values(geo)
        ],
        "stg_monthly": [
            make_monthly_total("Jan-19", geo, value)
            for geo in ("Avon", "Huge")
            for value in make_raw_values(geo)
        ],
    }
    unlisted_dir, listed_dir = (
        tables(airport_list=[airport(1, name)], **staging_rows)
        for name in ("Avon", "Huge")
    )
    for job in (jobs.fact_airport_annual, jobs.fact_airport_monthly):
        assert collect_sorted_rows(job(spark, unlisted_dir), "total_pax") == [(7,)]
    assert collect_sorted_rows(
        Star(spark, unlisted_dir).monthly_totals.filter("total_pax > 0")
    ) == [(1, 201901, 7)]
    assert collect_sorted_rows(
        check_integer_measures(spark, listed_dir), "exact_sum"
    ) == [(sum(map(Decimal, make_raw_values("Huge"))),)]
    with pytest.raises(Exception, match="OVERFLOW"):
        jobs.fact_airport_annual(spark, listed_dir)


def test_annual_fact_filters_to_year_range_and_keeps_rows_with_unknown_metrics(
    spark, tables
):
    rows = [
        figure(str(year), "Avon", "Cargo", "5") for year in (2018, 2019, 2024, 2025)
    ]
    fact_df = jobs.fact_airport_annual(
        spark, tables(airport_list=[airport(1, "Avon")], stg_annual=rows)
    )
    assert collect_sorted_rows(fact_df) == [
        (1, year, *[None] * 5) for year in (2019, 2024)
    ]


def test_facts_join_on_exact_source_specific_airport_name(spark, tables, out_dir):
    values_by_name = {"Béla Yearly": "1", "Béla Monthly": "20", "Bela Monthly": "300"}
    data_dir = tables(
        airport_list=[
            airport(1, "Béla Yearly", "Béla Monthly"),
            airport(2, "B", "Béla Monthly"),
        ],
        stg_annual=[
            make_annual_total(2019, name, value)
            for name, value in values_by_name.items()
        ],
        stg_monthly=[
            make_monthly_total(month, name, value)
            for name, value in values_by_name.items()
            for month in ("Jan-19", "Foo-19")
        ],
    )
    assert collect_sorted_rows(
        jobs.fact_airport_annual(spark, data_dir), "airport_id", "total_pax"
    ) == [(1, 1)]
    monthly_df = jobs.fact_airport_monthly(spark, data_dir, out_dir)
    assert collect_sorted_rows(monthly_df, "airport_id", "total_pax") == [
        (1, 20),
        (2, 20),
    ]
    quarantine_df = Warehouse(spark, out_dir).read(INVALID_PERIODS.name)
    assert collect_sorted_rows(quarantine_df) == [
        make_monthly_total("Foo-19", "Béla Monthly", "20")
    ]


def test_airline_fact_is_national_and_starts_in_2019(spark, tables):
    period_geo_pairs = [
        ("Jan-81", "Canada"),
        ("Dec-18", "Canada"),
        ("Jan-19", "Canada"),
        ("Feb-19", "West"),
    ]
    data_dir = tables(
        stg_airline=[figure(*pair, "Load factor", "80.5") for pair in period_geo_pairs]
    )
    fact_df = jobs.fact_airline_monthly(spark, data_dir)
    assert collect_sorted_rows(fact_df, "date_key", "load_factor") == [(201901, 80.5)]


@pytest.mark.parametrize(
    ("months", "count", "last"),
    [
        (["Sep-19", "Apr-20"], 16, (202004, 2020, 4, "April", 2, 0, 1)),
        (["Jun-18", "dec-30"], 1, (201901, 2019, 1, "January", 1, 1, 0)),
        (["Dec-99"], 972, (209912, 2099, 12, "December", 4, 0, 0)),
    ],
)
def test_dim_date_ends_at_chronologically_latest_month(
    spark, tables, months, count, last
):
    data_dir = tables(
        stg_monthly=[make_monthly_total(month, "Unlisted", None) for month in months]
    )
    date_rows = collect_sorted_rows(jobs.dim_date(spark, data_dir))
    assert (len(date_rows), date_rows[-1]) == (count, last)


def test_refresh_overwrites_all_dimensions_and_facts(
    spark, small_dir, messy_dir, out_dir
):
    jobs.refresh_star(spark, small_dir, out_dir)
    jobs.refresh_star(spark, messy_dir, out_dir)
    warehouse = Warehouse(spark, out_dir)
    for table in DIMENSIONS:
        assert_matches_reference_sql(warehouse.read(table.name), table.name, messy_dir)
    for table in FACTS.values():
        fact_df = warehouse.read(table.name)
        assert_matches_reference_sql(fact_df.drop("fact_id"), table.name, messy_dir)
        fact_ids = [
            row[-1] for row in collect_sorted_rows(fact_df, *table.keys[0], "fact_id")
        ]
        assert fact_ids == list(range(1, len(fact_ids) + 1))


@pytest.mark.parametrize(
    "airports",
    [[airport(1, "Avon"), airport(1, "Béla")], [airport(1, "Avon", city=None)]],
)
def test_constraint_violation_leaves_existing_star_unchanged(
    spark, tables, out_dir, airports
):
    jobs.dim_airport(spark, tables(airport_list=[airport(5, "Corr")]), out_dir)
    with pytest.raises(ConstraintError, match="dim_airport"):
        jobs.refresh_star(spark, tables(airport_list=airports), out_dir)
    warehouse = Warehouse(spark, out_dir)
    assert warehouse.table_names == ["dim_airport"]
    assert collect_sorted_rows(warehouse.read("dim_airport")) == [airport(5, "Corr")]


def test_failed_rebuild_publishes_nothing_and_resumes_from_failure(
    spark, messy_dir, out_dir
):
    inputs = Tables(spark, messy_dir)
    staging = inputs.all_staging()
    error_expr = F.raise_error("made-up failure").cast("string")

    def inject_failure(df, column, condition=F.lit(True)):
        return df.withColumn(
            column,
            F.when(condition & F.col(column).isNotNull(), error_expr).otherwise(
                F.col(column)
            ),
        )

    failing_staging = {
        **staging,
        MONTHLY: inject_failure(
            staging[MONTHLY], "raw_value", F.col("ref_date") == "Jan-24"
        ),
    }
    with pytest.raises(Exception, match="made-up failure"):
        rebuild.StarRebuild(
            Warehouse(spark, out_dir), failing_staging, inputs.airports, "nightly"
        ).run()
    warehouse = Warehouse(spark, out_dir)
    assert warehouse.table_names == []

    # The other two fact tables are complete, so the retry must not read their staging tables again.
    retry_staging = {
        source: inject_failure(df, "raw_value") for source, df in staging.items()
    }
    retry_staging[MONTHLY] = staging[MONTHLY]
    rebuild.StarRebuild(warehouse, retry_staging, inputs.airports, "nightly").run()
    assert_matches_reference_sql(
        rebuild.summarize_facts_by_year(warehouse), "resume_refresh", messy_dir
    )
    assert_matches_reference_sql(
        rebuild.summarize_tables(warehouse), "refresh_star", messy_dir
    )


@pytest.mark.parametrize("job", [validate_staging, jobs.refresh_star])
def test_missing_staging_column_raises_schema_error(spark, tables, job):
    data_dir = tables()
    path = f"{data_dir}/stg_airline.parquet"
    pq.write_table(pq.read_table(path).drop_columns("status"), path)
    with pytest.raises(SchemaError, match="stg_airline lacks status"):
        job(spark, data_dir)


def test_starter_list_satisfies_dimension_constraints(spark, empty_dir):
    airports_df = jobs.dim_airport(spark, empty_dir, starter_list=True)
    expected = [
        (index, details[0]) for index, details in enumerate(MAJOR_AIRPORTS, start=1)
    ]
    assert collect_sorted_rows(airports_df, "airport_id", "iata_code") == expected
