"""Disaggregate annual sector passengers into months using the distribution of screened traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climbout.functions.periods import in_years, year_of
from climbout.model import ANNUAL_YEARS, SECTORS
from climbout.operators.raking import rake_cells

MONTHLY_MEASURES = ("total_pax", *SECTORS.values())


def rake_to_annual(annual: DataFrame, monthly: DataFrame) -> DataFrame:
    """Estimate monthly sector passengers that sum to the annual sector totals and preserve monthly shares.

    Each airport-year is a matrix of twelve months by three sectors, stored in one row. It can only
    be raked if every value in both sources is positive.
    """
    sector_cols = list(SECTORS.values())
    month_struct = F.struct(
        "date_key", "total_pax", F.array(*sector_cols).alias("sectors")
    )
    screened = (
        monthly.filter(in_years(ANNUAL_YEARS))
        .dropna(subset=list(MONTHLY_MEASURES))
        .filter(F.least(*MONTHLY_MEASURES) > 0)
        .groupBy("airport_id", year_of().alias("year"))
        .agg(F.sort_array(F.collect_list(month_struct)).alias("months"))
        .filter(F.size("months") == 12)
    )
    boarded = annual.dropna(subset=sector_cols).filter(F.least(*sector_cols) > 0)
    estimates = rake_cells(
        F.col("cells"), F.col("months.total_pax"), F.array(*sector_cols)
    )
    cell_index = F.col("cell")
    return (
        screened.join(boarded, ["airport_id", "year"])
        .withColumn("cells", F.flatten("months.sectors"))
        .withColumn("estimates", estimates)
        .select(
            "*",
            F.posexplode(F.arrays_zip("cells", "estimates")).alias("cell", "figures"),
        )
        .select(
            "airport_id",
            (F.col("year") * 100 + cell_index / len(sector_cols) + 1)
            .cast("int")
            .alias("date_key"),
            F.get(F.lit(list(SECTORS)), cell_index % len(sector_cols)).alias("sector"),
            F.col("figures.cells").alias("screened_pax"),
            F.col("figures.estimates").alias("estimated_pax"),
        )
    )
