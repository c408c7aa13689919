"""Seed airport data for teams that do not maintain their own list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climbout.schemas import AIRPORT_LIST

# Canada's eight largest airports: IATA code, city, province, name, and the geo name used by both
# airport sources.
MAJOR_AIRPORTS = (
    (
        "YYZ",
        "Toronto",
        "Ontario",
        "Toronto Pearson International",
        "Toronto/Lester B Pearson International, Ontario",
    ),
    (
        "YVR",
        "Vancouver",
        "British Columbia",
        "Vancouver International",
        "Vancouver International, British Columbia",
    ),
    (
        "YYC",
        "Calgary",
        "Alberta",
        "Calgary International",
        "Calgary International, Alberta",
    ),
    (
        "YUL",
        "Montréal",
        "Quebec",
        "Montréal/Trudeau International",
        "Montréal/Pierre Elliott Trudeau International, Quebec",
    ),
    (
        "YOW",
        "Ottawa",
        "Ontario",
        "Ottawa/Macdonald-Cartier International",
        "Ottawa/Macdonald-Cartier International, Ontario",
    ),
    (
        "YEG",
        "Edmonton",
        "Alberta",
        "Edmonton International",
        "Edmonton International, Alberta",
    ),
    (
        "YWG",
        "Winnipeg",
        "Manitoba",
        "Winnipeg/Richardson International",
        "Winnipeg/James Armstrong Richardson International, Manitoba",
    ),
    (
        "YHZ",
        "Halifax",
        "Nova Scotia",
        "Halifax/Stanfield International",
        "Halifax/Robert L Stanfield International, Nova Scotia",
    ),
)


def major_airports(spark: SparkSession) -> DataFrame:
    """Return the eight airports in the ``airport_list`` schema, with IDs starting at 1."""
    rows = [
        (airport_id, *attributes, geo_name, geo_name)
        for airport_id, (*attributes, geo_name) in enumerate(MAJOR_AIRPORTS, start=1)
    ]
    return spark.createDataFrame(rows, AIRPORT_LIST.ddl)
