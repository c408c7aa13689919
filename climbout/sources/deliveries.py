"""Readers for CSV deliveries, stored as a table of file contents or as a directory of files.

Both readers return one row per data line, with ``file_id``, ``dataset``, ``file_name``, ``line``,
``file_fault``, ``line_fault`` and the parsed ``record``, whose fields are null if there is an error.
A row with a null ``line`` is either a placeholder that keeps rejected and empty files in the output, or
holds an unparsed ``chunk`` of lines for ``read_chunks``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from climbout.functions import csv_lines
from climbout.model import SOURCES
from climbout.operators.frames import union_all
from climbout.operators.skew import skew_safe_lookup_join
from climbout.sources.files import Folder
from climbout.sources.scratch import materialize_with_stats

# Maps staging columns to CSV headers. The metric header depends on the dataset.
HEADERS = {
    "ref_date": "REF_DATE",
    "geo": "GEO",
    "metric": None,
    "raw_value": "VALUE",
    "status": "STATUS",
    "scalar_factor": "SCALAR_FACTOR",
}
RECORD_SCHEMA = StructType([StructField(name, StringType()) for name in HEADERS])

FILE_COLUMNS = ("file_id", "dataset", "file_name")
LAYOUT_COLUMNS = ("file_fault", "width", "positions")
LINES_PER_CHUNK = 2_000
CHUNK_TYPE = (
    "struct<number: int, width: int, positions: array<int>, lines: array<string>>"
)

HEADER_ROW_BYTES = 100
MAX_BROADCAST_HEADER_BYTES = 256 << 20


def read_delivery_table(files: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Parse CSV files stored one per row in ``csv_text``, passing through the ``carry`` columns.

    Each file's first chunk of lines is parsed in the task that reads it, without a shuffle. Remaining
    chunks are returned unparsed, so that a large file can be distributed across tasks.
    """
    file_lines = files.select(
        *FILE_COLUMNS, *carry, csv_lines.split_nonempty_lines("csv_text").alias("lines")
    )
    files_with_layout = _with_layout(file_lines.withColumn("header", F.get("lines", 0)))
    chunk_starts = F.sequence(
        F.lit(2), F.greatest(F.size("lines"), F.lit(2)), F.lit(LINES_PER_CHUNK)
    )
    chunk_array = F.transform(
        chunk_starts, lambda start: F.slice("lines", start, LINES_PER_CHUNK)
    )
    chunks = F.posexplode_outer(
        F.when(F.col("file_fault").isNull(), chunk_array)
    ).alias("number", "lines")

    is_first_chunk = F.col("number") == 0
    columns = (*FILE_COLUMNS, *carry, *LAYOUT_COLUMNS)
    deferred = F.when(
        ~is_first_chunk, F.struct("number", "width", "positions", "lines")
    )
    chunked = files_with_layout.select(*columns, chunks).select(
        *columns, deferred.alias("chunk"), "number", "lines"
    )
    lines = chunked.select(
        *columns,
        "chunk",
        F.explode_outer(F.when(is_first_chunk, F.col("lines"))).alias("line"),
    )
    return _parse_lines(lines, ["chunk", *carry])


def read_chunks(df: DataFrame) -> DataFrame:
    """Repartition and parse the remaining chunks in the stored output of ``read_delivery_table``."""
    chunks = (
        df.filter(F.isnotnull("chunk"))
        .select(*FILE_COLUMNS, "chunk.*")
        .repartition("file_id", "number")
    )
    lines = chunks.withColumns(
        {"file_fault": F.lit(None).cast("string"), "line": F.explode("lines")}
    )
    return _parse_lines(lines).withColumn("chunk", F.lit(None).cast(CHUNK_TYPE))


def read_delivery_folder(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Parse all files in ``<csv_dir>/<dataset>/``, regardless of size, name or compression.

    Files are read in splits, once for the headers and once for the data. ``file_id`` is a hash
    of the path. Spark skips hidden and zero-byte files, so they are listed separately.
    """
    text = spark.read.text(csv_dir, lineSep="\n", recursiveFileLookup=True)
    lines = text.select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.nullif(F.regexp_replace("value", r"\r\z", ""), F.lit("")).alias("line"),
    )
    files = materialize_with_stats(
        _list_files_with_layout(spark, csv_dir, _extract_headers(lines))
    )
    is_valid_file = F.col("file_fault").isNull()
    headers = files.filter(is_valid_file)
    row_bytes = F.octet_length("header") + 2 * F.octet_length("uri") + HEADER_ROW_BYTES
    if (
        headers.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]
        <= MAX_BROADCAST_HEADER_BYTES
    ):
        headers = F.broadcast(headers)

    data_lines = skew_safe_lookup_join(lines, headers, ["uri"]).filter(
        F.col("line") != F.col("header")
    )
    # Later lines identical to the header count as data, so add them back.
    repeated_headers = F.when(
        is_valid_file, F.array_repeat("header", F.col("copies").cast("int") - 1)
    )
    parsed = _parse_lines(
        union_all(
            [data_lines, files.withColumn("line", F.explode_outer(repeated_headers))]
        )
    )
    return parsed.withColumn("chunk", F.lit(None).cast(CHUNK_TYPE))


def _list_files_with_layout(
    spark: SparkSession, csv_dir: str, headers: DataFrame
) -> DataFrame:
    """List every file under ``csv_dir`` with its column layout, including files that Spark skipped."""
    listing = spark.createDataFrame(
        Folder(spark, csv_dir).all_files(), "path string, is_hidden boolean"
    )
    path = F.url_decode(
        F.replace(F.parse_url("uri", F.lit("PATH")), F.lit("+"), F.lit("%2B"))
    )
    segments = F.split("path", "/")
    files = listing.join(headers.withColumn("path", path), "path", "full").withColumns(
        {
            "file_id": F.xxhash64("path"),
            "dataset": F.element_at(segments, -2),
            "file_name": F.element_at(segments, -1),
        }
    )
    file_error = F.when(F.col("is_hidden") & F.isnull("uri"), "hidden_file").otherwise(
        F.col("file_fault")
    )
    return (
        _with_layout(files)
        .withColumn("file_fault", file_error)
        .select(*FILE_COLUMNS, *LAYOUT_COLUMNS, "uri", "header", "copies")
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first non-empty line as its header.

    If that line could be a valid header, ``copies`` is the number of times it occurs in the file.
    """
    line = F.col("line")
    position = F.when(line.isNotNull(), F.struct("split_start", "read_order"))
    return (
        lines.withColumn("read_order", F.monotonically_increasing_id())
        .groupBy("uri", F.when(line.contains(HEADERS["ref_date"]), line))
        .agg(
            F.min(position).alias("place"),
            F.min_by(line, position).alias("header"),
            F.count(line).alias("n"),
        )
        .groupBy("uri")
        .agg(
            F.min_by("header", "place").alias("header"),
            F.min_by("n", "place").alias("copies"),
        )
    )


def _with_layout(files: DataFrame) -> DataFrame:
    """Add each file's header field count, required column positions and rejection reason, if any."""
    metric_header = F.coalesce(
        *(
            F.when(F.col("dataset") == source.name, source.label_header)
            for source in SOURCES
        )
    )
    required_headers = [
        F.lit(header) if header else metric_header for header in HEADERS.values()
    ]

    def count_occurrences(header: Column) -> Column:
        return F.size("names") - F.size(F.array_remove("names", header))

    file_error = (
        F.when(metric_header.isNull(), "unknown_dataset")
        .when(F.col("header").isNull(), "empty_file")
        .when(~csv_lines.is_well_quoted("header", "raw_names"), "broken_header")
        .when(F.array_min("counts") == 0, "missing_column")
        .when(F.array_max("counts") > 1, "repeated_column")
    )
    positions = F.transform(
        "wanted", lambda name: F.array_position("names", name).cast("int") - 1
    )
    return (
        files.withColumns(
            {
                "raw_names": csv_lines.extract_raw_fields("header"),
                "wanted": F.array(*required_headers),
            }
        )
        .withColumn("names", F.transform("raw_names", csv_lines.field_text))
        .withColumn("counts", F.transform("wanted", count_occurrences))
        .withColumns(
            {"file_fault": file_error, "width": F.size("names"), "positions": positions}
        )
    )


def _parse_lines(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    has_line = F.col("line").isNotNull()
    line_error = F.when(
        ~csv_lines.is_well_quoted("line", "fields"), "broken_quoting"
    ).when(has_line & (F.size("fields") != F.col("width")), "wrong_field_count")
    # Selecting the fields before unquoting them keeps the generated code small enough to be JIT-compiled.
    selected_fields = {
        name: F.get("fields", F.get("positions", index))
        for index, name in enumerate(HEADERS)
    }
    record = F.struct(*(csv_lines.field_text(F.col(name)) for name in HEADERS)).cast(
        RECORD_SCHEMA
    )
    return (
        lines.withColumn("fields", csv_lines.extract_raw_fields("line"))
        .withColumn("line_fault", line_error)
        .withColumn("fields", F.when(F.col("line_fault").isNull(), F.col("fields")))
        .withColumns(selected_fields)
        .select(
            *FILE_COLUMNS,
            "line",
            "file_fault",
            "line_fault",
            record.alias("record"),
            *carry,
        )
    )
