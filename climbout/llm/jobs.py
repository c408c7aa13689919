"""Jobs that apply the corpus operators to the tables in a data directory, using production settings.

Each job reports on every row. Large operator outputs are replaced with a digest.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climbout.llm import (
    line_dedup,
    mixing,
    near_dedup,
    pii,
    quality,
    substring_dedup,
    suffix_dedup,
    top_k,
    warc,
)
from climbout.llm.packing import pack_pieces
from climbout.llm.rows import stored
from climbout.llm.spans import total_length
from climbout.llm.tokens import tokenize_into_pieces
from climbout.sources.scratch import new_scratch_dir

TOKENIZER = "byte_bpe_50k.json"
SOURCE_WEIGHTS = mixing.cyclic_weights((3, 1, 2))
MIX_VOLUME = 1.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document and count pattern matches by type."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pattern_spans = F.filter("pii_spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return pii.find_personal_data(docs_df, pii.fit_pii_model(docs_df)).select(
        "doc_id",
        *map(count_matches, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the top-k neighbors by inner product for a sample of embeddings (every 100th id by default)."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", top_k.quantize("embedding", 1024).alias("vector")
    )
    return top_k.find_top_inner_products(
        vectors_df.filter(F.col("vec_id") % query_every == 0), vectors_df, k
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC archives, read them back, and return each page's record metadata."""
    warc_dir = out_dir or new_scratch_dir(spark)
    warc.write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    metadata_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records_df = stored(
        warc.read_warc(spark, warc_dir)
        .withColumns(metadata_cols)
        .drop("payload", "url")
    )
    return warc.resolve_revisits(records_df, list(metadata_cols)).select(
        "page_id", *metadata_cols, "record_type", "refers_to"
    )


def repeated_bytes(
    spark: SparkSession, data_dir: str, min_bytes: int = 400
) -> DataFrame:
    """Remove long duplicate substrings and report removal statistics per document."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return suffix_dedup.remove_repeated_bytes(docs_df, min_bytes).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        total_length("removed_spans").alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality using heuristic rules and boosted trees trained on the labelled documents."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality_model(docs_df, read_table(spark, data_dir, "labels"))
    scored_df = quality.score_quality(docs_df, model)
    return scored_df.select(
        "doc_id", *quality.REPORTED_STATISTICS, "base_failed", "kept", "quality_score"
    )


def boilerplate_lines(
    spark: SparkSession, data_dir: str, min_sites: int = 10
) -> DataFrame:
    """Remove boilerplate lines shared by many sources from each document."""
    docs_df = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return line_dedup.remove_boilerplate(docs_df, min_sites=min_sites)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return each piece's position."""
    return pack_pieces(
        build_checksummed_pieces(
            read_table(spark, data_dir, "documents"), tokenizer_dir
        ).drop("ids")
    )


def build_checksummed_pieces(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece with its token ids and their CRC32. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    pieces_df = tokenize_into_pieces(
        docs_df, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    )
    return pieces_df.withColumn("ids_crc32", F.crc32("ids"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its near-duplicate cluster."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return near_dedup.group_near_duplicates(docs_df).select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources by weight and report the number of words sampled from each document."""
    docs_df = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan_df = mixing.plan_mix(docs_df, SOURCE_WEIGHTS, MIX_VOLUME)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def copied_passages(
    spark: SparkSession, data_dir: str, min_words: int = 50
) -> DataFrame:
    """Remove long passages that appear in an earlier document and report removal statistics per document."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return substring_dedup.remove_copied_passages(docs_df, min_words).select(
        "doc_id",
        "n_words",
        total_length("removed_spans").alias("n_removed"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )
