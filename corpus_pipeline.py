"""Pipeline that turns raw documents into packed training sequences.

Each stage's output is written to shared storage and read back by the next, so losing an executor never
forces Spark to recompute an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climbout.llm import jobs
from climbout.llm.line_dedup import remove_boilerplate
from climbout.llm.mixing import mix_sources
from climbout.llm.near_dedup import drop_near_duplicates
from climbout.llm.packing import pack_pieces
from climbout.llm.quality import drop_low_quality, fit_quality_model
from climbout.llm.rows import stored, unpack_doc
from climbout.llm.texts import WORD_PATTERN


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the heuristic rules or the fitted tree model, including null and empty texts."""
    return drop_low_quality(
        docs, fit_quality_model(docs, jobs.read_table(spark, sf_dir, "labels"))
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents that have no words left as a result.

    ``n_chars`` is recomputed for modified texts. Other documents pass through unchanged, even if null or empty.
    """
    cleaned_df = remove_boilerplate(
        docs.select("doc_id", "source", "text", F.struct("*").alias("doc"))
    )
    is_changed = F.col("n_removed_lines") > 0
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("doc.n_chars"))
    return unpack_doc(
        cleaned_df.filter(~is_changed | F.col("text").rlike(WORD_PATTERN)),
        text=F.col("text"),
        n_chars=n_chars,
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest ID in each group. Texts without words are kept."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share. Repeated documents keep their ID."""
    return mix_sources(docs, jobs.SOURCE_WEIGHTS, jobs.MIX_VOLUME)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token IDs of every row, including duplicates, into sequences. A null text yields only the end token."""
    return pack_pieces(jobs.build_checksummed_pieces(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_per_group),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
