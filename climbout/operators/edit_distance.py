"""Exact nearest-match search within edit distance two, without pairwise comparison.

Two strings are within two edits if both split into the same prefix, middle and suffix, with a gap
of at most one character on either side of the middle. Each string emits these splits as join keys,
the best target is kept for each key, and probes are joined to the result.

Splitting at every position would produce thousands of keys per name. However, the first edit can be
assumed to lie where the strings diverge from the left, and the last where they diverge from the
right. Strings are split only at these branch positions, which are few regardless of a string's
length or how many others share its suffix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climbout.operators.frames import union_all
from climbout.operators.skew import skew_safe_lookup_join, spread
from climbout.sources.scratch import materialize

JOIN_KEY = ["distance", "pieces"]
STRIDE = 8


def find_nearest_within_two_edits(
    probes_df: DataFrame, targets_df: DataFrame
) -> DataFrame:
    """Return each matched probe ``text`` with its nearest ``target_id`` and edit ``distance`` (1 or 2).

    Both inputs must have a non-null ``text``, and no probe may equal a target. Ties go to the smallest
    ``target_id``. An edit inserts, deletes or replaces one code point.
    """
    max_target_length = targets_df.agg(F.max(F.length("text"))).scalar()
    eligible_df = probes_df.filter(F.length("text") <= max_target_length + 2).select(
        "text"
    )
    combined_df = union_all([eligible_df, targets_df.select("text", "target_id")])
    texts_df = materialize(
        spread(combined_df, "text").withColumn(
            "text_id", F.monotonically_increasing_id()
        )
    )
    keys_df = _generate_join_keys(
        materialize(
            spread(texts_df.join(_find_branch_positions(texts_df), "text_id"), "text")
        )
    )

    is_target = F.col("target_id").isNotNull()
    lookup_df = (
        keys_df.filter(is_target)
        .groupBy(JOIN_KEY)
        .agg(F.min("target_id").alias("target_id"))
    )
    # Prevent a broadcast join: Spark's size estimates ignore how many keys each string generates.
    matches_df = skew_safe_lookup_join(
        keys_df.filter(~is_target).drop("target_id"), lookup_df.hint("merge"), JOIN_KEY
    )
    nearest_df = matches_df.groupBy("text_id").agg(
        F.min(F.struct("distance", "target_id"))["target_id"].alias("target_id")
    )

    # Hashed keys can collide, so verify each probe's best match against the original strings.
    candidates_df = nearest_df.join(texts_df.drop("target_id"), "text_id")
    pairs_df = candidates_df.join(
        texts_df.select("target_id", F.col("text").alias("target")), "target_id"
    )
    distances_df = pairs_df.select(
        "text", "target_id", F.levenshtein("text", "target", 2).alias("distance")
    )
    return (
        distances_df.filter("distance > 0")
        .groupBy("text", "target_id")
        .agg(F.min("distance").alias("distance"))
    )


def _find_branch_positions(texts_df: DataFrame) -> DataFrame:
    """Return the offsets from both ends of each string at which a probe and a target can diverge.

    Strings are scanned in chunks of ``STRIDE`` characters. A chunk is exploded into characters only if
    a probe and a target share the prefix before it, and strings with that prefix differ within it.
    """
    scan_text, start, chunk, offset = map(F.col, ("reading", "start", "stride", "step"))
    scan_directions = F.posexplode(F.array("text", F.reverse("text"))).alias(
        "backwards", "reading"
    )
    chunks_df = (
        texts_df.select(
            "text_id", F.isnotnull("target_id").alias("is_target"), scan_directions
        )
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.length(scan_text), F.lit(STRIDE)))
        )
        .withColumn("path", F.xxhash64("backwards", F.left(scan_text, start)))
        .withColumn("stride", scan_text.substr(start + 1, F.lit(STRIDE)))
        .drop("reading")
    )
    chars_df = (
        _filter_branching_paths(chunks_df, chunk)
        .withColumn(
            "step",
            F.explode(
                F.sequence(F.lit(0), F.least(F.length(chunk), F.lit(STRIDE - 1)))
            ),
        )
        .withColumns(
            {
                "path": F.xxhash64("path", F.left(chunk, offset)),
                "onward": chunk.substr(offset + 1, F.lit(1)),
            }
        )
        .select(
            "text_id",
            "is_target",
            "backwards",
            (start + offset).alias("depth"),
            "path",
            "onward",
        )
    )
    return (
        _filter_branching_paths(chars_df, F.col("onward"))
        .groupBy("text_id")
        .agg(
            F.collect_list(F.when(F.col("backwards") == 0, F.col("depth"))).alias(
                "left_forks"
            ),
            F.collect_list(F.when(F.col("backwards") == 1, F.col("depth"))).alias(
                "right_forks"
            ),
        )
    )


def _filter_branching_paths(df: DataFrame, next_segment: Column) -> DataFrame:
    """Keep rows whose ``path`` is shared by a probe and a target and has differing next segments."""
    segment_hash = F.xxhash64(next_segment)
    is_branch = (F.min(segment_hash) < F.max(segment_hash)) & (
        F.min("is_target") < F.max("is_target")
    )
    branches_df = df.groupBy("path").agg(is_branch.alias("is_fork")).filter("is_fork")
    return skew_safe_lookup_join(df, branches_df, ["path"], "left_semi")


def _generate_join_keys(texts_df: DataFrame) -> DataFrame:
    """Generate each string's join keys. Strings sharing a key are at most ``distance`` edits apart."""
    text = F.col("text")
    branch_pos = F.col("fork")
    length = F.length("text")

    def build_split(
        distance: int, start: Column, end: Column, suffix_start: Column
    ) -> Column:
        """Build a split whose prefix ends at the branch position and whose middle spans start to end."""
        fields = {
            "distance": F.lit(distance),
            "start": start,
            "end": end,
            "resume": suffix_start,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def build_two_gap_splits(suffix_len: Column) -> Column:
        widths = [(first, second) for first in (0, 1) for second in (0, 1)]
        return F.array(
            *(
                build_split(
                    2, branch_pos + a, length - suffix_len - b, length - suffix_len
                )
                for a, b in widths
            )
        )

    # A single edit, or two adjacent edits, is determined by the left branch position alone.
    one_gap_splits = [
        build_split(d, branch_pos, branch_pos, branch_pos + width)
        for d in (1, 2)
        for width in range(d + 1)
    ]
    splits = F.concat(
        F.array(*one_gap_splits),
        F.flatten(F.transform("right_forks", build_two_gap_splits)),
    )
    start = F.col("start")
    end = F.col("end")
    suffix_start = F.col("resume")
    segments = (
        F.left(text, branch_pos),
        text.substr(start + 1, end - start),
        text.substr(suffix_start + 1, length),
    )
    return (
        texts_df.withColumn("fork", F.explode("left_forks"))
        .select("text", "text_id", "target_id", "fork", F.inline(splits))
        .filter((start <= end) & (suffix_start <= length))
        .select(
            "text_id", "target_id", "distance", F.xxhash64(*segments).alias("pieces")
        )
    )
