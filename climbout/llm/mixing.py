"""Resample sources to target mixture weights using entropy balancing.

Each document gets a sampling rate, its expected number of copies. The rates minimize relative entropy
to a uniform rate of 1, subject to each source meeting its target word count and no rate exceeding the
cap. The dual problem is convex with one Lagrange multiplier per source, and gives an exponential tilt:

    rate = min(cap, exp(multiplier * size))

Long documents affect the total most, so their rates change most. Newton's method solves for the
multipliers, with one aggregation over the size histogram per iteration. Systematic rounding then
converts the rates to integer copy counts.

The plan has one row per (stratum, size) histogram cell rather than per document. As long as it fits
within the session's broadcast threshold, it is applied with a broadcast join and no text is shuffled.
Everything runs as Spark SQL expressions, and no per-source table is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climbout.llm.rows import row_key, stored, unpack_doc
from climbout.llm.texts import WORD_PATTERN
from climbout.operators.ordering import with_row_number, with_group_rank
from climbout.operators.skew import KEY_ROW_COUNT, salted_join

MAX_NEWTON_STEPS = 100
RELATIVE_TOLERANCE = 1e-9
CONTENT_COLUMNS = ("text", "source")
CELL_KEY = ["stratum", "size"]

WeightFunction = Callable[[Column, Column], Column]


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    weights = [float(weight) for weight in cycle]
    return lambda _, position: F.get(
        F.lit(weights), ((position - 1) % len(weights)).cast("int")
    )


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Look up weights by source name, using ``default`` for null and unlisted sources."""

    def get_weight(source: Column, _: Column) -> Column:
        weight_map = F.map_from_arrays(
            F.lit(list(weights)), F.lit([float(weight) for weight in weights.values()])
        )
        return F.coalesce(F.try_element_at(weight_map, source), F.lit(float(default)))

    return get_weight


def plan_mix(
    docs: DataFrame, weight_fn: WeightFunction, volume: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Add each document's word count (``size``), its source's ``source_size`` and ``target``, and ``copies``.

    A budget of ``volume`` times the total word count is allocated to sources by weight. Each target is
    capped at ``max_copies`` times the source size, and the excess is redistributed. A source's output
    differs from its target by at most about half its longest document. Null is treated as a separate
    source. A document with no words has size 0 and gets one copy. Duplicate rows count as separate
    documents. The result is independent of row order and partitioning.
    """
    if max_copies < 1 or volume < 0:
        raise ValueError(
            "max_copies must be at least 1, and volume must not be negative"
        )
    # Build a non-null join key that sorts the null source last.
    stratum = F.coalesce(
        F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("~")
    ).alias("stratum")
    size = (
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN))
        .cast("long")
        .alias("size")
    )
    rows = docs.select(
        stratum,
        size,
        F.xxhash64(*row_key(CONTENT_COLUMNS)).alias("draw"),
        F.struct("*").alias("doc"),
    )
    doc_sizes = _with_row_id(rows.drop("doc"))
    histogram = stored(
        doc_sizes.groupBy(*CELL_KEY).agg(F.count("*").alias("documents"))
    )

    sources = _solve_dual(
        histogram,
        _compute_source_targets(histogram, weight_fn, volume, max_copies),
        max_copies,
    )
    plan = stored(
        _with_sampling_cutoffs(
            stored(_round_copy_counts(histogram, sources, max_copies)), doc_sizes
        )
    )

    planned = salted_join(
        rows,
        plan,
        CELL_KEY,
        "left",
        census=histogram.withColumnRenamed("documents", KEY_ROW_COUNT),
    )
    is_sampled = F.coalesce(F.col("draw") <= F.col("last_draw"), F.lit(False))
    planned = planned.withColumn(
        "copies", F.col("whole").cast("int") + is_sampled.cast("int")
    )
    if not plan.filter("surplus > 0").isEmpty():
        planned = _remove_surplus_copies(planned)
    return unpack_doc(
        planned,
        **{name: F.col(name) for name in ("size", "source_size", "target", "copies")},
    )


def mix_sources(
    docs: DataFrame, weight_fn: WeightFunction, volume: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Replicate each document, unchanged, according to its copy count from ``plan_mix``."""
    packed = docs.select("doc_id", *CONTENT_COLUMNS, F.struct("*").alias("row"))
    return plan_mix(packed, weight_fn, volume, max_copies).select(
        F.inline(F.array_repeat("row", F.col("copies")))
    )


def _with_row_id(df: DataFrame) -> DataFrame:
    """Add and materialize a unique ``row`` ID so duplicate rows can be distributed across tasks."""
    return stored(df.withColumn("row", F.monotonically_increasing_id()))


def _compute_source_targets(
    histogram: DataFrame, weight_fn: WeightFunction, volume: float, cap: int
) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit weight until no more sources hit the cap."""
    source_sizes = histogram.groupBy("stratum").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size")
    )
    source = F.when(F.col("stratum") != "~", F.substr("stratum", F.lit(2)))
    sources = with_row_number(source_sizes, ["stratum"], "position")
    sources = stored(sources.withColumn("weight", weight_fn(source, F.col("position"))))

    limit = cap * F.col("source_size").cast("double")
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = limit <= level * weight
        remaining_budget = volume * F.sum("source_size") - F.sum(
            F.when(is_capped, limit).otherwise(0.0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.select(
                "stratum", "source_size", F.least(limit, level * weight).alias("target")
            )
        level = next_level


def _solve_dual(histogram: DataFrame, targets: DataFrame, cap: int) -> DataFrame:
    """Solve for each source's ``multiplier``. Capped and zero-target sources start at their solution."""
    lower_bound = math.log(RELATIVE_TOLERANCE**2)
    upper_bound = math.log(cap)
    target = F.col("target")
    initial = (
        F.when(target >= cap * F.col("source_size"), upper_bound)
        .when(target <= 0, lower_bound)
        .otherwise(0.0)
    )
    state = targets.withColumns(
        {"multiplier": initial, "low": F.lit(lower_bound), "high": F.lit(upper_bound)}
    )
    for _ in range(MAX_NEWTON_STEPS):
        state = stored(_newton_step(histogram, state.drop("is_solved"), cap))
        if state.filter(~F.col("is_solved")).isEmpty():
            return state.select(*targets.columns, "multiplier")
    raise RuntimeError(
        f"entropy balancing did not converge in {MAX_NEWTON_STEPS} steps"
    )


def _newton_step(histogram: DataFrame, state: DataFrame, cap: int) -> DataFrame:
    """Run one Newton iteration for all sources.

    The dual's gradient is the expected word count (``supply``) minus the target, and its Hessian is
    diagonal. The step uses log(supply), which is nearly linear, and falls back to bisection if it would
    leave the bracketing interval.
    """
    expected_words = F.col("documents") * F.col("size") * _sampling_rate(cap)
    curvature = F.when(
        F.col("multiplier") * F.col("size") <= math.log(cap),
        expected_words * F.col("size"),
    )
    totals = (
        histogram.join(state, "stratum")
        .groupBy(F.struct(*state.columns).alias("state"))
        .agg(F.sum(expected_words).alias("supply"), F.sum(curvature).alias("hessian"))
        .select("state.*", "supply", "hessian")
    )
    supply = F.col("supply")
    target = F.col("target")
    multiplier = F.col("multiplier")
    low = F.when(supply < target, multiplier).otherwise(F.col("low"))
    high = F.when(supply > target, multiplier).otherwise(F.col("high"))
    candidate = multiplier + F.try_divide(
        supply * (F.log(target) - F.log(supply)), "hessian"
    )
    next_multiplier = F.when(
        (candidate > low) & (candidate < high), candidate
    ).otherwise((low + high) / 2)
    # Round to 11 significant digits so floating-point summation order does not affect reproducibility.
    next_multiplier = F.format_string("%.10e", next_multiplier).cast("double")
    has_converged = F.abs(supply - target) <= 0.25 + RELATIVE_TOLERANCE * target
    updates = {
        "multiplier": F.when(has_converged, multiplier).otherwise(next_multiplier),
        "low": low,
        "high": high,
    }
    return totals.withColumns({**updates, "is_solved": has_converged}).drop(
        "supply", "hessian"
    )


def _sampling_rate(cap: int) -> Column:
    log_rate = F.col("multiplier") * F.col("size")
    return F.when(log_rate >= math.log(cap), float(cap)).otherwise(F.exp(log_rate))


def _round_copy_counts(histogram: DataFrame, sources: DataFrame, cap: int) -> DataFrame:
    """Compute each cell's base copy count (``whole``) and how many of its documents get an ``extra`` copy.

    Fractional remainders carry over from longer to shorter documents, which preserves the sampling
    rates. The small residual against the target is then corrected using the shortest documents. Each
    window partition holds a source's distinct sizes, so its row count is bounded by the longest document.
    """
    source_window = Window.partitionBy("stratum")
    size, documents, fraction, extra, gap = map(
        F.col, ("size", "documents", "fraction", "extra", "gap")
    )

    def sum_preceding(value: Column, order: Column) -> Column:
        return F.zeroifnull(
            F.sum(value).over(
                source_window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
            )
        )

    carry = (0.5 + sum_preceding(documents * fraction % 1, size.desc())) % 1
    max_adjustment = (
        F.when(gap < 0, extra).when(fraction > 0, documents - extra).otherwise(0)
    )
    adjustment = F.floor(
        (F.abs(gap) - sum_preceding(max_adjustment * size, size))
        / F.greatest(size, F.lit(1))
        + 0.5
    )
    return (
        histogram.join(sources, "stratum")
        .withColumns(
            {"whole": F.floor(_sampling_rate(cap)), "fraction": _sampling_rate(cap) % 1}
        )
        .withColumn("extra", F.least(F.floor(carry + documents * fraction), documents))
        .withColumn(
            "gap",
            F.col("target")
            - F.sum((documents * F.col("whole") + extra) * size).over(source_window),
        )
        .withColumn(
            "extra",
            extra
            + F.signum(gap) * F.least(F.greatest(adjustment, F.lit(0)), max_adjustment),
        )
    )


def _with_sampling_cutoffs(copy_counts: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Build the sampling plan: documents with a hash up to their cell's ``last_draw`` get an extra copy.

    Duplicate rows share a hash. If they tie at the cutoff, ``surplus`` is the number of oversampled rows.
    """
    candidates = doc_sizes.join(
        copy_counts.filter("extra > 0").select(*CELL_KEY, "extra"), CELL_KEY
    )
    sampled = with_group_rank(candidates, CELL_KEY, "draw", "row", "seat").filter(
        "seat <= extra"
    )
    cutoffs = sampled.groupBy(*CELL_KEY).agg(
        F.max("draw").alias("last_draw"),
        (F.count("*") - F.max("extra")).alias("surplus"),
    )
    return copy_counts.select(*CELL_KEY, "source_size", "target", "whole").join(
        cutoffs, CELL_KEY, "left"
    )


def _remove_surplus_copies(planned: DataFrame) -> DataFrame:
    """Remove the extra copy from ``surplus`` of the duplicate rows tied at their cell's sampling cutoff."""
    is_tied = F.col("draw").eqNullSafe(F.when(F.col("surplus") > 0, F.col("last_draw")))
    tied = _with_row_id(planned.filter(is_tied))
    ranks = with_group_rank(
        tied.select(*CELL_KEY, "row", "draw"), CELL_KEY, "row", "draw", "seat"
    ).select("row", "seat")
    copies = F.col("copies") - (F.col("seat") <= F.col("surplus")).cast("int")
    return planned.filter(~is_tied).union(
        tied.join(ranks, "row").withColumn("copies", copies).select(planned.columns)
    )
