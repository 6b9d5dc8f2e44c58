"""Mixing sources to target weights by capped water-filling, in built-in functions only."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from tablelearn.llm.frames import (
    nest_columns,
    unnest_columns,
    sanitize_text,
    word_count,
)
from tablelearn.operators.frames import null_safe_join
from tablelearn.operators.groups import join_lookup_table
from tablelearn.operators.ordering import add_row_number
from tablelearn.session import checkpoint

# Adds a ``weight`` to a table with one row per ``source``.
WeightFn = Callable[[DataFrame], DataFrame]

# A source's cut-off is narrowed twice to one of 256 ranges of draws, and then to a single draw.
_RANGE_SHIFTS = (56, 48, 0)


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFn:
    """Weigh sources by name; ``None`` names the null source."""
    named = (when(col("source").eqNullSafe(s), float(w)) for s, w in weights.items())
    weight = coalesce(*named, lit(float(default)))
    return lambda sources: sources.withColumn("weight", weight)


def cycled_weights(cycle: Sequence[float]) -> WeightFn:
    """Deal the weights out again and again, to sources in code point order with null last."""

    def weigh(sources: DataFrame) -> DataFrame:
        ranked = add_row_number(sources, (), [col("source").asc_nulls_last()], "rank")
        place = ((col("rank") - 1) % len(cycle)).cast("int")
        return ranked.withColumn("weight", lit(list(map(float, cycle)))[place]).drop(
            "rank"
        )

    return weigh


def plan_mix(
    docs: DataFrame,
    weights: WeightFn,
    total_epochs: float = 1.5,
    max_epochs: float = 2.0,
    size: Column | None = None,
    seed: int = 42,
) -> DataFrame:
    """Add ``size``, its source's ``source_size`` and ``target``, and ``repeats`` to every row.

    Sources share ``total_epochs`` times all sizes (words, unless ``size`` says otherwise) by
    weight. No target exceeds ``max_epochs`` times its source; the excess goes to the others, and
    is left unused if none can take it. Every row gets its source's whole epochs. For the fraction,
    rows are taken in a seeded order until the target is met, to within half a row's size.

    The order hangs on ``doc_id`` and size alone, so reruns agree and repeated rows are treated
    alike. Null is a source like any other. A source without words has a target of 0 and no repeats.
    """
    size = (
        word_count(sanitize_text())
        if size is None
        else coalesce(size.cast("long"), lit(0))
    )
    rows = nest_columns(docs, source=col("source"), size=size)
    rows = rows.withColumn("draw", xxhash64(lit(seed), "row.doc_id", "size"))
    sizes = checkpoint(rows.drop("row"))
    sources = checkpoint(
        weights(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    )

    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    sources = allocate_targets(sources, total_epochs, max_epochs).withColumn(
        "epochs", epochs
    )
    wanted = (col("target") - col("epochs") * col("source_size")).alias("wanted")
    last_draws = _find_sampling_cutoffs(sizes, sources.select("source", wanted))
    plan = null_safe_join(sources, last_draws, ["source"], "left")

    last, draw = col("last_draw"), col("draw")
    once_more = when((draw < last) | ((draw == last) & col("takes_last")), 1).otherwise(
        0
    )
    planned = join_lookup_table(rows, plan, ["source"]).withColumn(
        "repeats", col("epochs") + once_more
    )
    return unnest_columns(planned, "size", "source_size", "target", "repeats")


def mix_sources(
    docs: DataFrame,
    weights: WeightFn,
    total_epochs: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 42,
) -> DataFrame:
    """The mix itself: each row, with its own columns, as often as ``plan_mix`` says."""
    rows = nest_columns(
        docs, doc_id=col("doc_id"), source=col("source"), text=col("text")
    )
    planned = plan_mix(rows, weights, total_epochs, max_epochs, seed=seed)
    copies = array_repeat(lit(0), col("repeats").cast("int"))
    return unnest_columns(planned.select("row", explode(copies)))


def allocate_targets(
    sources: DataFrame, total_epochs: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` to a table of ``source_size`` and ``weight``.

    Each pass clamps the sources that the level, in size per unit of weight, would overfill, and
    raises the level to share what is left among the others. Only sums leave the executors.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level = 0.0
    while True:
        full = (weight > 0) & (cap <= level * weight)
        total, clamped, open_weight, lightest = sources.agg(
            F.sum("source_size"),
            F.sum(when(full, cap)),
            F.sum(when(~full, weight)),
            F.min(weight),
        ).first()
        if (lightest or 0) < 0:
            raise ValueError("A source's weight cannot be negative")
        raised = (
            (total_epochs * total - (clamped or 0)) / open_weight
            if open_weight
            else level
        )
        if raised <= level:
            return sources.withColumn("target", least(cap, level * weight))
        level = raised


def _find_sampling_cutoffs(sizes: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per source, the draw at which the running size reaches ``wanted``, and whether to take it."""
    rows = join_lookup_table(sizes, wanted, ["source"])
    for shift in _RANGE_SHIFTS:
        prefix = shiftright("draw", shift)
        ranges = rows.groupBy("source", "wanted", prefix.alias("last_draw"))
        reached = F.sum("held").over(Window.partitionBy("source").orderBy("last_draw"))
        boundary = (
            ranges.agg(F.sum("size").alias("held"))
            .withColumn("wanted", col("wanted") - (reached - col("held")))
            .filter((col("wanted") > 0) & (col("wanted") <= col("held")))
        )
        if shift:
            rows = join_lookup_table(sizes, boundary, ["source"]).filter(
                prefix == col("last_draw")
            )
    takes_last = 2 * col("wanted") >= col("held")
    return boundary.select("source", "last_draw", takes_last.alias("takes_last"))
