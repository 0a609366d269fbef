"""Mix sources to target weights by capped water-filling, using only DataFrame operations.

Sizes are word counts. A null text has size 0, and a null source is treated as a separate source.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonloom.functions.lists import coalesce_zero
from taxonloom.llm.tables import broadcast_if_small, word_count
from taxonloom.operators.groups import range_partition_groups, with_preceding_sum
from taxonloom.workspace import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights to sources by name."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), w) for name, w in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(default))))

    return add_weights


def repeating_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        order = ["unnamed", "source"]
        partitioned = range_partition_groups(
            sources.withColumn("unnamed", F.isnull("source")), [], order
        )
        ranked = with_preceding_sum(partitioned, [], order, F.lit(1), "rank")
        weight = F.lit([float(w) for w in weights])[
            (F.col("rank") % len(weights)).cast("int")
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``budget`` times the corpus size, up to ``max_epochs`` per source."""

    weighting: Weighting
    budget: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 0:
            raise ValueError("budget and max_epochs must not be negative")


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many times each document appears in the mix.

    Returns one row per input row: ``doc_id``, ``source``, ``size``, the source's ``source_size``
    and ``target``, and ``repeats``. Documents with no words have size 0 but are still sampled.
    Rows with the same id, text and source are sampled together. Null ids are allowed, other
    columns are ignored, and empty input gives empty output. The result is independent of
    partitioning. Documents are never split, so a source with a few very large documents can miss
    its target by half a document.
    """
    doc_sizes = _compute_document_sizes(documents, config.seed)
    repeats = _repeat_count(F.col("size")).alias("repeats")
    return doc_sizes.join(_plan_sources(doc_sizes, config), "stratum").select(
        "doc_id", "stratum.source", "size", "source_size", "target", repeats
    )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row as specified by ``plan_mix``, numbering the copies from 1 in ``epoch``.

    All columns are preserved, except that an existing ``epoch`` is replaced. Texts are joined only
    with one small plan row per source.
    """
    plans = _plan_sources(_compute_document_sizes(documents, config.seed), config)
    keyed = documents.drop("epoch").select(
        F.struct("*").alias("row"), *_sampling_keys(config.seed)
    )
    repeats = _repeat_count(word_count("row.text"))
    return (
        keyed.join(plans, "stratum")
        .select("row", F.posexplode(F.array_repeat(F.lit(True), repeats)))
        .select("row.*", (F.col("pos") + 1).alias("epoch"))
    )


def allocate_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` size, computed from its ``source_size`` and ``weight``.

    Sources whose share would exceed their cap are capped, and the remaining budget is redistributed
    by weight until none exceeds it. A source without a positive weight gets a target of 0. If all
    other sources are capped, the mix stays below budget. ``sources`` is scanned once per iteration.
    """
    weight = F.greatest(F.col("weight").cast("decimal(28, 12)"), F.lit(0))
    size = F.col("source_size")
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = (weight > 0) & (weight * level >= cap)
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(F.when(is_capped, size).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            break
        next_level = (budget * total_size - max_epochs * capped_size) / float(
            uncapped_weight
        )
        if next_level <= level:
            break
        level = next_level
    return sources.withColumn("target", F.least(cap, weight * level))


def _sampling_keys(seed: int) -> list[Column]:
    """Return a non-null source join key (``stratum``) and a seeded sort key (``draw``)."""
    sort_key = F.xxhash64(F.lit(seed), "doc_id", "text")
    return [F.struct("source").alias("stratum"), sort_key.alias("draw")]


def _compute_document_sizes(documents: DataFrame, seed: int) -> DataFrame:
    return materialize(
        documents.select(
            "doc_id", *_sampling_keys(seed), word_count("text").alias("size")
        )
    )


def _plan_sources(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target, number of full ``epochs`` and partial-epoch sampling plan."""
    source_sizes = doc_sizes.groupBy("stratum.source").agg(
        F.sum("size").alias("source_size")
    )
    weighted = materialize(config.weighting(source_sizes))
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    targets = allocate_targets(weighted, config.budget, config.max_epochs).select(
        F.struct("source").alias("stratum"),
        "source_size",
        "target",
        epochs.cast("int").alias("epochs"),
        (F.col("target") - epochs * F.col("source_size")).alias("rest"),
    )
    return broadcast_if_small(
        targets.join(_plan_partial_epochs(doc_sizes, targets), "stratum", "left")
    )


def _plan_partial_epochs(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute per-source thresholds that sample whole documents totalling about ``rest`` words.

    Documents are sampled in seeded order until ``cutoff``, the first that doesn't fit, leaving
    ``gap`` words to fill. Later documents no larger than the gap are added while they fit, through
    ``last_filler``. The unsampled document that best closes the remaining gap is added as
    ``extra``. If the cutoff document alone gets closer, it is the extra and no fillers are used.
    """
    group_keys = ["stratum"]
    sort_key = F.col("draw")
    size = F.col("size")
    gap = F.col("gap")
    sampling_units = doc_sizes.groupBy("stratum", "draw").agg(
        F.sum("size").alias("size")
    )
    sampling_units = range_partition_groups(sampling_units, group_keys, ["draw"])
    cutoffs = broadcast_if_small(
        with_preceding_sum(sampling_units, group_keys, ["draw"], size, "before")
        .join(targets.filter(F.col("rest") > 0).select("stratum", "rest"), group_keys)
        .withColumn("gap", F.col("rest") - F.col("before"))
        .filter((gap >= 0) & (size > gap))
        .select(
            "stratum", sort_key.alias("cutoff"), gap, (size - gap).alias("overshoot")
        )
    )

    eligible = sampling_units.join(cutoffs, group_keys).filter(
        (sort_key > F.col("cutoff")) & (size <= gap)
    )
    fillers = (
        with_preceding_sum(eligible, group_keys, ["draw"], size, "before")
        .filter(F.col("before") + size <= gap)
        .groupBy(group_keys)
        .agg(F.max(sort_key).alias("last_filler"), F.sum(size).alias("filled"))
    )
    thresholds = broadcast_if_small(cutoffs.join(fillers, group_keys, "left"))

    remaining_gap = gap - coalesce_zero("filled")
    candidate = F.struct(F.abs(remaining_gap - size).alias("miss"), sort_key)
    best_fits = (
        sampling_units.join(thresholds, group_keys)
        .filter(~_is_sampled_in_order(size) & (candidate["miss"] < remaining_gap))
        .groupBy(group_keys)
        .agg(F.min(candidate).alias("nearest"))
    )
    use_fillers = F.coalesce("nearest.miss", remaining_gap) <= F.col("overshoot")
    return thresholds.join(best_fits, group_keys, "left").select(
        *("stratum", "cutoff", "gap"),
        F.when(use_fillers, F.col("last_filler")).alias("last_filler"),
        F.when(use_fillers, F.col("nearest.draw"))
        .otherwise(F.col("cutoff"))
        .alias("extra"),
    )


def _is_sampled_in_order(size: Column) -> Column:
    is_filler = (F.col("draw") <= F.col("last_filler")).eqNullSafe(True) & (
        size <= F.col("gap")
    )
    return (F.col("draw") < F.col("cutoff")).eqNullSafe(True) | is_filler


def _repeat_count(size: Column) -> Column:
    is_sampled = _is_sampled_in_order(size) | F.col("draw").eqNullSafe(F.col("extra"))
    return F.col("epochs") + is_sampled.cast("int")
