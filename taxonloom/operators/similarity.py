"""Similarity joins that meet likely pairs on a shared key and measure only those."""

import math
from itertools import combinations, product
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonloom.execution import join_group_aggregates, repartition_across_cores
from taxonloom.operators.pairs import count_shared, salted_join
from taxonloom.workspace import materialize

MAX_EDITS = 2

_SEGMENTS = 8
_HASHES_PER_BAND = 6
_SCREEN_BANDS = 64
_ELEMENTS_PER_SALT = 4096


def find_fuzzy_matches(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Every ``query`` and ``target`` within ``MAX_EDITS`` edits of each other, with ``distance``.

    Cut a target into eight segments: two edits leave six of them intact. Both sides are keyed by
    what remains when two segments are left out, and only pairs with an equal key are measured.
    No pair is missed, and a text has the same number of keys whatever its length.
    """
    probes = _blocking_keys(
        repartition_across_cores(queries, "query"), "query", growths=(-1, 0, 1)
    )
    index = _blocking_keys(targets, "target", growths=(0,))
    return (
        # The planner doesn't see how the keys multiply a side, and would broadcast it.
        probes.join(index.hint("merge"), "key")
        .select("query", "target")
        .distinct()
        .withColumn("distance", F.levenshtein("query", "target", MAX_EDITS))
        .filter(F.col("distance") >= 0)
    )


def _blocking_keys(texts: DataFrame, text: str, growths: tuple[int, ...]) -> DataFrame:
    """One key for each two segments ``i`` < ``j`` and each change in length they may have had."""
    cases = ", ".join(
        f"struct({i} AS i, {j} AS j, {growth_i} AS shift, {growth_i + growth_j} AS growth)"
        for i, j in combinations(range(_SEGMENTS), 2)
        for growth_i, growth_j in product(growths, repeat=2)
    )
    i = F.col("i")
    j = F.col("j")
    target_length = F.col("length") - F.col("growth")

    def segments(first: Column, end: Column, offset: Column | int) -> Column:
        start, stop = (
            (bound * target_length / _SEGMENTS).cast("int") for bound in (first, end)
        )
        return F.substring(text, start + offset + 1, stop - start)

    remainder = [
        segments(F.lit(0), i, 0),
        segments(i + 1, j, F.col("shift")),
        segments(j + 1, F.lit(_SEGMENTS), F.col("growth")),
    ]
    return texts.select(
        text, F.length(text).alias("length"), F.inline(F.expr(f"array({cases})"))
    ).select(text, F.xxhash64(target_length, i, j, *remainder).alias("key"))


def find_similar_sets(
    elements: DataFrame, threshold: float = 0.5, miss_rate: float = 0.01
) -> DataFrame:
    """Owners ``a`` < ``b`` whose sets have a Jaccard similarity of at least ``threshold``.

    ``elements`` has two columns, the owner and one of its elements. The returned n_shared, n_union
    and jaccard are exact. Equal sets are collapsed first, so they are always found and their
    copies are searched once. Only the ``likely_pairs`` are measured: a pair right at the
    threshold is missed with probability ``miss_rate``, and a more similar one far less often.
    """
    elements = materialize(elements.toDF("owner", "element").distinct())
    copies = materialize(_group_identical_sets(elements))
    sets = copies.filter(F.col("owner") == F.col("set_id")).select("owner", "size")

    n_union = F.col("size_a") + F.col("size_b") - F.col("n_shared")
    set_pairs = (
        find_candidate_pairs(elements.join(sets, "owner"), threshold, miss_rate)
        .join(sets.toDF("a", "size_a"), "a")
        .join(sets.toDF("b", "size_b"), "b")
        .filter(
            F.least("size_a", "size_b") >= threshold * F.greatest("size_a", "size_b")
        )
        .join(elements.toDF("a", "element"), "a")
        .join(elements.toDF("b", "element"), ["b", "element"])
        .groupBy("a", "b", "size_a", "size_b")
        .agg(F.count("*").alias("n_shared"))
        .withColumn("n_union", n_union)
        .filter(F.col("n_shared") >= threshold * F.col("n_union"))
    )
    owners = copies.select("set_id", "owner")
    with_first_owner = set_pairs.join(owners.toDF("a", "x"), "a")
    unequal = salted_join(with_first_owner, owners.toDF("b", "y"), ["b"], "y").select(
        F.least("x", "y"), F.greatest("x", "y"), "n_shared", "n_union"
    )
    equal = (
        count_shared(copies, "set_id", "owner")
        .join(copies.select(F.col("owner").alias("a"), "size"), "a")
        .select(
            "a", "b", F.col("size").alias("n_shared"), F.col("size").alias("n_union")
        )
    )
    return equal.union(unequal).withColumn(
        "jaccard", F.col("n_shared") / F.col("n_union")
    )


def find_candidate_pairs(
    elements: DataFrame, threshold: float, miss_rate: float
) -> DataFrame:
    """Owners ``a`` < ``b`` that share a MinHash bucket and whose signatures mostly agree.

    ``elements`` has the ``owner``, an ``element`` and the owner's ``size``. The bands may miss nine
    tenths of ``miss_rate``. The rest goes to the screen, which drops the chance meetings of sets
    that have only a common core before any of their elements are joined.
    """
    bands = materialize(_compute_lsh_bands(elements, threshold, 0.9 * miss_rate))
    by_band = F.sort_array(F.collect_list(F.struct("band", "low_bytes")))
    signatures = materialize(
        bands.filter(F.col("band") <= _SCREEN_BANDS)
        .groupBy("owner")
        .agg(F.flatten(by_band["low_bytes"]).alias("signature"))
    )
    n_hashes = F.size("of_a")
    n_equal = F.size(
        F.array_remove(F.zip_with("of_a", "of_b", lambda x, y: x == y), False)
    )
    deviation = F.sqrt(n_hashes * threshold * (1 - threshold))
    return (
        count_shared(bands, "bucket", "owner")
        .join(signatures.toDF("a", "of_a"), "a")
        .join(signatures.toDF("b", "of_b"), "b")
        .filter(
            n_equal
            >= n_hashes * threshold + NormalDist().inv_cdf(0.1 * miss_rate) * deviation
        )
        .select("a", "b")
    )


def _group_identical_sets(elements: DataFrame) -> DataFrame:
    """Name each owner's set after the first owner of an equal one, known by a 128-bit digest."""
    digest = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "element")) for seed in range(2))
    )
    owners = elements.groupBy("owner").agg(
        F.count("*").alias("size"), digest.alias("digest")
    )
    sets = owners.groupBy("size", "digest").agg(F.min("owner").alias("set_id"))
    return join_group_aggregates(owners, sets, ["size", "digest"]).drop("digest")


def _compute_lsh_bands(
    elements: DataFrame, threshold: float, miss_rate: float
) -> DataFrame:
    """Each owner's bucket in every band, and the low bytes of the band's minhashes."""
    band_miss_rate = max(1 - threshold**_HASHES_PER_BAND, miss_rate)
    n_bands = math.ceil(math.log(miss_rate) / math.log(band_miss_rate))
    minima = [
        F.min(F.xxhash64("hash", "band", F.lit(k))) for k in range(_HASHES_PER_BAND)
    ]
    low_bytes = F.array(
        *((F.pmod(least, F.lit(256)) - 128).cast("byte") for least in minima)
    )
    digest = F.xxhash64("element")
    salt = F.pmod(digest, F.ceil(F.col("size") / _ELEMENTS_PER_SALT))
    return (
        repartition_across_cores(
            elements.select("owner", digest.alias("hash"), salt.alias("salt")),
            "owner",
            "salt",
        )
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(n_bands))))
        .groupBy("owner", "band")
        .agg(F.xxhash64("band", *minima).alias("bucket"), low_bytes.alias("low_bytes"))
    )
