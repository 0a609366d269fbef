"""Pair-generating operators that distribute the work for skewed keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxonloom.execution import join_group_aggregates, repartition_across_cores

TILE_SIZE = 256


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    right_id_col: str,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Inner join with salting, for keys that may be skewed on both sides. Reads ``right`` twice.

    Adaptive query execution detects skew from input size only, not output cardinality. Each key
    gets one salt per ``tile_size`` right rows, rounded up, so a non-skewed key gets just one.
    """
    salt_counts = right.groupBy(*join_keys).agg(
        F.ceil(F.count("*") / tile_size).alias("_salt")
    )
    hashed_salt = F.pmod(F.xxhash64(right_id_col), "_salt")
    exploded_salts = F.explode(F.sequence(F.lit(0), F.col("_salt") - 1))
    right = join_group_aggregates(right, salt_counts, join_keys).withColumn(
        "_salt", hashed_salt
    )
    left = join_group_aggregates(left, salt_counts, join_keys).withColumn(
        "_salt", exploded_salts
    )
    return (
        repartition_across_cores(left, *join_keys, "_salt")
        .join(right, [*join_keys, "_salt"])
        .drop("_salt")
    )


def count_shared(
    memberships: DataFrame, group_col: str, member_col: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Count the shared groups (``n_shared``) of each co-occurring member pair ``a`` < ``b``.

    ``memberships`` must be distinct and is read twice. Each group is hashed into tiles of about
    ``tile_size`` members, which limits row size and distributes large groups across tasks.
    Identical tile pairs are expanded only once, weighted by the number of groups they occur in.
    """
    memberships = memberships.select(group_col, member_col)
    tile_counts = (
        memberships.groupBy(group_col)
        .count()
        .filter(F.col("count") > 1)
        .select(group_col, F.ceil(F.col("count") / tile_size).alias("n_tiles"))
    )
    tiles = (
        join_group_aggregates(memberships, tile_counts, [group_col])
        .groupBy(
            group_col,
            "n_tiles",
            F.pmod(F.xxhash64(member_col), "n_tiles").alias("tile"),
        )
        .agg(F.sort_array(F.collect_list(member_col)).alias("members"))
    )
    tile_pairs = (
        tiles.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)))
        .groupBy(
            group_col,
            F.array_sort(F.array_distinct(F.array("tile", "other"))).alias("tiles"),
        )
        .agg(
            F.min("members").alias("left"),
            F.max("members").alias("right"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") == F.size("tiles"))
        .groupBy("left", "right", (F.col("n") == 2).alias("are_two_tiles"))
        .agg(F.count("*").alias("n_groups"))
    )
    return (
        repartition_across_cores(tile_pairs, "left", "right")
        .withColumn("x", F.explode("left"))
        .withColumn("y", F.explode("right"))
        .filter(F.col("are_two_tiles") | (F.col("x") < F.col("y")))
        .groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .agg(F.sum("n_groups").alias("n_shared"))
    )
