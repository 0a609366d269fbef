"""Exact counts of sites, samples and taxa within a radius of each collection site.

Sites are indexed as unit vectors in a grid of cubes, and dense cubes are subdivided into tiles.
Tile pairs whose bounding boxes are entirely within the radius of each other use pre-aggregated
totals. Individual sites are compared only for tile pairs partially within the radius, which avoids
an all-pairs join in dense clusters.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonloom.analytics.geography import SITE_COLUMNS
from taxonloom.execution import join_group_aggregates, repartition_across_cores
from taxonloom.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    chord_length,
    norm,
    unit_vector,
    vector_columns,
)
from taxonloom.functions.lists import coalesce_zero
from taxonloom.operators.pairs import salted_join
from taxonloom.workspace import materialize

_COUNT_COLUMNS = ("n_sites", "n_samples", "n_taxa")


def count_neighbours(
    geolocated_samples: DataFrame, radius_km: float = 5.0, sites_per_tile: int = 32
) -> DataFrame:
    """Count the sites, samples and distinct taxa within ``radius_km`` of each sample site."""
    chord_radius = 2 * math.sin(radius_km / EARTH_RADIUS_KM / 2)
    occurrences = materialize(
        geolocated_samples.groupBy(*SITE_COLUMNS, "tax_id").count()
    )
    sites = materialize(_assign_tiles(occurrences, chord_radius, sites_per_tile))
    tile_pairs = materialize(_find_tile_pairs(sites, chord_radius))
    covered_pairs = tile_pairs.filter("is_covered")
    partial_pairs = tile_pairs.filter("NOT is_covered")

    other_sites = sites.withColumnsRenamed(
        {name: f"other_{name}" for name in ("tile", *AXES)}
    )
    other_occurrences = (
        occurrences.filter(F.isnotnull("tax_id"))
        .join(other_sites, SITE_COLUMNS)
        .drop(*SITE_COLUMNS, "samples")
    )
    tile_taxa = other_occurrences.select("other_tile", "tax_id").distinct()
    covered_taxa = (
        covered_pairs.join(tile_taxa, "other_tile").select("tile", "tax_id").distinct()
    )

    def join_within_radius(candidates: DataFrame) -> DataFrame:
        site_pairs = repartition_across_cores(candidates, "tile").join(
            sites.drop("samples"), "tile"
        )
        return site_pairs.filter(
            chord_length(vector_columns(), vector_columns("other_")) <= chord_radius
        )

    covered_counts = (
        covered_pairs.groupBy("tile")
        .agg(
            F.sum("sites").alias("tile_n_sites"), F.sum("total").alias("tile_n_samples")
        )
        .join(
            covered_taxa.groupBy("tile").agg(F.count("*").alias("tile_n_taxa")),
            "tile",
            "left",
        )
    )
    extra_site_counts = (
        join_within_radius(
            partial_pairs.join(other_sites.drop(*SITE_COLUMNS), "other_tile")
        )
        .groupBy("tile", *SITE_COLUMNS)
        .agg(F.count("*").alias("n_sites"), F.sum("samples").alias("n_samples"))
    )
    uncounted_occurrences = partial_pairs.join(other_occurrences, "other_tile").join(
        covered_taxa, ["tile", "tax_id"], "anti"
    )
    extra_taxon_counts = (
        join_within_radius(uncounted_occurrences)
        .groupBy("tile", *SITE_COLUMNS)
        .agg(F.count_distinct("tax_id").alias("n_taxa"))
    )
    return (
        sites.join(covered_counts, "tile", "left")
        .join(extra_site_counts, ["tile", *SITE_COLUMNS], "left")
        .join(extra_taxon_counts, ["tile", *SITE_COLUMNS], "left")
        .select(
            *SITE_COLUMNS,
            *(
                (coalesce_zero(f"tile_{n}") + coalesce_zero(n)).alias(n)
                for n in _COUNT_COLUMNS
            ),
        )
    )


def _cube_index(coordinate: Column, chord_radius: float) -> Column:
    return F.floor(coordinate / (2 * chord_radius))


def _assign_tiles(
    occurrences: DataFrame, chord_radius: float, sites_per_tile: int
) -> DataFrame:
    """Return one row per site with its ``samples`` count, unit vector and ``tile`` ID."""
    sites = (
        occurrences.groupBy(SITE_COLUMNS)
        .agg(F.sum("count").alias("samples"))
        .withColumns(unit_vector())
        .withColumn(
            "cube",
            F.xxhash64(*(_cube_index(axis, chord_radius) for axis in vector_columns())),
        )
    )
    # Sites lie on a surface, so splitting each cube edge into n parts yields about n * n tiles.
    cubes = sites.groupBy("cube").agg(
        F.ceil(F.sqrt(F.count("*") / sites_per_tile)).alias("cuts")
    )
    tile_indices = [
        _cube_index(axis * F.col("cuts"), chord_radius) for axis in vector_columns()
    ]
    return join_group_aggregates(sites, cubes, ["cube"]).select(
        *SITE_COLUMNS, *AXES, "samples", F.xxhash64("cube", *tile_indices).alias("tile")
    )


def _find_tile_pairs(sites: DataFrame, chord_radius: float) -> DataFrame:
    """Return tile pairs within the radius, with ``other_tile`` totals and ``is_covered``."""
    tiles = sites.groupBy("tile").agg(
        F.count("*").alias("sites"),
        F.sum("samples").alias("total"),
        *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
    )
    probe_tiles = tiles.drop("sites", "total")
    other_tiles = tiles.withColumnsRenamed(
        {name: f"other_{name}" for name in probe_tiles.columns}
    )
    for axis in AXES:
        min_index = _cube_index(F.col(f"low_{axis}") - chord_radius, chord_radius)
        max_index = _cube_index(F.col(f"high_{axis}") + chord_radius, chord_radius)
        probe_tiles = probe_tiles.withColumn(
            axis, F.explode(F.sequence(min_index, max_index))
        )
        other_tiles = other_tiles.withColumn(
            axis, _cube_index(F.col(f"other_low_{axis}"), chord_radius)
        )

    bounds = list(
        zip(
            *(
                vector_columns(prefix)
                for prefix in ("low_", "high_", "other_low_", "other_high_")
            )
        )
    )
    min_distances = [
        F.greatest(lo - hi_2, lo_2 - hi, F.lit(0.0)) for lo, hi, lo_2, hi_2 in bounds
    ]
    max_distances = [F.greatest(hi - lo_2, hi_2 - lo) for lo, hi, lo_2, hi_2 in bounds]
    return (
        salted_join(probe_tiles, other_tiles, AXES, "other_tile")
        .filter(norm(min_distances) <= chord_radius)
        .withColumn("is_covered", norm(max_distances) <= chord_radius)
        .select("tile", "other_tile", "sites", "total", "is_covered")
    )
