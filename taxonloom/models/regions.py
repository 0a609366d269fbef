"""Cluster collection sites into regions using spherical k-means."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxonloom.analytics.geography import SITE_COLUMNS
from taxonloom.execution import with_column_evaluated_once
from taxonloom.functions.geo import AXES, EARTH_RADIUS_KM, unit_vector
from taxonloom.workspace import materialize_with_metric


def cluster_sites(
    sites: DataFrame, n_regions: int = 20, tolerance_km: float = 10.0, seed: int = 7
) -> DataFrame:
    """Add ``region``, ``centre_lat`` and ``centre_lon`` to distinct sites.

    Spark's k-means provides the initial centres. These are refined on the sphere using all sites,
    until each site is assigned to its nearest centre, no region is empty and no centre is more
    than ``tolerance_km`` from the mean direction of its sites.
    """
    points, n_sites = materialize_with_metric(
        sites.withColumns(unit_vector()), F.count("*")
    )
    if n_sites <= n_regions:
        region = F.row_number().over(Window.orderBy(*SITE_COLUMNS)) - 1
        region_cols = {
            "region": region,
            "centre_lat": F.col("latitude"),
            "centre_lon": F.col("longitude"),
        }
        return points.drop(*AXES).withColumns(region_cols)

    features = points.select(array_to_vector(F.array(*AXES)).alias("features"))
    model = KMeans(k=n_regions, seed=seed, tol=tolerance_km / EARTH_RADIUS_KM).fit(
        features
    )
    centres = _refine_centres(
        points,
        _normalize_vectors(np.array(model.clusterCenters())),
        n_regions,
        tolerance_km,
    )

    x, y, z = centres.T
    radians = {
        "centre_lat": np.arctan2(z, np.hypot(x, y)),
        "centre_lon": np.arctan2(y, x),
    }
    centre_cols = {
        name: F.degrees(F.get(F.lit(angles), "region"))
        for name, angles in radians.items()
    }
    return (
        _assign_nearest_centre(points, centres)
        .select(*sites.columns, "region")
        .withColumns(centre_cols)
    )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.maximum(norms, np.finfo(float).tiny)


def _assign_nearest_centre(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add each point's nearest ``region`` and its squared distance ``gap`` from that centre."""
    squared_distances_sql = ", ".join(
        " + ".join(
            f"pow({axis} - ({value!r}D), 2)"
            for axis, value in zip(AXES, centre.tolist())
        )
        for centre in centres
    )
    return (
        with_column_evaluated_once(
            points, "gaps", F.expr(f"array({squared_distances_sql})")
        )
        .withColumn("gap", F.array_min("gaps"))
        .withColumn("region", (F.array_position("gaps", F.col("gap")) - 1).cast("int"))
    )


def _refine_centres(
    points: DataFrame, centres: np.ndarray, n_regions: int, tolerance_km: float
) -> np.ndarray:
    """Run Lloyd iterations; each reduces the total distance and collects one row per region."""
    while True:
        regions = sorted(
            _assign_nearest_centre(points, centres)
            .groupBy("region")
            .agg(
                F.array(*map(F.sum, AXES)).alias("sum"),
                F.max(F.struct("gap", F.array(*AXES).alias("point"))).alias("farthest"),
            )
            .collect()
        )
        means = _normalize_vectors(np.array([region.sum for region in regions]))
        # Reseed empty clusters with the sites farthest from their assigned centres.
        outliers = sorted((region.farthest for region in regions), reverse=True)
        new_seeds = [
            site.point
            for site in outliers[: n_regions - len(regions)]
            if site.gap > 1e-24
        ]
        if not new_seeds and len(means) == len(centres):
            max_shift_km = (
                EARTH_RADIUS_KM * np.linalg.norm(means - centres, axis=1).max()
            )
            if max_shift_km <= tolerance_km:
                return centres
        centres = np.array([*means, *new_seeds])
