"""Geospatial analysis of sample collection sites."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonloom import vocabulary as v
from taxonloom.execution import join_group_aggregates, with_column_evaluated_once
from taxonloom.functions.attributes import first_text
from taxonloom.functions.geo import (
    AXES,
    great_circle_km,
    norm,
    unit_vector,
    vector_columns,
)
from taxonloom.functions.structs import named_struct
from taxonloom.functions.text import full_match_or_null
from taxonloom.operators.groups import exact_medians
from taxonloom.workspace import materialize

SITE_COLUMNS = ["latitude", "longitude"]
VALID = "valid"

# Below this mean vector length, sites are spread around the globe and the centroid is undefined.
_MIN_MEAN_LENGTH = 1e-6


def with_coordinates(samples: DataFrame) -> DataFrame:
    """Add ``coordinate_status``, plus numeric latitude and longitude for 'valid' rows.

    The other statuses are 'missing', 'incomplete', 'not_numeric', 'out_of_range' and 'zero'.
    """
    raw_coordinates = [first_text(v.LATITUDE), first_text(v.LONGITUDE)]
    parsed_coordinates = named_struct(
        n_given=sum(text.isNotNull().cast("int") for text in raw_coordinates),
        lat=_parse_degrees(raw_coordinates[0]),
        lon=_parse_degrees(raw_coordinates[1]),
    )
    n_present = F.col("_place.n_given")
    lat = F.col("_place.lat")
    lon = F.col("_place.lon")
    status = (
        F.when(n_present == 0, "missing")
        .when(n_present == 1, "incomplete")
        .when(lat.isNull() | lon.isNull(), "not_numeric")
        .when((F.abs(lat) > 90) | (F.abs(lon) > 180), "out_of_range")
        .when((lat == 0) & (lon == 0), "zero")
        .otherwise(VALID)
    )
    is_valid = F.col("coordinate_status") == VALID
    return (
        with_column_evaluated_once(samples, "_place", parsed_coordinates)
        .withColumn("coordinate_status", status)
        .withColumns(
            {"latitude": F.when(is_valid, lat), "longitude": F.when(is_valid, lon)}
        )
        .drop("_place")
    )


def _parse_degrees(text: Column) -> Column:
    # Adding zero normalizes -0.0 to 0.0.
    return (
        full_match_or_null(F.trim(text), r"[+-]?[0-9]+(\.[0-9]+)?").cast("double") + 0.0
    )


def filter_valid_coordinates(samples: DataFrame) -> DataFrame:
    """Return samples with valid coordinates."""
    return with_coordinates(samples).filter(F.col("coordinate_status") == VALID)


def aggregate_by_grid_cell(specimens: DataFrame) -> DataFrame:
    """Compute Shannon diversity and specimen, taxon and endemic counts per one-degree cell."""
    cell_columns = {
        "cell_lat": F.least(F.floor("latitude"), F.lit(89)).cast("int"),
        "cell_lon": (F.pmod(F.floor("longitude") + 180, F.lit(360)) - 180).cast("int"),
    }
    counts = materialize(
        filter_valid_coordinates(specimens)
        .withColumns(cell_columns)
        .groupBy(*cell_columns, "tax_id")
        .count()
    )
    cells_per_taxon = counts.groupBy("tax_id").agg(F.count("*").alias("n_cells"))
    n = F.col("count")
    entropy = F.log(F.sum(n)) - F.sum(n * F.log(n)) / F.sum(n)
    return (
        counts.join(cells_per_taxon, "tax_id")
        .groupBy(*cell_columns)
        .agg(
            F.sum(n).alias("n_specimens"),
            F.count("*").alias("n_taxa"),
            F.count_if(F.col("n_cells") == 1).alias("n_only_here"),
            F.when(F.count("*") > 1, entropy).otherwise(0.0).alias("shannon"),
        )
    )


def find_outlier_sites(
    specimens: DataFrame, min_sites: int = 5, min_km: float = 1000, min_ratio: float = 3
) -> DataFrame:
    """Return sites beyond ``min_km`` and ``min_ratio`` median distances from the taxon centroid."""
    sites = (
        filter_valid_coordinates(specimens)
        .groupBy("tax_id", *SITE_COLUMNS)
        .agg(F.count("*").alias("n_specimens"))
    )
    points = materialize(sites).withColumns(unit_vector())

    mean_vector = vector_columns("mean_")
    centroids = (
        points.groupBy("tax_id")
        .agg(
            F.count("*").alias("n_sites"),
            *(F.avg(axis).alias(f"mean_{axis}") for axis in AXES),
        )
        .withColumn("length", norm(mean_vector))
        .filter((F.col("n_sites") >= min_sites) & (F.col("length") >= _MIN_MEAN_LENGTH))
    )
    centroid_distance = great_circle_km(
        vector_columns(), [component / F.col("length") for component in mean_vector]
    )
    points_with_centroid = join_group_aggregates(points, centroids, ["tax_id"])
    site_distances = materialize(
        points_with_centroid.select(
            *sites.columns, centroid_distance.alias("distance_km")
        )
    )

    distance = F.col("distance_km")
    medians = exact_medians(site_distances, ["tax_id"], distance, "median_km")
    candidates = join_group_aggregates(
        site_distances.filter(distance > min_km), medians, ["tax_id"]
    )
    return candidates.filter(distance > min_ratio * F.col("median_km"))
