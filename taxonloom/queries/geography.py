"""Geospatial queries on sample collection sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxonloom import vocabulary as v
from taxonloom.analytics import geography
from taxonloom.analytics.neighbourhoods import count_neighbours
from taxonloom.models.regions import cluster_sites
from taxonloom.operators.samples import assign_roles, has_role
from taxonloom.queries import sql_fragments as sql
from taxonloom.queries.samples import CLASSIFIED_SQL
from taxonloom.sources.landing import Landing


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).read("sample_archive")


def _read_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_roles(_read_archive(spark, data_dir)).filter(has_role(v.SPECIMEN))


def coordinate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-text coordinates and report a validation status for each sample."""
    return geography.with_coordinates(_read_archive(spark, data_dir)).selectExpr(
        "accession", "coordinate_status AS status", *geography.SITE_COLUMNS
    )


_DECIMAL_SQL = r"'[+-]?[0-9]+(\.[0-9]+)?'"

COORDINATE_AUDIT_SQL = f"""
SELECT accession,
       CASE WHEN lat IS NULL AND lon IS NULL THEN 'missing'
            WHEN lat IS NULL OR lon IS NULL THEN 'incomplete'
            WHEN NOT (regexp_full_match(lat, {_DECIMAL_SQL})
                      AND regexp_full_match(lon, {_DECIMAL_SQL})) THEN 'not_numeric'
            WHEN abs(north) > 90 OR abs(east) > 180 THEN 'out_of_range'
            WHEN north = 0 AND east = 0 THEN 'zero' ELSE 'valid' END AS status,
       if(status = 'valid', north + 0, NULL) AS latitude,
       if(status = 'valid', east + 0, NULL) AS longitude
FROM (SELECT accession, trim({sql.first_text(v.LATITUDE)}, ' ') AS lat,
             trim({sql.first_text(v.LONGITUDE)}, ' ') AS lon,
             try_cast(lat AS DOUBLE) AS north, try_cast(lon AS DOUBLE) AS east
      FROM sample_archive)
"""

LOCATED_SAMPLES_SQL = f"""
SELECT accession, tax_id, role, latitude, longitude,
       [cos(radians(latitude)) * cos(radians(longitude)),
        cos(radians(latitude)) * sin(radians(longitude)), sin(radians(latitude))] AS point
FROM (WITH samples AS (FROM sample_archive) {CLASSIFIED_SQL})
JOIN ({COORDINATE_AUDIT_SQL}) USING (accession) WHERE status = 'valid'
"""


def specimen_geo_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate specimen counts and species richness by one-degree grid cell."""
    return geography.aggregate_by_grid_cell(_read_specimens(spark, data_dir))


SPECIMEN_GEO_GRID_SQL = f"""
SELECT cell_lat, cell_lon, sum(n) AS n_specimens, count(*) AS n_taxa,
       count_if(n_cells = 1) AS n_only_here, 0 - sum(share * ln(share)) AS shannon
FROM (SELECT *, n / sum(n) OVER (PARTITION BY cell_lat, cell_lon) AS share,
             count(*) OVER (PARTITION BY tax_id) AS n_cells
      FROM (SELECT if(latitude = 90, 89, floor(latitude))::INTEGER AS cell_lat,
                   if(longitude = 180, -180, floor(longitude))::INTEGER AS cell_lon,
                   tax_id, count(*) AS n
            FROM ({LOCATED_SAMPLES_SQL}) WHERE role = 'specimen' GROUP BY ALL))
GROUP BY ALL
"""


def nearby_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each collection site, count the sites, samples and taxa within five kilometres."""
    return count_neighbours(
        geography.filter_valid_coordinates(_read_archive(spark, data_dir))
    )


NEARBY_SPECIES_SQL = f"""
WITH located AS ({LOCATED_SAMPLES_SQL})
SELECT site.latitude, site.longitude, count(DISTINCT (other.latitude, other.longitude)) AS n_sites,
       count(*) AS n_samples, count(DISTINCT other.tax_id) AS n_taxa
FROM (SELECT DISTINCT latitude, longitude, point FROM located) site
JOIN located other ON other.latitude BETWEEN site.latitude - 0.05 AND site.latitude + 0.05
WHERE list_distance(site.point, other.point) <= 2 * sin(5 / 6371 / 2) GROUP BY ALL
"""


def range_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collection sites that are outliers by distance from their species' centroid."""
    return geography.find_outlier_sites(_read_specimens(spark, data_dir))


RANGE_OUTLIERS_SQL = f"""
WITH sites AS (
    SELECT tax_id, latitude, longitude, point, count(*) AS n_specimens
    FROM ({LOCATED_SAMPLES_SQL}) WHERE role = 'specimen' GROUP BY ALL
), centres AS (
    SELECT tax_id, [avg(point[1]), avg(point[2]), avg(point[3])] AS mean FROM sites
    GROUP BY tax_id HAVING count(*) >= 5 AND list_distance(mean, [0, 0, 0]) >= 1e-6
)
SELECT tax_id, latitude, longitude, n_specimens,
       6371 * acos(list_cosine_similarity(point, mean)) AS distance_km,
       median(distance_km) OVER (PARTITION BY tax_id) AS median_km
FROM sites JOIN centres USING (tax_id) QUALIFY distance_km > greatest(1000, 3 * median_km)
"""


def collection_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the collection sites into twenty regions for the overview map."""
    located_samples = geography.filter_valid_coordinates(_read_archive(spark, data_dir))
    return cluster_sites(
        located_samples.groupBy(geography.SITE_COLUMNS).agg(
            F.count("*").alias("n_samples")
        )
    )
