"""Sample provenance: ancestors, families and inherited locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxonloom.analytics.geography import SITE_COLUMNS, with_coordinates
from taxonloom.execution import join_group_aggregates
from taxonloom.functions.attributes import parent_link
from taxonloom.operators.graphs import (
    all_ancestors,
    find_chain_roots,
    connected_components,
)
from taxonloom.sources.landing import filter_readable_samples
from taxonloom.workspace import materialize


def find_ancestors(archive: DataFrame) -> DataFrame:
    """Return all readable ancestors of each readable sample, with ``hops`` and ``is_root``."""
    samples = materialize(
        filter_readable_samples(archive).select(
            F.col("accession").alias("node"), parent_link().alias("parent")
        )
    )
    edges = samples.join(
        samples.select(F.col("node").alias("parent")), "parent", "semi"
    )
    non_roots = edges.select(
        F.col("node").alias("ancestor"), F.lit(False).alias("is_root")
    )
    return (
        all_ancestors(edges)
        .join(non_roots, "ancestor", "left")
        .select(F.col("node").alias("accession"), "ancestor", "hops", "is_root")
        .fillna({"is_root": True})
    )


def find_sample_families(archive: DataFrame) -> DataFrame:
    """Return each sample's ``family`` (connected component of relationships) and its size."""
    accessions = archive.select("accession")
    edges = (
        archive.select(F.inline("relationships"))
        .join(accessions.toDF("source"), "source", "semi")
        .join(accessions.toDF("target"), "target", "semi")
        .select("source", "target")
    )
    components = connected_components(edges).toDF("accession", "family")
    members = materialize(
        archive.select("accession", "tax_id")
        .join(components, "accession", "left")
        .withColumn("family", F.coalesce("family", "accession"))
    )
    sizes = members.groupBy("family").agg(
        F.count("*").alias("n_members"), F.count_distinct("tax_id").alias("n_taxa")
    )
    return join_group_aggregates(members, sizes, ["family"]).select(
        "accession", *sizes.columns
    )


def resolve_locations(archive: DataFrame) -> DataFrame:
    """Return each readable sample's coordinates, falling back to its nearest geotagged ancestor."""
    parsed = with_coordinates(filter_readable_samples(archive))
    samples = materialize(
        parsed.select("accession", parent_link().alias("parent"), *SITE_COLUMNS)
    )
    has_coordinates = F.isnotnull("latitude")
    inheriting_samples = samples.filter(~has_coordinates & F.isnotnull("parent"))
    chain_roots = find_chain_roots(
        inheriting_samples.select(F.col("accession").alias("node"), "parent")
    )
    sources = samples.filter(has_coordinates).select(
        F.col("accession").alias("source_accession"), *SITE_COLUMNS
    )

    source_key = F.when(has_coordinates, F.col("accession")).otherwise(F.col("end"))
    hops = F.when(F.isnotnull("source_accession"), F.coalesce("hops", F.lit(0)))
    return (
        samples.join(
            chain_roots.withColumnRenamed("node", "accession"), "accession", "left"
        )
        .select("accession", source_key.alias("end"), "hops")
        .join(sources, F.col("end") == F.col("source_accession"), "left")
        .select("accession", "source_accession", hops.alias("hops"), *SITE_COLUMNS)
    )
