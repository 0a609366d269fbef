"""Association network analytics for host and symbiont taxa."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxonloom import vocabulary as v
from taxonloom.execution import join_group_aggregates
from taxonloom.operators.hosts import look_up_hosts, build_symbiont_host_index
from taxonloom.operators.pairs import count_shared
from taxonloom.operators.samples import has_role
from taxonloom.operators.taxonomy import ancestor_at
from taxonloom.workspace import materialize


def build_associations(classified: DataFrame, archive: DataFrame) -> DataFrame:
    """Materialize one row per host-symbiont taxon pair, with symbiont and host sample counts."""
    symbionts = look_up_hosts(
        classified.filter(has_role(v.SYMBIONT)), build_symbiont_host_index(archive)
    )
    return materialize(
        symbionts.filter(F.isnotnull("host_tax_id"))
        .groupBy("host_tax_id", F.col("tax_id").alias("symbiont_tax_id"))
        .agg(
            F.count_distinct("accession").alias("n_samples"),
            F.count_distinct("host_accession").alias("n_host_samples"),
        )
    )


def with_host_range(associations: DataFrame, lineages: DataFrame) -> DataFrame:
    """Add each association's share of its symbiont's samples, and that symbiont's host range."""
    host_families = lineages.select(
        F.col("tax_id").alias("host_tax_id"),
        ancestor_at("family")["ancestor_id"].alias("family"),
    )
    host_ranges = (
        associations.join(host_families, "host_tax_id", "left")
        .groupBy("symbiont_tax_id")
        .agg(
            F.sum("n_samples").alias("all_samples"),
            F.count("*").alias("n_hosts"),
            F.count_distinct("family").alias("n_host_families"),
        )
    )
    share = (F.col("n_samples") / F.col("all_samples")).alias("share")
    return join_group_aggregates(associations, host_ranges, ["symbiont_tax_id"]).select(
        *associations.columns, share, "n_hosts", "n_host_families"
    )


def find_cooccurring_symbionts(associations: DataFrame) -> DataFrame:
    """Return pairs of symbiont taxa that share hosts, with their co-occurrence ``lift``."""
    total_hosts = associations.agg(F.count_distinct("host_tax_id")).scalar()
    host_counts = associations.groupBy("symbiont_tax_id").count()
    host_count_product = F.col("n_hosts_a").cast("double") * F.col("n_hosts_b")
    return (
        count_shared(associations, "host_tax_id", "symbiont_tax_id")
        .join(host_counts.toDF("a", "n_hosts_a"), "a")
        .join(host_counts.toDF("b", "n_hosts_b"), "b")
        .select(
            F.col("a").alias("symbiont_a"),
            F.col("b").alias("symbiont_b"),
            "n_shared",
            "n_hosts_a",
            "n_hosts_b",
            (F.col("n_shared") * total_hosts / host_count_product).alias("lift"),
        )
    )
