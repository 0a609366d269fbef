"""Resolve the host taxon of each sample."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxonloom import vocabulary as v
from taxonloom.functions.attributes import first_text
from taxonloom.operators.graphs import find_chain_roots
from taxonloom.operators.samples import has_role
from taxonloom.sources.landing import filter_readable_samples
from taxonloom.workspace import materialize

# Maps each dependent role to the attribute that references its parent sample.
LINK_ATTRIBUTES = {v.SYMBIONT: v.SYMBIONT_OF, v.METAGENOME: v.DERIVED_FROM}


def build_symbiont_host_index(archive: DataFrame) -> DataFrame:
    """Map each symbiont link directly to the referenced sample, regardless of its checklist.

    Like every host index, the result has one row per ``role`` and ``link``, with host_outcome,
    host_accession, host_tax_id and hops.
    """
    return _direct_hosts(filter_readable_samples(archive))


def build_host_index(
    archive: DataFrame, checklists: v.Checklists = v.DEFAULT_CHECKLISTS
) -> DataFrame:
    """Build the lookup table that maps symbiont and metagenome links to their hosts.

    A metagenome's host is its nearest ancestor with a host checklist, at any depth. Parent chains
    are traversed once for the whole archive rather than once per sample, and only through
    intermediate nodes (samples that are neither hosts nor the end of a chain).
    """
    nodes = materialize(
        filter_readable_samples(archive).select(
            "accession",
            "tax_id",
            first_text(v.CHECKLIST).isin(*checklists.host).alias("is_host"),
            first_text(v.DERIVED_FROM).alias("parent"),
        )
    )
    is_host = F.col("is_host")
    outcome = (
        F.when(is_host.isNull(), v.ANCESTOR_WITHOUT_CHECKLIST)
        .when(
            is_host, F.when(F.isnull("tax_id"), v.HOST_NOT_FOUND).otherwise(v.RESOLVED)
        )
        .when(F.isnull("parent"), v.MISSING_LINK)
    )
    terminal_nodes = nodes.filter(outcome.isNotNull()).select(
        F.col("accession").alias("end"), outcome.alias("outcome"), "tax_id"
    )
    edges = nodes.filter(outcome.isNull()).select(
        F.col("accession").alias("node"), "parent"
    )
    unresolved_outcome = F.when(F.isnull("end"), v.CYCLE).otherwise(v.HOST_NOT_FOUND)
    chains = (
        find_chain_roots(edges)
        .join(terminal_nodes, "end", "left")
        .withColumn("outcome", F.coalesce("outcome", unresolved_outcome))
        .unionByName(
            terminal_nodes.withColumns({"node": F.col("end"), "hops": F.lit(0)})
        )
    )
    is_resolved = F.col("outcome") == v.RESOLVED
    metagenome_hosts = chains.select(
        F.lit(v.METAGENOME).alias("role"),
        F.col("node").alias("link"),
        F.col("outcome").alias("host_outcome"),
        F.when(is_resolved, F.col("end")).alias("host_accession"),
        F.when(is_resolved, F.col("tax_id")).alias("host_tax_id"),
        F.when(is_resolved, F.col("hops") + 1).alias("hops"),
    )
    return _direct_hosts(nodes).unionByName(metagenome_hosts)


def _direct_hosts(samples: DataFrame) -> DataFrame:
    return samples.filter(F.isnotnull("tax_id")).select(
        F.lit(v.SYMBIONT).alias("role"),
        F.col("accession").alias("link"),
        F.lit(v.RESOLVED).alias("host_outcome"),
        F.col("accession").alias("host_accession"),
        F.col("tax_id").alias("host_tax_id"),
        F.lit(1).alias("hops"),
    )


def look_up_hosts(dependents: DataFrame, host_index: DataFrame) -> DataFrame:
    """Add host_outcome, host_accession, host_tax_id and hops to symbionts and metagenomes."""
    unmatched_outcome = F.when(F.isnull("link"), v.MISSING_LINK).otherwise(
        v.HOST_NOT_FOUND
    )
    joined = dependents.join(host_index, ["role", "link"], "left")
    return joined.withColumn(
        "host_outcome", F.coalesce("host_outcome", unmatched_outcome)
    )


def attach_hosts(classified: DataFrame, host_index: DataFrame) -> DataFrame:
    """Add the ``look_up_hosts`` columns to samples of every role.

    A specimen is its own host and skips the join. ``host_tax_id`` is null for samples that
    cannot be assigned to a species.
    """
    is_dependent = has_role(*LINK_ATTRIBUTES)
    non_dependents = classified.filter(~is_dependent).withColumn(
        "host_tax_id", F.when(has_role(v.SPECIMEN), F.col("tax_id"))
    )
    dependents = look_up_hosts(classified.filter(is_dependent), host_index)
    return non_dependents.unionByName(dependents, allowMissingColumns=True)


def specimens_as_hosts(classified: DataFrame) -> DataFrame:
    """Return only the specimens, with ``host_tax_id`` set as in ``attach_hosts``."""
    return classified.filter(has_role(v.SPECIMEN)).withColumn(
        "host_tax_id", F.col("tax_id")
    )


def data_by_host(
    classified: DataFrame, samples_with_hosts: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each member's runs, assemblies, ``role`` and ``turn``, keyed by host ``tax_id``.

    Specimen data comes directly from the scan. Other roles are joined to the narrow
    ``samples_with_hosts`` on the sample's own key, which avoids skew from hot taxa or parents.
    """
    has_data = F.col("n_runs") + F.col("n_assemblies") > 0
    join_keys = [*scope, "role", "turn"]
    sample_data = classified.filter(has_data).select(
        *join_keys, "tax_id", "experiments", "assemblies"
    )
    resolved = samples_with_hosts.filter(
        has_data & (F.col("host_outcome") == v.RESOLVED)
    )
    hosts = resolved.select(*join_keys, F.col("host_tax_id").alias("tax_id")).distinct()
    dependent_data = (
        sample_data.filter(has_role(*LINK_ATTRIBUTES))
        .drop("tax_id")
        .join(hosts, join_keys)
    )
    return sample_data.filter(has_role(v.SPECIMEN)).unionByName(dependent_data)


def missing_link_rows(
    samples_with_hosts: DataFrame, role: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Return error rows for samples of ``role`` with a missing link anywhere in their chain."""
    message = f"missing '{LINK_ATTRIBUTES[role]}' field for {role} sample"
    return samples_with_hosts.filter(
        has_role(role) & (F.col("host_outcome") == v.MISSING_LINK)
    ).select(
        *scope,
        F.col("accession").alias("biosample_id"),
        F.lit(message).alias("error_message"),
    )
