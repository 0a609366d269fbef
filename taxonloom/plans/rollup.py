"""Roll up samples into species documents, a specimen table and error tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taxonloom import schemas
from taxonloom import vocabulary as v
from taxonloom.execution import join_group_aggregates
from taxonloom.operators import documents, hosts, samples, species
from taxonloom.operators.groups import concat_lists_in_order, presort_large_groups
from taxonloom.operators.taxonomy import parse_lineages
from taxonloom.operators.validation import check_required, enforce_schema, quarantine
from taxonloom.sinks.dataset import QUARANTINE, Audit, Output, publish, serve_tables
from taxonloom.sources.landing import Landing
from taxonloom.sources.releases import Dataset, Release
from taxonloom.sources.sample_lines import (
    filter_accepted_samples,
    parse_sample_lines,
    read_sample_lines,
    build_quarantine_rows,
)
from taxonloom.workspace import materialize

DOCUMENTS = "species_documents"
DOCUMENT_PARTS = "species_document_parts"
# The outputs that a roll-up serves, mapped to their record ID fields. Only content outputs are
# expected to retain their records across releases, since error records disappear once fixed.
CONTENT_IDS = {DOCUMENTS: "tax_id", "specimens": "biosample_id"}
RECORD_IDS = {
    **CONTENT_IDS,
    "checklist_errors": "biosample_id",
    "symbionts_errors": "biosample_id",
    "metagenomes_errors": "biosample_id",
    "phylogenetic_errors": "tax_id",
}


@dataclass
class Rollup:
    """The stages and outputs of the roll-up of ``samples``. Each stage is built lazily.

    ``landing`` supplies the sample archive, name lookups and taxonomy. Each distinct combination
    of the ``scope`` columns is aggregated separately in the same pass. Hosts and names are resolved
    on narrow rows, which are materialized once. The wide run and assembly data is shuffled by taxon
    directly from the scan.
    """

    samples: DataFrame
    landing: Landing
    checklists: v.Checklists = v.DEFAULT_CHECKLISTS
    scope: Sequence[str] = ()
    order: Callable[[], Column] = samples.order_by_line

    @property
    def keys(self) -> list[str]:
        """The columns that identify a species."""
        return [*self.scope, "tax_id"]

    @cached_property
    def classified(self) -> DataFrame:
        """All samples with their assigned roles."""
        return samples.classify(self.samples, self.checklists, self.order)

    @cached_property
    def placed(self) -> DataFrame:
        """A narrow projection of every sample, with its host taxon."""
        host_index_df = hosts.build_host_index(
            self.landing.read("sample_archive"), self.checklists
        )
        projected_df = self.classified.select(*self.scope, *samples.CLASSIFIED_COLUMNS)
        return materialize(hosts.attach_hosts(projected_df, host_index_df))

    @cached_property
    def members(self) -> DataFrame:
        """The samples with a resolved host, with ``tax_id`` set to the host's taxon ID."""
        return self.placed.withColumn("tax_id", F.col("host_tax_id")).dropna(
            subset="tax_id"
        )

    @cached_property
    def described(self) -> DataFrame:
        """The members, enriched with all their record fields."""
        return samples.enrich_members(self.members, self.landing.read("name_lookups"))

    @cached_property
    def data(self) -> DataFrame:
        """The members' runs and assemblies."""
        return hosts.data_by_host(self.classified, self.placed, self.scope)

    @cached_property
    def species(self) -> DataFrame:
        """The summary and lineage of every taxon that has a specimen."""
        name_lookups_df = self.landing.read("name_lookups")
        summaries_df = species.summarize_species(
            self.placed, name_lookups_df, self.scope
        )
        lineages_df = parse_lineages(self.landing.read("taxon_xml"))
        return materialize(species.with_lineage(summaries_df, lineages_df))

    @cached_property
    def documented(self) -> DataFrame:
        """The species that have a lineage and therefore qualify for a document."""
        return self.species.filter(species.has_lineage())

    @cached_property
    def documents(self) -> DataFrame:
        """One JSON ``document`` per species with a lineage, regardless of document size."""
        lists_df = self.lists_of(
            documents.build_document_fragments(self.described, self.data, self.keys)
        )
        return documents.build_documents(
            lists_df, self.members, self.documented, self.keys
        )

    def lists_of(self, fragments_df: DataFrame) -> DataFrame:
        """Concatenate member fragments into one row of lists per species with a lineage."""
        entry_counts_df = documents.count_member_entries(self.members, self.keys)
        presorted_df = presort_large_groups(fragments_df, self.keys, entry_counts_df)
        # Each task builds a hash table of only its own species keys and streams the wide fragments.
        species_keys_df = self.documented.select(self.keys).hint("shuffle_hash")
        # Unlike a semi-join, this join isn't pushed into the unions, so it shares the last shuffle.
        return concat_lists_in_order(
            presorted_df.join(species_keys_df, self.keys), self.keys
        )

    def document_output(self) -> Output:
        """Return the documents as a JSON Lines output."""
        return Output(DOCUMENTS, self.documents.drop("tax_id"), "text")

    def document_parts_output(self, max_entries: int) -> Output:
        """Split the documents into parts, as JSON Lines with tax_id, part, n_parts and document."""
        fragments_df = documents.build_document_fragments(
            self.described, self.data, self.keys
        )
        parts_df = documents.build_document_parts(
            fragments_df, self.members, self.documented, self.keys, max_entries
        )
        template = '{"tax_id":%d,"part":%d,"n_parts":%d,"document":%s}'
        json_line = F.format_string(template, "tax_id", "part", "n_parts", "document")
        return Output(
            DOCUMENT_PARTS,
            parts_df.select(*self.scope, json_line.alias("value")),
            "text",
        )

    def outputs(self) -> list[Output]:
        """Return all outputs that the roll-up writes."""
        return [
            self.document_output(),
            rejected_sample_output(self.placed, self.scope),
            *specimen_outputs(self.classified, self.scope),
            checklist_error_output(self.placed, self.checklists, self.scope),
            *host_link_outputs(self.placed, self.scope),
            hostless_member_output(self.placed, self.species, self.scope),
            *taxonomy_outputs(self.species, self.scope),
        ]


def run_rollup(
    landing: Landing,
    input_path: str,
    output_folder: str,
    dataset: str,
    checklists: v.Checklists = v.DEFAULT_CHECKLISTS,
    line_format: str = "bare",
    database: str | None = None,
    release: int | None = None,
    audit: Audit | None = None,
) -> Release:
    """Roll up the JSON Lines files at ``input_path`` into ``<output_folder>/<dataset>``.

    The documents and all tables are published atomically under the given ``release`` number, or the
    next one by default. An already published release is neither recomputed nor modified. If
    ``database`` is given, its tables are then pointed at the matching outputs of the current
    release. If the new outputs fail the ``audit``, the job fails and readers still see the old ones.
    """
    target = Dataset(landing.spark, f"{output_folder}/{dataset}")
    if release not in target.numbers():
        lines_df = read_sample_lines(landing.spark, input_path, line_format)
        parsed_df = materialize(parse_sample_lines(lines_df))
        accepted_df = filter_accepted_samples(parsed_df)
        rejected_output = Output(QUARANTINE, build_quarantine_rows(parsed_df))
        rollup = Rollup(
            accepted_df, landing, checklists, order=samples.order_by_organism
        )
        outputs = [*rollup.outputs(), rejected_output]
        release = publish(target.folder, *outputs, number=release, audit=audit).number
    if database:
        serve_tables(target, database, RECORD_IDS)
    return target.release(release)


def role_outputs(classified_df: DataFrame) -> list[Output]:
    """Build one output table per role, named after the role."""
    return [
        Output(role, role_df)
        for role, role_df in samples.split_by_role(classified_df).items()
    ]


def rejected_sample_output(
    classified_df: DataFrame, scope: Sequence[str] = ()
) -> Output:
    """Build the quarantine output for samples missing an accession or taxon ID."""
    rejected_df = classified_df.filter(F.isnull("accession") | F.isnull("tax_id"))
    reason = F.when(F.isnull("accession"), "no_accession").otherwise("no_tax_id")
    return _quarantine_output(
        rejected_df, "samples", "line_id", reason, F.col("accession"), scope
    )


def specimen_outputs(
    classified_df: DataFrame, scope: Sequence[str] = ()
) -> list[Output]:
    """Build the specimens table and quarantine specimens missing a required value."""
    validated_df = check_required(
        samples.specimen_rows(classified_df, scope), schemas.SPECIMENS
    )
    message = F.col("error_message")
    columns = schemas.SPECIMENS.names
    invalid_df = validated_df.filter(message.isNotNull())
    payload = F.to_json(F.struct(*columns))
    return [
        Output(
            "specimens", validated_df.filter(message.isNull()).select(*scope, *columns)
        ),
        _quarantine_output(
            invalid_df, "specimens", "biosample_id", message, payload, scope
        ),
    ]


def checklist_error_output(
    classified_df: DataFrame,
    checklists: v.Checklists = v.DEFAULT_CHECKLISTS,
    scope: Sequence[str] = (),
) -> Output:
    """Build the error table for samples whose checklist is unknown or missing."""
    errors_df = samples.checklist_error_rows(classified_df, checklists, scope)
    return _table_output("checklist_errors", errors_df, schemas.CHECKLIST_ERRORS, scope)


def host_link_outputs(
    sample_hosts_df: DataFrame, scope: Sequence[str] = ()
) -> list[Output]:
    """Build an error table per role for missing links and quarantine other unresolved hosts."""
    error_outputs = [
        _table_output(
            f"{v.ROLE_PREFIXES[role]}errors",
            hosts.missing_link_rows(sample_hosts_df, role, scope),
            schemas.HOST_LINK_ERRORS,
            scope,
        )
        for role in hosts.LINK_ATTRIBUTES
    ]
    outcome = F.col("host_outcome")
    unresolved_df = sample_hosts_df.filter(~outcome.isin(v.RESOLVED, v.MISSING_LINK))
    return [
        *error_outputs,
        _quarantine_output(
            unresolved_df, "hosts", "accession", outcome, F.col("link"), scope
        ),
    ]


def hostless_member_output(
    sample_hosts_df: DataFrame, taxa_df: DataFrame, scope: Sequence[str] = ()
) -> Output:
    """Quarantine members whose host taxon is not in ``taxa_df``, the taxa with a specimen."""
    host_taxa_df = taxa_df.select(*scope, F.col("tax_id").alias("host_tax_id"))
    resolved_df = sample_hosts_df.filter(F.col("host_outcome") == v.RESOLVED)
    unmatched_df = join_group_aggregates(
        resolved_df, host_taxa_df, host_taxa_df.columns, "anti"
    )
    reason = F.lit("no_host_specimen")
    return _quarantine_output(
        unmatched_df, "species", "accession", reason, F.col("host_tax_id"), scope
    )


def taxonomy_outputs(
    summaries_df: DataFrame, scope: Sequence[str] = ()
) -> list[Output]:
    """Build the error table for species with no lineage; quarantine those with unreadable XML."""
    errors_df = species.phylogenetic_error_rows(summaries_df, scope)
    unreadable_df = summaries_df.filter(F.col("lineage_outcome") == v.UNREADABLE)
    reason = F.lit("unreadable_taxonomy")
    return [
        _table_output(
            "phylogenetic_errors", errors_df, schemas.PHYLOGENETIC_ERRORS, scope
        ),
        _quarantine_output(
            unreadable_df, "taxonomy", "tax_id", reason, F.col("organism"), scope
        ),
    ]


def _table_output(
    name: str, df: DataFrame, schema: StructType, scope: Sequence[str]
) -> Output:
    return Output(name, enforce_schema(df, schema, scope))


def _quarantine_output(
    df: DataFrame,
    stage: str,
    key: str,
    reason: Column,
    payload: Column,
    scope: Sequence[str],
) -> Output:
    return Output(QUARANTINE, quarantine(df, stage, key, reason, payload, scope))
