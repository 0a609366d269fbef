"""Explicit schemas for the landed inputs and the published tables.

Schemas are never inferred: attribute names are data, and inference would need an extra input scan.
In a published table, a non-nullable field is required; see ``operators.validation``.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from taxonloom.vocabulary import MAIN_RANKS

STRING = StringType()

# Fields of the archive's run, assembly and analysis reports.
RUN_FIELDS = tuple("""
    study_accession secondary_study_accession sample_accession secondary_sample_accession
    experiment_accession run_accession submission_accession tax_id scientific_name
    instrument_platform instrument_model library_name nominal_length library_layout
    library_strategy library_source library_selection read_count base_count center_name
    first_public last_updated experiment_title study_title study_alias experiment_alias run_alias
    fastq_bytes fastq_md5 fastq_ftp fastq_aspera fastq_galaxy
    submitted_bytes submitted_md5 submitted_ftp submitted_aspera submitted_galaxy submitted_format
    library_construction_protocol sra_bytes sra_md5 sra_ftp sra_aspera sra_galaxy
    sample_alias broker_name sample_title nominal_sdev first_created
    """.split())
ASSEMBLY_FIELDS = tuple("""
    accession assembly_name description study_accession sample_accession last_updated version
    """.split())
ANALYSIS_FIELDS = tuple("""
    study_accession sample_accession analysis_accession analysis_type submitted_ftp assembly_type
    scientific_name
    """.split())

# Attributes of a genome feature that become columns of the annotations table.
ANNOTATION_KEYS = tuple("""
    gene_id gene_version gene_source gene_biotype
    transcript_id transcript_version transcript_source transcript_biotype tag
    exon_number exon_id exon_version protein_id protein_version gene_name
    """.split())


def optional(name: str, data_type: DataType = STRING) -> StructField:
    """Return a nullable field."""
    return StructField(name, data_type)


def required(name: str, data_type: DataType = STRING) -> StructField:
    """Return a non-nullable field."""
    return StructField(name, data_type, nullable=False)


def repeated(name: str, element_type: DataType = STRING) -> StructField:
    """Return an array field."""
    return StructField(name, ArrayType(element_type))


def record(*fields: str | StructField) -> StructType:
    """Build a struct type, treating each bare name as a nullable string field."""
    return StructType(
        [optional(field) if isinstance(field, str) else field for field in fields]
    )


def _attributes(terms_field: str) -> StructField:
    entry_schema = record("text", "unit", repeated(terms_field))
    return optional("characteristics", MapType(STRING, ArrayType(entry_schema)))


RUN = record(*RUN_FIELDS)
ASSEMBLY = record(*ASSEMBLY_FIELDS)
ANALYSIS = record(*ANALYSIS_FIELDS)

_RELATIONSHIPS = repeated("relationships", record("source", "type", "target"))
_DATA_LISTS = (
    repeated("experiments", RUN),
    repeated("assemblies", ASSEMBLY),
    repeated("analyses", ANALYSIS),
)

# JSON schema of a sample. ``taxId`` may be a number or a string; only a variant preserves which.
LISTED_SAMPLE = record(
    "accession",
    optional("taxId", VariantType()),
    "update",
    _attributes("ontologyTerms"),
    _RELATIONSHIPS,
)
SAMPLE_LINE = record(*LISTED_SAMPLE, "project_name", *_DATA_LISTS, "origin")

ANNOTATION_LINE = record("accession", "record_type", "info")

LANDED_TABLES = {
    "study_registry": record("study_id", "programme", "project_name", "bucket_name"),
    "sample_archive": record(
        "accession",
        optional("tax_id", LongType()),
        _attributes("ontology_terms"),
        _RELATIONSHIPS,
        optional("http_status", IntegerType()),
        optional("released_at", TimestampType()),
    ),
    "samples": record(
        optional("line_id", LongType()),
        "accession",
        optional("tax_id", LongType()),
        _attributes("ontology_terms"),
        _RELATIONSHIPS,
        "project_name",
        optional("updated_at", TimestampType()),
        *_DATA_LISTS,
    ),
    "sample_lines": record(
        optional("line_id", LongType()),
        "programme",
        "study_id",
        optional("landed_at", TimestampType()),
        "line",
    ),
    "read_runs": record(
        optional("row_id", LongType()),
        "study_id",
        optional("fetched_at", TimestampType()),
        *RUN,
    ),
    "assemblies": record("study_id", *ASSEMBLY),
    "analyses": record("study_id", *ANALYSIS),
    "taxon_xml": record(optional("tax_id", LongType()), "xml"),
    "record_xml": record("accession", "xml"),
    "name_lookups": record("organism", "match_body", "portal_body"),
    "api_pages": record(
        optional("page_id", LongType()),
        "kind",
        "request",
        optional("fetched_at", TimestampType()),
        "body",
    ),
    "annotation_lines": record(*ANNOTATION_LINE, "file_name"),
}

ANNOTATIONS = record(required("accession"), "record_type", *ANNOTATION_KEYS)
SPECIMENS = record(
    required("biosample_id"),
    required("tracking_status"),
    repeated(
        "characteristics",
        record(
            required("field_name"), required("field_value"), "unit", "ontology_term"
        ),
    ),
    *_DATA_LISTS,
    _RELATIONSHIPS,
)
CHECKLIST_ERRORS = record(required("biosample_id"), required("checklist"))
HOST_LINK_ERRORS = record(required("biosample_id"), required("error_message"))
PHYLOGENETIC_ERRORS = record(required("tax_id"), "scientific_name", "common_name")

PORTAL_MEMBER = record(
    required("biosample_id"),
    required("organism"),
    "common_name",
    "sex",
    "organism_part",
)
PORTAL_SPECIMEN = record(*PORTAL_MEMBER, "latitude", "longitude")
PORTAL_ASSEMBLY = record(required("accession"), required("description"))
PORTAL_RUN = record(
    *(name for name in RUN_FIELDS if name != "library_construction_protocol"),
    "library_construction_protocol",
)
_RANK_NAMES = record("scientific_name", "common_name")
PORTAL = record(
    required("tax_id", LongType()),
    required("scientific_name"),
    "common_name",
    required("current_status"),
    repeated("organisms", PORTAL_SPECIMEN),
    repeated("specimens", PORTAL_SPECIMEN),
    required(
        "phylogenetic_tree",
        record(*(required(rank, _RANK_NAMES) for rank in MAIN_RANKS)),
    ),
    repeated("phylogenetic_tree_scientific_names"),
    repeated("phylogenetic_tree_common_names"),
    repeated("symbionts", PORTAL_MEMBER),
    repeated("metagenomes", PORTAL_MEMBER),
    repeated("raw_data", PORTAL_RUN),
    repeated("assemblies", PORTAL_ASSEMBLY),
    repeated("symbionts_raw_data", PORTAL_RUN),
    repeated("symbionts_assemblies", PORTAL_ASSEMBLY),
    repeated("metagenomes_raw_data", PORTAL_RUN),
    repeated("metagenomes_assemblies", PORTAL_ASSEMBLY),
    required("symbionts_status"),
    required("metagenomes_status"),
)

PORTAL_ASSEMBLY_LISTS = ("assemblies", "metagenomes_assemblies", "symbionts_assemblies")
_CROSSREF_ENTRY = record("accession", "study", repeated("analyses"))
ASSEMBLY_CROSSREF = record(
    required("page_id", LongType()),
    required("position", IntegerType()),
    "organism_name",
    *(repeated(name, _CROSSREF_ENTRY) for name in PORTAL_ASSEMBLY_LISTS),
)


@dataclass(frozen=True)
class RecordKind:
    """One of the three kinds of data record that the archive reports for a study."""

    name: str
    table: str
    sample_list: str
    id_field: str
    schema: StructType


RUN_KIND = RecordKind("read_run", "read_runs", "experiments", "run_accession", RUN)
ASSEMBLY_KIND = RecordKind(
    "assembly", "assemblies", "assemblies", "accession", ASSEMBLY
)
ANALYSIS_KIND = RecordKind(
    "analysis", "analyses", "analyses", "analysis_accession", ANALYSIS
)
RECORD_KINDS = (RUN_KIND, ASSEMBLY_KIND, ANALYSIS_KIND)
