"""Names and labels used by the source archives or expected verbatim by downstream consumers."""

from dataclasses import dataclass

# Sample attribute names used by the pipeline. Matching is exact and case-sensitive.
CHECKLIST = "ENA-CHECKLIST"
SYMBIONT_FLAG = "symbiont"
SYMBIONT_OF = "sample symbiont of"
DERIVED_FROM = "sample derived from"
PROJECT_NAME = "project name"
ORGANISM = "organism"
SEX = "sex"
ORGANISM_PART = "organism part"
TOLID = "tolid"
LATITUDE = "geographic location (latitude)"
LONGITUDE = "geographic location (longitude)"
LOCALITY = "geographic location (region and locality)"

# Sample roles in the roll-up. The first three count as members of a species.
SPECIMEN = "specimen"
SYMBIONT = "symbiont"
METAGENOME = "metagenome"
ERROR = "error"
REJECTED = "rejected"
MEMBER_ROLES = (SPECIMEN, SYMBIONT, METAGENOME)
ROLES = (*MEMBER_ROLES, ERROR, REJECTED)

# Field name prefix for each role in documents and tables.
ROLE_PREFIXES = {SPECIMEN: "", SYMBIONT: "symbionts_", METAGENOME: "metagenomes_"}

# Host resolution outcomes.
RESOLVED = "resolved"
MISSING_LINK = "missing_link"
HOST_NOT_FOUND = "host_not_found"
CYCLE = "cycle"
ANCESTOR_WITHOUT_CHECKLIST = "ancestor_without_checklist"

# Outcomes of parsing a taxonomy record.
LINEAGE_OK = "ok"
NO_LINEAGE = "no_lineage"
UNREADABLE = "unreadable"

# Sequencing progress, from least to most advanced.
SUBMITTED = "Submitted to BioSamples"
RAW_DATA_SUBMITTED = "Raw Data - Submitted"
ASSEMBLIES_SUBMITTED = "Assemblies - Submitted"
ANNOTATION_COMPLETE = "Annotation Complete"

# The status of a species' symbionts once one has an assembly. The portal expects no hyphen here.
SYMBIONT_ASSEMBLIES_SUBMITTED = "Assemblies Submitted"

# Default source of a common name, used when the portal does not specify one.
DEFAULT_NAME_SOURCE = "NCBI_taxon"

# Placeholders for a missing checklist, name, rank and category.
CHECKLIST_NOT_FOUND = "Wasn't found"
NOT_SPECIFIED = "Not specified"
OTHER = "Other"
UNKNOWN = "unknown"

# Project tags whose samples the archive lists whether or not they have data yet.
LISTED_TAGS = ("ASG", "DTOL", "ERGA")

# Taxonomic ranks of a species document: the seven main ones, then the others alphabetically.
MAIN_RANKS = ("kingdom", "phylum", "class", "order", "family", "genus", "species")
RANKS = MAIN_RANKS + tuple("""
    cohort forma infraclass infraorder parvorder section series species_group species_subgroup
    subclass subcohort subfamily subgenus subkingdom suborder subphylum subsection subspecies
    subtribe superclass superfamily superkingdom superorder superphylum tribe varietas
    """.split())


@dataclass(frozen=True)
class Checklists:
    """Submission checklists that identify hosts (and their symbionts) and metagenomes."""

    host: tuple[str, ...] = ("ERC000053",)
    metagenome: tuple[str, ...] = ("CHK_META", "CHK_BIN")


DEFAULT_CHECKLISTS = Checklists()
