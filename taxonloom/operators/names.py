"""Enrich organism names with responses from the name service and the curated portal.

Both return JSON, in which an explicit null overrides a default and a missing key does not.
Responses are parsed as variants to preserve that distinction.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from taxonloom.functions.lists import n_entries
from taxonloom.sources.parsing import with_json
from taxonloom.vocabulary import DEFAULT_NAME_SOURCE, NOT_SPECIFIED


def _parse_responses(name_lookups: DataFrame, body_col: str) -> DataFrame:
    return with_json(name_lookups, "answer", body_col, VariantType())


def _response_field(path: str, data_type: str = "variant") -> Column:
    return F.try_variant_get("answer", path, data_type)


def known_names(name_lookups: DataFrame) -> DataFrame:
    """Return the ``organism`` names that have at least one match in the name service."""
    matched = _parse_responses(name_lookups, "match_body").filter(
        _response_field("$[0]").isNotNull()
    )
    return matched.select("organism")


def with_common_name(df: DataFrame, name_lookups: DataFrame) -> DataFrame:
    """Add ``common_name`` from the first match for ``organism``, or null if it has no value."""
    common_names = _parse_responses(name_lookups, "match_body").select(
        "organism", _first_match_common_name().alias("match")
    )
    joined = df.join(common_names, "organism", "left")
    return joined.withColumn("common_name", _common_name(F.col("match"))).drop("match")


def with_portal_fields(species: DataFrame, name_lookups: DataFrame) -> DataFrame:
    """Add the portal fields for each ``organism``, using defaults for missing keys.

    ``common_name`` defaults to the name service's value, which is also kept as ``looked_up_name``.
    annotation, genome_notes and goat_info pass through as JSON text; n_annotations and
    n_genome_notes are the lengths of the first two.
    """
    species_with_names = (
        _parse_responses(species.join(name_lookups, "organism", "left"), "match_body")
        .withColumn("looked_up_name", _common_name(_first_match_common_name()))
        .drop("match_body", "answer")
    )
    goat_info = _response_field("$.goat_info")
    portal_fields = {
        "common_name": _override_or_default(
            "commonName", "string", F.col("looked_up_name")
        ),
        "common_name_source": _override_or_default(
            "commonNameSource", "string", DEFAULT_NAME_SOURCE
        ),
        "show_tolqc": _override_or_default("show_tolqc", "boolean", False),
        "nbnatlas": _override_or_default("nbnatlas", "string", None),
        "annotation": _non_empty_list_or_default("annotation", None),
        "genome_notes": _non_empty_list_or_default("genome_notes", "[]"),
        "goat_info": F.when(goat_info.isNull(), "{}").when(
            ~F.is_variant_null(goat_info), F.to_json(goat_info)
        ),
        "n_annotations": _list_length("annotation"),
        "n_genome_notes": _list_length("genome_notes"),
    }
    return (
        _parse_responses(species_with_names, "portal_body")
        .withColumns(portal_fields)
        .drop("portal_body", "answer")
    )


def _first_match_common_name() -> Column:
    return _response_field("$[0].commonName")


def _common_name(matched_name: Column) -> Column:
    name = F.when(matched_name.isNull(), NOT_SPECIFIED).otherwise(
        matched_name.cast("string")
    )
    return F.when(F.col("organism") != "", name)


def _override_or_default(
    key: str, data_type: str, default: Column | str | bool | None
) -> Column:
    value = _response_field(f"$.{key}")
    has_expected_type = F.schema_of_variant(value) == data_type.upper()
    return F.when(value.isNull(), default).when(
        has_expected_type, value.try_cast(data_type)
    )


def _list_length(key: str) -> Column:
    return n_entries(_response_field(f"$.{key}", "array<variant>"))


def _non_empty_list_or_default(key: str, default: str | None) -> Column:
    return F.when(
        _list_length(key) > 0, F.to_json(_response_field(f"$.{key}"))
    ).otherwise(default)
