"""Parse lineages and ranks from the taxonomy service's XML. No operation requires a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonloom import vocabulary as v
from taxonloom.execution import with_column_evaluated_once
from taxonloom.functions.structs import named_struct
from taxonloom.functions.text import null_if_empty, fill_empty, to_sql_literals
from taxonloom.schemas import record, repeated
from taxonloom.sources.parsing import with_xml_element

_LINEAGE_SCHEMA = record(
    repeated("taxon", record("_rank", "_scientificName", "_commonName", "_taxId"))
)
_ANCESTORS_FIELD = repeated(
    "ancestors", record("taxon_rank", "scientific_name", "common_name", "ancestor_id")
)


def parse_lineages(taxon_xml: DataFrame) -> DataFrame:
    """Return one row per taxon: ``tax_id``, ``lineage_outcome`` and ``ancestors`` (nearest first).

    The outcome is 'unreadable', 'no_lineage' or 'ok'. An empty lineage counts as 'ok'.
    """
    outcome = (
        F.when(~F.col("is_readable"), v.UNREADABLE)
        .when(F.isnull("element"), v.NO_LINEAGE)
        .otherwise(v.LINEAGE_OK)
    )
    return with_xml_element(taxon_xml, "taxon/lineage", _LINEAGE_SCHEMA).select(
        "tax_id",
        outcome.alias("lineage_outcome"),
        F.col("element.taxon").cast(_ANCESTORS_FIELD.dataType).alias("ancestors"),
    )


def lineage_rows(lineages: DataFrame) -> DataFrame:
    """Explode lineages into one row per taxon and ancestor, with a zero-based ``position``."""
    passthrough_columns = [
        name
        for name in lineages.columns
        if name not in ("ancestors", "lineage_outcome")
    ]
    return lineages.select(
        *passthrough_columns, F.posexplode("ancestors").alias("position", "ancestor")
    ).select(*passthrough_columns, "position", "ancestor.*")


def ancestor_at(rank: str) -> Column:
    """Return the names and id of the most distant ancestor with the given rank.

    A missing or empty name becomes 'Other' and a missing or empty id becomes null.
    """
    return _ancestor_struct(
        F.lit(rank), _find_ancestor(F.lit(rank), F.reverse("ancestors.taxon_rank"))
    )


def with_taxonomies(lineages: DataFrame, ranks: Sequence[str] = v.RANKS) -> DataFrame:
    """Add ``taxonomies``, an array with the ``ancestor_at`` result for each of ``ranks``."""
    requested_ranks = F.expr(f"array({to_sql_literals(*ranks)})")
    matched_ancestors = F.transform(
        requested_ranks, lambda rank: _find_ancestor(rank, F.col("_ranks"))
    )
    return (
        with_column_evaluated_once(
            lineages, "_ranks", F.reverse("ancestors.taxon_rank")
        )
        .withColumn(
            "taxonomies",
            F.zip_with(requested_ranks, matched_ancestors, _ancestor_struct),
        )
        .drop("_ranks")
    )


def _find_ancestor(rank: Column, ranks_from_root: Column) -> Column:
    position_from_root = F.array_position(ranks_from_root, rank).cast("int")
    return F.get("ancestors", F.size("ancestors") - position_from_root)


def _ancestor_struct(rank: Column, ancestor: Column) -> Column:
    return named_struct(
        taxon_rank=rank,
        scientific_name=fill_empty(ancestor["scientific_name"], v.OTHER),
        common_name=fill_empty(ancestor["common_name"], v.OTHER),
        ancestor_id=null_if_empty(ancestor["ancestor_id"]),
    )
