"""Build species rows for the portal table and reconcile them with the portal's records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonloom import vocabulary as v
from taxonloom.functions.lists import coalesce_empty, total
from taxonloom.functions.structs import select_struct_fields
from taxonloom.operators.crossref import explode_assembly_entries
from taxonloom.operators.documents import role_lists
from taxonloom.operators.groups import collect_ordered_lists
from taxonloom.operators.samples import has_role
from taxonloom.operators.species import data_status
from taxonloom.operators.taxonomy import with_taxonomies
from taxonloom.schemas import PORTAL, PORTAL_ASSEMBLY, PORTAL_RUN
from taxonloom.workspace import materialize

_COLUMN_RENAMES = {"accession": "biosample_id", "lat": "latitude", "lon": "longitude"}


def build_portal_fragments(members: DataFrame, host_data: DataFrame) -> DataFrame:
    """Build portal list entries from enriched ``members`` and their ``hosts.data_by_host`` rows."""

    def build_member_list(role: str) -> Column:
        fields = PORTAL[f"{role}s"].dataType.elementType.names
        return F.when(has_role(role), F.array(F.struct(*fields))).alias(f"{role}s")

    data_columns = role_lists(
        raw_data=select_struct_fields("experiments", *PORTAL_RUN.names),
        assemblies=select_struct_fields("assemblies", *PORTAL_ASSEMBLY.names),
    )
    return (
        members.withColumnsRenamed(_COLUMN_RENAMES)
        .select("tax_id", "turn", *map(build_member_list, v.MEMBER_ROLES))
        .unionByName(
            host_data.select("tax_id", "turn", *data_columns), allowMissingColumns=True
        )
    )


def build_portal_rows(merged_lists: DataFrame, species: DataFrame) -> DataFrame:
    """Join each species to the lists merged from its ``build_portal_fragments`` output.

    The result follows ``schemas.PORTAL``. Every host member is a specimen, so ``organisms`` is
    always empty.
    """
    rank_fields_sql = ", ".join(
        f"tree[{i}] AS `{rank}`" for i, rank in enumerate(v.MAIN_RANKS)
    )
    columns = {
        "scientific_name": F.col("organism"),
        "organisms": F.array().cast(PORTAL["organisms"].dataType),
        "phylogenetic_tree": F.expr(f"struct({rank_fields_sql})"),
        "phylogenetic_tree_scientific_names": F.col("tree.scientific_name"),
        "phylogenetic_tree_common_names": F.col("tree.common_name"),
    }
    for role, prefix in v.ROLE_PREFIXES.items():
        if role != v.SPECIMEN:
            status = F.when(F.col(f"n_{role}s") > 0, data_status(prefix)).otherwise(
                v.NOT_SPECIFIED
            )
            columns[f"{prefix}status"] = status
    summaries = (
        with_taxonomies(species, v.MAIN_RANKS)
        .withColumn(
            "tree", select_struct_fields("taxonomies", "scientific_name", "common_name")
        )
        .withColumns(columns)
        .select("tax_id", "common_name", "current_status", *columns)
    )
    return merged_lists.join(summaries, "tax_id").select(PORTAL.names)


def reconcile(
    portal_records: DataFrame, species: DataFrame, host_data: DataFrame
) -> DataFrame:
    """Report, per organism name, how publishing the ``species`` documents would change the portal.

    ``portal_records`` holds the portal's species records and is read twice. ``added`` contains the
    assemblies found only in ``host_data`` (from ``hosts.data_by_host``) and ``dropped`` those found
    only on the portal, each with its list name. ``state`` is 'new', 'vanishing', 'differs' or
    'same'.
    """
    portal_records, species = (
        df.filter(F.isnotnull("organism")) for df in (portal_records, species)
    )
    list_name = F.coalesce(
        *(
            F.when(has_role(role), f"{prefix}assemblies")
            for role, prefix in v.ROLE_PREFIXES.items()
        )
    )
    source_assemblies = host_data.select(
        "tax_id",
        list_name.alias("list_name"),
        F.explode("assemblies.accession").alias("accession"),
    ).join(species.select("tax_id", "organism"), "tax_id")
    portal_assemblies = explode_assembly_entries(portal_records).withColumnRenamed(
        "assembly_list", "list_name"
    )
    unmatched_assemblies = materialize(
        source_assemblies.unionByName(portal_assemblies, allowMissingColumns=True)
        .filter(F.isnotnull("accession"))
        .groupBy("organism", "list_name", "accession")
        .agg(
            F.bool_or(F.isnotnull("tax_id")).alias("built"),
            F.count("page_id").alias("n_shown"),
        )
        .filter(F.col("built") == (F.col("n_shown") == 0))
        .select("organism", F.struct("list_name", "accession").alias("turn"), "built")
    )
    fragments = unmatched_assemblies.selectExpr(
        "organism",
        "turn",
        "if(built, array(turn), NULL) AS added",
        "if(built, NULL, array(turn)) AS dropped",
    )
    changes = collect_ordered_lists(fragments, ["organism"])
    state = (
        F.when(F.col("n_portal_records") == 0, "new")
        .when(F.size("tax_ids") == 0, "vanishing")
        .when(F.isnotnull("added"), "differs")
        .otherwise("same")
    )
    return (
        portal_records.select("organism", F.lit(1).alias("n"))
        .unionByName(species.select("organism", "tax_id"), allowMissingColumns=True)
        .groupBy("organism")
        .agg(
            total("n").alias("n_portal_records"),
            F.sort_array(F.collect_list("tax_id")).alias("tax_ids"),
        )
        .join(changes, "organism", "left")
        .select(
            "organism",
            state.alias("state"),
            "n_portal_records",
            "tax_ids",
            *(coalesce_empty(name).alias(name) for name in ("added", "dropped")),
        )
    )
