"""Reports on genome annotations. ``annotations`` are rows of the annotations table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonloom.execution import join_group_aggregates, with_column_evaluated_once
from taxonloom.functions.feature_items import extract_item_names
from taxonloom.functions.lists import total
from taxonloom.functions.structs import named_struct
from taxonloom.functions.text import (
    ascii_lower,
    null_if_empty,
    fill_empty,
    to_sql_literals,
    whole_number,
)
from taxonloom.operators.annotations import is_loadable
from taxonloom.operators.groups import earliest_per_group
from taxonloom.operators.similarity import find_similar_sets
from taxonloom.operators.taxonomy import ancestor_at
from taxonloom.schemas import ANNOTATION_KEYS
from taxonloom.vocabulary import ANNOTATION_COMPLETE, UNKNOWN

# Maps each count column to the feature's record type and ID column.
FEATURES = {
    "n_genes": ("gene", "gene_id"),
    "n_transcripts": ("transcript", "transcript_id"),
    "n_exons": ("exon", "exon_id"),
    "n_proteins": ("CDS", "protein_id"),
}

# 2 ** 14 HyperLogLog buckets give a standard error of 0.8%.
_SKETCH_BITS = 14


def _is_record_type(record_type: str) -> Column:
    return F.col("record_type") == record_type


def _select_features(annotations: DataFrame, *keys: str) -> DataFrame:
    """Select accession, record type and the attributes in ``keys``, with empty values as null."""
    return annotations.select(
        "accession", "record_type", *(null_if_empty(k).alias(k) for k in keys)
    )


def _select_named_genes(annotations: DataFrame) -> DataFrame:
    genes = _select_features(
        annotations.filter(_is_record_type("gene")), "gene_id", "gene_name"
    )
    return genes.filter(F.isnotnull("gene_name")).withColumn(
        "gene_name", ascii_lower("gene_name")
    )


def count_features(annotations: DataFrame) -> DataFrame:
    """Count lines and distinct genes, coding genes, transcripts, exons and proteins per assembly.

    Each row defines at most one feature, so all distinct counts share a single group-by.
    """
    feature_id = F.coalesce(
        *(F.when(_is_record_type(kind), F.col(key)) for kind, key in FEATURES.values())
    )
    is_coding = _is_record_type("gene") & (F.col("gene_biotype") == "protein_coding")
    has_id = F.col("feature") != ""
    counts = {
        name: F.count_if(has_id & _is_record_type(kind))
        for name, (kind, _) in FEATURES.items()
    }
    return (
        annotations.groupBy("accession", "record_type", feature_id.alias("feature"))
        .agg(F.count("*").alias("lines"), F.bool_or(is_coding).alias("is_coding"))
        .groupBy("accession")
        .agg(
            F.sum("lines").alias("n_lines"),
            counts.pop("n_genes").alias("n_genes"),
            F.count_if(has_id & F.col("is_coding")).alias("n_coding_genes"),
            *(count.alias(name) for name, count in counts.items()),
        )
        .withColumn("transcripts_per_gene", F.try_divide("n_transcripts", "n_genes"))
    )


def count_by_record_type(annotations: DataFrame) -> DataFrame:
    """Count lines, non-null attribute values and distinct genes per assembly and record type."""
    n_values = sum(F.count(key) for key in ANNOTATION_KEYS)
    record_type = F.coalesce("record_type", F.lit(UNKNOWN)).alias("record_type")
    return annotations.groupBy("accession", record_type).agg(
        F.count("*").alias("n_lines"),
        n_values.alias("n_values"),
        F.count_distinct("gene_id").alias("n_genes"),
    )


def nest_genes(annotations: DataFrame) -> DataFrame:
    """Return one row per assembly and gene, with transcripts and exons as sorted nested arrays.

    ``main_transcript`` is the transcript with the most exons.
    """
    gene_keys = ["accession", "gene_id"]
    label_columns = ["gene_name", "gene_biotype"]
    exon_number = whole_number("exon_number", max_digits=9)
    exon = F.when(
        _is_record_type("exon") & exon_number.isNotNull() & F.isnotnull("exon_id"),
        named_struct(number=exon_number, exon_id="exon_id"),
    )
    id_columns = ["gene_id", "transcript_id", "protein_id", "exon_id"]
    transcripts = (
        _select_features(annotations, *id_columns, *label_columns, "exon_number")
        .filter(F.isnotnull("gene_id"))
        .groupBy(*gene_keys, "transcript_id")
        .agg(
            *(F.min(name).alias(name) for name in [*label_columns, "protein_id"]),
            F.sort_array(F.collect_set(exon))["exon_id"].alias("exons"),
        )
    )
    has_id = F.isnotnull("transcript_id")
    sort_key = F.when(has_id, F.struct(-F.size("exons"), "transcript_id"))
    transcript = F.when(has_id, F.struct("transcript_id", "protein_id", "exons"))
    return transcripts.groupBy(gene_keys).agg(
        *(F.min(name).alias(name) for name in label_columns),
        F.min_by("transcript_id", sort_key).alias("main_transcript"),
        F.sort_array(F.collect_list(transcript)).alias("transcripts"),
    )


def find_transcript_errors(annotations: DataFrame) -> DataFrame:
    """Validate gene, transcript and exon rows, returning a row per transcript and failed check."""
    features = _select_features(annotations, "gene_id", "transcript_id", "exon_number")
    gene_lines = features.filter(_is_record_type("gene")).select(
        "accession", "gene_id", F.lit(1).alias("declared")
    )
    exon_number = F.when(
        _is_record_type("exon"), whole_number("exon_number", max_digits=9)
    ).alias("number")

    n_transcript_lines = total(F.when(_is_record_type("transcript"), F.col("count")))
    is_misnumbered = _is_record_type("exon") & (
        F.isnull("number") | (F.col("number") == 0)
    )
    error_conditions = {
        "no_transcript_line": n_transcript_lines == 0,
        "repeated_transcript_line": n_transcript_lines > 1,
        "several_genes": F.min("gene_id") != F.max("gene_id"),
        "no_gene_line": F.count("declared") == 0,
        "no_exons": F.count_if(_is_record_type("exon")) == 0,
        "exon_numbers": F.bool_or(is_misnumbered)
        | (F.max("number") > F.count_distinct("number")),
    }
    errors = F.array(
        *(F.when(condition, name) for name, condition in error_conditions.items())
    )
    line_counts = (
        features.filter(F.isnotnull("transcript_id"))
        .groupBy("accession", "transcript_id", "gene_id", "record_type", exon_number)
        .count()
    )
    return (
        join_group_aggregates(
            line_counts, gene_lines.distinct(), ["accession", "gene_id"], "left"
        )
        .groupBy("accession", "transcript_id")
        .agg(F.array_compact(errors).alias("problems"))
        .select("accession", "transcript_id", F.explode("problems").alias("problem"))
    )


def count_dropped_items(lines: DataFrame) -> DataFrame:
    """Count items in raw annotation ``lines`` that are dropped on load, by attribute and reason."""
    keys = to_sql_literals(*ANNOTATION_KEYS)
    # Only one item per name is kept, so counting later duplicates equals counting overwritten ones.
    dropped_items = F.expr(f"""concat(
            transform(names.misshapen, name -> struct(
                if(name IN ({keys}), name, 'other') AS attribute, 'token_count' AS reason)),
            array_compact(transform(names.counting, (name, i) -> CASE
                WHEN name NOT IN ({keys}) THEN struct('other' AS attribute, 'unknown_key' AS reason)
                WHEN array_position(names.counting, name) <= i
                THEN struct(name AS attribute, 'overwritten' AS reason) END)))""")
    n_loaded = f"size(array_intersect(names.counting, array({keys})))"
    parsed_lines = with_column_evaluated_once(
        lines.filter(is_loadable()), "names", extract_item_names(F.col("info"))
    )
    affected_lines = parsed_lines.filter(
        f"{n_loaded} < size(names.counting) + size(names.misshapen)"
    )
    is_first_in_line = F.array_position("losses", F.col("loss")) > F.col("index")
    return (
        with_column_evaluated_once(affected_lines, "losses", dropped_items)
        .select("accession", "losses", F.posexplode("losses").alias("index", "loss"))
        .groupBy("accession", "loss.attribute", "loss.reason")
        .agg(
            F.count("*").alias("n_items"), F.count_if(is_first_in_line).alias("n_lines")
        )
    )


def get_annotated_taxa(
    annotations: DataFrame, assemblies: DataFrame, species: DataFrame
) -> DataFrame:
    """Return each taxon's assembly with the most coding genes, flagging stale tracking statuses."""
    annotated = (
        count_features(annotations.filter(_is_record_type("gene")))
        .filter(F.col("n_genes") > 0)
        .join(assemblies.filter(F.isnotnull("tax_id")), "accession")
        .select(
            "tax_id",
            F.col("accession").alias("best_assembly"),
            "n_genes",
            "n_coding_genes",
            (-F.col("n_coding_genes")).alias("most_coding"),
        )
    )
    best_assemblies = earliest_per_group(
        annotated,
        ["tax_id"],
        ["most_coding", "best_assembly"],
        n_annotated=F.count("*"),
    )
    return best_assemblies.join(species, "tax_id", "left").select(
        "tax_id",
        "n_annotated",
        "best_assembly",
        "n_genes",
        "n_coding_genes",
        "current_status",
        (~F.col("current_status").eqNullSafe(ANNOTATION_COMPLETE)).alias("status_lags"),
    )


def compute_gene_name_distribution(
    annotations: DataFrame, assemblies: DataFrame, lineages: DataFrame
) -> DataFrame:
    """Count assemblies, taxa, families and orders per case-insensitive gene name."""
    clades = lineages.select(
        "tax_id",
        *(ancestor_at(rank)["ancestor_id"].alias(rank) for rank in ("family", "order")),
    )
    assembly_taxonomy = assemblies.select("accession", "tax_id").join(
        clades, "tax_id", "left"
    )
    return (
        _select_named_genes(annotations)
        .groupBy("gene_name", "accession")
        .agg((F.min("gene_id") != F.max("gene_id")).alias("is_multi_copy"))
        .join(assembly_taxonomy, "accession", "left")
        .groupBy("gene_name")
        .agg(
            F.count("*").alias("n_assemblies"),
            F.count_if("is_multi_copy").alias("n_multi_copy"),
            F.count_distinct("tax_id").alias("n_taxa"),
            F.count_distinct("family").alias("n_families"),
            F.count_distinct("order").alias("n_orders"),
        )
    )


def find_similar_assemblies(
    annotations: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Return assembly pairs whose gene name sets have a similarity of at least ``threshold``."""
    gene_names = _select_named_genes(annotations).select("accession", "gene_name")
    pairs = find_similar_sets(gene_names, threshold)
    return pairs.withColumnsRenamed({"a": "accession_a", "b": "accession_b"})


def estimate_feature_counts(annotations: DataFrame) -> DataFrame:
    """Count lines and estimate distinct genes, transcripts and names, per biotype and overall.

    The overall row merges the per-biotype sketches, so the input is scanned once.
    """

    def hash_with_accession(key: str) -> Column:
        return F.when(F.isnotnull(key), F.xxhash64("accession", key))

    sketch_inputs = {
        "approx_genes": hash_with_accession("gene_id"),
        "approx_transcripts": hash_with_accession("transcript_id"),
        "approx_gene_names": F.col("gene_name"),
    }
    per_biotype = (
        _select_features(
            annotations, "gene_id", "transcript_id", "gene_name", "gene_biotype"
        )
        .groupBy(fill_empty("gene_biotype").alias("gene_biotype"))
        .agg(
            F.count("*").alias("n_lines"),
            *(
                F.hll_sketch_agg(value, _SKETCH_BITS).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
        .select(F.lit("biotype").alias("scope"), "*")
    )
    overall = per_biotype.select(
        F.lit("all"),
        F.lit("all"),
        total("n_lines"),
        *map(F.hll_union_agg, sketch_inputs),
    )
    estimates = {name: F.hll_sketch_estimate(name) for name in sketch_inputs}
    return per_biotype.union(overall).withColumns(estimates)
