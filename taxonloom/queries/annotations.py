"""Queries on genome annotations."""

from pyspark.sql import DataFrame, SparkSession

from taxonloom.analytics import genes
from taxonloom.execution import has_few_partitions, repartition_across_cores
from taxonloom.operators.annotations import annotation_rows
from taxonloom.queries import sql_fragments as sql
from taxonloom.queries.assemblies import LATEST_ASSEMBLIES_SQL, read_landed_assemblies
from taxonloom.queries.species import SPECIES_SUMMARIES_SQL, build_specimen_summaries
from taxonloom.queries.taxonomy import TAXON_RANKS_SQL, load_lineages
from taxonloom.schemas import ANNOTATION_KEYS
from taxonloom.sources.annotation_files import filter_annotation_lines
from taxonloom.sources.landing import Landing


def _read_annotation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = Landing(spark, data_dir).read("annotation_lines")
    return filter_annotation_lines(
        repartition_across_cores(lines) if has_few_partitions(lines) else lines
    )


def _read_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return annotation_rows(_read_annotation_lines(spark, data_dir))


_TOKENIZED_LINES_SQL = r"""
SELECT accession, record_type,
       [regexp_extract_all(item, '[^\pZ\t-\r\x{85}]+') FOR item IN split(info, ';')] AS items
FROM annotation_lines WHERE file_name LIKE 'annotations%.jsonl' AND accession IS NOT NULL
"""

_ITEM_VALUES_SQL = ", ".join(
    f"""replace([t[2] FOR t IN items IF len(t) = 2 AND t[1] = '{key}'][-1], '"', '') AS {key}"""
    for key in ANNOTATION_KEYS
)

ANNOTATIONS_SQL = (
    f"SELECT accession, record_type, {_ITEM_VALUES_SQL} FROM ({_TOKENIZED_LINES_SQL})"
)

FEATURES_SQL = f"""
SELECT accession, record_type, nullif(COLUMNS(* EXCLUDE (accession, record_type)), '')
FROM ({ANNOTATIONS_SQL})
"""

NAMED_GENES_SQL = f"""
SELECT accession, gene_id, {sql.ascii_lower("gene_name")} AS gene_name FROM ({FEATURES_SQL})
WHERE record_type = 'gene' AND gene_name IS NOT NULL
"""


def annotation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count genes, transcripts, exons and proteins per annotated assembly."""
    return genes.count_features(_read_annotations(spark, data_dir))


ANNOTATION_SUMMARY_SQL = f"""
SELECT accession, count(*) AS n_lines,
       count(DISTINCT gene_id) FILTER (record_type = 'gene') AS n_genes,
       count(DISTINCT gene_id) FILTER (record_type = 'gene' AND gene_biotype = 'protein_coding')
           AS n_coding_genes,
       count(DISTINCT transcript_id) FILTER (record_type = 'transcript') AS n_transcripts,
       count(DISTINCT exon_id) FILTER (record_type = 'exon') AS n_exons,
       count(DISTINCT protein_id) FILTER (record_type = 'CDS') AS n_proteins,
       n_transcripts / nullif(n_genes, 0) AS transcripts_per_gene
FROM ({FEATURES_SQL}) GROUP BY accession
"""


def gene_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest the flat annotation rows into one record per gene, with its transcripts and exons."""
    return genes.nest_genes(_read_annotations(spark, data_dir))


GENE_MODELS_SQL = f"""
WITH features AS (FROM ({FEATURES_SQL}) WHERE gene_id IS NOT NULL), exons AS (
    SELECT accession, gene_id, transcript_id, list(exon_id ORDER BY number, exon_id) AS exons
    FROM (SELECT DISTINCT accession, gene_id, transcript_id, exon_id,
                 {sql.number("exon_number", 9)} AS number
          FROM features WHERE record_type = 'exon' AND exon_id IS NOT NULL AND number IS NOT NULL)
    GROUP BY ALL
), nested AS (
    SELECT accession, gene_id,
           first(transcript_id ORDER BY {sql.size("exons")} DESC, transcript_id) AS main_transcript,
           list(struct_pack(transcript_id, protein_id, exons := coalesce(exons, []))
                ORDER BY transcript_id) AS transcripts
    FROM (SELECT accession, gene_id, transcript_id, min(protein_id) AS protein_id FROM features
          WHERE transcript_id IS NOT NULL GROUP BY ALL)
    LEFT JOIN exons USING (accession, gene_id, transcript_id) GROUP BY ALL
)
SELECT labels.*, main_transcript, coalesce(transcripts, []) AS transcripts
FROM (SELECT accession, gene_id, min(gene_name) AS gene_name, min(gene_biotype) AS gene_biotype
      FROM features GROUP BY ALL) labels
LEFT JOIN nested USING (accession, gene_id)
"""


def annotation_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transcripts with missing or inconsistent gene, transcript or exon rows."""
    return genes.find_transcript_errors(_read_annotations(spark, data_dir))


ANNOTATION_INTEGRITY_SQL = f"""
WITH features AS (
    SELECT *, gene_id IS NOT NULL AND bool_or(record_type IS NOT DISTINCT FROM 'gene')
                  OVER (PARTITION BY accession, gene_id) AS has_gene_line
    FROM ({FEATURES_SQL})
), transcripts AS (
    SELECT accession, transcript_id, count(*) FILTER (record_type = 'transcript') AS n_lines,
           count(DISTINCT gene_id) AS n_genes, bool_or(has_gene_line) AS has_gene_line,
           list_sort(list(DISTINCT coalesce({sql.number("exon_number", 9)}, -1))
                     FILTER (record_type = 'exon')) AS numbers
    FROM features WHERE transcript_id IS NOT NULL GROUP BY ALL
)
FROM (SELECT accession, transcript_id,
             unnest([if(n_lines = 0, 'no_transcript_line', NULL),
                     if(n_lines > 1, 'repeated_transcript_line', NULL),
                     if(n_genes > 1, 'several_genes', NULL),
                     if(has_gene_line, NULL, 'no_gene_line'),
                     if(numbers IS NULL, 'no_exons', NULL),
                     if(numbers <> range(1, len(numbers) + 1), 'exon_numbers', NULL)]) AS problem
      FROM transcripts)
WHERE problem IS NOT NULL
"""


def annotation_dropped_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items dropped during annotation parsing, by assembly, attribute and reason."""
    return genes.count_dropped_items(_read_annotation_lines(spark, data_dir))


ANNOTATION_DROPPED_ITEMS_SQL = f"""
WITH items AS (
    SELECT accession, line, unnest(items) AS tokens, generate_subscripts(items, 1) AS turn
    FROM (SELECT *, row_number() OVER () AS line FROM ({_TOKENIZED_LINES_SQL}))
)
SELECT accession, attribute, reason, count(*) AS n_items, count(DISTINCT line) AS n_lines
FROM (SELECT *, if(tokens[1] IN {ANNOTATION_KEYS}, tokens[1], 'other') AS attribute,
             CASE WHEN len(tokens) <> 2 THEN 'token_count'
                  WHEN attribute = 'other' THEN 'unknown_key'
                  WHEN turn < max(turn) OVER (PARTITION BY line, tokens[1], len(tokens))
                  THEN 'overwritten' END AS reason
      FROM items WHERE len(tokens) > 0)
WHERE reason IS NOT NULL GROUP BY ALL
"""


def species_annotation_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join annotations to their species and flag stale portal statuses."""
    return genes.get_annotated_taxa(
        _read_annotations(spark, data_dir),
        read_landed_assemblies(spark, data_dir),
        build_specimen_summaries(spark, data_dir),
    )


SPECIES_ANNOTATION_STATUS_SQL = f"""
SELECT tax_id, count(*) OVER (PARTITION BY tax_id) AS n_annotated, accession AS best_assembly,
       n_genes, n_coding_genes, current_status,
       current_status IS DISTINCT FROM 'Annotation Complete' AS status_lags
FROM ({ANNOTATION_SUMMARY_SQL}) JOIN ({LATEST_ASSEMBLIES_SQL}) USING (accession)
LEFT JOIN ({SPECIES_SUMMARIES_SQL}) USING (tax_id) WHERE n_genes > 0 AND tax_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tax_id ORDER BY n_coding_genes DESC, accession) = 1
"""


def gene_name_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the assemblies, taxa, families and orders in which each gene name occurs."""
    return genes.compute_gene_name_distribution(
        _read_annotations(spark, data_dir),
        read_landed_assemblies(spark, data_dir),
        load_lineages(spark, data_dir),
    )


GENE_NAME_SPREAD_SQL = f"""
SELECT gene_name, count(*) AS n_assemblies, count_if(n_copies > 1) AS n_multi_copy,
       count(DISTINCT tax_id) AS n_taxa, count(DISTINCT taxonomies[5].ancestor_id) AS n_families,
       count(DISTINCT taxonomies[4].ancestor_id) AS n_orders
FROM (SELECT gene_name, accession, count(DISTINCT gene_id) AS n_copies FROM ({NAMED_GENES_SQL})
      GROUP BY ALL)
LEFT JOIN ({LATEST_ASSEMBLIES_SQL}) USING (accession) LEFT JOIN ({TAXON_RANKS_SQL}) USING (tax_id)
GROUP BY gene_name
"""


def similar_gene_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of assemblies with similar sets of gene names."""
    return genes.find_similar_assemblies(_read_annotations(spark, data_dir))


def approx_feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct gene, transcript and gene name counts per biotype across all files."""
    return genes.estimate_feature_counts(_read_annotations(spark, data_dir))
