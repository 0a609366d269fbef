"""Queries that run each operator with production settings on the full tables of a corpus."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxonloom.llm.decontamination import find_contamination
from taxonloom.llm.digests import sha256_by_group
from taxonloom.llm.language_id import train_language_model
from taxonloom.llm.mixing import MixConfig, plan_mix, repeating_weights
from taxonloom.llm.near_duplicates import find_near_duplicates
from taxonloom.llm.page_text import extract_main_text
from taxonloom.llm.periodic_runs import RunThresholds, find_runs
from taxonloom.llm.personal_data import find_personal_data
from taxonloom.llm.personal_data_rules import BASE_KINDS
from taxonloom.llm.prefix_trie import build_prefix_trie
from taxonloom.llm.shards import ShardSet, document_size_bytes
from taxonloom.llm.shingles import SimilarityConfig
from taxonloom.llm.tables import is_held_out, read_table
from taxonloom.llm.top_k import quantize, top_inner_products
from taxonloom.llm.toxicity import THRESHOLD, train_toxicity_model
from taxonloom.llm.vocabularies import Vocabulary
from taxonloom.llm.warc import Archive
from taxonloom.workspace import scratch_path

MIX_CONFIG = MixConfig(repeating_weights([5, 2, 1]), budget=1.5, max_epochs=2)
PIECE_VOCABULARY = "piece_bpe_32k.model"
N_SHARDS = 24


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a budget of 150% of the corpus.

    Source weights cycle through 5, 2 and 1, and each source is capped at two epochs.
    """
    plan = plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)
    n_sampled = (F.col("size") * F.col("repeats")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled, "source", "repeats"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every fiftieth embedding by quantized inner product."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_inner_products(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the strict-rule matches."""

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base, lambda s: s["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base = F.filter("spans", lambda span: span["base"])
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        F.sha2(serialize_spans(base), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a seekable WARC archive and read back the record metadata."""
    archive = Archive(spark, scratch_path(spark, "archive"))
    archive.write(
        read_table(spark, data_dir, "pages"), datetime.now(UTC), min_revisit_bytes=0
    )
    return archive.read().select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity of three-word shingles."""
    config = SimilarityConfig(shingle_words=3, min_percent=85)
    return find_near_duplicates(read_table(spark, data_dir, "documents"), config)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% holdout set."""
    documents = read_table(spark, data_dir, "documents")
    pieces = Vocabulary.load(PIECE_VOCABULARY).pieces()
    predictions = train_language_model(
        documents.filter(~is_held_out()), pieces
    ).identify(documents)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict toxicity scores and toxic spans with a model trained without the 25% holdout set."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    scores = train_toxicity_model(documents, labels).score(documents)
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "spans"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, and which items it matches."""
    documents = read_table(spark, data_dir, "documents")
    return find_contamination(documents, read_table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every page and its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_shared_lines")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance the documents into 24 shards of equal byte capacity and return the assignments."""
    original = ShardSet.of_table(spark, f"{data_dir}/documents.parquet")
    balanced = original.reshard(
        original.even_capacities(N_SHARDS), scratch_path(spark, "shards")
    )
    text = F.coalesce("document.text", F.lit(""))
    return balanced.read().select(
        "document.doc_id",
        document_size_bytes(text).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def run_report(documents: DataFrame) -> DataFrame:
    """Return each document's run count, its first run with the most repeats, and two digests.

    The digests cover the list of all runs and the whitespace-normalized collapsed text.
    """

    def max_by_repeats(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_more_repeats, run).otherwise(best)

    def serialize_run(run: Column) -> Column:
        return F.format_string("%d,%d,%d\n", run["start"], run["length"], run["period"])

    runs = find_runs(documents, RunThresholds(min_words=6, min_repeats=4))
    normalized = F.regexp_replace(
        F.coalesce("collapsed", F.lit("")), r"\s\s+|[\x09-\x0D]", " "
    )
    return runs.withColumn(
        "best", F.aggregate("runs", F.get("runs", 0), max_by_repeats)
    ).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", serialize_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2(F.trim(normalized), 256).alias("collapsed_sha256"),
        "n_words",
    )


def trie_report(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Return the conversation trie's nodes, each with a digest of the ids that end at it."""
    trie = build_prefix_trie(turns, conv_ids)
    node_keys = ["conv_id", "depth"]
    endings = trie.endings.withColumn(
        "text", F.array_join(F.col("ids").cast("array<string>"), ",")
    )
    digests = sha256_by_group(endings, node_keys, "block", ",")
    ends_digest = F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return trie.nodes.join(digests, node_keys, "left").select(
        *trie.nodes.columns, ends_digest
    )
