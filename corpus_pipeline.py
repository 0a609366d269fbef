"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
It returns only the columns of the ``documents`` table; the last stage adds ``epoch``.
Null and empty texts pass every filter, and null ids, languages and sources are treated as regular
values. Texts are never truncated, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxonloom.llm.decontamination import drop_contaminated
from taxonloom.llm.mixing import mix_documents
from taxonloom.llm.near_duplicates import drop_near_duplicates
from taxonloom.llm.personal_data import redact_personal_data
from taxonloom.llm.queries import MIX_CONFIG
from taxonloom.llm.shingles import SimilarityConfig
from taxonloom.llm.tables import DOCUMENT_COLUMNS, is_held_out, read_table
from taxonloom.llm.toxicity import train_toxicity_model
from taxonloom.session import build_session
from taxonloom.sinks.dataset import Output, publish
from taxonloom.workspace import materialize, temporary_scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled corpus and drop documents scoring 0.3 or higher.

    Duplicate rows are kept or dropped together. If there are no toxic labels, nothing is dropped.
    """
    labels = read_table(spark, corpus_dir, "labels").filter(~is_held_out())
    model = train_toxicity_model(read_table(spark, corpus_dir, "documents"), labels)
    return model.drop_toxic(docs.select(*DOCUMENT_COLUMNS))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the smallest id per cluster.

    Exact duplicate rows are also deduplicated.
    """
    config = SimilarityConfig(shingle_words=5, min_percent=80)
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), config)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table.

    Duplicate rows are kept or dropped together. If the benchmark is empty, nothing is dropped.
    """
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, corpus_dir, "benchmark")
    )


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Replace personal data with tags and recompute ``n_chars`` for modified texts.

    All rows are preserved, including duplicates.
    """
    hashed_docs = docs.select(*DOCUMENT_COLUMNS, F.xxhash64("text").alias("unmasked"))
    is_unchanged = F.xxhash64("text") == F.col("unmasked")
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return (
        redact_personal_data(hashed_docs)
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENT_COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share, returning one row per document copy.

    Duplicate rows are sampled together.
    """
    return mix_documents(docs.select(*DOCUMENT_COLUMNS), MIX_CONFIG)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output as Parquet."""
    docs = read_table(spark, corpus_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
    return docs


def main() -> None:
    """Run the pipeline on a corpus folder, and publish the mix as ``training_mix``."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument("--output", required=True, help="folder to write to")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with temporary_scratch(spark):
        publish(args.output, Output("training_mix", run(spark, args.data)))


if __name__ == "__main__":
    main()
