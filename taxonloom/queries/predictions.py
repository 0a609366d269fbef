"""Queries that train and save a model on historical data, then score the remaining rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxonloom.functions.text import utc_date
from taxonloom.models import checklists, run_sizes
from taxonloom.queries.runs import read_landed_runs
from taxonloom.sources.landing import Landing, filter_readable_samples
from taxonloom.workspace import materialize, scratch_path

TRAIN_BEFORE = date(2024, 1, 1)


def checklist_suggestions(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Train on labelled samples released before the cutoff and predict checklists for the rest."""
    samples = checklists.with_label_and_tokens(
        filter_readable_samples(Landing(spark, data_dir).read("sample_archive"))
    )
    is_training = (
        F.isnotnull("label") & (utc_date("released_at") < train_before)
    ).eqNullSafe(True)
    model_path = scratch_path(spark, "checklist-model")
    checklists.train_checklist_model(samples.filter(is_training), model_path)
    predictions = checklists.predict_checklists(
        samples.filter(~is_training), model_path
    )
    return predictions.select("accession", "label", "predicted", "confidence")


def run_size_model(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Train on pre-cutoff runs with known FASTQ sizes and predict sizes for the rest."""
    latest_runs = read_landed_runs(
        spark, data_dir, *run_sizes.INPUT_FIELDS, "fastq_bytes", "first_public"
    )
    runs_with_sizes = latest_runs.withColumn(
        "actual_bytes", run_sizes.fastq_bytes()
    ).drop("fastq_bytes")
    runs = materialize(runs_with_sizes.filter(F.col("base_count") > 0))
    is_before_cutoff = F.col("first_public") < train_before
    is_training = (F.isnotnull("actual_bytes") & is_before_cutoff).eqNullSafe(True)
    model_path = scratch_path(spark, "size-model")
    run_sizes.train_size_model(runs.filter(is_training), model_path)
    predictions = run_sizes.predict_sizes(runs.filter(~is_training), model_path)
    return predictions.select("run_accession", "actual_bytes", "predicted_bytes")
