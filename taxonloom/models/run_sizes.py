"""Predict the size of a run's read files from its yield and sequencing method.

Size is proportional to yield, at a bytes-per-base rate that depends on the method. The model stores
the median rate per method, which is robust to runs with grossly wrong counts. Methods with too few
runs fall back to progressively coarser groupings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonloom.functions.text import whole_number

# Grouping columns that identify a sequencing method, from finest to coarsest.
LEVELS = (
    ("instrument_platform", "instrument_model", "library_strategy", "library_layout"),
    ("instrument_platform", "library_strategy"),
    ("instrument_model", "library_strategy"),
    ("instrument_platform",),
    (),
)
INPUT_FIELDS = ("base_count", *LEVELS[0])

# Typical rate for compressed read files, used as the fallback when the model is empty.
_DEFAULT_BYTES_PER_BASE = 0.4


def fastq_bytes() -> Column:
    """Sum a run's read file sizes; null unless all are present and the total is positive."""
    sizes = F.transform(
        F.split("fastq_bytes", ";"), lambda size: whole_number(size, 15)
    )
    total_bytes = F.aggregate(sizes, F.lit(0).cast("bigint"), F.try_add)
    return F.when(total_bytes > 0, total_bytes)


def _method_key(level: int) -> Column:
    return F.xxhash64(
        F.lit(level), *(F.coalesce(name, F.lit("")) for name in LEVELS[level])
    )


def train_size_model(runs: DataFrame, path: str, min_runs: int = 5) -> None:
    """Fit the model on runs that have ``actual_bytes`` and save it to a new ``path``."""
    method_keys = F.array(*map(_method_key, range(len(LEVELS))))
    median_rate = F.percentile_approx(F.col("actual_bytes") / F.col("base_count"), 0.5)
    (
        runs.withColumn("method", F.explode(method_keys))
        .groupBy("method")
        .agg(F.count("*").alias("n_runs"), median_rate.alias("bytes_per_base"))
        .filter(F.col("n_runs") >= min_runs)
        .write.parquet(path)
    )


def predict_sizes(runs: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_bytes`` to runs with a base_count, using the model saved at ``path``."""
    rates = runs.sparkSession.read.parquet(path).select("method", "bytes_per_base")
    runs_with_rates, rate_cols = runs, []
    for level in range(len(LEVELS)):
        rate_cols.append(f"rate_{level}")
        keyed_runs = runs_with_rates.withColumn("method", _method_key(level))
        runs_with_rates = keyed_runs.join(
            rates.toDF("method", rate_cols[-1]), "method", "left"
        )
    rate = F.coalesce(*rate_cols, F.lit(_DEFAULT_BYTES_PER_BASE))
    return runs_with_rates.select(
        *runs.columns, (rate * F.col("base_count")).alias("predicted_bytes")
    )
