"""Sequencing yield and run file analytics. ``runs`` is the output of ``runs.latest_runs``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonloom.functions.lists import coalesce_empty, coalesce_zero, total
from taxonloom.functions.structs import named_struct
from taxonloom.functions.text import (
    full_match_or_null,
    null_if_empty,
    fill_empty,
    whole_number,
)
from taxonloom.operators.groups import (
    exact_medians,
    first_n_per_group,
    collect_ordered_lists,
)
from taxonloom.operators.pairs import count_shared
from taxonloom.operators.taxonomy import ancestor_at
from taxonloom.vocabulary import OTHER
from taxonloom.workspace import materialize

METHOD_COLUMNS = ["instrument_platform", "library_strategy"]
FILE_KINDS = ("fastq", "submitted", "sra")
FILE_FIELDS = [
    f"{kind}_{suffix}" for kind in FILE_KINDS for suffix in ("ftp", "bytes", "md5")
]
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# Scale factor and conventional threshold for the Iglewicz-Hoaglin modified z-score.
_Z_SCALE = 0.6745
_Z_THRESHOLD = 3.5
# A KLL sketch of this size has a rank error well below 0.1%.
_SKETCH_SIZE = 8192


def build_yield_cube(runs: DataFrame) -> DataFrame:
    """Build a cube of run, sample, taxon, read and base counts by study, platform and year."""
    dimensions = {
        "study_id": F.col("study_id"),
        "platform": fill_empty("instrument_platform"),
        "public_year": coalesce_zero(F.year("first_public")),
    }
    per_sample = (
        runs.withColumns({**dimensions, "sample": null_if_empty("sample_accession")})
        .groupBy(*dimensions, "sample", "tax_id")
        .agg(
            F.count("*").alias("runs"),
            F.sum("read_count").alias("reads"),
            F.sum("base_count").alias("bases"),
        )
    )
    return per_sample.cube(*dimensions).agg(
        F.sum("runs").alias("n_runs"),
        F.count_distinct("sample").alias("n_samples"),
        F.count_distinct("tax_id").alias("n_taxa"),
        total("reads").alias("total_reads"),
        total("bases").alias("total_bases"),
    )


def get_top_taxa_per_order(
    runs: DataFrame, lineages: DataFrame, n: int = 3
) -> DataFrame:
    """Return the top ``n`` taxa by base count in each taxonomic order, with the order's total."""
    orders = lineages.select(
        "tax_id", ancestor_at("order")["scientific_name"].alias("order_name")
    )
    taxon_totals = materialize(
        runs.dropna(subset=["tax_id", "base_count"])
        .groupBy("tax_id")
        .agg(F.count("*").alias("n_runs"), F.sum("base_count").alias("total_bases"))
        .join(orders, "tax_id", "left")
        .fillna({"order_name": OTHER})
    )
    order_totals = taxon_totals.groupBy("order_name").agg(
        F.sum("total_bases").alias("order_bases")
    )
    return (
        first_n_per_group(
            taxon_totals, ["order_name"], [F.desc("total_bases"), "tax_id"], n
        )
        .join(order_totals, "order_name")
        .select("order_name", "place", "tax_id", "n_runs", "total_bases", "order_bases")
    )


def find_yield_outliers(runs: DataFrame, min_group_size: int = 10) -> DataFrame:
    """Find outlier runs by the modified z-score of log yield within each platform and strategy."""
    has_method = (F.col("instrument_platform") != "") & (
        F.col("library_strategy") != ""
    )
    columns = ["run_accession", *METHOD_COLUMNS, "base_count"]
    valid_runs = materialize(
        runs.filter(has_method & (F.col("base_count") > 0)).select(columns)
    )

    log_yield = F.log("base_count")
    eligible_groups = (
        valid_runs.groupBy(METHOD_COLUMNS)
        .count()
        .filter(F.col("count") >= min_group_size)
    )
    medians = exact_medians(valid_runs, METHOD_COLUMNS, log_yield, "centre").join(
        eligible_groups, METHOD_COLUMNS
    )
    runs_with_median = valid_runs.join(materialize(medians), METHOD_COLUMNS)

    deviation = log_yield - F.col("centre")
    median_abs_deviations = exact_medians(
        runs_with_median, METHOD_COLUMNS, F.abs(deviation), "spread"
    )
    return (
        runs_with_median.join(materialize(median_abs_deviations), METHOD_COLUMNS)
        .select(
            *columns, F.try_divide(_Z_SCALE * deviation, F.col("spread")).alias("score")
        )
        .filter(F.abs("score") > _Z_THRESHOLD)
    )


def estimate_yield_quantiles(runs: DataFrame) -> DataFrame:
    """Return exact min/max yield and approximate ``QUANTILES`` per platform and strategy.

    The sketch stores 64-bit integers losslessly, so each estimate is an observed yield.
    """
    sketches = (
        runs.filter(F.isnotnull("base_count"))
        .groupBy(*(fill_empty(name).alias(name) for name in METHOD_COLUMNS))
        .agg(
            F.count("*").alias("n_runs"),
            F.min("base_count").alias("min_bases"),
            F.max("base_count").alias("max_bases"),
            F.kll_sketch_agg_bigint("base_count", _SKETCH_SIZE).alias("sketch"),
        )
    )
    estimates = {
        name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(q))
        for name, q in QUANTILES.items()
    }
    return sketches.withColumns(estimates).drop("sketch")


def explode_run_files(runs: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode each run's parallel lists of paths, sizes and checksums into one row per file.

    Sizes and checksums are null unless all three lists have the same length (``aligned``).
    """

    def split_field(field: str) -> Column:
        return coalesce_empty(F.split(null_if_empty(field), ";"))

    file_lists = [
        named_struct(
            file_kind=F.lit(kind),
            paths=split_field(f"{kind}_ftp"),
            sizes=split_field(f"{kind}_bytes"),
            checksums=split_field(f"{kind}_md5"),
        )
        for kind in FILE_KINDS
    ]
    is_aligned = (F.size("paths") == F.size("sizes")) & (
        F.size("paths") == F.size("checksums")
    )
    checksum = F.lower(
        full_match_or_null(F.get("checksums", "position"), "[0-9a-fA-F]{32}")
    )
    return (
        runs.select(
            "run_accession", *passthrough_columns, F.inline(F.array(*file_lists))
        )
        .select("*", F.posexplode("paths").alias("position", "path"))
        .filter(F.col("path") != "")
        .select(
            "run_accession",
            "file_kind",
            "position",
            "path",
            is_aligned.alias("aligned"),
            F.when(is_aligned, whole_number(F.get("sizes", "position"))).alias(
                "size_bytes"
            ),
            F.when(is_aligned, checksum).alias("md5"),
            *passthrough_columns,
        )
    )


def find_duplicate_files(runs: DataFrame) -> DataFrame:
    """Return checksums shared by multiple runs, with the bytes used by the redundant copies."""
    per_run = materialize(
        explode_run_files(runs, "sample_accession")
        .filter(F.isnotnull("md5"))
        .groupBy(
            "md5", "run_accession", null_if_empty("sample_accession").alias("sample")
        )
        .agg(
            F.count("*").alias("files"),
            F.sum("size_bytes").alias("bytes"),
            F.max("size_bytes").alias("largest"),
        )
    )
    duplicates = (
        per_run.groupBy("md5")
        .agg(
            F.count("*").alias("n_runs"),
            F.sum("files").alias("n_files"),
            F.count_distinct("sample").alias("n_samples"),
            coalesce_zero(F.sum("bytes") - F.max("largest")).alias("wasted_bytes"),
        )
        .filter(F.col("n_runs") > 1)
    )
    run_arrays = per_run.selectExpr(
        "md5", "run_accession AS turn", "array(run_accession) AS runs"
    )
    duplicates_with_runs = duplicates.join(
        collect_ordered_lists(run_arrays, ["md5"]), "md5"
    )
    return duplicates_with_runs.select(
        "md5", "n_files", "runs", "n_samples", "wasted_bytes"
    )


def find_overlapping_studies(reports: DataFrame, registry: DataFrame) -> DataFrame:
    """Return study pairs whose run reports share a taxon, with shared taxon and run counts."""
    taxa = reports.select("study_id", whole_number("tax_id").alias("tax_id"))
    taxa = materialize(taxa.dropna().distinct())
    runs = reports.filter(F.col("run_accession") != "").select(
        "study_id", "run_accession"
    )
    shared_runs = count_shared(runs.distinct(), "run_accession", "study_id")
    programmes = registry.groupBy("study_id").agg(
        F.collect_set("programme").alias("programmes")
    )
    studies = taxa.groupBy("study_id").count().join(programmes, "study_id", "left")

    union_size = F.col("n_taxa_a") + F.col("n_taxa_b") - F.col("n_shared")
    same_programme = F.arrays_overlap(
        coalesce_empty("programmes_a"), coalesce_empty("programmes_b")
    )
    return (
        count_shared(taxa, "tax_id", "study_id")
        .join(
            shared_runs.withColumnRenamed("n_shared", "n_shared_runs"),
            ["a", "b"],
            "left",
        )
        .join(studies.toDF("a", "n_taxa_a", "programmes_a"), "a")
        .join(studies.toDF("b", "n_taxa_b", "programmes_b"), "b")
        .select(
            F.col("a").alias("study_a"),
            F.col("b").alias("study_b"),
            F.col("n_shared").alias("n_shared_taxa"),
            coalesce_zero("n_shared_runs").alias("n_shared_runs"),
            (F.col("n_shared") / union_size).alias("jaccard"),
            same_programme.alias("same_programme"),
        )
    )
