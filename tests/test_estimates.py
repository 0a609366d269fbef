"""Test that approximate reports stay within their error bounds."""

import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from taxonloom.analytics import audits, genes, sequencing
from taxonloom.queries import annotations, runs
from tests.builders import sample
from tests.comparing import run_sql


def assert_close_in_rank(row, values):
    values, n = sorted(values), len(values)
    assert (row.n_runs, row.min_bases, row.max_bases) == (n, values[0], values[-1])
    for name, q in sequencing.QUANTILES.items():
        min_rank = math.floor((q - 0.005) * n)
        max_rank = math.ceil((q + 0.005) * n) + 1
        assert row[name] in values[max(min_rank - 1, 0) : max_rank]


def test_yield_quantiles_within_rank_error_on_sample_tables(spark, damaged_data_dir):
    yields_by_method = defaultdict(list)
    for run in run_sql(
        f"FROM ({runs.CURRENT_RUNS_SQL}) WHERE base_count >= 0", damaged_data_dir
    ):
        method = tuple(run[name] or "unknown" for name in sequencing.METHOD_COLUMNS)
        yields_by_method[method].append(run["base_count"])
    rows = runs.approx_yield_quantiles(spark, damaged_data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(yields_by_method)
    for row in rows:
        assert_close_in_rank(row, yields_by_method[row[:2]])


def test_yield_quantiles_preserve_precision_of_large_values(spark):
    yields = range(10**17 + 1, 10**17 + 1 + 2000 * 300_000, 2000)
    yields_df = spark.range(yields.start, yields.stop, yields.step).toDF("base_count")
    runs_df = yields_df.withColumns(
        {name: F.lit("x") for name in sequencing.METHOD_COLUMNS}
    )
    assert_close_in_rank(sequencing.estimate_yield_quantiles(runs_df).first(), yields)


def test_feature_estimates_within_tolerance_on_sample_tables(spark, damaged_data_dir):
    sql = f"""
        SELECT if(grouping(biotype) = 1, 'all', 'biotype') AS scope, coalesce(biotype, 'all'),
               count(*), count(DISTINCT accession || ' ' || gene_id),
               count(DISTINCT accession || ' ' || transcript_id), count(DISTINCT gene_name)
        FROM (SELECT *, coalesce(gene_biotype, 'unknown') AS biotype
              FROM ({annotations.FEATURES_SQL}))
        GROUP BY ROLLUP (biotype)
    """
    exact = sorted(tuple(row.values()) for row in run_sql(sql, damaged_data_dir))
    estimated = sorted(
        annotations.approx_feature_counts(spark, damaged_data_dir).collect()
    )
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        for estimate, count in zip(estimated_row[3:], exact_row[3:]):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)


def test_feature_estimates_handle_high_and_zero_cardinality(spark):
    blank_columns = ("record_type", "transcript_id", "gene_name", "gene_biotype")
    features_df = spark.range(400_000).selectExpr(
        "string(id % 2) AS accession",
        "string(id DIV 4) AS gene_id",
        *(f"'' AS {name}" for name in blank_columns),
    )
    for row in genes.estimate_feature_counts(features_df).collect():
        assert abs(row.approx_genes - 200_000) <= 10_000
        assert (row.approx_transcripts, row.approx_gene_names) == (0, 0)


def test_finds_frequent_value_at_support_threshold_in_long_tail(frame):
    notes = ["just enough"] * 20 + ["too rare"] * 19 + [str(i) for i in range(1961)]
    random.Random(1).shuffle(notes)
    archive_df = frame(
        "sample_archive", [sample("S", checklist=None, note=note) for note in notes]
    )
    frequent_df = audits.find_frequent_values(archive_df, support=0.01)
    assert frequent_df.collect() == [("note", "just enough", 20, 2000)]
