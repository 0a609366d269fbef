"""Tests for run aggregation by sample and taxon, run files, and assembly cross-references."""

from pyspark.sql import functions as F

from taxonloom.analytics import sequencing
from taxonloom.operators import runs
from taxonloom.plans.crossref import CROSSREF, run_crossref
from taxonloom.sources.releases import Dataset
from tests.builders import day, read_json_lines, page, run, sample
from tests.comparing import collect_by_key


def test_latest_runs_keeps_latest_report_without_merging_fields(frame):
    reports = [
        run("R1", fetched_at=day(2), row_id=1, base_count="5"),
        run("R1", fetched_at=day(2), row_id=2, base_count="n/a"),
        run("R1", fetched_at=day(1), row_id=3, base_count="7"),
        run(""),
        run(None),
    ]
    latest_df = runs.latest_runs(frame("read_runs", reports))
    assert latest_df.select("row_id", "base_count", "n_reports").collect() == [
        (2, None, 3)
    ]


def test_run_limit_applies_per_sample_row_not_per_taxon(frame):
    reports = [run(f"R{i}", "S1", base_count=str(i)) for i in (3, 1, 2)] + [
        run("R0", "S2")
    ]
    latest_df = runs.latest_runs(frame("read_runs", reports))
    samples_df = frame(
        "samples", [sample("S1"), sample("S1"), sample("S2"), sample("S3", 2)]
    )
    entry_col = F.col("run_accession")

    sample_runs_df = runs.with_sample_runs(samples_df, latest_df, entry_col, limit=2)
    assert sorted(
        sample_runs_df.select("accession", "n_found", "runs", "base_count").collect()
    ) == [
        *[("S1", 3, ["R1", "R2"], 3)] * 2,
        ("S2", 1, ["R0"], None),
        ("S3", 0, [], None),
    ]
    assert sorted(
        runs.collect_taxon_runs(samples_df, latest_df, entry_col, limit=2).collect()
    ) == [
        (1, 3, 5, ["R0", "R1", "R1", "R2", "R2"]),
        (2, 1, 0, []),
    ]


def test_file_sizes_and_checksums_require_aligned_lists(frame):
    checksum = "Ab" * 16
    report = run(
        "R1",
        fastq_ftp="a;;c",
        fastq_bytes="1;2;x",
        fastq_md5=f"short;;{checksum}",
        sra_ftp="d",
        sra_bytes="4",
        sra_md5="",
    )
    files_df = sequencing.explode_run_files(frame("read_runs", [report])).drop(
        "run_accession"
    )
    assert sorted(files_df.collect()) == [
        ("fastq", 0, "a", True, 1, None),
        ("fastq", 2, "c", True, None, checksum.lower()),
        ("sra", 0, "d", False, None, None),
    ]


def test_crossref_joins_assemblies_to_all_study_analyses(spark, frame, tmp_path):
    entries = [{"accession": accession} for accession in ("A1", None, "A1", "unknown")]
    results = [
        {"_source": {"organism": "Name", "assemblies": entries}},
        {"_source": {}},
    ]
    study_ref = (
        "<STUDY_REF><IDENTIFIERS><PRIMARY_ID>P1</PRIMARY_ID></IDENTIFIERS></STUDY_REF>"
    )
    analysis_ids = ("Z2", "Z1", "Z2", None)
    analyses = [
        {"study_accession": "P1", "analysis_accession": name} for name in analysis_ids
    ]
    input_dfs = (
        frame(
            "api_pages",
            [page("portal", "0", {"results": results}), page("portal", "10", None)],
        ),
        frame("record_xml", [("A1", f"<R><ASSEMBLY>{study_ref}</ASSEMBLY></R>")]),
        frame("analyses", analyses),
    )

    def run_and_read_assemblies(**options):
        run_crossref(*input_dfs, str(tmp_path), **options)
        return {
            row["position"]: row["assemblies"]
            for row in read_json_lines(tmp_path / CROSSREF)
        }

    matched = {"accession": "A1", "study": "P1", "analyses": ["Z1", "Z2"]}
    null_key, unmatched = (
        {"accession": a, "study": None, "analyses": []} for a in (None, "unknown")
    )
    assert run_and_read_assemblies() == {
        0: [matched, null_key, matched, unmatched],
        1: [],
    }
    assert run_and_read_assemblies(last_only=True) == {0: [unmatched], 1: []}
    release = Dataset(spark, str(tmp_path)).release()
    reasons_df = release.read(f"{CROSSREF}_quarantine").groupBy("reason").count()
    assert collect_by_key(reasons_df, "reason") == {
        "no_body": ("no_body", 1),
        "no_study": ("no_study", 2),
    }
