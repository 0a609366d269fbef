"""Tests for reports, using synthetic rows for edge cases that the sample tables rarely cover."""

from datetime import date

from taxonloom.analytics import assemblies, audits, progress, provenance, sequencing
from taxonloom.operators.runs import latest_runs
from taxonloom.operators.taxonomy import parse_lineages
from taxonloom.streaming.matches import join_within_window
from tests.builders import day, run, sample, taxon
from tests.comparing import collect_by_key


def assembly(accession, version, last_updated, of_sample="S1"):
    fields = {
        "version": version,
        "last_updated": last_updated,
        "sample_accession": of_sample,
    }
    return {"study_id": "ST1", "accession": accession, **fields}


def test_versions_compare_numerically_and_one_assembly_per_taxon_is_latest(frame):
    rows = [
        assembly("A1", "9", "2024-05-01"),
        assembly("A1", "10", "2024-01-01"),
        assembly("A2", "1", "2024-01-01"),
        assembly("A0", "1", ""),
        assembly("stray", "", "2024-09-01", of_sample="unknown"),
    ]
    archive = frame("sample_archive", [sample("S1")])
    latest_df = assemblies.get_latest_assemblies(frame("assemblies", rows), archive)
    flagged_df = assemblies.with_is_latest(latest_df).select(
        "accession", "version", "is_newest"
    )
    assert sorted(flagged_df.collect()) == [
        ("A0", 1, False),
        ("A1", 10, True),
        ("A2", 1, False),
        ("stray", None, False),
    ]


def test_aggregates_runs_released_on_or_before_assembly_date(frame):
    release_dates = {
        "R9": "2024-01-02",
        "R1": "2024-01-04",
        "R2": "2024-01-04",
        "undated": "",
    }
    reports = [
        run(r, tax_id="1", base_count="10", first_public=d)
        for r, d in release_dates.items()
    ]
    assembly_rows = [(f"A{n}", 1, date(2024, 1, n)) for n in (1, 3, 4)] + [
        ("undated", 1, None)
    ]
    assemblies_df = frame(
        "accession STRING, tax_id BIGINT, last_updated DATE", assembly_rows
    )
    result_df = assemblies.aggregate_runs_as_of_assembly(
        assemblies_df, latest_runs(frame("read_runs", reports))
    )
    assert sorted(result_df.drop("tax_id", "last_updated").collect()) == [
        ("A1", 0, 0, None, None),
        ("A3", 1, 10, "R9", date(2024, 1, 2)),
        ("A4", 3, 30, "R2", date(2024, 1, 4)),
        ("undated", 0, 0, None, None),
    ]


def test_running_totals_carry_forward_through_empty_months(frame):
    first_dates_df = frame(
        "first_sample DATE, first_run DATE, first_assembly DATE",
        [(date(2023, 12, 31), date(2024, 3, 1), None), (date(2023, 12, 1), None, None)],
    )
    assert sorted(progress.compute_monthly_totals(first_dates_df).collect()) == [
        (date(2023, 12, 1), 2, 0, 0, 2, 0, 0),
        (date(2024, 1, 1), 0, 0, 0, 2, 0, 0),
        (date(2024, 2, 1), 0, 0, 0, 2, 0, 0),
        (date(2024, 3, 1), 0, 1, 0, 2, 1, 0),
    ]


def test_tree_nodes_count_distinct_taxa_and_report_conflicting_parents(frame):
    taxa = [
        taxon(1, genus="G", tribe="", family="F", order="G"),
        taxon(2, genus="G", family="E"),
    ]
    archive = frame(
        "sample_archive", [sample("S1", 1), sample("S2", 1), sample("S3", 3)]
    )
    lineages = parse_lineages(frame("taxon_xml", taxa))
    nodes = collect_by_key(progress.build_tree_nodes(lineages, archive), "node_id")
    assert sorted(nodes) == ["E", "F", "G"]
    assert nodes["G"] == ("G", "genus", "G", "F", 2, 2, 2)
    assert nodes["E"] == ("E", "family", "E", None, 0, 1, 0)


def test_small_or_near_constant_groups_have_no_outliers(frame):
    groups = {"varied": range(100, 110), "small": range(100, 108), "flat": [100] * 10}
    reports = [
        run(
            f"{name}{i}",
            instrument_platform=name,
            library_strategy="WGS",
            base_count=str(bases),
        )
        for name, baseline_counts in groups.items()
        for i, bases in enumerate([10**9, *baseline_counts])
    ]
    outliers = sequencing.find_yield_outliers(latest_runs(frame("read_runs", reports)))
    assert [row.run_accession for row in outliers.collect()] == ["varied0"]


def test_spelling_suggestions_break_ties_by_first_known_name(frame):
    matches = {
        "Aus bus": "[{}]",
        "aus bus": "[{}]",
        "Aus cus": "[null]",
        "Aus dus": "[]",
    }
    lookups = frame(
        "name_lookups", [(name, body, None) for name, body in matches.items()]
    )
    organisms = ["Aus bus", " AUS BUS", "Aus dus", "Aus dus", "Far away", ""]
    archive = frame(
        "sample_archive", [sample("S", organism=name) for name in organisms]
    )
    assert sorted(audits.suggest_spellings(archive, lookups).collect()) == [
        (" AUS BUS", 1, "Aus bus", 0, 2),
        ("Aus dus", 2, "Aus bus", 1, 3),
        ("Far away", 1, None, None, 0),
    ]


def test_locations_are_inherited_within_cycles_but_not_through_forbidden_samples(frame):
    rows = [
        sample("placed", derived_from="child", lat="1", lon="2"),
        sample("child", derived_from="middle"),
        sample("middle", symbiont_of="placed", lat="0", lon="0"),
        sample("cut off", derived_from="forbidden"),
        sample("forbidden", derived_from="placed", http_status=403),
        sample("loop", derived_from="loop"),
    ]
    assert sorted(
        provenance.resolve_locations(frame("sample_archive", rows)).collect()
    ) == [
        ("child", "placed", 2, 1.0, 2.0),
        ("cut off", None, None, None, None),
        ("loop", None, None, None, None),
        ("middle", "placed", 1, 1.0, 2.0),
        ("placed", "placed", 0, 1.0, 2.0),
    ]


def test_join_window_is_symmetric_and_inclusive(frame):
    second = 1 / (24 * 60 * 60)
    offsets = {
        "too early": -30 - second,
        "early": -30,
        "late": 30,
        "too late": 30 + second,
    }
    reports = frame(
        "read_runs",
        [run(name, fetched_at=day(offset)) for name, offset in offsets.items()],
    )
    lines = frame(
        "line_id BIGINT, accession STRING, landed_at TIMESTAMP", [(1, "S1", day(0))]
    )
    matched_df = join_within_window(
        lines, reports.withColumnRenamed("sample_accession", "accession"), 720
    )
    assert sorted(row.run_accession for row in matched_df.collect()) == [
        "early",
        "late",
    ]
