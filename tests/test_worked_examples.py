"""Tests comparing report queries on small synthetic inputs with hand-calculated results."""

import math

import pytest

from taxonloom.queries import audits, geography, progress, symbiosis
from taxonloom.queries import runs as run_queries
from tests.builders import day, run, runs, sample, study, symbiont, taxon


@pytest.fixture
def answer(spark, land):
    return lambda query, **tables: sorted(
        query(spark, land(**tables).folder).collect(), key=repr
    )


def rows_equal(actual, expected):
    return sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_sequencing_yield(answer):
    common_fields = {"instrument_platform": "LONG", "first_public": "2023-05-01"}
    reports = [
        run("R1", tax_id="1", read_count="999", base_count="999", **common_fields),
        run("R1", tax_id="1", read_count="2", base_count="20", **common_fields),
        run(
            "R2", tax_id="2", read_count="3", base_count="many", instrument_platform=""
        ),
        run("R3", "", **common_fields),
    ]
    groups = [
        (None, None, 3, 1, 2, 5, 20),
        *(
            (*key, 2, 1, 1, 2, 20)
            for key in [("LONG", None), (None, 2023), ("LONG", 2023)]
        ),
        *(
            (*key, 1, 1, 1, 3, 0)
            for key in [("unknown", None), (None, 0), ("unknown", 0)]
        ),
    ]
    expected = [(study_id, *group) for study_id in ("ST1", None) for group in groups]
    assert rows_equal(answer(run_queries.sequencing_yield, read_runs=reports), expected)


def test_clade_progress(answer):
    rows = answer(
        progress.clade_progress,
        samples=[
            *[sample("A", 1, experiments=runs("R1")) for _ in range(2)],
            sample("B", 2, assemblies=[{}], experiments=runs("R2")),
            sample("no document", 3),
            symbiont("Y", "B"),
        ],
        sample_archive=[sample("B", 2)],
        taxon_xml=[taxon(1, kingdom="K", phylum="P"), taxon(2, kingdom="K")],
    )
    totals = (2, 3, 0, 1, 1, 0, 1)
    taxon1_counts = (1, 2, 0, 1, 0, 0, 0)
    taxon2_counts = (1, 1, 0, 0, 1, 0, 1)
    expected = [
        (0, None, None, None, None, *totals),
        (1, "K", None, None, None, *totals),
    ]
    for phylum, counts in (("P", taxon1_counts), ("Other", taxon2_counts)):
        expected += [
            (2, "K", phylum, None, None, *counts),
            (3, "K", phylum, "Other", None, *counts),
            (4, "K", phylum, "Other", "Other", *counts),
        ]
    assert rows_equal(rows, expected)


def test_study_overlap(answer):
    study_runs = {
        "A": [("R1", "1"), ("R1", "1"), ("R2", "2"), ("", "3")],
        "B": [("R1", "01"), ("", "2"), ("R4", "4"), ("R2", "x")],
        "C": [("R5", "4")],
        "D": [("R1", "9")],
    }
    rows = answer(
        run_queries.study_overlap,
        read_runs=[
            run(r, study_id=s, tax_id=t)
            for s, reports in study_runs.items()
            for r, t in reports
        ],
        study_registry=[study("A", "P"), study("B", "P"), study("C", "P", "south")],
    )
    assert rows == [("A", "B", 2, 2, 2 / 4, True), ("B", "C", 1, 0, 1 / 3, False)]


def test_symbiont_cooccurrence(answer):
    symbiont_hosts = {70: [1, 1, 2], 71: [1, 2, 3], 72: [3, 4], 73: [5]}
    rows = answer(
        symbiosis.symbiont_cooccurrence,
        samples=[
            symbiont("Y", f"H{h}", tax_id)
            for tax_id, hosts in symbiont_hosts.items()
            for h in hosts
        ],
        sample_archive=[sample(f"H{host}", host) for host in range(1, 5)],
    )
    assert rows == [(70, 71, 2, 2, 3, 2 * 4 / 6), (71, 72, 1, 3, 2, 1 * 4 / 6)]


def test_data_link_audit(answer):
    rows = answer(
        audits.data_link_audit,
        study_registry=[study("ST1", "P", "north"), study("ST1", "P", "south")],
        sample_archive=[sample("S1", 7), sample("closed", None, http_status=403)],
        read_runs=[
            run("agrees", tax_id="007"),
            run("wordy", tax_id="seven"),
            run("R1", tax_id="8"),
            run("R2", "S1;S1"),
            run("R3", "", study_id="ST9"),
        ],
        assemblies=[
            {"study_id": "ST1", "accession": "A1", "sample_accession": "closed"}
        ]
        * 2,
        analyses=[{"study_id": "ST1"}],
    )
    assert rows == [
        ("analysis", "ST1", None, None, "no_sample"),
        *[("assembly", "ST1", "A1", "closed", "unreadable_sample")] * 2,
        ("read_run", "ST1", "R1", "S1", "taxon_mismatch"),
        ("read_run", "ST1", "R2", "S1;S1", "unknown_sample"),
        ("read_run", "ST9", "R3", "", "unregistered_study"),
    ]


def test_attribute_changes(answer):
    rows = answer(
        audits.attribute_changes,
        samples=[
            sample(
                "S1", sex="female", tolid="t1", lat="1", note=[{}], updated_at=day(1)
            ),
            sample("S1", sex="an older copy"),
            sample("closed", sex="female"),
        ],
        sample_archive=[
            sample(
                "S1",
                sex="Female",
                lat=[{"text": "1", "unit": "DD"}],
                lon="2",
                note=[{}],
            ),
            sample("closed", http_status=403),
        ],
    )
    assert rows == [
        ("S1", "geographic location (longitude)", "added", None, "2"),
        ("S1", "sex", "changed", "female", "Female"),
        ("S1", "tolid", "removed", "t1", None),
    ]


def test_relationship_audit(answer):
    relationships = [
        ("S1", "derived from", "parent"),
        ("S1", "derived from", "closed"),
        ("S1", "symbiont of", "S1"),
        ("S1", "same as", "ignored"),
        ("other", "derived from", "S1"),
    ]
    linked_sample = sample(
        "S1",
        derived_from=[{"text": "parent"}, {"text": "nobody"}, {"text": "nobody"}, {}],
        symbiont_of="S1",
        relationships=[
            dict(zip(("source", "type", "target"), link)) for link in relationships
        ],
    )
    archive = [linked_sample, sample("parent"), sample("closed", http_status=403)]
    assert answer(audits.relationship_audit, sample_archive=archive) == [
        ("S1", "derived from", "closed", False, True, "unreadable"),
        ("S1", "derived from", "nobody", True, False, "unknown"),
        ("S1", "symbiont of", "S1", True, True, "self"),
    ]


def test_range_outliers(answer):
    """Equatorial sites at longitudes 99, 101, 98, 102, 60 and 140 have their centroid at 100."""
    longitudes_by_taxon = {1: [99, 101, 98, 102, 60, 140, 140], 2: [99, 100, 101, 10]}
    archive = [
        sample(f"S{tax_id}-{i}", tax_id, lat="0", lon=str(lon))
        for tax_id, longitudes in longitudes_by_taxon.items()
        for i, lon in enumerate(longitudes)
    ]
    outlier_km, median_km = (
        pytest.approx(6371 * math.radians(degrees)) for degrees in (40, 2)
    )
    assert answer(geography.range_outliers, sample_archive=archive) == [
        (1, 0, 140, 2, outlier_km, median_km),
        (1, 0, 60, 1, outlier_km, median_km),
    ]
