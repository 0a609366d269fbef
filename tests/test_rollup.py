"""Tests for the species rollup job and the outputs derived from its documents."""

import json
from collections import defaultdict

import pytest

from taxonloom.operators.documents import DOCUMENT_FIELDS, DOCUMENT_LISTS
from taxonloom.plans.rollup import DOCUMENT_PARTS, DOCUMENTS, Rollup, run_rollup
from taxonloom.queries import species
from taxonloom.schemas import ASSEMBLY_FIELDS, RUN_FIELDS, SPECIMENS
from taxonloom.sinks.dataset import publish
from taxonloom.vocabulary import RANKS, ROLE_PREFIXES
from taxonloom.workspace import materialize
from tests.builders import (
    as_json,
    read_json_lines,
    line,
    metagenome,
    runs,
    sample,
    symbiont,
    taxon,
)
from tests.comparing import assert_same_rows, run_sql

ASSEMBLY = {"accession": "A1", "description": "draft"}
SAMPLES = [
    sample("S2", 1, organism="Alpha late", tolid="t1", experiments=runs("R3")),
    sample(
        "S1", 1, organism="Alpha one", lat="1.5", lon="x", experiments=runs("R2", "R1")
    ),
    sample("S3", 1, organism="Alpha one", tolid="t1", note=[{"unit": "no text"}]),
    symbiont("Y1", "S1", organism="Guest", assemblies=[ASSEMBLY]),
    metagenome("M1", "M0", organism="Soup", experiments=runs("R9")),
    sample("no lineage", 2, organism="Beta two"),
    sample("unreadable", 3),
    sample("odd checklist", checklist="CHK_OTHER"),
    symbiont("unlinked", None),
    symbiont("unknown host", "nobody"),
    symbiont("hostless", "lone host"),
    metagenome("broken chain", "dead end"),
    metagenome("looping", "loop"),
]
LOOKUPS = {
    "sample_archive": [
        sample("S1", 1),
        sample("lone host", 4),
        metagenome("M0", "S1"),
        metagenome("dead end", None),
        metagenome("loop", "loop"),
    ],
    "name_lookups": [
        {
            "organism": "Alpha one",
            "match_body": '[{"commonName": "alpha"}]',
            "portal_body": '{"commonName": "curated", "goat_info": {"size": 3}, "annotation": []}',
        },
        {"organism": "Beta two", "portal_body": '{"commonName": "not for error rows"}'},
    ],
    "taxon_xml": [taxon(1, genus="Alpha"), {"tax_id": 3, "xml": "<SET>"}],
}


def member(accession, organism, status="Submitted to BioSamples", **fields):
    return {
        "accession": accession,
        "organism": {"text": organism, "ontologyTerm": ""},
        "commonName": "alpha" if organism == "Alpha one" else "Not specified",
        **dict.fromkeys(["sex", "organismPart", "tolid", "lat", "lon", "locality"]),
        "trackingSystem": status,
        **fields,
    }


def full_run_records(*accessions):
    return [dict.fromkeys(RUN_FIELDS) | entry for entry in runs(*accessions)]


def expected_document():
    specimens = [
        member("S1", "Alpha one", "Raw Data - Submitted", lat="1.5", lon="x"),
        member("S2", "Alpha late", "Raw Data - Submitted", tolid="t1"),
        member("S3", "Alpha one", tolid="t1"),
    ]
    geo_fields = ("accession", "commonName", "sex", "organismPart", "lat", "locality")
    stages = {
        "biosamples": "Done",
        "mapped_reads": "Done",
        "assemblies": "Waiting",
        "raw_data": "Done",
        "annotation": "Waiting",
        "annotation_complete": "Waiting",
    }
    default_taxon = {"scientificName": "Other", "commonName": "Other", "tax_id": None}
    return {
        "tax_id": 1,
        "organism": "Alpha one",
        "commonName": "curated",
        "commonNameSource": "NCBI_taxon",
        "currentStatus": "Raw Data - Submitted",
        "records": specimens,
        "experiment": full_run_records("R2", "R1", "R3"),
        "assemblies": [],
        "symbionts_records": [member("Y1", "Guest", "Assemblies - Submitted")],
        "symbionts_experiment": [],
        "symbionts_assemblies": [dict.fromkeys(ASSEMBLY_FIELDS) | ASSEMBLY],
        "metagenomes_records": [member("M1", "Soup", "Raw Data - Submitted")],
        "metagenomes_experiment": full_run_records("R9"),
        "metagenomes_assemblies": [],
        "taxonomies": dict.fromkeys(RANKS, default_taxon)
        | {
            "genus": {
                "scientificName": "Alpha",
                "commonName": "Other",
                "tax_id": "Alpha",
            }
        },
        "symbionts_biosamples_status": "Submitted to BioSamples",
        "symbionts_assemblies_status": "Assemblies Submitted",
        "biosamples": "Done",
        "mapped_reads": "Done",
        "assemblies_status": "Waiting",
        "raw_data": "Done",
        "annotation_status": "Waiting",
        "annotation_complete": "Waiting",
        "trackingSystem": [
            {"name": name, "status": status, "rank": rank}
            for rank, (name, status) in enumerate(stages.items(), 1)
        ],
        "tolid": [None, "t1"],
        "orgGeoList": [
            {key: s[key] for key in geo_fields}
            | {"organism": s["organism"]["text"], "lng": s["lon"]}
            for s in specimens
        ],
        "specGeoList": [],
        "annotation": None,
        "genome_notes": [],
        "goat_info": {"size": 3},
        "show_tolqc": False,
        "nbnatlas": None,
    }


def test_rollup_writes_all_outputs_and_replaces_stale_data(spark, land, tmp_path):
    landing = land(**LOOKUPS)
    input_dir = tmp_path / "in"
    dataset_dir = tmp_path / "out" / "demo"
    input_dir.mkdir()
    # The last line is intentionally truncated.
    lines = [line(row)["line"] for row in SAMPLES] + ['{"accession": "S']
    (input_dir / "samples.jsonl").write_text("\n".join(lines))
    # Simulate stale output from an interrupted run.
    (dataset_dir / DOCUMENTS).mkdir(parents=True)
    (dataset_dir / DOCUMENTS / "part-0.txt").write_text('{"tax_id": 99}\n')

    release = run_rollup(landing, str(input_dir), str(tmp_path / "out"), "demo")

    def read_rows(name, *columns):
        return sorted(release.read(name).select(*columns or "*").collect())

    assert read_json_lines(release.path(DOCUMENTS)) == [expected_document()]
    assert len(DOCUMENT_FIELDS) == 32
    specimens_df = spark.read.parquet(release.path("specimens"))
    assert specimens_df.schema.simpleString() == SPECIMENS.simpleString()
    assert [row[0] for row in read_rows("specimens")] == [
        "S1",
        "S2",
        "no lineage",
        "unreadable",
    ]
    assert read_rows("checklist_errors") == [("odd checklist", "CHK_OTHER")]
    assert read_rows("symbionts_errors") == [
        ("unlinked", "missing 'sample symbiont of' field for symbiont sample")
    ]
    assert read_rows("metagenomes_errors") == [
        ("broken chain", "missing 'sample derived from' field for metagenome sample")
    ]
    assert read_rows("phylogenetic_errors") == [("2", "Beta two", "Not specified")]
    assert read_rows("quarantine", "stage", "reason") == [
        ("hosts", "cycle"),
        ("hosts", "host_not_found"),
        ("sample_lines", "malformed"),
        ("species", "no_host_specimen"),
        ("specimens", "missing required values: characteristics.field_value"),
        ("taxonomy", "unreadable_taxonomy"),
    ]


@pytest.fixture
def crowded(land):
    """Land skewed data: taxa 1 and 2 dominate, and one specimen of taxon 2 has no organism."""
    rows = [
        sample(
            f"S{i:03}", 1 + i % 2, organism="Name", experiments=runs(f"R{i}a", f"R{i}b")
        )
        for i in range(60)
    ]
    rows += [sample("S999", 2), sample("small", 3, organism="Name")]
    return land(samples=rows, taxon_xml=[taxon(1), taxon(2), taxon(3)])


@pytest.mark.parametrize("max_entries", [1, 4, 1000])
def test_document_parts_reassemble_into_full_document(land, tmp_path, max_entries):
    landing = land(samples=SAMPLES, **LOOKUPS)
    rollup = Rollup(landing.read("samples"), landing)
    publish(str(tmp_path), rollup.document_parts_output(max_entries))
    parts = sorted(
        read_json_lines(tmp_path / DOCUMENT_PARTS), key=lambda part: part["part"]
    )
    assert all(
        (part["part"], part["n_parts"]) == (i, len(parts))
        for i, part in enumerate(parts)
    )
    assert (
        reassemble_document([part["document"] for part in parts], max_entries)
        == expected_document()
    )


def reassemble_document(parts, max_entries):
    """Merge document parts, asserting that lists stay in order and all but the last are full."""
    list_ids = [
        [i for i, name in enumerate(DOCUMENT_LISTS) for _ in part[name]]
        for part in parts
    ]
    assert {len(ids) for ids in list_ids[:-1]} <= {max_entries} and 0 < len(
        list_ids[-1]
    ) <= max_entries
    assert sum(list_ids, []) == sorted(sum(list_ids, []))
    merged = {
        name: [entry for part in parts for entry in part[name]]
        for name in DOCUMENT_LISTS
    }
    assert all(part | merged == parts[0] | merged for part in parts)
    return parts[0] | merged


def test_exported_parts_match_written_documents(spark, damaged_data_dir):
    parts_by_taxon = defaultdict(list)
    for row in (
        species.species_document_parts(spark, damaged_data_dir).sort("part").collect()
    ):
        document = json.loads(row.document)
        parts_by_taxon[row.tax_id].append(document)
        entries = [entry for name in DOCUMENT_LISTS for entry in document[name]]
        ids = [
            (
                entry.get("accession", entry.get("run_accession"))
                if isinstance(entry, dict)
                else entry
            )
            for entry in entries
        ]
        assert (row.n_entries, row.entry_ids) == (len(ids), ids)
    document_rows = species.species_documents(spark, damaged_data_dir).collect()
    assert {
        tax_id: reassemble_document(parts, 50)
        for tax_id, parts in parts_by_taxon.items()
    } == {row.tax_id: json.loads(row.document) for row in document_rows}


def test_sorts_duplicate_samples_by_organism_and_ignores_unknown_keys(land, tmp_path):
    duplicates = [
        as_json(sample("S1", organism=name)) | {"line_part": 1}
        for name in (None, *"cab")
    ]
    (tmp_path / "in.jsonl").write_text(
        "\n".join(map(json.dumps, duplicates + duplicates[-1:]))
    )
    run_rollup(land(**LOOKUPS), str(tmp_path / "in.jsonl"), str(tmp_path), "out")
    (document,) = read_json_lines(tmp_path / "out" / DOCUMENTS)
    assert [record["organism"]["text"] for record in document["records"]] == [
        *"abbc",
        None,
    ]
    assert document["organism"] == "a"


def test_written_documents_match_reference_sql(spark, damaged_data_dir):
    rows = species.species_documents(spark, damaged_data_dir).collect()
    actual = []
    for row in rows:
        document = json.loads(row.document)
        assert tuple(document) == DOCUMENT_FIELDS
        assert row.n_records == len(document["records"])
        assert row.n_runs == len(document["experiment"])
        accession_lists = {
            prefix
            + name: [(entry or {}).get(field) for entry in document[prefix + key]]
            for prefix in ROLE_PREFIXES.values()
            for name, key, field in [
                ("records", "records", "accession"),
                ("runs", "experiment", "run_accession"),
                ("assemblies", "assemblies", "accession"),
            ]
        }
        taxon_fields = {
            name: row[name] for name in ("tax_id", "organism", "common_name")
        }
        actual.append(
            taxon_fields | accession_lists | {"current_status": row.current_status}
        )
    sql = f"""
        SELECT * EXCLUDE (annotation, outcome, taxonomies) FROM ({species.DOCUMENTED_SPECIES_SQL})
    """
    assert_same_rows(actual, run_sql(sql, damaged_data_dir))
