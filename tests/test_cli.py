"""Test that each CLI subcommand runs on small sample tables and writes its output."""

import json

import pytest

from taxonloom import cli
from taxonloom.analytics.releases import ExcessiveLossError
from taxonloom.plans.rollup import RECORD_IDS
from taxonloom.sinks.dataset import Output, publish
from taxonloom.sources.releases import Dataset
from tests.builders import line, run, sample, study, symbiont, taxon

RECEIVER = "taxonloom.sinks.search_index:FolderReceiver"


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def files(tmp_path):
    study_dir = tmp_path / "files" / "studies" / "programme=north" / "study_id=ST1"
    study_dir.mkdir(parents=True)
    (study_dir / "samples.jsonl").write_text(line(sample("S1"))["line"])
    (tmp_path / "files" / "annotations.jsonl").write_text(
        json.dumps({"accession": "A1"})
    )
    return tmp_path / "files"


def test_deliver_harvest_rollup_and_index_end_to_end(spark, land, tmp_path, capsys):
    landing = land(
        study_registry=[
            study("ST1", "Census", "north"),
            study("ST1", "Census", "south"),
        ],
        sample_archive=[sample("S1")],
        read_runs=[run("R1")],
        taxon_xml=[taxon(1)],
    )
    for command in (
        "deliver --data {data} --output {out} --buckets north={out}/n south={out}/s",
        "harvest --data {data} --output {out} --programmes north",
        "rollup-programmes --data {data} --input {out} --output {out} --database chained",
        f"index-documents --input {{out}} --receiver {RECEIVER} --target {{out}}",
    ):
        cli.main(
            [arg.format(data=landing.folder, out=tmp_path) for arg in command.split()]
        )
    assert len(list(tmp_path.glob("?/ST1.jsonl/part-*"))) == 2
    assert "south waits for ST1" in capsys.readouterr().out
    specimens_df = spark.sql("SELECT programme, biosample_id FROM chained.specimens")
    assert specimens_df.collect() == [("north", "S1")]
    assert len(list(tmp_path.glob("doc-north-*"))) == 1


def test_register_points_table_at_latest_release(spark, frame, tmp_path, capsys):
    for rows in ([(1, "north")], [(2, "north"), (3, "south")]):
        output = Output("counts", frame("n INT, programme STRING", rows))
        publish(str(tmp_path), output, partition_by="programme")
        cli.main(
            [
                "register",
                "--input",
                str(tmp_path),
                "--database",
                "demo",
                "--tables",
                "counts",
            ]
        )
        assert sorted(spark.sql("SELECT * FROM demo.counts").collect()) == rows
    cli.main(["releases", "--input", str(tmp_path)])
    assert capsys.readouterr().out.replace(f"{tmp_path}/counts/", "").splitlines() == [
        "published 1 2",
        "current counts edition-000002/programme=north",
        "current counts edition-000002/programme=south",
        "unused edition-000001",
    ]


def test_earlier_release_can_be_registered_separately_or_restored(spark, tmp_path):
    def get_row_counts():
        return [
            spark.table(f"{database}.rows").count() for database in ("live", "frozen")
        ]

    for n in (1, 2, 3):
        publish(str(tmp_path), Output("rows", spark.range(n)), database="live")
    cli.main(
        ["register", "--input", str(tmp_path), "--database", "frozen", "--as-of", "2"]
    )
    assert get_row_counts() == [3, 2]
    cli.main(
        ["restore", "--input", str(tmp_path), "--database", "live", "--back-to", "1"]
    )
    assert get_row_counts() == [1, 2]


def test_release_changes_publishes_diff_of_last_two_releases(spark, frame, tmp_path):
    for record_id in ("old", "new"):
        df = frame("tax_id STRING, biosample_id STRING", [(record_id, record_id)])
        publish(str(tmp_path / "in"), *(Output(name, df) for name in RECORD_IDS))
    cli.main(
        ["release-changes", "--input", str(tmp_path / "in"), "--output", str(tmp_path)]
    )
    changes_df = Dataset(spark, str(tmp_path)).release().read("release_changes")
    assert dict(changes_df["record_id", "change"].collect()) == {
        "old": "removed",
        "new": "added",
    }


def test_rollup_max_loss_applies_to_species_but_not_errors(spark, land, tmp_path):
    landing = land(taxon_xml=[taxon(1), taxon(2)])

    def run_rollup(*samples):
        (tmp_path / "in.jsonl").write_text(
            "\n".join(line(row)["line"] for row in samples)
        )
        path_args = (
            f"--data {landing.folder} --input {tmp_path}/in.jsonl --output {tmp_path}"
        )
        cli.main(f"rollup {path_args} --dataset d --max-loss 0".split())

    run_rollup(sample("S1", 1), sample("S2", 2), symbiont("Y", None))
    with pytest.raises(
        ExcessiveLossError, match="1 of 2 records of species_documents and 1 of 2"
    ):
        run_rollup(sample("S1", 1))
    run_rollup(sample("S1", 1), sample("S2", 2))
    dataset = Dataset(spark, f"{tmp_path}/d")
    assert (dataset.numbers(), dataset.release().read("specimens").count()) == (
        [1, 2],
        2,
    )
