"""Tests that streaming results are independent of arrival order, batching and restarts."""

import json
import random
from pathlib import Path

import pytest

from taxonloom.queries import streams
from taxonloom.sources.annotation_files import stream_annotation_files
from taxonloom.streaming import appends, matches, upserts
from taxonloom.streaming.control import await_all
from tests.builders import METAGENOME_CHECKLIST, day, line, run, runs, sample
from tests.comparing import assert_same_rows, collect_dicts, run_sql

N_DELIVERIES = 3


@pytest.fixture
def deliver(land, tmp_path):
    """Return a runner that lands random out-of-order rows, restarting the stream for each batch.

    The second batch's checkpoint commit is deleted to simulate a crash and force a replay.
    """
    rng = random.Random(8)

    def make_sample_line():
        sample_row = sample(
            f"S{rng.randrange(25)}",
            rng.randrange(15),
            updated_at=rng.choice([None, *map(day, range(4))]),
            experiments=runs("R") * rng.randrange(3),
            assemblies=rng.choice([None, None, [{}]]),
            **rng.choice(
                [
                    {},
                    {},
                    {"checklist": METAGENOME_CHECKLIST},
                    {"symbiont": "Y", "symbiont_of": "H"},
                ]
            ),
        )
        # About 10% of lines are intentionally truncated.
        content = sample_row if rng.random() < 0.9 else '{"accession": "S'
        return line(content, landed_at=day(rng.randrange(0, 400, 10)))

    def make_run_report():
        return run(
            f"R{rng.randrange(25)}",
            rng.choice([None, *(f"S{i}" for i in range(20))]),
            fetched_at=day(rng.randrange(0, 400, 10)),
            first_public=rng.choice(
                ["", *(f"2024-0{month}-07" for month in range(1, 10))]
            ),
            instrument_platform=rng.choice(["", "LONG", "SHORT"]),
            base_count=rng.choice(["", "5", "70"]),
        )

    def run_batches(start_query):
        output_dir = tmp_path / "stream"
        landing = land(sample_archive=[sample("H", 77)])
        for batch_id in range(N_DELIVERIES):
            land(
                sample_lines=[make_sample_line() for _ in range(30)],
                read_runs=[make_run_report() for _ in range(30)],
            )
            start_query(landing, str(output_dir)).awaitTermination()
            if batch_id == 1:
                delete_checkpoint_commit(output_dir, 1)
        return landing.folder, str(output_dir)

    return run_batches


def delete_checkpoint_commit(stream_dir: Path, batch_id: int) -> None:
    for name in (str(batch_id), f".{batch_id}.crc"):
        (stream_dir / "checkpoint" / "commits" / name).unlink()


def assert_matches_sql(df, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert_same_rows(collect_dicts(df.select(*expected[0])), expected)


def test_sample_routing(spark, deliver):
    data_dir, output_dir = deliver(
        lambda landing, path: appends.start_sample_routing(
            landing.stream("sample_lines"), landing.read("sample_archive"), path
        )
    )
    routed_df = spark.read.parquet(f"{output_dir}/{appends.ROUTES}")
    assert_matches_sql(routed_df, streams.SAMPLE_ROUTING_SQL, data_dir)
    quarantined_df = (
        routed_df.filter("route = 'quarantine'").select("line", "outcome").distinct()
    )
    assert quarantined_df.collect() == [('{"accession": "S', "malformed")]


def test_latest_samples(spark, deliver):
    data_dir, output_dir = deliver(
        lambda landing, path: upserts.start_latest_samples(
            landing.stream("sample_lines"), path
        )
    )
    latest_df = upserts.latest_samples_table(spark, output_dir).read()
    actual_df = latest_df.selectExpr("*", "size(experiments) AS n_runs")
    assert_matches_sql(actual_df, streams.LATEST_SAMPLES_SQL, data_dir)


def test_species_status(spark, deliver):
    data_dir, output_dir = deliver(
        lambda landing, path: upserts.start_species_status(
            landing.stream("sample_lines"), path
        )
    )
    table = upserts.species_status_table(spark, output_dir)
    assert_matches_sql(table.read(), streams.SPECIES_STATUS_SQL, data_dir)
    deleted_df = table.read(before=1).join(table.read(), "tax_id", "anti")
    assert deleted_df.count() > 0


def test_weekly_yield(spark, deliver):
    data_dir, output_dir = deliver(
        lambda landing, path: upserts.start_weekly_yield(
            landing.stream("read_runs"), path
        )
    )
    table = upserts.weekly_yield_table(spark, output_dir)
    assert table.version() == N_DELIVERIES - 1
    assert_matches_sql(table.read(), streams.WEEKLY_YIELD_SQL, data_dir)


def test_sample_run_matches(spark, deliver):
    data_dir, output_dir = deliver(
        lambda landing, path: matches.start_matching(
            landing.stream("sample_lines"), landing.stream("read_runs"), path
        )
    )
    matches_df = matches.read_deliveries_with_matches(spark, output_dir)
    assert_matches_sql(matches_df, streams.SAMPLE_RUN_MATCHES_SQL, data_dir)


def test_late_data_rereads_only_adjacent_period_partitions(spark, land, tmp_path):
    def run_matching(**tables):
        landing = land(**tables)
        input_streams = map(landing.stream, ("sample_lines", "read_runs"))
        matches.start_matching(*input_streams, str(tmp_path)).awaitTermination()

    run_matching(
        sample_lines=[line(sample("S1"), landed_at=day(n)) for n in (0, 200, 400)]
    )
    # Corrupt the middle period's partition so the batch fails unless that partition is pruned.
    _, middle_file, _ = sorted(tmp_path.glob("arrivals/period=*/*/part-*"))
    middle_file.write_text("not Parquet")
    run_matching(
        read_runs=[run("late", fetched_at=day(1)), run("new", fetched_at=day(401))]
    )
    matches_df = spark.read.parquet(str(tmp_path / "matches")).select("run_accession")
    assert sorted(matches_df.collect()) == [("late",), ("new",)]


def test_loads_annotation_files_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    for batch_id in range(N_DELIVERIES):
        valid_line = json.dumps({"accession": "A", "info": f'gene_id "g{batch_id}";'})
        (input_dir / f"annotations_{batch_id}.jsonl").write_text(
            f"{valid_line}\n{valid_line}\n{{}}\n"
        )
        (input_dir / f"stray_{batch_id}.jsonl").write_text(valid_line)
        lines_df = stream_annotation_files(spark, str(input_dir))
        await_all(appends.start_annotation_load(lines_df, str(output_dir)))
        if batch_id == 1:
            delete_checkpoint_commit(output_dir / "annotations_stream", 1)

    counts_df = (
        appends.read_loaded_annotations(spark, str(output_dir))
        .groupBy("gene_id")
        .count()
    )
    assert dict(counts_df.collect()) == {"g0": 2, "g1": 2, "g2": 2}
    assert spark.read.parquet(str(output_dir / "quarantine")).count() == N_DELIVERIES
