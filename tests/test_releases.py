"""Tests for dataset editions, releases and catalog tables, with a focus on crash recovery."""

from functools import partial
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from taxonloom.analytics.releases import (
    ExcessiveLossError,
    RecordLossAudit,
    summarize_changes,
    find_changed_records,
)
from taxonloom.files import CommitLog, OwnFolder
from taxonloom.plans.rollup import DOCUMENTS, RECORD_IDS, run_rollup
from taxonloom.sinks import catalog
from taxonloom.sinks.dataset import (
    Output,
    publish,
    publish_with_rejects,
    restore,
    serve_tables,
)
from taxonloom.sources.releases import Dataset
from tests.builders import line, sample, symbiont, taxon
from tests.stopping import run_with_crash

OUTPUT_NAMES = ("first", "second")


def numbers(spark, n):
    return [
        Output(name, spark.range(n, n + 1, numPartitions=1)) for name in OUTPUT_NAMES
    ]


def read_release_ids(release):
    return [row.id for name in OUTPUT_NAMES for row in release.read(name).collect()]


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def test_crash_at_any_step_leaves_old_or_new_release_and_tables(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path))

    def publish_release(n):
        publish(dataset.folder, *numbers(spark, n), database="stopped", number=n)

    publish_release(1)
    seen_states = set()
    for n in count(2):
        if not run_with_crash(partial(publish_release, n), after_steps=n - 2):
            break
        current = dataset.release()
        row_ids = [
            row.id
            for name in OUTPUT_NAMES
            for row in spark.table(f"stopped.{name}").collect()
        ]
        assert read_release_ids(current) == [current.number] * 2
        seen_states.add(tuple(value - n for value in (current.number, *row_ids)))

        publish_release(n)
        assert [spark.table(f"stopped.{name}").collect() for name in OUTPUT_NAMES] == [
            [(n,)]
        ] * 2
        assert dataset.unused_editions(keep=n) == []
    assert seen_states == {(-1, -1, -1), (0, -1, -1), (0, 0, -1)}


def test_catalog_partition_overwrite_is_atomic_across_crashes(spark, frame, tmp_path):
    def publish_release(rows, partitions):
        output = Output("counts", frame("n INT, programme STRING", rows))
        options = {
            "partition_by": "programme",
            "partitions": partitions,
            "database": "parted",
        }
        return publish(str(tmp_path), output, **options)

    def read_table():
        return sorted(spark.table("parted.counts").collect())

    assert (
        publish_release([], None).read("counts").columns == ["n", "programme"]
        and read_table() == []
    )
    unchanged_rows = [(0, ""), (0, "007"), (0, "a/b `c` *")]
    publish_release([*unchanged_rows, (0, "north"), (0, "west")], None)
    for n in count(1):
        old_rows = read_table()
        new_rows = [*unchanged_rows, (n, "north"), (n, "south")]
        overwrite_partitions = partial(
            publish_release, new_rows[-2:], ["north", "south", "west"]
        )
        crashed = run_with_crash(overwrite_partitions, after_steps=n - 1)
        assert read_table() in (old_rows, new_rows)
        if not crashed:
            break
    assert read_table() == sorted(
        Dataset(spark, str(tmp_path)).release().read("counts").collect()
    )
    assert read_table() == new_rows


def test_failed_write_preserves_outputs_and_retry_leaves_no_orphan_files(
    spark, tmp_path
):
    dataset = Dataset(spark, str(tmp_path))
    publish(dataset.folder, *numbers(spark, 1))
    df = spark.range(8, numPartitions=4)
    failing_df = df.coalesce(1).filter(
        F.assert_true(F.col("id") < 7, "stopped").isNull()
    )
    with pytest.raises(PySparkException, match="stopped"):
        publish(
            dataset.folder, Output("first", df), Output("second", failing_df), number=2
        )
    assert read_release_ids(dataset.release()) == [1, 1] and dataset.numbers() == [1]

    assert read_release_ids(publish(dataset.folder, *numbers(spark, 3), number=3)) == [
        3,
        3,
    ]
    referenced_files = [
        dataset.release(n).read(name).inputFiles()
        for n in (1, 3)
        for name in OUTPUT_NAMES
    ]
    assert {path.as_uri() for path in tmp_path.rglob("part-*")} == set(
        sum(referenced_files, [])
    )


def test_published_releases_are_immutable_and_highest_number_is_current(
    spark, tmp_path
):
    dataset = Dataset(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        dataset.release()
    snapshot_df = publish(dataset.folder, *numbers(spark, 5), number=5).read("first")
    mtimes_before = get_file_mtimes(tmp_path)
    assert read_release_ids(publish(dataset.folder, *numbers(spark, 0), number=5)) == [
        5,
        5,
    ]
    assert get_file_mtimes(tmp_path) == mtimes_before

    publish(dataset.folder, *numbers(spark, 2), number=2, database="highest")
    assert (dataset.release().number, spark.table("highest.first").first().id) == (5, 5)
    assert read_release_ids(publish(dataset.folder, numbers(spark, 6)[0])) == [6, 5]
    assert (dataset.numbers(), read_release_ids(dataset.release(2))) == (
        [5, 2, 6],
        [2, 2],
    )
    assert (
        snapshot_df.collect() == [(5,)]
        and mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    )
    unused = ("first/edition-000001", "first/edition-000002", "second/edition-000002")
    assert dataset.unused_editions() == [f"{tmp_path}/{edition}" for edition in unused]


def test_unmanaged_directories_are_not_overwritten(spark, tmp_path):
    unmanaged_dir = tmp_path / "first" / "edition-000001" / "data"
    unmanaged_dir.mkdir(parents=True)
    for _ in range(2):
        with pytest.raises(FileExistsError):
            publish(str(tmp_path), numbers(spark, 1)[0])
    with pytest.raises(FileExistsError):
        OwnFolder(spark, str(unmanaged_dir))
    assert unmanaged_dir.exists()


def test_conflicting_commit_fails(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    commit_log.append(0, "fast", {"by": "é"})
    with pytest.raises(RuntimeError, match="another job"):
        commit_log.append(0, "slow")
    assert (commit_log.labels(), commit_log.entry(0)) == (["fast"], {"by": "é"})


def test_catalog_tables_are_replaced_regardless_of_previous_definition(
    spark, frame, tmp_path
):
    spark.sql("CREATE DATABASE named")
    for name in ("counts", "bystander"):
        frame("other STRING", [("earlier",)]).write.saveAsTable(f"named.{name}")
    locations = [
        "first place",
        "first place",
        "second place",
        "third place",
        "third place",
    ]
    for n, (folder, column) in enumerate(
        zip(locations, [None, None, None, "programme", None])
    ):
        output = Output("counts", frame("n INT, programme STRING", [(n, "north")]))
        publish(str(tmp_path / folder), output, partition_by=column, database="named")
        assert spark.table("named.counts").collect() == [(n, "north")]
    unrelated, _, replaced = sorted(
        table.name for table in spark.catalog.listTables("named")
    )
    for name in (unrelated, replaced):
        assert spark.table(f"named.{name}").collect() == [("earlier",)]


def test_schema_change_failing_at_any_statement_leaves_table_consistent(
    spark, tmp_path
):
    def publish_release(n):
        publish(
            str(tmp_path),
            Output("t", spark.range(1).toDF(f"c{n}")),
            database="reshaped",
        )

    def fail_nth_statement(*statement, execute=catalog._execute):
        if next(statement_counter) == n:
            raise ConnectionError("the catalog is busy")
        execute(*statement)

    publish_release(0)
    for n in range(1, 6):
        statement_counter = count(1)
        with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(catalog, "_execute", fail_nth_statement)
            publish_release(n)
        assert spark.table("reshaped.t").first().asDict() in (
            {f"c{n - 1}": 0},
            {f"c{n}": 0},
        )
        serve_tables(Dataset(spark, str(tmp_path)), "reshaped")
        assert spark.table("reshaped.t").columns == [f"c{n}"]
    assert [table.name for table in spark.catalog.listTables("reshaped")] == ["t"]


def test_table_stays_queryable_while_adding_columns(spark, tmp_path):
    def publish_release(n):
        df = spark.range(1).selectExpr(*(f"array({n}) AS `c {i}`" for i in range(n)))
        publish(str(tmp_path), Output("t", df))

    dataset = Dataset(spark, str(tmp_path))
    seen_states = set()
    publish_release(1)
    for n in count(2):
        serve_tables(dataset, "widened")
        publish_release(n)
        crashed = run_with_crash(
            partial(serve_tables, dataset, "widened"), after_steps=n - 2
        )
        old_row = [[n - 1]] * (n - 1)
        seen_states.add(
            [old_row, [*old_row, None], [[n]] * n].index(
                list(spark.table("widened.t").first())
            )
        )
        if not crashed:
            break
    assert seen_states == {0, 1, 2}


def test_restore_makes_release_current_without_rewriting_data(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    original = publish(dataset.folder, *numbers(spark, 1))
    publish(
        dataset.folder,
        *numbers(spark, 2),
        Output("extra", spark.range(1)),
        database="undone",
    )
    mtimes_before = get_file_mtimes(tmp_path)
    for n_steps in count():
        if not run_with_crash(partial(restore, dataset, 1, "undone"), n_steps):
            break
        assert read_release_ids(dataset.release()) in ([1, 1], [2, 2])

    assert restore(dataset, 1).outputs == original.outputs and dataset.numbers() == [
        1,
        2,
        3,
    ]
    assert [spark.table(f"undone.{name}").collect() for name in OUTPUT_NAMES] == [
        [(1,)]
    ] * 2
    changed = get_file_mtimes(tmp_path).items() ^ mtimes_before.items()
    assert {path.parent.name for path, _ in changed} == {"_releases"}
    unused = ("extra/edition-000001", "first/edition-000002", "second/edition-000002")
    assert dataset.unused_editions() == [f"{tmp_path}/{edition}" for edition in unused]
    assert read_release_ids(publish(dataset.folder, numbers(spark, 4)[0])) == [4, 1]
    assert read_release_ids(dataset.release(2)) == [2, 2]


def test_release_with_missing_edition_cannot_be_restored_or_served(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    for n in (1, 2):
        publish(dataset.folder, *numbers(spark, n), database="pruned")
    (tmp_path / "second" / "edition-000001").rename(tmp_path / "archived")
    with pytest.raises(FileNotFoundError, match="second/edition-000001"):
        restore(dataset, 1, "pruned")
    with pytest.raises(FileNotFoundError, match="second/edition-000001"):
        serve_tables(dataset, "pruned", number=1)
    assert (dataset.numbers(), spark.table("pruned.first").collect()) == (
        [1, 2],
        [(2,)],
    )


@pytest.mark.parametrize("partition_by", [None, "programme"])
def test_partially_deleted_edition_cannot_be_restored(spark, tmp_path, partition_by):
    def publish_release(programme, **options):
        df = spark.range(4, numPartitions=2).withColumn("programme", F.lit(programme))
        publish(str(tmp_path), Output("rows", df), partition_by=partition_by, **options)

    dataset = Dataset(spark, str(tmp_path))
    publish_release("north")
    publish_release("south", partitions=["south"])
    publish_release("west")
    # When partitioned, the second release still references the first release's files.
    first_folder = min(dataset.release(2).paths("rows").values())
    min(Path(first_folder).glob("part-*")).unlink()
    with pytest.raises(FileNotFoundError, match="has lost a part of"):
        restore(dataset, 2)
    assert dataset.numbers() == [1, 2, 3]


def test_manifest_without_sizes_supports_publish_and_restore(spark, tmp_path):
    publish(str(tmp_path), *numbers(spark, 1))
    dataset = Dataset(spark, str(tmp_path))
    manifest = dataset.manifests.entry(0)
    for output_metadata in manifest["outputs"].values():
        del output_metadata["sizes"]
    dataset.manifests.append(1, "2", manifest)
    assert read_release_ids(publish(dataset.folder, numbers(spark, 3)[0])) == [3, 1]
    assert read_release_ids(restore(dataset, 2, "unsized")) == [1, 1]


@pytest.mark.parametrize("n_refused", [0, 1, 3])
def test_publish_with_rejects_writes_separate_schemas_in_one_pass(
    spark, tmp_path, n_refused
):
    n_read = spark.sparkContext.accumulator(0)
    is_rejected = F.udf(lambda n: n_read.add(1) or n < n_refused, "boolean")
    df = spark.range(3, numPartitions=1).withColumn("refused", is_rejected("id"))
    release = publish_with_rejects(
        str(tmp_path),
        Output("kept", df),
        lambda rejected_df: Output("errors", rejected_df.toDF("culprit")),
    )
    valid_df, errors_df = (
        spark.read.parquet(release.path(name)) for name in ("kept", "errors")
    )
    assert (valid_df.columns, errors_df.columns, n_read.value) == (
        ["id"],
        ["culprit"],
        3,
    )
    assert (
        errors_df.collect() + valid_df.collect() == [(0,), (1,), (2,)]
        and errors_df.count() == n_refused
    )
    assert {str(path.parent) for path in tmp_path.rglob("part-*")} == set(
        map(release.path, release.outputs)
    )


def test_reports_changes_between_rollup_releases(land, tmp_path):
    landing = land(taxon_xml=[taxon(1), taxon(2), taxon(3)])

    def publish_rollup(number, *samples):
        (tmp_path / "in.jsonl").write_text(
            "\n".join(line(row)["line"] for row in samples)
        )
        return run_rollup(
            landing, str(tmp_path / "in.jsonl"), str(tmp_path), "out", release=number
        )

    old_release = publish_rollup(
        1, sample("S1", 1, sex="male"), sample("S2", 2), symbiont("Y", None)
    )
    new_release = publish_rollup(
        2, sample("S1", 1, sex="female"), sample("S2", 2), sample("S3", 3)
    )
    assert publish_rollup(1, sample("S4")) == old_release
    assert set(new_release.outputs) == {*RECORD_IDS, "quarantine"}
    assert sorted(
        find_changed_records(old_release, new_release, RECORD_IDS).collect()
    ) == [
        (DOCUMENTS, "1", "changed", 1, 1),
        (DOCUMENTS, "3", "added", 0, 1),
        ("specimens", "S1", "changed", 1, 1),
        ("specimens", "S3", "added", 0, 1),
        ("symbionts_errors", "Y", "removed", 1, 0),
    ]
    assert sorted(
        summarize_changes(old_release, new_release, RECORD_IDS).collect()
    ) == [
        (DOCUMENTS, 2, 3, 1, 0, 1, 0.0),
        ("specimens", 2, 3, 1, 0, 1, 0.0),
        ("symbionts_errors", 1, 0, 0, 1, 0, 1.0),
    ]


def test_release_exceeding_max_loss_is_rejected_and_later_overwritten(spark, tmp_path):
    def publish_release(start, stop):
        output = Output("rows", spark.range(start, stop, numPartitions=1))
        audit = RecordLossAudit({"rows": "id", "absent": "id"}, max_loss=0.2)
        return publish(str(tmp_path), output, database="audited", audit=audit)

    dataset = Dataset(spark, str(tmp_path))
    publish_release(0, 0)
    publish_release(0, 10)
    for start, stop, n_lost in ((0, 0, 10), (3, 99, 3)):
        with pytest.raises(
            ExcessiveLossError, match=f"3 would lose {n_lost} of 10 records of rows"
        ):
            publish_release(start, stop)
        assert (dataset.numbers(), spark.table("audited.rows").count()) == ([1, 2], 10)

    assert (
        publish_release(2, 11).number == 3 and spark.table("audited.rows").count() == 9
    )
    assert (
        dataset.unused_editions(keep=3) == []
        and len(list(tmp_path.rglob("part-*"))) == 3
    )
    with pytest.raises(ValueError, match="between 0 and 1"):
        RecordLossAudit({}, max_loss=20)
