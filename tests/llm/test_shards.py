"""Tests for the min-cost flow solver and the document resharding built on it."""

import random
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from taxonloom.files import CommitLog
from taxonloom.llm.shards import ShardSet
from taxonloom.llm.transfers import Arc, min_cost_flow, plan_transfers

LINKS = st.tuples(st.integers(0, 3), st.integers(0, 3))
ARCS = st.builds(Arc, st.integers(0, 2), st.integers(0, 5))
SIZES = st.lists(st.integers(0, 50), min_size=1, max_size=8)


@pytest.fixture
def stored(spark, documents, tmp_path):
    def write_shards(*shards):
        for shard_id, rows in enumerate(shards):
            shard_df = (
                documents(rows).withColumn("_metadata", F.lit("extra")).coalesce(1)
            )
            shard_df.write.parquet(str(tmp_path / f"draft{shard_id}"))
            (tmp_path / "old table").mkdir(exist_ok=True)
            (part_file,) = tmp_path.glob(f"draft{shard_id}/part-*")
            part_file.rename(tmp_path / "old table" / f"{shard_id} [é%].parquet")
        return ShardSet.of_table(spark, str(tmp_path / "old table"))

    return write_shards


def check_and_get_documents(shards):
    """Validate each shard's slots and recorded size, then return its documents in slot order."""
    rows = shards.read().sort("slot").collect()
    groups = [
        [row for row in rows if row.shard == shard]
        for shard in range(len(shards.sizes))
    ]
    assert [[row.slot for row in group] for group in groups] == [
        [*range(len(group))] for group in groups
    ]
    assert [sum(size_of(row.document) for row in group) for group in groups] == list(
        shards.sizes
    )
    assert sum(map(len, groups)) == len(rows)
    return [[row.document for row in group] for group in groups]


def size_of(document):
    return len((document.text or "").encode()) + 8


@settings(database=None, deadline=None, max_examples=200)
@given(st.dictionaries(LINKS, ARCS, min_size=5, max_size=8))
def test_finds_min_cost_max_flow(arcs):
    def score_flows(flows):
        net_inflow = Counter()
        for (tail, head), flow in zip(arcs, flows):
            net_inflow.update({head: flow})
            net_inflow.subtract({tail: flow})
        cost = sum(arc.cost * flow for arc, flow in zip(arcs.values(), flows))
        return net_inflow[1] == net_inflow[2] == 0, net_inflow[3], -cost

    candidates = list(product(*(range(arc.capacity + 1) for arc in arcs.values())))
    actual = tuple(min_cost_flow(arcs, 0, 3).values())
    assert actual in candidates and score_flows(actual) == max(
        map(score_flows, candidates)
    )


def test_reroutes_cheapest_path_when_it_blocks_max_flow():
    costs = {"sa": 0, "ab": 0, "bt": 0, "sb": 5, "at": 5}
    flows = min_cost_flow(
        {tuple(edge): Arc(1, cost) for edge, cost in costs.items()}, "s", "t"
    )
    assert list(flows.values()) == [1, 0, 1, 1, 1]


@settings(database=None, deadline=None, max_examples=300)
@given(SIZES, SIZES, st.integers(1, 3))
def test_transfers_move_only_excess_and_minimize_cross_site_bytes(
    sizes, capacities, n_sites
):
    capacities[0] += max(0, sum(sizes) - sum(capacities))
    transfers = plan_transfers(
        sizes, capacities, {shard: str(shard % n_sites) for shard in range(8)}
    )
    excess = Counter(dict(enumerate(sizes)))
    excess.subtract(dict(enumerate(capacities)))
    site_excess = [
        sum(excess[shard] for shard in range(site, 8, n_sites))
        for site in range(n_sites)
    ]
    assert sum(transfer.n_bytes for transfer in transfers) == (+excess).total()
    cross_site = sum(
        n_bytes for source, target, n_bytes in transfers if (source - target) % n_sites
    )
    assert cross_site == sum(max(0, excess_bytes) for excess_bytes in site_excess)
    for source, target, n_bytes in transfers:
        excess.update({source: -n_bytes, target: n_bytes})
    assert not +excess


def test_plan_uses_few_transfers_at_scale_and_rejects_insufficient_capacity():
    assert len(plan_transfers([1100] * 10_000, [1000] * 11_000)) == 10_000
    with pytest.raises(ValueError, match="must hold 10 bytes"):
        plan_transfers([10], [4, 5])


def test_resharding_rewrites_only_files_that_lose_rows(spark, stored, tmp_path):
    rng = random.Random(8)
    output_dir = str(tmp_path / "new")
    shards = stored(
        *([(i, "é" * rng.randrange(99)) for i in range(n)] for n in (300, 20, 150))
    )
    for n_shards in (5, 6, 2):
        before, capacities = check_and_get_documents(shards), shards.even_capacities(
            n_shards
        )
        old_shards, shards = shards, shards.reshard(capacities, output_dir)
        after, max_doc_size = check_and_get_documents(shards), max(
            map(size_of, sum(before, []))
        )
        assert Counter(sum(after, [])) == Counter(sum(before, []))
        assert all(
            abs(a - b) <= max_doc_size
            for a, b in zip(shards.sizes, capacities, strict=True)
        )

        sources = {transfer.source for transfer in shards.transfers}
        min_bytes_moved = sum(old_shards.sizes) - sum(
            map(min, old_shards.sizes, capacities)
        )
        assert (
            abs(sum(t.n_bytes for t in shards.transfers) - min_bytes_moved)
            <= max_doc_size / 2
        )
        assert {file for file in old_shards.files if file.shard not in sources} <= set(
            shards.files
        )
        assert all(a[: len(b)] == b[: len(a)] for a, b in zip(before, after))
    assert (
        ShardSet.load(spark, output_dir) == shards
        and check_and_get_documents(old_shards) == before
    )
    assert shards.reshard([*shards.sizes, 9], output_dir).files == shards.files


def test_resharding_preserves_edge_case_rows_and_distributes_duplicates(
    stored, tmp_path
):
    rows = [(None, None), (1, ""), (2, "long " * 300_000), *[(3, "copy " * 500)] * 3000]
    shards = stored(rows)
    after = check_and_get_documents(
        shards.reshard(shards.even_capacities(9), str(tmp_path / "new"))
    )
    assert Counter(sum(after, [])) == Counter(check_and_get_documents(shards)[0])
    assert (
        max(map(len, after)) <= 400
        and after[0][0]["_metadata"] == after[0][0].shard == "extra"
    )


def test_read_shard_prunes_files_outside_slot_range(stored, tmp_path):
    old_shards = stored(
        *([(10 * shard + i, "text") for i in range(10)] for shard in range(3))
    )
    shards = old_shards.reshard(old_shards.even_capacities(2), str(tmp_path / "new"))
    documents = check_and_get_documents(shards)[1]
    n_files = {
        (0, None): 2,
        (2, 10): 1,
        (10, None): 1,
        (9, 11): 2,
        (12, 99): 1,
        (15, None): 0,
    }
    for (start, stop), expected in n_files.items():
        slice_df = shards.read_shard(1, start, stop)
        assert [row.document for row in slice_df.sort("slot").collect()] == documents[
            start:stop
        ]
        assert len(slice_df.inputFiles()) == expected
    with pytest.raises(IndexError, match="no shard 2"):
        shards.read_shard(2)


def test_empty_input_produces_empty_shards(stored, tmp_path):
    shards = stored([])
    assert check_and_get_documents(
        shards.reshard(shards.even_capacities(3), str(tmp_path / "new"))
    ) == [[], [], []]


def test_failed_reshard_commits_nothing_and_can_be_retried(
    spark, stored, tmp_path, monkeypatch
):
    shards = stored([(1, "a"), (2, "b")])
    output_dir = str(tmp_path / "new")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CommitLog, "append", lambda *args: 1 / 0)
        shards.reshard([9, 9], output_dir)
    with pytest.raises(FileNotFoundError):
        ShardSet.load(spark, output_dir)
    assert list(
        map(len, check_and_get_documents(shards.reshard([9, 9], output_dir)))
    ) == [1, 1]


def test_rejects_hive_partitioned_table(spark, documents, tmp_path):
    documents([(1, "a", "en")]).write.parquet(
        str(tmp_path / "table"), partitionBy="lang"
    )
    with pytest.raises(ValueError, match="lack some"):
        ShardSet.of_table(spark, str(tmp_path / "table"))
