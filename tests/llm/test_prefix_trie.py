"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from taxonloom.llm.digests import sha256_by_group
from taxonloom.llm.prefix_trie import build_prefix_trie
from taxonloom.llm.queries import trie_report

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def group_conversations(rows):
    conversations = defaultdict(list)
    normalized = [
        (c, t is not None, t or 0, role or "", text or "") for c, t, role, text in rows
    ]
    for conv_id, *_, role, text in sorted(
        row for row in normalized if row[0] is not None
    ):
        conversations[conv_id].append((role, text))
    return dict(conversations)


def brute_force(conversations):
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    parents = [node[:-1] for node in members if node]
    for node, conv_ids in members.items():
        subtree = [other for other in members if other[: len(node)] == node]
        yield (
            *(conv_ids[0], len(node), members[node[:-1]][0] if node else None),
            *(len(conv_ids), parents.count(node), len(set(subtree) - set(parents))),
            sum(
                (len(members[x]) - 1) * len(x[-1][1].encode().split())
                for x in subtree
                if x
            ),
            [
                conv_id
                for conv_id in conv_ids
                if len(conversations[conv_id]) == len(node)
            ],
        )


def reference_report(conversations):
    return sorted(
        (*node, hashlib.sha256(",".join(map(str, ending_ids)).encode()).hexdigest())
        for *node, ending_ids in brute_force(conversations)
    )


@pytest.fixture
def rows():
    rng = random.Random(3)
    turns = [
        ("user", "hello there"),
        ("user", "one two\tthree"),
        ("assistant", "hello there"),
    ]
    return [
        (conv_id, turn, *rng.choices(turns, [8, 1, 1])[0])
        for conv_id in rng.sample(range(-50, 500), 150)
        for turn in range(rng.randrange(1, 9))
    ]


@pytest.mark.parametrize(("segment_turns", "block_rows"), [(1, 1), (3, 7), (64, 20)])
def test_trie_is_correct_for_any_segment_and_block_size(
    frame, rows, segment_turns, block_rows
):
    conv_ids_df = frame("conv_id long", [(-99,), (900,), (rows[0][0],), (None,)])
    trie = build_prefix_trie(
        frame(TURNS_SCHEMA, rows), conv_ids_df, segment_turns, block_rows
    )
    endings = defaultdict(list)
    for row in trie.endings.sort("block").collect():
        assert 0 < len(row.ids) <= block_rows
        endings[row[:2]] += row.ids
    expected = brute_force(group_conversations(rows) | {-99: [], 900: []})
    assert sorted(
        (*node, endings[node[:2]]) for node in trie.nodes.collect()
    ) == sorted(expected)


def test_report_matches_brute_force_on_edge_cases(cluttered, rows):
    long_text = "word " * 300_000
    rows += [
        (1000, None, None, None),
        (1000, -5, "a", "b"),
        (1001, 0, "", ""),
        (None, 0, "a", "b"),
    ]
    rows += [(1002, 0, "u", text) for text in "zéaBa"] + [
        (1003, 1, "ab", ""),
        (1004, 1, "a", "b"),
    ]
    rows += [(1005, turn, "u", text) for turn, text in enumerate("Baazé")]
    rows += [
        (1006, 0, "u", long_text),
        (1007, 0, "u", long_text),
        (1008, 0, "u", long_text + "x"),
    ]
    report_df = trie_report(cluttered(TURNS_SCHEMA, rows))
    assert sorted(report_df.collect()) == reference_report(group_conversations(rows))
    assert [dtype for _, dtype in report_df.dtypes] == ["bigint"] * 7 + ["string"]


def test_drops_duplicate_and_prefix_conversations(cluttered, rows):
    rows += [(None, 0, "a", "b"), (1000, None, None, None), *[(1001, 0, "", "")] * 2]
    convs = group_conversations(rows)
    df = cluttered(TURNS_SCHEMA, rows)
    contained = {
        conv_id
        for conv_id, turns in convs.items()
        for other_id, other_turns in convs.items()
        if other_turns[: len(turns)] == turns
        and (len(other_turns) > len(turns) or other_id < conv_id)
    }
    deduped_df = build_prefix_trie(df, segment_turns=3).drop_contained(df)
    assert (
        1000 in contained
        and 10 < len(contained) < len(convs)
        and deduped_df.columns == df.columns
    )
    expected = Counter(row for row in df.collect() if row.conv_id not in contained)
    assert Counter(deduped_df.collect()) == expected


def test_empty_input_produces_no_nodes(cluttered):
    empty_df = cluttered(TURNS_SCHEMA, [])
    assert trie_report(empty_df).count() == 0
    assert build_prefix_trie(empty_df).drop_contained(empty_df).count() == 0


def test_long_conversations_branch_at_first_differing_turn(spark):
    turns_df = spark.range(60_000).selectExpr(
        "id % 2 AS conv_id",
        "id AS turn",
        "'user' AS role",
        "if(id = 40001, 'no', 'a b') AS text",
    )
    nodes_df = build_prefix_trie(turns_df).nodes
    assert sorted(nodes_df.filter("depth = 0 OR n_children <> 1").collect()) == [
        (0, 0, None, 2, 1, 2, 40_000),
        (0, 20_000, 0, 2, 2, 2, 2),
        (0, 30_000, 0, 1, 0, 1, 0),
        (1, 30_000, 1, 1, 0, 1, 0),
    ]


def test_sha256_by_group_hashes_all_chunks_in_order(spark):
    chunks_df = spark.range(30_000).selectExpr(
        "id", "id DIV 29999 AS key", "hex(id) AS text"
    )
    texts = [";".join(f"{i:X}" for i in range(29_999)), "752F"]
    expected = {
        key: hashlib.sha256(text.encode()).hexdigest() for key, text in enumerate(texts)
    }
    assert dict(sha256_by_group(chunks_df, ["key"], "id", ";").collect()) == expected
