"""Tests for loading genome annotations. The malformed attribute strings are synthetic."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from taxonloom.analytics import genes
from taxonloom.operators.annotations import annotation_rows
from taxonloom.plans.loads import load_annotations
from taxonloom.schemas import ANNOTATION_KEYS, ANNOTATIONS
from taxonloom.sources.annotation_files import (
    filter_annotation_lines,
    read_annotation_files,
)
from tests.comparing import collect_by_key


@pytest.fixture
def infos():
    rng = random.Random(11)
    tokens = [
        "tag",
        "gene_id",
        "exon_id",
        "Tag",
        '"tag"',
        "note",
        '"a"',
        '""',
        'b"c',
        "µ",
        "a=b",
    ]
    separators = (
        [" "] * 6 + ["; "] * 5 + [";", " ;", "  ", "\t", "\n", " ", " ", "\u0085"]
    )
    malformed = [
        "".join(
            rng.choice(tokens) + rng.choice(separators) for _ in range(rng.randrange(9))
        )
        for _ in range(1500)
    ]
    well_formed = [
        " ".join(f"{rng.choice(tokens)} {rng.choice(tokens)};" for _ in range(4))
        for _ in range(300)
    ]
    return [
        *malformed,
        *well_formed,
        'tag "x"; ' * 20_000 + 'gene_id "last";',
        "tag x",
        None,
    ]


@pytest.fixture
def lines(frame, infos):
    rows = [(str(i), "gene", info, "annotations.jsonl") for i, info in enumerate(infos)]
    return filter_annotation_lines(frame("annotation_lines", rows))


def tokenize_info(info):
    return [item.split() for item in (info or "").split(";")]


def test_attributes_use_last_valid_key_value_pair(lines, infos):
    loaded = collect_by_key(annotation_rows(lines), "accession")
    for i, info in enumerate(infos):
        values = {
            item[0]: item[1].replace('"', "")
            for item in tokenize_info(info)
            if len(item) == 2
        }
        assert loaded[str(i)][2:] == tuple(map(values.get, ANNOTATION_KEYS)), repr(info)


def test_every_item_is_loaded_or_counted_as_dropped(lines, infos):
    expected = Counter()
    for i, info in enumerate(infos):
        seen = set()
        for key, *value_tokens in filter(None, reversed(tokenize_info(info))):
            attribute = key if key in ANNOTATION_KEYS else "other"
            if len(value_tokens) != 1:
                expected[str(i), attribute, "token_count"] += 1
            elif attribute == "other":
                expected[str(i), attribute, "unknown_key"] += 1
            elif key in seen:
                expected[str(i), attribute, "overwritten"] += 1
            else:
                seen.add(key)
    dropped_counts = genes.count_dropped_items(lines).collect()
    assert {row[:3]: row.n_items for row in dropped_counts} == expected
    assert {row.n_lines for row in dropped_counts} == {1}


def test_load_reads_matching_files_and_quarantines_invalid_lines(spark, tmp_path):
    valid_line = json.dumps(
        {"accession": "A1", "record_type": "gene", "info": 'gene_id "g";'}
    )
    files = {
        "annotations_1.jsonl": [valid_line, valid_line[:30], '{"info": "tag x"}'],
        "annotations.jsonl": [valid_line, f"[{valid_line}]", valid_line + " x"],
        "old_annotations.jsonl": [valid_line],
        "annotations_2.jsonl.tmp": [valid_line],
    }
    for name, content in files.items():
        (tmp_path / name).write_text("\n".join(content))
    for _ in range(2):
        release = load_annotations(spark, str(tmp_path), str(tmp_path), "genomes")

    annotations_df = spark.read.parquet(release.path("annotations"))
    assert annotations_df.columns == ANNOTATIONS.names
    assert annotations_df.select("accession", "gene_id").collect() == [("A1", "g")] * 2
    quarantine_df = spark.read.parquet(release.path("annotations_quarantine"))
    assert quarantine_df.columns == ["stage", "key", "reason", "payload"]
    assert sorted(quarantine_df.select("key", "reason", "payload").collect()) == [
        (f"file:{tmp_path}/annotations.jsonl", "malformed", f"[{valid_line}]"),
        (f"file:{tmp_path}/annotations.jsonl", "malformed", valid_line + " x"),
        (f"file:{tmp_path}/annotations_1.jsonl", "malformed", valid_line[:30]),
        (f"file:{tmp_path}/annotations_1.jsonl", "no_accession", '{"info":"tag x"}'),
    ]


def test_load_reads_input_once(spark, tmp_path, monkeypatch):
    (tmp_path / "annotations.jsonl").write_text('{"accession": "A1"}\n{}')
    n_read = spark.sparkContext.accumulator(0)
    count_row_udf = F.udf(lambda: not n_read.add(1), "boolean").asNondeterministic()
    lines_df = read_annotation_files(spark, str(tmp_path)).filter(count_row_udf())
    monkeypatch.setattr(
        "taxonloom.plans.loads.read_annotation_files", lambda *args: lines_df
    )
    load_annotations(spark, str(tmp_path), str(tmp_path), "genomes")
    assert n_read.value == 2


def features(frame, *rows):
    columns = ("record_type", "gene_id", "transcript_id", "exon_number", "exon_id")
    return frame(
        ANNOTATIONS.simpleString(),
        [dict(zip(columns, row), accession="A") for row in rows],
    )


def test_nest_genes_sorts_exons_by_number_and_selects_longest_transcript(frame):
    features_df = features(
        frame,
        ("exon", "g", "t2", "10", "late"),
        ("exon", "g", "t2", "9", "early"),
        ("exon", "g", "t2", "9", "early"),
        ("exon", "g", "t2", "x", "unnumbered"),
        ("CDS", "g", "t1", "1", "not an exon"),
        ("gene", "bare", ""),
    )
    gene_models = collect_by_key(genes.nest_genes(features_df), "gene_id")
    assert gene_models["g"][-2:] == (
        "t2",
        [("t1", None, []), ("t2", None, ["early", "late"])],
    )
    assert gene_models["bare"][-2:] == (None, [])


def test_reports_all_transcript_errors(frame):
    features_df = features(
        frame,
        ("gene", "g"),
        *[
            ("transcript", "g", name)
            for name in ("sound", "gap", "zero", "twice", "twice")
        ],
        *[("exon", "g", "sound", number) for number in ("1", "2", "02")],
        *[("exon", "g", "gap", number) for number in ("1", "3")],
        *[("exon", "g", "zero", number) for number in ("0", "2")],
        ("exon", "other", "twice", "1"),
        ("CDS", "", "stray"),
    )
    assert sorted(
        genes.find_transcript_errors(features_df).drop("accession").collect()
    ) == [
        ("gap", "exon_numbers"),
        ("stray", "no_exons"),
        ("stray", "no_gene_line"),
        ("stray", "no_transcript_line"),
        ("twice", "repeated_transcript_line"),
        ("twice", "several_genes"),
        ("zero", "exon_numbers"),
    ]
