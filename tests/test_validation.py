"""Tests for required-field validation, including nested structs and arrays."""

import pytest
from pyspark.errors import SparkRuntimeException

from taxonloom.operators.validation import check_required, enforce_schema
from taxonloom.schemas import optional, record, repeated, required
from tests.comparing import collect_by_key

LEAF_SCHEMA = record(required("id"), "note")
SCHEMA = record(
    "name",
    required("title"),
    optional("extra", LEAF_SCHEMA),
    repeated("branches", record(required("id"), repeated("leaves", LEAF_SCHEMA))),
)


def test_check_required_reports_paths_and_counts_of_missing_values(frame):
    rows = [
        {"name": "sound", "title": "", "branches": [{"id": "b", "leaves": []}]},
        {"name": "no lists", "title": "t"},
        {"name": "top", "extra": {"note": "n"}},
        {
            "name": "deep",
            "title": "t",
            "branches": [None, {"id": "b", "leaves": [{}, None, {}]}],
        },
    ]
    results = collect_by_key(
        check_required(frame(SCHEMA.simpleString(), rows), SCHEMA), "name"
    )
    assert {
        name: (row.failed_paths, row.n_failures) for name, row in results.items()
    } == {
        "sound": ([], 0),
        "no lists": ([], 0),
        "top": (["extra.id", "title"], 2),
        "deep": (["branches.id", "branches.leaves.id"], 4),
    }
    assert results["sound"].error_message is None
    assert results["top"].error_message == "missing required values: extra.id, title"


def test_enforce_schema_raises_on_missing_required_value(frame):
    assert (
        enforce_schema(frame(SCHEMA.simpleString(), [{"title": "t"}]), SCHEMA)
        .first()
        .title
        == "t"
    )
    with pytest.raises(SparkRuntimeException, match="missing required values: title"):
        enforce_schema(frame(SCHEMA.simpleString(), [{"name": "n"}]), SCHEMA).collect()
