"""Tests for profiling raw JSON payloads. Inputs are synthetic, some intentionally malformed."""

from pyspark.sql import functions as F

from taxonloom.analytics.payloads import profile_fields
from tests.builders import day

PAYLOADS_SCHEMA = "source STRING, payload STRING, seen_at TIMESTAMP"


def get_profile_counts(frame, *payloads):
    profile = profile_fields(
        frame(PAYLOADS_SCHEMA, [("feed", text, day(0)) for text in payloads])
    )
    return {(row.path, row.json_type): row.n_values for row in profile.collect()}


def test_counts_values_by_path_and_keeps_last_duplicate_key(frame):
    text = r"""{"a": {"gone": 1}, "a": [1, 2.5e999, [true], null], "A \u00e9": "{\"x\": 1}",
                "characteristics": {"sex": [{"text": ""}], "tolid": []}, "\ud800": 0}"""
    assert get_profile_counts(frame, text) == {
        ("$", "object"): 1,
        ("$.a", "array"): 1,
        ("$.a[]", "number"): 2,
        ("$.a[]", "array"): 1,
        ("$.a[]", "null"): 1,
        ("$.a[][]", "boolean"): 1,
        ("$.A é", "string"): 1,
        ("$.characteristics", "object"): 1,
        ("$.characteristics.*", "array"): 2,
        ("$.characteristics.*[]", "object"): 1,
        ("$.characteristics.*[].text", "string"): 1,
        ("$.\ufffd", "number"): 1,
    }


def test_payload_must_be_single_valid_json_value(frame):
    malformed = [
        None,
        "",
        " ",
        "{} {}",
        '{"a": 1,}',
        "{'a': 1}",
        "NaN",
        "[01]",
        '"\t"',
        '{"a": ',
    ]
    assert get_profile_counts(frame, *malformed, " null\n", "9" * 5000) == {
        ("$", "malformed"): len(malformed),
        ("$", "null"): 1,
        ("$", "number"): 1,
    }
    assert get_profile_counts(frame) == {}


def test_profiles_deeply_nested_values(frame):
    assert (
        get_profile_counts(frame, "[" * 1500 + "1" + "]" * 1500)[
            "$" + "[]" * 1500, "number"
        ]
        == 1
    )


def test_type_drift_reports_first_and_last_seen_per_type(frame):
    payloads = {3: '["1", "2"]', 1: "[1]", 9: '["3"]', 2: "[2, 3]"}
    input_rows = [("feed", text, day(n)) for n, text in payloads.items()]
    profile = profile_fields(frame(PAYLOADS_SCHEMA, input_rows))
    time_cols = map(F.unix_seconds, ("first_seen", "last_seen"))
    df = profile.filter("path = '$[]'").select(
        "json_type", "n_values", "n_payloads", *time_cols
    )
    assert sorted(df.collect()) == [
        ("number", 3, 2, day(1).timestamp(), day(2).timestamp()),
        ("string", 3, 2, day(3).timestamp(), day(9).timestamp()),
    ]
