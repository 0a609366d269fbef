"""Corrupt sample tables, including nested fields, without violating the feeds' guarantees."""

import random
from pathlib import Path
from typing import Any

import pyarrow.parquet as pq

from tests.builders import land_file

# Columns guaranteed to be non-null, by table.
NON_NULL_COLUMNS = {
    "study_registry": ("study_id", "programme", "project_name", "bucket_name"),
    "sample_archive": ("accession", "http_status"),
    "samples": ("line_id",),
    "sample_lines": ("line_id", "landed_at", "programme", "study_id"),
    "read_runs": ("row_id", "fetched_at", "study_id"),
    "assemblies": ("study_id",),
    "analyses": ("study_id",),
    "taxon_xml": ("tax_id",),
    "record_xml": ("accession",),
    "name_lookups": ("organism",),
    "api_pages": ("page_id", "fetched_at", "kind", "request"),
    "annotation_lines": ("file_name",),
}
_SURROGATE_KEYS = ("line_id", "row_id", "page_id")
_UNIQUE_KEY_TABLES = (
    "study_registry",
    "sample_archive",
    "taxon_xml",
    "record_xml",
    "name_lookups",
)


def write_corrupted_copy(
    source: Path, target: Path, rate: float = 0.01, seed: int = 1
) -> None:
    """Copy each table as two files, adding nulls, empty values and duplicates based on ``rate``."""
    rng = random.Random(seed)

    def corrupt_value(value: Any) -> Any:
        random_value = rng.random()
        if isinstance(value, tuple):
            return value[0], corrupt_value(value[1])
        if random_value < rate:
            return None
        if random_value < 1.5 * rate and isinstance(value, str | list):
            return value[:0]
        if isinstance(value, dict):
            return {name: corrupt_value(field) for name, field in value.items()}
        return list(map(corrupt_value, value)) if isinstance(value, list) else value

    for table, non_null_cols in NON_NULL_COLUMNS.items():
        rows = pq.read_table(source / f"{table}.parquet").to_pylist()
        if table not in _UNIQUE_KEY_TABLES:
            for row in rng.sample(rows, int(len(rows) * rate * 3)):
                rows.append(
                    row | {name: -row[name] for name in _SURROGATE_KEYS if name in row}
                )
        corrupted_rows = [
            {
                name: value if name in non_null_cols else corrupt_value(value)
                for name, value in row.items()
            }
            for row in rows
        ]
        rng.shuffle(corrupted_rows)
        land_file(target, table, corrupted_rows[::2])
        land_file(target, table, corrupted_rows[1::2])
