"""Builders for small test input rows. All accessions, names and places are fictional."""

import json
import uuid
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from taxonloom import vocabulary as v
from taxonloom.schemas import LANDED_TABLES

HOST_CHECKLIST = "ERC000053"
METAGENOME_CHECKLIST = "CHK_META"

_ATTRIBUTE_NAMES = {
    "checklist": v.CHECKLIST,
    "symbiont": v.SYMBIONT_FLAG,
    "symbiont_of": v.SYMBIONT_OF,
    "derived_from": v.DERIVED_FROM,
    "project": v.PROJECT_NAME,
    "organism": v.ORGANISM,
    "sex": v.SEX,
    "tolid": v.TOLID,
    "lat": v.LATITUDE,
    "lon": v.LONGITUDE,
    "note": "note",
}
_ids = count(1)


def day(number: float) -> datetime:
    """Return the UTC timestamp ``number`` days after the start of 2024."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=number)


def sample(accession: str | None, tax_id: int | None = 1, **fields: Any) -> dict:
    """Build a ``samples`` or ``sample_archive`` row, which is a specimen by default.

    Pass each attribute as a string, a list of entries, or None to omit it.
    """
    fields = {"checklist": HOST_CHECKLIST, **fields}
    attributes = {
        name: fields.pop(key) for key, name in _ATTRIBUTE_NAMES.items() if key in fields
    }
    characteristics = {
        name: [{"text": value}] if isinstance(value, str) else value
        for name, value in attributes.items()
        if value is not None
    }
    row = {
        "line_id": next(_ids),
        "accession": accession,
        "tax_id": tax_id,
        "http_status": 200,
    }
    return {**row, "characteristics": characteristics, **fields}


def symbiont(accession: str, host: str | None, tax_id: int = 70, **fields: Any) -> dict:
    """Build a symbiont sample that references ``host``."""
    return sample(accession, tax_id, symbiont="Y", symbiont_of=host, **fields)


def metagenome(
    accession: str, source: str | None, tax_id: int = 80, **fields: Any
) -> dict:
    """Build a metagenome sample derived from ``source``."""
    return sample(
        accession, tax_id, checklist=METAGENOME_CHECKLIST, derived_from=source, **fields
    )


def as_json(row: dict) -> dict:
    """Convert a ``sample`` row to the sample service's response format."""
    passthrough_keys = (
        "accession",
        "characteristics",
        "project_name",
        "experiments",
        "assemblies",
        "analyses",
    )
    updated_at = row.get("updated_at")
    return {
        **{key: row[key] for key in passthrough_keys if key in row},
        "taxId": row["tax_id"],
        "update": updated_at and f"{updated_at:%Y-%m-%dT%H:%M:%SZ}",
    }


def line(content: dict | str | None, **fields: Any) -> dict:
    """Build a ``sample_lines`` row from a ``sample`` row or raw text."""
    text = json.dumps(as_json(content)) if isinstance(content, dict) else content
    row = {
        "line_id": next(_ids),
        "programme": "north",
        "study_id": "ST1",
        "landed_at": day(0),
    }
    return {**row, "line": text, **fields}


def run(accession: str | None, of_sample: str | None = "S1", **fields: Any) -> dict:
    """Build a ``read_runs`` row."""
    row = {"row_id": next(_ids), "study_id": "ST1", "fetched_at": day(0)}
    return {**row, "run_accession": accession, "sample_accession": of_sample, **fields}


def runs(*accessions: str) -> list[dict]:
    """Build the entries of a sample's ``experiments`` array."""
    return [{"run_accession": accession} for accession in accessions]


def page(kind: str, request: str, body: Any) -> dict:
    """Build an ``api_pages`` row, serializing ``body`` to JSON unless it is a string or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    row = {"page_id": next(_ids), "fetched_at": day(0)}
    return {**row, "kind": kind, "request": request, "body": text}


def listing(tag: str, *samples: dict) -> dict:
    """Build an API page that lists ``sample`` rows under a project tag."""
    return page("samples", tag, {"_embedded": {"samples": list(map(as_json, samples))}})


def study(study_id: str, project_name: str, programme: str = "north") -> dict:
    """Build a ``study_registry`` row."""
    fields = {
        "programme": programme,
        "project_name": project_name,
        "bucket_name": programme,
    }
    return {"study_id": study_id, **fields}


def taxon(tax_id: int, **names_by_rank: str) -> dict:
    """Build a ``taxon_xml`` row with one ancestor per ``rank=name``, using the name as its ID."""
    ancestors = "".join(
        f'<taxon rank="{rank}" scientificName="{name}" taxId="{name}"/>'
        for rank, name in names_by_rank.items()
    )
    return {
        "tax_id": tax_id,
        "xml": f"<SET><taxon><lineage>{ancestors}</lineage></taxon></SET>",
    }


def land_file(folder: Path, table_name: str, rows: list[dict]) -> None:
    """Append ``rows`` to a landed table as a single Parquet file."""
    path = folder / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(LANDED_TABLES[table_name]))
    pq.write_table(arrow_table, path / f"{uuid.uuid4().hex}.parquet")


def read_json_lines(folder: Path | str) -> list[dict]:
    """Recursively read the JSON lines from all Spark part files under ``folder``."""
    texts = (path.read_text() for path in Path(folder).rglob("part-*"))
    return [
        json.loads(text_line)
        for text in texts
        for text_line in text.split("\n")
        if text_line
    ]
