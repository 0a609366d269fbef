"""Lookup services that fetch one key per request."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from http import HTTPStatus
from typing import Any, Protocol
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow.parquet as pq

from taxonloom.files import get_task_file_system

Response = tuple[int, str | None]
Fetch = Callable[[Any], Response]

# Like 5xx errors, these statuses indicate a transient failure rather than a final response.
_RETRYABLE_STATUSES = (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)


class LookupService(Protocol):
    """Interface for services queried from executors. Implementations must be picklable."""

    def connect(self, keys: Sequence[Any]) -> Fetch:
        """Prepare for a batch of keys and return a function mapping a key to (status, body).

        Any response from that function is final. Calls that raise may be retried.
        """


@dataclass(frozen=True)
class HttpService:
    """Lookup service backed by an HTTP endpoint. ``url_template`` has a ``{key}`` placeholder."""

    url_template: str
    timeout_seconds: float = 60

    def connect(self, keys: Sequence[Any]) -> Fetch:
        """Return the fetch function. Requests are independent, so no setup is needed."""
        return self._get

    def _get(self, key: Any) -> Response:
        url = self.url_template.format(key=quote(str(key), safe=""))
        try:
            with urlopen(url, timeout=self.timeout_seconds) as response:
                return response.status, response.read().decode()
        except HTTPError as error:
            if (
                error.code in _RETRYABLE_STATUSES
                or error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
            ):
                raise
            return error.code, None


@dataclass(frozen=True)
class SnapshotService:
    """Replays responses from a Parquet snapshot, where a null body marks a failed request.

    ``stored_key`` maps a request key to the corresponding key in the snapshot.
    """

    path: str
    key_column: str
    body_column: str
    stored_key: Callable[[Any], Any] = str

    def connect(self, keys: Sequence[Any]) -> Fetch:
        """Load only the responses for ``keys`` and return the fetch function."""
        rows = _read_snapshot_rows(
            self.path, self.key_column, list(map(self.stored_key, keys))
        )
        bodies = {key: row[self.body_column] for key, row in rows.items()}

        def fetch(request_key: Any) -> Response:
            key = self.stored_key(request_key)
            if key not in bodies:
                return HTTPStatus.NOT_FOUND, None
            if bodies[key] is None:
                raise ConnectionError(f"the service gave no answer for {key}")
            return HTTPStatus.OK, bodies[key]

        return fetch


@dataclass(frozen=True)
class ArchiveSnapshotService:
    """Replays the sample service from a Parquet table with the ``sample_archive`` schema."""

    path: str

    def connect(self, keys: Sequence[Any]) -> Fetch:
        """Load only the samples for the given accessions and return the fetch function."""
        rows = _read_snapshot_rows(self.path, "accession", keys)

        def fetch(accession: str) -> Response:
            status = (
                rows[accession]["http_status"]
                if accession in rows
                else HTTPStatus.NOT_FOUND
            )
            return status, (
                _sample_to_json(rows[accession]) if status == HTTPStatus.OK else None
            )

        return fetch


def _read_snapshot_rows(path: str, column: str, keys: Sequence[Any]) -> dict[Any, dict]:
    """Return the rows matching ``keys``, by key. The range filters enable row group pruning."""
    filters = [
        (column, ">=", min(keys)),
        (column, "<=", max(keys)),
        (column, "in", keys),
    ]
    file_system, path = get_task_file_system(path)
    snapshot = pq.read_table(path, filesystem=file_system, filters=filters)
    return {row[column]: row for row in snapshot.to_pylist()}


def _sample_to_json(row: dict) -> str:
    def to_api_entry(entry: dict) -> dict:
        return dict(zip(("text", "unit", "ontologyTerms"), entry.values()))

    attributes = {
        name: entries and [entry and to_api_entry(entry) for entry in entries]
        for name, entries in row["characteristics"] or ()
    }
    sample = {
        "accession": row["accession"],
        "taxId": row["tax_id"],
        "release": row["released_at"] and f"{row['released_at']:%Y-%m-%dT%H:%M:%S.%fZ}",
        "characteristics": None if row["characteristics"] is None else attributes,
        "relationships": row["relationships"],
    }
    return json.dumps(sample)
