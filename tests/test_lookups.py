"""Test service lookups: retries, rate limits, failure recovery, host chains and rollup inputs."""

import io
import time
from collections import Counter
from dataclasses import dataclass, replace
from pathlib import Path
from urllib.error import HTTPError

import pytest
from pyspark.errors import PySparkException

from taxonloom import files
from taxonloom.plans.host_chains import fetch_host_chains
from taxonloom.plans.lookup_table import build_lookup_table
from taxonloom.plans.rollup import RECORD_IDS, run_rollup
from taxonloom.plans.rollup_answers import (
    REQUESTS,
    RollupServices,
    land_rollup_responses,
)
from taxonloom.sinks.bucketed_table import BucketedTable
from taxonloom.sources import callers, lookup_services
from taxonloom.sources.callers import ServiceClient, RequestPolicy, fetch_responses
from taxonloom.sources.landing import Landing, filter_readable_samples
from taxonloom.sources.lookup_services import ArchiveSnapshotService, SnapshotService
from tests.builders import day, line, metagenome, sample, symbiont, taxon

NO_BACKOFF_POLICY = RequestPolicy(callers=2, first_pause_seconds=0)
RETRY_FAILED_POLICY = replace(NO_BACKOFF_POLICY, retry_failed=True)


@pytest.fixture
def logged(tmp_path):
    """Return a fake service class that logs requests to a file and can simulate timeouts."""

    @dataclass
    class LoggingService:
        name: str
        service: lookup_services.LookupService | None = None
        n_timeouts: int = 0
        down_after: float = float("inf")

        def connect(self, keys):
            respond = (
                self.service.connect(keys)
                if self.service
                else lambda n: (200, str(60 // n))
            )

            def fetch(key):
                with (tmp_path / f"{self.name}.log").open("a") as log:
                    log.write(f"{time.time()} {key}\n")
                attempts = self.asked()
                if (
                    attempts[str(key)] <= self.n_timeouts
                    or attempts.total() > self.down_after
                ):
                    raise TimeoutError(key)
                return respond(key)

            return fetch

        def requests(self):
            logs = (path.read_text() for path in tmp_path.glob(f"{self.name}.log"))
            return [
                entry.partition(" ")[::2] for log in logs for entry in log.splitlines()
            ]

        def asked(self):
            return Counter(key for _, key in self.requests())

    return LoggingService


def test_retries_timeouts_with_exponential_backoff_but_not_responses(monkeypatch):
    delays = []
    n_failures = {"once": 1, "always": 99, "refused": 0}
    monkeypatch.setattr(callers.time, "sleep", delays.append)

    def fetch(key):
        n_failures[key] -= 1
        if n_failures[key] >= 0:
            raise TimeoutError(key)
        return (403, None) if key == "refused" else (200, key)

    client = ServiceClient(RequestPolicy(first_pause_seconds=0.5, pause_growth=3), 0, 1)
    assert client.ask(fetch, list(n_failures)) == [
        (200, "once", 2),
        (500, None, 4),
        (403, None, 1),
    ]
    assert delays == [0.5, 1.5, 4.5] and n_failures == {
        "once": -1,
        "always": 95,
        "refused": -1,
    }


@pytest.mark.parametrize("setting", ["callers", "requests_per_second", "max_attempts"])
def test_request_policy_rejects_zero_limits(setting):
    with pytest.raises(ValueError):
        RequestPolicy(**{setting: 0})


def test_rate_limit_applies_across_clients_and_retries(spark, logged, tmp_path):
    service, rate = logged("paced", n_timeouts=1), 40
    policy = RequestPolicy(callers=4, requests_per_second=rate, first_pause_seconds=0)
    responses_df = build_lookup_table(
        spark.range(1, 31), service, str(tmp_path / "table"), policy
    )
    assert sorted(responses_df.collect()) == [
        (n, 200, str(60 // n), 2) for n in range(1, 31)
    ]
    times = sorted(float(timestamp) for timestamp, _ in service.requests())
    # Allow one extra request per task: waking late can push a request into the next second.
    assert all(
        end - start >= 1 for start, end in zip(times, times[rate + policy.callers :])
    )


def test_clients_use_distinct_time_slots(monkeypatch):
    delays = []
    monkeypatch.setattr(callers.time, "time", lambda: 1000.15)
    monkeypatch.setattr(callers.time, "sleep", delays.append)
    for index in range(4):
        ServiceClient(RequestPolicy(requests_per_second=10), index, 4).ask(
            lambda key: (200, ""), ["a"]
        )
    assert delays == pytest.approx([0.25, 0.35, 0.05, 0.15])


def test_aborted_lookup_resumes_with_missing_keys(frame, logged, tmp_path):
    keys_df = frame("key INT", [(key % 300,) for key in range(900)] + [(None,)])
    strict_policy = RequestPolicy(
        1, max_attempts=1, keys_per_commit=100, max_failures_per_commit=9
    )
    path = str(tmp_path / "table")
    for name in ("first", "second"):
        with pytest.raises(PySparkException, match="service is down"):
            build_lookup_table(
                keys_df, logged(name, down_after=150), path, strict_policy
            )
    for name in ("third", "fourth"):
        assert sorted(
            build_lookup_table(keys_df, logged(name), path, NO_BACKOFF_POLICY).collect()
        ) == [
            (0, 500, None, 1),
            *[(key, 200, str(60 // key), 1) for key in range(1, 300)],
        ]
    attempts = [logged(name).asked() for name in ("second", "third", "fourth")]
    assert attempts == [
        Counter(map(str, range(start, 300))) for start in (100, 200, 300)
    ]


def test_retries_only_failed_and_missing_keys_after_outage(spark, logged, tmp_path):
    path = str(tmp_path / "table")
    policy = RequestPolicy(1, max_attempts=1, keys_per_commit=5)
    outage_df = build_lookup_table(
        spark.range(1, 11), logged("outage", down_after=7), path, policy
    )
    strict_policy = replace(policy, max_failures_per_commit=1)
    with pytest.raises(PySparkException, match="service is down"):
        build_lookup_table(
            spark.range(1, 21), logged("stopped", down_after=4), path, strict_policy
        )

    for name in ("retry", "rerun"):
        responses_df = build_lookup_table(
            spark.range(1, 21), logged(name), path, RETRY_FAILED_POLICY
        )
        assert sorted(responses_df.collect()) == [
            (n, 200, str(60 // n), 1) for n in range(1, 21)
        ]
    assert logged("retry").asked() == Counter(map(str, [8, 9, 10, *range(15, 21)]))
    assert not logged("rerun").asked() and outage_df.filter("status = 500").count() == 3


def test_bucketed_table_can_be_replaced_with_empty_dataframe(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), spark.range(0).schema)
    table.append(spark.range(3))
    table.replace(spark.range(0))
    table.append(spark.range(7, 8))
    reopened = BucketedTable(spark, table.folder, table.schema)
    assert table.read().collect() == reopened.read().collect() == [(7,)]


def test_recomputed_task_does_not_repeat_requests(spark, logged, tmp_path):
    service = logged("repeated")
    responses_df = fetch_responses(
        spark.range(1, 300),
        service,
        NO_BACKOFF_POLICY,
        (tmp_path / "receipts").as_uri(),
    )
    assert responses_df.collect() == responses_df.select("*").collect()
    assert service.asked() == Counter(map(str, range(1, 300)))


def test_job_and_file_counts_do_not_grow_with_key_count(spark, logged, tmp_path):
    def count_jobs_and_files(n_keys):
        name = f"lookup of {n_keys}"
        policy = RequestPolicy(callers=2, keys_per_commit=5)
        spark.sparkContext.setJobGroup(name, "")
        build_lookup_table(
            spark.range(1, n_keys), logged(name), str(tmp_path / name), policy
        )
        spark.sparkContext.setJobGroup("", "")
        job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup(name)
        return len(job_ids), len(list((tmp_path / name).rglob("*.parquet")))

    assert count_jobs_and_files(10) == count_jobs_and_files(500)


def test_http_service_encodes_keys_and_raises_only_on_retryable_status(monkeypatch):
    def fake_urlopen(url, timeout):
        if url[-3:].isdigit():
            raise HTTPError(url, int(url[-3:]), "", {}, None)
        response = io.BytesIO(url.encode())
        response.status = 200
        return response

    monkeypatch.setattr(lookup_services, "urlopen", fake_urlopen)
    fetch = lookup_services.HttpService("https://names.example/{key}").connect([])
    assert fetch("a b/c") == (200, "https://names.example/a%20b%2Fc")
    assert fetch("404") == (404, None)
    for status in ("429", "503"):
        with pytest.raises(HTTPError):
            fetch(status)


def test_task_file_system_maps_s3a_to_s3_for_pyarrow(monkeypatch):
    monkeypatch.setattr(files, "FileSystem", type("Echo", (), {"from_uri": str}))
    assert files.get_task_file_system("s3a://bucket/a:b") == "s3://bucket/a:b"


def test_bucket_read_prunes_unrelated_batches_and_pages(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    table = BucketedTable(session, str(tmp_path), session.range(0).schema)
    table.append(session.range(400_000, numPartitions=1))
    assert table.append(session.range(0)) == 0
    for key in (-1, -2, 7):
        buckets = table.append(session.range(key, key + 1, numPartitions=1))

    pruned_df = BucketedTable(session, str(tmp_path), table.schema).read(buckets)
    assert pruned_df.collect().count((7,)) == len(pruned_df.inputFiles()) == 2
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert scan.metrics().apply("numOutputRows").value() < 45_000
    assert (table.n_batches, table.read().count()) == (4, 400_003)


def test_host_chains_are_fetched_once_and_readable_as_sample_archive(
    land, logged, tmp_path
):
    note = [{"text": "t", "unit": "u", "ontology_terms": ["o"]}, None]
    chain = [metagenome("M1", "M2"), metagenome("M2", "H"), metagenome("L", "L")]
    seeds = [
        symbiont("a", "M2"),
        symbiont("b", ""),
        metagenome("c", "M1"),
        metagenome("d", "L"),
    ]
    landing = land(
        samples=seeds,
        sample_archive=[
            *chain,
            sample("H", derived_from="above", note=note, released_at=day(1)),
        ],
    )
    service = logged("sample", ArchiveSnapshotService(landing.path("sample_archive")))
    for _ in range(2):
        fetched_df = fetch_host_chains(
            landing.read("samples"), service, str(tmp_path), policy=NO_BACKOFF_POLICY
        )
    depths = dict(fetched_df.select("accession", "depth").collect())
    assert depths == {"": 1, "M1": 1, "M2": 1, "L": 1, "H": 3}
    assert service.asked() == Counter(list(depths))
    landed_df = filter_readable_samples(
        Landing(landing.spark, str(tmp_path)).read("sample_archive")
    )
    assert sorted(landed_df.collect()) == sorted(
        landing.read("sample_archive").collect()
    )


def test_host_chain_resumes_when_failed_key_is_retried(land, logged, tmp_path):
    chain = [metagenome("M0", "M1"), metagenome("M1", "H"), sample("H")]
    landing = land(samples=chain[:1], sample_archive=chain)

    def fetch(service, policy):
        fetched_df = fetch_host_chains(
            landing.read("samples"), service, str(tmp_path), policy=policy
        )
        return sorted(fetched_df["depth", "accession", "http_status"].collect())

    assert fetch(logged("down", down_after=0), NO_BACKOFF_POLICY) == [(1, "M1", 500)]
    service = ArchiveSnapshotService(landing.path("sample_archive"))
    assert fetch(service, RETRY_FAILED_POLICY) == [(1, "M1", 200), (2, "H", 200)]


def test_host_chain_iteration_does_not_reread_earlier_batches(
    land, tmp_path, monkeypatch
):
    chain = [metagenome(f"M{i}", f"M{i + 1}") for i in range(6)]
    landing = land(samples=chain[:1], sample_archive=chain)
    batch_counts = []

    def spy_read(table, *buckets, original_read=BucketedTable.read):
        df = original_read(table, *buckets)
        batch_counts.append(len({Path(uri).parent for uri in df.inputFiles()}))
        return df

    monkeypatch.setattr(BucketedTable, "read", spy_read)
    service = ArchiveSnapshotService(landing.path("sample_archive"))
    fetched_df = fetch_host_chains(
        landing.read("samples"), service, str(tmp_path), policy=NO_BACKOFF_POLICY
    )
    assert sorted(fetched_df["accession", "depth"].collect()) == [
        (f"M{i}", i) for i in range(1, 7)
    ]
    assert max(batch_counts[:-2]) == 1 and batch_counts[-2:] == [6, 6]


def test_rollup_from_landed_responses_matches_rollup_from_full_tables(
    land, logged, tmp_path
):
    landing = land(
        sample_archive=[sample("S1"), metagenome("M0", "S1"), sample("unrelated")],
        taxon_xml=[taxon(1), taxon(9), {"tax_id": 3, "xml": None}],
        name_lookups=[
            {
                "organism": "Host",
                "match_body": "[{}]",
                "portal_body": '{"nbnatlas": "n"}',
            },
            {
                "organism": "Guest",
                "match_body": '[{"commonName": "guest"}]',
                "portal_body": "{}",
            },
        ],
    )
    samples = [
        *[sample("S1", 1, organism="Host")] * 2,
        sample("S2", 2, organism="Unplaced"),
        sample("S3", 3, organism=""),
        sample("S4", 9, organism="Misfiled", checklist="CHK_OTHER"),
        symbiont("Y", "S1", organism="Guest"),
        metagenome("M", "M0"),
    ]
    input_path = tmp_path / "in.jsonl"
    output_dir = str(tmp_path / "answers")
    input_path.write_text("\n".join(line(row)["line"] for row in samples))
    snapshot_services = {
        "sample": ArchiveSnapshotService(landing.path("sample_archive")),
        "taxonomy": SnapshotService(landing.path("taxon_xml"), "tax_id", "xml", int),
        "name": SnapshotService(landing.path("name_lookups"), "organism", "match_body"),
        "portal": SnapshotService(
            landing.path("name_lookups"), "organism", "portal_body"
        ),
    }
    services = RollupServices(
        *(logged(*item, n_timeouts=1) for item in snapshot_services.items())
    )
    for _ in range(2):
        policies = dict.fromkeys(snapshot_services, NO_BACKOFF_POLICY)
        release = land_rollup_responses(
            landing.spark, str(input_path), services, output_dir, policies
        )

    requests = sorted(release.read(REQUESTS).collect())
    assert requests == [
        ("name", "Guest", 200, 2),
        ("name", "Host", 200, 2),
        ("name", "Unplaced", 404, 2),
        ("portal", "Host", 200, 2),
        ("sample", "M0", 200, 2),
        ("sample", "S1", 200, 2),
        ("taxonomy", "1", 200, 2),
        ("taxonomy", "2", 404, 2),
        ("taxonomy", "3", 500, 4),
    ]
    attempts = {
        (service.name, key): n
        for service in services
        for key, n in service.asked().items()
    }
    assert attempts == {row[:2]: row.attempts for row in requests}

    expected, actual = (
        run_rollup(zone, str(input_path), str(tmp_path), "out")
        for zone in (landing, Landing(landing.spark, output_dir))
    )
    for name in (*RECORD_IDS, "quarantine"):
        assert sorted(actual.read(name).collect()) == sorted(
            expected.read(name).collect()
        )
