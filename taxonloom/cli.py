"""Command-line interface with one subcommand per job."""

import math
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from taxonloom.analytics.releases import RecordLossAudit, find_changed_records
from taxonloom.plans import (
    crossref,
    harvest,
    loads,
    lookup_table,
    portal,
    rollup,
    upserts,
)
from taxonloom.plans.host_chains import fetch_host_chains
from taxonloom.plans.rollup_answers import RollupServices, land_rollup_responses
from taxonloom.session import build_session
from taxonloom.sinks.dataset import Output, publish, restore, serve_tables
from taxonloom.sinks.study_files import StudyFiles
from taxonloom.sources.annotation_files import stream_annotation_files
from taxonloom.sources.callers import RequestPolicy
from taxonloom.sources.landing import Landing
from taxonloom.sources.lookup_services import HttpService
from taxonloom.sources.releases import Dataset
from taxonloom.sources.sample_lines import LINE_FORMATS
from taxonloom.streaming import appends, matches
from taxonloom.streaming import upserts as stream_upserts
from taxonloom.streaming.control import await_all
from taxonloom.vocabulary import DEFAULT_CHECKLISTS, Checklists
from taxonloom.workspace import temporary_scratch

Job = Callable[[SparkSession, Namespace], None]

_OPTIONS = {
    "data": {"required": True, "help": "folder of the landed tables"},
    "input": {"required": True, "help": "folder or glob of the input files"},
    "output": {"required": True, "help": "folder to write to"},
    "dataset": {
        "required": True,
        "help": "subfolder of the output that holds the tables",
    },
    "line-format": {"choices": LINE_FORMATS, "default": LINE_FORMATS[0]},
    "host-checklists": {"nargs": "+", "default": DEFAULT_CHECKLISTS.host},
    "metagenome-checklists": {"nargs": "+", "default": DEFAULT_CHECKLISTS.metagenome},
    "registry": {
        "help": "Parquet table of the studies to harvest (default: the landed one)"
    },
    "programmes": {
        "nargs": "+",
        "default": (),
        "help": "harvest only these programmes",
    },
    "follow-ups": {
        "action": "store_true",
        "help": "include the landed follow-up reports",
    },
    "last-only": {
        "action": "store_true",
        "help": "keep only the last assembly of each list",
    },
    "receiver": {
        "required": True,
        "help": "module:name of a function or class making a receiver",
    },
    "target": {
        "required": True,
        "help": "what the receiver is made with, such as an address",
    },
    "index": {"default": "species", "help": "base name of the index"},
    "load-time": {
        "type": datetime.fromisoformat,
        "help": "ISO time of the load (default: now)",
    },
    "key": {"required": True, "help": "column of the input table that holds the keys"},
    "url": {
        "required": True,
        "help": "address of the service, with {key} where the key goes",
    },
    "services": {
        "required": True,
        "nargs": "+",
        "help": f"NAME=URL, with {{key}} in the URL, for {', '.join(RollupServices._fields)}",
    },
    "callers": {
        "type": int,
        "help": "most open requests to a service (default: one per core)",
    },
    "rate": {
        "type": float,
        "default": math.inf,
        "help": "most requests a second to a service",
    },
    "rates": {
        "nargs": "+",
        "default": (),
        "help": "NAME=RATE for services with their own limit",
    },
    "attempts": {
        "type": int,
        "default": RequestPolicy.max_attempts,
        "help": "most tries per key",
    },
    "first-pause": {
        "type": float,
        "default": RequestPolicy.first_pause_seconds,
        "help": "seconds before the first retry; each further pause is twice as long",
    },
    "max-failures": {
        "type": int,
        "default": math.inf,
        "help": f"stop if more keys than this fail for good out of {RequestPolicy.keys_per_commit}",
    },
    "retry-failed": {
        "action": "store_true",
        "help": "ask again for keys that were given up",
    },
    "release": {"type": int, "help": "number to publish under (default: the next)"},
    "max-loss": {
        "type": float,
        "help": "don't publish if a larger share of the species or specimens would vanish",
    },
    "as-of": {
        "type": int,
        "help": "number of the release to show (default: the current one)",
    },
    "back-to": {
        "required": True,
        "type": int,
        "help": "number of the release to make current",
    },
    "keep": {
        "type": int,
        "default": 1,
        "help": "how many of the latest releases are still read",
    },
    "interval": {
        "help": "keep running, with batches this far apart, such as '5 minutes'"
    },
    "database": {"help": "catalog database in which to create or replace the tables"},
    "buckets": {
        "required": True,
        "nargs": "+",
        "help": "NAME=FOLDER for each registered bucket",
    },
    "work-folders": {
        "nargs": "+",
        "default": (),
        "help": "NAME=FOLDER to stage in, for buckets on another file system than the output",
    },
    "part-size": {
        "required": True,
        "type": int,
        "help": "most entries or records in one part",
    },
    "tables": {
        "nargs": "+",
        "help": "outputs of the dataset (default: all its tables)",
    },
    "name": {"required": True, "help": "module.function in taxonloom.queries"},
}
_CHECKLIST_OPTIONS = ("host-checklists", "metagenome-checklists")
_REQUEST_OPTIONS = (
    "callers",
    "rate",
    "attempts",
    "first-pause",
    "max-failures",
    "retry-failed",
)

_JOBS: dict[str, tuple[Job, Sequence[str]]] = {}


def _register_job(name: str, *options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _JOBS[name] = (job, options)
        return job

    return register


def _build_checklists(args: Namespace) -> Checklists:
    return Checklists(tuple(args.host_checklists), tuple(args.metagenome_checklists))


def _build_request_policy(args: Namespace) -> RequestPolicy:
    return RequestPolicy(
        callers=args.callers,
        requests_per_second=args.rate,
        max_attempts=args.attempts,
        first_pause_seconds=args.first_pause,
        max_failures_per_commit=args.max_failures,
        retry_failed=args.retry_failed,
    )


def _parse_key_value_pairs(pairs: Sequence[str]) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in pairs)


def _read_registry(landing: Landing, args: Namespace) -> DataFrame:
    if args.registry:
        return landing.spark.read.parquet(args.registry)
    return landing.read("study_registry")


def _get_load_time(args: Namespace) -> datetime:
    return args.load_time or datetime.now(UTC)


def _build_exported_rollup(spark: SparkSession, args: Namespace) -> rollup.Rollup:
    landing = Landing(spark, args.data)
    return rollup.Rollup(landing.read("samples"), landing, _build_checklists(args))


@_register_job("harvest", "data", "output", "registry", "programmes", "follow-ups")
def _harvest(spark: SparkSession, args: Namespace) -> None:
    """Write each study's samples, with their runs, assemblies and analyses."""
    landing = Landing(spark, args.data)
    registry = _read_registry(landing, args)
    harvest.run_harvest(
        landing, registry, args.output, args.programmes, args.follow_ups
    )


@_register_job(
    "deliver", "data", "output", "registry", "buckets", "work-folders", "follow-ups"
)
def _deliver(spark: SparkSession, args: Namespace) -> None:
    """Harvest each study into its bucket, and write a delivery report to the output folder."""
    landing = Landing(spark, args.data)
    path_args = (
        _parse_key_value_pairs(args.buckets),
        args.output,
        _parse_key_value_pairs(args.work_folders),
    )
    outcomes = harvest.deliver_studies(
        landing, _read_registry(landing, args), *path_args, args.follow_ups
    )
    publish(args.output, Output("deliveries", outcomes))


@_register_job("sample-parts", "data", "output", "registry", "part-size")
def _sample_parts(spark: SparkSession, args: Namespace) -> None:
    """Export each study's samples with a bounded number of records per line."""
    landing = Landing(spark, args.data)
    harvest.export_sample_parts(
        landing, _read_registry(landing, args), args.output, args.part_size
    )


@_register_job("merge-studies", "input", "output", "line-format")
def _merge_studies(spark: SparkSession, args: Namespace) -> None:
    """Merge per-study sample files into one input per programme."""
    harvest.merge_study_files(spark, args.input, args.output, args.line_format)


@_register_job(
    "rollup",
    *(
        "data",
        "input",
        "output",
        "dataset",
        "line-format",
        "database",
        "release",
        "max-loss",
    ),
    *_CHECKLIST_OPTIONS,
)
def _rollup(spark: SparkSession, args: Namespace) -> None:
    """Roll sample lines up into species documents, a specimen table and error tables."""
    landing = Landing(spark, args.data)
    path_args = (args.input, args.output, args.dataset)
    audit = (
        None
        if args.max_loss is None
        else RecordLossAudit(rollup.CONTENT_IDS, args.max_loss)
    )
    options = (
        _build_checklists(args),
        args.line_format,
        args.database,
        args.release,
        audit,
    )
    rollup.run_rollup(landing, *path_args, *options)


@_register_job("releases", "input", "keep")
def _releases(spark: SparkSession, args: Namespace) -> None:
    """Print a dataset's releases, current output paths and unused editions."""
    dataset = Dataset(spark, args.input)
    current_release = dataset.release()
    print("published", *sorted(dataset.numbers()))
    for name in sorted(current_release.outputs):
        for path in current_release.paths(name).values():
            print("current", name, path)
    for path in dataset.unused_editions(args.keep):
        print("unused", path)


@_register_job("release-changes", "input", "output")
def _release_changes(spark: SparkSession, args: Namespace) -> None:
    """List the records that differ between a roll-up's two highest-numbered releases."""
    dataset = Dataset(spark, args.input)
    older, newer = map(dataset.release, sorted(dataset.numbers())[-2:])
    changes = find_changed_records(older, newer, rollup.RECORD_IDS)
    publish(args.output, Output("release_changes", changes))


@_register_job("ingest", "data", "output", "registry", "database", *_CHECKLIST_OPTIONS)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Harvest, merge and roll up every programme."""
    landing = Landing(spark, args.data)
    checklists = _build_checklists(args)
    harvest.run_ingestion(
        landing, _read_registry(landing, args), args.output, checklists, args.database
    )


@_register_job(
    "rollup-programmes",
    "data",
    "input",
    "output",
    "registry",
    "database",
    *_CHECKLIST_OPTIONS,
)
def _rollup_programmes(spark: SparkSession, args: Namespace) -> None:
    """Roll up fully harvested programmes, and print the pending studies for the rest."""
    landing = Landing(spark, args.data)
    files = StudyFiles(spark, args.input)
    pending_studies = harvest.roll_up_programmes(
        landing,
        _read_registry(landing, args),
        files,
        args.output,
        _build_checklists(args),
        args.database,
    )
    for programme, studies in sorted(pending_studies.items()):
        print(f"{programme} waits for {', '.join(studies)}")


@_register_job("load-annotations", "input", "output", "dataset", "database")
def _load_annotations(spark: SparkSession, args: Namespace) -> None:
    """Load annotations*.jsonl into the annotations table."""
    loads.load_annotations(
        spark, args.input, args.output, args.dataset, database=args.database
    )


@_register_job("load-samples", "input", "output", "line-format")
def _load_samples(spark: SparkSession, args: Namespace) -> None:
    """Load sample lines into a typed, nested table."""
    loads.load_sample_lines(spark, args.input, args.output, args.line_format)


@_register_job("load-pages", "data", "output")
def _load_pages(spark: SparkSession, args: Namespace) -> None:
    """Load the landed sample listings and study reports into tables."""
    api_pages = Landing(spark, args.data).read("api_pages")
    loads.load_sample_pages(api_pages, args.output)
    loads.load_study_reports(api_pages, args.output)


@_register_job("crossref", "data", "output", "last-only")
def _crossref(spark: SparkSession, args: Namespace) -> None:
    """Cross-reference each portal species' assemblies with their analyses."""
    tables = map(
        Landing(spark, args.data).read, ("api_pages", "record_xml", "analyses")
    )
    crossref.run_crossref(*tables, args.output, args.last_only)


@_register_job("portal-table", "data", "output", "database", *_CHECKLIST_OPTIONS)
def _portal_table(spark: SparkSession, args: Namespace) -> None:
    """Load the portal table and its error table from the exported samples."""
    portal.load_portal_table(
        _build_exported_rollup(spark, args), args.output, args.database
    )


@_register_job("document-parts", "data", "output", "part-size", *_CHECKLIST_OPTIONS)
def _document_parts(spark: SparkSession, args: Namespace) -> None:
    """Export the documents of the exported samples in parts with a bounded number of entries."""
    publish(
        args.output,
        _build_exported_rollup(spark, args).document_parts_output(args.part_size),
    )


@_register_job(
    "search-index",
    "data",
    "receiver",
    "target",
    "index",
    "load-time",
    *_CHECKLIST_OPTIONS,
)
def _search_index(spark: SparkSession, args: Namespace) -> None:
    """Index the documents built from the exported samples, and print the search index name."""
    receiver = resolve_name(args.receiver)(args.target)
    documents = _build_exported_rollup(spark, args).documents
    print(
        portal.load_search_index(documents, receiver, args.index, _get_load_time(args))
    )


@_register_job("index-documents", "input", "receiver", "target", "index", "load-time")
def _index_documents(spark: SparkSession, args: Namespace) -> None:
    """Index the documents written by a roll-up or ingestion, and print the index names."""
    receiver = resolve_name(args.receiver)(args.target)
    load_time = _get_load_time(args)
    index_names = portal.index_written_documents(
        spark, args.input, receiver, load_time, args.index
    )
    print(*index_names, sep="\n")


@_register_job(
    "fetch-hosts", "data", "url", "output", *_REQUEST_OPTIONS, *_CHECKLIST_OPTIONS
)
def _fetch_hosts(spark: SparkSession, args: Namespace) -> None:
    """Fetch only the sample service records needed to resolve the exported samples' hosts."""
    samples = Landing(spark, args.data).read("samples")
    service = HttpService(args.url)
    fetch_host_chains(
        samples,
        service,
        args.output,
        _build_checklists(args),
        _build_request_policy(args),
    )


@_register_job(
    "land-answers",
    *("input", "line-format", "services", "output", "rates"),
    *_REQUEST_OPTIONS,
    *_CHECKLIST_OPTIONS,
)
def _land_answers(spark: SparkSession, args: Namespace) -> None:
    """Fetch the data needed to roll up the input from the four services into landing tables."""
    urls = _parse_key_value_pairs(args.services)
    policy = _build_request_policy(args)
    services = RollupServices(**{name: HttpService(url) for name, url in urls.items()})
    policies = dict.fromkeys(urls, policy) | {
        name: replace(policy, requests_per_second=float(rate))
        for name, rate in _parse_key_value_pairs(args.rates).items()
    }
    options = (policies, _build_checklists(args), args.line_format)
    land_rollup_responses(spark, args.input, services, args.output, *options)


@_register_job("lookup-table", "input", "key", "url", "output", *_REQUEST_OPTIONS)
def _lookup_table(spark: SparkSession, args: Namespace) -> None:
    """Save a web service's response for each distinct key in a Parquet table."""
    keys = spark.read.parquet(args.input).select(args.key)
    lookup_table.build_lookup_table(
        keys, HttpService(args.url), args.output, _build_request_policy(args)
    )


@_register_job("upsert-runs", "data", "output")
def _upsert_runs(spark: SparkSession, args: Namespace) -> None:
    """Upsert the landed follow-up reports into the stored run table."""
    landing = Landing(spark, args.data)
    table = upserts.open_run_table(landing, args.output)
    upserts.upsert_run_reports(table, landing.read("api_pages"), args.output)


@_register_job("refresh-species", "data", "output")
def _refresh_species(spark: SparkSession, args: Namespace) -> None:
    """Upsert the delivered lines into the stored samples, and refresh the stored species."""
    upserts.refresh_species(Landing(spark, args.data), args.output)


@_register_job("sample-history", "data", "output")
def _sample_history(spark: SparkSession, args: Namespace) -> None:
    """Write each sample's identification history with validity intervals."""
    landing = Landing(spark, args.data)
    upserts.write_sample_history(
        landing.read("samples"), landing.read("sample_lines"), args.output
    )


@_register_job("stream-routing", "data", "output", "interval", *_CHECKLIST_OPTIONS)
def _stream_routing(spark: SparkSession, args: Namespace) -> None:
    """Route sample lines by role as they land."""
    landing = Landing(spark, args.data)
    lines = landing.stream("sample_lines")
    archive = landing.read("sample_archive")
    appends.start_sample_routing(
        lines, archive, args.output, _build_checklists(args), args.interval
    ).awaitTermination()


@_register_job("stream-samples", "data", "output", "interval")
def _stream_samples(spark: SparkSession, args: Namespace) -> None:
    """Upsert the latest version of each sample as lines land."""
    lines = Landing(spark, args.data).stream("sample_lines")
    stream_upserts.start_latest_samples(
        lines, args.output, args.interval
    ).awaitTermination()


@_register_job("stream-species", "data", "output", "interval", *_CHECKLIST_OPTIONS)
def _stream_species(spark: SparkSession, args: Namespace) -> None:
    """Update each species' counts and status as lines land."""
    lines = Landing(spark, args.data).stream("sample_lines")
    stream_upserts.start_species_status(
        lines, args.output, _build_checklists(args), args.interval
    ).awaitTermination()


@_register_job("stream-yield", "data", "output", "interval")
def _stream_yield(spark: SparkSession, args: Namespace) -> None:
    """Update the weekly sequencing totals as run reports land."""
    reports = Landing(spark, args.data).stream("read_runs")
    stream_upserts.start_weekly_yield(
        reports, args.output, args.interval
    ).awaitTermination()


@_register_job("stream-matches", "data", "output", "interval")
def _stream_matches(spark: SparkSession, args: Namespace) -> None:
    """Join sample lines to the run reports that land around the same time."""
    streams = map(Landing(spark, args.data).stream, ("sample_lines", "read_runs"))
    matches.start_matching(
        *streams, args.output, interval=args.interval
    ).awaitTermination()


@_register_job("stream-annotations", "input", "output", "interval")
def _stream_annotations(spark: SparkSession, args: Namespace) -> None:
    """Append annotations*.jsonl to the annotations table as the files arrive."""
    lines = stream_annotation_files(spark, args.input)
    await_all(appends.start_annotation_load(lines, args.output, args.interval))


@_register_job("register", "input", "database", "tables", "as-of")
def _register(spark: SparkSession, args: Namespace) -> None:
    """Register a dataset release's tables in the catalog so they can be queried with SQL."""
    serve_tables(
        Dataset(spark, args.input), args.database or "default", args.tables, args.as_of
    )


@_register_job("restore", "input", "back-to", "database")
def _restore(spark: SparkSession, args: Namespace) -> None:
    """Roll a dataset back to an earlier release without copying its outputs."""
    restore(Dataset(spark, args.input), args.back_to, args.database)


@_register_job("query", "name", "data", "output")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query and save its result as a table of the same name."""
    query = resolve_name(f"taxonloom.queries.{args.name}")
    publish(args.output, Output(query.__name__, query(spark, args.data)))


def build_parser() -> ArgumentParser:
    """Build the argument parser with a subcommand for each registered job."""
    parser = ArgumentParser(
        prog="taxonloom", description="Run one of the library's jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and clean up its intermediate results."""
    args = build_parser().parse_args(argv)
    spark = build_session()
    with temporary_scratch(spark):
        args.job(spark, args)
