"""Load raw input into typed tables and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession

from taxonloom import schemas
from taxonloom.operators.annotations import annotation_outcomes, unpack_rejected_lines
from taxonloom.sinks.dataset import QUARANTINE, Output, publish, publish_with_rejects
from taxonloom.sources import pages, sample_lines
from taxonloom.sources.annotation_files import FILE_PATTERN, read_annotation_files
from taxonloom.sources.releases import Release
from taxonloom.workspace import materialize

ANNOTATIONS = "annotations"


def load_annotations(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    dataset: str,
    pattern: str = FILE_PATTERN,
    database: str | None = None,
) -> Release:
    """Overwrite the dataset's ``annotations`` table with the contents of all matching files.

    The table is also replaced in ``database``, if given. The files are parsed once for both the
    table and its quarantine output. If no file matches, the load fails and the old table is kept.
    """

    def build_quarantine_output(rejected_df: DataFrame) -> Output:
        return Output(f"{ANNOTATIONS}_{QUARANTINE}", unpack_rejected_lines(rejected_df))

    parsed_df = annotation_outcomes(read_annotation_files(spark, input_folder, pattern))
    folder = f"{output_folder}/{dataset}"
    return publish_with_rejects(
        folder, Output(ANNOTATIONS, parsed_df), build_quarantine_output, database
    )


def load_sample_lines(
    spark: SparkSession, input_path: str, folder: str, line_format: str = "bare"
) -> Release:
    """Overwrite the typed, nested ``samples`` table with the accepted lines at ``input_path``."""
    lines_df = sample_lines.read_sample_lines(spark, input_path, line_format)
    parsed_df = materialize(sample_lines.parse_sample_lines(lines_df))
    return publish(
        folder,
        Output("samples", sample_lines.filter_accepted_samples(parsed_df)),
        Output(f"samples_{QUARANTINE}", sample_lines.build_quarantine_rows(parsed_df)),
    )


def load_sample_pages(api_pages: DataFrame, folder: str) -> Release:
    """Overwrite ``listed_samples`` with the last occurrence of each sample per tag listing."""
    parsed_df = materialize(pages.parse_sample_pages(api_pages))
    return publish(
        folder,
        Output("listed_samples", pages.listed_samples(parsed_df)),
        Output(f"listed_samples_{QUARANTINE}", pages.unusable_pages(parsed_df)),
    )


def load_study_reports(api_pages: DataFrame, folder: str) -> Release:
    """Overwrite ``read_runs``, ``assemblies`` and ``analyses`` with the landed report records."""
    outputs = []
    for kind in schemas.RECORD_KINDS:
        parsed_df = pages.parse_report_pages(api_pages, kind)
        outputs.append(Output(kind.table, pages.report_records(parsed_df)))
        outputs.append(Output(f"reports_{QUARANTINE}", pages.unusable_pages(parsed_df)))
    return publish(folder, *outputs)
