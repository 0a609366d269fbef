"""Append-only streams with exactly-once output through Spark's file sink."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taxonloom import vocabulary as v
from taxonloom.operators.annotations import annotation_rows, rejected_annotation_lines
from taxonloom.operators.hosts import build_symbiont_host_index
from taxonloom.operators.samples import assign_roles, has_role
from taxonloom.schemas import ANNOTATIONS
from taxonloom.sinks.dataset import QUARANTINE
from taxonloom.sources.sample_lines import ACCEPTED, parse_sample_lines
from taxonloom.streaming.control import start

ROUTES = "routes"


def route_lines(
    lines: DataFrame,
    archive: DataFrame,
    checklists: v.Checklists = v.DEFAULT_CHECKLISTS,
) -> DataFrame:
    """Parse lines and add ``route`` (a role or 'quarantine') and ``host_tax_id``.

    A specimen is its own host, a symbiont's is looked up, and the roll-up resolves a metagenome's.
    """
    classified = assign_roles(parse_sample_lines(lines), checklists)
    # Most lines need no lookup. Salt their join key so they don't skew the join onto one task.
    salt = F.when(has_role(v.SYMBIONT), 0).otherwise(F.col("line_id"))
    hosts = build_symbiont_host_index(archive).selectExpr(
        "role", "link", "0L AS salt", "host_tax_id"
    )

    is_accepted = F.col("outcome") == ACCEPTED
    specimen_tax_id = F.when(has_role(v.SPECIMEN), F.col("tax_id"))
    return (
        classified.withColumn("salt", salt)
        .join(hosts, ["role", "link", "salt"], "left")
        .withColumns(
            {
                "route": F.when(is_accepted, F.col("role")).otherwise(QUARANTINE),
                "accession": F.when(is_accepted, F.col("accession")),
                "host_tax_id": F.coalesce(specimen_tax_id, "host_tax_id"),
            }
        )
        .drop("role", "link", "salt")
    )


def start_sample_routing(
    lines: DataFrame,
    archive: DataFrame,
    folder: str,
    checklists: v.Checklists = v.DEFAULT_CHECKLISTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each line to ``routes/route=...``; quarantined ones keep their raw text and reason."""
    writer = route_lines(lines, archive, checklists).writeStream.format("parquet")
    return start(
        writer.partitionBy("route").option("path", f"{folder}/{ROUTES}"),
        folder,
        interval,
    )


def start_annotation_load(
    lines: DataFrame, folder: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Append valid annotation lines to ``annotations`` and rejected ones to ``quarantine``."""
    outputs = {
        "annotations": annotation_rows(lines),
        QUARANTINE: rejected_annotation_lines(lines),
    }
    return [
        start(
            df.writeStream.format("parquet").option("path", f"{folder}/{name}"),
            f"{folder}/{name}_stream",
            interval,
        )
        for name, df in outputs.items()
    ]


def read_loaded_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Read the annotations that ``start_annotation_load`` has committed so far."""
    return spark.read.schema(ANNOTATIONS).parquet(f"{folder}/annotations")
