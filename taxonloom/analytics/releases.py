"""Record-level diffs between dataset releases, and a pre-publish audit for record loss."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxonloom.sources.releases import Release


def find_changed_records(
    older: Release, newer: Release, id_fields: Mapping[str, str]
) -> DataFrame:
    """Return one row per ``output_name`` and ``record_id`` whose values or row count changed.

    ``id_fields`` maps each output name to its record ID field. ``change`` is 'added', 'removed' or
    'changed', and ``n_before`` and ``n_after`` are the record's row counts. Rows are hashed
    map-side, so only IDs and partial sums are shuffled.
    """
    return _compare_releases(older, newer, id_fields).filter(F.isnotnull("change"))


def summarize_changes(
    older: Release, newer: Release, id_fields: Mapping[str, str]
) -> DataFrame:
    """Count records per release and per change type for each output that has any records.

    ``loss`` is the fraction of the older release's records missing from the newer one, or 0 if the
    older had none. Unlike in a row count comparison, added records do not offset removed ones.
    """
    change_types = ("added", "removed", "changed")
    return (
        _compare_releases(older, newer, id_fields)
        .groupBy("output_name")
        .agg(
            *(
                F.count_if(F.col(name) > 0).alias(name)
                for name in ("n_before", "n_after")
            ),
            *(
                F.count_if(F.col("change") == kind).alias(f"n_{kind}")
                for kind in change_types
            ),
        )
        .withColumn("loss", F.col("n_removed") / F.greatest("n_before", F.lit(1)))
    )


class ExcessiveLossError(RuntimeError):
    """Raised to block a release that is missing too many records from the previous release."""


@dataclass(frozen=True)
class RecordLossAudit:
    """A ``publish`` audit that fails if any output in ``id_fields`` loses more than ``max_loss``.

    A job can succeed on incomplete input or on responses fetched during a service outage. This
    audit prevents its output from replacing a complete release.
    """

    id_fields: Mapping[str, str]
    max_loss: float

    def __post_init__(self) -> None:
        if not 0 <= self.max_loss <= 1:
            raise ValueError("the tolerated loss is a share between 0 and 1")

    def __call__(self, older: Release, newer: Release) -> None:
        id_fields = {
            name: field
            for name, field in self.id_fields.items()
            if name in older.outputs
        }
        if not id_fields:
            return
        older.require(id_fields)
        violations = summarize_changes(older, newer, id_fields).filter(
            F.col("loss") > self.max_loss
        )
        messages = [
            f"{row.n_removed} of {row.n_before} records of {row.output_name}"
            for row in sorted(violations.collect())
        ]
        if messages:
            raise ExcessiveLossError(
                f"release {newer.number} would lose {' and '.join(messages)}"
            )


def _compare_releases(
    older: Release, newer: Release, id_fields: Mapping[str, str]
) -> DataFrame:
    """Return one row per record in either release; ``change`` is null for unchanged records."""
    signed_hashes = (
        _hash_rows(release, name, field).withColumn("sign", F.lit(sign))
        for name, field in id_fields.items()
        for sign, release in ((-1, older), (1, newer))
    )
    n_before = F.col("n_before")
    n_after = F.col("n_after")
    is_changed = (n_before != n_after) | (F.col("difference") != 0)
    change = (
        F.when(n_before == 0, "added")
        .when(n_after == 0, "removed")
        .when(is_changed, "changed")
    )
    return (
        reduce(DataFrame.union, signed_hashes)
        .groupBy("output_name", "record_id")
        .agg(
            F.count_if(F.col("sign") < 0).alias("n_before"),
            F.count_if(F.col("sign") > 0).alias("n_after"),
            F.sum(F.col("sign") * F.col("hash").cast("decimal(20)")).alias(
                "difference"
            ),
        )
        .select("output_name", "record_id", change.alias("change"), n_before, n_after)
    )


def _hash_rows(release: Release, output_name: str, id_field: str) -> DataFrame:
    if release.outputs[output_name].file_format == "text":
        record_id = F.get_json_object("value", f"$.{id_field}")
        content = F.col("value")
    else:
        record_id = F.col(id_field).cast("string")
        content = F.to_json(F.struct("*"))
    hashed = release.read(output_name).select(
        F.lit(output_name), record_id, F.xxhash64(content)
    )
    return hashed.toDF("output_name", "record_id", "hash")
