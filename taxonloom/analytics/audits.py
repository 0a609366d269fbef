"""Data quality audits of the archive and the records that reference it."""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxonloom import vocabulary as v
from taxonloom.execution import sort_merge_join
from taxonloom.functions.attributes import attribute_texts, attribute_values, first_text
from taxonloom.functions.lists import coalesce_empty
from taxonloom.functions.structs import named_struct
from taxonloom.functions.text import ascii_lower, ascii_upper, whole_number
from taxonloom.operators.groups import (
    earliest_per_group,
    latest_per_group,
    collect_sorted_sets,
)
from taxonloom.operators.names import known_names
from taxonloom.operators.similarity import find_fuzzy_matches
from taxonloom.schemas import RECORD_KINDS, RUN_KIND
from taxonloom.sources.landing import HTTP_OK, filter_readable_samples
from taxonloom.workspace import materialize

# Placeholders that submitters use for missing values, in lowercase.
PLACEHOLDERS = ("", "not collected", "not provided", "unknown")
# Maps each relationship type to the attribute that should contain the same link.
LINK_TYPES = {"derived from": v.DERIVED_FROM, "symbiont of": v.SYMBIONT_OF}


def _normalize_text(text: Column | str) -> Column:
    return ascii_lower(F.trim(text))


def _nullify_placeholders(normalized_text: Column) -> Column:
    return F.when(~normalized_text.isin(*PLACEHOLDERS), normalized_text)


def find_unlinked_records(
    reports: Mapping[str, DataFrame], registry: DataFrame, archive: DataFrame
) -> DataFrame:
    """Return report rows that lack a registered study or a readable sample of the same taxon."""
    record_dfs = (
        reports[kind.name].select(
            F.lit(kind.name).alias("kind"),
            "study_id",
            F.col(kind.id_field).alias("record_accession"),
            "sample_accession",
            (whole_number("tax_id") if kind is RUN_KIND else F.lit(None)).alias(
                "own_tax_id"
            ),
        )
        for kind in RECORD_KINDS
    )
    studies = registry.select("study_id", F.lit(True).alias("is_registered")).distinct()
    samples = archive.select(
        F.col("accession").alias("sample_accession"), "http_status", "tax_id"
    )
    problem = (
        F.when(F.isnull("is_registered"), "unregistered_study")
        .when(
            F.isnull("sample_accession") | (F.col("sample_accession") == ""),
            "no_sample",
        )
        .when(F.isnull("http_status"), "unknown_sample")
        .when(F.col("http_status") != HTTP_OK, "unreadable_sample")
        .when(F.col("own_tax_id") != F.col("tax_id"), "taxon_mismatch")
    )
    return (
        reduce(DataFrame.union, record_dfs)
        .join(studies, "study_id", "left")
        .join(samples, "sample_accession", "left")
        .withColumn("problem", problem)
        .filter(F.isnotnull("problem"))
        .select("kind", "study_id", "record_accession", "sample_accession", "problem")
    )


def profile_completeness(archive: DataFrame) -> DataFrame:
    """Compute completeness per checklist and attribute, treating placeholders as missing."""
    checklist = F.coalesce(first_text(v.CHECKLIST), F.lit(v.CHECKLIST_NOT_FOUND))
    samples = filter_readable_samples(archive).select(
        checklist.alias("checklist"), "characteristics"
    )
    sample_counts = samples.groupBy("checklist").agg(F.count("*").alias("n_samples"))
    value = _nullify_placeholders(F.col("text"))
    profile = (
        samples.select(
            "checklist", F.explode("characteristics").alias("field_name", "entries")
        )
        .withColumn("text", _normalize_text(F.get("entries", 0)["text"]))
        .groupBy("checklist", "field_name", "text")
        .count()
        .groupBy("checklist", "field_name")
        .agg(
            F.sum("count").alias("n_present"),
            F.sum(F.when(value.isNull(), 0).otherwise(F.col("count"))).alias(
                "n_informative"
            ),
            F.count(value).alias("n_values"),
        )
    )
    return profile.join(sample_counts, "checklist").select(
        "checklist",
        "field_name",
        "n_samples",
        "n_present",
        "n_informative",
        "n_values",
        (F.col("n_informative") / F.col("n_samples")).alias("completeness"),
    )


def find_changed_attributes(exported: DataFrame, archive: DataFrame) -> DataFrame:
    """Return attributes that differ between a sample's latest exported row and its archive row."""
    versions = exported.filter(F.isnotnull("accession")).select(
        "accession", "updated_at", "line_id", attribute_values().alias("old")
    )
    current = filter_readable_samples(archive).select(
        "accession", attribute_values().alias("new")
    )
    change_type = (
        F.when(F.isnull("sides.old"), "added")
        .when(F.isnull("sides.new"), "removed")
        .otherwise("changed")
    )
    value_pairs = F.map_zip_with(
        "old", "new", lambda _, old, new: named_struct(old=old, new=new)
    )
    latest_exported = latest_per_group(
        versions, ["accession"], ["updated_at", "line_id"]
    )
    return (
        sort_merge_join(latest_exported, current, ["accession"])
        .select("accession", F.explode(value_pairs).alias("field_name", "sides"))
        .filter(~F.col("sides.old").eqNullSafe(F.col("sides.new")))
        .select(
            "accession",
            "field_name",
            change_type.alias("change"),
            F.col("sides.old.text").alias("old_value"),
            F.col("sides.new.text").alias("new_value"),
        )
    )


def find_conflicting_individuals(archive: DataFrame) -> DataFrame:
    """Return individuals whose samples have conflicting taxon or sex values."""
    sex = ascii_upper(_nullify_placeholders(_normalize_text(first_text(v.SEX))))
    samples = archive.select(
        first_text(v.TOLID).alias("tolid"), "tax_id", sex.alias("sex")
    )
    value_counts = materialize(
        samples.filter(F.col("tolid") != "").groupBy(samples.columns).count()
    )
    has_conflict = (F.min("tax_id") != F.max("tax_id")) | (F.min("sex") != F.max("sex"))
    conflicts = (
        value_counts.groupBy("tolid")
        .agg(F.sum("count").alias("n_samples"), has_conflict.alias("differ"))
        .filter("differ")
    )
    for column in ("tax_id", "sex"):
        distinct_values = collect_sorted_sets(
            value_counts.dropna(subset=column), ["tolid"], column
        )
        conflicts = conflicts.join(distinct_values, "tolid", "left")
    return conflicts.select(
        "tolid",
        "n_samples",
        coalesce_empty("tax_id").alias("tax_ids"),
        coalesce_empty("sex").alias("sexes"),
    )


def find_inconsistent_links(archive: DataFrame) -> DataFrame:
    """Return parent links missing from attributes or relationships, or with an invalid target."""

    def extract_targets(link_type: str, attribute: str) -> Column:
        outgoing_links = F.filter(
            "relationships",
            lambda link: (link["type"] == link_type)
            & (link["source"] == F.col("accession")),
        )
        return named_struct(
            link_type=F.lit(link_type),
            stated=coalesce_empty(F.array_compact(attribute_texts(attribute))),
            declared=coalesce_empty(F.array_compact(outgoing_links["target"])),
        )

    targets_by_type = F.array(
        *(
            extract_targets(link_type, attribute)
            for link_type, attribute in LINK_TYPES.items()
        )
    )
    target = F.col("target")
    target_state = (
        F.when(target == F.col("accession"), "self")
        .when(F.isnull("http_status"), "unknown")
        .when(F.col("http_status") != HTTP_OK, "unreadable")
        .otherwise("ok")
    )
    return (
        archive.select("accession", F.inline(targets_by_type))
        .withColumn("target", F.explode(F.array_union("stated", "declared")))
        .join(
            archive.select(F.col("accession").alias("target"), "http_status"),
            "target",
            "left",
        )
        .select(
            "accession",
            "link_type",
            "target",
            F.array_contains("stated", target).alias("in_attributes"),
            F.array_contains("declared", target).alias("in_relationships"),
            target_state.alias("target_state"),
        )
        .filter("NOT (in_attributes AND in_relationships AND target_state = 'ok')")
    )


def suggest_spellings(archive: DataFrame, name_lookups: DataFrame) -> DataFrame:
    """Suggest the closest known name for each organism name the name service doesn't recognize.

    Fuzzy matching ignores case and leading or trailing spaces, and runs once per distinct spelling.
    """
    known = materialize(
        known_names(name_lookups).withColumn("target", _normalize_text("organism"))
    )
    unknown = materialize(
        archive.groupBy(first_text(v.ORGANISM).alias("organism"))
        .agg(F.count("*").alias("n_samples"))
        .filter(F.col("organism") != "")
        .join(known, "organism", "anti")
        .withColumn("query", _normalize_text("organism"))
    )
    targets = known.groupBy("target").agg(
        F.min("organism").alias("name"), F.count("*").alias("n")
    )
    suggestions = (
        find_fuzzy_matches(unknown.select("query").distinct(), targets.select("target"))
        .join(targets, "target")
        .groupBy("query", "distance")
        .agg(F.min("name").alias("suggestion"), F.sum("n").alias("n_tied"))
    )
    return (
        unknown.join(
            earliest_per_group(suggestions, ["query"], ["distance"]), "query", "left"
        )
        .select("organism", "n_samples", "suggestion", "distance", "n_tied")
        .fillna({"n_tied": 0})
    )


def find_frequent_values(archive: DataFrame, support: float = 0.001) -> DataFrame:
    """Return attribute values with a relative frequency of at least ``support``, and their counts.

    A Misra-Gries summary of hashes yields a bounded candidate set that includes every frequent
    value. A second pass counts only the candidates, so the long tail of values is never shuffled.
    """
    occurrences = (
        archive.select(F.explode("characteristics").alias("field_name", "entries"))
        .select("field_name", F.explode("entries.text").alias("field_text"))
        .dropna()
        .withColumn("digest", F.xxhash64("field_name", "field_text"))
    )
    (candidates,) = occurrences.stat.freqItems(
        ["digest"], 1 / math.ceil(1 + 1 / support)
    ).first()
    is_candidate = F.expr(f"digest IN ({', '.join(map(str, candidates)) or 'NULL'})")
    # Non-candidates share one null group, so the window processes only about 1 / support rows.
    group_key = F.when(is_candidate, F.struct("field_name", "field_text")).alias("pair")
    return (
        occurrences.groupBy(group_key)
        .agg(F.count("*").alias("estimate"))
        .withColumn("n_total", F.sum("estimate").over(Window.partitionBy()))
        .filter(F.isnotnull("pair") & (F.col("estimate") / F.col("n_total") >= support))
        .select("pair.*", "estimate", "n_total")
    )
