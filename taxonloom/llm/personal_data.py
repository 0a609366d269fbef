"""Detect and redact personal data (PII) and secrets by weak supervision, using only DataFrames.

Regex patterns generate candidate spans, and layout, validity, gazetteer and context labelling
functions vote on each one. Their reliabilities are estimated from the votes across the corpus, and
a classifier trained on the resulting probabilistic labels makes the final decision. Spans are
stored in their document's row, so no text is shuffled.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonloom.llm.personal_data_rules import (
    DETECTORS,
    KINDS,
    LABELLERS,
    PatternDetector,
)
from taxonloom.llm.weak_supervision import train_label_model
from taxonloom.workspace import materialize

# Probability that a span is personal data when every labelling function abstains.
PRIOR = 0.3

_CONTEXT_CHARS = 40


def find_personal_data(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return ``doc_id`` and the personal data ``spans`` in the full ``text`` of each input row.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``base`` flag
    that is set if a strict rule alone detects it. Base spans are always included; other spans need
    a predicted probability of at least ``threshold``. Spans are sorted by kind, then start, and
    may overlap.

    Null and empty texts have no spans. IDs are passed through, so they may be null or duplicated.
    Other columns are ignored, and empty input gives empty output.
    """

    def to_output_span(span: Column) -> Column:
        fields = (span[name].alias(name) for name in ("start", "end", "base"))
        return F.struct(_span_kind(span).alias("kind"), *fields)

    detected = _with_spans(documents, F.col("doc_id"), threshold)
    return detected.select(
        F.col("kept").alias("doc_id"),
        F.transform("spans", to_output_span).alias("spans"),
    )


def redact_personal_data(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Replace each span in ``text`` with a tag such as [EMAIL], preserving all rows and columns.

    Overlapping spans are merged and use the first span's tag. Texts without spans, including null
    texts, are unchanged.
    """
    detected = _with_spans(documents, F.struct("*"), threshold)
    text = F.col("kept.text")
    redacted = F.when(
        F.size("spans") > 0, _redact_spans(text, F.col("spans"))
    ).otherwise(text)
    return detected.select(
        F.col("kept").withField("text", redacted).alias("row")
    ).select("row.*")


def _with_spans(
    documents: DataFrame, passthrough: Column, threshold: float
) -> DataFrame:
    """Scan the texts once, train on all candidates and return the accepted ``spans``.

    The ``passthrough`` column is returned as ``kept``.
    """
    text = F.coalesce("text", F.lit(""))
    candidates = F.concat(*(_find_candidates(text, detector) for detector in DETECTORS))
    candidates_df = materialize(
        documents.select(passthrough.alias("kept"), candidates.alias("proposals"))
    )
    model = train_label_model(
        candidates_df.select(F.inline("proposals")), len(LABELLERS), PRIOR
    )

    def is_accepted(candidate: Column) -> Column:
        probability = model.probability(candidate["votes"], candidate["traits"])
        return F.coalesce(candidate["ruling"], probability >= threshold)

    def deduplicate_spans(spans: Column) -> Column:
        # The base span sorts last among duplicates, so it is the one retained.
        return F.filter(
            spans,
            lambda s, i: ~s.withField("base", F.lit(True)).eqNullSafe(
                F.get(spans, i + 1)
            ),
        )

    accepted = F.sort_array(F.filter("proposals", is_accepted)["span"])
    return candidates_df.select(
        "kept", _let(accepted, deduplicate_spans).alias("spans")
    )


def _find_candidates(text: Column, detector: PatternDetector) -> Column:
    """Return the detector's leftmost non-overlapping matches, with spans, votes and features."""

    def compute_ends(parts: Column, length_fn: Callable[[Column], Column]) -> Column:
        increments = F.transform(
            parts["values"], lambda v, i: length_fn(parts["gaps"][i]) + length_fn(v)
        )
        return _prefix_scan(increments, add)

    def with_offsets(parts: Column) -> Column:
        parts_with_ends = parts.withField("ends", compute_ends(parts, F.length))
        return _let(
            parts_with_ends.withField("byte_ends", compute_ends(parts, F.octet_length)),
            build_candidates,
        )

    def build_candidates(parts: Column) -> Column:
        def to_candidate(value: Column, i: Column) -> Column:
            left_context = F.right(parts["gaps"][i], F.lit(_CONTEXT_CHARS))
            return _build_candidate(
                detector, value, left_context, parts["ends"][i], parts["byte_ends"][i]
            )

        return F.transform(parts["values"], to_candidate)

    def with_gaps(values: Column) -> Column:
        parts = F.struct(
            values.alias("values"), F.split(text, detector.pattern).alias("gaps")
        )
        return F.when(F.size(values) > 0, _let(parts, with_offsets)).otherwise(
            F.array()
        )

    matches = F.regexp_extract_all(text, F.lit(detector.pattern), 0)
    return _let(F.when(detector.may_occur_in(text), matches), with_gaps)


def _build_candidate(
    detector: PatternDetector,
    value: Column,
    left_context: Column,
    end: Column,
    byte_end: Column,
) -> Column:
    span = F.struct(
        F.lit(KINDS.index(detector.kind)).alias("kind"),
        (end - F.length(value)).alias("start"),
        end.alias("end"),
        (byte_end - F.octet_length(value)).alias("byte_start"),
        byte_end.alias("byte_end"),
        F.lit(detector.base).alias("base"),
    )
    detector_name = f"{detector.kind}, base" if detector.base else detector.kind
    length_bucket = F.least(F.floor(F.length(value) / 8), F.lit(3))
    features = F.array(
        F.lit(detector_name),
        F.format_string(f"{detector_name}, length %d", length_bucket),
        F.when(left_context.rlike(r"[:=]\s*$"), "field value").otherwise(
            "running text"
        ),
    )
    rule_override = F.when(
        F.lit(detector.base), F.coalesce(detector.validity(value), F.lit(True))
    )
    return F.struct(
        span.alias("span"),
        detector.votes(value, left_context).alias("votes"),
        features.alias("traits"),
        rule_override.alias("ruling"),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with tags.

    Slices by byte offset, since locating a code point requires scanning the text from the start.
    """

    def to_replacement(span: Column) -> Column:
        tag = F.format_string("[%s]", F.upper(_span_kind(span))).alias("tag")
        return F.struct(
            span["byte_start"].alias("start"), span["byte_end"].alias("end"), tag
        )

    def apply_replacements(parts: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.substring(parts["data"], start + 1, end - start).cast("string")

        def build_fragment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(parts["reach"], i - 1), F.lit(0))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), span["tag"]),
            )

        tail = slice_text(F.element_at(parts["reach"], -1), F.length(parts["data"]))
        return F.concat(
            F.array_join(F.transform(parts["cuts"], build_fragment), ""), tail
        )

    def with_max_ends(replacements: Column) -> Column:
        max_ends = _prefix_scan(replacements["end"], F.greatest).alias("reach")
        return _let(
            F.struct(
                replacements.alias("cuts"), max_ends, text.cast("binary").alias("data")
            ),
            apply_replacements,
        )

    return _let(F.sort_array(F.transform(spans, to_replacement)), with_max_ends)


def _span_kind(span: Column) -> Column:
    return F.lit(list(KINDS))[span["kind"]]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` and its nested lambdas reference it."""
    return F.transform(F.array(value), body)[0]


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute running totals or maxima of a non-empty array.

    Doubling the stride on each pass takes O(n log n) time rather than O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(x, acc[i - stride])).otherwise(x),
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(values)))), values, scan_step
        )

    return _let(numbers, scan)
