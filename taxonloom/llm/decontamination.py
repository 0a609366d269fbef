"""Benchmark decontamination: find documents with exact or near-exact benchmark passages.

Each pass over the corpus sends its tasks up to ``BLOCKS_PER_PASS`` size-limited blocks of benchmark
text, which they index one at a time. Larger benchmarks require additional passes, which materialize
only their matches. See ``qgrams`` for candidate filtering and alignment.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from taxonloom.execution import register_pickle_by_value, with_column_evaluated_once
from taxonloom.llm.batches import iter_text_slices, to_valid_utf8
from taxonloom.llm.qgrams import MatchRule, QGramIndex
from taxonloom.llm.tables import broadcast_if_small, row_key
from taxonloom.operators.groups import range_partition_groups, with_preceding_sum
from taxonloom.workspace import materialize, materialize_with_metric

BLOCK_CHARS = 2**21
BLOCKS_PER_PASS = 16

_MATCHES_SCHEMA = "array<struct<item_id: long, edits: int, end: long>>"
_SLICE_BYTES = 2**19

# Parallel lists of benchmark item IDs and texts.
_Block = tuple[list[int | None], list[str]]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the benchmark ``matches`` for each input row.

    Each match holds the benchmark ``item_id``, the minimum edit distance over the item's windows
    (``edits``), and the code point offset where the best window ends in the document (``end``).
    Ties resolve to the earliest offset. Matches are sorted by item ID.

    Document and benchmark texts are never truncated. Texts that are null or have no alphanumeric
    characters never match. Benchmark rows are deduplicated. IDs are only passed through, so they
    may be null or non-unique. Other columns are ignored. An empty benchmark flags no documents,
    and an empty corpus produces no rows.
    """
    matches_df = _with_matches(documents, F.col("doc_id"), benchmark, rule, block_chars)
    contaminated = (F.size("matches") > 0).alias("contaminated")
    return matches_df.select(F.col("kept").alias("doc_id"), contaminated, "matches")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, preserving all input columns."""
    matches_df = _with_matches(documents, F.struct("*"), benchmark, rule, block_chars)
    return matches_df.where(F.size("matches") == 0).select("kept.*")


def _with_matches(
    documents: DataFrame,
    payload: Column,
    benchmark: DataFrame,
    rule: MatchRule,
    block_chars: int,
) -> DataFrame:
    """Return ``payload`` as ``kept``, along with each document's ``matches`` from all passes.

    The final pass is evaluated lazily and merged with the materialized results of earlier passes.
    """
    join_key = row_key("doc_id", "text").alias("key")
    df = documents.select(payload.alias("kept"), join_key, "text")
    empty_matches = F.array().cast(_MATCHES_SCHEMA)
    matches, pass_results = empty_matches, []
    for pass_index, blocks in enumerate(_iter_block_batches(benchmark, block_chars)):
        if pass_index:
            pass_results.append(_materialize_matches(df, matches))
        matches = _search_blocks(blocks, rule)
    if pass_results:
        grouped = reduce(DataFrame.union, pass_results).groupBy("key")
        prior_matches_df = grouped.agg(
            F.flatten(F.collect_list("matches")).alias("earlier")
        )
        df = df.join(broadcast_if_small(prior_matches_df), "key", "left")
        matches = F.concat(F.coalesce("earlier", empty_matches), matches)
    return df.select("kept", F.sort_array(matches).alias("matches"))


def _materialize_matches(df: DataFrame, matches: Column) -> DataFrame:
    """Run one pass over the corpus and materialize the non-empty ``matches`` for each ``key``."""
    matches_df = with_column_evaluated_once(df, "matches", matches).select(
        "key", "matches"
    )
    return materialize(matches_df.where(F.size("matches") > 0).distinct())


def _iter_block_batches(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[_Block]]:
    """Yield the blocks of deduplicated benchmark items for each pass.

    A block holds the items that start in the same ``block_chars`` range. Items are never split.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), to_valid_utf8("text").alias("text")
    )
    sort_cols = ["text", "item_id"]
    partitioned = range_partition_groups(
        items.where(F.col("text") != "").distinct(), [], sort_cols
    )
    offsets_df = with_preceding_sum(
        partitioned, [], sort_cols, F.length("text"), "offset"
    )
    blocks_df, n_blocks = materialize_with_metric(
        offsets_df.withColumn("block", F.floor(F.col("offset") / block_chars)),
        F.max("block") + 1,
    )
    for start in range(0, n_blocks or 0, BLOCKS_PER_PASS):
        batch_df = blocks_df.where(
            F.col("block").between(start, start + BLOCKS_PER_PASS - 1)
        )
        blocks = defaultdict(lambda: ([], []))
        for block_id, item_id, text in batch_df.select(
            "block", "item_id", "text"
        ).collect():
            blocks[block_id][0].append(item_id)
            blocks[block_id][1].append(text)
        if blocks:
            yield list(blocks.values())


def _search_blocks(blocks: list[_Block], rule: MatchRule) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(_MATCHES_SCHEMA))

    @F.arrow_udf(_MATCHES_SCHEMA)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_index = lru_cache(maxsize=1)(lambda i: QGramIndex(*blocks[i], rule))
        for texts in batches:
            matches = [[] for _ in range(len(texts))]
            for i, chunk in product(
                range(len(blocks)), iter_text_slices(texts, _SLICE_BYTES)
            ):
                for acc, hits in zip(
                    matches[chunk], get_index(i).search(texts[chunk].to_pylist())
                ):
                    acc.extend(hits)
            yield pa.array(matches, arrow_type)

    register_pickle_by_value()
    return search(to_valid_utf8("text"))
