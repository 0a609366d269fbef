"""Extract the main text of web pages by diffing each page against its nearest neighbours by URL.

Pages on the same host that are close in path order tend to share a template. Their lines are
aligned by longest common subsequence, and shared lines are removed. Only line hashes are shuffled.

Diffing can't detect boilerplate that varies between pages, such as adverts and comments, so blocks
that the markup identifies as boilerplate or places outside the article are also removed.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import chain

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxonloom.execution import register_pickle_by_value, with_column_evaluated_once
from taxonloom.llm.batches import map_texts
from taxonloom.llm.html_lines import Line, longest_common_subsequence, page_lines
from taxonloom.llm.tables import broadcast_if_small, row_key
from taxonloom.operators.groups import range_partition_groups, with_preceding_sum
from taxonloom.workspace import materialize

BLOCK_PAGES = 64

# Line zones derived from the markup: boilerplate, unmarked, article body or article heading.
_FURNITURE, _UNMARKED, _ARTICLE, _ARTICLE_HEADING = range(4)
_OUTLINE_SCHEMA = "struct<hashes: array<long>, sizes: array<int>, zones: binary>"
_N_NEIGHBOURS = 8
_URL_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#]+)([^#]*)"


def extract_main_text(pages: DataFrame, block_pages: int = BLOCK_PAGES) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_shared_lines`` (removed) for each input row.

    A page's neighbours are the eight nearest pages on its host in path order, with ties going to
    the earlier page. A line is removed if the nearest neighbour shares it. Articles can quote the
    same sentences by chance, so a line inside an ``article`` or ``main`` element is removed only if
    all eight share it, and headings there are always kept. A neighbour is ignored as a duplicate if
    it shares the longest page-specific line. A line is page-specific if it is in the article or is
    missing from at least one of the other neighbours.

    Null or empty html gives empty text. A page with no host or no neighbours is cleaned using only
    its markup. Duplicate rows get the same text and count as one neighbour. Ids are passed through
    and may be null. Other columns are ignored, and empty input gives empty output. Pages are never
    truncated. Memory is linear, and time is quadratic only in lines shared in a different order.
    """
    keyed = pages.select(
        "page_id", "url", "html", row_key("page_id", "url", "html").alias("key")
    )
    outlines = materialize(
        keyed.select(
            "key",
            F.lower(F.regexp_extract("url", _URL_PATTERN, 1)).alias("host"),
            F.regexp_extract("url", _URL_PATTERN, 2).alias("path"),
            map_texts(_build_outlines, _OUTLINE_SCHEMA, "html").alias("outline"),
        ).filter(F.col("host") != "")
    )
    with_neighbours = _with_neighbour_hashes(
        outlines.dropDuplicates(["key"]), block_pages
    )
    diffs = with_column_evaluated_once(
        with_neighbours, "deleted", _find_shared_lines("outline", "partners")
    )
    deletions = diffs.filter(F.size("deleted") > 0).select("key", "deleted")
    deleted = F.coalesce("deleted", F.array().cast("array<int>"))
    return keyed.join(broadcast_if_small(deletions), "key", "left").select(
        "page_id",
        "url",
        map_texts(_render_main_texts, "string", "html", deleted).alias("text"),
        F.size(deleted).alias("n_shared_lines"),
    )


def _with_neighbour_hashes(outlines: DataFrame, block_pages: int) -> DataFrame:
    """Add the line hashes of each page's neighbours as ``partners``, nearest first.

    Each host is partitioned into blocks of consecutive pages, and pages near a block boundary are
    replicated to the adjacent block.
    """
    order = ["path", "key"]
    partitioned = range_partition_groups(outlines, ["host"], order)
    rank = F.col("rank")
    block_range = (
        F.floor((rank + offset) / block_pages)
        for offset in (-_N_NEIGHBOURS, _N_NEIGHBOURS)
    )
    block_window = Window.partitionBy("host", "block").orderBy(rank)
    neighbour_window = block_window.rowsBetween(-_N_NEIGHBOURS, _N_NEIGHBOURS)

    def with_distance(page: Column) -> Column:
        return F.struct(
            F.abs(page["rank"] - rank), page["rank"], page["hashes"].alias("hashes")
        )

    sorted_hashes = F.sort_array(F.transform("nearby", with_distance))["hashes"]
    return (
        with_preceding_sum(partitioned, ["host"], order, F.lit(1), "rank")
        .withColumn("block", F.explode(F.sequence(*block_range)))
        .withColumn(
            "nearby",
            F.collect_list(F.struct("rank", "outline.hashes")).over(neighbour_window),
        )
        .filter(F.col("block") == F.floor(rank / block_pages))
        .select(
            "key", "outline", F.slice(sorted_hashes, 2, _N_NEIGHBOURS).alias("partners")
        )
    )


def _find_shared_lines(outline_col: str, neighbours_col: str) -> Column:
    @F.arrow_udf("array<int>")
    def diff_pages(outlines: pa.Array, neighbour_hashes: pa.Array) -> pa.Array:
        pairs = zip(outlines, neighbour_hashes)
        shared = [
            _find_template_lines(neighbours.as_py(), **outline.as_py())
            for outline, neighbours in pairs
        ]
        return pa.array(shared, pa.list_(pa.int32()))

    register_pickle_by_value()
    return diff_pages(outline_col, neighbours_col)


def _find_template_lines(
    neighbours: list[list[int]], hashes: list[int], sizes: list[int], zones: bytes
) -> list[int]:
    content = [i for i, zone in enumerate(zones) if zone != _FURNITURE]
    content.sort(key=sizes.__getitem__, reverse=True)
    neighbours = list(filter(None, neighbours))
    alignments = [
        set(longest_common_subsequence(hashes, neighbour)) for neighbour in neighbours
    ]
    match_counts = Counter(chain.from_iterable(alignments))

    def is_duplicate(neighbour: list[int], shared: set[int]) -> bool:
        for i in content:
            if zones[i] != _UNMARKED or match_counts[i] + (i not in shared) < len(
                alignments
            ):
                return i in shared
        # The other neighbours reveal no page-specific lines, so require similarity both ways.
        return shared.issuperset(
            content[:1] if 2 * len(shared) >= len(neighbour) else content
        )

    valid_alignments = [
        shared
        for neighbour, shared in zip(neighbours, alignments)
        if not is_duplicate(neighbour, shared)
    ]
    if not valid_alignments:
        return []
    shared_by_all = (
        set.intersection(*valid_alignments)
        if len(valid_alignments) == _N_NEIGHBOURS
        else set()
    )
    article_boilerplate = {i for i in shared_by_all if zones[i] == _ARTICLE}
    return sorted(
        article_boilerplate | {i for i in valid_alignments[0] if zones[i] < _ARTICLE}
    )


def _classify_zones(lines: Sequence[Line]) -> bytes:
    non_article_zone = (
        _FURNITURE
        if any(x.in_article and not x.is_furniture for x in lines)
        else _UNMARKED
    )

    def classify_line(line: Line) -> int:
        if line.is_furniture:
            return _FURNITURE
        if not line.in_article:
            return non_article_zone
        return _ARTICLE_HEADING if line.is_heading else _ARTICLE

    return bytes(map(classify_line, lines))


def _build_outlines(htmls: pa.Array) -> list[tuple]:
    outlines = []
    for lines in map(page_lines, htmls.to_pylist()):
        hashes = [xxhash.xxh3_64_intdigest(line.text.encode()) >> 1 for line in lines]
        outlines.append(
            (hashes, [len(line.text) for line in lines], _classify_zones(lines))
        )
    return outlines


def _render_main_texts(htmls: pa.Array, deletions: pa.Array) -> list[str]:
    texts = []
    for html, deleted in zip(htmls.to_pylist(), map(set, deletions.to_pylist())):
        lines = page_lines(html)
        keep_mask = (
            zone != _FURNITURE and i not in deleted
            for i, zone in enumerate(_classify_zones(lines))
        )
        texts.append(
            "\n".join(line.text for line, keep in zip(lines, keep_mask) if keep)
        )
    return texts
