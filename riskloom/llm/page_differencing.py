"""Extract the main text of web pages by diffing each against its nearest pages on the same host.

Pages that are neighbours by URL path usually share a template. Their lines are aligned by longest
common subsequence, and the aligned lines are treated as boilerplate. Differencing alone would keep
adverts and menus that change from page to page, and drop a sentence that two articles happen to
share. Explicit markup therefore takes precedence (see `kernels.html_lines`), and differencing
classifies the remaining lines.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice
from os.path import commonprefix
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    sequence,
    size,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm.corpus import checkpoint_and_count
from riskloom.llm.kernels.alignment import longest_common_subsequence
from riskloom.llm.kernels.arrays import split_batches
from riskloom.llm.kernels.html_lines import text_lines
from riskloom.operators.running import (
    group_sum,
    previous,
    row_number,
    running_sum,
    with_running_aggregates_by_block,
)
from riskloom.staging import Counted, broadcast_if_small, semi_join

# Number of nearest non-duplicate pages that must contain a line for it to count as boilerplate.
NUM_REFERENCE_PAGES = 2

# Maximum number of pages and runs compared in one tile. Neither limits a page's search radius.
_PAGES_PER_TILE = 256
_RUNS_PER_TILE = 32
_SEARCH_GROWTH_FACTOR = 16
_MAX_BATCH_BYTES = 4 << 20
# Captures the host (without scheme, user info, "www." or port) and the rest of the URL up to the fragment.
_URL_PATTERN = r"(?is)^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)(?::\d*)?([^#]*)"
_LINE_DTYPE = np.dtype([("hash", "<i8"), ("size", "<i4"), ("declared", "?")])
# Field order defines the sort order of reference pages, nearest first.
_REFERENCE_PAGE_TYPE = pa.struct(
    {
        "apart": pa.int32(),
        "steps": pa.int64(),
        "later": pa.bool_(),
        "shared": pa.list_(pa.int32()),
    }
)
_COMPARISON_SCHEMA = pa.schema(
    {
        "page": pa.int64(),
        "place": pa.int64(),
        "from_first": pa.bool_(),
        "to_last": pa.bool_(),
        "before": pa.list_(_REFERENCE_PAGE_TYPE),
        "after": pa.list_(_REFERENCE_PAGE_TYPE),
    }
)


def extract_main_text(pages: DataFrame, duplicate_threshold: float = 0.9) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each input row of ``page_id``, ``url`` and ``html``.

    The text has one line per block, with character references decoded and whitespace collapsed. A line
    is removed if it also appears in the two nearest reference pages, or in the only one available. A
    page that shares at least ``duplicate_threshold`` of the text is a near-duplicate and gives no
    information about the template, so all such pages are skipped. Consecutive pages that are
    near-duplicates of each other form a run. Its members take their reference pages from outside the
    run, and its first page represents it in comparisons with all other pages.

    Null HTML yields empty text. A page that has no host, or is the only page on its host, is extracted
    from its markup alone. Pages on the same host with identical lines get identical text: a line removed
    for one of their URLs is removed for all. Pages with the same path are ordered by a hash. Other input
    columns are ignored.
    """
    host, path = (regexp_extract("url", _URL_PATTERN, group) for group in (1, 2))
    parsed = checkpoint_and_count(_parse_pages(pages)).rows.withColumn(
        "host", lower(host)
    )
    parsed = parsed.withColumn("page", xxhash64("host", "lines"))
    with_paths = parsed.select("host", path.alias("path"), "page", "lines")
    outlines = checkpoint_and_count(
        with_paths.where("host != '' AND length(lines) > 0").distinct()
    )
    template_lines = checkpoint_and_count(
        _find_template_lines(
            _assign_runs(outlines, duplicate_threshold), duplicate_threshold
        ),
        weight=size("deleted"),
    )
    with_template_lines = parsed.drop("host", "lines").join(
        broadcast_if_small(template_lines), "page", "left"
    )
    return with_template_lines.mapInArrow(
        _assemble_main_text,
        parsed.select("page_id", "url", lit("").alias("text")).schema,
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into compressed ``content`` and an outline of its ``lines``.

    The outline holds only each line's hash, size and ``declared`` flag, so it is small enough to shuffle.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=1)
        for batch in split_batches(batches, _MAX_BATCH_BYTES):
            contents, outlines = [], []
            for lines in map(text_lines, batch["text"].to_pylist()):
                contents.append(
                    compressor.compress("\n".join(line.text for line in lines).encode())
                )
                outline = [
                    (_hash(line.text), len(line.text), line.declared) for line in lines
                ]
                outlines.append(np.array(outline, _LINE_DTYPE).tobytes())
            parsed = batch.drop_columns("text").append_column(
                "content", pa.array(contents, pa.binary())
            )
            yield parsed.append_column("lines", pa.array(outlines, pa.binary()))

    html_df = pages.select(
        "page_id", "url", make_valid_utf8(coalesce("html", lit(""))).alias("text")
    )
    return html_df.mapInArrow(
        parse_batches,
        f"page_id {html_df.dtypes[0][1]}, url string, content binary, lines binary",
    )


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _assign_runs(outlines: Counted, duplicate_threshold: float) -> DataFrame:
    """Group each host's pages, ordered by path, into runs of consecutive near-duplicates.

    Adds the page's row number (``place``), its ``run`` number, whether it starts that run (``leads``)
    and the host's run count (``runs``). A page is ``undecided`` if any of its lines is not declared as
    content by the markup.
    """

    @arrow_udf("boolean")
    def is_run_start(
        current_outlines: pa.Array, previous_outlines: pa.Array
    ) -> pa.Array:
        pairs = zip(
            map(_unpack_lines, current_outlines.to_pylist()),
            map(_unpack_lines, previous_outlines.to_pylist()),
        )
        return pa.array(
            [not _are_near_duplicates(*pair, duplicate_threshold) for pair in pairs],
            pa.bool_(),
        )

    @arrow_udf("boolean")
    def has_undeclared_lines(page_outlines: pa.Array) -> pa.Array:
        return pa.array(
            [
                not _unpack_lines(outline)["declared"].all()
                for outline in page_outlines.to_pylist()
            ],
            pa.bool_(),
        )

    window_keys = ["host"], ["path", "page"]
    with_previous = with_running_aggregates_by_block(
        outlines.rows, outlines, *window_keys, before=previous(col("lines"))
    )
    flag_columns = {
        "leads": is_run_start("lines", "before"),
        "undecided": has_undeclared_lines("lines"),
    }
    flagged = checkpoint_and_count(
        with_previous.withColumns(flag_columns).drop("before")
    )
    run_starts = col("leads").cast("long")
    aggregates = {
        "place": row_number(),
        "run": running_sum(run_starts),
        "runs": group_sum(run_starts),
    }
    return checkpoint_and_count(
        with_running_aggregates_by_block(
            flagged.rows, flagged, *window_keys, **aggregates
        )
    ).rows


def _find_template_lines(pages: DataFrame, duplicate_threshold: float) -> DataFrame:
    """Return the indices of the template lines to remove, for each page that has any.

    Adjacent runs may also be near-duplicates of a page. The search radius then grows until the page has
    enough reference pages on each side or the whole host has been searched.
    """
    representatives = pages.where("leads").select("host", "path", "lines", "run")
    pending_pages = pages.where("undecided")
    radius = NUM_REFERENCE_PAGES
    results = []
    while True:
        comparisons = checkpoint_and_count(
            _search_nearby_runs(
                pending_pages, representatives, radius, duplicate_threshold
            ),
            weight=(~col("done")).cast("long"),
        )
        results.append(
            comparisons.rows.where("done").select(
                "page", explode("deleted").alias("line")
            )
        )
        if not comparisons.size:
            return (
                reduce(DataFrame.union, results)
                .groupBy("page")
                .agg(collect_set("line").alias("deleted"))
            )
        pending_keys = Counted(
            comparisons.rows.where("NOT done").select("page", "place"), comparisons.size
        )
        pending_pages = semi_join(pages, pending_keys, "page", "place")
        radius = radius * _SEARCH_GROWTH_FACTOR


def _search_nearby_runs(
    pages: DataFrame,
    representatives: DataFrame,
    radius: int,
    duplicate_threshold: float,
) -> DataFrame:
    """Compare each page with the runs within ``radius`` and return its template line indices as ``deleted``.

    A page is ``done`` if a wider search could not change the result. The work is split into tiles to
    avoid skew, so even the largest host and the longest run are spread over all tasks.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        rows = [
            row | {"lines": _unpack_lines(row["lines"])}
            for row in tile.sort_by("run").to_pylist()
        ]
        candidates = [row for row in rows if row["place"] is None]
        comparisons = []
        common_lines = reduce(
            lambda acc, lines: acc[_align_lines(acc, lines)],
            (candidate["lines"] for candidate in candidates),
        )
        for page in (row for row in rows if row["place"] is not None):
            # If the lines common to all candidates meet the threshold, every candidate is a near-duplicate.
            eligible = (
                []
                if _meets_coverage_threshold(
                    page["lines"],
                    _align_lines(page["lines"], common_lines),
                    duplicate_threshold,
                )
                else candidates
            )
            candidates_by_side = {
                "before": (
                    candidate
                    for candidate in reversed(eligible)
                    if candidate["run"] < page["run"]
                ),
                "after": (
                    candidate
                    for candidate in eligible
                    if candidate["run"] > page["run"]
                ),
            }
            references = {
                side: list(
                    islice(
                        _find_reference_pages(
                            page, side_candidates, duplicate_threshold
                        ),
                        NUM_REFERENCE_PAGES,
                    )
                )
                for side, side_candidates in candidates_by_side.items()
            }
            comparisons.append(page | references)
        return pa.Table.from_pylist(comparisons, _COMPARISON_SCHEMA)

    run = col("run")
    tile_keys = ["host", "group", "part"]
    first_run = greatest(run - radius, lit(1))
    last_run = least(run + radius, col("runs"))
    tiled_pages = pages.select(
        *representatives.columns,
        "page",
        "place",
        (first_run == 1).alias("from_first"),
        (last_run == col("runs")).alias("to_last"),
        floor(col("place") / _PAGES_PER_TILE).alias("part"),
        explode(
            sequence(
                floor(first_run / _RUNS_PER_TILE), floor(last_run / _RUNS_PER_TILE)
            )
        ).alias("group"),
    )
    tiled_candidates = representatives.withColumn(
        "group", floor(run / _RUNS_PER_TILE)
    ).join(tiled_pages.select(tile_keys).distinct(), tile_keys[:2])
    tiles = tiled_pages.unionByName(tiled_candidates, allowMissingColumns=True).groupBy(
        tile_keys
    )
    by_page = tiles.applyInArrow(
        compare_tile, from_arrow_schema(_COMPARISON_SCHEMA)
    ).groupBy("page", "place")
    references_before, references_after = (
        flatten(collect_list(side)) for side in ("before", "after")
    )
    shared_indices = F.slice(
        sort_array(concat(references_before, references_after)), 1, NUM_REFERENCE_PAGES
    )["shared"]
    done_before = bool_or("from_first") | (
        size(references_before) >= NUM_REFERENCE_PAGES
    )
    done_after = bool_or("to_last") | (size(references_after) >= NUM_REFERENCE_PAGES)
    template_indices = aggregate(
        shared_indices,
        get(shared_indices, 0),
        lambda acc, indices: array_intersect(acc, indices),
    )
    return by_page.agg(
        template_indices.alias("deleted"), (done_before & done_after).alias("done")
    )


def _find_reference_pages(
    page: dict[str, Any],
    candidates: Iterator[dict[str, Any]],
    duplicate_threshold: float,
) -> Iterator[tuple]:
    """For each non-duplicate candidate, yield its distance and the indices of the page's undeclared lines it shares."""
    lines = page["lines"]
    for candidate in candidates:
        aligned_indices, run_offset = (
            _align_lines(lines, candidate["lines"]),
            candidate["run"] - page["run"],
        )
        if not _meets_coverage_threshold(lines, aligned_indices, duplicate_threshold):
            shared_indices = [
                index for index in aligned_indices if not lines["declared"][index]
            ]
            yield -len(commonprefix([page["path"], candidate["path"]])), abs(
                run_offset
            ), run_offset > 0, shared_indices


def _unpack_lines(outline: bytes | None) -> np.ndarray:
    return np.frombuffer(outline or b"", _LINE_DTYPE)


def _align_lines(lines: np.ndarray, other_lines: np.ndarray) -> list[int]:
    return longest_common_subsequence(
        lines["hash"].tolist(), other_lines["hash"].tolist()
    )


def _meets_coverage_threshold(
    lines: np.ndarray, aligned_indices: list[int], duplicate_threshold: float
) -> bool:
    return (
        lines["size"][aligned_indices].sum()
        >= duplicate_threshold * lines["size"].sum()
    )


def _are_near_duplicates(
    lines: np.ndarray, other_lines: np.ndarray, duplicate_threshold: float
) -> bool:
    """Return whether the shared text meets the threshold for both pages; checking the longer page is sufficient."""
    shorter, longer = sorted(
        (lines, other_lines), key=lambda outline: outline["size"].sum()
    )
    return len(shorter) > 0 and _meets_coverage_threshold(
        longer, _align_lines(longer, shorter), duplicate_threshold
    )


def _assemble_main_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        texts = []
        for content, template_indices in zip(
            batch["content"], batch["deleted"].to_pylist()
        ):
            text = decompressor.decompress(content.as_py())
            if indices_to_remove := set(template_indices or ()):
                text = b"\n".join(
                    line
                    for index, line in enumerate(text.split(b"\n"))
                    if index not in indices_to_remove
                )
            texts.append(text)
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
