"""Main-text extraction from web pages using per-host wrapper induction."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epimart.llm.batches import map_text_batches, text_or_empty
from epimart.llm.dom import extract_outline, parse
from epimart.llm.wrappers import extract_articles
from epimart.sources.scratch import materialize

_MAX_COHORT_BYTES = 16 << 20
# Minimum expected number of pages per cohort when a layout is split across cohorts.
_LAYOUT_PAGES = 16
# Layout sizes are estimated from a 1-in-N sample, since computing an outline requires a parse.
_COUNTING_STEP = 4


def extract_host(url: Column | str) -> Column:
    """Return the lowercased URL host without user info or port, or an empty string if absent."""
    host_pattern = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
    return F.regexp_extract(F.lower(F.trim(text_or_empty(url))), host_pattern, 1)


def extract_main_text(
    pages: DataFrame, cohort_pages: int = 64, spread_hosts: int = 1_000_000
) -> DataFrame:
    """Extract each page's article text, dropping template, menus, ads, forms, scripts and comments.

    Reads `page_id`, `url` and `html`; other columns are ignored. Returns one row per input row
    with `page_id`, `url`, `text` (the article's blocks in document order, joined by a space) and
    `n_chars`. `text` is empty if the page is null, empty or has no article.

    Each host's pages are partitioned by layout into cohorts of about `cohort_pages`, and one
    wrapper is induced per cohort from all of its pages. Pages with a rare top-level structure are
    co-located so that their shared template can be detected. The HTML is shuffled once, large
    hosts are distributed across many tasks, and each task buffers one cohort at a time. If a page
    is the only one on its host, or its URL has no host, extraction relies on its markup and text
    distribution. Duplicate pages count once towards the template and produce the same text. Empty
    input returns an empty DataFrame.

    Only hosts and layouts with more than 1 / `spread_hosts` of all pages are split across tasks.
    There are at most about `spread_hosts` of these, which bounds the size of the broadcast lookup
    tables (a few numbers per entry). Anything smaller goes to a single task, which splits it into
    cohorts as it streams the pages.
    """
    rows = pages.select(
        "page_id",
        "url",
        text_or_empty("html").alias("html"),
        extract_host("url").alias("host"),
    )
    keyed = rows.withColumns(
        {"host_hash": F.xxhash64("host"), "luck": F.xxhash64("page_id", "url", "html")}
    )
    skew_threshold = pages.count() // spread_hosts
    is_large = F.col("count") > max(cohort_pages, skew_threshold)
    n_cohorts = F.ceil(F.col("count") / cohort_pages).alias("cohorts")
    large_hosts = (
        keyed.groupBy("host_hash")
        .count()
        .filter(is_large)
        .select("host_hash", n_cohorts)
    )
    host_pages = keyed.join(
        F.broadcast(materialize(large_hosts, "large-hosts")), "host_hash", "left"
    )
    layout_ranges = F.broadcast(
        _assign_layout_ranges(
            host_pages, min(_LAYOUT_PAGES, cohort_pages), skew_threshold
        )
    )

    salted_cohort = F.col("first") + F.pmod("luck", "width")
    host_cohort = F.pmod(
        F.coalesce(salted_cohort, "layout"), F.coalesce("cohorts", F.lit(1))
    )
    cohort_id = F.when(F.col("host") == "", F.col("luck")).otherwise(host_cohort)
    partitioned = (
        _with_layouts(host_pages)
        .join(layout_ranges, "layout", "left")
        .select(*rows.columns, "outline", cohort_id.alias("cohort"))
        .repartition("host", "cohort")
        .sortWithinPartitions("host", "cohort", "outline", "page_id", "url", "html")
    )
    output_schema = rows.select("page_id", "url", F.col("html").alias("text")).schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cohort in _iter_cohorts(batches, 4 * cohort_pages):
            articles = extract_articles(
                [parse(html) for html in cohort["html"].to_pylist()]
            )
            yield cohort.select(["page_id", "url"]).append_column(
                "text", pa.array(articles)
            )

    return partitioned.mapInArrow(extract, output_schema).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def _with_layouts(pages: DataFrame) -> DataFrame:
    """Add each page's `outline` and a `layout` key that hashes its host and outline."""
    outlines = map_text_batches(
        "html", "string", lambda texts: [extract_outline(parse(html)) for html in texts]
    )
    return pages.withColumn("outline", outlines).withColumn(
        "layout", F.xxhash64("host", "outline")
    )


def _assign_layout_ranges(
    host_pages: DataFrame, layout_pages: int, skew_threshold: int
) -> DataFrame:
    """Assign each frequent `layout` of a large host a range of `width` cohorts from `first`.

    A host's ranges are consecutive and wrap around its cohorts, which keeps cohort sizes balanced.
    """
    sampled = host_pages.filter(
        F.isnotnull("cohorts") & (F.pmod(F.hash("luck"), _COUNTING_STEP) == 0)
    )
    counts = _with_layouts(sampled).groupBy("host_hash", "cohorts", "layout").count()
    estimated_size = F.col("count") * _COUNTING_STEP
    frequent_layouts = counts.filter(
        estimated_size > max(_COUNTING_STEP, skew_threshold)
    )
    width = F.least(
        F.greatest(F.floor(estimated_size / layout_pages), F.lit(1)), "cohorts"
    )
    first_cohort = (
        F.sum(width).over(Window.partitionBy("host_hash").orderBy("layout")) - width
    )
    ranges = frequent_layouts.select(
        "layout", first_cohort.alias("first"), width.alias("width")
    )
    return materialize(ranges, "layouts")


def _iter_cohorts(
    batches: Iterator[pa.RecordBatch], max_pages: int
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per cohort from sorted rows, splitting cohorts over the page or byte limit.

    Each split flushes about half of the buffer, so that the final chunk is not left with too few
    pages to infer a template from.
    """
    buffer, sizes, current_key = [], [], None
    for batch in batches:
        keys = zip(batch["host"].to_pylist(), batch["cohort"].to_pylist())
        for row, (key, size) in enumerate(
            zip(keys, pc.binary_length(batch["html"]).to_pylist())
        ):
            if buffer and key != current_key:
                yield pa.concat_batches(buffer)
                buffer, sizes = [], []
            while buffer and (
                len(buffer) == max_pages or sum(sizes) + size > _MAX_COHORT_BYTES
            ):
                split_idx = _find_split_index(
                    [page["outline"][0].as_py() for page in buffer]
                )
                yield pa.concat_batches(buffer[:split_idx])
                del buffer[:split_idx], sizes[:split_idx]
            buffer.append(batch[row : row + 1])
            sizes.append(size)
            current_key = key
    if buffer:
        yield pa.concat_batches(buffer)


def _find_split_index(outlines: list[str]) -> int:
    """Return the layout boundary closest to the midpoint, or the midpoint if none is nearby."""
    middle = (len(outlines) + 1) // 2
    radius = len(outlines) // 4
    candidates = range(middle - radius, middle + radius)
    boundaries = (idx for idx in candidates if outlines[idx - 1] != outlines[idx])
    return min(boundaries, key=lambda idx: abs(idx - middle), default=middle)
