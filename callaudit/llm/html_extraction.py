"""Extract article text from web pages by wrapper induction, learning each host's template from all its pages."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callaudit.llm.corpus import settle
from callaudit.llm.html_tree import Page
from callaudit.llm.wrappers import (
    Slot,
    extract_article_text,
    merge_wrappers,
    build_outline,
)
from callaudit.operators.keyed import skew_join


def induce_wrappers(pages: DataFrame, fan_in: int = 128) -> DataFrame:
    """Induce one `wrapper` per `host` from its distinct pages. `pages` must have `url` and `html` columns.

    Only page outlines (tags, counts and checksums) are shuffled. They are merged by tree aggregation
    in groups of about `fan_in`, so even a skewed host with a third of all pages is spread over many
    tasks. Groups are assigned by hash and merged in sorted order, so the result does not depend on
    row order.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")

    @F.arrow_udf("string")
    def build_outlines(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [build_outline(Page(html)).dump() for html in _decode_html(htmls)],
            pa.string(),
        )

    def merge_group(group: pa.Table) -> pa.Table:
        merged = merge_wrappers(map(Slot.load, sorted(group["wrapper"].to_pylist())))
        return group.select(["host", "n_groups", "group"])[:1].append_column(
            "wrapper", [[merged.dump()]]
        )

    pages_with_host = pages.select(
        _host().alias("host"), F.col("html").cast("binary")
    ).filter("host IS NOT NULL")
    group_counts = pages_with_host.groupBy("host").agg(
        F.ceil(F.count("*") / fan_in).alias("n_groups")
    )
    outlines = pages_with_host.select(
        "host", build_outlines("html").alias("wrapper")
    ).distinct()
    unmerged = skew_join(outlines, group_counts, ["host"]).withColumn(
        "group", F.expr("pmod(xxhash64(wrapper), n_groups)")
    )
    wrappers = None
    while True:
        merged = settle(
            unmerged.groupBy("host", "group").applyInArrow(
                merge_group, "host string, n_groups long, group long, wrapper string"
            )
        )
        finished = merged.filter("n_groups = 1").select("host", "wrapper")
        wrappers = finished if wrappers is None else wrappers.union(finished)
        unmerged = merged.filter("n_groups > 1").withColumn(
            "n_groups", F.ceil(F.col("n_groups") / fan_in)
        )
        unmerged = unmerged.withColumn("group", F.col("group") % F.col("n_groups"))
        if unmerged.isEmpty():
            return settle(wrappers)


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return each row's `page_id`, `url` and article `text`. If omitted, `wrappers` are induced from `pages`.

    Each page is aligned with its host's wrapper. Text that is constant across the host is treated
    as template, and the article is the region whose slots vary most. Menus, ads and comments also
    vary, so they are detected by their tags and names, link density and repeated structure. Text
    blocks are joined with two newlines, with character references decoded and whitespace collapsed.

    If a page has no host, or its host has no other article, extraction uses only the page's markup.
    Null or empty HTML produces an empty text, and long pages are not truncated. Duplicate rows are
    preserved in the output but count once in the wrapper. Ties between regions go to the first one.
    Other columns are ignored.
    """
    wrappers = induce_wrappers(pages) if wrappers is None else wrappers

    def extract_articles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_wrapper = lru_cache(256)(
            lambda serialized: serialized and Slot.load(serialized)
        )
        for batch in batches:
            html_wrapper_pairs = zip(_decode_html(batch["html"]), batch["wrapper"])
            texts = [
                extract_article_text(Page(html), load_wrapper(wrapper.as_py()))
                for html, wrapper in html_wrapper_pairs
            ]
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    pages_with_host = pages.select(
        "page_id",
        F.col("url").cast("string"),
        F.col("html").cast("binary"),
        _host().alias("host"),
    )
    output_schema = pages_with_host.select(
        "page_id", "url", F.col("url").alias("text")
    ).schema.toNullable()
    return skew_join(pages_with_host, wrappers, ["host"], "left").mapInArrow(
        extract_articles, output_schema
    )


def _host() -> Column:
    host = F.regexp_extract(
        F.col("url").cast("string"),
        r"^(?:[A-Za-z][\w+.-]*:)?(?://)(?:[^/?#@]*@)?([^/?#:]+)",
        1,
    )
    return F.nullif(F.lower(host), F.lit(""))


def _decode_html(htmls: pa.Array) -> Iterator[str]:
    return ((html.as_py() or b"").decode(errors="replace") for html in htmls)
