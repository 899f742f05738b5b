"""Extract the main text of web pages by removing each site's template.

Each page is parsed once into text blocks and hashed element subtrees. Spark counts the subtrees
per host and removes those that recur on many of the host's pages, which catches boilerplate that
tags and class names do not identify. Boilerplate that varies between pages, such as ads and reader
comments, never recurs and is detected from its markup instead.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm import batches, urls
from staylens.llm.html_outline import outline
from staylens.llm.words import let
from staylens.sources.lookup import Lookup
from staylens.sources.scratch import materialize

_OUTLINE_SCHEMA = (
    "blocks array<string>, subtrees array<struct<key: bigint, first: int, last: int>>"
)
_SUBTREE_TYPE = pa.struct({"key": pa.int64(), "first": pa.int32(), "last": pa.int32()})


@dataclass(frozen=True)
class TemplateThreshold:
    """Minimum count (`pages`) and fraction (`share`) of a host's pages for a template subtree."""

    pages: int
    share: float

    def holds(self, page_count: Column, host_pages: Column) -> Column:
        """Return whether a subtree on `page_count` of `host_pages` pages meets both minimums."""
        return (page_count >= self.pages) & (page_count >= host_pages * self.share)


def _parse_outlines(pages: pa.Array) -> list[pa.Array]:
    blocks, subtrees = zip(*map(outline, pages.to_pylist()))
    return [
        pa.array(blocks, pa.list_(pa.string())),
        pa.array(subtrees, pa.list_(_SUBTREE_TYPE)),
    ]


def _detect_templates(
    outlines: DataFrame,
    wrapper_threshold: TemplateThreshold,
    prose_threshold: TemplateThreshold,
) -> DataFrame:
    """Return the `template` keys per `host`, at most (mean subtrees per page / share) of them."""
    keys = F.array_distinct("subtrees.key")
    valid_outlines = outlines.filter((F.col("host") != "") & (F.size("subtrees") > 0))
    distinct_pages = valid_outlines.select("host", keys.alias("keys")).distinct()
    host_counts = Lookup(
        distinct_pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    )
    subtree_counts = (
        distinct_pages.select("host", F.explode("keys").alias("key"))
        .groupBy("host", "key")
        .count()
    )
    candidates = subtree_counts.filter(
        F.col("count") >= min(wrapper_threshold.pages, prose_threshold.pages)
    )
    count_columns = F.col("count"), F.col("host_pages")
    is_template = F.when(
        F.col("key") < 0, prose_threshold.holds(*count_columns)
    ).otherwise(wrapper_threshold.holds(*count_columns))
    template_keys = host_counts.join_to(candidates, ["host"]).filter(is_template)
    return template_keys.groupBy("host").agg(F.collect_list("key").alias("template"))


def extract_text(
    pages: DataFrame,
    wrapper_threshold: TemplateThreshold = TemplateThreshold(pages=3, share=0.5),
    prose_threshold: TemplateThreshold = TemplateThreshold(pages=8, share=0.9),
) -> DataFrame:
    """Extract main text from each page's full `html` as `page_id`, `url`, `text` and `n_chars`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Articles often quote the same sentences, so paragraphs, lists and headings use
    the stricter `prose_threshold`; other elements use `wrapper_threshold`. Pages with the same host
    and content count once, so an article served at many URLs is not mistaken for a template.

    Null or empty HTML yields empty text, and malformed markup is parsed on a best-effort basis.
    Pages whose URL is null or has no host belong to no site. Duplicate input rows are preserved.
    """
    parsed = batches.derive_columns(
        pages,
        batches.text_or_empty("html"),
        _parse_outlines,
        _OUTLINE_SCHEMA,
        ["page_id", "url"],
    )
    outlines = materialize(parsed.withColumn("host", urls.extract_host("url")))
    with_templates = Lookup(
        _detect_templates(outlines, wrapper_threshold, prose_threshold)
    ).join_to(outlines, ["host"])

    def remove_template_blocks(subtrees: Column) -> Column:
        def is_content(_: Column, index: Column) -> Column:
            return ~F.exists(
                subtrees, lambda s: (s["first"] <= index) & (index < s["last"])
            )

        return F.filter("blocks", is_content)

    template_subtrees = F.filter(
        "subtrees", lambda s: F.array_contains("template", s["key"])
    )
    text = F.array_join(let(template_subtrees, remove_template_blocks), "\n")
    extracted = with_templates.select("page_id", "url", text.alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))
