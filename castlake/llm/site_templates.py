"""Extract the main text of web pages by removing site template (boilerplate) blocks.

Element subtrees are hashed and counted per host, and those that appear on many of the host's pages
are removed. Descendants of a repeated subtree repeat at least as often, so only the innermost block
element around each piece of text needs counting. Blocks are counted whether or not the markup flags
them as boilerplate, so a template flagged on only some pages is also removed from the others.

Counts are partially aggregated before the shuffle, and results are joined back by page rather than
by host, so even a host with a third of all pages is spread across all tasks. HTML is never shuffled.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlake.functions.scalar import coalesce_default
from castlake.llm.frames import alias_columns, unused_column_name, with_lookup
from castlake.llm.html_blocks import all_blocks
from castlake.llm.workers import make_row_udf
from castlake.operators.skew import skew_join
from castlake.runtime.scratch import keeps_only_result, materialize

_BLOCKS_SCHEMA = "array<struct<text: string, subtree: bigint, in_article: boolean>>"
_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)


@dataclass(frozen=True)
class TemplateThreshold:
    """Minimum count and fraction of a host's distinct pages for a subtree to count as template."""

    pages: int
    share: float = 0.0

    def is_reached(self, count_col: str) -> Column:
        return F.col(count_col) >= F.greatest(
            F.lit(self.pages), self.share * F.col("host_pages")
        )


def extract_main_text(
    pages: DataFrame,
    anywhere: TemplateThreshold = TemplateThreshold(pages=3),
    in_articles: TemplateThreshold = TemplateThreshold(pages=5, share=0.7),
) -> DataFrame:
    """Replace ``html`` with ``text`` (its blocks joined by newlines), and add ``n_chars`` and
    ``template_blocks``, the number of template blocks removed.

    Outside article elements, a fixed page count is enough regardless of host size. Articles quote
    each other, so a subtree inside one must appear in the main text of most of the host's pages.
    Pages of a host with identical main text count once, so duplicate rows and pages served under
    many URLs keep their text. No template is detected for a page whose ``url`` is null or has no
    host. Null ``html`` yields empty text. ID columns are not used.
    """
    blocks_col = unused_column_name(pages, "blocks")
    parse_udf = make_row_udf(pages.sparkSession, all_blocks, _BLOCKS_SCHEMA)
    parsed = pages.withColumn(blocks_col, parse_udf("html")).drop("html")
    host = F.translate(
        F.regexp_extract("url", _HOST_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )
    subtrees = F.col(blocks_col)["subtree"]
    in_article = F.col(blocks_col)["in_article"]
    is_main = F.transform(blocks_col, lambda block: block["text"] != "")
    key_exprs = {
        "host": F.when(host != "", F.xxhash64(host)).otherwise(0),
        "outline": F.xxhash64(subtrees, in_article, is_main),
    }
    main_blocks = F.filter(blocks_col, lambda block: block["text"] != "")
    outlines = parsed.select(
        *alias_columns(key_exprs),
        F.when(
            F.size(main_blocks) > 0,
            F.xxhash64(main_blocks["subtree"], main_blocks["in_article"]),
        ).alias("content"),
        F.arrays_zip(
            subtrees.alias("subtree"),
            in_article.alias("in_article"),
            is_main.alias("is_main"),
        ).alias("blocks"),
    )

    def remove_template_blocks(template: Column) -> Column:
        removed_positions = coalesce_default(template["positions"], F.array())
        block_texts = F.col(blocks_col)
        kept_positions = F.array_except(
            F.transform(block_texts, lambda _, position: position), removed_positions
        )
        lines = F.transform(kept_positions, lambda position: block_texts[position])
        text = F.array_join(F.array_remove(lines, ""), "\n")
        return F.struct(
            text.alias("text"), F.size(removed_positions).alias("template_blocks")
        )

    # Use a sort-merge join: there is nearly one row per page, and disk size understates memory use.
    templates = _find_template_positions(outlines, anywhere, in_articles).hint("merge")
    page_key_col = unused_column_name(pages, "page")
    keyed_pages = parsed.withColumns(
        {
            page_key_col: F.struct(*alias_columns(key_exprs)),
            blocks_col: F.col(blocks_col)["text"],
        }
    )
    join_keys = {name: F.col(page_key_col)[name] for name in key_exprs}
    extracted = with_lookup(
        keyed_pages, join_keys, templates, remove_template_blocks
    ).drop(blocks_col, page_key_col)
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


@keeps_only_result
def _find_template_positions(
    outlines: DataFrame, anywhere: TemplateThreshold, in_articles: TemplateThreshold
) -> DataFrame:
    """Return the ``positions`` of template blocks for each ``host`` and page ``outline``."""
    distinct_outlines = materialize(outlines.distinct()).where("host != 0")
    host_counts = materialize(
        distinct_outlines.groupBy("host").agg(
            F.count_distinct("content").alias("host_pages")
        )
    )
    exploded_blocks = distinct_outlines.select(
        "host", "outline", "content", F.posexplode("blocks").alias("position", "block")
    ).select("host", "outline", "content", "position", "block.*")
    subtree_counts = (
        exploded_blocks.groupBy("host", "subtree", "content")
        .agg(F.bool_or("is_main").alias("is_main"))
        .groupBy("host", "subtree")
        .agg(F.count("*").alias("pages"), F.count_if("is_main").alias("main_texts"))
    )
    candidates = materialize(
        subtree_counts.where(F.col("pages") >= min(anywhere.pages, in_articles.pages))
    )
    meets_page_threshold = anywhere.is_reached("pages")
    meets_article_threshold = in_articles.is_reached("main_texts")
    templates = materialize(
        skew_join(candidates, host_counts, "host").where(
            meets_page_threshold | meets_article_threshold
        )
    )

    is_template = F.when(F.col("in_article"), meets_article_threshold).otherwise(
        meets_page_threshold
    )
    template_blocks = skew_join(exploded_blocks, templates, ["host", "subtree"]).where(
        is_template
    )
    return template_blocks.groupBy("host", "outline").agg(
        F.collect_list("position").alias("positions")
    )
