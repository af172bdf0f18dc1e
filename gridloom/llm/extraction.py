"""Main-text extraction from web pages using site-level template removal.

Menus, notices and other boilerplate repeat across the pages of a host, while articles do not. DOM subtrees are
hashed and counted per host, and the frequent ones are removed. The container with the most remaining text is
selected as the article. Boilerplate that varies between pages, such as adverts and reader comments, cannot be
detected by frequency and is filtered by its markup instead.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gridloom.functions.columns import formulas, named
from gridloom.llm.hosts import extract_host
from gridloom.llm.page_tree import (
    LIKE_CONTENT,
    LIKE_FURNITURE,
    MARKED_CONTENT,
    PageLayout,
    article_mask,
    parse_page,
    non_template_mask,
)
from gridloom.llm.texts import map_texts
from gridloom.operators.skew import salted_join
from gridloom.workspace import materialize

_PAGE_TREE_SCHEMA = """
    story long,
    blocks array<string>,
    layout struct<zones: array<int>, weights: array<int>, headline: int>,
    subtrees array<struct<digest: long, first_block: int, end_block: int, likeness: int>>
"""
_BLOCK_SELECTION_SCHEMA = "kept array<boolean>, n_template_blocks int"
# If no host has more templates than this, use a per-host array lookup to avoid shuffling the page text.
_LISTED_TEMPLATES = 2000


@dataclass(frozen=True)
class TemplateThresholds:
    """Frequency thresholds for classifying a subtree as part of a site's template.

    A subtree must appear on at least `pages` of its host's pages, and on at least a fraction `share` of them.
    `share` is low because a site may rotate many menus and notices. Articles can also have stock sentences in common,
    so a standalone paragraph, or anything inside a marked article, must meet `content_share`.

    The template of one section of a large host may miss both fractions. Outside a marked article, appearing on
    `pages_on_any_host` pages is therefore sufficient, regardless of host size.
    """

    pages: int = 5
    share: float = 0.02
    content_share: float = 0.8
    pages_on_any_host: int = 1000


def extract_main_text(
    pages: DataFrame,
    thresholds: TemplateThresholds = TemplateThresholds(),
    use_markup: bool = True,
) -> DataFrame:
    """Extract the main text from each page's full `html`.

    Returns `page_id`, `url`, `text` and `n_template_blocks` (the number of template blocks removed) per input row.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by a blank line.
    If `use_markup` is false, only the template and non-rendered content are removed. Null html yields empty text, and
    a page without a host has no template. If two containers have the same amount of text, the first is selected as
    the article. Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    trees = materialize(
        parse_page_trees(pages).withColumn("row", F.monotonically_increasing_id())
    )
    templates = materialize(find_site_templates(trees, thresholds))
    selection_type = to_arrow_type(StructType.fromDDL(_BLOCK_SELECTION_SCHEMA))

    def select_blocks(
        layout: dict, template_subtrees: list[dict]
    ) -> tuple[list[bool], int]:
        keep_mask = non_template_mask(
            PageLayout(**layout),
            [tuple(subtree.values()) for subtree in template_subtrees],
        )
        return (
            article_mask(PageLayout(**layout), keep_mask) if use_markup else keep_mask
        ), keep_mask.count(False)

    @F.arrow_udf(_BLOCK_SELECTION_SCHEMA)
    def select_blocks_udf(layouts: pa.Array, template_subtrees: pa.Array) -> pa.Array:
        return pa.array(
            map(select_blocks, layouts.to_pylist(), template_subtrees.to_pylist()),
            selection_type,
        )

    return (
        _with_template_subtrees(trees, templates)
        .withColumn(
            "verdict", select_blocks_udf("layout", F.coalesce("recurring", F.array()))
        )
        .selectExpr(
            "page_id",
            "url",
            r"array_join(filter(blocks, (block, place) -> verdict.kept[place]), '\n\n') AS text",
            "verdict.n_template_blocks",
        )
    )


def parse_page_trees(pages: DataFrame) -> DataFrame:
    """Parse each page once into `host`, `story` (a content hash), `blocks`, `layout` and `subtrees` columns."""
    tree_type = to_arrow_type(StructType.fromDDL(_PAGE_TREE_SCHEMA))

    def parse_batch(texts: pa.Array) -> pa.Array:
        return pa.array([parse_page(html) for html in texts.to_pylist()], tree_type)

    parsed = named(
        host=extract_host(F.col("url")),
        tree=map_texts(F.col("html"), _PAGE_TREE_SCHEMA, lambda: parse_batch),
    )
    return pages.select("page_id", "url", *parsed).select(
        "page_id", "url", "host", "tree.*"
    )


def find_site_templates(
    trees: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return one row per template subtree, keyed by `host` and `digest`.

    `n_pages` is the subtree's page count, and `reach` is the highest content-likeness level at which it is removed.
    Pages are deduplicated by `story`, so a page fetched or updated many times is not mistaken for a template.
    """
    max_likeness_expr = f"""CASE
        WHEN n_pages >= {thresholds.content_share} * all_pages THEN {MARKED_CONTENT}
        WHEN n_pages >= {thresholds.pages_on_any_host} THEN {LIKE_CONTENT}
        ELSE {LIKE_FURNITURE}
    END"""
    subtree_counts = (
        trees.where("host IS NOT NULL")
        .selectExpr(
            "xxhash64(host) AS site", "story", "explode(subtrees.digest) AS digest"
        )
        .groupBy("site", "digest")
        .agg(*named(n_pages="count(DISTINCT story)"))
        .where(F.col("n_pages") >= thresholds.pages)
    )
    host_sizes = trees.groupBy("host").agg(
        *named(site="xxhash64(host)", all_pages="count(DISTINCT story)")
    )
    return (
        salted_join(
            materialize(subtree_counts),
            materialize(host_sizes),
            ["site"],
            spread_by=["digest"],
        )
        .where(
            f"n_pages >= {thresholds.share} * all_pages OR n_pages >= {thresholds.pages_on_any_host}"
        )
        .select("host", "digest", "n_pages", *named(reach=max_likeness_expr))
    )


def _with_template_subtrees(trees: DataFrame, templates: DataFrame) -> DataFrame:
    """Add a `recurring` column with the page count and block range of each template subtree on the page.

    The array-lookup plan and the explode-and-join plan find the same subtrees.
    """
    if (
        templates.groupBy("host")
        .count()
        .where(F.col("count") > _LISTED_TEMPLATES)
        .isEmpty()
    ):
        lookup = templates.groupBy("host").agg(
            *named(known="collect_list(struct(digest, reach, n_pages))")
        )
        lookup = materialize(
            lookup.selectExpr("host", "known.digest AS digests", "known")
        )
        matches = "transform(subtrees, tree -> struct(tree, int(array_position(digests, tree.digest)) - 1 AS at))"
        recurring_expr = f"""transform(
            filter({matches}, it -> it.tree.likeness <= get(known, it.at).reach),
            it -> struct(known[it.at].n_pages, it.tree.first_block, it.tree.end_block)
        )"""
        return salted_join(trees, lookup, ["host"], ["row"], how="left").withColumns(
            formulas(recurring=recurring_expr)
        )
    subtrees = trees.where("host IS NOT NULL").selectExpr(
        "row", "host", "inline(subtrees)"
    )
    matches = (
        salted_join(subtrees, templates, ["host", "digest"], spread_by=["row"])
        .where("likeness <= reach")
        .groupBy("row")
        .agg(*named(recurring="collect_list(struct(n_pages, first_block, end_block))"))
    )
    return trees.join(matches.hint("merge"), "row", "left")
