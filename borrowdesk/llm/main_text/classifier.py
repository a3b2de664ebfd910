"""Decision tree classifier for text blocks, trained with MLlib and applied per page as a column expression."""

from collections import Counter
from importlib.resources import files

import pyarrow as pa
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    get,
    inline,
    lit,
    struct,
    transform,
    when,
)

from borrowdesk.llm.batches import map_texts
from borrowdesk.llm.columns import pack_columns, unpack_columns
from borrowdesk.llm.main_text.blocks import UNMARKED, WHOLE_PAGE, Block, text_blocks
from borrowdesk.llm.trees import tree_to_column
from borrowdesk.sources.scratch import scratch_table

_BLOCK_SCHEMA = "struct<text: string, words: int, link_density: double, heading: int, zone: int, container: long>"
_PAGE_SCHEMA = f"struct<blocks: array<{_BLOCK_SCHEMA}>, best_zone: int, body: long>"
_HEADLINE_WEIGHT = 5


def sample_pages(spark: SparkSession) -> DataFrame:
    """Load a small training set for ``fit_block_tree``: hand-labelled synthetic pages in common layouts."""
    raw_text = (
        files(__package__).joinpath("sample_pages.txt").read_text(encoding="utf-8")
    )
    pages = [
        page.splitlines() for page in raw_text.split("\n\n") if not page.startswith("#")
    ]
    html = ["\n".join(line[2:] for line in page) for page in pages]
    content = [
        [
            block.text
            for line in page
            if line[0] == "+"
            for block in text_blocks(line[2:])
        ]
        for page in pages
    ]
    return spark.createDataFrame(pa.table({"html": html, "content": content}))


def fit_block_tree(
    labelled: DataFrame, depth: int = 7
) -> DecisionTreeClassificationModel:
    """Train the block classifier on rows of ``html`` and ``content``, an array of the article's block texts."""

    def to_example(block: Column, index: Column) -> Column:
        label = array_contains("content", block["text"]).cast("double")
        return struct(
            array(*_block_features(block, index)).alias("features"),
            label.alias("label"),
        )

    examples = labelled.select("content", _parse_page("html")).select(
        inline(transform("page.blocks", to_example))
    )
    examples = scratch_table(
        examples.dropna()
        .withColumn("features", array_to_vector("features"))
        .hint("rebalance")
    )
    if examples.isEmpty():
        raise ValueError("the labelled pages hold no text")
    return DecisionTreeClassifier(
        maxDepth=depth, maxBins=128, minInstancesPerNode=2, seed=0
    ).fit(examples)


def extract_main_text(
    pages: DataFrame, tree: DecisionTreeClassificationModel, html: str = "html"
) -> DataFrame:
    """Add or replace ``text`` with all blocks classified as content, in page order and joined by a space.

    The text is empty if the page is null, empty or has no article. All rows are preserved, including duplicates, and
    no shuffle is needed.
    """
    content = F.filter(
        "page.blocks",
        lambda block, index: tree_to_column(tree, _block_features(block, index)) == 1,
    )
    return unpack_columns(
        pack_columns(pages, page=_parse_page(html)).withColumn(
            "text", array_join(content["text"], " ")
        ),
        "text",
    )


def _parse_page(html_col: str) -> Column:
    def parse_batch(pages: list[str]) -> list[tuple]:
        return [
            (blocks, _best_zone(blocks), _select_body_container(blocks))
            for blocks in map(text_blocks, pages)
        ]

    return map_texts(parse_batch, _PAGE_SCHEMA, html_col).alias("page")


def _best_zone(blocks: list[Block]) -> int:
    """Return the highest zone with at least a quarter of the non-link, non-boilerplate words at or above it.

    The threshold prevents a short teaser from determining the zone.
    """
    word_counts = [
        (block.zone, block.words * (1 - block.link_density))
        for block in blocks
        if block.zone >= UNMARKED
    ]
    words_needed = sum(words for _, words in word_counts) / 4
    for zone, words in sorted(word_counts, reverse=True):
        words_needed -= words
        if words_needed <= 0:
            return zone
    return UNMARKED


def _select_body_container(blocks: list[Block]) -> int:
    """Return the container with the most non-link words, upweighting any with the first prose after a headline."""
    word_counts = Counter()
    after_headline = False
    boosted = set()
    for block in blocks:
        if block.heading:
            after_headline = block.heading == 1 and block.zone >= UNMARKED
        elif block.zone >= UNMARKED and block.link_density < 1:
            word_counts[block.container] += block.words * (1 - block.link_density)
            if after_headline:
                boosted.add(block.container)
            after_headline = False
    return max(
        word_counts,
        key=lambda c: word_counts[c] * (_HEADLINE_WEIGHT if c in boosted else 1),
        default=WHOLE_PAGE,
    )


def _block_features(block: Column, index: Column) -> list[Column]:
    """Build a block's feature columns. A missing neighbour defaults to zero words and a link density of 1."""
    prev_block = get("page.blocks", index - 1)
    next_block = get("page.blocks", index + 1)
    # Without main-content markup, fall back to the likeliest container. A headline uses the next block's container.
    container = coalesce(
        when(block["heading"] == 1, next_block["container"]), block["container"]
    )
    is_marked = block["zone"] > UNMARKED
    in_body = (block["zone"] >= col("page.best_zone")) & (
        is_marked | (container == col("page.body"))
    )
    is_enclosed = in_body & (is_marked | (container != WHOLE_PAGE))
    features = [in_body, is_enclosed, block["heading"]]
    for context_block in (block, prev_block, next_block):
        features += [
            coalesce(context_block["words"], lit(0)),
            coalesce(context_block["link_density"], lit(1.0)),
        ]
    return [feature.cast("double") for feature in features]
