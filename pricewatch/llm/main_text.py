"""Extract the main text of web pages with two-pass, rule-based block classification (after Pomikálek, 2011).

The first pass classifies each block independently by length, link density and stop-word density. The second resolves
ambiguous blocks using their nearest good or bad neighbours. Explicit markup is also used: boilerplate is always
excluded, and blocks inside the article are classified more leniently.
"""

from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import char_length

from pricewatch.llm.corpus import Batches, map_text_batches, to_utf8_bytes
from pricewatch.llm.html_blocks import ARTICLE, CONTENT, UNMARKED, Block, extract_blocks

# The most common function words in English, French, German and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he his i in is it not of on or she that the they this to "
    "was we were which will with you "
    "au aux avec ce dans de des du elle en est et il la le les mais ne nous par pas plus pour que qui se sur un une "
    "als auch auf das dem den der die ein eine er es für im ist mit nach nicht sich sie sind und von wird zu "
    "al como con del el las lo los más no para pero por su sus una y".split()
)

GOOD = "good"
NEAR_GOOD = "near-good"
SHORT = "short"
BAD = "bad"
INSET = "inset"


class BlockRules(NamedTuple):
    """Thresholds for block classification.

    Lengths are in characters. Densities are the fractions of linked characters and of stop words.
    """

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.12
    high_stop_density: float = 0.2
    max_link_density: float = 0.33
    max_article_link_density: float = 0.75
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Extract ``(page_id, url, text, n_chars)`` from each ``(page_id, url, html)`` row, without a shuffle.

    HTML entities are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    Null HTML and pages without an article produce empty text. Null ids and URLs pass through, duplicate rows
    are preserved, and pages are never truncated.
    """

    def extract_batches(batches: Batches) -> Batches:
        for batch in batches:
            page_texts = [
                extract_page_text(html.decode(errors="replace"), rules)
                for html in to_utf8_bytes(batch["text"])
            ]
            yield batch.set_column(2, "text", pa.array(page_texts, batch["text"].type))

    html_df = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "coalesce(html, '') AS text"
    )
    extracted_df = map_text_batches(
        html_df, extract_batches, "page_id bigint, url string, text string"
    )
    return extracted_df.withColumn("n_chars", char_length("text").cast("bigint"))


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    blocks = extract_blocks(html)
    marker = _select_article_marker(blocks)
    if marker == UNMARKED:
        blocks, headline = _select_headline_blocks(blocks)
        labels = _classify_by_context(
            _classify_unmarked(blocks, headline, rules), edge=BAD
        )
    else:
        blocks = [
            block
            for block in blocks
            if block.place.mark >= marker and not block.place.furniture
        ]
        labels = _classify_by_context(
            [_classify(block, rules, in_article=True) for block in blocks], edge=GOOD
        )
    return "\n".join(
        block.text for block, label in zip(blocks, labels) if label == GOOD
    )


def _select_article_marker(blocks: list[Block]) -> int:
    """Return the most specific marker whose blocks contain the headline or more than half of the unlinked text."""
    candidates = [block for block in blocks if not block.place.furniture]
    for marker in (ARTICLE, CONTENT):
        marked = [block for block in candidates if block.place.mark >= marker]
        if any(
            block.place.tag == "h1" for block in marked
        ) or 2 * _count_unlinked_chars(marked) > _count_unlinked_chars(candidates):
            return marker
    return UNMARKED


def _select_headline_blocks(blocks: list[Block]) -> tuple[list[Block], Block | None]:
    """Find the first headline with sibling paragraphs and return its parent element's blocks and the headline.

    Fall back to ``(blocks, None)`` unless that element contains more than 20% of the page's unlinked text.
    """
    candidates = [block for block in blocks if not block.place.furniture]
    parents = {block.place.parent for block in candidates if block.place.tag == "p"}
    headline = next(
        (
            block
            for block in candidates
            if block.place.tag == "h1" and block.place.parent in parents
        ),
        None,
    )
    article_blocks = [
        block
        for block in blocks
        if headline and block.place.element.start in headline.place.parent
    ]
    return (
        (article_blocks, headline)
        if 5 * _count_unlinked_chars(article_blocks) > _count_unlinked_chars(candidates)
        else (blocks, None)
    )


def _count_unlinked_chars(blocks: list[Block]) -> float:
    return sum(len(block.text) * (1 - block.link_density) for block in blocks)


def _classify(block: Block, rules: BlockRules, in_article: bool = False) -> str:
    """Classify a block independently of its neighbours (first pass).

    Inside the article, lists, tables and text in other languages are labelled near-good instead of bad.
    """
    max_link_density = (
        rules.max_article_link_density if in_article else rules.max_link_density
    )
    is_headline = in_article and block.place.tag == "h1"
    if block.place.furniture or (
        block.link_density > max_link_density and not is_headline
    ):
        return BAD
    if len(block.text) < rules.short_length:
        return NEAR_GOOD if in_article else SHORT
    words = block.text.lower().split()
    stop_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_length:
        return GOOD
    return NEAR_GOOD if in_article or stop_density >= rules.low_stop_density else BAD


def _classify_unmarked(
    blocks: list[Block], headline: Block | None, rules: BlockRules
) -> list[str]:
    """Run the first pass on a page without article markup, inferring the article's location from good paragraphs.

    Boilerplate within the inferred article is labelled ``INSET`` so that the second pass ignores it as a neighbour.
    """
    labels = [
        GOOD if block is headline else _classify(block, rules) for block in blocks
    ]
    near_good_indices = [i for i, label in enumerate(labels) if label == NEAR_GOOD]
    if near_good_indices and GOOD not in labels:
        labels[max(near_good_indices, key=lambda i: len(blocks[i].text))] = GOOD
    good_locations = [
        block.place for block, label in zip(blocks, labels) if label == GOOD
    ]
    article_containers = {
        location.parent for location in good_locations if location.tag in ("p", "h1")
    }
    for i, block in enumerate(blocks):
        is_sibling = block.place.parent in article_containers and (
            block.place.tag == "p" or block.is_heading
        )
        if block.place.furniture and block.place.parent in article_containers:
            labels[i] = INSET
        elif labels[i] != GOOD and (is_sibling or block.place.tag == "h1"):
            labels[i] = _classify(block, rules, in_article=True)
    return labels


def _classify_by_context(labels: list[str], edge: str) -> list[str]:
    """Resolve ambiguous labels (second pass). A near-good block needs one good neighbour; a short block needs two.

    Near-good blocks are resolved first so that they can count as good neighbours of short blocks. ``edge`` is the label
    assumed before the first block and after the last.
    """
    for ambiguous_label, predicate in ((NEAR_GOOD, any), (SHORT, all)):
        prev_labels, next_labels = (
            _forward_fill_labels(labels, edge),
            _forward_fill_labels(reversed(labels), edge)[::-1],
        )
        resolved = (
            GOOD if predicate((left == GOOD, right == GOOD)) else BAD
            for left, right in zip(prev_labels, next_labels)
        )
        labels = [
            new_label if label == ambiguous_label else label
            for label, new_label in zip(labels, resolved)
        ]
    return labels


def _forward_fill_labels(labels: Iterable[str], fill_value: str) -> list[str]:
    return [
        fill_value := label if label in (GOOD, BAD) else fill_value for label in labels
    ]
