"""Main text extraction from web pages by two-pass block classification (after Pomikálek, 2011).

The context-free pass classifies each block by its link density, length and stop-word density. The
context-sensitive pass labels the undecided blocks from their nearest good or bad neighbours.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.columns import with_text_columns
from tallyhouse.llm.html_blocks import TextBlock, split_blocks

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be been but by for from had has have he his in is it its not of on or she
    that the their they this to was we were which will with you
    als am auch auf aus bei das dem den der des die ein eine er es für hat im ist mit nach nicht
    sich sie sind und von war wird zu
    à au aux avec ce dans de du elle en est et il la le les mais ne nous par pas plus pour que qui
    sont sur un une
    al como con del el las lo los más no o para pero por se su sus una y
    """.split())

_GOOD = "good"
_BAD = "bad"
_MIDDLING = "middling"
_SHORT = "short"


@dataclass(frozen=True)
class BlockThresholds:
    """Thresholds for the context-free pass. Lengths are in characters, and densities are ratios."""

    short_length: int = 70
    long_length: int = 160
    low_stop_density: float = 0.1
    high_stop_density: float = 0.15
    link_density: float = 0.33
    article_link_density: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(
    pages: DataFrame,
    thresholds: BlockThresholds = BlockThresholds(),
    html: str = "html",
) -> DataFrame:
    """Add ``text``: the page's content blocks in order, separated by a blank line.

    Character references are decoded, and whitespace within a block is collapsed. Blocks marked up
    as menus, headers, footers, sidebars, notices, adverts, forms or comments are removed before
    the two passes. If the markup declares or suggests an article, only its blocks are classified,
    and its boundaries count as good neighbours. A single ``article`` element is treated as a teaser
    if the page yields more text without it.

    A null or empty page, or one without content blocks, yields an empty text. Long pages are not
    truncated, duplicate blocks and rows are preserved, and empty input returns no rows.
    """

    def extract_batch(batch: pa.Array) -> list[list[str]]:
        return [[extract_page_text(page, thresholds) for page in batch.to_pylist()]]

    return with_text_columns(pages, html, "text STRING", lambda: extract_batch)


def extract_page_text(
    html: str, thresholds: BlockThresholds = BlockThresholds()
) -> str:
    """Return the main text of one page."""
    blocks = [block for block in split_blocks(html) if not _is_boilerplate(block)]
    return "\n\n".join(
        block.text for block in _select_content_blocks(blocks, thresholds)
    )


def _select_content_blocks(
    blocks: list[TextBlock], thresholds: BlockThresholds
) -> list[TextBlock]:
    article = _find_declared_article(blocks, thresholds) or _infer_article(
        blocks, thresholds
    )
    blocks = article or blocks
    densities = [
        _stop_word_density(block.text, thresholds.stop_words) for block in blocks
    ]
    if max(densities, default=0) < thresholds.low_stop_density:
        # The stop words do not cover this page's language, so use only length and link density.
        densities = [1.0] * len(blocks)
    labels = [
        _classify_context_free(*pair, thresholds, bool(article))
        for pair in zip(blocks, densities)
    ]
    labelled_blocks = list(zip(blocks, labels))
    boundary = None, _GOOD if article else _BAD
    preceding = _forward_fill_labels(labelled_blocks, boundary)
    following = _forward_fill_labels(reversed(labelled_blocks), boundary)[::-1]
    return [
        block
        for (block, label), *neighbours in zip(labelled_blocks, preceding, following)
        if label == _GOOD
        or (label != _BAD and _is_good_in_context(block, label, neighbours, article))
    ]


def _is_boilerplate(block: TextBlock) -> bool:
    context = block.place
    is_title = context.heading and (context.article or context.main)
    return context.furniture or context.form or (context.header and not is_title)


def _find_declared_article(
    blocks: list[TextBlock], thresholds: BlockThresholds
) -> list[TextBlock]:
    """Return the blocks marked up as main content. Small articles are ignored as teasers."""
    candidates = [block for block in blocks if block.place.article]
    article = _prepend_title(candidates, blocks)
    if 2 * _total_text_length(candidates) > _total_text_length(blocks):
        return article
    if len({block.place.article for block in candidates}) == 1:
        other_blocks = [block for block in blocks if not block.place.article]
        if _total_text_length(article) >= _total_text_length(
            _select_content_blocks(other_blocks, thresholds)
        ):
            return article
    return [block for block in blocks if block.place.main]


def _infer_article(
    blocks: list[TextBlock], thresholds: BlockThresholds
) -> list[TextBlock]:
    """Infer the article from the title's parent element, or from a class or id like "content".

    The candidate blocks must contain at least a third of the text and no menu.
    """
    titled_blocks = [block for block in blocks if block.place.titled]
    for candidates in (
        titled_blocks,
        [block for block in blocks if block.place.named_content],
    ):
        has_menu = any(
            block.link_density > thresholds.article_link_density for block in candidates
        )
        if (
            3 * _total_text_length(candidates) >= _total_text_length(blocks)
            and not has_menu
        ):
            return _prepend_title(candidates, blocks)
    return []


def _prepend_title(
    article: list[TextBlock], blocks: list[TextBlock]
) -> list[TextBlock]:
    """Prepend the ``h1`` immediately before the article, if the article has none of its own."""
    if not article or any(block.place.tag == "h1" for block in article):
        return article
    preceding = blocks[: blocks.index(article[0])][-1:]
    return [*(block for block in preceding if block.place.tag == "h1"), *article]


def _total_text_length(blocks: list[TextBlock]) -> int:
    return sum(len(block.text) for block in blocks)


def _stop_word_density(text: str, stop_words: frozenset[str]) -> float:
    words = text.lower().replace(",", " ").replace(".", " ").split()
    return sum(map(stop_words.__contains__, words)) / max(len(words), 1)


def _classify_context_free(
    block: TextBlock, stop_density: float, thresholds: BlockThresholds, in_article: bool
) -> str:
    if block.link_density > (
        thresholds.article_link_density if in_article else thresholds.link_density
    ):
        return _SHORT if in_article and block.place.tag == "h1" else _BAD
    if (
        "©" in block.text
        and not block.place.article
        and len(block.text) < thresholds.long_length
    ):
        return _BAD
    if len(block.text) < thresholds.short_length or block.place.heading:
        return _SHORT
    if (
        stop_density >= thresholds.high_stop_density
        and len(block.text) >= thresholds.long_length
    ):
        return _GOOD
    return _MIDDLING if stop_density >= thresholds.low_stop_density else _SHORT


def _forward_fill_labels(
    labelled_blocks: Iterable[tuple], boundary: tuple
) -> list[tuple]:
    """Forward-fill the last good or bad ``(block, label)`` pair, starting from ``boundary``."""
    filled = accumulate(
        labelled_blocks,
        lambda acc, x: x if x[1] in (_GOOD, _BAD) else acc,
        initial=boundary,
    )
    return list(filled)[1:]


def _is_good_in_context(
    block: TextBlock, label: str, neighbours: list[tuple], article: list[TextBlock]
) -> bool:
    """Return whether an undecided block is content, using its neighbours' label if they agree.

    Within an article, one good neighbour is enough. Elsewhere, if they disagree, a heading must
    precede the good one, and any other block must be its sibling and be middling or share its tag.
    """
    good_neighbours = [
        other for other, other_label in neighbours if other_label == _GOOD
    ]
    if len(good_neighbours) != 1 or article:
        return bool(good_neighbours)
    if block.place.heading:
        return neighbours[1][1] == _GOOD
    is_sibling = block.place.parent == good_neighbours[0].place.parent
    return is_sibling and (
        label == _MIDDLING or block.place.tag == good_neighbours[0].place.tag
    )
