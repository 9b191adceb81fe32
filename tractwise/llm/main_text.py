"""Extract the main text of web pages with two-pass block classification. No shuffle is needed.

The first pass classifies each block independently by link density, length and stop word density,
which is high in prose and low in menus. The second pass gives ambiguous blocks the label of their
nearest confidently classified neighbours (after Pomikálek, 2011).

Every block goes through both passes; markup only adjusts the first-pass score. The score is raised
for blocks inside the marked-up article, or inside the container with the title and most of the
prose, so that short articles and those in languages without a stop word list are retained. It is
lowered for blocks outside the article, and lowered sharply for menus, adverts and comments.

Each input row produces one output row, regardless of its id or url, and other columns are never
read. A null or empty page, or one without an article, produces an empty string. Very long pages are
processed in full, in linear time and with memory of about ten times the page size. An empty input
produces an empty result.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from enum import Enum
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tractwise.llm.html_blocks import (
    ARTICLE,
    MAIN_AREA,
    Block,
    BoilerplateHint,
    split_blocks,
)

# The most common function words in English, German, French, Spanish and Portuguese.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he her his i if in is it its not of on
    or our she that the their there they this to was we were which who will with would you
    aber als auch auf aus bei das dass dem den der des die ein eine einen er es für hat im ist mit
    nach nicht sich sie sind und von war wie wird zu
    à au aux avec ce dans de des du elle en est et il la le les mais ne nous par pas plus pour que
    qui se son sur un une
    al como con del el es las lo los más no para pero por su sus una y
    ao com da do dos e é em foi na não o os um uma""".split()
)

_PUNCTUATION = ".,;:!?()\"'"

# Headings that start a comments or related-articles section, in the same languages.
_TRAILING_SECTION_PATTERN = re.compile(
    r"(?:\d+ |no |one |readers?'? |user )?"
    r"(?:comments?|replies|kommentare?|commentaires?|coment[aá]rios?)(?: \(\d+\))?:?"
    r"|\d+ (?:responses?|thoughts?)(?: (?:to|on) [\"“].*)?|(?:leave|add|post) a (?:reply|comment)"
    r"|related (?:articles|posts|stories)|you (?:may|might) also like",
    re.IGNORECASE,
)

# A block's text scores from -1 to 2. These adjustments are added for its context on the page.
_SETTING_SCORES = {BoilerplateHint.PLAIN: 0, BoilerplateHint.HINTED: -1}
_BOILERPLATE_SCORE = -4
_ARTICLE_SCORES = {True: 1, None: 0, False: -2}


class BlockLabel(Enum):
    """First-pass label. ``LIKELY`` and ``SHORT`` are ambiguous and resolved from neighbours."""

    CONTENT = "content"
    BOILERPLATE = "boilerplate"
    LIKELY = "likely"
    SHORT = "short"


@dataclass(frozen=True)
class BlockThresholds:
    """First-pass thresholds. Lengths are in characters and densities are fractions."""

    link_density: float = 0.5
    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.12
    high_stop_density: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS

    def classify(self, block: Block, in_article: bool | None = None) -> BlockLabel:
        """Classify a block in isolation. ``in_article`` is None if no article was detected."""
        is_title = bool(block.heading == 1 and in_article)
        if block.link_chars >= self.link_density * len(block.text) and not is_title:
            return BlockLabel.BOILERPLATE
        score = self.prose_points(block) + _ARTICLE_SCORES[in_article] + is_title
        score += _SETTING_SCORES.get(block.setting, _BOILERPLATE_SCORE)
        if score < 0:
            return BlockLabel.BOILERPLATE
        return (BlockLabel.SHORT, BlockLabel.LIKELY, BlockLabel.CONTENT)[min(score, 2)]

    def prose_points(self, block: Block) -> int:
        """Score how closely a block resembles prose, based on length and stop word density."""
        if len(block.text) < self.short_length:
            return 0
        words = block.text.lower().split(" ")
        density = sum(
            word.strip(_PUNCTUATION) in self.stop_words for word in words
        ) / len(words)
        if density >= self.high_stop_density and len(block.text) >= self.long_length:
            return 2
        if density >= self.low_stop_density:
            return 1
        return 0 if block.heading else -1


def extract_main_text(
    pages: DataFrame, rules: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the article ``text`` extracted from ``html``."""
    normalised_pages = pages.selectExpr(
        "bigint(page_id) AS page_id", "string(url) AS url", "coalesce(html, '') AS html"
    )
    return normalised_pages.mapInArrow(
        partial(_extract_text_batches, rules=rules),
        "page_id long, url string, text string",
    )


def main_text(page: str, rules: BlockThresholds = BlockThresholds()) -> str:
    """Return the text of a page's content blocks, in order and separated by single spaces."""
    blocks = list(_mark_trailing_sections(split_blocks(page)))
    return " ".join(
        block.text
        for block in select_content_blocks(
            blocks, _find_article_blocks(blocks, rules), rules
        )
    )


def select_content_blocks(
    blocks: list[Block], article_indices: set[int], rules: BlockThresholds
) -> Iterator[Block]:
    """Run both classification passes and yield the content blocks.

    ``article_indices`` holds the indices of the article's blocks, or is empty if none was detected.

    A ``LIKELY`` block needs one content neighbour. A ``SHORT`` block outside the article needs two,
    or one that it is the heading of or shares a container with. Embedded adverts and menus do not
    end the surrounding text, so they are skipped when finding neighbours. Article boundaries count
    as content.
    """
    in_article_flags = [
        index in article_indices if article_indices else None
        for index in range(len(blocks))
    ]
    labels = list(map(rules.classify, blocks, in_article_flags))
    if not article_indices and BlockLabel.CONTENT not in labels:
        labels = [
            BlockLabel.CONTENT if label is BlockLabel.LIKELY else label
            for label in labels
        ]
    labelled_blocks = list(zip(blocks, labels, in_article_flags))
    preceding = _find_content_neighbours(labelled_blocks)
    following = list(_find_content_neighbours(labelled_blocks[::-1]))[::-1]
    for (block, label, in_article), *neighbours in zip(
        labelled_blocks, preceding, following
    ):
        if label is BlockLabel.SHORT and not in_article:
            is_content = (
                all(neighbours)
                or block.container in neighbours
                or (block.heading and neighbours[1])
            )
        else:
            is_content = label is BlockLabel.CONTENT or (
                label is not BlockLabel.BOILERPLATE and any(neighbours)
            )
        if is_content:
            yield block


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch], rules: BlockThresholds
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array(
            (main_text(page.as_py(), rules) for page in batch["html"]), pa.string()
        )
        yield batch.select(["page_id", "url"]).append_column("text", texts)


def _find_content_neighbours(
    labelled_blocks: list[tuple[Block, BlockLabel, bool | None]],
) -> Iterator[range | None]:
    """For each block, yield the previous unambiguous block's container if it is content, or None."""
    content_container, was_in_article = None, None
    for block, label, in_article in labelled_blocks:
        if in_article != was_in_article:
            content_container = block.container if in_article else None
            was_in_article = in_article
        yield content_container
        if (
            label in (BlockLabel.CONTENT, BlockLabel.BOILERPLATE)
            and block.setting <= BoilerplateHint.HINTED
        ):
            content_container = block.container if label is BlockLabel.CONTENT else None


def _mark_trailing_sections(blocks: list[Block]) -> Iterator[Block]:
    """Mark the blocks in sections such as "Comments" as ``INSET``.

    A section runs from its heading to the next heading of the same or higher rank, or to the end
    of its container. A container holding only the heading is a wrapper and does not end the section.
    """
    section_heading, has_section_body = None, False
    for block in blocks:
        if section_heading:
            in_container = block.container.start in section_heading.container
            starts_new_section = 0 < block.heading <= section_heading.heading
            if starts_new_section or (
                not in_container
                and (has_section_body or block.marking > section_heading.marking)
            ):
                section_heading = None
            has_section_body |= in_container
        is_subheading = block.heading > 1 and block.setting <= BoilerplateHint.HINTED
        if is_subheading and _TRAILING_SECTION_PATTERN.fullmatch(block.text):
            section_heading = None if block.link_chars else block
            has_section_body = False
        yield (
            block._replace(setting=max(block.setting, BoilerplateHint.INSET))
            if section_heading
            else block
        )


class _LabelledBlock(NamedTuple):
    place: int
    block: Block
    label: BlockLabel


def _find_article_blocks(blocks: list[Block], rules: BlockThresholds) -> set[int]:
    """Return the indices from the article's first block to its last, excluding teasers."""
    labelled_blocks = [
        _LabelledBlock(index, block, rules.classify(block))
        for index, block in enumerate(blocks)
        if block.setting <= BoilerplateHint.HINTED
    ]
    teasers = _find_teasers(labelled_blocks)
    labelled_blocks = [
        item for item in labelled_blocks if item.block.article not in teasers
    ]
    article_indices = _find_article_by_markup(
        labelled_blocks
    ) or _find_article_by_title(labelled_blocks)
    span = (
        range(min(article_indices), max(article_indices) + 1) if article_indices else ()
    )
    return {index for index in span if blocks[index].article not in teasers}


def _find_teasers(labelled_blocks: list[_LabelledBlock]) -> set[int]:
    """Return the ids of articles that lack a title or, failing that, prose when another has it."""
    article_blocks = [item for item in labelled_blocks if item.block.article]
    with_title = {block.article for _, block, _ in article_blocks if block.heading == 1}
    with_prose = {
        block.article
        for _, block, label in article_blocks
        if label in (BlockLabel.CONTENT, BlockLabel.LIKELY)
    }
    articles = {block.article for _, block, _ in article_blocks}
    return articles - (with_title & with_prose or with_title or with_prose or articles)


def _find_article_by_markup(labelled_blocks: list[_LabelledBlock]) -> list[int]:
    """Return block indices for the most specific markup with a title or prose, not just teasers."""
    has_prose = any(item.label is BlockLabel.CONTENT for item in labelled_blocks)
    for marking in (ARTICLE, MAIN_AREA):
        marked_blocks = [
            item for item in labelled_blocks if item.block.marking >= marking
        ]
        has_title = any(item.block.heading == 1 for item in marked_blocks)
        if has_title or any(
            label is BlockLabel.CONTENT if has_prose else not block.link_chars
            for _, block, label in marked_blocks
        ):
            preceding = [
                item for item in labelled_blocks if item.place < marked_blocks[0].place
            ][-1:]
            title_blocks = [
                item
                for item in preceding
                if item.block.heading == 1 and item.block.marking
            ]
            return [
                item.place
                for item in (
                    marked_blocks if has_title else title_blocks + marked_blocks
                )
            ]
    return []


def _find_article_by_title(labelled_blocks: list[_LabelledBlock]) -> list[int]:
    """Return block indices for the container that directly holds a title and most of the prose.

    Blocks outside the container count against it only if they are classified as content in
    isolation, so a few sentences in a footer cannot outweigh a short article.
    """
    non_link_chars, prose_chars = Counter(), Counter()
    for _, block, label in labelled_blocks:
        if not block.heading:
            non_link_chars[block.container] += len(block.text) - block.link_chars
        if label is BlockLabel.CONTENT:
            prose_chars[block.container] += len(block.text)
    title_containers = [
        b.container
        for _, b, _ in labelled_blocks
        if b.heading == 1 and b.container.start
    ]
    best_container = max(title_containers, key=non_link_chars.__getitem__, default=None)
    if (
        non_link_chars[best_container]
        <= prose_chars.total() - prose_chars[best_container]
    ):
        return []
    return [
        index
        for index, block, label in labelled_blocks
        if block.container == best_container
        or (label is BlockLabel.CONTENT and block.container.start in best_container)
    ]
