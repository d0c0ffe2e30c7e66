"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies each block independently by length, link density and stop-word density. The second resolves
ambiguous blocks using their nearest good or bad neighbours. The approach follows Pomikálek, "Removing
Boilerplate and Duplicate Content from Web Corpora".

Every visible block goes through both passes. Its layout context adjusts the first-pass thresholds: they are relaxed
inside an article, while outside it even good prose needs good neighbours. Only blocks in boilerplate elements are
rejected regardless of their text, because a user comment or cookie notice can score as well as article prose.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, chain, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from sheetmill.llm.html_blocks import Block, split_blocks
from sheetmill.llm.html_layout import (
    ARTICLE,
    BESIDE,
    FURNITURE,
    PLAIN,
    classify_block_contexts,
)
from sheetmill.llm.words import iter_text_slices

# Common function words in English, German, French and Spanish, with one or two lines per language.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he in is it not of on or she that the they this to was we "
    "were which will with you "
    "als auch auf das dem den der des die ein eine er es für im ist mit nicht sich sie und von zu "
    "au avec ce dans de du elle en est et il la le les par pas pour que qui sur un une "
    "al como con del el las lo los no para por se su una y".split()
)

# Tags that imply nothing about their content. All other block tags are assumed to contain body text.
GENERIC_TAGS = frozenset(["address", "center", "div"])

# Copyright notices, and ad labels in the same languages as the stop words.
NOTICE = re.compile(
    r"(?i)©|^copyright\b|all rights reserved|^(advertisement|sponsored|anzeige|publicité|publicidad)$"
)

# Sentence-ending punctuation in Latin, Chinese, Arabic and Indic scripts, followed by any closing quotes.
SENTENCE_END = re.compile("[.!?…。！？؟।][\"'”’»)]*$")

GOOD = "good"
LIKELY = "likely"
SHORT = "short"
BAD = "bad"


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds. Lengths are in characters; blocks inside an article may have a higher link density."""

    short_length: int = 70
    long_length: int = 200
    few_stop_words: float = 0.12
    many_stop_words: float = 0.2
    max_link_density: float = 0.25
    max_article_link_density: float = 0.6
    stop_words: frozenset[str] = STOP_WORDS


def _stop_word_density(text: str, rules: BlockRules) -> float:
    """Return the fraction of stop words. With no stop-word list, text that ends like a sentence meets the threshold."""
    if not rules.stop_words:
        return rules.many_stop_words * bool(SENTENCE_END.search(text[-8:]))
    words = text.lower().split()
    return sum(map(rules.stop_words.__contains__, words)) / len(words)


def first_pass(block: Block, rules: BlockRules, context: str = PLAIN) -> str:
    """Classify a block, ignoring its neighbours, as good, likely good, short (too short or unusual to decide) or bad."""
    in_article = context == ARTICLE
    length = len(block.text)
    if in_article and block.place.block == "h1":
        return GOOD
    max_link_density = (
        rules.max_article_link_density if in_article else rules.max_link_density
    )
    if context == FURNITURE or block.link_density > max_link_density:
        return BAD
    is_body_text = in_article and (
        block.place.block not in GENERIC_TAGS or length > rules.long_length
    )
    if not is_body_text and NOTICE.search(block.text):
        return BAD
    if length < rules.short_length:
        return (
            BAD
            if context == BESIDE or (block.link_density and not in_article)
            else SHORT
        )
    density = _stop_word_density(block.text, rules)
    is_long_enough = in_article or length > rules.long_length
    if context == BESIDE:
        return SHORT if is_long_enough and density >= rules.many_stop_words else BAD
    if density < rules.few_stop_words:
        return SHORT if is_long_enough else BAD
    return GOOD if is_long_enough and density >= rules.many_stop_words else LIKELY


def _find_neighbour_labels(labels: Sequence[str]) -> list[tuple[str, str]]:
    """Return the nearest good or bad label before and after each position. Page boundaries count as bad."""

    def forward_fill(ordered_labels: Sequence[str]) -> list[str]:
        return [
            *accumulate(
                ordered_labels,
                lambda previous, label: label if label in (GOOD, BAD) else previous,
                initial=BAD,
            )
        ][:-1]

    return list(zip(forward_fill(labels), reversed(forward_fill(labels[::-1]))))


def second_pass(
    blocks: Sequence[Block], labels: list[str], settings: list[str], rules: BlockRules
) -> list[str]:
    """Resolve every ambiguous first-pass label to good or bad.

    A likely block needs one good neighbour. A short block needs two, or just one if it looks like body text (a sentence
    or a non-generic element) and is in the article or shares a parent with a good block. A heading takes the label of
    the content that follows it. Boilerplate does not interrupt the surrounding text, so it is skipped when finding
    neighbours. The start and end of the article count as good neighbours for non-generic elements.
    """
    content_indices = [i for i, context in enumerate(settings) if context != FURNITURE]
    resolved_labels = list(labels)
    article_indices = [i for i in content_indices if settings[i] == ARTICLE]
    boundary_runs = (
        takewhile(lambda i: labels[i] in (SHORT, LIKELY), indices)
        for indices in (article_indices, reversed(article_indices))
    )
    boundary_indices = {
        i for i in chain(*boundary_runs) if blocks[i].place.block not in GENERIC_TAGS
    }
    for i, neighbours in zip(
        content_indices, _find_neighbour_labels([labels[i] for i in content_indices])
    ):
        if labels[i] == LIKELY:
            resolved_labels[i] = (
                GOOD if GOOD in neighbours or i in boundary_indices else BAD
            )
    good_parents = {
        blocks[i].place.parent for i in content_indices if resolved_labels[i] == GOOD
    }

    def belongs_to_main_content(i: int) -> bool:
        text, _, element, _ = blocks[i]
        is_body_text = (
            element.block not in GENERIC_TAGS
            or len(text) > rules.long_length
            or SENTENCE_END.search(text[-8:])
        )
        return bool(is_body_text) and (
            settings[i] == ARTICLE
            or (settings[i] == PLAIN and element.parent in good_parents)
        )

    next_label, any_good_after = BAD, False
    for i, neighbours in reversed(
        [
            *zip(
                content_indices,
                _find_neighbour_labels([resolved_labels[i] for i in content_indices]),
            )
        ]
    ):
        if resolved_labels[i] == SHORT:
            element = blocks[i].place
            if element.heading and any(
                block.place.article == element.article
                for block in blocks[i + 1 : i + 2]
            ):
                is_good = next_label == GOOD or (
                    element.block == "h1" and any_good_after
                )
            else:
                is_good = (
                    neighbours == (GOOD, GOOD)
                    or i in boundary_indices
                    or (GOOD in neighbours and belongs_to_main_content(i))
                )
            resolved_labels[i] = GOOD if is_good else BAD
        next_label = resolved_labels[i]
        any_good_after = any_good_after or resolved_labels[i] == GOOD
    return resolved_labels


def _adapt_rules_to_language(blocks: Sequence[Block], rules: BlockRules) -> BlockRules:
    """Return `rules`, with an empty stop-word list if most of the page's prose has a low stop-word density."""
    prose = [
        block.text
        for block in blocks
        if len(block.text) >= rules.short_length and not block.link_density
    ]
    low_density_length = sum(
        len(text)
        for text in prose
        if _stop_word_density(text, rules) < rules.few_stop_words
    )
    return (
        replace(rules, stop_words=frozenset())
        if 2 * low_density_length > sum(map(len, prose))
        else rules
    )


def _promote_fallback_blocks(labels: list[str], settings: Sequence[str]) -> list[str]:
    """If a page has no good blocks, promote its likely blocks, or its short blocks if there are none.

    Short blocks are not promoted if the page has no identifiable article and has a bad block outside boilerplate.
    """
    if GOOD in labels:
        return labels
    has_bad_plain_block = ARTICLE not in settings and (BAD, PLAIN) in zip(
        labels, settings
    )
    fallback_label = LIKELY if LIKELY in labels or has_bad_plain_block else SHORT
    return [
        GOOD if label == fallback_label and context != BESIDE else label
        for label, context in zip(labels, settings)
    ]


def extract_main_blocks(html: str, rules: BlockRules = BlockRules()) -> list[str]:
    """Return the text of each block classified as good, in document order."""
    blocks = split_blocks(html)
    rules = _adapt_rules_to_language(blocks, rules)
    text_lengths = [
        len(block.text) * (block.link_density <= rules.max_link_density)
        for block in blocks
    ]
    contexts = classify_block_contexts(blocks, text_lengths, rules.short_length)
    labels = _promote_fallback_blocks(
        [first_pass(block, rules, context) for block, context in zip(blocks, contexts)],
        contexts,
    )
    return [
        block.text
        for block, label in zip(blocks, second_pass(blocks, labels, contexts, rules))
        if label == GOOD
    ]


def extract_main_text(
    pages: DataFrame, rules: BlockRules = BlockRules(), separator: str = " "
) -> DataFrame:
    """Add a `text` column with the `extract_main_blocks` output for each full `html` page, joined by `separator`.

    Null and boilerplate-only pages produce an empty string. Rows are processed independently, without a shuffle, so
    duplicate rows get the same text. An existing `text` column is replaced and all other columns are preserved. Empty
    input returns no rows.
    """

    @arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        decoded = (
            html.decode(errors="replace")
            for _, chunk in iter_text_slices(html_batch)
            for html in chunk
        )
        return pa.array(
            [
                separator.join(extract_main_blocks(html, rules)).encode()
                for html in decoded
            ],
            pa.string(),
        )

    return pages.withColumn("text", extract_text_udf(col("html").cast("string")))
