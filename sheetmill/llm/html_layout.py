"""What the markup of a page suggests about each of its blocks. For use inside tasks.

This is evidence for the block rules and no verdict. Names are weighed against the text that they enclose, since sites
wrap whole pages in forms and name wrappers after their sidebars.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

from sheetmill.llm.html_blocks import Block, BoilerplateElement

# A block's setting: in the article, on a page that does not show where that is, beside the article, or in furniture.
ARTICLE = "article"
PLAIN = "plain"
BESIDE = "beside"
FURNITURE = "furniture"

# How many times the prose of the rest of a page an element must hold to be its subject against its name.
DOMINANCE_RATIO = 4

# Headings under which readers' comments begin, in English, German, French and Spanish.
COMMENTS_HEADING = re.compile(
    r"(\d+ |reader )?(comments?|leave a (reply|comment)|kommentare?|commentaires?|comentarios?)( ?\(\d+\))?:?",
    re.I,
)


def _find_content_wrapper(
    blocks: Sequence[Block], prose: Sequence[int]
) -> BoilerplateElement | None:
    """The element that looks like furniture but holds the page's subject, if there is one.

    That is one with a title and prose of its own. Failing that, it is one that may be a wrapper, that the page's prose
    begins in, and that has far more of it than lies outside all furniture.
    """
    held = Counter()
    for block, size in zip(blocks, prose):
        held[block.place.furniture] += size
    titles = [block.place for block in blocks if block.place.block == "h1"]
    if any(title.article and not title.furniture for title in titles):
        return None
    free_title = any(not title.furniture for title in titles)
    rivals = [
        title.furniture
        for title in titles
        if (title.article and not free_title)
        or held[title.furniture] > held[None] * (DOMINANCE_RATIO if free_title else 1)
    ]
    if rivals:
        return max(rivals, key=held.get)
    places = (block.place.furniture for block, size in zip(blocks, prose) if size)
    first = next(
        (furniture for furniture in places if not furniture or furniture.may_wrap), None
    )
    loose = sum(
        len(block.text)
        for block in blocks
        if not block.place.furniture and not block.link_density
    )
    return (
        first
        if held[first]
        > DOMINANCE_RATIO * (loose * DOMINANCE_RATIO if free_title else held[None])
        else None
    )


def _remove_boilerplate(
    blocks: Sequence[Block], prose: Sequence[int]
) -> dict[int, Block]:
    """By position, the blocks that are neither in furniture nor follow a heading for comments within its container."""
    wrappers = {None}
    wrapper = _find_content_wrapper(blocks, prose)
    while wrapper:
        wrappers.add(wrapper)
        wrapper = wrapper.outer
    kept, comments_depth, shared_depth = {}, None, 0
    for at, block in enumerate(blocks):
        place = block.place
        shared_depth = min(shared_depth, block.shared_depth)
        if comments_depth is not None and block.shared_depth < comments_depth:
            comments_depth = None
        if (
            kept
            and place.heading
            and place.furniture in wrappers
            and COMMENTS_HEADING.fullmatch(block.text)
        ):
            comments_depth = min(place.depth - 1, comments_depth or place.depth)
        if comments_depth is None and place.furniture in wrappers:
            kept[at], shared_depth = (
                block._replace(shared_depth=shared_depth),
                place.depth,
            )
    return kept


def _find_title_section(blocks: list[Block], prose: list[int], title: int) -> range:
    """The blocks of the innermost element around the title that holds a third of the prose; none if that is all."""
    end = title + 1
    held = 0
    wanted = sum(prose[title + 1 :]) / 3
    for depth in range(blocks[title].place.depth - 1, 0, -1):
        while end < len(blocks) and blocks[end].shared_depth >= depth:
            end, held = end + 1, held + prose[end]
        if held >= wanted:
            start = next(
                (at for at in range(title, 0, -1) if blocks[at].shared_depth < depth), 0
            )
            return range(start, end) if end - start < len(blocks) else range(0)
    return range(0)


def _find_article_blocks(blocks: list[Block], prose: list[int]) -> Sequence[int]:
    """The positions of the blocks that the page's structure sets apart as its subject; none if it does not tell."""
    titles = [at for at, block in enumerate(blocks) if block.place.block == "h1"]
    marked = [at for at, block in enumerate(blocks) if block.place.article]
    if titled := {blocks[at].place.article for at in titles} - {0}:
        return [
            at for at in marked if blocks[at].place.article in titled or -1 in titled
        ]
    # Articles that hold less than half of the prose are teasers beside the real one.
    if 2 * sum(prose[at] for at in marked) > sum(prose):
        return marked
    return _find_title_section(blocks, prose, titles[-1]) if titles else ()


def classify_block_contexts(
    blocks: Sequence[Block], sizes: Sequence[int], short_length: int
) -> list[str]:
    """The setting of each block, given the `sizes` of those that could be text by themselves and 0 for the others."""
    kept = _remove_boilerplate(
        blocks, [size * (size >= short_length) for size in sizes]
    )
    article = set(_find_article_blocks(list(kept.values()), [sizes[at] for at in kept]))
    settings = [FURNITURE] * len(blocks)
    for number, at in enumerate(kept):
        settings[at] = ARTICLE if number in article else BESIDE if article else PLAIN
    return settings
