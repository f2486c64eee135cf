"""Split a web page into a flat list of text blocks, with shallow features for each block and its neighbours."""

import re
from collections import Counter
from collections.abc import Callable
from itertools import accumulate
from typing import NamedTuple

from wardcast.llm.html_runs import Element, TextRun, flatten

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
OUTSIDE, UNKNOWN, INSIDE = -1, 0, 1

_ROOT_TAGS = ("", "html", "body")
_SENTENCE_END = re.compile(r"[.!?。！？][\"'”’»)]*$")
# Thai, Japanese and Chinese are written without spaces; estimate one word per two characters.
_UNSPACED_SCRIPTS = re.compile("[฀-๿぀-ヿ㐀-鿿]")


class BlockFeatures(NamedTuple):
    """Classifier features for a block. Neighbour features are zero past the start or end of the page.

    ``region`` indicates whether the block is inside the detected article container.
    """

    words: float
    link_density: float
    previous_words: float
    previous_link_density: float
    next_words: float
    next_link_density: float
    is_heading: bool
    ends_sentence: bool
    region: int


class Block(NamedTuple):
    text: str
    features: BlockFeatures


def extract_text_blocks(html: str | None) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed."""
    runs, elements = flatten(html or "")
    texts = [" ".join("".join(run.parts).split()) for run in runs]
    word_counts = [
        text.count(" ")
        + 1
        + (0 if text.isascii() else len(_UNSPACED_SCRIPTS.findall(text)) // 2)
        for text in texts
    ]
    link_lengths = [len(" ".join(" ".join(run.linked_parts).split())) for run in runs]
    link_densities = [
        min(length / len(text), 1.0)
        for length, text in zip(link_lengths, texts, strict=True)
    ]
    padded_features = [
        (0, 0.0),
        *zip(word_counts, link_densities, strict=True),
        (0, 0.0),
    ]
    regions = _regions(
        runs,
        elements,
        [count * (1 - density) for count, density in padded_features[1:-1]],
    )
    blocks = []
    for i, text in enumerate(texts):
        previous, current, following = padded_features[i : i + 3]
        flags = (
            runs[i].holder.tag in HEADING_TAGS,
            bool(_SENTENCE_END.search(text[-8:])),
        )
        blocks.append(
            Block(
                text, BlockFeatures(*current, *previous, *following, *flags, regions[i])
            )
        )
    return blocks


def _regions(
    runs: list[TextRun], elements: list[Element], word_counts: list[float]
) -> list[int]:
    """Label each block INSIDE, OUTSIDE or UNKNOWN relative to the article. ``word_counts`` excludes link text."""
    is_headline = [run.holder.tag == "h1" for run in runs]
    count_headlines = _totals(is_headline)
    count_words = _totals(word_counts)
    # A form or layout element containing the headline and most of the text is a page wrapper, not boilerplate.
    boilerplate = {
        element
        for element in elements
        if element.furniture
        and not (
            count_headlines(element)
            and count_words(element) > count_words(elements[0]) / 2
        )
    }
    candidates = [
        element
        for element in elements
        if element.content and element not in boilerplate
    ]
    in_boilerplate = _inside(list(boilerplate), len(runs))
    in_candidate = _inside(candidates, len(runs))
    is_excluded = [
        in_boilerplate[i] and not (is_headline[i] and in_candidate[i])
        for i in range(len(runs))
    ]
    content_counts = [
        0 if is_excluded[i] else count for i, count in enumerate(word_counts)
    ]
    containers = _find_article_by_markup(
        candidates, content_counts, count_headlines
    ) or _find_densest_container(runs, elements, content_counts, is_headline)
    in_article = _inside(containers, len(runs))

    def classify_region(i: int) -> int:
        if is_excluded[i]:
            return OUTSIDE
        if in_article[i]:
            return INSIDE
        return OUTSIDE if containers and not is_headline[i] else UNKNOWN

    return [classify_region(i) for i in range(len(runs))]


def _find_article_by_markup(
    candidates: list[Element], word_counts: list[float], count_headlines: Callable
) -> list[Element]:
    """Select the article containers from the elements marked up as content.

    Prefer a unique ``article`` with a headline, then the innermost candidate with over half of the candidates' words
    (favouring those with a headline or an ``article`` tag). Fall back to all non-empty candidates.
    """
    count_words = _totals(word_counts)
    candidates = [element for element in candidates if count_words(element)]
    articles = [
        element
        for element in candidates
        if element.tag == "article" and count_headlines(element)
    ]
    if len(articles) == 1:
        return articles
    total = sum(
        count
        for count, inside in zip(
            word_counts, _inside(candidates, len(word_counts)), strict=True
        )
        if inside
    )
    dominant = [element for element in candidates if count_words(element) > total / 2]
    preferred = [
        element
        for element in dominant
        if count_headlines(element) or element.tag == "article"
    ]
    return (preferred or dominant)[-1:] or candidates


def _find_densest_container(
    runs: list[TextRun],
    elements: list[Element],
    word_counts: list[float],
    is_headline: list[bool],
) -> list[Element]:
    """Return the top-scoring container and its matching siblings, or an empty list if no container dominates.

    A container is scored by the word count of its direct blocks. The score is tripled if one of them follows a
    headline, so that an article outranks a longer comment list. The parent is returned instead if it contains the
    headline and substantial text of its own.
    """
    containers = {}
    for element in elements:
        containers[element] = (
            element
            if element.end - element.first > 1
            else containers.get(element.parent, element)
        )
    direct_counts = Counter()
    for run, count in zip(runs, word_counts, strict=True):
        direct_counts[containers[run.holder]] += count
    after_headline = {
        containers[run.holder]
        for run, follows in zip(runs[1:], is_headline, strict=False)
        if follows
    }
    scores = direct_counts + Counter(
        {element: 2 * direct_counts[element] for element in after_headline}
    )
    best = max(scores, key=scores.get, default=elements[0])
    if best.tag in _ROOT_TAGS or scores[best] <= scores.total() / 3:
        return []
    parent = best.parent
    if (
        parent.tag not in _ROOT_TAGS
        and any(is_headline[parent.first : best.first])
        and direct_counts[parent] > direct_counts[best] / 2
    ):
        return [parent]
    if not best.classes and best.tag != "section":
        return [best]
    return [
        other
        for other in elements
        if (other.parent, other.tag, other.classes)
        == (best.parent, best.tag, best.classes)
    ]


def _inside(elements: list[Element], n_blocks: int) -> list[bool]:
    depth_deltas = [0] * (n_blocks + 1)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.end] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]


def _totals(values: list[float]) -> Callable[[Element], float]:
    """Return a function that sums the per-block ``values`` over an element's blocks."""
    prefix_sums = [0, *accumulate(values)]
    return lambda element: prefix_sums[element.end] - prefix_sums[element.first]
