"""Feature extraction for the classifier that labels page blocks as content or boilerplate.

Markup and heuristics only produce features. None of them removes a block directly; that is decided
by the weights and the classifier's cut.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable
from itertools import pairwise
from operator import attrgetter
from typing import NamedTuple

from spinledger.llm.page_blocks import HEADINGS, SECTION_TAGS, Block, Element, Page

# The features, in order, with each one's contribution to the log-odds of content. Fitted by
# ``extraction.fit_logistic_regression`` on labelled pages in many layouts.
PRIOR_WEIGHTS = {
    "constant": 0.72,
    "in_main_region": 1.99,
    "in_main_flow": -0.02,
    "outside_article": -2.44,
    "in_marked_content": 2.21,
    "in_sequel": 2.12,
    "outside_sure_text": -1.67,
    "in_section": 1.57,
    "in_trailing_list": -1.45,
    "in_card": -7.82,
    "in_aside": -4.47,
    "in_hinted_aside": -7.94,
    "in_anchored_prose": 6.05,
    "precedes_headline": -4.92,
    "is_headline": -2.24,
    "opens_the_text": 4.32,
    "link_share": -4.23,
    "holder_link_share": -2.17,
    "marked_share": -7.9,
    "log_words": 0.18,
    "is_paragraph": -0.25,
    "is_heading": -1.13,
    "ends_sentence": -0.43,
    "sounds_legal": -1.25,
}

# Tags that structure text rather than page layout.
_TEXT_TAGS = HEADINGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
_TITLE_TAGS = ("h1", "h2", "h3")
_ASIDE_PREDICATES = attrgetter("says_aside"), attrgetter("hints_aside")
_SENTENCE_ENDS = ".!?。"
_LEGAL_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|cookies|privacy policy|terms of use", re.IGNORECASE
)
_MAX_NAME_CHARS, _MAX_NOTICE_CHARS = 40, 300
# Odds multipliers for a region being the article if it is marked as such or follows the headline.
_MARKED_ODDS, _HEADLINE_ODDS = 4, 8


class _ArticleRegions(NamedTuple):
    """Candidate regions for a page's article, each a set of elements.

    ``main`` surrounds the container with the most prose in its own paragraphs, which form ``flow``.
    ``article`` and ``marked`` are the enclosing subtrees marked up as the article and as content.
    ``sequel`` covers a lead paragraph and the body after it when they are in separate containers.
    ``trailing`` covers similar containers after the text, such as sections, comments and teasers.
    """

    main: set[Element]
    flow: set[Element]
    article: set[Element]
    marked: set[Element]
    sequel: set[Element]
    trailing: set[Element]


def extract_block_features(
    page: Page, use_markup: bool = True
) -> list[tuple[float, ...]]:
    """Return one feature row per block. Without ``use_markup``, tag and class hints are ignored."""
    asides, hinted_asides = (
        _find_marked_asides(page, predicate) if use_markup else set()
        for predicate in _ASIDE_PREDICATES
    )
    headline = _find_headline(page, asides)
    containers = _map_to_containers(page, use_markup)
    container_blocks = defaultdict(list)
    for block in page.blocks:
        if block.element not in asides or block is headline:
            container_blocks[containers[block.element]].append(block)
    cards = _find_card_elements(page)
    raw_regions = _find_article_regions(
        page, containers, container_blocks, headline, hinted_asides | cards, use_markup
    )
    excluded = asides - {headline and headline.element}
    regions = _ArticleRegions(*(elements - excluded for elements in raw_regions))
    sections = {
        container
        for container, blocks in container_blocks.items()
        if _is_section(container, blocks)
    }
    link_densities = {
        container: _link_density(blocks)
        for container, blocks in container_blocks.items()
    }
    anchors = {
        e
        for e in hinted_asides
        if e.is_anchored and (e in sections or e.tag in HEADINGS)
    }
    anchored = _collect_subtrees(page, anchors) - cards
    main_outside_flow = regions.main - regions.flow

    headline_index = next(
        (i for i, block in enumerate(page.blocks) if block is headline), 0
    )
    # A heading that comes after much of the text is not the headline of the preceding blocks.
    prose_before, total_prose = (
        sum(_prose_length(block) for block in blocks if block.element in regions.main)
        for blocks in (page.blocks[:headline_index], page.blocks)
    )
    n_leading = headline_index if 4 * prose_before < total_prose else 0
    # Without a headline or content markup, the main region is merely the longest text.
    is_confident = bool(headline or regions.marked)
    text_elements = regions.main | regions.sequel
    outside = (
        {block.element for block in page.blocks if block is not headline}
        - text_elements
        - asides
    )
    following = (block.element for block in page.blocks[headline_index + 1 :])
    first_after_headline = next(
        (element for element in following if element not in asides), None
    )
    return [
        (
            1.0,
            element in regions.main,
            element in regions.flow,
            bool(regions.article) and element in outside,
            element in regions.marked,
            element in regions.sequel and element not in regions.main,
            is_confident and element in outside,
            containers[element] in sections and element in main_outside_flow,
            element in regions.trailing,
            element in cards and element not in regions.flow,
            element in asides and block is not headline,
            element in hinted_asides
            and element not in asides
            and block is not headline,
            element in anchored and element in regions.main,
            index < n_leading,
            block is headline,
            block is headline and first_after_headline in text_elements,
            block.link_share**2,
            link_densities.get(containers[element], 0),
            block.marked_share**2,
            math.log(min(block.text.count(" ") + 1, 100)),
            element.tag == "p",
            element.tag in HEADINGS,
            block.text[-1] in _SENTENCE_ENDS,
            len(block.text) <= _MAX_NOTICE_CHARS
            and _LEGAL_NOTICE_PATTERN.search(block.text) is not None,
        )
        for index, block in enumerate(page.blocks)
        for element in [block.element]
    ]


def infer_labels_from_markup(page: Page) -> list[bool] | None:
    """Return whether each block is content, or None unless there is one non-aside ``<article>``."""
    asides = _find_marked_asides(
        page, lambda e: e.says_aside or e.hints_aside and not e.is_anchored
    )
    articles = {
        element for element in page.elements if element.tag == "article"
    } - asides
    if len(articles) != 1:
        return None
    content = _collect_subtrees(page, articles) - asides
    return [block.element in content for block in page.blocks]


def _find_marked_asides(
    page: Page, is_aside: Callable[[Element], bool]
) -> set[Element]:
    """Return the elements that match ``is_aside``, along with their descendants.

    Matches are ignored on wrappers, such as a form around the whole page or a "sidebar-left"
    layout. A wrapper contains the ``<main>``, or the first ``<h1>`` and most of the prose. An
    ancestor of the heading repeated in the page title only needs most of the prose outside other
    matches, provided that prose is longer than a notice.
    """

    def get_path_to_first(tag: str) -> set[Element]:
        return set(
            get_self_and_ancestors(
                next((e for e in page.elements if e.tag == tag), None)
            )
        )

    marked = set(filter(is_aside, page.elements)) - get_path_to_first("main")
    if not marked:
        return marked
    marked -= _find_wrappers(page, marked & get_path_to_first("h1"), set(), 0)
    title_headings = [block for block in page.blocks if _is_in_title(block, page)]
    if title_headings:
        headline = max(
            title_headings,
            key=lambda block: (len(block.text), block.element.tag == "h1"),
        )
        marked_ancestors = marked.intersection(get_self_and_ancestors(headline.element))
        marked -= _find_wrappers(
            page, marked_ancestors, marked - marked_ancestors, _MAX_NOTICE_CHARS
        )
    return _collect_subtrees(page, marked)


def get_self_and_ancestors(
    element: Element | None, limit: float = math.inf
) -> list[Element]:
    """Return the element and its ancestors, nearest first, up to ``limit`` elements in total."""
    path = []
    while element is not None and len(path) < limit:
        path.append(element)
        element = element.parent
    return path


def _collect_subtrees(page: Page, roots: set[Element]) -> set[Element]:
    collected = set(roots)
    for element in page.elements if roots else ():
        if element.parent in collected:
            collected.add(element)
    return collected


def _find_wrappers(
    page: Page, candidates: set[Element], ignored: set[Element], min_prose: int
) -> set[Element]:
    """Return ``candidates`` with more than ``min_prose`` and most prose outside ``ignored``."""
    candidates = {element for element in candidates if element.tag != "header"}
    if not candidates:
        return candidates
    prose_lengths: Counter[Element] = Counter()
    for block in page.blocks:
        if block.element.tag not in HEADINGS:
            prose_lengths[block.element] += _prose_length(block)
    for element in reversed(page.elements[1:]):
        if element not in ignored:
            prose_lengths[element.parent] += prose_lengths[element]
    return {
        e
        for e in candidates
        if prose_lengths[e] > max(prose_lengths[page.elements[0]] / 2, min_prose)
    }


def _prose_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _is_in_title(block: Block, page: Page) -> bool:
    """Return whether the block is a heading that makes up over a third of the page title."""
    is_long_heading = block.element.tag in HEADINGS and 3 * len(block.text) > len(
        page.title
    )
    return is_long_heading and block.text in page.title


def _find_headline(page: Page, asides: set[Element]) -> Block | None:
    """Return the heading repeated in the page title, or else the first ``<h1>``, skipping asides.

    The article's own header does not count as an aside here.
    """

    def is_eligible(element: Element) -> bool:
        non_aside = next(
            (e for e in get_self_and_ancestors(element, 4) if e not in asides), None
        )
        return non_aside is element or bool(
            element.tag == "h1" and non_aside and non_aside.says_article
        )

    headings = [
        b for b in page.blocks if b.element.tag in HEADINGS and is_eligible(b.element)
    ]
    title_headings = [block for block in headings if _is_in_title(block, page)]
    return next(
        iter(title_headings or [b for b in headings if b.element.tag == "h1"]), None
    )


def _find_article_regions(
    page: Page,
    containers: dict[Element, Element],
    container_blocks: dict[Element, list[Block]],
    headline: Block | None,
    likely_boilerplate: set[Element],
    use_markup: bool,
) -> _ArticleRegions:
    prose_lengths = {page.elements[0]: 0} | {
        e: sum(map(_prose_length, blocks)) for e, blocks in container_blocks.items()
    }
    block_ids = {id(block) for blocks in container_blocks.values() for block in blocks}
    blocks = [block for block in page.blocks if id(block) in block_ids]
    container_sequence = [containers[block.element] for block in blocks]
    lead_containers = (
        container_sequence[blocks.index(headline) :][:2] if headline else []
    )
    marked_roots = {
        e for e in page.elements if use_markup and (e.says_article or e.tag == "main")
    }
    marked = _collect_subtrees(page, marked_roots)

    def score_container(element: Element) -> float:
        evidence = (element in marked) - (element in likely_boilerplate)
        return (
            prose_lengths[element]
            * _MARKED_ODDS**evidence
            * _HEADLINE_ODDS ** (element in lead_containers)
        )

    best = max(prose_lengths, key=score_container)
    signature_counts = Counter(map(_sibling_signature, prose_lengths))
    last_index = max(
        (
            i
            for i, e in enumerate(container_sequence)
            if _sibling_signature(e) == _sibling_signature(best)
        ),
        default=0,
    )
    trailing = {
        e
        for e in container_sequence[last_index + 1 :]
        if signature_counts[_sibling_signature(e)] > 1
    } - set(get_self_and_ancestors(best))

    headline_ancestors = get_self_and_ancestors(headline and headline.element, 3)
    lead_ancestors = [
        *headline_ancestors,
        *(container.parent for container in lead_containers[1:]),
    ]
    is_under_headline = best.parent in lead_ancestors and best not in headline_ancestors
    main_root = (
        best.parent
        if _continues_in_siblings(best, container_blocks, is_under_headline)
        else best
    )
    marked_ancestors = [
        element for element in get_self_and_ancestors(best) if element in marked_roots
    ]
    articles = [element for element in marked_ancestors if element.tag == "article"][:1]
    return _ArticleRegions(
        _collect_subtrees(page, set(articles) or {main_root}),
        {element for element, container in containers.items() if container is best},
        _collect_subtrees(page, set(articles)),
        _collect_subtrees(page, set(marked_ancestors[:1])),
        _collect_subtrees(
            page,
            _find_lead_and_body(
                container_blocks,
                prose_lengths,
                lead_containers[-1] if lead_containers else best,
            ),
        ),
        _collect_subtrees(page, trailing),
    )


def _continues_in_siblings(
    container: Element,
    container_blocks: dict[Element, list[Block]],
    is_under_headline: bool,
) -> bool:
    """Return whether similar siblings continue the text, as opposed to being layout columns."""
    siblings = [
        element
        for element in container_blocks
        if _sibling_signature(element) == _sibling_signature(container)
    ]
    sections = [
        element
        for element in siblings
        if _is_section(element, container_blocks[element])
    ]
    if container in sections and (is_under_headline or len(sections) > 1):
        return True
    if len(siblings) < 2:
        return False
    is_run_of_paragraphs = len(siblings) > 2 or len(container_blocks[container]) == 1
    return (
        bool(container.classes)
        or container.tag == "section"
        or is_under_headline
        and is_run_of_paragraphs
    )


def _find_lead_and_body(
    container_blocks: dict[Element, list[Block]],
    prose_lengths: dict[Element, float],
    start: Element,
) -> set[Element]:
    """Return a lone lead paragraph's container and the longer next one, if ``start`` is either."""
    for lead, body in pairwise(container_blocks):
        if (
            start in (lead, body)
            and lead.parent is body.parent
            and prose_lengths[lead] < prose_lengths[body]
        ):
            n_paragraphs = sum(
                block.element.tag not in HEADINGS for block in container_blocks[lead]
            )
            if (
                n_paragraphs <= 1
                and container_blocks[body][0].element.tag not in HEADINGS
            ):
                return {lead, body}
    return set()


def _find_card_elements(page: Page) -> set[Element]:
    """Return the elements in repeated cards (comments, teasers) that start with a name or link."""
    first_blocks: dict[Element, Block] = {}
    for block in page.blocks:
        element = block.element
        while element is not None and element not in first_blocks:
            first_blocks[element], element = block, element.parent
    cards = set()
    for label, body in pairwise(page.blocks):
        container = body.element.parent
        is_name = (
            len(label.text) <= _MAX_NAME_CHARS and label.text[-1] not in _SENTENCE_ENDS
        )
        is_label = (
            is_name and label.element.tag not in _TITLE_TAGS or label.link_share > 0.9
        )
        if (
            is_label
            and first_blocks.get(container) is label
            and container.tag in ("article", "div", "li")
        ):
            cards.add(container)
    signature_counts = Counter(map(_sibling_signature, cards))
    return _collect_subtrees(
        page, {card for card in cards if signature_counts[_sibling_signature(card)] > 1}
    )


def _is_section(container: Element, blocks: list[Block]) -> bool:
    """Return whether a container has its own prose and a leading subheading or section markup."""
    has_subheading = (
        blocks[0].element.tag in _TITLE_TAGS[1:] and not blocks[0].link_share
    )
    has_section_markup = container.tag in SECTION_TAGS or "section" in container.classes
    has_prose = any(
        block.element.tag == "p" and block.link_share < 0.5 for block in blocks
    )
    return (has_subheading or has_section_markup) and has_prose


def _link_density(blocks: list[Block]) -> float:
    return 1 - sum(map(_prose_length, blocks)) / sum(
        len(block.text) for block in blocks
    )


def _map_to_containers(page: Page, use_markup: bool) -> dict[Element, Element]:
    """Map each element to its container: the nearest self or ancestor that is not text-level."""
    n_blocks = Counter(block.element for block in page.blocks)
    parents = {element.parent for element in page.elements}
    parents.update(element for element, n in n_blocks.items() if n > 1)
    containers = {}
    for element in page.elements:
        is_paragraph = element not in parents and not (
            use_markup and element.says_article
        )
        is_text_level = element.parent is not None and (
            element.tag in _TEXT_TAGS or is_paragraph
        )
        containers[element] = containers[element.parent] if is_text_level else element
    return containers


def _sibling_signature(element: Element) -> tuple:
    return element.parent, element.tag, element.classes
