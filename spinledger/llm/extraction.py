"""Extract the main text of web pages using a minimum cut between content and boilerplate.

Each block of a page is a graph node. A classifier's costs for labelling the block as boilerplate or
content are the capacities of its edges to the source and sink. Edges between blocks that are
consecutive or close in the DOM tree penalise giving them different labels. The maximum flow then
gives the minimum-cost labelling of the whole page, so a short line between paragraphs is kept and a
sentence among menus is dropped. Pages are processed within each partition, without a shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from spinledger.llm.block_features import (
    PRIOR_WEIGHTS,
    extract_block_features,
    get_self_and_ancestors,
    infer_labels_from_markup,
)
from spinledger.llm.min_cut import find_source_side
from spinledger.llm.page_blocks import Block, Element, Page, parse_page
from spinledger.llm.samples import sample_labelled_rows
from spinledger.llm.workers import prepare_workers

DEFAULT_WEIGHTS = tuple(PRIOR_WEIGHTS.values())

# Capacities are integers, in units of 0.01 log-odds.
_CAPACITY_SCALE = 100
_ADJACENCY, _PROXIMITY = 20, 120
_MAX_ANCESTOR_LEVELS = 4
# Pages labelled from their own markup are cleaner than most, so regularise their fit more strongly.
_PULL, _SELF_LABELLED_PULL = 1e-5, 1.0
_ITERATIONS = 20


def extract_main_text(
    html: Column | str, weights: Sequence[float] = DEFAULT_WEIGHTS
) -> Column:
    """Return a page's content blocks in document order, separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and
    all-boilerplate pages return an empty string, and malformed markup is parsed on a best-effort
    basis. Rows are processed independently, so duplicate rows produce identical text. Ties are
    resolved as boilerplate.
    """
    prepare_workers(SparkSession.active())

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page.as_py() or "", weights) for page in pages],
            pa.string(),
        )

    return extract(html)


def extract_page_text(html: str, weights: Sequence[float] = DEFAULT_WEIGHTS) -> str:
    """Extract the main text of a single page. See ``extract_main_text``."""
    page = parse_page(html)
    return "\n\n".join(
        block.text for block in compress(page.blocks, label_blocks(page, weights))
    )


def label_blocks(page: Page, weights: Sequence[float] = DEFAULT_WEIGHTS) -> list[bool]:
    """Return whether each block is on the content side of the minimum cut."""
    if not page.blocks:
        return []
    # Only the difference between a block's two costs (its log-odds) affects the cut.
    log_odds = np.array(extract_block_features(page)) @ np.asarray(weights)
    return find_source_side(
        np.rint(_CAPACITY_SCALE * log_odds).astype(int).tolist(),
        _iter_block_edges(page.blocks),
    )


def fit_block_classifier(
    pages_df: DataFrame, max_pages: int = 2000, articles: DataFrame | None = None
) -> tuple[float, ...]:
    """Fit weights for ``extract_main_text`` on up to ``max_pages`` rows of ``page_id, html``.

    If ``articles`` provides ground-truth ``text`` by ``page_id``, only those pages are used.
    Otherwise labels are inferred from pages with an ``<article>`` element. The markup that would
    leak those labels is masked during training, so the default weights are tuned for pages that
    lack it. Returns the default weights if there are no labelled blocks.
    """
    prepare_workers(pages_df.sparkSession)
    labels_df = (
        pages_df.select("page_id")
        if articles is None
        else articles.select("page_id", "text")
    )
    sample_df = sample_labelled_rows(
        pages_df.select("page_id", "html"), labels_df, "page_id", max_pages
    )
    # Features are rounded, so there are few distinct rows to collect regardless of the block count.
    blocks_df = sample_df.mapInArrow(
        _build_training_examples, "features array<double>, is_content boolean"
    )
    example_counts = sorted(
        blocks_df.groupBy("features", "is_content").count().collect()
    )
    if not example_counts:
        return DEFAULT_WEIGHTS
    columns = (np.array(column, float) for column in zip(*example_counts))
    if articles is None:
        return fit_logistic_regression(
            *columns, prior=DEFAULT_WEIGHTS, pull=_SELF_LABELLED_PULL
        )
    return fit_logistic_regression(*columns)


def fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior: Sequence[float] | float = 0.0,
    pull: float = _PULL,
) -> tuple[float, ...]:
    """Fit a logistic regression weighted by ``counts`` using Newton's method.

    ``pull`` is the strength of the L2 regularisation towards ``prior``.
    """
    sample_weights = counts / counts.sum()
    identity = np.eye(features.shape[1])
    weights = np.zeros(len(identity))
    for _ in range(_ITERATIONS):
        probs = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        gradient = (sample_weights * (probs - labels)) @ features + pull * (
            weights - prior
        )
        hessian = (
            features.T * (sample_weights * probs * (1 - probs)) @ features
            + pull * identity
        )
        weights -= np.linalg.solve(hessian, gradient)
    return tuple(weights.tolist())


def get_ground_truth_labels(page: Page, article: str) -> list[bool]:
    """Return whether each block appears in the page's ground-truth article."""
    content_blocks = set(article.split("\n\n"))
    return [block.text in content_blocks for block in page.blocks]


def _build_training_examples(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features, labels = [], []
        for row in batch.to_pylist():
            page = parse_page(row["html"] or "")
            has_ground_truth = "text" in row
            if page_labels := (
                get_ground_truth_labels(page, row["text"])
                if has_ground_truth
                else infer_labels_from_markup(page)
            ):
                features += np.round(
                    extract_block_features(page, use_markup=has_ground_truth), 1
                ).tolist()
                labels += page_labels
        if labels:
            yield pa.record_batch({"features": features, "is_content": labels})


def _iter_block_edges(blocks: Sequence[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield edges to each block's predecessor and, if non-adjacent and same-tag, previous sibling."""
    last_child: dict[Element | None, int] = {}
    for index, block in enumerate(blocks):
        if index:
            distance = _tree_distance(blocks[index - 1].element, block.element)
            yield index - 1, index, _ADJACENCY + (
                _PROXIMITY >> 2 * max(distance - 2, 0)
            )
        sibling_index = last_child.get(block.element.parent, index - 1)
        if (
            sibling_index < index - 1
            and blocks[sibling_index].element.tag == block.element.tag
        ):
            yield sibling_index, index, _PROXIMITY // 2
        last_child[block.element.parent] = index


def _tree_distance(a: Element, b: Element) -> int:
    """Return the path length between two elements (2 for siblings), capped for distant ones."""
    if a.parent is b.parent:
        return 0 if a is b else 2
    b_ancestors = get_self_and_ancestors(b, _MAX_ANCESTOR_LEVELS)
    for steps, ancestor in enumerate(get_self_and_ancestors(a, _MAX_ANCESTOR_LEVELS)):
        if ancestor in b_ancestors:
            return steps + b_ancestors.index(ancestor)
    return 2 * _MAX_ANCESTOR_LEVELS
