"""Train a DOM node classifier and use it to extract the main text from HTML pages.

Boosted trees predict the log odds that each node's subtree contains main text. Thresholding nodes independently can
give inconsistent labels, such as keeping a paragraph of a discarded comment section or discarding every paragraph of
a kept article. A decoding step finds the most likely labelling that is consistent with the tree structure.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from amberline.functions.kernels import apply_arrow_kernel
from amberline.llm.documents import null_to_empty
from amberline.llm.main_text.boosting import BoostedTrees, fit_trees
from amberline.llm.main_text.dom import DomForest
from amberline.llm.main_text.features import TreeAggregator, build_node_features
from amberline.llm.main_text.layouts import composed_page
from amberline.llm.tasks import split_batches_by_size, pickle_by_value

MAX_TRAINING_PAGES = 2000

_MAX_BATCH_BYTES = 2 << 20


def fit_extractor(
    labelled_df: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> BoostedTrees:
    """Train an extractor on the columns ``html`` and ``main_blocks`` (an array of the page's main block texts).

    The model is fitted on the driver, using at most ``max_pages`` rows sampled by a hash of the HTML.
    Rows with a null in either column are dropped. Raises ``ValueError`` if no rows remain.
    """
    sample = (
        labelled_df.select("html", "main_blocks")
        .dropna()
        .orderBy(xxhash64("html"))
        .limit(max_pages)
        .collect()
    )
    if not sample:
        raise ValueError("There are no labelled pages to learn from")
    return _fit(sample)


@cache
def default_extractor(pages: int = MAX_TRAINING_PAGES) -> BoostedTrees:
    """Return a cached, deterministic model trained on ``pages`` synthetic pages with varied layouts."""
    return _fit([composed_page(seed) for seed in range(pages)])


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Add a ``text`` column with the article blocks from ``html``, in document order and joined by spaces.

    Character references are decoded and whitespace is collapsed. Each page is processed independently, without a
    shuffle, and in full regardless of length or nesting depth. Malformed markup is parsed much as a browser would.
    Null pages and pages without main text yield an empty string. An existing ``text`` column is overwritten; all
    other columns pass through unchanged.
    """
    extractor = default_extractor() if model is None else model

    def extract_batch(html: pa.Array) -> pa.Array:
        texts = []
        for batch in split_batches_by_size(
            [pa.record_batch({"html": html})], "html", _MAX_BATCH_BYTES
        ):
            texts += iter_main_texts(
                (page.decode(errors="replace") for page in batch["html"].to_pylist()),
                extractor,
            )
        return pa.array(texts, pa.string())

    return pages.withColumn(
        "text",
        apply_arrow_kernel(
            pickle_by_value(extract_batch),
            "string",
            null_to_empty("html").cast("binary"),
        ),
    )


def iter_main_texts(pages: Iterable[str], model: BoostedTrees) -> Iterator[str]:
    """Yield the main text of each page. Requires at least one page."""
    forest = DomForest(pages)
    selected = decode(
        forest.parents,
        forest.texts,
        model.log_odds(build_node_features(forest)).tolist(),
    )
    root = 0
    while root < len(selected):
        nodes = range(root, forest.ends[root])
        yield " ".join(
            [
                forest.texts[node]
                for node in nodes
                if selected[node] and forest.texts[node]
            ]
        )
        root = nodes.stop


def decode(
    parents: Sequence[int], texts: Sequence[str], log_odds: Sequence[float]
) -> list[bool]:
    """Return the node mask that maximizes total log odds, where selected nodes must form root-to-text paths.

    A bottom-up pass computes each node's score, the best total for its subtree if the node is selected: its own log
    odds plus the scores of all positive children, or of the best child if none is positive. A top-down pass then
    follows these choices from each root with a positive score.
    """
    scores = list(log_odds)
    best_child_score = [-np.inf] * len(scores)
    best_child = [-1] * len(scores)
    for node in reversed(range(len(scores))):
        if not texts[node] and best_child_score[node] < 0:
            scores[node] += best_child_score[node]
        score, parent = scores[node], parents[node]
        if parent != node:
            if score > 0:
                scores[parent] += score
            if score >= best_child_score[parent]:
                best_child_score[parent], best_child[parent] = score, node
    selected = []
    for node, parent in enumerate(parents):
        selected.append(
            (parent == node or selected[parent])
            and (scores[node] > 0 or best_child[parent] == node)
        )
    return selected


def _fit(examples: Sequence[tuple[str, Sequence[str]]]) -> BoostedTrees:
    forest = DomForest(html for html, _ in examples)
    aggregator = TreeAggregator(forest)
    main_texts = [
        {" ".join(block.split()) for block in blocks if block} - {""}
        for _, blocks in examples
    ]
    is_main = np.array(
        [
            text in main_texts[i]
            for text, i in zip(forest.texts, np.cumsum(aggregator.is_root) - 1)
        ]
    )
    return fit_trees(build_node_features(forest), aggregator.below(is_main) > 0)
