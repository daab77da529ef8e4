"""Compute features for each DOM node from its subtree, attributes, depth and siblings.

No feature depends on the words in the text, so a single model works for all languages.
"""

from collections.abc import Iterator

import numpy as np

from amberline.llm.main_text.dom import CUE_BITS, DomForest

_BOILERPLATE_CUES = (
    "menu",
    "header",
    "footer",
    "sidebar",
    "related",
    "notice",
    "advert",
    "form",
    "comment",
)
# A block counts as prose if it has more than this many non-link characters.
_MIN_PROSE_CHARS = 60


class TreeAggregator:
    """Vectorized aggregations over the subtrees and ancestors of every node in a forest."""

    def __init__(self, forest: DomForest):
        self.parents = np.array(forest.parents)
        self.ends = np.array(forest.ends)
        self.nodes = np.arange(len(self.parents))
        self.is_root = self.parents == self.nodes
        self.roots = np.maximum.accumulate(np.where(self.is_root, self.nodes, 0))

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(
            values - np.bincount(self.ends, values, len(self.nodes) + 1)[:-1]
        )

    def children(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's children."""
        return np.bincount(self.parents, values * ~self.is_root, len(self.nodes))

    def best(self, scores: np.ndarray) -> np.ndarray:
        """Return, for each node, the highest-scoring node on its page. Ties resolve to the first node."""
        return np.lexsort((-scores, self.roots))[self.roots]

    def holds(self, targets: np.ndarray) -> np.ndarray:
        return (self.nodes <= targets) & (targets < self.ends)

    def branches(self, on_path: np.ndarray) -> np.ndarray:
        """Return each node's highest ancestor off a path that must start at the root; path nodes map to themselves."""
        is_branch_root = ~on_path & on_path[self.parents]
        return np.where(
            on_path,
            self.nodes,
            self.above(is_branch_root * self.nodes).astype(np.int64),
        )


def build_node_features(forest: DomForest) -> np.ndarray:
    """Build a feature matrix of shape (n_features, n_nodes). Each page's features are independent of other pages."""
    builder = _NodeFeatureBuilder(forest)
    groups = (
        builder.density(),
        builder.position(),
        builder.article(),
        builder.siblings(),
        builder.edges(),
        builder.tokens(),
    )
    return np.array(
        [feature.astype(np.float32) for group in groups for feature in group]
    )


class _NodeFeatureBuilder(TreeAggregator):
    """Precomputes shared node statistics and provides one method per feature group."""

    def __init__(self, forest: DomForest):
        super().__init__(forest)
        self.depth = self.above(np.ones(len(self.nodes)))
        self.cues = np.array(forest.cues)
        self.own = {cue: self.cues & bit > 0 for cue, bit in CUE_BITS.items()}
        self.inside = inside = {
            cue: self.above(flags) for cue, flags in self.own.items()
        }
        self.is_suspect = np.any([self.own[cue] for cue in _BOILERPLATE_CUES], axis=0)
        self.suspects = self.above(self.is_suspect)

        self.own_chars = np.fromiter(map(len, forest.texts), np.int64)
        self.own_plain = self.own_chars - np.array(forest.link_chars)
        self.is_leaf = self.own_chars > 0
        self.is_heading = self.is_leaf & (inside["title"] + inside["heading"] > 0)
        self.chars, self.plain, self.leaves = map(
            self.below, (self.own_chars, self.own_plain, self.is_leaf)
        )
        self.controls = self.below(np.array(forest.controls))
        self.link_density = 1 - _safe_ratio(self.plain, self.chars)
        self.page_share = _safe_ratio(self.plain, self.plain[self.roots])
        self.leaves_before = np.cumsum(self.is_leaf) - self.is_leaf

        # Find three reference nodes per page: the most likely headline, the first prose block after it (opening),
        # and the element that directly contains the most prose (core).
        weight = 8.0 ** -self.suspects.clip(max=8)
        tag_score = (
            4 * (inside["title"] > 0)
            + 2 * (inside["heading"] > 0)
            + 2 * (inside["article"] > 0)
        )
        self.headline = self.best(
            self.is_heading
            * (tag_score + 3 * (self.suspects == 0) + (self.own_plain > 0))
        )
        is_prose = (self.own_plain > _MIN_PROSE_CHARS) & ~self.is_heading
        self.opening = self.best(is_prose * (1 + (self.nodes > self.headline)) * weight)
        self.core = self.best(self.children(self.plain * (self.leaves == 1)) * weight)

    def density(self) -> Iterator[np.ndarray]:
        """Yield features for the amount and type of text in each subtree."""
        in_paragraph = self.inside["paragraph"] > 0
        yield from (
            self.is_leaf,
            self.chars,
            self.leaves,
            self.link_density,
            self.page_share,
        )
        yield _safe_ratio(self.chars, self.ends - self.nodes)
        yield _safe_ratio(self.chars, self.leaves)
        yield _safe_ratio(self.controls, self.leaves)
        yield _safe_ratio(self.below(self.own_plain * (self.suspects == 0)), self.plain)
        yield _safe_ratio(self.below(self.own_plain * in_paragraph), self.chars)
        yield from map(
            self._leaf_share,
            (self.own_chars < 30, 2 * self.own_plain < self.own_chars, in_paragraph),
        )

    def position(self) -> Iterator[np.ndarray]:
        """Yield features for a node's position in the page and its path to each reference node."""
        cumulative_chars = np.cumsum(self.own_chars)
        yield from (
            self.depth,
            self.is_heading[self.headline],
            self.inside["title"][self.headline],
        )
        yield _safe_ratio(
            cumulative_chars - cumulative_chars[self.roots], self.chars[self.roots]
        )
        for ref_node in (self.headline, self.opening, self.core):
            contains_ref = self.holds(ref_node)
            shared_depth = self.above(contains_ref)
            yield from (
                self.depth - shared_depth,
                self.depth[ref_node] - shared_depth,
                np.sign(self.nodes - ref_node),
            )
            yield from (
                self.above(self.is_suspect & ~contains_ref),
                self.suspects[ref_node],
            )
            yield self.inside["article"][ref_node] - self.above(
                self.own["article"] & contains_ref
            )
            yield self.above(self.own["article"] & ~contains_ref)

    def article(self) -> Iterator[np.ndarray]:
        """Yield features relative to the lowest common ancestor of the headline and the opening block.

        An article usually fills that element, with blocks structurally similar to the opening block.
        """
        start = np.where(
            self.is_heading[self.headline],
            np.minimum(self.headline, self.opening),
            self.opening,
        )
        is_common_ancestor = self.holds(start) & self.holds(self.opening)
        container = self.best(is_common_ancestor * self.depth)
        yield self.depth[container] - self.above(is_common_ancestor)
        yield self.leaves_before[start] - self.leaves_before[container]
        yield self.inside["paragraph"][self.opening]
        parent_cues = self.cues[self.parents]
        similarity = self._leaf_share(
            (self.depth == self.depth[self.opening])
            & (parent_cues == parent_cues[self.opening])
        )
        branch_root = self.branches(self.holds(self.opening))
        yield similarity
        yield from (
            feature[branch_root]
            for feature in (similarity, self.link_density, self.leaves, self.controls)
        )
        # Number of leaves preceding the article within the ancestor it shares with the node.
        yield self.leaves_before[start] - self.leaves_before[self.parents[branch_root]]

    def siblings(self) -> Iterator[np.ndarray]:
        """Yield features comparing a node with its siblings, plus parent and grandparent statistics."""
        parents = self.parents
        num_nonempty = self.children(self.chars > 0)
        mean = _safe_ratio(self.chars, num_nonempty)
        variance = (
            _safe_ratio(self.children(self.chars.astype(float) ** 2), num_nonempty)
            - mean**2
        )
        nested_ratio = _safe_ratio(self.children(self.leaves > 1), num_nonempty)
        paragraph_ratio = _safe_ratio(
            self.children(self.own["paragraph"]), num_nonempty
        )
        variation_coef = _safe_ratio(np.sqrt(variance.clip(min=0)), mean)
        yield from (nested_ratio, _safe_ratio(self.chars, self.chars[parents]))
        yield from (
            feature[parents]
            for feature in (
                num_nonempty,
                mean,
                variation_coef,
                nested_ratio,
                paragraph_ratio,
            )
        )
        for ancestors in (parents, parents[parents]):
            yield from (self.link_density[ancestors], self.page_share[ancestors])

    def edges(self) -> Iterator[np.ndarray]:
        """Yield features of a node's first, last, preceding and following leaves; -1 if the page has no such leaf."""
        leaf_nodes = np.append(np.flatnonzero(self.is_leaf), 0)
        start = self.leaves_before
        end = self.leaves_before + self.leaves
        features = (
            self.own_chars,
            self.link_density,
            self.is_heading,
            self.inside["paragraph"],
        )
        for leaf in leaf_nodes[[start - 1, start, end - 1, end]]:
            exists = self.is_leaf[leaf] & (self.roots[leaf] == self.roots)
            diffs = self.suspects[leaf] > self.suspects, abs(
                self.depth[leaf] - self.depth
            )
            yield from (
                np.where(exists, value, -1)
                for value in (*(feature[leaf] for feature in features), *diffs)
            )

    def tokens(self) -> Iterator[np.ndarray]:
        """Yield features for the tag and attribute cues of a node, its ancestors and its page."""
        has_cue = self.own
        # Exempt headers, which may contain the headline, and wrappers of the whole article, which may have any name.
        is_boilerplate = np.any(
            [has_cue[cue] for cue in _BOILERPLATE_CUES if cue != "header"], axis=0
        ) & ~self.holds(self.core)
        boilerplate_depth = self.above(is_boilerplate)
        yield from (
            self.is_suspect,
            self.suspects,
            has_cue["article"],
            has_cue["paragraph"],
            *self.inside.values(),
        )
        yield from (
            boilerplate_depth,
            _safe_ratio(
                self.below(self.own_plain * (boilerplate_depth == 0)), self.plain
            ),
        )
        for flags in (
            has_cue["article"],
            has_cue["main"],
            has_cue["named"],
            self.is_suspect,
        ):
            yield self.below(flags)[self.roots]

    def _leaf_share(self, condition: np.ndarray) -> np.ndarray:
        return _safe_ratio(self.below(self.is_leaf & condition), self.leaves)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
