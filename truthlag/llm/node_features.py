"""Compute classifier features for each node of a ``DomForest``.

There are no lexical features, so one model works for all languages.
"""

import numpy as np

from truthlag.llm.dom import CUE_KEYWORDS, TEXT_TAG, DomForest

# Tags grouped by their structural role in a page.
_TAG_GROUPS = (
    f"p {TEXT_TAG}",
    "h1",
    "h2 h3 h4 h5 h6",
    "ul ol dl menu",
    "li dd dt",
    "table tr td th caption",
    "blockquote pre figure figcaption",
    "article",
    "main",
)
_TAG_TO_GROUP = {
    tag: group_id for group_id, tags in enumerate(_TAG_GROUPS) for tag in tags.split()
}
_PROSE, _HEADLINE, _ARTICLE, _MAIN = (
    _TAG_TO_GROUP[tag] for tag in ("p", "h1", "article", "main")
)


class ForestIndex:
    """Index of a forest's structure, for vectorized aggregations and lookups across all pages."""

    def __init__(self, parents: list[int]) -> None:
        self.parent = np.array(parents)
        self.node = np.arange(len(parents))
        self.is_root = self.parent == self.node
        self.roots = np.flatnonzero(self.is_root)
        self.page = np.cumsum(self.is_root) - 1
        self.root = self.roots[self.page]
        last_child = self.node.copy()
        np.maximum.at(last_child, self.parent, self.node)
        self.end = _resolve_pointers(last_child) + 1

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[self.node]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])

    def of_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parent, values * ~self.is_root, len(values))

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, falling back to its root."""
        return _resolve_pointers(np.where(mask, self.node, self.parent))

    def best(self, values: np.ndarray) -> np.ndarray:
        """Return the argmax of ``values`` within each node's page. Ties go to the first node."""
        is_page_max = values == np.maximum.reduceat(values, self.roots)[self.page]
        return np.minimum.reduceat(
            np.where(is_page_max, self.node, len(values)), self.roots
        )[self.page]


def node_features(forest: DomForest, index: ForestIndex) -> list[np.ndarray]:
    """Return one array per feature: tags, cues, densities, siblings and paths to landmark nodes."""
    ones = np.ones(len(forest.tags))
    tag_group = np.array(
        [_TAG_TO_GROUP.get(tag, len(_TAG_GROUPS)) for tag in forest.tags]
    )
    cues = np.array(forest.cues)
    node_chars = np.array([len(text) for text in forest.texts])
    node_nonlink_chars = np.maximum(node_chars - forest.link_chars, 0)
    chars = index.below(node_chars)
    nonlink_chars = index.below(node_nonlink_chars)
    depth = index.above(ones)
    link_density = 1 - _safe_ratio(nonlink_chars, chars)
    page_share = _safe_ratio(nonlink_chars, nonlink_chars[index.root])
    density_features = [
        np.log1p(chars),
        link_density,
        page_share,
        _safe_ratio(chars, index.below(ones)),
        _safe_ratio(index.below(node_nonlink_chars * (tag_group == _PROSE)), chars),
    ]

    parent = index.parent
    sibling_key = index.parent * (len(_TAG_GROUPS) + 1) + tag_group
    n_children = index.of_children(chars > 0)
    sibling_features = [
        n_children,
        n_children[parent],
        _safe_ratio(
            np.bincount(sibling_key, chars > 0)[sibling_key], n_children[parent]
        ),
        _safe_ratio(chars, chars[parent]),
        link_density[parent],
        page_share[parent],
    ]

    # A cue such as "with-sidebar" on a wrapper must not mark the article inside it as boilerplate.
    wraps_article = index.below(np.isin(tag_group, (_HEADLINE, _MAIN))) > 0
    is_boilerplate = (cues > 1) & ~wraps_article
    boilerplate_depth = index.above(is_boilerplate)
    article_depth = index.above(tag_group == _ARTICLE)
    cue_node = index.nearest(cues > 0)
    cue_features = [
        *((cues[cue_node] >> bit) & 1 for bit in range(len(CUE_KEYWORDS))),
        depth - depth[cue_node],
        page_share[cue_node],
        wraps_article[cue_node],
        boilerplate_depth,
        page_share[index.nearest(is_boilerplate)],
        article_depth,
        index.below((tag_group == _ARTICLE) & (boilerplate_depth == 0))[index.root],
        index.above(cues == 1),
    ]

    prose_scores = index.of_children(
        node_nonlink_chars * np.where(tag_group == _PROSE, 1, 0.3)
    )
    densest_node = index.best(prose_scores * np.where(boilerplate_depth > 0, 0.02, 1))
    headline_scores = (tag_group == _HEADLINE) * (
        4 + (article_depth > 0) - (index.above(cues > 1) > 0)
    )
    headline = index.best(headline_scores * (2 - link_density))
    paths = [
        _path_features(index, landmark, depth) for landmark in (densest_node, headline)
    ]
    is_common_ancestor = _subtree_contains(index, densest_node) & (
        _subtree_contains(index, headline) | index.is_root[headline]
    )
    content_root = index.best(depth * is_common_ancestor)
    paths.append(_path_features(index, content_root, depth))

    tag_features = [tag_group == group_id for group_id in range(len(_TAG_GROUPS) + 1)]
    features = [
        *tag_features,
        depth,
        *density_features,
        *sibling_features,
        *cue_features,
        *(x for path in paths for x in path),
    ]
    return [feature.astype(np.float32) for feature in features]


def _subtree_contains(index: ForestIndex, landmark: np.ndarray) -> np.ndarray:
    return (index.node <= landmark) & (landmark < index.end)


def _path_features(
    index: ForestIndex, landmark: np.ndarray, depth: np.ndarray
) -> list[np.ndarray]:
    """Return the hops up and down from each node to its page's landmark, and their relative order."""
    common_ancestor = index.nearest(_subtree_contains(index, landmark))
    return [
        depth - depth[common_ancestor],
        depth[landmark] - depth[common_ancestor],
        np.sign(index.node - landmark),
    ]


def _resolve_pointers(pointers: np.ndarray) -> np.ndarray:
    """Resolve each pointer chain to its final node using pointer jumping."""
    while not np.array_equal(next_pointers := pointers[pointers], pointers):
        pointers = next_pointers
    return pointers


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
