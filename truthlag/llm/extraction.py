"""Extract the main text from web pages.

Gradient-boosted trees score each DOM node on whether it contains main text, and each page's
highest-scoring connected subtree is selected. A node is kept only if its ancestors are, so a
well-formed paragraph in a comment section is dropped, while a low-scoring wrapper around the
article is kept. Pages are parsed, scored and decoded within their partition, without a shuffle.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from truthlag.llm.batches import to_list_array, slices
from truthlag.llm.boosting import Booster
from truthlag.llm.dom import DomForest
from truthlag.llm.node_features import ForestIndex, node_features
from truthlag.llm.text import coalesce_text
from truthlag.llm.trees import Ensemble, sample_training_rows
from truthlag.models.passes import feature_matrix
from truthlag.session import ship_package


def train_extractor(
    labelled_pages: DataFrame,
    max_pages: int = 2000,
    max_nodes: int = 200_000,
    booster: Booster = Booster(),
) -> Ensemble:
    """Train the node classifier on ``html`` labelled with ``main_text`` (one block per line).

    Samples at most ``max_nodes`` nodes from at most ``max_pages`` pages. Rows with a null in
    either column are dropped.
    """
    ship_package(labelled_pages.sparkSession)
    pages = sample_training_rows(
        labelled_pages.select("html", "main_text").dropna(), max_pages
    )
    nodes = pages.mapInArrow(_label_nodes, "features array<float>, label boolean")
    sample = sample_training_rows(nodes, max_nodes).toArrow()
    if not sample.num_rows:
        raise ValueError("training needs labelled pages")
    features = feature_matrix(sample["features"].combine_chunks())
    return booster.fit(features, sample["label"].to_numpy())


def extract_main_text(pages: DataFrame, model: Ensemble) -> DataFrame:
    """Add a ``text`` column with the main text extracted from each row's full ``html``.

    Character references are decoded, ASCII whitespace and line breaks within a block collapse to
    one space, and blocks are joined by newlines. Null HTML and pages without an article produce an
    empty string. Duplicate rows and other columns are preserved. Empty input returns no rows.
    """
    ship_package(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        texts = [
            text
            for batch in slices([html])
            for text in _extract_main_texts(batch, model)
        ]
        return pa.array(texts, pa.string())

    return pages.withColumn("text", extract(F.make_valid_utf8(coalesce_text("html"))))


def select_best_subtrees(parents: list[int], scores: np.ndarray) -> list[bool]:
    """Return the node mask that maximizes total score, where selecting a node requires its parent."""
    subtree_scores = scores.tolist()
    for node in reversed(range(len(parents))):
        if subtree_scores[node] > 0 and parents[node] != node:
            subtree_scores[parents[node]] += subtree_scores[node]
    keep_mask = []
    for node, parent in enumerate(parents):
        keep_mask.append(
            parent == node or (keep_mask[parent] and subtree_scores[node] > 0)
        )
    return keep_mask


def _parse_pages(pages: pa.Array) -> tuple[DomForest, ForestIndex]:
    forest = DomForest()
    for html in pages.to_pylist():
        forest.add_page(html)
    return forest, ForestIndex(forest.parents)


def _extract_main_texts(pages: pa.Array, model: Ensemble) -> list[str]:
    forest, index = _parse_pages(pages)
    keep_mask = select_best_subtrees(
        forest.parents, model.scores(node_features(forest, index))
    )
    blocks = [text if keep else "" for text, keep in zip(forest.texts, keep_mask)]
    return [
        "\n".join(filter(None, blocks[root : index.end[root]])) for root in index.roots
    ]


def _label_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        forest, index = _parse_pages(batch["html"])
        main_blocks = [
            set(text.split("\n")) - {""} for text in batch["main_text"].to_pylist()
        ]
        is_main = np.array(
            [text in main_blocks[page] for text, page in zip(forest.texts, index.page)]
        )
        features = to_list_array(np.column_stack(node_features(forest, index)))
        yield pa.record_batch({"features": features, "label": index.below(is_main) > 0})
