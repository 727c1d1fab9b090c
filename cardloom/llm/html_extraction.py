"""The main text of web pages, chosen block by block by a decision tree.

A page is flattened into text blocks. The tree judges each by its words and link density, those
of its two neighbours (Kohlschütter, Fankhauser and Nejdl, 2010), and a few hints of the markup.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import compress, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.llm.arrays import counts_to_offsets, parent_indices
from cardloom.llm.html_blocks import FEATURES, extract_blocks
from cardloom.llm.tasks import ColumnBatch, map_texts


@dataclass(frozen=True)
class Split:
    """A node of a decision tree; a leaf is just whether the block is main text."""

    feature: str
    threshold: float
    at_most: Split | bool
    above: Split | bool


def train_block_tree(labelled: DataFrame, max_depth: int = 7) -> Split | bool:
    """Learn from pages with their ``html`` and their ``main_text``, one block on each line."""

    def label(pages: pa.Array, main_texts: pa.Array) -> ColumnBatch:
        texts, features, bounds = _extract_block_features(pages)
        wanted = [set(text.split("\n")) for text in main_texts.to_pylist()]
        labels = [
            float(text in wanted[page])
            for text, page in zip(texts, parent_indices(np.diff(bounds)))
        ]
        return {"features": features.tolist(), "label": labels}

    columns = ["html", "main_text"]
    schema = "features array<double>, label double"
    blocks = map_texts(labelled.select(*columns), label, schema, columns)
    examples = blocks.select(
        array_to_vector(F.col("features")).alias("features"), "label"
    ).cache()
    try:
        if not examples.count():
            raise ValueError("the labelled pages hold no text to learn from")
        learner = DecisionTreeClassifier(
            maxDepth=max_depth, minInstancesPerNode=4, seed=0
        )
        model = learner.fit(examples)
        return _convert_tree_node(model._java_obj.rootNode())
    finally:
        examples.unpersist()


def extract_main_text(pages: DataFrame, tree: Split | bool) -> DataFrame:
    """Per row: ``page_id``, ``url`` and ``text``, the blocks of ``html`` that ``tree`` keeps.

    Character references are decoded, white space in a block becomes one space, and blocks are
    joined by line feeds. One ``<br>`` is white space, and two end a block. A page that is null or
    has no main text gives an empty text. Every row is read whole and by itself, repeated ones
    too; other columns are ignored, and an empty table gives no rows. Nothing is shuffled.
    """

    def extract(html: pa.Array) -> ColumnBatch:
        texts, features, bounds = _extract_block_features(html)
        is_main = _classify(tree, features).tolist()
        kept = (
            compress(texts[start:end], is_main[start:end])
            for start, end in pairwise(bounds)
        )
        return {"text": ["\n".join(blocks) for blocks in kept]}

    return map_texts(
        pages.select("page_id", "url", "html"), extract, "text string", ["html"]
    )


def _extract_block_features(
    pages: pa.Array,
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The texts and the features of all blocks, and the bounds of each page's."""
    found = [extract_blocks(html) for html in pages.to_pylist()]
    texts = [text for blocks in found for text, _ in blocks]
    features = np.array([values for blocks in found for _, values in blocks], float)
    return (
        texts,
        features.reshape(-1, len(FEATURES)),
        counts_to_offsets(list(map(len, found))),
    )


def _classify(tree: Split | bool, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    is_low = features[:, FEATURES.index(tree.feature)] <= tree.threshold
    return np.where(
        is_low, _classify(tree.at_most, features), _classify(tree.above, features)
    )


def _convert_tree_node(node: Any) -> Split | bool:
    """A fitted tree as plain values, which tasks can apply while they have a page at hand."""
    if not node.numDescendants():
        return node.prediction() == 1
    branches = _convert_tree_node(node.leftChild()), _convert_tree_node(
        node.rightChild()
    )
    return Split(
        FEATURES[node.split().featureIndex()], node.split().threshold(), *branches
    )
