"""Extract the main text of web pages, using a decision tree to classify each block as content or boilerplate."""

from collections.abc import Iterator
from itertools import compress, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from patronlake.llm.arrays import iter_text_batches
from patronlake.llm.decision_tree import DecisionTree
from patronlake.llm.html_blocks import FEATURES, extract_block_features

_BLOCK_SEPARATOR = "\n\n"


def label_blocks(labelled_pages: DataFrame) -> DataFrame:
    """Return one row per `html` block with its `features` and `is_main`, true if it is a `main_text` paragraph."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            feature_rows, labels = [], []
            for page in batch.to_pylist():
                main_paragraphs = {
                    " ".join(part.split())
                    for part in (page["main_text"] or "").split(_BLOCK_SEPARATOR)
                }
                texts, features = extract_block_features(page["html"])
                feature_rows += [list(map(float, row)) for row in features]
                labels += [text in main_paragraphs for text in texts]
            columns = [
                pa.array(feature_rows, pa.list_(pa.float64())),
                pa.array(labels, pa.bool_()),
            ]
            yield pa.record_batch(columns, ["features", "is_main"])

    return labelled_pages.select("html", "main_text").mapInArrow(
        label_batches, "features array<double>, is_main boolean"
    )


def train_block_classifier(
    labelled_pages: DataFrame,
    max_pages: int = 2000,
    max_depth: int = 12,
    min_samples_leaf: int = 10,
) -> DecisionTree:
    """Train a main-text block classifier on up to `max_pages` rows of (html, main_text), sampled by hash.

    If the training data has no blocks, the tree classifies every block as main text.
    """
    sampled_pages = labelled_pages.orderBy(xxhash64("html", "main_text")).limit(
        max_pages
    )
    blocks = label_blocks(sampled_pages).toArrow()
    features = pc.list_flatten(blocks["features"]).to_numpy().reshape(-1, len(FEATURES))
    return DecisionTree.fit(
        features, blocks["is_main"].to_numpy().astype(bool), max_depth, min_samples_leaf
    )


def main_text(html: Column, classifier: DecisionTree) -> Column:
    """Extract the blocks of a full page that are classified as main text, in order and separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed. Scripts, styles, controls and
    hidden elements are ignored. Malformed HTML is parsed on a best-effort basis. A null or empty page, or one
    with no main block, returns an empty string. The result for a page is independent of other rows.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        results = [pa.array([], pa.string())]
        for batch in iter_text_batches(pages):
            parsed_pages = [extract_block_features(page) for page in batch.to_pylist()]
            features = np.array(
                [row for _, rows in parsed_pages for row in rows], float
            ).reshape(-1, len(FEATURES))
            predictions = iter(classifier.predict(features).tolist())
            main_texts = [
                _BLOCK_SEPARATOR.join(
                    compress(texts, list(islice(predictions, len(texts))))
                )
                for texts, _ in parsed_pages
            ]
            results.append(pa.array(main_texts, pa.string()))
        return pa.concat_arrays(results)

    return arrow_udf(extract_batch, "string")(html)
