"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from patronlake.llm.arrays import (
    counts_to_offsets,
    rebatch_by_text_size,
    iter_text_batches,
)

UNDETERMINED = "und"

# N-grams are hashed in windows of this many characters, regardless of text length.
_WINDOW = 1 << 16
_SPACE = 0x20

# Size limit for the collected and broadcast matrix: languages times buckets, at four bytes per cell.
_MAX_MATRIX_CELLS = 1 << 25


@dataclass(frozen=True)
class LanguageModel:
    """Log priors, and a matrix with the log probability of each n-gram bucket in each language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    longest_gram: int
    bucket_bits: int


def train_language_model(
    train_df: DataFrame,
    longest_gram: int = 4,
    bucket_bits: int = 17,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train on n-grams of 1 to `longest_gram` characters from the full `text` of every row that has a `lang`.

    Text is lowercased, and each run of non-letters is collapsed to one space. Rows with no language or no text
    contribute no n-grams. Duplicate rows are counted each time, and other columns are ignored.
    """
    train_df = train_df.select("lang", "text").filter(col("lang").isNotNull())
    # Read only the language column, and bound the collect by the number of languages the matrix can hold.
    max_languages = _MAX_MATRIX_CELLS >> bucket_bits
    doc_counts = dict(
        train_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"There are more than {max_languages} languages; use fewer bucket_bits."
        )

    count_fn = partial(
        _count_ngrams,
        languages=list(doc_counts),
        longest_gram=longest_gram,
        bucket_bits=bucket_bits,
    )
    partial_counts = train_df.mapInArrow(count_fn, "cell int, grams long")
    totals = partial_counts.groupBy("cell").agg(F.sum("grams").alias("grams")).toArrow()
    counts = np.zeros((len(doc_counts), 1 << bucket_bits), np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["grams"].to_numpy()

    has_ngrams = counts.any(axis=1)
    counts = counts[has_ngrams] + np.float32(smoothing)
    priors = np.array(list(doc_counts.values()), float)[has_ngrams]
    return LanguageModel(
        tuple(
            language for language, has_text in zip(doc_counts, has_ngrams) if has_text
        ),
        np.log(priors / priors.sum()),
        np.log(counts / counts.sum(axis=1, keepdims=True)),
        longest_gram,
        bucket_bits,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full text, and `score`, its posterior probability.

    Null texts and texts with no letters get `und` with score 0, as do all texts if the model has no languages.
    Ties go to the first language in code point order. All rows and columns are preserved, except that existing
    `lang_pred` and `score` columns are overwritten.
    """
    matrix = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)
    labels = pa.array([*model.languages, UNDETERMINED])
    log_priors = model.log_priors
    longest_gram = model.longest_gram
    bucket_bits = model.bucket_bits

    def predict(texts: pa.Array) -> pa.Array:
        label_indices = np.full(len(texts), len(log_priors))
        scores = np.zeros(len(texts))
        if len(texts) and len(log_priors):
            parts = [
                _compute_log_likelihoods(batch, matrix.value, longest_gram, bucket_bits)
                for batch in iter_text_batches(texts)
            ]
            log_likelihoods, has_letter = (np.concatenate(part) for part in zip(*parts))
            log_joint = log_likelihoods[has_letter] + log_priors
            label_indices[has_letter] = log_joint.argmax(axis=1)
            scores[has_letter] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [labels.take(label_indices), pa.array(scores)], ["lang_pred", "score"]
        )

    prediction = arrow_udf(predict, "lang_pred string, score double")("text")
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch],
    languages: list[str],
    longest_gram: int,
    bucket_bits: int,
) -> Iterator[pa.RecordBatch]:
    """Count one partition's n-grams, keyed by flat index into the language-by-bucket matrix."""
    counts = np.zeros((len(languages), 1 << bucket_bits), np.int64)
    for batch in rebatch_by_text_size(batches):
        for language in pc.unique(batch["lang"]).to_pylist():
            code_points, offsets, _ = _to_normalized_code_points(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            for _, buckets, _ in _iter_ngram_windows(
                code_points, offsets, longest_gram, bucket_bits
            ):
                counts[languages.index(language)] += np.bincount(
                    buckets, minlength=1 << bucket_bits
                )
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells.astype(np.int32), "grams": counts.flat[cells]})


def _compute_log_likelihoods(
    texts: pa.Array, matrix: np.ndarray, longest_gram: int, bucket_bits: int
):
    """Return log likelihoods (sparse text-by-bucket counts times `matrix.T`) and a mask of texts with letters."""
    code_points, offsets, has_letter = _to_normalized_code_points(texts)
    log_likelihoods = np.zeros((len(texts), len(matrix)))
    for rows, buckets, row_starts in _iter_ngram_windows(
        code_points, offsets, longest_gram, bucket_bits
    ):
        for language, log_probabilities in enumerate(matrix):
            log_likelihoods[rows, language] += np.add.reduceat(
                log_probabilities.take(buckets), row_starts, dtype=float
            )
    return log_likelihoods, has_letter


def _to_normalized_code_points(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalize texts to lowercase words surrounded by single spaces.

    Returns the code points, the offset of each text, and a mask of texts that contain a letter.
    """
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    offsets = counts_to_offsets(np.array([len(text) for text in padded]))
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.intp
    )

    char_map = np.zeros(sys.maxunicode + 1, np.uint32)
    is_letter = np.zeros(sys.maxunicode + 1, bool)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        category = unicodedata.category(chr(code_point))[0]
        char_map[code_point] = (
            ord(chr(code_point).lower()[0]) if category in "LM" else _SPACE
        )
        is_letter[code_point] = category == "L"
    has_letter = np.logical_or.reduceat(is_letter.take(code_points), offsets[:-1])
    normalized = char_map.take(code_points)

    keep_mask = normalized != _SPACE
    keep_mask[1:] |= normalized[:-1] != _SPACE
    keep_mask[offsets[:-1]] = has_letter
    keep_indices = np.flatnonzero(keep_mask)
    return (
        normalized.take(keep_indices),
        np.searchsorted(keep_indices, offsets),
        has_letter,
    )


def _iter_ngram_windows(
    code_points: np.ndarray, offsets: np.ndarray, longest_gram: int, bucket_bits: int
):
    """Yield CSR-style chunks of the text-by-bucket matrix as (row indices, buckets, row start offsets)."""
    for start in range(0, len(code_points), _WINDOW):
        size = min(_WINDOW, len(code_points) - start)
        window = np.pad(
            code_points[start : start + size + longest_gram], (0, longest_gram)
        )
        bounds = offsets - start
        hashes = np.zeros(size, np.uint32)
        within_text = np.ones(size, bool)
        for shift in range(longest_gram):
            hashes ^= hashes >> 15
            hashes += window[shift : shift + size]
            hashes *= 0x9E3779B1
            if shift:
                cross_boundary = bounds - shift
                within_text[
                    cross_boundary[(cross_boundary >= 0) & (cross_boundary < size)]
                ] = False
            row_starts = np.clip(bounds, 0, size)
            row_starts -= np.searchsorted(np.flatnonzero(~within_text), row_starts)
            if len(rows := np.flatnonzero(np.diff(row_starts))):
                yield rows, (hashes[within_text] >> (32 - bucket_bits)).astype(
                    np.intp
                ), row_starts[rows]
