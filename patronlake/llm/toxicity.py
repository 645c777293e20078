"""Toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Abusive text often mentions identity groups, so a naive classifier learns to flag the identity terms themselves.
To counter this, each labelled sentence that mentions a group is paired with copies that mention another, and
the squared difference of their logits is added to the loss. This shifts the weight onto the abusive words.

The model is a sparse logistic regression on words and word prefixes. Weights are non-negative and counts are
normalised by the square root of text length, so benign text around an insult dilutes the score only slowly.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    log,
    when,
    xxhash64,
)

from patronlake.llm.arrays import (
    HashIndex,
    read_uint64_prefixes,
    flatten_bytes,
    hash_spans,
    counts_to_offsets,
    concat_ranges,
    rebatch_by_text_size,
    splitmix64,
    iter_text_batches,
    use_small_batches,
    find_word_spans,
)
from patronlake.llm.identity_terms import IDENTITY_TERMS, IdentitySwapper
from patronlake.llm.selection import in_hash_sample
from patronlake.sources.scratch import materialize

THRESHOLD = 0.5

_STEM_BYTES = (4, 5, 6, 7, 8)

# Length normalisation scale: one occurrence has a value of about 1 in texts well under this many words.
_SHORT_TEXT_WORDS = 100
_MAX_FEATURE_VALUE = 4.0

# Feature selection treats each text as this many trials, with the feature value as the hit count. A word
# repeated in a short text is then stronger evidence than one that appears incidentally in a long text.
_TRIALS_PER_TEXT = 2
# Hits are summed as fixed-point integers so the result does not depend on task order.
_STEPS_PER_HIT = 64

# Minimum G statistic for a feature to be selected.
_MIN_G_STATISTIC = 6.0

# The L1 penalty is 1 at this G statistic and decays steeply above it, so the model prefers well-supported
# features over spurious ones.
_G_STATISTIC_PENALTY_SCALE = 8.0
_L2_PENALTY = 0.01
_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 2e-3

_EXAMPLES_SCHEMA = "doc_id long, toxic int, features array<int>, values array<float>"


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted classifier: the selected feature hashes, their weights and the bias term."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Null and empty texts are scored on the bias alone."""

        def score_batch(texts: pa.Array) -> pa.Array:
            index = HashIndex(self.features)
            logits = [np.empty(0)]
            for batch in iter_text_batches(texts):
                rows, columns, values = _build_feature_matrix(batch, index)
                logits.append(
                    self.bias
                    + np.bincount(rows, values * self.weights[columns], len(batch))
                )
            return pa.array(_sigmoid(np.concatenate(logits)))

        return arrow_udf(score_batch, "double")(text)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    pairing: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    most_examples: int = 30_000,
    max_features: int = 2048,
) -> ToxicityModel:
    """Train on the texts in `docs` whose doc_id has a `toxic` label of 0 or 1 in `labels`.

    Up to `most_examples` labels are sampled by doc_id hash. Spark selects the `max_features` features most
    associated with toxicity and encodes the examples, so only a small sparse matrix is collected to the
    driver. `pairing` is the weight of the counterfactual penalty; 0 disables it.

    Null labels and ids are ignored. Duplicate texts become one example, which is toxic if any of its labels is.
    With single-class labels every text gets the same score, and with no labels that score is below `THRESHOLD`.
    """
    use_small_batches(docs.sparkSession)
    examples = materialize(_sample_training_examples(docs, labels, most_examples))
    n_total, n_toxic = examples.select(
        F.count("*"), count_if(col("toxic") == 1)
    ).first()
    prior = float(np.log((n_toxic + 1) / (n_total - n_toxic + 1.5)))
    if n_toxic in (0, n_total):
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), prior)

    features, g_statistics = _select_features(
        examples, n_toxic, n_total - n_toxic, max_features
    )
    encode = partial(
        _encode_examples, features=features, swapper=IdentitySwapper(identity_terms)
    )
    encoded = examples.mapInArrow(encode, _EXAMPLES_SCHEMA).toArrow().sort_by("doc_id")
    weights, bias = _fit(
        encoded, (_G_STATISTIC_PENALTY_SCALE / g_statistics) ** 5, pairing, prior
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows of `docs` whose text scores below `threshold`, preserving all columns and duplicates."""
    use_small_batches(docs.sparkSession)
    return docs.filter(model.score(col("text")) < threshold)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, most_examples: int
) -> DataFrame:
    labels = (
        labels.filter(col("toxic").isin(0, 1))
        .select("doc_id", col("toxic").cast("int"))
        .dropna()
    )
    candidates = labels.filter(
        in_hash_sample(2 * most_examples / max(labels.count(), 1))
    )
    sampled_labels = (
        candidates.distinct().orderBy(xxhash64("doc_id"), "toxic").limit(most_examples)
    )
    return (
        docs.select("doc_id", coalesce("text", lit("")).alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(
            F.min("doc_id").cast("long").alias("doc_id"), F.max("toxic").alias("toxic")
        )
    )


def _select_features(
    examples: DataFrame, n_toxic: int, n_clean: int, top_k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features significantly overrepresented in toxic texts and their G statistics, descending."""

    def log_likelihood(hits: Column, trials: int) -> Column:
        return sum(
            when(count > 0, count * log(count / trials)).otherwise(0.0)
            for count in (hits, trials - hits)
        )

    n_toxic = n_toxic * _TRIALS_PER_TEXT
    n_clean = n_clean * _TRIALS_PER_TEXT
    toxic_hits = col("in_toxic") / _STEPS_PER_HIT
    clean_hits = col("in_clean") / _STEPS_PER_HIT
    per_class_ll = log_likelihood(toxic_hits, n_toxic) + log_likelihood(
        clean_hits, n_clean
    )
    top_rows = (
        examples.mapInArrow(_count_features, "feature long, toxic int, steps long")
        .groupBy("feature")
        .agg(
            F.sum(col("steps") * col("toxic")).alias("in_toxic"),
            F.sum(col("steps") * (1 - col("toxic"))).alias("in_clean"),
        )
        .filter(toxic_hits * n_clean > clean_hits * n_toxic)
        .select(
            "feature",
            (
                2
                * (
                    per_class_ll
                    - log_likelihood(toxic_hits + clean_hits, n_toxic + n_clean)
                )
            ).alias("evidence"),
        )
        .filter(col("evidence") >= _MIN_G_STATISTIC)
        .orderBy(desc("evidence"), "feature")
        .limit(top_k)
        .collect()
    )
    return np.array([row.feature for row in top_rows], np.int64).view(
        np.uint64
    ), np.array([row.evidence for row in top_rows])


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash of every word and word prefix, the row index of each hash, and the word count per text."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    # UTF-8 lead bytes and sequence lengths for Latin-1 symbols, general punctuation and symbols, and emoji.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3), (0xF0, 4)):
        lead_positions = np.flatnonzero(data == lead_byte)
        is_letter[
            concat_ranges(lead_positions, np.full(len(lead_positions), length))
        ] = False
    starts, ends, word_counts = find_word_spans(is_letter, offsets)

    lengths = ends - starts
    prefixes = read_uint64_prefixes(data, starts, 8)
    rows = np.repeat(
        np.arange(len(texts), dtype=np.min_scalar_type(len(texts))), word_counts
    )
    hashes = [hash_spans(data, starts, ends)]
    row_indices = [rows]
    for prefix_length in _STEM_BYTES:
        eligible = np.flatnonzero(lengths >= prefix_length)
        lengths = lengths[eligible]
        prefixes = prefixes[eligible]
        rows = rows[eligible]
        hashes.append(splitmix64(prefixes & ((1 << 8 * prefix_length) - 1)))
        row_indices.append(rows)
    return np.concatenate(hashes), np.concatenate(row_indices), word_counts


def _build_feature_matrix(
    texts: pa.Array, index: HashIndex
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse matrix of the indexed features in COO format (rows, columns, values), sorted by row."""
    hashes, row_indices, word_counts = _extract_features(texts)
    match_positions, columns = index.find(hashes)
    return _aggregate_occurrences(row_indices[match_positions], columns, word_counts)


def _aggregate_occurrences(
    rows: np.ndarray, columns: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Aggregate feature occurrences into length-normalised, capped counts in COO format."""
    cell_keys, counts = np.unique(
        rows.astype(np.int64) << 32 | columns, return_counts=True
    )
    rows = cell_keys >> 32
    values = counts / np.sqrt(1 + word_counts[rows] / _SHORT_TEXT_WORDS)
    return rows, cell_keys & 0xFFFFFFFF, np.minimum(values, _MAX_FEATURE_VALUE)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, 2 << 20):
        for label in (0, 1):
            texts = batch["text"].filter(pc.equal(batch["toxic"], label))
            hashes, row_indices, word_counts = _extract_features(texts)
            encoded_hashes = pa.array(hashes.view(np.int64)).dictionary_encode()
            _, columns, values = _aggregate_occurrences(
                row_indices, encoded_hashes.indices.to_numpy(), word_counts
            )
            steps = np.bincount(
                columns, np.ceil(values.clip(max=_TRIALS_PER_TEXT) * _STEPS_PER_HIT)
            ).astype(np.int64)
            labels = np.full(len(steps), label, np.int32)
            yield pa.record_batch(
                {"feature": encoded_hashes.dictionary, "toxic": labels, "steps": steps}
            )


def _encode_examples(
    batches: Iterator[pa.RecordBatch], features: np.ndarray, swapper: IdentitySwapper
) -> Iterator[pa.RecordBatch]:
    """Emit one labelled row per example and one unlabelled row of feature differences per counterfactual pair."""
    index = HashIndex(features)

    def build_sparse_batch(
        doc_ids,
        labels: pa.Array,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
    ):
        offsets = counts_to_offsets(np.bincount(rows, minlength=len(labels)))
        arrays = {
            "features": columns.astype(np.int32),
            "values": values.astype(np.float32),
        }
        arrays = {
            name: pa.ListArray.from_arrays(offsets, flat)
            for name, flat in arrays.items()
        }
        return pa.record_batch({"doc_id": doc_ids, "toxic": labels, **arrays})

    for batch in rebatch_by_text_size(batches):
        yield build_sparse_batch(
            batch["doc_id"],
            batch["toxic"],
            *_build_feature_matrix(batch["text"], index),
        )

        examples = batch.to_pylist()
        pairs = chain.from_iterable(
            ((row["doc_id"], *pair) for pair in swapper.pairs(row["text"]))
            for row in examples
        )
        for chunk in batched(pairs, 512):
            doc_ids, *pair_texts = zip(*chunk)
            diff = np.zeros((len(chunk), len(features)), np.float32)
            for sign, sentences in zip((1, -1), pair_texts):
                rows, columns, values = _build_feature_matrix(
                    pa.array(sentences), index
                )
                diff[rows, columns] += sign * values.astype(np.float32)
            rows, columns = np.nonzero(diff)
            diff_batch = build_sparse_batch(
                doc_ids,
                pa.nulls(len(chunk), pa.int32()),
                rows,
                columns,
                diff[rows, columns],
            )
            yield diff_batch.filter(diff.any(axis=1))


def _fit(
    encoded: pa.Table, l1_penalties: np.ndarray, pairing: float, bias: float
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by coordinate descent.

    Minimises log loss + pairing * sum(logit_diffs ** 2) + sum(l1_penalties * weights), plus a small L2 term.
    """
    examples = encoded.filter(encoded["toxic"].is_valid())
    pairs = encoded.filter(encoded["toxic"].is_null())
    columns = list(
        zip(
            _split_by_column(examples, len(l1_penalties)),
            _split_by_column(pairs, len(l1_penalties)),
        )
    )
    labels = examples["toxic"].to_numpy()
    weights = np.zeros(len(l1_penalties))
    logits = np.full(len(labels), bias)
    logit_diffs = np.zeros(pairs.num_rows)

    for iteration in range(_MAX_ITERATIONS):
        max_step, is_full_pass = 0.0, iteration % 10 == 0
        for feature in range(len(weights)) if is_full_pass else np.flatnonzero(weights):
            (rows, values), (pair_rows, value_diffs) = columns[feature]
            probs = _sigmoid(logits[rows])
            gradient = (
                values @ (probs - labels[rows])
                + 2 * pairing * value_diffs @ logit_diffs[pair_rows]
            )
            gradient += l1_penalties[feature] + _L2_PENALTY * weights[feature]
            hessian = (
                values**2 @ (probs * (1 - probs))
                + 2 * pairing * value_diffs @ value_diffs
                + _L2_PENALTY
            )
            step = max(min(-gradient / hessian, 0.5), -0.5, -weights[feature])
            weights[feature] += step
            logits[rows] += step * values
            logit_diffs[pair_rows] += step * value_diffs
            max_step = max(max_step, abs(step))

        probs = _sigmoid(logits)
        step = float(
            np.clip(
                (labels - probs).sum() / (probs @ (1 - probs) + _L2_PENALTY), -0.5, 0.5
            )
        )
        bias, logits = bias + step, logits + step
        if is_full_pass and max(max_step, abs(step)) < _CONVERGENCE_TOLERANCE:
            break
    return weights, bias


def _split_by_column(
    table: pa.Table, width: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the row indices and values for each column of a sparse matrix."""
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("features", "values")
    )
    rows = np.repeat(
        np.arange(table.num_rows), pc.list_value_length(table["features"]).to_numpy()
    )
    order = np.argsort(columns, kind="stable")
    boundaries = np.searchsorted(columns[order], np.arange(1, width))
    return list(
        zip(
            np.split(rows[order], boundaries),
            np.split(values[order].astype(float), boundaries),
        )
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
