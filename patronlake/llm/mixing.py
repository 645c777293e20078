"""Mix data sources according to target weights, with exact word budgets.

Each source's documents are ordered by a seeded hash. The mix takes as many full epochs as fit in the source's
budget, then a partial epoch that ends at the word where the budget runs out. Word offsets are computed as prefix
sums over range partitions, so even a very large source is distributed across many tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count_if,
    equal_null,
    greatest,
    least,
    length,
    lit,
    max_by,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from patronlake.llm.selection import broadcast_if_small
from patronlake.operators.frames import create_literal_df
from patronlake.operators.joins import lookup
from patronlake.operators.ordering import (
    add_row_number,
    preceding_sum,
    add_running_totals,
)
from patronlake.sources.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]++"
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]*+"


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a data mix.

    `weights` maps sources to weights, with None as the key for the null source. Unlisted sources get weight 0.
    It can also be a list, assigned round-robin to sources in code point order, nulls last. The total budget is
    `scale` times the corpus word count. Each source is capped at `most_epochs` times its own word count, and any
    excess budget is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    most_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.scale < 0 or self.most_epochs < 1:
            raise ValueError(
                "A recipe needs weights and a scale that are not negative, and at least one epoch."
            )


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(_WORD_PATTERN))).cast("long")


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's doc_id, source, `size` in words, `source_size`, source `target` and words `taken`.

    Within a source, `taken` sums to the target, rounded to a whole word. Null and blank texts have size 0 and
    contribute nothing. Null is treated as a regular source. Duplicate rows and rows with a null doc_id each count
    as a separate document. Other columns are ignored, and empty input returns an empty DataFrame. The result is
    deterministic.
    """
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    )
    targets = _compute_source_targets(doc_sizes, config)

    random_key = xxhash64(lit(config.seed), "doc_id")
    order = [random_key.asc(), asc("doc_id"), asc("size")]
    with_offsets = add_running_totals(
        doc_sizes, ["source"], order, words_before=preceding_sum(col("size"))
    )

    # Wrap the join key in a struct to make the join null-safe.
    source_key = struct("source").alias("source_key")
    budgets = targets.select(source_key, "source_size", "target")
    with_budgets = lookup(
        with_offsets.select("*", source_key), budgets, ["source_key"], "inner"
    )
    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    partial_epoch_words = greatest(
        least(budget % epoch_size - col("words_before"), col("size")), lit(0)
    )
    words_taken = (
        call_function("div", budget, epoch_size) * col("size") + partial_epoch_words
    )
    return with_budgets.select(
        "doc_id", "source", "size", "source_size", "target", words_taken.alias("taken")
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row of `docs` once per epoch in which `plan_mix` selects it, preserving all columns.

    The document in which a source's budget runs out is truncated after the last selected word, and its n_chars
    is updated if that column exists. Rows with no words or a null doc_id are dropped. Rows are deduplicated by
    doc_id and source, keeping the one with the lexicographically greatest text.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if not docs.groupBy("doc_id", "source").count().filter(col("count") > 1).isEmpty():
        max_text_row = max_by(struct("*"), coalesce("text", lit("")))
        docs = (
            docs.groupBy("doc_id", "source")
            .agg(max_text_row.alias("row"))
            .select("row.*")
        )

    selected = plan_mix(docs, config).filter(col("taken") > 0)
    plan = broadcast_if_small(
        materialize(
            selected.selectExpr("doc_id", "xxhash64(source) AS source", "size", "taken")
        )
    )
    join_condition = (docs["doc_id"] == plan["doc_id"]) & (
        xxhash64(docs["source"]) == plan["source"]
    )
    epoch_rows = docs.join(plan, join_condition).select(
        struct(docs["*"]).alias("row"),
        plan["size"],
        posexplode(sequence(plan["taken"], lit(1), -plan["size"])).alias(
            "epoch", "words_left"
        ),
    )

    words = regexp_extract_all(
        "row.text", lit(rf"\G{_WHITESPACE_PATTERN}{_WORD_PATTERN}"), 0
    )
    truncated = array_join(F.slice(words, 1, col("words_left").cast("int")), "")
    truncated_row = col("row").withField("text", truncated)
    if "n_chars" in docs.columns:
        truncated_row = truncated_row.withField(
            "n_chars", length(truncated).cast(docs.schema["n_chars"].dataType)
        )
    row = when(col("words_left") < col("size"), truncated_row).otherwise(col("row"))
    # Sort each partition by epoch first to keep copies of the same document apart.
    sorted_rows = epoch_rows.sortWithinPartitions(
        "epoch", xxhash64(lit(config.seed), "epoch", "row.doc_id")
    )
    return sorted_rows.select(row.alias("row")).select("row.*")


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute targets by water-filling: raise words per unit weight until uncapped sources absorb the excess."""
    sources = materialize(
        _assign_source_weights(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), config
        )
    )
    word_cap = col("source_size") * config.most_epochs
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = (col("weight") > 0) & (word_cap <= col("weight") * words_per_weight)
        corpus_size, num_capped, capped_words, uncapped_weight = sources.select(
            zeroifnull(F.sum("source_size")),
            count_if(is_capped),
            zeroifnull(F.sum(when(is_capped, word_cap))),
            F.sum(when(~is_capped, col("weight").cast("decimal(38,18)"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(word_cap, col("weight") * words_per_weight)
            )
        words_per_weight = max(
            words_per_weight,
            (config.scale * corpus_size - capped_words) / float(uncapped_weight),
        )
        prev_num_capped = num_capped


def _assign_source_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        rows = [(name, float(weight)) for name, weight in config.weights.items()]
        weights_df = create_literal_df(
            sources.sparkSession, rows, "name string, weight double"
        )
        return (
            sources.join(weights_df, equal_null("source", "name"), "left")
            .drop("name")
            .fillna({"weight": 0.0})
        )
    weights = array(*(lit(float(weight)) for weight in config.weights))
    numbered = add_row_number(sources, [asc_nulls_last("source")], "position")
    return numbered.withColumn(
        "weight", weights[((col("position") - 1) % len(config.weights)).cast("int")]
    )
