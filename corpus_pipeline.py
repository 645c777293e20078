"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage is a function (spark, docs, sf_dir) that processes the full output of the previous stage. `sf_dir` is the
corpus directory containing the Parquet tables `documents` and `labels`. Every stage except the last preserves its
input columns. See the operator docstrings for how null, empty and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from patronlake.llm.exact_dedup import drop_exact_duplicates
from patronlake.llm.jaccard import drop_near_duplicates
from patronlake.llm.mixing import mix_documents
from patronlake.llm.packing import pack_documents
from patronlake.llm.queries import STANDARD_MIX, packing_encoder, with_checksums
from patronlake.llm.tables import read_documents, read_labels
from patronlake.llm.toxicity import drop_toxic, train_toxicity_model
from patronlake.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled corpus and drop the documents it flags."""
    return drop_toxic(
        docs,
        train_toxicity_model(read_documents(spark, sf_dir), read_labels(spark, sf_dir)),
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text match, ignoring ASCII case and keeping the largest doc_id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id in each near-duplicate cluster (75% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, percent=75)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source to its word budget. A document appears once per epoch, with the same doc_id."""
    return mix_documents(docs, STANDARD_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 2,048-token sequence."""
    return with_checksums(pack_documents(docs, packing_encoder(spark)))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mix", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each result as Parquet in shared scratch storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
