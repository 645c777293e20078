"""Predefined corpus queries. Each applies one operator to a full table in a corpus directory."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    crc32,
    length,
    sha2,
    size,
    sort_array,
)

from patronlake.llm.exact_dedup import find_exact_duplicates, normalize_text
from patronlake.llm.extraction import main_text, train_block_classifier
from patronlake.llm.html_layouts import generate_layout_examples
from patronlake.llm.jaccard import find_jaccard_components
from patronlake.llm.language import identify_languages, train_language_model
from patronlake.llm.mixing import MixConfig, plan_mix
from patronlake.llm.packing import pack_documents
from patronlake.llm.pseudonyms import pseudonymize
from patronlake.llm.tables import read_documents, read_labels, read_pages
from patronlake.llm.token_files import read_token_files, write_token_files
from patronlake.llm.tokens import DocumentEncoder, get_tokenizer_path
from patronlake.llm.toxicity import THRESHOLD, train_toxicity_model
from patronlake.sources.scratch import create_scratch_folder

STANDARD_MIX = MixConfig(weights=(3, 1, 2), scale=1.5, most_epochs=2)

SECRET_CONFIG_KEY = "spark.patronlake.pseudonym.secret"
_DEMO_SECRET = "for trials only"

_log = logging.getLogger(__name__)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, along with its length in code points."""
    text = main_text(
        col("html"), train_block_classifier(generate_layout_examples(spark))
    )
    pages = read_pages(spark, data_dir).select("page_id", "url", text.alias("text"))
    return pages.withColumn("n_chars", length("text").cast("long"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, training on 75% of them and holding out the rest."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", (_assign_fold(4) == 2).alias("held_out")
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    plan = plan_mix(read_documents(spark, data_dir), STANDARD_MIX)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, training on 80% of the labels and holding out the rest."""
    docs = read_documents(spark, data_dir)
    held_out = _assign_fold(5) == 0
    model = train_toxicity_model(docs, read_labels(spark, data_dir).filter(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score(col("text")).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, with the SHA-256 of its normalized text for verification."""
    docs = read_documents(spark, data_dir)
    digests = docs.groupBy("doc_id").agg(
        F.max(sha2(normalize_text(col("text")), 256)).alias("text_sha256")
    )
    return find_exact_duplicates(docs).join(digests, "doc_id", "left")


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize PII in each document and report the number and kinds of replacements.

    Reads the secret from `SECRET_CONFIG_KEY` in the session config. If unset, falls back to a public demo
    secret that provides no protection.
    """
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        _log.warning(
            "%s is not set, so anyone can undo these pseudonyms.", SECRET_CONFIG_KEY
        )
    docs = pseudonymize(
        read_documents(spark, data_dir).select("doc_id", "text"), secret or _DEMO_SECRET
    )
    kinds = array_join(sort_array(array_distinct("pseudonyms.kind")), ",")
    return docs.select(
        "doc_id",
        "text",
        size("pseudonyms").cast("long").alias("n_replaced"),
        kinds.alias("kinds"),
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and Jaccard similarity of at least 75%."""
    return find_jaccard_components(read_documents(spark, data_dir), width=5, percent=75)


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token ID checksum."""
    return with_checksums(
        pack_documents(read_documents(spark, data_dir), packing_encoder(spark))
    ).drop("ids")


def token_output(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files, to scratch space by default, and return a listing of their contents."""
    folder = output_dir or create_scratch_folder(spark, "tokens")
    encoder = DocumentEncoder(spark, get_tokenizer_path("byte_bpe_50k.json"), end_id=2)
    write_token_files(read_documents(spark, data_dir), encoder, folder)
    return with_checksums(read_token_files(spark, folder)).drop("ids")


def packing_encoder(spark: SparkSession) -> DocumentEncoder:
    """Create an encoder with the vocabulary and end token used for sequence packing."""
    return DocumentEncoder(spark, get_tokenizer_path("word_bpe_49k.json"), end_id=0)


def with_checksums(df: DataFrame) -> DataFrame:
    """Insert `ids_crc32`, the CRC-32 of `ids`, at that column's position and move `ids` to the end."""
    return df.select(
        *(
            crc32(name).alias("ids_crc32") if name == "ids" else name
            for name in df.columns
        ),
        "ids"
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
