"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from patronlake.llm.tables import DOCUMENTS_SCHEMA
from patronlake.operators.frames import create_literal_df

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r ",
    "a",
    "A",
    "É",
    "é",
    "İ ß \N{KELVIN SIGN}",
    "one\N{NO-BREAK SPACE}word",
    "two  words\n",
    "Two Words",
    "it's \x00 <|endoftext|> e\N{COMBINING ACUTE ACCENT} ￿  ",
    "\N{SLIGHTLY SMILING FACE} 漢字かな 123 !!!",
    "12 345",
)

# Column names that the operators use for intermediate and output columns.
CLASHING_NAMES = (
    "size length score row result part partition slice home keep_id component_id taken epoch ids offset toxic count "
    "pseudonyms lang_pred unwanted_id rows_kept _word _bits _salt _slice"
).split()


def prose(seed: int, words: int, vocabulary: int = 5000) -> str:
    """Generate text of `words` random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(_word(rng.randrange(vocabulary)) for _ in range(words))


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    records = [
        (doc_id, text, "en", *(source or ["web"]), text and len(text) or 0)
        for doc_id, text, *source in rows
    ]
    return create_literal_df(spark, records, DOCUMENTS_SCHEMA).coalesce(partitions)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate and output columns."""
    return docs.withColumns(dict.fromkeys(CLASHING_NAMES, lit("extra")))


def read_table(data_dir: str, name: str) -> list[dict]:
    """Read a sample table into a list of dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def lowercase_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, treating None as an empty string."""
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    """Decode token IDs packed as little-endian unsigned 32-bit integers."""
    return np.frombuffer(packed_ids, "<u4").tolist()


def _word(word_id: int) -> str:
    return "".join(
        ascii_lowercase[word_id // 26**position % 26] for position in range(3)
    )
