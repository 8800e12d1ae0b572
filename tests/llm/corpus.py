"""Helpers for building small synthetic corpora and for reading and splitting text without Spark."""

import random
import re
import string
from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.making import create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two   WORDS\n",
    "two words",
    "12 34 !! ...",
    "É é İ ß Σ 漢字 🙂 a b c d e\x1cf g\x85h \x00",
    "it's we'll I'd ''s 'S <|endoftext|>x <|startoftext|>",
]

# Column names that the operators use for intermediate results.
_INTERNAL_COLUMN_NAMES = (
    "all block bucket content count digest filter_bits filter_word found held_out host ids kept "
    "key_hash known label language length matched n_words path payload place place_in_key pool "
    "queue rank root row score size sketch table tokens wanted_doc_id"
).split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0d]+", (text or "").translate(_LOWER if lower else {})
    )


def generate_text(
    seed: int, n_words: int, syllables: str = "ba ko mi tu re sa lo ne vi da"
) -> str:
    """Generate ``n_words`` random synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_documents(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence
) -> DataFrame:
    """Create a DataFrame with one row per text, numbered from 0 unless ``doc_id`` is given.

    Extra columns are added to expose name collisions with the operators' internal columns.
    """
    rows = [
        {"doc_id": i, "text": text}
        | {name: values[i] for name, values in columns.items()}
        for i, text in enumerate(texts)
    ]
    return with_clashing_columns(create_df(spark, rows, DOCUMENT_SCHEMA))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(_INTERNAL_COLUMN_NAMES, F.lit("extra")))


def table(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
