"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crosstab_metrics.llm.tokenizing import DEFAULT_TOKENIZER, get_vocabulary_path
from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row size score kept group block start count label node source_no taken runs toxic good "
    "stratum redacted n_words component_id in_target origin offset odd.name"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouy"
    ]
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return " ".join(syllables[n % 72] + syllables[n // 72] for n in word_ids)


LONG_TEXT = generate_text(1, 60_000)

# Covers nulls in every column, blank and very long texts, a duplicate row, and unsorted IDs.
EDGE_CASE_ROWS = [
    (7, None, None, None, None),
    (3, "", "en", "a", 0),
    (5, " \t\n\x0b\x0c\r", "en", "a", 6),
    (-2, LONG_TEXT, "en", "b", len(LONG_TEXT)),
    (9, "Twice the same row", None, "b", 18),
    (9, "Twice the same row", None, "b", 18),
    (None, "A row without an id", "de", None, 19),
    (2**40, "😀 naïve\xa0İstanbul 日本語\x00 " + "x" * 30_000, "fr", None, 1),
]


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], lang: str = "en"
) -> DataFrame:
    rows = [
        (doc_id, text, lang, "web", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, rows, DOCUMENTS_SCHEMA)


def make_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of ``EDGE_CASE_ROWS`` with an extra column per name in ``CONFLICTING_COLUMNS``."""
    return make_df(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    )


def read_sample_table(
    data_root: str, table_name: str, scale_factor: str = "sf0.01"
) -> pd.DataFrame:
    return pd.read_parquet(f"{data_root}/{scale_factor}/{table_name}.parquet")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def reference_token_ids(
    texts: Iterable[str | None], tokenizer_name: str = DEFAULT_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_vocabulary_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
