"""Split texts into words. Tasks dictionary-encode them to process each distinct word only once."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from crosstab_metrics.llm.arrays import RaggedArray

# A word is a run of characters other than ASCII whitespace.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

_LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]{0,63}")


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: each text's ``codes`` are indices into ``distinct``."""

    distinct: pa.Array
    codes: RaggedArray


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split non-null Arrow strings into the same words as ``extract_words``."""
    parts = pc.ascii_split_whitespace(texts)
    flat = parts.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    row_indices = np.repeat(np.arange(len(texts)), parts.value_lengths().to_numpy())
    return _dictionary_encode(
        flat.filter(is_word), np.bincount(row_indices[is_word], minlength=len(texts))
    )


def split_letter_words(texts: pa.Array) -> EncodedWords:
    """Extract lowercased runs of letters, splitting runs longer than 64 into multiple words."""
    words = split_words(texts)
    matches = [_LETTERS.findall(word.lower()) for word in words.distinct.to_pylist()]
    runs = pa.array(matches, pa.list_(pa.string()))
    encoded_runs = _dictionary_encode(runs.flatten(), runs.value_lengths().to_numpy())
    return EncodedWords(encoded_runs.distinct, words.codes.expand(encoded_runs.codes))


class WordCache:
    """Caches one numeric row per word. The cache is reset once it exceeds ``max_bytes``."""

    def __init__(self, max_bytes: int = 32 * 1024 * 1024):
        self._most_bytes = max_bytes
        self._words: pa.Array | None = None
        self._rows: RaggedArray | None = None

    def rows_for(
        self, distinct_words: pa.Array, compute: Callable[[pa.Array], RaggedArray]
    ) -> RaggedArray:
        """Return the row for each of ``distinct_words``, calling ``compute`` only on cache misses."""
        if self._words is None or self._bytes() > self._most_bytes:
            self._words, self._rows = distinct_words, compute(distinct_words)
            return self._rows
        # Build the hash table on the requested words, which are the smaller side of the lookup.
        request_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(request_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[request_indices[hits]] = hits
        is_miss = cache_indices < 0
        new_words = distinct_words.filter(is_miss)
        cache_indices[is_miss] = len(self._words) + np.arange(len(new_words))
        self._rows = RaggedArray.concat([self._rows, compute(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._rows.take(cache_indices)

    def _bytes(self) -> int:
        return self._words.nbytes + self._rows.values.nbytes + self._rows.offsets.nbytes


def _dictionary_encode(words: pa.Array, lengths: np.ndarray) -> EncodedWords:
    encoded = words.dictionary_encode()
    return EncodedWords(
        encoded.dictionary, RaggedArray.of_lengths(encoded.indices.to_numpy(), lengths)
    )
