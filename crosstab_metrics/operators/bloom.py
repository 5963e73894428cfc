"""A Bloom filter built from native Spark expressions, used to prefilter rows before a shuffle."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstab_metrics.sources.scratch import checkpoint, materialize_split

_PAGE_WORDS = 64


class BloomFilter:
    """A broadcast Bloom filter of about ``size_bytes`` over the 64-bit hash ``key`` of ``rows``.

    Each key sets three bits in one word. At one byte per key, the false positive rate is about 5%.
    """

    def __init__(self, rows: DataFrame, key: Column, size_bytes: int):
        self._key = key
        self._words = math.ceil(size_bytes / 8)

        zeros_df = rows.sparkSession.range(self._words).selectExpr(
            "id AS word", "0L AS bits"
        )
        masks_df = zeros_df.union(rows.select(self._word(key), _bit_mask(key)))
        words_df = masks_df.groupBy("word").agg(F.bit_or("bits").alias("bits"))
        sorted_words = F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
        pages_df = words_df.groupBy(_page_index(F.col("word")).alias("_page")).agg(
            sorted_words.alias("_words")
        )
        self._pages = checkpoint(pages_df)

    def split(
        self, rows: DataFrame, spooled: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches.

        Each result recomputes ``rows``, unless ``spooled`` is set to materialize both in one pass.
        """
        pages_df = F.broadcast(self._pages)
        if not spooled:
            page_matches, bits_set = self._probe(self._key)
            might_contain = page_matches & bits_set
            return rows.join(pages_df, might_contain, "left_semi"), rows.join(
                pages_df, might_contain, "left_anti"
            )
        page_matches, bits_set = self._probe(F.col("_hash"))
        joined_df = rows.withColumn("_hash", self._key).join(
            pages_df, page_matches, "left"
        )
        return materialize_split(
            joined_df.select(*rows.columns, bits_set.alias("_hit")), "_hit", "sifted"
        )

    def _probe(self, key: Column) -> tuple[Column, Column]:
        """Return two predicates: the page contains the key's word, and the key's bits are set."""
        word_index, mask = self._word(key), _bit_mask(key)
        stored_bits = F.col("_words")[(word_index % _PAGE_WORDS).cast("int")]
        return (
            _page_index(word_index) == F.col("_page"),
            stored_bits.bitwiseAND(mask) == mask,
        )

    def _word(self, key: Column) -> Column:
        return F.pmod(F.shiftright(key, 18), F.lit(self._words))


def _bit_mask(key: Column) -> Column:
    positions = (
        F.shiftright(key, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(Column.bitwiseOR, masks)


def _page_index(word_index: Column) -> Column:
    return F.floor(word_index / _PAGE_WORDS)
