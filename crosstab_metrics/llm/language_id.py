"""Language identification with unigram models marginalized over all segmentations.

Each language has its own distribution over the subword pieces of a fixed, public vocabulary. The
likelihood of a text under a language is the sum over all its segmentations, computed with the
forward algorithm. The probabilities are fitted by expectation-maximization (EM; Kudo, 2018).

Texts are split into words (runs of letters), each lowercased and prefixed with a space. Pieces
never cross word boundaries, so training and prediction process each distinct word only once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstab_metrics.llm.arrays import RaggedArray, bounded_slices, utf8_bytes
from crosstab_metrics.llm.lattice import Lattice, PieceVocabulary
from crosstab_metrics.llm.tasks import (
    BroadcastModel,
    map_texts,
    sanitized_text,
    with_text_columns,
)
from crosstab_metrics.llm.tokenizing import get_vocabulary_path
from crosstab_metrics.llm.words import WordCache, split_letter_words
from crosstab_metrics.sources.scratch import materialize, temporary_spools

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
UNDETERMINED = "und"

# Limits the size of the broadcast model, which has one parameter per (language, piece) pair.
MAX_LANGUAGES = 512

# Fraction of each language's probability mass that is distributed uniformly over all pieces.
_SMOOTHING = 1e-3
_LATTICE_BYTES = 200_000


@dataclass(frozen=True)
class LanguageModels:
    """Per-language log priors (from document counts) and piece log probabilities."""

    languages: Sequence[str]
    log_priors: np.ndarray
    log_chances: np.ndarray
    vocabulary: PieceVocabulary
    _cache: WordCache = field(default_factory=WordCache, init=False, repr=False)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        words = split_letter_words(texts)
        word_scores = self._cache.rows_for(
            words.distinct, self._word_likelihoods
        ).values
        rows = words.codes.row_numbers()
        codes = words.codes.values
        scores_by_language = word_scores.reshape(-1, len(self.languages)).T
        log_probs = np.array(
            [
                np.bincount(rows, scores[codes], len(texts))
                for scores in scores_by_language
            ]
        )
        log_probs = log_probs + self.log_priors[:, None]
        posterior = 1 / np.exp(log_probs - log_probs.max(axis=0)).sum(axis=0)
        predictions = np.array(self.languages, object)[log_probs.argmax(axis=0)]
        has_letters = words.codes.lengths > 0
        return np.where(has_letters, predictions, UNDETERMINED), posterior * has_letters

    def expected_uses(self, word_counts: pa.RecordBatch) -> np.ndarray:
        """Compute expected piece counts per language for a batch of word counts (the E-step)."""
        expected_counts = np.zeros(self.log_chances.size)
        language_ids = word_counts["language"].to_numpy()
        counts = word_counts["count"].to_numpy()
        for word_slice, lattice in self._lattices(word_counts["word"]):
            flat_indices = (
                language_ids[word_slice][lattice.word] * len(self.vocabulary)
                + lattice.piece
            )
            posteriors = lattice.arc_shares(self.log_chances.ravel()[flat_indices])
            np.add.at(
                expected_counts,
                flat_indices,
                posteriors * counts[word_slice][lattice.word],
            )
        return expected_counts

    def _word_likelihoods(self, words: pa.Array) -> RaggedArray:
        scores = np.empty((len(words), len(self.languages)), np.float32)
        for word_slice, lattice in self._lattices(words):
            scores[word_slice] = np.transpose(
                [lattice.log_likelihoods(log_probs) for log_probs in self.log_chances]
            )
        return RaggedArray.of_lengths(
            scores.ravel(), np.full(len(words), len(self.languages))
        )

    def _lattices(self, words: pa.Array) -> Iterator[tuple[slice, Lattice]]:
        prefixed_words = pc.utf8_replace_slice(words, 0, 0, " ")
        for word_slice in bounded_slices(
            pc.binary_length(prefixed_words).to_numpy(), _LATTICE_BYTES
        ):
            yield word_slice, self.vocabulary.lattice(
                utf8_bytes(prefixed_words[word_slice])
            )


def train_language_models(
    documents: DataFrame, *, vocabulary: str | None = None, iterations: int = 3
) -> LanguageModels:
    """Train language models on the full ``text`` of every row with a non-null ``lang``.

    ``vocabulary`` is the path to a tiktoken file. The texts are aggregated once into per-language
    word counts, and each EM iteration is one pass over those counts. Duplicate rows are counted
    each time, and other columns are ignored. Empty input produces models with no languages.
    """
    labelled_df = documents.select(
        F.col("lang").cast("string").alias("lang"), sanitized_text()
    ).dropna()
    doc_counts = dict(labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The documents name over {MAX_LANGUAGES} languages")
    languages = sorted(doc_counts)
    pieces = PieceVocabulary.from_rank_file(
        vocabulary or get_vocabulary_path(DEFAULT_VOCABULARY)
    )
    log_priors = np.log(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    uniform_log_probs = _smoothed_log_probs(np.ones((len(languages), len(pieces))))
    models = LanguageModels(languages, log_priors, uniform_log_probs, pieces)
    with temporary_spools():
        word_counts_df = materialize(
            _count_words(labelled_df, languages), "word-counts"
        )
        for _ in range(iterations):
            models = replace(
                models,
                log_chances=_smoothed_log_probs(
                    _expected_piece_counts(word_counts_df, models)
                ),
            )
    return models


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred`` and its probability ``lang_score``, based only on each row's full text.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the models have
    no languages. Ties are broken by language name. Existing columns with these two names are
    replaced; all rows and all other columns are preserved.
    """
    broadcast_models = BroadcastModel(documents.sparkSession, models)
    schema = "lang_pred string, lang_score double"
    return with_text_columns(
        documents, schema, lambda texts: broadcast_models.get().predict(texts)
    )


def _count_words(labelled_df: DataFrame, languages: Sequence[str]) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_letter_words(batch["text"])
            language_ids = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
            )
            packed_keys = (
                language_ids[words.codes.row_numbers()] << 32 | words.codes.values
            )
            packed_keys, counts = np.unique(packed_keys, return_counts=True)
            columns = [
                packed_keys >> 32,
                words.distinct.take(packed_keys % 2**32),
                counts,
            ]
            yield pa.record_batch(columns, ["language", "word", "count"])

    partial_counts_df = map_texts(
        labelled_df, count_partition, "language long, word string, count long"
    )
    return partial_counts_df.groupBy("language", "word").agg(
        F.sum("count").alias("count")
    )


def _expected_piece_counts(
    word_counts_df: DataFrame, models: LanguageModels
) -> np.ndarray:
    broadcast_models = BroadcastModel(word_counts_df.sparkSession, models)

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(map(broadcast_models.get().expected_uses, batches), np.zeros(1))
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    totals_df = (
        word_counts_df.mapInArrow(run_e_step, "cell long, uses double")
        .groupBy("cell")
        .sum("uses")
    )
    flat_indices, totals = totals_df.toArrow().columns
    expected_counts = np.zeros(models.log_chances.shape)
    expected_counts.flat[flat_indices.to_numpy()] = totals.to_numpy()
    return expected_counts


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    probs = counts / counts.sum(axis=1, keepdims=True).clip(min=1)
    return np.log((1 - _SMOOTHING) * probs + _SMOOTHING / counts.shape[1]).astype(
        np.float32
    )
