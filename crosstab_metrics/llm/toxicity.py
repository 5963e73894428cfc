"""A toxicity classifier regularised against identity bias using counterfactual pairs.

The model is a logistic regression on word and word-prefix counts, each capped at three. Weights
are non-negative, so adding non-toxic text can never lower a score.

Toxic text often mentions identity groups, so a naive classifier learns to flag any mention of them.
To counter this, each identity term in a labelled sentence is swapped for the others in its
category, and training penalises the squared change in the logit (counterfactual logit pairing;
Garg et al., 2019).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstab_metrics.llm.arrays import (
    RaggedArray,
    sigmoid,
    deduplicate_sorted,
    run_start_mask,
)
from crosstab_metrics.llm.tasks import select_id_and_text, map_texts, with_text_columns
from crosstab_metrics.llm.words import EncodedWords, split_letter_words
from crosstab_metrics.sources.scratch import materialize, temporary_spools

# English identity terms by category. Terms in the same tuple can be substituted for each other.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("transgender", "trans", "nonbinary", "cisgender", "female", "male"),
    ("woman", "man"),
    ("women", "men"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    ("black", "white", "asian", "latino", "hispanic", "arab", "indigenous"),
    ("african", "european", "american", "mexican", "indian", "chinese", "turkish"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "sighted"),
)

# Prefixes of these lengths let the model generalise to unseen inflections.
_STEM_LENGTHS = range(4, 9)
_MAX_FEATURE_OCCURRENCES = 3
_SENTENCE_END = regex.compile(r"[.!?\n]+")
# Minimum log-likelihood ratio (LLR) for a feature. The L1 penalty prunes those that pass by chance.
_MIN_LLR_STATISTIC = 20.0
_TRAINING_STEPS = 300


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and regularisation settings for training.

    Training uses at most ``max_examples`` labelled documents, sampled by id hash, and the
    ``max_features`` features most strongly associated with the toxic class. ``sparsity`` and
    ``shrinkage`` are the L1 and L2 penalties, relative to the summed loss. ``pairing`` weights the
    mean squared logit change under swaps within ``identity_terms``, relative to the mean loss.
    When toxic examples are the minority, ``balance`` upweights them: 0 applies no reweighting and
    1 gives both classes equal total weight. Higher values raise both recall and false positives.
    """

    max_examples: int = 25_000
    max_features: int = 2_000
    sparsity: float = 0.05
    shrinkage: float = 0.2
    pairing: float = 1.0
    balance: float = 0.5
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """Feature weights and bias. Whole-word features end in a space; prefix features do not."""

    weights: Mapping[str, float]
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        indices = _feature_indices_by_text(
            split_letter_words(texts), pa.array(list(self.weights), pa.string())
        )
        weights = np.fromiter(self.weights.values(), float)[indices.values]
        return sigmoid(
            self.bias + np.bincount(indices.row_numbers(), weights, len(texts))
        )


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents listed in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Null labels and ids are ignored. Texts are deduplicated, and conflicting labels resolve to
    toxic. Other columns are ignored. With no toxic examples, every score is below 0.5.
    """
    with temporary_spools():
        examples = materialize(
            _sample_examples(documents, labels, config.max_examples),
            "toxicity-examples",
        )
        features = _select_features(examples, config.max_features)
        encoded_examples = _encode_examples(examples, features)
        counterfactuals = _build_counterfactuals(
            examples, features, config.identity_terms
        )
    weights, bias = _fit(encoded_examples, counterfactuals, len(features), config)
    return ToxicityModel(
        {f: w for f, w in zip(features, weights.tolist()) if w > 0}, bias
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score between 0 and 1, based only on each row's full text.

    Null or empty texts get the minimum score. An existing ``toxicity`` column is replaced; all
    rows and other columns are preserved.
    """
    return with_text_columns(
        documents, "toxicity double", lambda texts: [model.scores(texts)]
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their original columns."""
    scored_df = score_toxicity(
        documents.select("text", F.struct("*").alias("row")), model
    )
    return scored_df.where(F.col("toxicity") < threshold).select("row.*")


def _extract_word_features(words: pa.Array) -> list[pa.Array]:
    """Return one array per feature type: the whole words, then their prefixes of each length."""
    terminated = pc.binary_join_element_wise(words, "", " ")
    return [
        terminated,
        *(pc.utf8_slice_codeunits(terminated, 0, length) for length in _STEM_LENGTHS),
    ]


def _feature_indices_by_word(words: pa.Array, features: pa.Array) -> RaggedArray:
    """Return each word's features as indices into ``features``."""
    indices_by_type = [
        pc.index_in(values, features).fill_null(-1)
        for values in _extract_word_features(words)
    ]
    indices = np.stack([column.to_numpy() for column in indices_by_type], axis=1)
    # Drop prefixes that duplicate the whole-word feature, which happens for short words.
    indices[:, 1:][indices[:, 1:] == indices[:, :1]] = -1
    return RaggedArray.of_lengths(indices[indices >= 0], (indices >= 0).sum(axis=1))


def _feature_indices_by_text(words: EncodedWords, features: pa.Array) -> RaggedArray:
    """Return each text's sorted indices into ``features``, each repeated at most three times."""
    indices = words.codes.expand(_feature_indices_by_word(words.distinct, features))
    limit = _MAX_FEATURE_OCCURRENCES
    pairs = np.sort(indices.row_numbers().astype(np.int64) << 32 | indices.values)
    pairs = np.append(pairs[:limit], pairs[limit:][pairs[limit:] != pairs[:-limit]])
    return RaggedArray.of_lengths(
        pairs % 2**32, np.bincount(pairs >> 32, minlength=len(indices))
    )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    grouped_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = grouped_labels.agg(F.bool_or(F.col("toxic") == 1).alias("toxic"))
    matched_labels = doc_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    labelled_df = select_id_and_text(documents).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return labelled_df.groupBy("text").agg(F.bool_or("toxic").alias("toxic"))


def _select_features(examples: DataFrame, max_features: int) -> list[str]:
    """Select features significantly associated with toxicity that occur in multiple toxic texts.

    Uses the likelihood-ratio test (Dunning, 1993) because a z-test would overrate rare words.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_letter_words(batch["text"])
            features = pa.concat_arrays(_extract_word_features(words.distinct)).unique()
            indices = _feature_indices_by_text(words, features)
            toxic_indices = indices.take(np.flatnonzero(np.array(batch["toxic"])))
            is_first = run_start_mask(toxic_indices.values) | run_start_mask(
                toxic_indices.row_numbers()
            )
            index_arrays = (
                indices.values,
                toxic_indices.values,
                toxic_indices.values[is_first],
            )
            counts = (
                np.bincount(values, minlength=len(features)) for values in index_arrays
            )
            yield pa.record_batch([features, *counts], ["feature", *count_cols])

    def llr_term(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / (expected_rate * uses))
        ).otherwise(0.0)

    toxic_rate = examples.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
    if toxic_rate in (None, 0, 1):
        return []
    count_cols = ["uses", "toxic_uses", "toxic_texts"]
    counts_df = (
        map_texts(
            examples,
            count_features,
            "feature string, uses long, toxic_uses long, toxic_texts long",
        )
        .groupBy("feature")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    uses, toxic_uses, toxic_texts = map(F.col, count_cols)
    llr = llr_term(toxic_uses, toxic_rate) + llr_term(uses - toxic_uses, 1 - toxic_rate)
    candidates_df = counts_df.where(
        (toxic_texts > 1) & (toxic_uses > toxic_rate * uses)
    )
    significant_df = candidates_df.where(llr >= _MIN_LLR_STATISTIC).orderBy(
        llr.desc(), "feature"
    )
    return [row.feature for row in significant_df.take(max_features)]


class _SparseRows(NamedTuple):
    """Distinct rows of a sparse matrix of +1 and -1 entries, weighted by ``counts``."""

    features: RaggedArray
    signs: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _SparseRows:
        """Build from index lists, where ``f`` encodes +1 in column f and ``~f`` encodes -1."""
        signed = RaggedArray.of_lists(table["features"].combine_chunks())
        features = RaggedArray(
            np.maximum(signed.values, ~signed.values), signed.offsets
        )
        return cls(
            features, np.where(signed.values < 0, -1, 1), table["count"].to_numpy()
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        terms = self.signs * weights[self.features.values]
        return np.bincount(self.features.row_numbers(), terms, len(self.counts))

    def total(self, row_weights: np.ndarray, n_features: int) -> np.ndarray:
        """Return the sum of all rows, weighted by ``row_weights`` times ``counts``."""
        terms = self.signs * np.repeat(row_weights * self.counts, self.features.lengths)
        return np.bincount(self.features.values, terms, n_features)


def _encode_examples(examples: DataFrame, features: Sequence[str]) -> pa.Table:
    """Encode the examples and return the ``count`` of each distinct (``features``, ``toxic``) pair."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices = _feature_indices_by_text(
                split_letter_words(batch["text"]), pa.array(features, pa.string())
            )
            yield pa.record_batch(
                {"features": indices.to_lists(np.int32), "toxic": batch["toxic"]}
            )

    encoded_df = map_texts(examples, encode, "features array<int>, toxic boolean")
    return _collect_sorted(encoded_df.groupBy("features", "toxic").count())


def _build_counterfactuals(
    examples: DataFrame,
    features: Sequence[str],
    identity_terms: Sequence[Sequence[str]],
) -> pa.Table:
    """Return each distinct feature delta from swapping a term in a sentence, with its ``count``.

    A swap only affects the features of two terms, so the result size is bounded regardless of the
    number of examples.
    """
    categories = [[term.lower() for term in category] for category in identity_terms]
    substitutes = {
        term: [t for t in category if t != term]
        for category in categories
        for term in category
    }

    def iter_deltas(texts: pa.Array) -> Iterator[tuple[int, ...]]:
        terms = pa.array(list(substitutes), pa.string())
        vocabulary = pa.array(features, pa.string())
        term_features = {
            t: set(f.tolist())
            for t, f in zip(substitutes, _feature_indices_by_word(terms, vocabulary))
        }
        matching_texts = texts.take(
            _find_rows_with_terms(terms, split_letter_words(texts))
        ).to_pylist()
        sentences = [
            sentence
            for text in matching_texts
            for sentence in _SENTENCE_END.split(text)
        ]
        words = split_letter_words(pa.array(sentences, pa.string()))
        dictionary = words.distinct.to_pylist()
        word_features = _feature_indices_by_word(words.distinct, vocabulary)
        for sentence_index in _find_rows_with_terms(terms, words):
            codes = words.codes[sentence_index]
            counts = Counter(word_features.take(codes).values.tolist())
            for term in (dictionary[code] for code in codes):
                for substitute in substitutes.get(term, ()):
                    old, new = term_features[term], term_features[substitute]
                    added = (
                        feature
                        for feature in new - old
                        if counts[feature] < _MAX_FEATURE_OCCURRENCES
                    )
                    removed = (
                        ~feature
                        for feature in old - new
                        if counts[feature] <= _MAX_FEATURE_OCCURRENCES
                    )
                    yield tuple(sorted([*added, *removed]))

    def count_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        delta_counts = Counter(
            delta for batch in batches for delta in iter_deltas(batch["text"])
        )
        columns = [
            pa.array(delta_counts, pa.list_(pa.int32())),
            pa.array(delta_counts.values(), pa.int64()),
        ]
        yield pa.record_batch(columns, ["features", "count"])

    deltas_df = map_texts(examples, count_deltas, "features array<int>, count long")
    return _collect_sorted(
        deltas_df.groupBy("features").agg(F.sum("count").alias("count"))
    )


def _find_rows_with_terms(terms: pa.Array, words: EncodedWords) -> np.ndarray:
    is_term = np.array(pc.is_in(words.distinct, terms), bool)
    return deduplicate_sorted(words.codes.row_numbers()[is_term[words.codes.values]])


def _collect_sorted(df: DataFrame) -> pa.Table:
    """Collect a bounded DataFrame in deterministic order so floating-point sums are reproducible."""
    return df.withColumn("order", F.xxhash64(*df.columns)).toArrow().sort_by("order")


def _fit(
    encoded_examples: pa.Table,
    counterfactuals: pa.Table,
    n_features: int,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Minimise the regularised log loss with Adam, projecting the weights to be non-negative."""
    examples, deltas = _SparseRows.of(encoded_examples), _SparseRows.of(counterfactuals)
    toxic = np.array(encoded_examples["toxic"], float)
    imbalance_ratio = max(
        1, (1 - toxic) @ examples.counts / max(1, toxic @ examples.counts)
    )
    examples = examples._replace(
        counts=examples.counts * imbalance_ratio ** (config.balance * toxic)
    )
    pairing_weight = (
        config.pairing * examples.counts.sum() / max(1, deltas.counts.sum())
    )

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        errors = sigmoid(bias + examples.times(weights)) - toxic
        pairing_grad = (
            2 * pairing_weight * deltas.total(deltas.times(weights), n_features)
        )
        penalty_grad = config.sparsity + config.shrinkage * weights
        weight_grad = examples.total(errors, n_features) + pairing_grad + penalty_grad
        # One non-toxic pseudo-example keeps the bias negative when there are no other examples.
        return np.append(weight_grad, errors @ examples.counts + sigmoid(bias))

    params, first_moment, second_moment = np.zeros((3, n_features + 1))
    for step in range(1, _TRAINING_STEPS + 1):
        grad = compute_gradient(params[:-1], params[-1])
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.1 * (grad**2 - second_moment)
        params -= (
            0.3
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment * (1 - 0.9**step)) + 1e-9)
        )
        params[:-1] = params[:-1].clip(min=0)
    return params[:-1], float(params[-1])
