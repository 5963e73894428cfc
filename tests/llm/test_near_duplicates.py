from __future__ import annotations

from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from crosstab_metrics.llm.components import connected_components
from crosstab_metrics.llm.minhash import BandedHasher, shingle_sets
from crosstab_metrics.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from crosstab_metrics.settings import (
    MAX_BROADCAST_BYTES,
    MAX_GROUP_ROWS,
    changed_settings,
)
from tests.helpers import assert_rows_equal, make_df, measured
from tests.llm.corpora import (
    LONG_TEXT,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
    split_on_whitespace,
)


def brute_force_near_duplicates(texts: list[str], shingle_size: int = 5) -> list[tuple]:
    tokenized_texts = [
        split_on_whitespace(text.encode().lower().decode()) for text in texts
    ]
    doc_shingles = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(bool(words), len(words) - shingle_size + 1))
        }
        for words in tokenized_texts
    ]
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(doc_shingles), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(doc_shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(text: str, rng: Random, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng.getrandbits(30), 1)
    return " ".join(words)


@pytest.mark.parametrize("size", [5, 50, 5000])
def test_minhash_match_rate_estimates_jaccard_similarity(size):
    hasher, match_rates = BandedHasher(40, 6), []
    for seed in range(60):
        words = [f"{seed}-{n}" for n in range(size)]
        text_pair = pa.array([" ".join(words), " ".join(words[size // 5 :])])
        left_signature, right_signature = map(
            hasher.signature, shingle_sets(text_pair, 1)
        )
        match_rates.append(np.mean(left_signature == right_signature))
    assert (
        np.mean(match_rates) == pytest.approx(0.8, abs=0.01)
        and np.std(match_rates) < 0.04
    )


@pytest.mark.parametrize(("chunk", "broadcast"), [(200_000, 2**25), (20_000, 1)])
def test_clusters_near_similarity_threshold_match_brute_force(spark, chunk, broadcast):
    rng = Random(2)
    texts = [generate_text(seed, 70) for seed in range(4)]
    while len(texts) < 250:
        texts.append(
            apply_random_edits(rng.choice(texts), rng, rng.choice([0, 1, 1, 2, 3]))
        )
    texts += [
        f"{generate_text(9, 60)} {generate_text(100 + n // 2, 10)} {n}"
        for n in range(80)
    ]
    texts += [
        "A B",
        "a\tb\n",
        "a b c",
        "É",
        "é",
        "",
        " ",
        generate_text(5, 8),
        generate_text(5, 9),
        generate_text(5, 11),
    ]
    rng.shuffle(texts)
    with changed_settings(spark, {MAX_BROADCAST_BYTES.key: broadcast}):
        result_df = find_near_duplicates(
            make_documents_df(spark, texts), SimilarityConfig(chunk_shingles=chunk)
        )
        assert_rows_equal(result_df, brute_force_near_duplicates(texts))


def test_shuffle_scales_linearly_when_boilerplate_skews_buckets(spark):
    small_chunk_config = SimilarityConfig(chunk_shingles=6_000)

    def count_shuffled_rows(num_documents: int) -> int:
        texts = [
            f"{generate_text(0, 84)} " + " ".join(f"{n}-{w}" for w in range(12))
            for n in range(num_documents)
        ]
        with measured(spark) as metrics:
            result_df = find_near_duplicates(
                make_documents_df(spark, texts), small_chunk_config
            )
            assert result_df.where("kept").count() == num_documents
        return metrics["shuffled"]

    assert count_shuffled_rows(1200) < 4.5 * count_shuffled_rows(300)


def test_connected_components_labels_long_path_and_star_graphs(spark):
    path = Random(1).sample(range(1000, 1300), 300)
    edges = [
        *pairwise(path),
        *((n, 99) for n in range(-5, 99)),
        (7, 99),
        (500, 500),
        (None, 1),
    ]
    with changed_settings(spark, {MAX_GROUP_ROWS.key: 40}):
        result_df = connected_components(make_df(spark, edges, "a long, b long"))
    assert_rows_equal(
        result_df, [*((n, 1000) for n in path), *((n, -5) for n in range(-5, 100))]
    )


def test_drops_only_duplicates_and_preserves_columns_for_edge_case_rows(spark):
    edge_case_df = make_edge_case_documents_df(spark)
    near_duplicate_df = make_documents_df(
        spark, [apply_random_edits(LONG_TEXT, Random(1), 500)]
    )
    deduplicated_df = drop_near_duplicates(
        edge_case_df.unionByName(near_duplicate_df, allowMissingColumns=True)
    )
    assert deduplicated_df.columns == edge_case_df.columns
    assert_rows_equal(deduplicated_df, edge_case_df.distinct())


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []
