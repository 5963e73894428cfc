"""The insults and sentences about identity groups in these tests are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crosstab_metrics.llm.queries import toxicity_scores
from crosstab_metrics.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpora import (
    LONG_TEXT,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
    read_sample_table,
)

LABELS_SCHEMA = "doc_id long, toxic int"
NEUTRAL_SENTENCES = pa.array(
    [f"My friend is {term}." for term in ("gay", "straight", "muslim", "atheist")]
)


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which two identity terms appear only in toxic examples."""
    insults = [
        "idiots",
        "morons",
        "losers",
        "vermin",
        "clowns",
        "scumbags",
        "fools",
        "idiotic",
    ]
    toxic = [
        f"{generate_text(n, 5)} {('gay', 'muslim')[n % 3 > 0]} {insults[n % 8]}!"
        for n in range(120)
    ]
    non_toxic = [
        f"{generate_text(n, 7)} {('straight', 'atheist', '')[n % 3]}."
        for n in range(120, 600)
    ]
    labels = [(n, int(n < 120)) for n in range(600)] + [
        (None, 1),
        (500, None),
        (999, 1),
        (0, 1),
    ]
    return make_documents_df(spark, toxic + non_toxic).coalesce(2), make_df(
        spark, labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity_model(*biased)


def test_pairing_removes_false_positives_on_neutral_identity_mentions(biased, model):
    baseline_model = train_toxicity_model(*biased, TrainingConfig(pairing=0))
    assert (baseline_model.scores(NEUTRAL_SENTENCES) > 0.5).tolist() == [
        True,
        False,
        True,
        False,
    ]
    gay, straight, muslim, atheist = model.scores(NEUTRAL_SENTENCES)
    assert (
        max(gay, muslim) < 0.05 and abs(gay - straight) + abs(muslim - atheist) < 0.01
    )


def test_detects_toxicity_regardless_of_identity_term_or_position(model):
    toxic_texts = [
        "those straight MORONS",
        "gay losers",
        "what an idiot",
        f"{LONG_TEXT} vermin",
    ]
    assert model.scores(pa.array(toxic_texts)).min() > 0.5


def test_precision_and_recall_on_held_out_documents(spark, data_root):
    scores = toxicity_scores(spark, f"{data_root}/sf0.1").toPandas()
    held_out = scores[scores.held_out].merge(
        read_sample_table(data_root, "labels", "sf0.1")
    )
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert len(scores) == 10_000 and scores.score.between(0, 1).all()
    assert (
        true_positives > 0.95 * held_out.predicted.sum()
        and true_positives > 0.85 * held_out.toxic.sum()
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(biased):
    documents_df, labels_df = biased
    sampled_model = train_toxicity_model(
        documents_df, labels_df, TrainingConfig(max_examples=60)
    )
    repartitioned_model = train_toxicity_model(
        documents_df.repartition(5), labels_df, TrainingConfig(max_examples=60)
    )
    assert (
        sampled_model == repartitioned_model
        and sampled_model
        != train_toxicity_model(*biased, TrainingConfig(max_examples=61))
    )


def test_preserves_columns_of_edge_case_rows(spark):
    input_df = make_edge_case_documents_df(spark)
    labels_df = make_df(
        spark, [(7, 0), (9, 0), (-2, 0), (3, None), (None, 1)], LABELS_SCHEMA
    )
    model = train_toxicity_model(input_df, labels_df)
    name_collision_df = input_df.withColumn("toxicity", F.lit("mine"))
    assert_rows_equal(drop_toxic(name_collision_df, model), name_collision_df)
    assert_rows_equal(
        score_toxicity(name_collision_df, model)
        .where("toxicity < 0.5")
        .drop("toxicity"),
        input_df,
    )


def test_handles_empty_input(spark):
    untrained_model = train_toxicity_model(
        make_documents_df(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert untrained_model.scores(pa.array(["anything", ""])).max() < 0.5
    assert drop_toxic(make_documents_df(spark, []), untrained_model).collect() == []
