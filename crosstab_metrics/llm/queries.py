"""Queries that run each corpus operator on a data directory and return a few summary columns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstab_metrics.llm import tables
from crosstab_metrics.llm.cross_entropy import cross_entropy_difference
from crosstab_metrics.llm.language_id import identify_languages, train_language_models
from crosstab_metrics.llm.maxscore import quantize_vectors, top_k
from crosstab_metrics.llm.mixing import MixConfig, mix_sources
from crosstab_metrics.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from crosstab_metrics.llm.packing import pack_documents
from crosstab_metrics.llm.pii.base import BASE_KINDS
from crosstab_metrics.llm.pii.detector import find_personal_data, train_detector
from crosstab_metrics.llm.pii.examples import generate_synthetic_examples
from crosstab_metrics.llm.quality import evaluate_quality
from crosstab_metrics.llm.rows import in_fold
from crosstab_metrics.llm.token_store import write_token_store
from crosstab_metrics.llm.toxicity import score_toxicity, train_toxicity_model
from crosstab_metrics.operators.joins import Lookup
from crosstab_metrics.sources.scratch import new_scratch_path

# The standard mix is 1.5x the corpus size, with at most two epochs over any source.
STANDARD_MIX = MixConfig(budget=1.5, max_epochs=2)


def standard_weights(sources: Sequence[str | None]) -> list[int]:
    """Return one weight per source, cycling through 5, 2 and 1."""
    return list(islice(cycle([5, 2, 1]), len(sources)))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII: counts and a digest of the base matches, plus all spans."""

    def serialize_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    def count_base_matches(kind: str) -> Column:
        return (
            F.size(F.filter(base_matches, lambda f: f["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    detector = train_detector(generate_synthetic_examples(spark))
    base_matches = F.filter("pii", lambda finding: finding["base"])
    return find_personal_data(tables.documents(spark, data_dir), detector).select(
        "doc_id",
        *map(count_base_matches, BASE_KINDS),
        F.sha2(serialize_spans(base_matches), 256).alias("base_sha256"),
        serialize_spans(F.col("pii")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count the standard mix samples from each document, and its source's target."""
    return mix_sources(
        tables.documents(spark, data_dir), standard_weights, STANDARD_MIX
    ).usage()


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by quantized inner product for each id divisible by 20."""
    vectors_df = quantize_vectors(
        tables.embeddings(spark, data_dir), "vec_id", "embedding", scale=64
    )
    hits_df = top_k(vectors_df.where("id % 20 = 0"), vectors_df, 20, skip_same_id=True)
    return hits_df.withColumnRenamed("id", "vec_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes the rules for its language."""
    report = evaluate_quality(
        tables.documents(spark, data_dir), tables.labels(spark, data_dir)
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return report.verdicts.select("doc_id", *count_cols, "base_failed", "kept")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token ids and read back each document's offset, length and checksum."""
    store = write_token_store(
        tables.documents(spark, data_dir), new_scratch_path(spark, "tokens")
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into training sequences of 512 to 8,192 tokens."""
    return pack_documents(tables.documents(spark, data_dir))


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference, using those labelled good as the target set."""
    good_ids_df = (
        tables.labels(spark, data_dir)
        .where("quality = 1")
        .select("doc_id")
        .dropna()
        .distinct()
    )
    good_lookup = Lookup(good_ids_df.withColumn("good", F.lit(True)), ["doc_id"])
    flagged_df = good_lookup.join(
        tables.documents(spark, data_dir).select("doc_id", "text"), "left"
    )
    return cross_entropy_difference(flagged_df, F.col("good"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using 4-word shingles."""
    return find_near_duplicates(
        tables.documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of five folds from training."""
    documents = tables.documents(spark, data_dir)
    held_out = in_fold(0, 5)
    model = train_toxicity_model(
        documents, tables.labels(spark, data_dir).where(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    documents = tables.documents(spark, data_dir)
    held_out = in_fold(2, 4)
    models = train_language_models(documents.where(~held_out))
    return identify_languages(documents, models).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )
