"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All
but the last preserve the document schema and keep ``n_chars`` in sync with the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstab_metrics.llm import tables
from crosstab_metrics.llm.mixing import mix_sources
from crosstab_metrics.llm.near_duplicates import drop_near_duplicates
from crosstab_metrics.llm.packing import pack_documents
from crosstab_metrics.llm.pii.detector import redact_personal_data, train_detector
from crosstab_metrics.llm.pii.examples import generate_synthetic_examples
from crosstab_metrics.llm.queries import STANDARD_MIX, standard_weights
from crosstab_metrics.llm.toxicity import drop_toxic, train_toxicity_model
from crosstab_metrics.sources.scratch import new_scratch_path, temporary_spools


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    model = train_toxicity_model(
        tables.documents(spark, sf_dir), tables.labels(spark, sf_dir)
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% similarity on 5-word shingles and keep the lowest id per cluster."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags such as ``[EMAIL]``."""
    return _with_char_count(
        redact_personal_data(docs, train_detector(generate_synthetic_examples(spark)))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents to match each source's share of the standard mix."""
    return _with_char_count(
        mix_sources(docs, standard_weights, STANDARD_MIX).documents()
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents, including repeats, and pack them into sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("pii", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed sequences.

    Each stage's output is written to shared storage as Parquet and read back, so that losing an
    executor does not recompute earlier stages and intermediate results can be inspected.
    """
    docs = tables.documents(spark, sf_dir)
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        with temporary_spools():
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
