"""End-to-end pipeline tests. The insults and personal data in the inputs are synthetic."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq

import corpus_pipeline
from tests.helpers import make_arrow_table
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    reference_token_ids,
    generate_text,
    split_on_whitespace,
)


def run_stages(
    spark, input_dir: Path, documents: list, labels: list
) -> dict[str, pd.DataFrame]:
    extended_rows = [(*row, "mine") for row in documents]
    pq.write_table(
        make_arrow_table(extended_rows, f"{DOCUMENTS_SCHEMA}, size string"),
        input_dir / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table(labels, "doc_id long, toxic int"), input_dir / "labels.parquet"
    )
    output_file = (
        corpus_pipeline.run(spark, str(input_dir))
        .inputFiles()[0]
        .removeprefix("file://")
    )
    stage_names = (name for name, _ in corpus_pipeline.STAGES)
    return {
        name: pd.read_parquet(Path(output_file).parents[1] / name)
        for name in stage_names
    }


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    texts = {
        n: generate_text(n, 80) + " you utter moron" * (n % 10 == 0)
        for n in range(100, 300)
    }
    texts |= {
        301: texts[101],
        302: texts[102].upper() + " indeed",
        303: "Mail me@example.com now",
    }
    documents = [
        (n, text, "en", "a", len(text)) for n, text in texts.items()
    ] + EDGE_CASE_ROWS
    labels = [(n, int(n % 10 == 0)) for n in range(100, 250)]
    stages = run_stages(spark, tmp_path, documents, labels)

    ids = {
        name: set(rows.doc_id.dropna())
        for name, rows in stages.items()
        if name != "packing"
    }
    input_ids = {row[0] for row in documents} - {None}
    assert input_ids - ids["toxicity"] == set(range(100, 300, 10))
    assert (
        ids["toxicity"] - ids["near_dedup"] == {301, 302}
        and ids["pii"] == ids["near_dedup"]
    )
    assert set(stages["pii"].text) - set(stages["near_dedup"].text) == {
        "Mail [EMAIL] now"
    }
    for name in ids:
        assert list(stages[name]) == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
            "size",
        ]

    mixed = stages["mixing"]
    mixing_input = stages["pii"].dropna(subset="doc_id")
    words_before, words_after = (
        sum(len(split_on_whitespace(text)) for text in rows.text)
        for rows in (mixing_input, mixed)
    )
    assert abs(words_after - 1.5 * words_before) < 2
    assert (mixed.n_chars == mixed.text.str.len()).all()
    packed_counts = Counter(
        token for tokens in stages["packing"].token_ids for token in tokens
    )
    assert packed_counts == Counter(
        token for tokens in reference_token_ids(mixed.text) for token in (*tokens, 0)
    )


def test_empty_input_produces_empty_stage_outputs(spark, tmp_path):
    assert all(rows.empty for rows in run_stages(spark, tmp_path, [], []).values())
