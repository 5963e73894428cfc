from __future__ import annotations

import zlib
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crosstab_metrics.llm.direct_codes import DirectCode, optimal_chunk_widths, encode
from crosstab_metrics.llm.queries import stored_tokens
from crosstab_metrics.llm.token_store import TokenStore, write_token_store
from crosstab_metrics.llm.tokenizing import TokenEncoder, get_vocabulary_path
from crosstab_metrics.llm.words import WordCache
from tests.helpers import assert_rows_equal, make_df, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    reference_token_ids,
    make_edge_case_documents_df,
    generate_text,
    read_sample_table,
)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_splitting_and_caching_preserve_token_ids(name, monkeypatch):
    monkeypatch.setattr(
        "crosstab_metrics.llm.tokenizing.WordCache", lambda: WordCache(20_000)
    )
    fragments = [
        *"ab s'.,!1 \n\t\r\x0b\x1c\x85\xa0  　éßà語😀",
        "  ",
        "'ll",
        "<|endoftext|>",
    ]
    rng = Random(3)
    encoder = TokenEncoder(get_vocabulary_path(name))
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(200)
        ]
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(texts))
        ] == reference_token_ids(texts, name)
    for texts in ([""], ["a"], ["", "\xa0 "]):
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(texts))
        ] == reference_token_ids(texts, name)


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**32 - 1)), st.integers(1, 200))
def test_direct_code_round_trips_by_index_and_in_bulk(base_values, repeats):
    values = np.array(base_values * repeats, np.uint32)
    words = encode(values)
    code = DirectCode(lambda offset, count: words[offset : offset + count])
    assert code.decode().tolist() == list(code) == values.tolist()


def test_skewed_sequence_compresses_and_lookup_reads_few_words():
    values = np.random.default_rng(1).zipf(1.3, 500_000) % 50_000
    words, read_sizes = encode(values), []

    def read_words(offset: int, count: int) -> np.ndarray:
        read_sizes.append(count)
        return words[offset : offset + count]

    code = DirectCode(read_words)
    index = int(values.argmax())
    read_sizes.clear()
    assert code[index] == values[index] and sum(read_sizes) <= 10 * len(
        optimal_chunk_widths(values)
    )
    assert len(optimal_chunk_widths(values)) > 1 and words.nbytes < 0.55 * 2 * len(
        values
    )


def test_stored_sample_corpus_matches_reference_tokenizer(spark, data_root):
    documents = read_sample_table(data_root, "documents", "sf0.001").sort_values(
        "doc_id"
    )
    ids = [
        np.array([*tokens, 0], "<u4") for tokens in reference_token_ids(documents.text)
    ]
    offsets = accumulate(map(len, ids), initial=0)
    expected = zip(documents.doc_id, offsets, map(len, ids), map(zlib.crc32, ids))
    assert_rows_equal(stored_tokens(spark, f"{data_root}/sf0.001"), expected)


def test_stores_all_edge_case_rows_in_order(spark, tmp_path):
    store = write_token_store(
        make_edge_case_documents_df(spark), str(tmp_path / "a b%"), end_id=50256
    )
    sorted_rows = sorted(EDGE_CASE_ROWS, key=lambda row: (row[0] is not None, row[0]))
    actual = collect_rows(store.documents().orderBy("start"))
    assert [row[0] for row in actual] == [row[0] for row in sorted_rows]
    expected = [
        [*ids, 50256] for ids in reference_token_ids(row[1] for row in sorted_rows)
    ]
    assert [np.frombuffer(row[3], "<u4").tolist() for row in actual] == expected
    with pytest.raises(FileExistsError):
        write_token_store(make_edge_case_documents_df(spark), str(tmp_path / "a b%"))


def test_position_lookup_across_multiple_files(
    spark, tmp_path, tiny_limits, monkeypatch
):
    monkeypatch.setattr("crosstab_metrics.llm.tasks.SLICE_BYTES", 500)
    texts = [generate_text(seed, seed) for seed in range(60)]
    write_token_store(make_documents_df(spark, texts), str(tmp_path), file_tokens=300)
    store = TokenStore(spark, str(tmp_path))
    stream = [token for ids in reference_token_ids(texts) for token in (*ids, 0)]
    positions_df = make_df(
        spark, [(None,), (5,), *zip(range(-3, len(stream) + 3))], "position int"
    )
    assert store.manifest.count() > 5
    assert_rows_equal(store.tokens_at(positions_df), enumerate(stream))


def test_empty_input_produces_empty_store(spark, tmp_path):
    assert (
        write_token_store(make_documents_df(spark, []), str(tmp_path))
        .documents()
        .collect()
        == []
    )
