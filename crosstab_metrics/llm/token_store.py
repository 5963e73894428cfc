"""Store a corpus as a single token id stream, in compact binary files that support random access.

A store is a folder of ``.dac`` files and a Parquet table ``manifest``, which lists each ``file``
with its ``n_tokens`` and its ``start`` offset in the stream. A file consists of little-endian
64-bit words::

    "TOKENDAC"; document count; count of documents with a null id (stored first)
    the id of each document; the token count of each document
    the token ids of all documents, as a directly addressable code

Files are committed by atomic rename and the manifest is written last, so task retries are safe and
an interrupted run leaves nothing that can be mistaken for a complete store.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstab_metrics.llm.arrays import RaggedArray, bounded_slices
from crosstab_metrics.llm.direct_codes import WORD_DTYPE, DirectCode, encode
from crosstab_metrics.llm.rows import MAX_TASKS, with_offsets
from crosstab_metrics.llm.tasks import (
    SLICE_BYTES,
    BroadcastModel,
    batch_by_size,
    select_id_and_text,
    map_texts,
)
from crosstab_metrics.llm.tokenizing import TokenEncoder
from crosstab_metrics.sources.folder import Folder
from crosstab_metrics.sources.scratch import materialize

_MAGIC = int.from_bytes(b"TOKENDAC", "little")
_HEADER_WORDS = 3
_MANIFEST_SCHEMA = "file string, n_tokens long, start long"

# Positions are matched to files by an equi-join on stream chunks of this size.
_TOKENS_PER_CHUNK = 2**18


def write_token_store(
    documents: DataFrame,
    path: str,
    *,
    tokenizer: str | None = None,
    end_id: int = 0,
    file_tokens: int = 2**23,
) -> TokenStore:
    """Tokenize each row's text, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    ``path`` must be accessible to PyArrow on every executor and must not already contain a store.
    A new file is started after ``file_tokens`` tokens; documents are never split across files.

    A null or empty text produces only the end id. Rows with a null id come first. Rows with
    duplicate ids are all stored, in a deterministic order. Other columns are ignored. Empty input
    produces an empty store.
    """
    spark = documents.sparkSession
    if Folder(spark, f"{path}/manifest").names():
        raise FileExistsError(f"{path} already holds a token store")
    folder = Folder(spark, path).uri
    run_id = uuid.uuid4().hex[:8]
    encoder = BroadcastModel(spark, TokenEncoder(tokenizer))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            (batch["doc_id"], encoder.get().encode(batch["text"]).ended_with(end_id))
            for batch in batches
        )
        file_batches = batch_by_size(
            encoded, lambda part: len(part[1].values), file_tokens
        )
        for file_index, parts in enumerate(file_batches):
            name = f"tokens-{run_id}-{TaskContext.get().partitionId():08d}-{file_index:06d}.dac"
            doc_ids, tokens = zip(*parts)
            tokens = RaggedArray.concat(tokens)
            _write_file(folder, name, pa.concat_arrays(doc_ids), tokens)
            yield pa.record_batch({"file": [name], "n_tokens": [len(tokens.values)]})

    # Including the input partition id lets range partitioning spread even exact duplicate rows.
    texts_df = select_id_and_text(documents, F.spark_partition_id().alias("origin"))
    sort_keys = ["doc_id", F.xxhash64("text"), "origin"]
    sorted_df = (
        texts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )
    files_df = materialize(
        map_texts(sorted_df, write_files, "file string, n_tokens long"), "token-files"
    )
    manifest = with_offsets(files_df, [], ["file"], "n_tokens", "start")
    manifest.hint("rebalance").write.mode("append").parquet(f"{path}/manifest")
    return TokenStore(spark, path)


class TokenStore:
    """Reader for a store written to ``path`` by ``write_token_store``."""

    def __init__(self, spark: SparkSession, path: str):
        self.manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
        self._folder = Folder(spark, path).uri

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` offset, ``n_tokens`` and ``token_ids``.

        Token ids are little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer``.
        """
        folder = self._folder

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with open_token_file(folder, entry["file"]) as file:
                    doc_ids, lengths = file.documents()
                    tokens = RaggedArray.of_lengths(file.tokens.decode(), lengths)
                starts = entry["start"] + tokens.offsets[:-1]
                column_names = ["doc_id", "start", "n_tokens", "token_ids"]
                batch = pa.record_batch(
                    [doc_ids, starts, lengths, tokens.to_binary()], column_names
                )
                yield from (
                    batch[row_slice]
                    for row_slice in bounded_slices(4 * lengths, SLICE_BYTES)
                )

        files_df = self.manifest.repartition(
            min(max(1, self.manifest.count()), MAX_TASKS)
        )
        schema = "doc_id long, start long, n_tokens long, token_ids binary"
        return files_df.mapInArrow(read_files, schema)

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return the ``token_id`` at each distinct ``position``, skipping any out of range."""
        folder = self._folder

        def look_up_tokens(group: pa.Table) -> pa.Table:
            offsets = group["position"].to_numpy() - group["start"].to_numpy()
            with open_token_file(folder, group["file"][0].as_py()) as file:
                token_ids = [file.tokens[offset] for offset in offsets.tolist()]
            return pa.table({"position": group["position"], "token_id": token_ids})

        chunks_expr = f"sequence(start div {_TOKENS_PER_CHUNK}, (start + n_tokens - 1) div {_TOKENS_PER_CHUNK})"
        return (
            positions.select(F.col("position").cast("long"))
            .distinct()
            .withColumn("stretch", F.expr(f"position div {_TOKENS_PER_CHUNK}"))
            .join(
                self.manifest.withColumn("stretch", F.explode(F.expr(chunks_expr))),
                "stretch",
            )
            .where("position >= start AND position < start + n_tokens")
            .groupBy("stretch", "file")
            .applyInArrow(look_up_tokens, "position long, token_id long")
        )


class TokenFile:
    """An open token file. ``tokens[i]`` reads a single id; no Spark session is required."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        magic, self._documents, self._unnamed = self._words(0, _HEADER_WORDS).tolist()
        if magic != _MAGIC:
            raise ValueError("Not a token file")
        code_offset = _HEADER_WORDS + 2 * self._documents
        self.tokens = DirectCode(
            lambda start, count: self._words(code_offset + start, count)
        )

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the id and token count of each document."""
        doc_ids, lengths = (
            self._words(_HEADER_WORDS, 2 * self._documents).view("<i8").reshape(2, -1)
        )
        return pa.array(doc_ids, mask=np.arange(len(doc_ids)) < self._unnamed), lengths

    def _words(self, start: int, count: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(8 * count, 8 * start), WORD_DTYPE, count
        )


@contextmanager
def open_token_file(folder: str, name: str) -> Iterator[TokenFile]:
    """Open a token file in ``folder``, which must be a URI including the scheme."""
    fs, root = _resolve_file_system(folder)
    with fs.open_input_file(f"{root}/{name}") as file:
        yield TokenFile(file)


def _write_file(folder: str, name: str, doc_ids: pa.Array, tokens: RaggedArray) -> None:
    fs, root = _resolve_file_system(folder)
    fs.create_dir(root)
    temp_path = f"{root}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as file:
        file.write(np.array([_MAGIC, len(doc_ids), doc_ids.null_count], WORD_DTYPE))
        file.write(
            np.concatenate(
                [doc_ids.fill_null(0).to_numpy(), tokens.lengths], dtype="<i8"
            )
        )
        file.write(encode(tokens.values))
    fs.move(temp_path, f"{root}/{name}")


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder, safe=":/@"))
