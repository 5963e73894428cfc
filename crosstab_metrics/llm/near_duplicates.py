"""Near-duplicate detection using banded MinHash LSH with star-graph candidate pairs.

1. Compute a sketch per document. Documents with identical shingle sets are represented by the one
   with the minimum id.
2. Compare each bucket member only with the bucket's minimum id. This forms a star graph, whose edge
   count is linear rather than quadratic in the bucket size. Verify edges on the full shingle sets.
3. A star misses pairs that are similar to each other but not to its centre. If the other members
   still span multiple components, use each member outside the largest as an additional centre.
   First prune members that share too few shingles with all other components combined. This
   eliminates, in linear time, the large buckets caused by templates and heavily edited copies.

The resulting components match those of an all-pairs comparison within each bucket. Comparisons run
in bounded-size tiles to distribute skewed buckets across tasks, and each tile emits only edges that
merge components. Only candidate texts are materialized and shuffled to tiles.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstab_metrics.llm.arrays import RaggedArray
from crosstab_metrics.llm.components import connected_components, relabel_nodes
from crosstab_metrics.llm.minhash import BandedHasher, fingerprint, shingle_sets
from crosstab_metrics.llm.rows import deduplicate_by_id, with_row_struct
from crosstab_metrics.llm.tasks import select_id_and_text, map_texts, with_text_columns
from crosstab_metrics.operators.joins import Lookup
from crosstab_metrics.sources.scratch import materialize

_SKETCH_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, buckets array<long>"

# Per-document overhead added to the shingle count when sizing tiles. A tile's cost can be quadratic
# in its member count, so this limits a chunk to about 100 documents, however short they are.
_DOCUMENT_WEIGHT = 2_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two documents match if the Jaccard similarity of their ``shingle_words``-word shingle sets is
    at least ``percent``. With the default bands, the false negative rate at exactly 80% similarity
    is 5 in a million. A tile compares two chunks of about ``chunk_shingles`` shingles each.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 6
    chunk_shingles: int = 200_000


def find_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the minimum id in the connected component; only that document is kept.

    Rows with a null id, null text or no words never match. Rows that share an id are deduplicated
    with ``deduplicate_by_id``. Other columns are ignored. Empty input produces an empty result.
    """
    return _find_duplicate_components(
        deduplicate_by_id(select_id_and_text(documents)), config
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row, with all input columns, per document kept by ``find_near_duplicates``."""
    documents = deduplicate_by_id(documents)
    duplicate_ids = (
        _find_duplicate_components(select_id_and_text(documents), config)
        .where("NOT kept")
        .select("doc_id")
    )
    return (
        Lookup(duplicate_ids, ["doc_id"])
        .join(with_row_struct(documents), "anti")
        .select("row.*")
    )


def _find_duplicate_components(
    documents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    sketches = _with_initial_component_id(
        materialize(_compute_sketches(documents, config), "sketches")
    )
    members = materialize(
        _find_shared_buckets(sketches.where("doc_id = component_id")), "buckets"
    )
    candidates = Lookup(members.select("doc_id").distinct(), ["doc_id"])
    texts = materialize(candidates.join(documents, "semi"), "candidates")

    edges = _verify_candidates(
        _build_initial_star_tiles(members, config), texts, config
    )
    components = Lookup(connected_components(edges), ["node"])
    non_centres = members.where("doc_id != centre").withColumn(
        "component", F.col("doc_id")
    )
    unresolved = _filter_multi_component_buckets(
        relabel_nodes(non_centres, "component", components)
    )
    unresolved = _filter_multi_component_buckets(
        _filter_link_candidates(unresolved, texts, config)
    )
    extra_edges = _verify_candidates(
        _build_remaining_star_tiles(unresolved, config), texts, config
    )
    components = Lookup(connected_components(edges.union(extra_edges)), ["node"])

    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    result = sketches.select("doc_id", "n_shingles", "component_id")
    return relabel_nodes(result, "component_id", components).select("*", is_kept)


def _compute_sketches(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = BandedHasher(config.bands, config.band_rows)
        for batch in batches:
            doc_shingles = shingle_sets(batch["text"], config.shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": list(map(len, doc_shingles)),
                    "fingerprint": list(map(fingerprint, doc_shingles)),
                    "buckets": list(map(hasher.buckets, doc_shingles)),
                }
            )

    return map_texts(documents, sketch_batches, _SKETCH_SCHEMA)


def _with_initial_component_id(sketches: DataFrame) -> DataFrame:
    """Initialize ``component_id`` to the minimum id among documents with the same shingle set."""
    is_matchable = F.expr("n_shingles > 0 AND doc_id IS NOT NULL")
    by_fingerprint = sketches.where(is_matchable).groupBy("fingerprint")
    stats = by_fingerprint.agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")
    )
    joined = Lookup(stats.where("copies > 1"), ["fingerprint"]).join(sketches, "left")
    return joined.withColumn(
        "component_id", F.coalesce(F.when(is_matchable, F.col("first")), "doc_id")
    )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, each with its bucket's ``centre``."""
    entries = sketches.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    id_ranges = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("centre"), F.max("doc_id").alias("last")
    )
    return Lookup(id_ranges.where("centre < last").drop("last"), ["bucket"]).join(
        entries
    )


def _build_initial_star_tiles(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build tiles that each contain a centre and one chunk of the members of all its buckets."""
    pairs = (
        members.where("doc_id != centre")
        .select("centre", "doc_id", "n_shingles")
        .distinct()
    )
    chunk_counts = pairs.groupBy("centre").agg(
        _chunk_count(F.sum(_document_weight()), config).alias("chunks")
    )
    chunked = Lookup(chunk_counts.where("chunks > 1"), ["centre"]).join(pairs, "left")
    tile_id = F.xxhash64(
        "centre", F.pmod(F.xxhash64("doc_id"), F.coalesce("chunks", F.lit(1)))
    )
    tile_members = chunked.select(
        tile_id.alias("tile"),
        "centre",
        F.explode(F.array("centre", "doc_id")).alias("doc_id"),
    )
    columns = ["tile", "doc_id", "doc_id AS component", "doc_id = centre AS is_centre"]
    return tile_members.selectExpr(*columns).distinct()


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that span multiple components.

    Adds each bucket's ``largest`` component, the total weight ``inside`` and ``outside`` that
    component, and the minimum shingle count of any member (``fewest``).
    """
    members = members.select("bucket", "doc_id", "n_shingles", "component")
    component_stats = members.groupBy("bucket", "component").agg(
        F.sum(_document_weight()).alias("weight"), F.min("n_shingles").alias("fewest")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max_by("component", "weight").alias("largest"),
        F.max("weight").alias("inside"),
        (F.sum("weight") - F.max("weight")).alias("outside"),
        F.min("fewest").alias("fewest"),
    )
    return Lookup(bucket_stats.where("outside > 0"), ["bucket"]).join(members)


def _filter_link_candidates(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep members that share enough shingles with other components to possibly match one."""

    def compute_shingles(texts: pa.Array) -> list[list[np.ndarray]]:
        return [
            [
                hashes.view(np.int64)
                for hashes in shingle_sets(texts, config.shingle_words)
            ]
        ]

    documents = members.select("doc_id", "component").distinct().join(texts, "doc_id")
    doc_shingles = materialize(
        with_text_columns(documents, "shingles array<long>", compute_shingles).drop(
            "text"
        ),
        "sets",
    )
    exploded = doc_shingles.select(
        "doc_id", "component", F.explode("shingles").alias("shingle")
    )
    shingle_flags = exploded.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("many")
    )
    shared = Lookup(shingle_flags.where("many").drop("many"), ["shingle"]).join(
        exploded, "semi"
    )
    shared_counts = shared.groupBy("doc_id").agg(F.count("*").alias("shared"))

    min_union_size = F.col("n_shingles") + F.greatest(
        F.col("fewest") - F.col("shared"), F.lit(0)
    )
    can_match = 100 * F.col("shared") >= config.percent * min_union_size
    return materialize(
        members.join(shared_counts, "doc_id").where(can_match), "buckets"
    )


def _build_remaining_star_tiles(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build tiles that compare members outside a bucket's largest component with all the others.

    Chunks outside the largest component are numbered first, and each of them is paired with every
    later chunk in the bucket to form a tile.
    """
    is_outside = F.col("component") != F.col("largest")
    outside_chunks, inside_chunks = (
        _chunk_count(F.col(side), config) for side in ("outside", "inside")
    )
    doc_hash = F.xxhash64("doc_id")
    chunk = F.when(is_outside, F.pmod(doc_hash, outside_chunks)).otherwise(
        outside_chunks + F.pmod(doc_hash, inside_chunks)
    )
    paired_chunks = F.sequence(
        F.lit(0),
        F.when(is_outside, outside_chunks + inside_chunks).otherwise(outside_chunks)
        - 1,
    )
    return (
        members.select(
            "*", chunk.alias("chunk"), F.explode(paired_chunks).alias("partner")
        )
        .where("chunk != partner")
        .selectExpr(
            "xxhash64(bucket, least(chunk, partner), greatest(chunk, partner)) AS tile",
            "doc_id",
            "component",
            "chunk < partner AS is_centre",
        )
    )


def _document_weight() -> Column:
    return F.col("n_shingles") + _DOCUMENT_WEIGHT


def _chunk_count(weight: Column, config: SimilarityConfig) -> Column:
    return F.ceil(weight / config.chunk_shingles)


class _TileMember(NamedTuple):
    tile: int
    component: int
    is_centre: bool
    shingles: np.ndarray


def _verify_candidates(
    tile_members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Verify each tile's candidate pairs and return the edges ``(a, b)`` between components."""

    def iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[_TileMember]:
        for batch in batches:
            columns = (
                batch[name].to_pylist() for name in ("tile", "component", "is_centre")
            )
            yield from map(
                _TileMember, *columns, shingle_sets(batch["text"], config.shingle_words)
            )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = []
        for _, tile in groupby(iter_members(batches), attrgetter("tile")):
            edges += _find_tile_links(list(tile), config.percent)
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
        )

    tiles = tile_members.join(texts, "doc_id").drop("doc_id").repartition("tile")
    return materialize(
        map_texts(tiles.sortWithinPartitions("tile"), find_edges, "a long, b long"),
        "links",
    )


def _find_tile_links(
    tile: Sequence[_TileMember], threshold_pct: int
) -> Iterator[tuple[int, int]]:
    """Compare each centre with all tile members and yield the edges that merge components."""
    sizes = np.array([len(member.shingles) for member in tile])
    encoded = pa.array(
        np.concatenate([member.shingles for member in tile])
    ).dictionary_encode()
    shingle_ids = RaggedArray.of_lengths(encoded.indices.to_numpy(), sizes)
    components = np.array([member.component for member in tile])

    def count_per_member(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            mask[shingle_ids.values], shingle_ids.offsets[:-1], dtype=np.int64
        )

    def is_new_match(overlap: np.ndarray, centre: int) -> np.ndarray:
        is_similar = 100 * overlap >= threshold_pct * (sizes + sizes[centre] - overlap)
        return is_similar & (components != components[centre])

    # Shingles unique to one member cannot be in an intersection. This bound prunes most centres.
    max_overlap = count_per_member(np.bincount(shingle_ids.values) > 1)
    for centre in (index for index, member in enumerate(tile) if member.is_centre):
        if is_new_match(np.minimum(max_overlap, max_overlap[centre]), centre).any():
            centre_mask = np.zeros(len(encoded.dictionary), bool)
            centre_mask[shingle_ids[centre]] = True
            matched = np.unique(
                components[is_new_match(count_per_member(centre_mask), centre)]
            )
            yield from ((components[centre], other) for other in matched)
            components[np.isin(components, matched)] = components[centre]
