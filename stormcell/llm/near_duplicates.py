"""Near-duplicate detection with MinHash LSH candidates, odd sketch filtering and exact Jaccard verification.

Documents with identical shingle sets are first collapsed into one vertex. Vertices that share a band form a
candidate group, keyed by their smallest vertex ID (``site``), and are linked in two passes:

1. Each member is compared with the group's key vertex. This takes linear time and resolves most of a large group.
2. Members that remain unmatched are compared with the rest of their group.

Both passes split each group into tiles of bounded size. A tile compares sketches, fetches texts only for the
remaining candidates, and returns a spanning forest of its verified edges rather than all matching pairs.

Edge cases: null or blank text has no shingles and matches nothing. Rows are matched on text alone, even if
``doc_id`` is null or duplicated, and a null ``doc_id`` sorts last. Rows with the same ``doc_id`` and text are
treated as one document. An empty table produces an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormcell.llm.arrays import split_batches, concat_ranges
from stormcell.llm.columns import doc_key, null_to_empty, packed, unpacked
from stormcell.llm.minhash import (
    SimilarityConfig,
    compute_minhash_samples,
    compute_odd_sketches,
)
from stormcell.operators.graph.components import connected_components
from stormcell.operators.joins import SkewAwareLookup
from stormcell.workspace import materialize, get_shuffle_partitions

BLOCK_VERTICES = 256
# A vertex takes one extra slot in a block per this many shingles, which also bounds the text size of a tile.
VERTEX_SHINGLES = 1024
TILE_KEYS = ("site", "low_block", "high_block")
TILE_MEMBER_COLUMNS = (*TILE_KEYS, "block", "vertex", "label")


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_vertices: int = BLOCK_VERTICES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component of similar texts, and ``kept`` is
    true if it equals the row's ``doc_id``. ``block_vertices`` controls the tile size and does not affect the result.
    """
    return _assign_groups(docs, config, block_vertices).selectExpr(
        "doc_key.doc_id",
        "n_shingles",
        "first_key.doc_id AS component_id",
        "doc_key.doc_id <=> first_key.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the full row with the smallest ``doc_id`` in each near-duplicate group."""
    duplicates = (
        _assign_groups(docs, config, BLOCK_VERTICES)
        .groupBy("doc_key", F.expr("doc_key = first_key").alias("is_first"))
        .count()
        .filter("count > 1 OR NOT is_first")
    )
    duplicates = SkewAwareLookup(duplicates, ["doc_key"], "surplus")
    rows = packed(docs, doc_key=doc_key())
    deduplicated = duplicates.join(rows, how="left_anti")
    if not duplicates.table.filter("is_first").isEmpty():
        representatives = (
            duplicates.join(rows).filter("is_first").dropDuplicates(["doc_key"])
        )
        deduplicated = deduplicated.unionByName(
            representatives.select(*deduplicated.columns)
        )
    return unpacked(deduplicated)


def _assign_groups(
    docs: DataFrame, config: SimilarityConfig, block_vertices: int
) -> DataFrame:
    """Return each row's ``doc_key``, ``n_shingles`` and the key of its group's representative (``first_key``)."""
    texts = docs.select(doc_key().alias("doc_key"), null_to_empty("text").alias("text"))
    signatures = materialize(
        _compute_signatures(texts, config).withColumn(
            "row_no", F.monotonically_increasing_id()
        ),
        "signed",
    )
    duplicate_sets = signatures.groupBy("set_digest").agg(
        F.min("row_no").alias("vertex"), F.count("*").alias("n_rows")
    )
    duplicate_sets = SkewAwareLookup(
        duplicate_sets.filter("n_rows > 1").drop("n_rows"), ["set_digest"], "copies"
    )
    rows = duplicate_sets.join(signatures, ["row_no"], "left").withColumn(
        "vertex", F.coalesce("vertex", "row_no")
    )
    vertices = rows.filter("vertex = row_no AND n_shingles > 0")

    members = materialize(_build_candidate_groups(vertices), "members")
    candidate_vertices = vertices.select(
        "vertex", "doc_key", "n_shingles", "sketch"
    ).join(members, "vertex", "left_semi")
    candidates = (
        SkewAwareLookup(
            candidate_vertices, ["doc_key"], "involved", "64 + length(sketch)"
        )
        .join(texts)
        .dropDuplicates(["vertex"])
    )
    candidates = materialize(
        candidates.drop("doc_key").withColumn("text", F.col("text").cast("binary")),
        "candidates",
    )
    edges = _SimilarityMatcher(candidates, config, block_vertices).links(members)

    components = connected_components(
        rows.select("row_no", "vertex", "doc_key", "n_shingles"), edges
    )
    components = materialize(components, "components")
    first_key = F.min(F.struct(F.col("doc_key.doc_id").isNull(), "doc_key"))["doc_key"]
    groups = components.groupBy("component").agg(
        first_key.alias("first_key"), F.count("*").alias("n_rows")
    )
    groups = SkewAwareLookup(groups.filter("n_rows > 1"), ["component"], "groups")
    return groups.join(components, ["row_no"], "left").withColumn(
        "first_key", F.coalesce("first_key", "doc_key")
    )


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute ``n_shingles``, the shingle set digest, the odd ``sketch`` and the LSH ``bands`` for each text."""

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = config.shingle_sets(batch["text"])
            samples = compute_minhash_samples(shingle_sets)
            yield pa.record_batch(
                {
                    "doc_key": batch["doc_key"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "set_digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in shingle_sets
                    ],
                    "sketch": [
                        sketch.tobytes() for sketch in compute_odd_sketches(samples)
                    ],
                    "bands": list(config.band_keys(samples)),
                }
            )

    key_type = texts.schema["doc_key"].dataType.simpleString()
    schema = f"doc_key {key_type}, n_shingles bigint, set_digest binary, sketch binary, bands array<bigint>"
    # Empty shingle sets must not match each other, so use the document key as their digest.
    fallback_digest = F.col("doc_key").cast("string").cast("binary")
    return texts.mapInArrow(compute_batch_signatures, schema).withColumn(
        "set_digest",
        F.when(F.col("n_shingles") > 0, F.col("set_digest")).otherwise(fallback_digest),
    )


def _build_candidate_groups(vertices: DataFrame) -> DataFrame:
    """Return ``(site, vertex)`` rows such that any two vertices sharing a band also share a candidate group."""
    vertex_bands = vertices.select("vertex", F.explode("bands").alias("band"))
    buckets = vertex_bands.groupBy("band").agg(
        F.min("vertex").alias("site"), F.count("*").alias("n_vertices")
    )
    shared_buckets = SkewAwareLookup(
        buckets.filter("n_vertices > 1").drop("n_vertices"), ["band"], "buckets", "40"
    )
    return (
        shared_buckets.join(vertex_bands, ["vertex"])
        .select("site", "vertex")
        .distinct()
    )


class _SimilarityMatcher:
    """Finds similarity edges among ``candidates`` (columns ``vertex``, ``n_shingles``, ``sketch`` and ``text``)."""

    def __init__(
        self, candidates: DataFrame, config: SimilarityConfig, block_vertices: int
    ) -> None:
        self._candidates = candidates
        self._likeness = config
        self._block_vertices = block_vertices

    def links(self, members: DataFrame) -> DataFrame:
        """Return verified edges (``src``, ``dst``) with the same connectivity as all matches within the groups."""
        star_edges = self._compare(
            members.selectExpr(
                "site", "vertex", "vertex AS label", "vertex = site AS is_apart"
            )
        )
        labels = star_edges.groupBy(F.expr("greatest(src, dst) AS vertex")).agg(
            F.expr("min(least(src, dst)) AS label")
        )
        labelled = members.filter("vertex != site").join(labels, "vertex", "left")
        labelled = materialize(
            labelled.withColumn("label", F.coalesce("label", "vertex")), "labelled"
        )
        unresolved = (
            labelled.groupBy("site", "label")
            .count()
            .groupBy("site")
            .agg(
                F.max_by("label", "count").alias("main_label"),
                F.count("*").alias("n_labels"),
            )
        )
        unresolved = SkewAwareLookup(
            unresolved.filter("n_labels > 1"), ["site"], "divided"
        ).join(labelled, ["vertex"])
        unresolved = unresolved.selectExpr(
            "site", "vertex", "label", "label != main_label AS is_apart"
        )
        return star_edges.union(self._compare(unresolved))

    def _compare(self, members: DataFrame) -> DataFrame:
        """Match members flagged ``is_apart`` against members of the same group that have a different ``label``."""
        config = self._likeness
        tiled = self._tiled(members.join(self._candidates.drop("text"), "vertex"))
        sketch_matches = _apply_per_tile(
            tiled,
            lambda rows: _Tile(rows, config).members_in_question(),
            TILE_MEMBER_COLUMNS,
        )
        with_texts = sketch_matches.join(self._candidates, "vertex")
        return materialize(
            _apply_per_tile(
                with_texts, lambda rows: _Tile(rows, config).forest(), ("src", "dst")
            ),
            "links",
        )

    def _tiled(self, members: DataFrame) -> DataFrame:
        """Replicate each member to its tiles. A tile pairs an ``is_apart`` block with any block in the same group."""
        members = materialize(members, "sketches")
        block_fraction = (
            1 + F.floor(F.col("n_shingles") / VERTEX_SHINGLES)
        ) / self._block_vertices
        block_counts = members.groupBy("site").agg(
            F.ceil(F.sum(F.when(F.col("is_apart"), block_fraction).otherwise(0))).alias(
                "n_apart"
            ),
            F.ceil(F.sum(F.when(F.col("is_apart"), 0).otherwise(block_fraction))).alias(
                "n_settled"
            ),
        )
        return (
            SkewAwareLookup(block_counts, ["site"], "blocks")
            .join(members, ["vertex"])
            .selectExpr(
                "*",
                "if(is_apart, pmod(xxhash64(vertex), n_apart), n_apart + pmod(xxhash64(vertex), n_settled)) AS block",
                "explode(sequence(0, n_apart - 1 + if(is_apart, n_settled, 0))) AS other",
            )
            .withColumns(
                {
                    "low_block": F.least("block", "other"),
                    "high_block": F.greatest("block", "other"),
                }
            )
            .select(*TILE_MEMBER_COLUMNS, "sketch")
        )


def _apply_per_tile(
    members: DataFrame,
    func: Callable[[list[dict]], list[dict]],
    columns: tuple[str, ...],
) -> DataFrame:
    """Apply ``func`` to each tile with multiple rows. Most tiles are tiny, so they are streamed in one sorted pass."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, pa.int64()) for name in columns])
        results = []
        chunks = (
            batch.slice(i, BLOCK_VERTICES)
            for batch in batches
            for i in range(0, len(batch), BLOCK_VERTICES)
        )
        for _, tile in groupby(
            (row for chunk in chunks for row in chunk.to_pylist()),
            itemgetter(*TILE_KEYS),
        ):
            if len(rows := list(tile)) > 1:
                results += func(rows)
            if len(results) >= BLOCK_VERTICES:
                yield pa.RecordBatch.from_pylist(results, schema)
                results = []
        yield pa.RecordBatch.from_pylist(results, schema)

    partitioned = members.repartition(
        get_shuffle_partitions(members.sparkSession), *TILE_KEYS
    ).sortWithinPartitions(*TILE_KEYS, "block")
    return partitioned.mapInArrow(
        process_partition, ", ".join(f"{name} bigint" for name in columns)
    )


class _Tile:
    """The members of one or two blocks, sorted by block. Members with the same label are already connected."""

    def __init__(self, rows: list[dict], config: SimilarityConfig) -> None:
        self._rows, self._likeness = rows, config
        self._labels = np.array([row["label"] for row in rows])
        self._sketches = np.frombuffer(
            b"".join(row["sketch"] for row in rows), np.uint64
        ).reshape(len(rows), -1)

    def _plausible(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each low-block member with the later, unconnected high-block members that pass the sketch filter."""
        n_low = sum(row["block"] == row["low_block"] for row in self._rows)
        high_start = sum(row["block"] != row["high_block"] for row in self._rows)
        for member in range(n_low):
            start = max(member + 1, high_start)
            candidates = start + np.flatnonzero(
                self._labels[start:] != self._labels[member]
            )
            if len(
                candidates := candidates[
                    self._likeness.is_plausible(
                        self._sketches[member], self._sketches[candidates]
                    )
                ]
            ):
                yield member, candidates

    def members_in_question(self) -> list[dict]:
        needs_verification = np.zeros(len(self._rows), bool)
        for member, candidates in self._plausible():
            needs_verification[member] = needs_verification[candidates] = True
        return [self._rows[member] for member in np.flatnonzero(needs_verification)]

    def forest(self) -> list[dict]:
        """Return a spanning forest with one edge per label merge, verified against the full shingle sets."""
        texts = pa.array([row["text"] for row in self._rows], pa.large_binary())
        shingle_sets = self._likeness.shingle_sets(texts.view(pa.large_string()))
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        starts = np.cumsum(sizes) - sizes
        distinct_shingles, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        member_mask = np.zeros(len(distinct_shingles), bool)
        edges = []
        for member, candidates in self._plausible():
            member_shingles = shingle_ids[
                starts[member] : starts[member] + sizes[member]
            ]
            lengths = sizes[candidates]
            member_mask[member_shingles] = True
            is_shared = member_mask[
                shingle_ids[concat_ranges(starts[candidates], lengths)]
            ]
            member_mask[member_shingles] = False
            intersection_size = np.add.reduceat(
                is_shared, np.cumsum(lengths) - lengths, dtype=np.int64
            )
            matches = candidates[
                self._likeness.is_met(
                    intersection_size, sizes[member] + lengths - intersection_size
                )
            ]
            merged_labels, first_indices = np.unique(
                self._labels[matches], return_index=True
            )
            self._labels[np.isin(self._labels, merged_labels)] = self._labels[member]
            edges += [
                {"src": self._rows[member]["vertex"], "dst": self._rows[i]["vertex"]}
                for i in matches[first_indices]
            ]
        return edges
