"""Exact substring deduplication: remove passages found in an earlier document, using sharded suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. Identical windows are adjacent in a suffix array, so it is
enough to route all copies of a window to the same shard:

1. A window's *anchor* (minimizer) is the minimum hash of its n-grams. It depends only on the window's content,
   and runs of consecutive windows share it. Anchor counts are pre-aggregated per block of documents.
2. An anchor that occurs once cannot be part of a duplicate. Every other anchor gets a routing key (``home``): the
   hash of one segment that contains it. The anchors of a duplicated passage usually share a routing key, so the
   passage is shuffled in one piece.
3. Each shard sorts the suffixes of its passages (see ``suffix_array``) and marks every window that matches a
   window from an earlier document.
4. Passages with a skewed anchor are salted across several shards. Windows that those shards leave unmarked are
   repartitioned by content hash and compared in a second pass.

Hashes are used only for routing; duplicates are detected by comparing bytes. Records are shuffled as packed
messages, with one row per sender and receiver.

Edge cases: a null text is treated as empty, and a null ``doc_id`` sorts last. Rows with the same ``doc_id`` are
not deduplicated against each other, and each produces an output row. Other columns are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormcell.llm.arrays import (
    GOLDEN,
    run_start_mask,
    hash_integers,
    find_sorted_indices,
    concat_ranges,
    find_runs,
)
from stormcell.llm.columns import null_to_empty
from stormcell.llm.suffix_array import SuffixSorter, sliding_byte_view
from stormcell.operators.joins import crowded_keys
from stormcell.operators.spans import explode_range
from stormcell.workspace import get_shuffle_partitions

MIN_BYTES = 50
PART_BYTES = 2 << 20
DUPLICATE_ROW_THRESHOLD = 512
SEGMENT_BYTES = 4096
STRIP_BYTES = 1 << 15
MAX_DOC_ID = np.iinfo(np.int64).max

MESSAGE_SCHEMA = "part bigint, sender bigint, records binary, content binary"
RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary, n_rows bigint"

# Per-block summary of an anchor: its minimum segment hash (``place``) and its occurrence count.
OCCURRENCE_DTYPE = np.dtype([("code", "u4"), ("place", "u4"), ("count", "u2")])
# Route for an anchor's passages: one of 2^salt_bits shards derived from its routing key (``home``).
ROUTE_DTYPE = np.dtype([("code", "u4"), ("home", "u4"), ("salt_bits", "u1")])
# Consecutive windows from one row. ``age`` is the row's doc_id, or MAX_DOC_ID if that is null.
PASSAGE_DTYPE = np.dtype(
    [
        ("age", "i8"),
        ("row_hash", "i8"),
        ("start", "i4"),
        ("n_windows", "i4"),
        ("is_salted", "?"),
    ]
)


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    part_bytes: int = PART_BYTES,
    crowd: int = DUPLICATE_ROW_THRESHOLD,
) -> DataFrame:
    """Remove from each UTF-8 ``text`` every window that also occurs in a document with a smaller ``doc_id``.

    Each output row has ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (zero-based, end-exclusive byte
    offsets), the ``kept`` bytes, and those bytes decoded as ``text``, with U+FFFD replacing any truncated character.

    ``part_bytes`` is the target amount of text per partition, and ``crowd`` is the skew threshold: the number of
    copies of a passage sent to one shard before salting. Neither affects the result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be 8 or more")
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        null_to_empty("text").cast("binary").alias("content"),
    )
    texts = texts.withColumn("row_hash", F.xxhash64("doc_id", "content"))
    row_stats = texts.groupBy("row_hash").agg(
        F.count("*").alias("n_rows"), F.max(F.length("content")).alias("n_bytes")
    )
    n_bytes, max_copies = row_stats.selectExpr(
        "coalesce(sum(n_rows * n_bytes), 0)", "coalesce(max(n_rows), 0)"
    ).first()
    texts = (
        _collapse_duplicate_rows(texts, crowd)
        if max_copies > crowd
        else texts.withColumn("n_rows", F.expr("1L"))
    )
    steps = _DedupSteps(
        min_bytes,
        max(get_shuffle_partitions(docs.sparkSession), n_bytes // part_bytes),
        crowd,
    )
    blocks = texts.withColumn("part", F.pmod("row_hash", F.lit(steps.n_parts)))

    routes = _apply_per_partition(
        _apply_per_partition(blocks, steps.list_anchors), steps.route_anchors
    )
    passages = _cogroup_with_texts(blocks, routes, steps.cut_passages, MESSAGE_SCHEMA)
    marked = _apply_per_partition(
        _apply_per_partition(passages, steps.mark_repeats), steps.mark_repeats
    )
    result = _cogroup_with_texts(blocks, marked, steps.cut_out, RESULT_SCHEMA)
    result = explode_range(
        result, "1L", "n_rows", "copy_no", shuffle=max_copies > crowd
    ).drop("n_rows", "copy_no")
    return result.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))


def _collapse_duplicate_rows(texts: DataFrame, crowd: int) -> DataFrame:
    """Collapse heavily duplicated rows into one, counted in ``n_rows``, since all copies hash to the same block."""
    skewed_keys = crowded_keys(texts, ["row_hash"], crowd)
    collapsed = (
        texts.join(skewed_keys, "row_hash")
        .groupBy(*texts.columns)
        .agg(F.count("*").alias("n_rows"))
    )
    return (
        texts.join(skewed_keys, "row_hash", "left_anti")
        .withColumn("n_rows", F.expr("1L"))
        .unionByName(collapsed)
    )


def _apply_per_partition(
    rows: DataFrame, step: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    def apply(table: pa.Table) -> pa.Table:
        return step(table)

    return rows.groupBy("part").applyInArrow(apply, MESSAGE_SCHEMA)


def _cogroup_with_texts(
    blocks: DataFrame,
    messages: DataFrame,
    step: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    def apply(texts: pa.Table, block_messages: pa.Table) -> pa.Table:
        return step(texts, block_messages)

    return (
        blocks.groupBy("part")
        .cogroup(messages.groupBy("part"))
        .applyInArrow(apply, schema)
    )


@dataclass(frozen=True)
class _DedupSteps:
    """Executor-side steps. Blocks, anchor buckets and shards are all numbered from 0 to ``n_parts`` - 1."""

    min_bytes: int
    n_parts: int
    crowd: int

    def list_anchors(self, texts: pa.Table) -> pa.Table:
        """Count each distinct anchor in a block and send the result to the anchor's bucket."""
        runs = _AnchorRuns(texts, self.min_bytes, self.n_parts)
        order = np.argsort(runs.anchors)
        group_starts, counts = find_runs(run_start_mask(runs.anchors[order]))
        anchors = runs.anchors[order[group_starts]]
        segment_hashes = np.minimum.reduceat(runs.places[order], group_starts)
        occurrences = _build_records(
            OCCURRENCE_DTYPE,
            anchors,
            segment_hashes,
            np.minimum(counts, np.iinfo(np.uint16).max),
        )
        return _pack_messages(texts, anchors >> 32, occurrences)

    def route_anchors(self, messages: pa.Table) -> pa.Table:
        """Send the routing key and salt bits of each repeated anchor back to the blocks that contain it."""
        occurrences, senders = _unpack_messages(messages, OCCURRENCE_DTYPE)
        order = np.argsort(occurrences["code"])
        occurrences = occurrences[order]
        senders = senders[order]
        group_starts, sizes = find_runs(run_start_mask(occurrences["code"]))
        counts = np.repeat(
            np.add.reduceat(occurrences["count"].astype(np.int64), group_starts), sizes
        )
        routing_keys = np.repeat(
            np.minimum.reduceat(occurrences["place"], group_starts), sizes
        )
        is_repeated = counts > 1
        salt_bits = np.ceil(np.log2(np.maximum(counts[is_repeated] / self.crowd, 1)))
        return _pack_messages(
            messages,
            senders[is_repeated],
            _build_records(
                ROUTE_DTYPE,
                occurrences["code"][is_repeated],
                routing_keys[is_repeated],
                salt_bits,
            ),
        )

    def cut_passages(self, texts: pa.Table, messages: pa.Table) -> pa.Table:
        """Merge consecutive windows with the same route into passages and send each to its target shard."""
        runs = _AnchorRuns(texts, self.min_bytes, self.n_parts)
        routes, buckets = _unpack_messages(messages, ROUTE_DTYPE)
        routed_anchors = buckets << 32 | routes["code"]
        order = np.argsort(routed_anchors)
        route_indices = find_sorted_indices(routed_anchors[order], runs.anchors)
        has_route = route_indices >= 0
        routes = routes[order[route_indices[has_route]]]
        rows = runs.rows[has_route]
        starts = runs.starts[has_route]
        n_windows = runs.n_windows[has_route]
        salts = runs.places[has_route] & (
            (1 << routes["salt_bits"].astype(np.int64)) - 1
        )
        shards = hash_integers(salts << 32 | routes["home"]) % self.n_parts
        is_salted = routes["salt_bits"] > 0

        n_skipped = starts - (np.cumsum(n_windows) - n_windows)
        group_starts = np.flatnonzero(
            run_start_mask(rows)
            | run_start_mask(n_skipped)
            | run_start_mask(shards)
            | run_start_mask(is_salted)
        )
        rows = rows[group_starts]
        starts = starts[group_starts]
        n_windows = np.add.reduceat(n_windows, group_starts)
        doc_ids, row_hashes = _get_row_keys(texts)
        passages = _build_records(
            PASSAGE_DTYPE,
            doc_ids[rows],
            row_hashes[rows],
            starts,
            n_windows,
            is_salted[group_starts],
        )
        return self._with_content(
            texts,
            shards[group_starts],
            passages,
            runs.data,
            runs.offsets[rows] + starts,
        )

    def mark_repeats(self, messages: pa.Table) -> pa.Table:
        """Send a shard's duplicate windows to their source blocks and repartition unresolved ones for a second pass.

        Messages with null content were resolved in the previous pass and are forwarded unchanged.
        """
        is_resolved = pc.is_null(messages["content"])
        pending = messages.filter(pc.invert(is_resolved))
        passages, _ = _unpack_messages(pending, PASSAGE_DTYPE)
        text = b"".join(pending["content"].to_pylist())
        passage_indices = np.repeat(np.arange(len(passages)), passages["n_windows"])
        starts = concat_ranges(passages["start"], passages["n_windows"])
        is_duplicate = np.repeat(
            passages["age"], passages["n_windows"]
        ) > _min_doc_id_per_window(text, passages, self.min_bytes)

        def slice_passages(
            first_windows: np.ndarray, n_windows: np.ndarray | int
        ) -> np.ndarray:
            sliced = passages[passage_indices[first_windows]]
            sliced["start"], sliced["n_windows"], sliced["is_salted"] = (
                starts[first_windows],
                n_windows,
                False,
            )
            return sliced

        group_starts, lengths = find_runs(
            run_start_mask(passage_indices) | run_start_mask(is_duplicate)
        )
        duplicates = slice_passages(group_starts, lengths)[is_duplicate[group_starts]]
        unresolved = np.flatnonzero(
            np.repeat(passages["is_salted"], passages["n_windows"]) & ~is_duplicate
        )
        positions = unresolved + passage_indices[unresolved] * (self.min_bytes - 1)
        shards = _hash_windows(text, positions, self.min_bytes) % self.n_parts
        resolved = _pack_messages(
            messages, duplicates["row_hash"] % self.n_parts, duplicates
        )
        second_pass = self._with_content(
            messages, shards, slice_passages(unresolved, 1), text, positions
        )
        return pa.concat_tables(
            [messages.filter(is_resolved).cast(resolved.schema), resolved, second_pass]
        )

    def cut_out(self, texts: pa.Table, messages: pa.Table) -> pa.Table:
        """Merge a block's duplicate windows into spans and remove those spans from its texts."""
        duplicates, _ = _unpack_messages(messages, PASSAGE_DTYPE)
        spans_by_row = defaultdict(list)
        for doc_id, row_hash, start, n_windows, _ in duplicates[
            np.argsort(duplicates["start"])
        ].tolist():
            spans, end = (
                spans_by_row[doc_id, row_hash],
                start + n_windows + self.min_bytes - 1,
            )
            if spans and start <= spans[-1]["end"]:
                spans[-1]["end"] = max(spans[-1]["end"], end)
            else:
                spans.append({"start": start, "end": end})
        removed_spans = [
            spans_by_row[row_key]
            for row_key in zip(*(values.tolist() for values in _get_row_keys(texts)))
        ]
        deduplicated = []
        for content, spans in zip(texts["content"].to_pylist(), removed_spans):
            bounds = [
                0,
                *(bound for span in spans for bound in span.values()),
                len(content),
            ]
            deduplicated.append(
                b"".join(
                    content[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "n_bytes": pc.binary_length(texts["content"]).cast(pa.int64()),
                "spans": pa.array(
                    removed_spans,
                    pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
                ),
                "kept": pa.array(deduplicated, pa.binary()),
                "n_rows": texts["n_rows"],
            }
        )

    def _with_content(
        self,
        source: pa.Table,
        shards: np.ndarray,
        passages: np.ndarray,
        data: bytes,
        positions: np.ndarray,
    ) -> pa.Table:
        """Pack ``passages`` into messages along with their bytes, which start at ``positions`` in ``data``."""
        order = np.argsort(shards, kind="stable")
        shards, passages = shards[order], passages[order]
        lengths = passages["n_windows"].astype(np.int64) + self.min_bytes - 1
        slices = map(
            slice, positions[order].tolist(), (positions[order] + lengths).tolist()
        )
        content = np.frombuffer(
            b"".join(data[byte_range] for byte_range in slices), np.uint8
        )
        payloads = _split(
            content, (np.cumsum(lengths) - lengths)[run_start_mask(shards)]
        )
        return (
            _pack_messages(source, shards, passages)
            .drop_columns("content")
            .append_column("content", payloads)
        )


class _AnchorRuns:
    """A block's windows, grouped into runs that share an anchor and start in the same segment of one text.

    An anchor stores its bucket in the upper 32 bits and its code within that bucket in the lower 32 bits.
    """

    def __init__(self, texts: pa.Table, min_bytes: int, n_buckets: int) -> None:
        self.data = b"".join(texts["content"].to_pylist())
        sizes = pc.binary_length(texts["content"]).to_numpy().astype(np.int64)
        self.offsets = np.cumsum(sizes) - sizes
        windows_per_text = np.maximum(sizes - min_bytes + 1, 0)

        is_boundary = np.zeros(len(self.data) + 1, bool)
        n_segments = -(-windows_per_text // SEGMENT_BYTES)
        is_boundary[
            np.repeat(self.offsets, n_segments)
            + SEGMENT_BYTES * concat_ranges(np.zeros_like(n_segments), n_segments)
        ] = True
        is_boundary[self.offsets + windows_per_text] = True
        min_hashes = [np.empty(0, np.uint64)]
        prev_hash = None
        n_positions = max(len(self.data) - min_bytes + 1, 0)
        for chunk_start in range(0, n_positions, STRIP_BYTES):
            chunk_hashes = _min_ngram_hashes(
                self.data[chunk_start : chunk_start + STRIP_BYTES + min_bytes - 1],
                min_bytes,
            )
            is_run_start = run_start_mask(chunk_hashes)
            is_run_start[0], prev_hash = chunk_hashes[0] != prev_hash, chunk_hashes[-1]
            is_boundary[chunk_start : chunk_start + len(chunk_hashes)] |= is_run_start
            min_hashes.append(
                chunk_hashes[is_boundary[chunk_start : chunk_start + len(chunk_hashes)]]
            )

        positions, n_windows = find_runs(is_boundary[:n_positions])
        rows = np.searchsorted(self.offsets, positions, "right") - 1
        starts = positions - self.offsets[rows]
        within_text = starts < windows_per_text[rows]
        self.rows = rows[within_text]
        self.starts = starts[within_text]
        self.n_windows = n_windows[within_text]
        hashes = hash_integers(np.concatenate(min_hashes)[within_text])
        self.anchors = (
            (hashes >> 32) % n_buckets << 32 | hashes.astype(np.uint32)
        ).astype(np.int64)
        self.places = hash_integers(
            texts["row_hash"].to_numpy()[self.rows] + self.starts // SEGMENT_BYTES
        ).astype(np.uint32)


def _min_ngram_hashes(data: bytes, min_bytes: int) -> np.ndarray:
    """Return each window's minimum n-gram hash, using n-grams of about two thirds of the window length."""
    ngram_bytes = max(min_bytes // 12, 1) * 8
    words = sliding_byte_view(data, "u8").copy()
    ngram_count = len(data) - ngram_bytes + 1
    hashes = np.zeros(ngram_count, np.uint64)
    for offset in range(0, ngram_bytes, 8):
        hashes ^= hashes >> 29
        hashes += words[offset : offset + ngram_count]
        hashes *= GOLDEN
    n_covered = 1
    ngrams_per_window = min_bytes - ngram_bytes + 1
    while n_covered < ngrams_per_window:
        step = min(n_covered, ngrams_per_window - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered = n_covered + step
    return hashes


def _hash_windows(text: bytes, positions: np.ndarray, min_bytes: int) -> np.ndarray:
    words = sliding_byte_view(text, "u8")
    hashes = np.zeros(len(positions), np.uint64)
    for offset in (*range(0, min_bytes - 8, 8), min_bytes - 8):
        hashes = hash_integers(hashes ^ words[positions + offset])
    return hashes


def _min_doc_id_per_window(
    text: bytes, passages: np.ndarray, min_bytes: int
) -> np.ndarray:
    """For each window of the ``passages`` concatenated in ``text``, return the minimum doc_id among its copies.

    Identical passages are deduplicated before building the suffix array.
    """
    lengths = passages["n_windows"].astype(np.int64) + min_bytes - 1
    encoded = _split(
        np.frombuffer(text, np.uint8), np.cumsum(lengths) - lengths
    ).dictionary_encode()
    dict_indices = encoded.indices.to_numpy()
    n_windows = pc.binary_length(encoded.dictionary).to_numpy() - min_bytes + 1
    doc_ids = np.full(len(n_windows), MAX_DOC_ID)
    first_windows = np.cumsum(n_windows) - n_windows
    np.minimum.at(doc_ids, dict_indices, passages["age"])
    suffixes = concat_ranges(
        first_windows + np.arange(len(n_windows)) * (min_bytes - 1), n_windows
    )
    order, is_group_start = _sort_windows(
        b"".join(encoded.dictionary.to_numpy(False)), suffixes, min_bytes
    )
    (group_starts, sizes), min_doc_ids = find_runs(is_group_start), np.empty(
        len(suffixes), np.int64
    )
    min_doc_ids[order] = np.repeat(
        np.minimum.reduceat(np.repeat(doc_ids, n_windows)[order], group_starts), sizes
    )
    return min_doc_ids[
        concat_ranges(first_windows[dict_indices], passages["n_windows"])
    ]


def _sort_windows(
    text: bytes, suffixes: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``suffixes`` and a mask marking the start of each group of identical windows."""
    windows = sliding_byte_view(text, f"S{min_bytes}")
    prev_window = None
    index_by_position = np.empty(len(text), np.int32)
    index_by_position[suffixes] = np.arange(len(suffixes))
    order = np.empty(len(suffixes), np.int64)
    is_group_start = np.empty(len(suffixes), bool)
    n_sorted = 0
    for bucket in filter(len, SuffixSorter(text).buckets(suffixes)):
        sorted_windows = windows[bucket]
        out_slice = slice(n_sorted, n_sorted + len(bucket))
        order[out_slice], is_group_start[out_slice] = index_by_position[
            bucket
        ], run_start_mask(sorted_windows)
        is_group_start[n_sorted], prev_window, n_sorted = (
            sorted_windows[0] != prev_window,
            sorted_windows[-1],
            out_slice.stop,
        )
    return order, is_group_start


def _get_row_keys(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return (
        texts["doc_id"].fill_null(MAX_DOC_ID).to_numpy(),
        texts["row_hash"].to_numpy(),
    )


def _build_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def _split(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``values`` into an Arrow binary array with one element beginning at each index in ``starts``."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _pack_messages(
    source: pa.Table, receivers: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Pack ``records`` into one row per receiver, with the partition of ``source`` as the sender."""
    order = np.argsort(receivers, kind="stable")
    group_starts = np.flatnonzero(run_start_mask(receivers[order]))
    return pa.table(
        {
            "part": receivers[order[group_starts]].astype(np.int64),
            "sender": np.full(len(group_starts), source["part"][0].as_py()),
            "records": _split(records[order], group_starts),
            "content": pa.nulls(len(group_starts), pa.binary()),
        }
    )


def _unpack_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return all records in ``messages`` and the sender of each record."""
    counts = pc.binary_length(messages["records"]).to_numpy() // dtype.itemsize
    records = np.frombuffer(b"".join(messages["records"].to_pylist()), dtype)
    return records, np.repeat(messages["sender"].to_numpy(), counts)
