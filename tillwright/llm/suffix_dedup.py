"""Exact substring deduplication using suffix arrays.

A suffix array over the whole corpus would not fit on one machine, so the work is partitioned by anchor.
The anchor (minimizer) of a ``min_bytes`` window is its smallest n-gram hash, so equal windows have equal
anchors. Consecutive windows with the same anchor form a segment. Segments with a unique anchor cannot
contain a duplicate and are never shuffled. The rest are grouped by anchor and deduplicated, and a suffix
array over each anchor's segments sorts equal windows next to each other.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.arrays import mix64, concat_ranges, find_runs, slice_by_weight
from tillwright.llm.batches import Columns, iter_rows, map_batches
from tillwright.llm.documents import utf8_text
from tillwright.llm.parcels import (
    PAYLOAD_SCHEMA,
    partition_records,
    map_buckets,
    serialize_records,
    read_bucket,
    make_records,
    deserialize_records,
)
from tillwright.llm.span_index import SpanIndex, reading_order_keys
from tillwright.llm.suffix_array import build_suffix_arrays

_ANCHORED_SPAN_DTYPE = np.dtype(
    [("key", "u8"), ("start", "i4"), ("length", "i4"), ("count", "i8")]
)
_REMOVAL_SCHEMA = "number long, start long, end long, source_rank long"
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_SEGMENTS_PER_BATCH = 50_000
_SEGMENTS_PER_ARRAY = 8
_SYMBOLS_PER_BATCH = 400_000


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, stretches_per_group: int = 10_000
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``min_bytes`` substring that also occurs earlier in the input.

    Earlier means a smaller id, or a smaller offset in the same document. Occurrences may overlap but
    never cross documents. Returns one row per document with ``doc_id``, ``n_bytes``, the removed
    ``spans``, the ``kept`` bytes (which may end mid-character) and the ``source_ids`` of earlier
    occurrences. Anchors with more than ``stretches_per_group`` segments are salted across tasks.

    Nothing is removed from null, empty or short texts, and long texts are searched in full. Rows with the
    same id and text count as one document. Texts sharing an id are ordered by SHA-256; null ids sort last.
    """
    index = SpanIndex(docs, F.length(utf8_text()) >= min_bytes)
    find_anchors_per_text = partial(map, partial(_find_anchors, min_bytes))
    anchored = index.shared_spans(
        find_anchors_per_text,
        _group_spans_by_text,
        "number long, size long, anchored binary",
    )
    emit_segments = partial(
        _emit_segments, min_bytes, stretches_per_group, index.buckets
    )
    segments = map_batches(index.texts(anchored), emit_segments, PAYLOAD_SCHEMA)
    return index.without(
        map_buckets(
            segments, index.buckets, partial(_find_repeats, min_bytes), _REMOVAL_SCHEMA
        )
    )


def _segment_dtype(min_bytes: int) -> np.dtype:
    """Return the dtype of a segment: ``length`` windows from ``start``, with bytes zeroed for known duplicates."""
    content_fields = [
        ("key", ">u8"),
        ("length", "i4"),
        ("bytes", "u1", (2 * min_bytes,)),
    ]
    location_fields = [("number", "i8"), ("rank", "i8"), ("start", "i4")]
    return np.dtype(
        [*content_fields, *location_fields, ("repeats", "u1"), ("source_rank", "i8")]
    )


def _rolling_reduce(combine: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        hashes = left * _HASH_MULTIPLIER
        hashes ^= hashes >> 29
        hashes += right
        return hashes

    return (
        _rolling_reduce(combine_hashes, data.astype(np.uint64), width)
        * _HASH_MULTIPLIER
    )


def _find_anchors(
    min_bytes: int, text: bytes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's anchor, start offset and window count (at most ``min_bytes``)."""
    ngram_size = 2 ** int(math.log2(max(1, min_bytes // 3)))
    hashes = _rolling_hashes(np.frombuffer(text, np.uint8), ngram_size)
    anchors = _rolling_reduce(np.minimum, hashes, min_bytes - ngram_size + 1)
    starts, lengths = find_runs(anchors)
    # In periodic text, a copy replaces the anchor as it leaves the window. Split there so it counts as repeated.
    (splits,) = (
        (hashes[: len(anchors) - 1] == anchors[1:]) & (anchors[:-1] == anchors[1:])
    ).nonzero()
    if len(splits):
        starts = np.union1d(
            starts, splits[find_runs(splits // ngram_size, anchors[splits])[0]] + 1
        )
        lengths = np.diff(starts, append=len(anchors))
    return anchors[starts], starts, lengths


def _group_spans_by_text(spans: np.ndarray) -> Iterator[Columns]:
    anchored = make_records(
        _ANCHORED_SPAN_DTYPE,
        len(spans),
        **{name: spans[name] for name in _ANCHORED_SPAN_DTYPE.names},
    )
    starts, sizes = find_runs(spans["number"])
    payloads = [
        serialize_records(anchored[start : start + size])
        for start, size in zip(starts, sizes)
    ]
    yield spans["number"][starts], sizes, payloads


def _emit_segments(
    min_bytes: int, per_group: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for chunk in slice_by_weight(batch["size"].to_numpy(), _SEGMENTS_PER_BATCH):
            rows = iter_rows(
                [batch[chunk].select(["number", "rank", "text", "anchored"])]
            )
            segments = _mark_duplicate_segments(
                np.concatenate(
                    [_build_segments(min_bytes, per_group, *row) for row in rows]
                )
            )
            # Known duplicates are only passed through, so they need not be partitioned by anchor.
            partition_keys = np.where(
                segments["repeats"],
                segments["number"].astype(np.uint64),
                segments["key"],
            )
            yield partition_records(segments, mix64(partition_keys) % buckets)


def _build_segments(
    min_bytes: int,
    per_group: int,
    text_number: int,
    rank: int,
    text: bytes,
    payload: bytes,
) -> np.ndarray:
    data, anchored = np.frombuffer(
        text + bytes(2 * min_bytes), np.uint8
    ), deserialize_records([payload], _ANCHORED_SPAN_DTYPE)
    if (is_hot := anchored["count"] > per_group).any():
        anchored = np.append(
            anchored[~is_hot],
            _salt_hot_anchors(
                anchored[is_hot], _rolling_hashes(data, min_bytes), per_group
            ),
        )
    fields = {name: anchored[name] for name in ("key", "start", "length")}
    in_segment = np.arange(2 * min_bytes) < anchored["length"][:, None] + (
        min_bytes - 1
    )
    content = sliding_window_view(data, 2 * min_bytes)[anchored["start"]] * in_segment
    return make_records(
        _segment_dtype(min_bytes),
        len(anchored),
        number=text_number,
        rank=rank,
        bytes=content,
        **fields,
    )


def _salt_hot_anchors(
    hot_spans: np.ndarray, window_hashes: np.ndarray, per_group: int
) -> np.ndarray:
    """Salt the windows of hot anchors by content hash, returning one covering span per input span and salt."""
    span_idx = np.repeat(np.arange(len(hot_spans)), hot_spans["length"])
    windows = concat_ranges(hot_spans["start"], hot_spans["length"])
    salts = (window_hashes[windows] >> 32) % (
        hot_spans["count"][span_idx] // per_group + 1
    ).astype(np.uint64)
    order = np.lexsort((salts, span_idx))
    starts, sizes = find_runs(span_idx[order], salts[order])
    first = order[starts]
    last = order[starts + sizes - 1]
    keys = hot_spans["key"][span_idx[first]] + salts[first]
    lengths = windows[last] - windows[first] + 1
    return make_records(
        _ANCHORED_SPAN_DTYPE, len(first), key=keys, start=windows[first], length=lengths
    )


def _mark_duplicate_segments(segments: np.ndarray) -> np.ndarray:
    """Sort segments by anchor, then reading order, and flag exact duplicates of an earlier segment."""
    segments = segments.take(
        np.lexsort((*reading_order_keys(segments), segments["key"]))
    )
    content_width = segments.dtype.fields["number"][1]
    contents = segments.getfield(np.dtype(f"V{content_width}"))
    _, first_idx, inverse = np.unique(contents, return_index=True, return_inverse=True)
    segments["repeats"] = is_duplicate = first_idx[inverse] != np.arange(len(segments))
    segments["source_rank"] = segments["rank"][first_idx[inverse]]
    segments["bytes"][is_duplicate] = segments["key"][is_duplicate] = 0
    return segments


def _find_repeats(min_bytes: int, bucket: pa.Table) -> Iterator[Columns]:
    received = read_bucket(bucket, _segment_dtype(min_bytes))
    marked = _mark_duplicate_segments(received.compress(received["repeats"] == 0))
    for segments in (received, marked):
        duplicates = segments.compress(segments["repeats"])
        ends = duplicates["start"] + duplicates["length"] + (min_bytes - 1)
        yield duplicates["number"], duplicates["start"], ends, duplicates["source_rank"]

    segments = marked.compress(marked["repeats"] == 0)
    members, sizes = _build_candidate_groups(segments, min_bytes)
    starts = sizes.cumsum() - sizes
    symbol_counts = np.add.reduceat(segments["length"][members] + min_bytes, starts)
    # Groups that are suffix-sorted in the same batch should have similar lengths.
    by_length = np.argsort(symbol_counts, kind="stable")
    for chunk in slice_by_weight(symbol_counts[by_length], _SYMBOLS_PER_BATCH):
        group_idx = by_length[chunk]
        yield _find_repeats_in_groups(
            segments.take(members[concat_ranges(starts[group_idx], sizes[group_idx])]),
            sizes[group_idx],
            min_bytes,
        )


def _build_candidate_groups(
    segments: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the member indices and sizes of the segment groups that each get a suffix array.

    A group normally holds all segments of one anchor. If the anchor has too many segments, or only one,
    each is instead paired with the earliest segment sharing one of its window hashes. A segment that is
    its own earliest match forms a singleton group.
    """
    _, sizes = find_runs(segments["key"])
    is_small_group = (sizes > 1) & (sizes <= _SEGMENTS_PER_ARRAY)
    (grouped,), (ungrouped,) = (
        is_small_group.repeat(sizes).nonzero(),
        (~is_small_group).repeat(sizes).nonzero(),
    )

    hashes = [np.zeros(0, np.uint64)]
    lengths = segments["length"][ungrouped]
    for chunk in slice_by_weight(lengths + min_bytes, _SYMBOLS_PER_BATCH // 10):
        rows = segments["bytes"][ungrouped[chunk]]
        windows = concat_ranges(np.arange(0, rows.size, rows.shape[1]), lengths[chunk])
        hashes.append(_rolling_hashes(rows.ravel(), min_bytes)[windows])
    segment_idx = ungrouped.repeat(lengths)
    keyed_hashes = np.concatenate(hashes) ^ segments["key"][segment_idx]
    _, first_idx, inverse = np.unique(
        keyed_hashes, return_index=True, return_inverse=True
    )
    (repeated,) = (first_idx[inverse] != np.arange(len(segment_idx))).nonzero()
    earlier, later = np.divmod(
        np.unique(
            segment_idx[first_idx[inverse[repeated]]] << 32 | segment_idx[repeated]
        ),
        2**32,
    )

    pairs = np.column_stack([earlier, later])[earlier < later]
    singletons = later[earlier == later]
    members = np.concatenate([grouped, pairs.ravel(), singletons])
    return members, np.concatenate(
        [sizes[is_small_group], np.full(len(pairs), 2), np.full(len(singletons), 1)]
    )


def _find_repeats_in_groups(
    segments: np.ndarray, group_sizes: np.ndarray, min_bytes: int
) -> Columns:
    """Build a suffix array per group and return spans covering all but the first occurrence of each window."""
    sizes = segments["length"].astype(np.int64) + min_bytes
    ends = sizes.cumsum()
    data = segments["bytes"][np.arange(2 * min_bytes) < sizes[:, None]]
    group_ends = ends[group_sizes.cumsum() - 1]
    symbols = data.astype(np.int16) + 2
    symbols[ends - 1] = 1
    symbols[group_ends - 1] = 0
    suffixes = build_suffix_arrays(symbols, group_ends)

    segment_idx = np.full(len(data), -1)
    segment_idx[concat_ranges(ends - sizes, segments["length"])] = np.arange(
        len(segments)
    ).repeat(segments["length"])
    windows = suffixes[segment_idx[suffixes] >= 0]
    contents = (
        sliding_window_view(data, min_bytes)[windows].view(f"V{min_bytes}").ravel()
    )
    starts, counts = find_runs(
        contents, np.arange(len(group_sizes)).repeat(group_sizes)[segment_idx[windows]]
    )
    first_occurrence = np.arange(len(data))
    first_occurrence[windows] = np.minimum.reduceat(windows, starts).repeat(counts)

    (repeated,) = (first_occurrence != np.arange(len(data))).nonzero()
    source_ranks = segments["rank"][segment_idx[first_occurrence[repeated]]]
    starts, counts = find_runs(repeated - np.arange(len(repeated)), source_ranks)
    run_segment_idx = segment_idx[repeated[starts]]
    offsets = (
        segments["start"][run_segment_idx]
        + repeated[starts]
        - (ends - sizes)[run_segment_idx]
    )
    return (
        segments["number"][run_segment_idx],
        offsets,
        offsets + counts + (min_bytes - 1),
        source_ranks[starts],
    )
