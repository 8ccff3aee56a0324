"""Find and remove near-duplicate passages using compact windows.

Based on Peng, Wang and Deng, "Near-duplicate sequence search" (2023).

Tokens are word shingles. For a given hash function, each node of the Cartesian tree over the shingle hashes
represents all subsequences that have it as their min-hash. This is a compact window. Only nodes wide enough
to hold a passage are visited, about one per half passage length.

In a large corpus most shingles repeat by chance, so a single min-hash is a weak signal. The windows of two
hash functions are therefore intersected into windows that share a signature, and each of these is joined to
the earliest window with that signature. Where enough of the colliding intervals overlap, the passage becomes
a candidate and is verified against each of those earlier occurrences by the exact Jaccard similarity of
their shingles.

For a run (``min_words`` consecutive words), the earliest occurrences of its signatures may all be false
positives, with the true match somewhere in between. Both runs are then ambiguous (the ``crowded`` column):
enough of their signatures have an earlier occurrence and at least one other. Segments of ambiguous runs (the
``stretches`` column) go through an exact similarity join, which compares each run not yet marked for removal
with all the others. A match is therefore found no matter how many false positives precede it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwright.llm.arrays import (
    merge_intervals,
    mix64,
    concat_ranges,
    find_runs,
    slice_by_weight,
)
from tillwright.llm.batches import (
    Columns,
    iter_rows,
    map_batches,
    apply_scalar_udf,
    limit_batch_bytes,
)
from tillwright.llm.documents import text_or_empty
from tillwright.llm.run_join import (
    RUN_FEATURES_SCHEMA,
    compute_run_features,
    find_earlier_matches,
)
from tillwright.llm.span_index import SpanIndex, Spans, rank_to_id
from tillwright.operators.skew import salted_join
from tillwright.workspace import materialize

# Odd, so it is invertible and positions can be recovered. It breaks hash ties evenly, keeping the trees shallow.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)
_LOW_32_MASK = 2**32 - 1
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_POSITION_STRIDE = 0x9E3779B97F4A7C15
# Align source excerpt boundaries to a grid so that many candidates can share one excerpt.
_GRID_WORDS = 32
_CANDIDATES_PER_SALT = 1000
_WINDOWS_PER_BATCH = 4096
_RUNS_PER_SEGMENT = 1024
# Short texts are processed in batches small enough for their hashes to stay in the CPU cache.
_BYTES_PER_BATCH = 48 << 10
_CANDIDATE_SCHEMA = (
    "number long, first long, stop long, source_number long, source_first long, source_stop long, count long, "
    "crowded array<int>"
)
_EXCERPTS_TYPE = "array<struct<rank: long, offset: long, bytes: binary>>"
_PASSAGES_TYPE = "array<struct<source_rank: long, start: long, end: long, source_start: long, source_end: long, similarity: double>>"
_VERIFICATION_TYPE = f"struct<passages: {_PASSAGES_TYPE}, verbatim: array<long>>"
_SEGMENTS_TYPE = (
    "array<struct<word: long, offset: long, bytes: binary, is_cut: binary>>"
)
_REPEATED_SHINGLE_SCHEMA = "stretch long, places array<int>, counts array<long>"
_RUN_SCHEMA = (
    f"number long, word long, stretch long, asks boolean, {RUN_FEATURES_SCHEMA}"
)


@dataclass(frozen=True)
class MatchConfig:
    """Matching settings. Runs of ``min_words`` words match if their shingle sets reach this Jaccard ``similarity``.

    Each run has ``signatures`` signatures of ``signature_hashes`` min-hashes each, and is a candidate if at least
    ``min_signatures`` of them occur earlier. Exact duplicates are always found. With the defaults, 99% of runs
    right at the similarity threshold become candidates, and most of the rest are verified along with a neighbour.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    signatures: int = 7
    signature_hashes: int = 2
    min_signatures: int = 2

    @property
    def width(self) -> int:
        """The number of shingles in a run."""
        return self.min_words - self.shingle_words + 1


def find_repeated_passages(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find near-duplicates of passages that occur in a document with a smaller id or earlier in the same document.

    Each row has ``doc_id`` and the UTF-8 byte offsets ``start`` and ``end``, the same fields for the source, and
    the ``similarity`` of the passage's best-matching run. A frequently repeated passage is paired with only one
    earlier occurrence, usually the first. A full copy of a text is paired with the first document that has it.
    """
    index = _index(docs, matching)
    full_span = {
        "start": F.lit(0),
        "end": F.col("n_bytes"),
        "source_start": F.lit(0),
        "source_end": F.col("n_bytes"),
    }
    exact_duplicates = index.later_copies().withColumns(
        full_span | {"similarity": F.lit(1.0)}
    )
    target_cols = rank_to_id("rank").alias("doc_id"), "start", "end"
    source_cols = (
        rank_to_id("source_rank").alias("source_id"),
        "source_start",
        "source_end",
    )
    passages = _find_verified_passages(index, matching).select(
        "number", "rank", F.inline("passages")
    )
    matches = _merge_overlapping_passages(passages).unionByName(
        exact_duplicates, allowMissingColumns=True
    )
    return matches.select(*target_cols, *source_cols, "similarity")


def remove_repeated_passages(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Remove the passages found by ``find_repeated_passages``, keeping the first occurrence of each.

    Returns one row per document with ``doc_id``, ``n_bytes``, the removed ``spans``, the remaining ``text``
    and the ``source_ids``. Words are split on ASCII whitespace and compared ignoring ASCII case.

    Null texts become empty. Nothing is removed from empty or short texts, and long texts are searched in full.
    Rows with the same id and text count as one document. Different texts with the same id are ordered by their
    SHA-256, and null ids sort last.
    """
    index = _index(docs, matching)
    deduped = index.without_listed(_find_verified_passages(index, matching), "passages")
    return deduped.select(
        "doc_id",
        "n_bytes",
        "spans",
        F.col("kept").cast("string").alias("text"),
        "source_ids",
    )


def hash_shingles(texts: list[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return, for each text, the hash of every shingle of ``shingle_words`` consecutive words."""
    joined = b" ".join(texts).lower()
    starts, ends = _word_bounds(joined)
    shingles = word_hashes = _hash_byte_ranges(joined, starts, ends)
    for shift in range(1, shingle_words):
        shingles = shingles[:-1] * _HASH_MULTIPLIER + word_hashes[shift:]
    stops = starts.searchsorted(np.cumsum([len(text) + 1 for text in texts])).tolist()
    return [
        shingles[first : max(stop - shingle_words + 1, 0)]
        for first, stop in zip([0, *stops], stops)
    ]


def compact_windows(
    hashes: np.ndarray, width: int, sizes: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Find the Cartesian tree nodes that span at least ``width`` tokens in each row of ``hashes``.

    Returns each node's hash and the flat start index of the first run of ``width`` tokens that has it as its
    minimum. It remains the minimum until the next node's start. The trees are traversed level by level.
    If ``sizes`` is given, each row holds concatenated texts of those lengths, with a separate tree per text.
    """
    num_rows, size = hashes.shape
    sizes = np.array([size]) if sizes is None else sizes
    positions = concat_ranges(np.zeros_like(sizes), sizes)
    tagged = np.append(
        (hashes & (_LOW_32_MASK << 32))
        | (positions.view(np.uint64) * _HASH_MULTIPLIER & _LOW_32_MASK),
        np.uint64(0),
    )
    bounds = np.append(0, np.tile(sizes, num_rows).cumsum())
    # List the nodes from right to left so that ``reduceat`` does no work on the gaps between them.
    nodes = sliding_window_view(bounds, 2)[::-1]
    levels = []
    while len(nodes):
        pivots = (
            np.minimum.reduceat(tagged, nodes.ravel())[::2] * _HASH_MULTIPLIER_INVERSE
            & _LOW_32_MASK
        ).view(np.int64)
        pivots += nodes[:, 0] - positions[nodes[:, 0] % size]
        child_bounds = np.column_stack([pivots + 1, nodes[:, ::-1], pivots])
        levels.append(child_bounds)
        nodes = child_bounds.reshape(-1, 2)
        nodes = nodes.compress(nodes[:, 1] - nodes[:, 0] >= width, axis=0)
    *_, starts, pivots = np.concatenate(levels).T
    # A node further to the right also becomes the minimum later, so both arrays sort into the same order.
    return hashes.take(np.sort(pivots)), np.sort(np.maximum(starts, pivots - width + 1))


def _index(docs: DataFrame, matching: MatchConfig) -> SpanIndex:
    return SpanIndex(
        docs,
        text_or_empty().rlike(rf"\A\s*+(?:\S++\s++){{{matching.min_words - 1}}}\S"),
    )


def _find_verified_passages(index: SpanIndex, matching: MatchConfig) -> DataFrame:
    """Return each text with its duplicate ``passages``. Only texts with ambiguous segments need a second pass."""
    with limit_batch_bytes(index.spark):
        texts = materialize(_match_earliest_occurrences(index, matching), bulky=True)
        segments = texts.select("number", "rank", F.inline("stretches"))
        later = _match_later_occurrences(
            index,
            segments.withColumn("stretch", F.xxhash64("number", "word")),
            matching,
        )
    is_ambiguous = F.size("stretches") > 0
    all_passages = F.concat("passages", F.coalesce("later", F.array()))
    ambiguous = (
        texts.filter(is_ambiguous)
        .join(later, "number", "left")
        .select("number", "rank", "text", all_passages)
    )
    return (
        texts.filter(~is_ambiguous)
        .select("number", "rank", "text", "passages")
        .union(ambiguous)
    )


def _match_earliest_occurrences(index: SpanIndex, matching: MatchConfig) -> DataFrame:
    """Return each text with its verified ``passages``, if it has candidates, and its ambiguous segments."""
    # Candidates identify texts by number only, so zero out the ranks to keep them out of the largest shuffle.
    unranked = index.texts().withColumn("rank", F.lit(0))
    window_fn = partial(_iter_signature_windows, matching)
    candidates = index.shared_spans(
        window_fn, partial(_join_intervals, matching), _CANDIDATE_SCHEMA, unranked
    )
    num_salts = F.least(
        F.ceil(F.col("count") / _CANDIDATES_PER_SALT), F.lit(index.buckets)
    )
    candidates = candidates.withColumn(
        "salt", F.pmod(F.xxhash64("number"), num_salts)
    ).drop("count")

    source_keys = ["source_number", "source_first", "source_stop", "salt"]
    sources = _with_excerpts(
        index, candidates.select(source_keys).toDF("number", "first", "stop", "salt")
    )
    pairs = _with_excerpts(index, candidates).join(
        sources.toDF(*source_keys, "source"), source_keys
    )
    lead = F.when(
        F.col("number") == F.col("source_number"),
        F.col("first") - F.col("source_first"),
    )
    result = apply_scalar_udf(
        partial(_verify_excerpt, matching),
        _VERIFICATION_TYPE,
        F.col("excerpt"),
        F.col("source"),
        lead,
        F.col("first"),
    )
    verified = pairs.select("number", "crowded", result.alias("verdict")).select(
        "number", "crowded", "verdict.*"
    )
    agg_exprs = [
        F.flatten(F.collect_list(name)).alias(name)
        for name in ("passages", "crowded", "verbatim")
    ]
    text = F.when(F.size("crowded") > 0, F.col("text"))
    bounds = map(F.col, ["crowded", "verbatim", "passages.start", "passages.end"])
    segments = apply_scalar_udf(
        partial(_extract_ambiguous_segments, matching), _SEGMENTS_TYPE, text, *bounds
    ).alias("stretches")
    texts = index.texts(verified.groupBy("number").agg(*agg_exprs), "left")
    return texts.select("number", "rank", "text", "passages", segments)


def _match_later_occurrences(
    index: SpanIndex, segments: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return, per text ``number``, the remaining passages that match a ``later`` occurrence of a signature."""
    texts = segments.select(
        F.col("stretch").alias("number"),
        F.lit(0).alias("rank"),
        F.col("bytes").alias("text"),
    )
    repeated = index.shared_spans(
        partial(_iter_shingle_spans, matching),
        partial(_find_repeated_shingles, matching),
        _REPEATED_SHINGLE_SCHEMA,
        texts,
    )
    with_counts = segments.join(repeated, "stretch")
    with_counts = with_counts.select(
        "number", "word", "stretch", "bytes", "is_cut", "places", "counts"
    )
    run_features = map_batches(
        with_counts, partial(_emit_candidate_runs, matching), _RUN_SCHEMA
    )
    position_cols = ["number", "word", "stretch"]
    runs = materialize(
        run_features.withColumn("place", F.struct(*position_cols)).drop(*position_cols),
        bulky=True,
    )
    matches = find_earlier_matches(runs, matching.similarity, matching.min_words)

    word_offsets = F.collect_list(F.array("place.word", "twin.word")).alias("words")
    pairs = materialize(
        matches.groupBy(
            "place.stretch", F.col("twin.stretch").alias("source_stretch")
        ).agg(word_offsets)
    )
    excerpt = F.struct("rank", "word", "offset", "bytes", "is_cut")
    sources = segments.select(
        F.col("stretch").alias("source_stretch"), excerpt.alias("source")
    )
    pairs = salted_join(pairs, sources, ["source_stretch"], spread_by=["stretch"])
    pairs = pairs.join(
        segments.select("stretch", "number", excerpt.alias("excerpt")), "stretch"
    )
    passages = apply_scalar_udf(
        partial(_matches_to_passages, matching),
        _PASSAGES_TYPE,
        *map(F.col, ["excerpt", "source", "words"]),
    )
    pair_passages = pairs.select("number", passages.alias("passages"))
    return pair_passages.groupBy("number").agg(
        F.flatten(F.collect_list("passages")).alias("later")
    )


def _merge_overlapping_passages(passages: DataFrame) -> DataFrame:
    """Merge passages that overlap both in their own text and in their source."""
    pair_keys = ["number", "rank", "source_rank"]
    window_spec = Window.partitionBy(*pair_keys).orderBy(
        "start", "source_start", "end", "source_end"
    )
    previous = {
        name: F.lag(name).over(window_spec)
        for name in ("end", "source_start", "source_end")
    }
    overlaps_in_source = F.col("source_start").between(
        previous["source_start"], previous["source_end"]
    )
    is_new = ~((F.col("start") < previous["end"]) & overlaps_in_source).eqNullSafe(True)
    numbered = passages.withColumn("is_new", is_new).withColumn(
        "passage", F.count_if("is_new").over(window_spec)
    )
    min_exprs = [F.min(name).alias(name) for name in ("start", "source_start")]
    max_exprs = [
        F.max(name).alias(name) for name in ("end", "source_end", "similarity")
    ]
    return numbered.groupBy(*pair_keys, "passage").agg(*min_exprs, *max_exprs)


def _iter_signature_windows(
    matching: MatchConfig, texts: list[bytes]
) -> Iterator[Spans]:
    for batch_slice in slice_by_weight(
        np.array(list(map(len, texts))), _BYTES_PER_BATCH
    ):
        yield from _intersect_windows(
            matching, hash_shingles(texts[batch_slice], matching.shingle_words)
        )


def _intersect_windows(
    matching: MatchConfig, shingles_by_text: list[np.ndarray]
) -> Iterator[Spans]:
    """Yield, for each text, the signature, first run and run count of every intersection of compact windows."""
    shingles = np.concatenate(shingles_by_text)
    sizes = np.array(list(map(len, shingles_by_text)))
    size = len(shingles)
    hashes_per_signature = matching.signature_hashes
    seeds = (
        np.arange(matching.signatures * hashes_per_signature, dtype=np.uint64)[:, None]
        << 40
    )
    min_hashes, window_starts = compact_windows(
        mix64(shingles ^ seeds), matching.width, sizes
    )

    row, column = np.divmod(window_starts, size)
    is_edge = np.zeros(matching.signatures * size + 1, bool)
    is_edge[row // hashes_per_signature * size + column] = is_edge[-1] = True
    (edges,) = is_edge.nonzero()
    signature, positions = np.divmod(edges[:-1], size)
    rows = signature * hashes_per_signature + np.arange(hashes_per_signature)[:, None]
    keys = min_hashes[
        window_starts.searchsorted(rows * size + positions, "right") - 1
    ].sum(axis=0)

    text_ids = np.arange(len(sizes)).repeat(sizes)[positions]
    starts = positions - (sizes.cumsum() - sizes)[text_ids]
    lengths = np.minimum(
        edges[1:] - edges[:-1], sizes[text_ids] - matching.width + 1 - starts
    )
    order = np.argsort(text_ids, kind="stable")
    stops = np.bincount(text_ids).cumsum().tolist()
    keys, starts, lengths = keys[order], starts[order], lengths[order]
    return ((keys[a:b], starts[a:b], lengths[a:b]) for a, b in zip([0, *stops], stops))


def _join_intervals(matching: MatchConfig, windows: np.ndarray) -> Iterator[Columns]:
    """Build candidate pairs of target and source word ranges from windows with a repeated signature.

    On a text's last candidate, ``crowded`` holds the alternating starts and stops of the text's ambiguous
    runs: those where at least ``min_signatures`` signatures have an earlier occurrence and at least one other.
    """
    is_first = (windows["number"] == windows["source_number"]) & (
        windows["start"] == windows["source_start"]
    )
    windows = windows.compress(~is_first)
    text_ids = _assign_run_ids(find_runs(windows["number"]))
    starts = text_ids << 32 | windows["start"]
    is_candidate = _has_overlap_at_depth(
        starts, starts + windows["length"], matching.min_signatures
    )
    is_frequent = windows["count"] > 2
    ambiguous = _find_overlaps_at_depth(
        starts[is_frequent],
        (starts + windows["length"])[is_frequent],
        matching.min_signatures,
    )
    windows, text_ids = _add_same_text_sources(
        windows.compress(is_candidate), text_ids[is_candidate]
    )
    if not len(windows):
        return

    # Group nearby windows into one candidate if they have the same source and a similar offset into it.
    shifts = windows["source_start"] - windows["start"]
    source_numbers = windows["source_number"]
    order = np.lexsort((shifts, source_numbers, text_ids))
    shift_groups = np.cumsum(np.abs(np.diff(shifts[order], prepend=0)) > matching.width)
    starts = (
        _assign_run_ids(find_runs(text_ids[order], source_numbers[order], shift_groups))
        << 32
        | windows["start"][order]
    )
    by_start = np.argsort(starts, kind="stable")
    windows, text_ids, starts = (
        windows.take(order[by_start]),
        text_ids[order[by_start]],
        starts[by_start],
    )
    group_starts = np.searchsorted(
        starts,
        merge_intervals(starts, starts + windows["length"] + 2 * matching.width)[0],
    )

    def get_word_range(prefix: str, grid: int) -> tuple[np.ndarray, np.ndarray]:
        first = (
            np.minimum.reduceat(windows[f"{prefix}start"], group_starts)
            - matching.width // 2
        )
        stop = (
            np.maximum.reduceat(
                windows[f"{prefix}start"] + windows[f"{prefix}length"], group_starts
            )
            + matching.width // 2
        )
        return (
            np.maximum(first, 0) // grid * grid,
            -(-(stop + matching.min_words) // grid) * grid,
        )

    target_cols = windows["number"][group_starts], *get_word_range("", 1)
    source_cols = windows["source_number"][group_starts], *get_word_range(
        "source_", _GRID_WORDS
    )
    bounds = np.column_stack(merge_intervals(*ambiguous)).ravel()
    offsets = np.append(bounds.searchsorted(text_ids[group_starts] << 32), len(bounds))
    ambiguous_bounds = pa.ListArray.from_arrays(offsets, bounds & _LOW_32_MASK)
    yield *target_cols, *source_cols, np.maximum.reduceat(
        windows["count"], group_starts
    ), ambiguous_bounds


def _add_same_text_sources(
    windows: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Also pair a window with its signature's first occurrence in the same text, if the earliest is in another."""
    _, first_indices, inverse = np.unique(
        windows["key"] + text_ids.view(np.uint64),
        return_index=True,
        return_inverse=True,
    )
    (repeats,) = (
        (first_indices[inverse] < np.arange(len(windows)))
        & (windows["number"] != windows["source_number"])
    ).nonzero()
    paired = windows.take(repeats)
    for name in ("number", "start", "length"):
        paired[f"source_{name}"] = windows[name][first_indices[inverse[repeats]]]
    return np.append(windows, paired), np.append(text_ids, text_ids[repeats])


def _assign_run_ids(runs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    return np.arange(len(runs[1])).repeat(runs[1])


def _find_overlaps_at_depth(
    starts: np.ndarray, ends: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted intervals where at least ``depth`` of the input intervals overlap."""
    overlap_starts = np.sort(starts)[depth - 1 :]
    overlap_ends = np.sort(ends)[: len(overlap_starts)]
    return (
        overlap_starts[overlap_starts < overlap_ends],
        overlap_ends[overlap_starts < overlap_ends],
    )


def _has_overlap_at_depth(
    starts: np.ndarray, ends: np.ndarray, depth: int
) -> np.ndarray:
    """Return a mask of the intervals that contain a point covered by at least ``depth`` intervals."""
    overlap_starts, overlap_ends = _find_overlaps_at_depth(starts, ends, depth)
    return np.searchsorted(overlap_starts, ends) > np.searchsorted(
        overlap_ends, starts, "right"
    )


def _with_excerpts(index: SpanIndex, word_ranges: DataFrame) -> DataFrame:
    """Add to each distinct row the ``excerpt`` of text ``number`` from word ``first`` up to word ``stop``."""
    per_text = word_ranges.groupBy("number").agg(
        F.collect_set(F.struct(*word_ranges.columns[1:])).alias("wanted")
    )
    excerpts = apply_scalar_udf(
        _extract_excerpts,
        _EXCERPTS_TYPE,
        *map(F.col, ["rank", "text", "wanted.first", "wanted.stop"]),
    )
    extracted = index.texts(per_text).select(
        "number", "wanted", excerpts.alias("excerpt")
    )
    exploded = extracted.select(
        "number", F.inline_outer(F.arrays_zip("wanted", "excerpt"))
    )
    return exploded.select("number", "wanted.*", "excerpt")


def _word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b" " + text + b" ", np.uint8)
    is_space = (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
    (edges,) = (is_space[1:] != is_space[:-1]).nonzero()
    return edges[::2], edges[1::2]


def _hash_byte_ranges(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range by mixing each of its 8-byte blocks with its position and summing the results."""
    counts = (ends - starts + 7) >> 3
    block_starts = starts.repeat(counts) + 8 * concat_ranges(
        np.zeros_like(counts), counts
    )
    remaining = ends.repeat(counts) - block_starts
    values = np.ndarray(len(text), "<u8", text + bytes(8), strides=1)[
        block_starts
    ] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
    sums = np.append(
        np.uint64(0),
        mix64(values + remaining.view(np.uint64) * _POSITION_STRIDE).cumsum()[
            remaining <= 8
        ],
    )
    return sums[1:] - sums[:-1]


def _extract_excerpts(
    rank: int, text: bytes, firsts: list[int], stops: list[int]
) -> list[tuple[int, int, bytes]]:
    starts, ends = _word_bounds(text)
    bounds = zip(
        starts[firsts].tolist(), ends[np.minimum(stops, len(ends)) - 1].tolist()
    )
    return [(rank, start, text[start:end]) for start, end in bounds]


def _verify_excerpt(
    matching: MatchConfig, excerpt: dict, source: dict, lead: int | None, word: int
) -> tuple[list, list[int]]:
    """Return the passages of an excerpt that match the source, and the bounds of its exactly matching runs.

    ``word`` is the excerpt's word offset in its text. If the excerpt and source come from the same text, the
    excerpt begins ``lead`` words after the source, and matches must not overlap.
    """
    width = matching.width
    target_shingles, source_shingles = hash_shingles(
        [excerpt["bytes"], source["bytes"]], matching.shingle_words
    )
    max_shift = len(source_shingles) if lead is None else lead - matching.min_words
    run_hashes = _rolling_hashes(target_shingles, width)
    verbatim, _ = _find_nearest_matches(
        *_to_dense_ids(run_hashes, _rolling_hashes(source_shingles, width)), max_shift
    )
    target_shingles, source_shingles = _to_dense_ids(target_shingles, source_shingles)
    target_pos, source_pos = _find_nearest_matches(
        target_shingles, source_shingles, max_shift
    )

    # Align each run that has no exact match with the source on its first shared shingle.
    starts = np.arange(len(target_shingles) - width + 1)
    first, last = (
        np.searchsorted(target_pos, starts),
        np.searchsorted(target_pos, starts + width) - 1,
    )
    starts, first, last = (values[first <= last] for values in (starts, first, last))
    source_starts = np.clip(
        starts + source_pos[first] - target_pos[first], 0, len(source_shingles) - width
    )
    similarity = np.bincount(verbatim, minlength=len(run_hashes))[starts].astype(float)
    upper_bound = (last - first + 1) / (
        last
        - first
        + 1
        + _count_distinct_unmatched(target_shingles, target_pos, width)[starts]
    )
    needs_check = (
        (similarity == 0)
        & (source_starts <= starts + max_shift)
        & (upper_bound >= matching.similarity)
    )
    if needs_check.any():
        similarity[needs_check] = _jaccard(
            target_shingles,
            starts[needs_check],
            source_shingles,
            source_starts[needs_check],
            width,
        )
    first, last, similarity = (
        values[similarity >= matching.similarity]
        for values in (first, last, similarity)
    )
    if not len(first):
        return [], []

    # A passage spans its first to last shared word, which excludes the unmatched words on either side.
    from_words, to_words = merge_intervals(
        target_pos[first], target_pos[last] + matching.shingle_words
    )
    group_starts = np.searchsorted(target_pos[first], from_words)
    source_from = np.minimum.reduceat(
        np.minimum(source_pos[first], source_pos[last]), group_starts
    )
    source_to = (
        np.maximum.reduceat(
            np.maximum(source_pos[first], source_pos[last]), group_starts
        )
        + matching.shingle_words
    )
    columns = *_to_byte_offsets(excerpt, from_words, to_words), *_to_byte_offsets(
        source, source_from, source_to
    )
    passages = [
        (source["rank"], *row)
        for row in zip(*columns, np.maximum.reduceat(similarity, group_starts).tolist())
    ]
    return (
        passages,
        (word + np.column_stack(merge_intervals(verbatim, verbatim + 1)))
        .ravel()
        .tolist(),
    )


def _extract_ambiguous_segments(
    matching: MatchConfig,
    text: bytes | None,
    crowded: list[int],
    verbatim: list[int],
    *cuts: list[int],
) -> list[tuple]:
    """Extract the segments containing a text's ambiguous runs, flagging each word already marked for removal.

    Exact duplicates are skipped: they are removed in full, and other runs can match their source instead.
    """
    if not crowded:
        return []
    is_ambiguous = np.zeros(crowded[-1], bool)
    for bounds, value in ((crowded, True), (verbatim, False)):
        for first, stop in zip(bounds[::2], bounds[1::2]):
            is_ambiguous[first:stop] = value
    (run_starts,) = is_ambiguous.nonzero()
    if not len(run_starts):
        return []

    starts, ends = _word_bounds(text)
    is_removed = np.zeros(len(starts), bool)
    segments = []
    for first, stop in zip(*map(starts.searchsorted, cuts)):
        is_removed[first:stop] = True
    for span_start, span_end in zip(
        *merge_intervals(run_starts, run_starts + matching.width)
    ):
        for first in range(
            span_start, span_end - matching.width + 1, _RUNS_PER_SEGMENT
        ):
            stop = (
                min(first + _RUNS_PER_SEGMENT - 1, span_end - matching.width)
                + matching.min_words
            )
            offset = int(starts[first])
            segments.append(
                (
                    first,
                    offset,
                    text[offset : ends[stop - 1]],
                    is_removed[first:stop].tobytes(),
                )
            )
    return segments


def _iter_shingle_spans(matching: MatchConfig, texts: list[bytes]) -> Iterator[Spans]:
    for batch_slice in slice_by_weight(
        np.array(list(map(len, texts))), _BYTES_PER_BATCH
    ):
        for shingles in hash_shingles(texts[batch_slice], matching.shingle_words):
            yield shingles, np.arange(len(shingles)), np.ones(len(shingles), np.int32)


def _find_repeated_shingles(
    matching: MatchConfig, shingles: np.ndarray
) -> Iterator[Columns]:
    """Yield the positions and counts of repeated shingles for each segment where a run has enough of them to match."""
    group_starts, sizes = find_runs(shingles["number"])
    positions = _assign_run_ids((group_starts, sizes)) << 32 | shingles["start"]
    repeats_per_run = positions.searchsorted(positions + matching.width) - np.arange(
        len(positions)
    )
    eligible = np.unique(
        positions[repeats_per_run / matching.width >= matching.similarity] >> 32
    )
    rows = concat_ranges(group_starts[eligible], sizes[eligible])
    offsets = np.append(0, sizes[eligible].cumsum())
    list_cols = [
        pa.ListArray.from_arrays(offsets, shingles[name][rows])
        for name in ("start", "count")
    ]
    yield shingles["number"][group_starts[eligible]], *list_cols


def _emit_candidate_runs(
    matching: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each segment's runs that could have a match. ``asks`` is true if a match could remove more of the run."""
    for (
        number,
        word,
        segment_id,
        text,
        is_removed,
        positions,
        repeat_counts,
    ) in iter_rows(batches):
        (shingles,), positions = hash_shingles(
            [text], matching.shingle_words
        ), np.array(positions)
        counts = np.ones(len(shingles), np.int64)
        counts[positions] = repeat_counts
        starts, features = compute_run_features(
            shingles, counts, matching.width, matching.similarity
        )
        first = positions[positions.searchsorted(starts)]
        last = positions[positions.searchsorted(starts + matching.width) - 1]
        is_query = _has_remaining_words(
            is_removed, first, last + matching.shingle_words
        )
        yield np.full(len(starts), number), word + starts, np.full(
            len(starts), segment_id
        ), is_query, *features


def _matches_to_passages(
    matching: MatchConfig, excerpt: dict, source: dict, words: list[list[int]]
) -> list[tuple]:
    """Convert run matches between two segments, given by their starting ``words``, to additional passages to remove."""
    starts = (np.array(words) - [excerpt["word"], source["word"]]).T
    shingles = hash_shingles(
        [excerpt["bytes"], source["bytes"]], matching.shingle_words
    )
    target_runs, source_runs = (
        hashes[offsets[:, None] + np.arange(matching.width)]
        for hashes, offsets in zip(shingles, starts)
    )
    is_equal, bounds = target_runs[:, :, None] == source_runs[:, None, :], []
    for offsets, is_shared in zip(starts, (is_equal.any(axis=2), is_equal.any(axis=1))):
        bounds += [
            offsets + is_shared.argmax(axis=1),
            offsets + matching.min_words - is_shared[:, ::-1].argmax(axis=1),
        ]
    order = np.argsort(bounds[0])
    new_matches = order[_has_remaining_words(excerpt["is_cut"], *bounds[:2])[order]]
    if not len(new_matches):
        return []

    first, stop, source_first, source_stop = (bound[new_matches] for bound in bounds)
    similarity = _jaccard(
        shingles[0],
        starts[0, new_matches],
        shingles[1],
        starts[1, new_matches],
        matching.width,
    )
    from_words, to_words = merge_intervals(first, stop)
    group_starts = first.searchsorted(from_words)
    source_bounds = np.minimum.reduceat(
        source_first, group_starts
    ), np.maximum.reduceat(source_stop, group_starts)
    columns = *_to_byte_offsets(excerpt, from_words, to_words), *_to_byte_offsets(
        source, *source_bounds
    )
    return [
        (source["rank"], *row)
        for row in zip(*columns, np.maximum.reduceat(similarity, group_starts).tolist())
    ]


def _has_remaining_words(
    is_removed: bytes, from_words: np.ndarray, to_words: np.ndarray
) -> np.ndarray:
    remaining_counts = np.append(0, np.cumsum(~np.frombuffer(is_removed, bool)))
    return remaining_counts[to_words] > remaining_counts[from_words]


def _rolling_hashes(shingles: np.ndarray, width: int) -> np.ndarray:
    sums = np.append(np.uint64(0), mix64(shingles).cumsum())
    return sums[width:] - sums[:-width]


def _to_dense_ids(target: np.ndarray, source: np.ndarray) -> list[np.ndarray]:
    """Map the hashes in both arrays to a shared set of dense integer ids."""
    return np.split(
        np.unique(np.append(target, source), return_inverse=True)[1].astype(np.int32),
        [len(target)],
    )


def _find_nearest_matches(
    target: np.ndarray, source: np.ndarray, max_shift: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return matched ``target`` positions and the nearest ``source`` match of each, at most ``max_shift`` ahead."""
    source_keys = np.sort(source.astype(np.int64) << 32 | np.arange(len(source)))
    probes = target.astype(np.int64) << 32 | np.arange(len(target))
    insertion_points = np.searchsorted(source_keys, probes + min(max_shift, 0), "right")
    lower = source_keys.take(insertion_points - 1, mode="clip")
    upper = source_keys.take(insertion_points, mode="clip")
    nearest = np.where(
        (upper <= probes + max_shift)
        & (np.abs(probes - upper) < np.abs(probes - lower)),
        upper,
        lower,
    )
    (matched_positions,) = (
        (nearest >> 32 == target) & (nearest <= probes + max_shift)
    ).nonzero()
    return matched_positions, nearest[matched_positions] & _LOW_32_MASK


def _count_distinct_unmatched(
    shingle_ids: np.ndarray, matched_positions: np.ndarray, width: int
) -> np.ndarray:
    """Return a lower bound on each run's number of distinct shingles that are unmatched throughout the excerpt."""
    is_unique_unmatched = np.bincount(shingle_ids)[shingle_ids] == 1
    is_unique_unmatched[matched_positions] = False
    totals = np.append(0, is_unique_unmatched.cumsum())
    return totals[width:] - totals[:-width]


def _jaccard(
    target: np.ndarray,
    starts: np.ndarray,
    source: np.ndarray,
    source_starts: np.ndarray,
    width: int,
) -> np.ndarray:
    def count_distinct(rows: np.ndarray) -> np.ndarray:
        rows = np.sort(rows, axis=1)
        return 1 + np.count_nonzero(rows[:, 1:] != rows[:, :-1], axis=1)

    target_runs = sliding_window_view(target, width)
    source_runs = sliding_window_view(source, width)
    similarity = np.empty(len(starts))
    for start in range(0, len(starts), _WINDOWS_PER_BATCH):
        batch_slice = slice(start, start + _WINDOWS_PER_BATCH)
        a = target_runs[starts[batch_slice]]
        b = source_runs[source_starts[batch_slice]]
        union_size = count_distinct(np.hstack([a, b]))
        similarity[batch_slice] = (
            count_distinct(a) + count_distinct(b) - union_size
        ) / union_size
    return similarity


def _to_byte_offsets(
    excerpt: dict, from_words: np.ndarray, to_words: np.ndarray
) -> tuple[list[int], list[int]]:
    starts, ends = _word_bounds(excerpt["bytes"])
    return (excerpt["offset"] + starts[from_words]).tolist(), (
        excerpt["offset"] + ends[to_words - 1]
    ).tolist()
