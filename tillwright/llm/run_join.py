"""Exact Jaccard similarity self-join over runs of shingles, using prefix filtering.

When each run's shingles are sorted by ascending frequency, two similar runs must share a shingle in their
prefixes. Runs that share only some boilerplate therefore never become candidates. Runs that differ only in
globally unique shingles form one equivalence class, called a ``kind``, which is compared only once.

Only the first match of each run is needed, so candidates are verified in reading order and the search stops
at the first match. A large cluster of near-duplicates therefore costs only a few comparisons per member.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.llm.arrays import mix64, concat_ranges
from tillwright.llm.batches import Columns, map_batches
from tillwright.operators.skew import salted_join, get_shuffle_partitions
from tillwright.workspace import materialize

#: ``size`` counts distinct shingles. ``shared`` lists the non-unique ones, rarest first; each flips a ``sketch`` bit.
RUN_FEATURES_SCHEMA = "kind long, size int, sketch long, shared array<long>"

_PROBES_PER_SALT = 1000
_INITIAL_CANDIDATE_LIMIT = 4
_CANDIDATE_GROWTH_FACTOR = 64
_PAIRS_PER_BATCH = 1 << 16
_WORDS_PER_BLOCK = 256
# Each kind in a candidate pair is identified by the location of its first occurrence.
_OWN = ["number", "word"]
_OTHER = ["other_number", "other_word"]
_PAIR_SCHEMA = "number long, word long, other_number long, other_word long"
_ENTRY_DTYPE = np.dtype(
    [
        *[
            (name, "i8")
            for name in ("tile", "wants", *_OWN, "until", "size", "n_shared", "left")
        ],
        ("sketch", "u8"),
    ]
)
# Tolerance that prevents floating-point rounding from making a filter too strict.
_EPSILON = 1e-9


def compute_run_features(
    shingles: np.ndarray, counts: np.ndarray, width: int, similarity: float
) -> tuple[np.ndarray, Columns]:
    """Return the start and ``RUN_FEATURES_SCHEMA`` columns of each run that can match, given global shingle counts."""
    order = np.lexsort((shingles, counts))
    positions = order[np.sort(sliding_window_view(np.argsort(order), width), axis=1)]
    values = shingles[positions]
    is_distinct = np.ones(positions.shape, bool)
    is_distinct[:, 1:] = values[:, 1:] != values[:, :-1]
    is_shared = is_distinct & (counts[positions] > 1)
    sizes = is_distinct.sum(axis=1)
    (starts,) = (is_shared.sum(axis=1) / sizes >= similarity).nonzero()

    values = values[starts]
    is_shared = is_shared[starts]
    sizes = sizes[starts]
    hashes = mix64(values)
    kinds = (hashes * is_shared).sum(axis=1).view(np.int64) + sizes
    sketches = np.bitwise_xor.reduce(
        is_shared.astype(np.uint64) << (hashes >> 58), axis=1
    ).view(np.int64)
    shared = pa.ListArray.from_arrays(
        np.append(0, is_shared.sum(axis=1).cumsum()), values[is_shared].view(np.int64)
    )
    return starts, (kinds, sizes.astype(np.int32), sketches, shared)


def find_earlier_matches(
    runs: DataFrame, similarity: float, min_distance: int
) -> DataFrame:
    """Return the location of each matched probe run (``place``) and the location of its match (``twin``).

    Input rows have the ``RUN_FEATURES_SCHEMA`` columns, and ``asks`` flags the probes. A location starts with the
    text's ``number`` and the run's first ``word``. The match is the first equal run, falling back to the first
    similar run, that is in an earlier text or at least ``min_distance`` words earlier in the same text.
    """
    prefix = F.slice(
        "shared",
        1,
        F.size("shared")
        - F.ceil(F.col("size") * similarity - _EPSILON).cast("int")
        + 1,
    )
    with_prefix = runs.withColumns({"n_shared": F.size("shared"), "prefix": prefix})
    features = [
        F.first(name).alias(name) for name in ("size", "sketch", "n_shared", "prefix")
    ]
    last_probe = F.max(F.when(F.col("asks"), F.col("place.number"))).alias("last_asker")
    first = F.min(F.struct("place.number", "place.word")).alias("first")
    kinds = materialize(
        with_prefix.groupBy("kind")
        .agg(first, last_probe, *features)
        .select("*", "first.*")
        .drop("first")
    )
    first_matches = reduce(
        DataFrame.union, _find_first_matches(runs, kinds, similarity)
    )
    probes = runs.filter("asks").select("kind", "place")

    def keep_if_earlier(name: str) -> Column:
        is_before = F.col(f"{name}.word") + min_distance <= F.col("place.word")
        match_number = F.col(f"{name}.number")
        probe_number = F.col("place.number")
        return F.when(
            (match_number < probe_number)
            | ((match_number == probe_number) & is_before),
            F.col(name),
        )

    joined = salted_join(probes, first_matches, ["kind"], spread_by=["place"])
    matches = joined.select(
        "place",
        F.coalesce(keep_if_earlier("equal"), keep_if_earlier("similar")).alias("twin"),
    )
    return matches.filter(F.col("twin").isNotNull())


def _find_first_matches(
    runs: DataFrame, kinds: DataFrame, similarity: float
) -> Iterator[DataFrame]:
    """Yield the locations of the first ``equal`` and ``similar`` runs for each probe kind that has a match.

    If all of a kind's candidates fail, retry with a much higher limit until one matches or they are exhausted.
    """
    probe_kinds = kinds.filter(F.isnotnull("last_asker"))
    limit = _INITIAL_CANDIDATE_LIMIT
    while True:
        pairs = materialize(_generate_candidates(probe_kinds, kinds, similarity, limit))
        results = materialize(_verify_candidates(runs, pairs, similarity))
        yield results.filter(F.isnotnull("similar")).drop("tried")
        unresolved = results.filter(F.isnull("similar") & (F.col("tried") == limit))
        if unresolved.isEmpty():
            return
        probe_kinds = materialize(probe_kinds.join(unresolved, "kind", "left_semi"))
        limit = limit * _CANDIDATE_GROWTH_FACTOR


def _verify_candidates(
    runs: DataFrame, pairs: DataFrame, similarity: float
) -> DataFrame:
    """Return each probe kind's candidate count (``tried``) and its first ``equal`` and ``similar`` locations."""
    paired_runs = materialize(
        _lookup_runs(runs, pairs.select(_OWN).union(pairs.select(_OTHER))), bulky=True
    )
    candidates = paired_runs.select(*_OWN, F.struct("place", "size", "shared")).toDF(
        *_OTHER, "holder"
    )
    joined = salted_join(pairs, candidates, _OTHER, spread_by=_OWN).join(
        paired_runs, _OWN
    )
    is_similar = _is_similar(
        F.size(F.array_intersect("shared", "holder.shared")),
        F.col("holder.size"),
        similarity,
    )
    equal = F.when(F.size("shared") == F.col("size"), F.col("place")).alias("equal")
    results = joined.select(
        "kind", equal, F.when(is_similar, F.col("holder.place")).alias("similar")
    )
    first_locations = [F.min(name).alias(name) for name in ("equal", "similar")]
    return results.groupBy("kind").agg(*first_locations, F.count("*").alias("tried"))


def _is_similar(overlap: Column, other_size: Column, similarity: float) -> Column:
    return overlap / (F.col("size") + other_size - overlap) >= similarity


def _lookup_runs(runs: DataFrame, places: DataFrame) -> DataFrame:
    """Look up runs by location. Adjacent runs share most shingles, so co-locating them keeps the shuffle small."""
    block = F.floor(F.col("word") / _WORDS_PER_BLOCK)
    words_by_block = places.groupBy("number", block.alias("block")).agg(
        F.collect_set("word").alias("words")
    )
    all_runs = runs.select(
        "place.number", "place.word", "kind", "place", "size", "shared"
    ).withColumn("block", block)
    joined = all_runs.join(words_by_block, ["number", "block"])
    return joined.filter(F.array_contains("words", F.col("word"))).drop(
        "block", "words"
    )


def _generate_candidates(
    probe_kinds: DataFrame, kinds: DataFrame, similarity: float, limit: int
) -> DataFrame:
    """Pair each probe kind with the earliest ``limit`` kinds, including itself, that pass the pruning filters.

    Each shingle's probes are salted into tiles, and the shingle's postings are replicated to all of those tiles.
    """
    n_shared = F.col("n_shared")
    # If a kind matches itself, its first match cannot come after its own first occurrence.
    max_number = F.when(
        _is_similar(n_shared, F.col("size"), similarity), F.col("number")
    ).otherwise(F.col("last_asker"))
    shingles = F.posexplode("prefix").alias("skipped", "shingle")
    probes = probe_kinds.select("*", shingles, max_number.alias("until"))
    n_salts = F.ceil(F.count("*") / _PROBES_PER_SALT).alias("salts")
    probe_stats = materialize(
        probes.groupBy("shingle").agg(n_salts, F.max("until").alias("until"))
    )

    def assign_tiles(df: DataFrame, salt: Column, quota: int) -> DataFrame:
        entry_columns = {
            "tile": F.xxhash64("shingle", "salt"),
            "wants": F.lit(quota),
            "left": n_shared - F.col("skipped"),
        }
        return (
            df.withColumn("salt", salt)
            .withColumns(entry_columns)
            .select(*_ENTRY_DTYPE.names)
        )

    probes = assign_tiles(
        probes.join(probe_stats.drop("until"), "shingle"),
        F.pmod("kind", "salts"),
        limit,
    )
    postings = (
        kinds.select("*", shingles)
        .join(probe_stats, "shingle")
        .filter(F.col("number") <= F.col("until"))
    )
    postings = assign_tiles(
        postings, F.explode(F.sequence(F.lit(0), F.col("salts") - 1)), 0
    )
    tiles = probes.union(postings).repartition(get_shuffle_partitions(kinds), "tile")
    sorted_tiles = tiles.sortWithinPartitions("tile", F.desc("wants"), *_OWN)
    pairs = map_batches(sorted_tiles, partial(_scan_tiles, similarity), _PAIR_SCHEMA)
    earliest = F.slice(F.sort_array(F.collect_set(F.struct(*_OTHER))), 1, limit).alias(
        "others"
    )
    return pairs.groupBy(_OWN).agg(earliest).select(*_OWN, F.inline("others"))


def _scan_tiles(
    similarity: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """For each probe, scan its tile's postings in reading order until its candidate quota (``wants``) is met.

    Probes sort before postings within a tile, so only probes need to be carried over between batches.
    """
    probes = np.zeros(0, _ENTRY_DTYPE)
    for batch in batches:
        rows = (
            np.column_stack([batch[name].to_numpy() for name in _ENTRY_DTYPE.names])
            .view(_ENTRY_DTYPE)
            .ravel()
        )
        probes, postings = np.append(
            probes, rows.compress(rows["wants"] > 0)
        ), rows.compress(rows["wants"] == 0)
        cursors, stops = (
            postings["tile"].searchsorted(probes["tile"], side)
            for side in ("left", "right")
        )
        quotas = probes["wants"]
        step = _INITIAL_CANDIDATE_LIMIT
        while len(active := np.flatnonzero((cursors < stops) & (quotas > 0))):
            step = min(2 * step, _PAIRS_PER_BATCH // len(active) + 1)
            lengths = np.minimum(stops[active] - cursors[active], step)
            a, b = _prune_candidate_pairs(
                probes,
                active.repeat(lengths),
                postings,
                concat_ranges(cursors[active], lengths),
                similarity,
            )
            within_quota = np.arange(len(a)) - a.searchsorted(a) < quotas[a]
            if len(a):
                yield tuple(
                    side[name][idx[within_quota]]
                    for side, idx in ((probes, a), (postings, b))
                    for name in _OWN
                )
            quotas -= np.bincount(a, minlength=len(probes))
            cursors[active] += lengths
            quotas[
                active[
                    postings["number"][cursors[active] - 1] > probes["until"][active]
                ]
            ] = 0
        probes = probes.compress((probes["tile"] == rows["tile"][-1]) & (quotas > 0))


def _prune_candidate_pairs(
    probes: np.ndarray,
    a: np.ndarray,
    postings: np.ndarray,
    b: np.ndarray,
    similarity: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Filter pairs of probe indices ``a`` and posting indices ``b`` to those that can still match."""
    # Two upper bounds on the overlap: the first is valid at a pair's rarest common shingle, the second always.
    positional_bound = np.minimum(probes["left"][a], postings["left"][b])
    hamming_distance = np.bitwise_count(probes["sketch"][a] ^ postings["sketch"][b])
    sketch_bound = (
        probes["n_shared"][a] + postings["n_shared"][b] - hamming_distance
    ) / 2
    min_overlap = (probes["size"][a] + postings["size"][b]) * (
        similarity / (1 + similarity)
    ) - _EPSILON
    may_match = (np.minimum(positional_bound, sketch_bound) >= min_overlap) & (
        postings["number"][b] <= probes["until"][a]
    )
    return a[may_match], b[may_match]
