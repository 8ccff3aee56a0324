"""A log-frequency Bloom filter, following Talbot and Osborne, "Smoothed Bloom filter language models" (2007).

Each count is quantised to a level on a logarithmic scale, and its key is inserted once for every level up
to that one. A lookup probes levels in ascending order until the first miss. Levels are never underestimated,
but can be overestimated, with each extra level requiring another false positive.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from tillwright.llm.arrays import mix64, concat_ranges

_LEVEL_STRIDE = 0x9E3779B97F4A7C15
# Masks for all bit pairs of a 64-bit word. An entry sets two pairs in the same word, so a probe reads only one word.
_BIT_PAIRS = np.bitwise_or.outer(
    *[np.uint64(1) << np.arange(64, dtype=np.uint64)] * 2
).ravel()
_KEYS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class LogScale:
    """Quantisation levels whose lower bounds grow by a factor of ``base``. Counts 0 and 1 map to levels 0 and 1."""

    base: float = 2.0

    def levels(self, counts: np.ndarray) -> np.ndarray:
        """Quantise each count to its level."""
        return np.searchsorted(self._least_counts(), counts, "right")

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Estimate the count for each level as the geometric mean of its minimum and maximum counts."""
        lower_bounds = self._least_counts()
        return np.append(0.0, np.sqrt(lower_bounds[:-1] * (lower_bounds[1:] - 1))).take(
            levels, mode="clip"
        )

    def _least_counts(self) -> np.ndarray:
        return np.unique(np.ceil(self.base ** np.arange(64 / np.log2(self.base))))


def build_shard(keys: np.ndarray, levels: np.ndarray, bits_per_entry: float) -> bytes:
    """Build the bit array for one shard, sized for the given keys and levels."""
    words = np.zeros(int(levels.sum() * bits_per_entry / 64) + 1, np.uint64)
    for start in range(0, len(keys), _KEYS_PER_BATCH):
        batch_levels = levels[start : start + _KEYS_PER_BATCH]
        entry_levels = concat_ranges(np.ones_like(batch_levels), batch_levels).view(
            np.uint64
        )
        slots, masks = _hash_to_slots(
            keys[start : start + _KEYS_PER_BATCH].repeat(batch_levels)
            + entry_levels * _LEVEL_STRIDE,
            len(words),
        )
        np.bitwise_or.at(words, slots, masks)
    return words.tobytes()


def concat_shards(
    n_bytes: Sequence[int], shards: Iterable[tuple[int, bytes]]
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``(shard_id, bits)`` pairs into the ``sizes`` and ``words`` of a ``LogFrequencyFilter``.

    ``n_bytes`` gives each shard's length in bytes, or 0 for a shard with no keys.
    """
    sizes = np.maximum(np.asarray(n_bytes) // 8, 1)
    starts = sizes.cumsum() - sizes
    words = np.zeros(sizes.sum(), np.uint64)
    for shard_id, bits in shards:
        words[starts[shard_id] :][: len(bits) // 8] = np.frombuffer(bits, np.uint64)
    return sizes, words


class LogFrequencyFilter:
    """A filter stored as contiguous shards of ``sizes`` 64-bit words. A key's shard is ``key % len(sizes)``."""

    def __init__(self, sizes: np.ndarray, words: np.ndarray) -> None:
        self._sizes = sizes.astype(np.uint64)
        self._starts = sizes.cumsum() - sizes
        self._words = words

    def levels(self, keys: np.ndarray, max_levels: np.ndarray) -> np.ndarray:
        """Look up the level of each key, probing no higher than ``max_levels``."""
        levels = np.zeros(len(keys), np.int16)
        for start in range(0, len(keys), _KEYS_PER_BATCH):
            active = start + max_levels[start : start + _KEYS_PER_BATCH].nonzero()[0]
            entries, level = keys[active], 0
            shard_ids = (entries % len(self._sizes)).view(np.int64)
            while len(active):
                entries = entries + _LEVEL_STRIDE
                level = level + 1
                slots, masks = _hash_to_slots(entries, self._sizes[shard_ids])
                is_present = (
                    self._words[self._starts[shard_ids] + slots] & masks == masks
                )
                levels[active] += is_present
                (remaining,) = (is_present & (max_levels[active] > level)).nonzero()
                active = active[remaining]
                entries = entries[remaining]
                shard_ids = shard_ids[remaining]
        return levels


def _hash_to_slots(entries: np.ndarray, n_words) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(entries)
    signed_hashes = hashes.view(np.int64)
    masks = _BIT_PAIRS[signed_hashes & 4095] | _BIT_PAIRS[signed_hashes >> 12 & 4095]
    return ((hashes >> 32) * n_words >> 32).view(np.int64), masks
