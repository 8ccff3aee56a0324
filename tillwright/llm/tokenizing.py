"""Batch encoding of texts to token ids using a ``tokenizers`` definition file."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tillwright.llm.arrays import concat_ranges, slice_by_weight

_MAX_BATCH_BYTES = 48 << 20
_BYTES_PER_SCAN = 64 << 10
_BYTES_PER_CALL = 4096
_MAX_CACHE_BYTES = 12 << 20
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


class Encoder:
    """Encodes texts to the same ids as tokenizing each text in full, without adding special tokens.

    A byte-level tokenizer always starts a new token at the space or newline before a word, and at a
    full stop or comma after a letter. Texts are split at these boundaries and each distinct word is
    encoded once, which is several times faster. The first words seen, up to ``max_cache_bytes``, are
    cached for later batches. Other tokenizers fall back to encoding each text in full.
    """

    def __init__(
        self, definition: str, max_cache_bytes: int = _MAX_CACHE_BYTES
    ) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        added_tokens = list(tokenizer.get_added_tokens_decoder().values())
        pre_tokenizer = tokenizer.pre_tokenizer
        self._words_are_independent = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(symbol in vocabulary for symbol in pre_tokenizer.alphabet())
            and all(
                t.content.isascii() and not (t.lstrip or t.rstrip or t.single_word)
                for t in added_tokens
            )
            and all(set(t.content).isdisjoint(" \n.,") for t in added_tokens)
        )
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._start_no_word = {
            *_MULTIBYTE_SPACE_LEAD_BYTES,
            *(token.content.encode()[0] for token in added_tokens),
        }
        self._remembered_bytes = max_cache_bytes
        self._known = pa.array([], pa.large_string())
        self._known_ids = np.zeros(0, np.uint32)
        self._known_bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text. Texts must not be null."""
        if not self._words_are_independent:
            yield from (self._ids(text.as_py()) for text in texts)
            return
        for chunk in slice_by_weight(
            pc.binary_length(texts).to_numpy(), _MAX_BATCH_BYTES
        ):
            yield from self._encode_by_word(texts[chunk].cast(pa.large_string()))

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)

    def _encode_by_word(self, texts: pa.Array) -> Iterator[np.ndarray]:
        offsets, data = _get_offsets_and_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        for start in range(0, len(data) - 1, _BYTES_PER_SCAN):
            chunk = data[start : start + _BYTES_PER_SCAN + 1]
            mask = is_boundary[start:]
            mask[: len(chunk) - 1] |= self._lead_words(chunk[:-1], chunk[1:])
            mask[1 : len(chunk)] |= _is_ascii_letter(chunk[:-1]) & (
                (chunk[1:] == ord(".")) | (chunk[1:] == ord(","))
            )
        # Trailing whitespace in one text must not be treated as starting the next text's first word.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        (word_offsets,) = is_boundary.nonzero()
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        text_bounds = np.searchsorted(word_offsets, offsets)
        del is_boundary, word_offsets

        ids, id_ranges = self._look_up(words.dictionary)
        word_idx = words.indices.to_numpy()
        for start, stop in zip(text_bounds[:-1], text_bounds[1:]):
            yield ids.take(
                concat_ranges(*id_ranges.take(word_idx[start:stop], axis=0).T)
            )

    def _lead_words(self, data: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        is_word_start = ((data == ord(" ")) | (data == ord("\n"))) & (
            next_bytes > ord(" ")
        )
        for byte in self._start_no_word:
            is_word_start &= next_bytes != byte
        return is_word_start

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat token id array and each distinct word's (start, length) in it, encoding only cache misses."""
        cache_hits = pc.index_in(self._known, value_set=words)
        cache_idx = np.full(len(words), -1)
        cache_idx[cache_hits.drop_null().to_numpy()] = pc.indices_nonzero(
            cache_hits.is_valid()
        ).to_numpy()
        known_words = self._known
        ids = self._known_ids
        offsets = self._known_bounds
        if len(new_words := words.filter(cache_idx < 0)):
            cache_idx[cache_idx < 0] = len(known_words) + np.arange(len(new_words))
            new_ids, new_offsets = self._encode_words(new_words)
            known_words = pa.concat_arrays([known_words, new_words])
            offsets = np.append(offsets, new_offsets[1:] + len(ids))
            ids = np.append(ids, new_ids)
            n_cached = (
                np.searchsorted(
                    _get_offsets_and_bytes(known_words)[0],
                    self._remembered_bytes,
                    "right",
                )
                - 1
            )
            self._known, self._known_ids, self._known_bounds = (
                known_words[:n_cached],
                ids[: offsets[n_cached]],
                offsets[: n_cached + 1],
            )
        return ids, np.column_stack(
            [offsets[cache_idx], offsets[cache_idx + 1] - offsets[cache_idx]]
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each word's offset, batching many words per tokenizer call."""
        offsets, data = _get_offsets_and_bytes(words)
        starts = offsets[:-1]
        second_bytes = data[np.minimum(starts + 1, offsets[1:] - 1)]
        has_separator = self._lead_words(data[starts], second_bytes)
        chunk_offsets = np.append(
            starts[
                ~has_separator | (np.diff(starts // _BYTES_PER_CALL, prepend=-1) > 0)
            ],
            len(data),
        )
        encoded = [
            self._ids(data[start:stop].tobytes().decode())
            for start, stop in zip(chunk_offsets[:-1], chunk_offsets[1:])
        ]
        ids = np.concatenate([np.zeros(0, np.uint32), *encoded])
        return ids, np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, "right")


def _is_ascii_letter(data: np.ndarray) -> np.ndarray:
    return (data | 0x20) - ord("a") <= ord("z") - ord("a")


def _get_offsets_and_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and the data bytes of an Arrow ``large_string`` array."""
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
    )
