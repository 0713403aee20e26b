"""Encode batches of texts as token ids using the ``tokenizers`` library."""

from __future__ import annotations

import json
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer

from quietdesk.llm.text_arrays import (
    to_utf8_bytes,
    to_list_array,
    counts_to_offsets,
    split_at_offsets,
    slice_by_size,
    mix64,
)

_BYTES_PER_CALL = 1 << 11
# The number of cache slots, and each slot's capacity in key bytes and token ids.
_CACHE_SLOTS = 1 << 21
_CACHED_BYTES = 24
_CACHED_IDS = 7
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(128, 0x3001)
    if chr(code).isspace()
]


def vocabulary_size(definition: str) -> int:
    """Return the largest token id plus one for the given JSON tokenizer definition."""
    return max(Tokenizer.from_str(definition).get_vocab().values()) + 1


class TextEncoder:
    """Produces the same ids as ``tokenizer.encode(text, add_special_tokens=False)``, without padding or truncation.

    A plain byte-level tokenizer never merges across word boundaries, and most words in a corpus are
    repeats. For such tokenizers, ids are cached per word and only cache misses are encoded.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._by_words = _never_merges_words(json.loads(definition))
        if self._by_words:
            vocabulary = self._tokenizer.get_vocab()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
            self._token_bytes[list(vocabulary.values())] = [
                len(token) for token in vocabulary
            ]
            self._cache = _WordCache(len(self._token_bytes))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. Nulls are treated as empty strings."""
        encoded = to_utf8_bytes(texts)
        if not self._by_words:
            ids_per_text = [self._ids(text) for text in encoded]
            return np.concatenate(ids_per_text), counts_to_offsets(
                [len(ids) for ids in ids_per_text]
            )

        data = b"".join(encoded)
        text_starts = counts_to_offsets([len(text) for text in encoded])
        is_boundary = _find_word_ends(np.frombuffer(data, np.uint8))
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        ids = self._look_up(split_at_offsets(data, boundaries))
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(boundaries, text_starts)
        ].astype(np.int64)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        dict_array = words.dictionary_encode()
        keys, slots = self._cache.places(dict_array.dictionary)
        is_hit, cached_ids = self._cache.get(keys, slots)
        new_ids = self._encode_words(dict_array.dictionary.filter(~is_hit))
        self._cache.put(keys[~is_hit], slots[~is_hit], new_ids)
        positions = (
            np.where(is_hit, np.cumsum(is_hit), len(cached_ids) + np.cumsum(~is_hit))
            - 1
        )
        return pa.concat_arrays([cached_ids, new_ids]).take(
            positions[dict_array.indices.to_numpy()]
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, then split the ids per word using the tokens' byte lengths.

        Adjacent words share a tokenizer call only if concatenating them preserves the word boundary.
        """
        data, offsets = _concat_words(words)
        forced_splits = offsets[
            ~_find_word_ends(np.frombuffer(data, np.uint8))[offsets]
        ]
        batch_offsets = np.union1d(
            forced_splits,
            offsets[
                [
                    rows.start
                    for rows in slice_by_size(np.diff(offsets), _BYTES_PER_CALL)
                ]
            ],
        )
        ids = np.concatenate(
            [
                np.empty(0, np.uint32),
                *map(self._ids, split_at_offsets(data, batch_offsets).to_pylist()),
            ]
        )
        return to_list_array(
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets), ids
        )

    def _ids(self, text: bytes) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


class _WordCache:
    """A fixed-size, direct-mapped cache of token ids by word. Inserting a word evicts the entry in its slot.

    The key is the whole word, padded with a byte that never occurs in UTF-8, so hits are exact. Key bits are
    inverted so that an unused slot represents the empty word.
    """

    def __init__(self, vocabulary_size: int) -> None:
        self._keys = np.zeros((_CACHE_SLOTS, _CACHED_BYTES // 8), np.uint64)
        # Each row holds the token count followed by the token ids.
        self._ids = np.zeros(
            (_CACHE_SLOTS, 1 + _CACHED_IDS), np.min_scalar_type(vocabulary_size)
        )

    def places(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = _concat_words(words)
        keys = sliding_window_view(
            np.frombuffer(data + bytes(_CACHED_BYTES), np.uint8), _CACHED_BYTES
        )[offsets[:-1]]
        padding = np.triu(np.full((_CACHED_BYTES + 1, _CACHED_BYTES), 0xFF, np.uint8))
        keys = ~(keys | padding.take(np.diff(offsets), axis=0, mode="clip")).view(
            np.uint64
        )
        return keys, reduce(lambda acc, chunk: mix64(acc + chunk), keys.T, 0) % len(
            self._keys
        )

    def get(
        self, keys: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, pa.ListArray]:
        is_hit = (self._keys[slots] == keys).all(axis=1)
        rows = self._ids[slots[is_hit]]
        ids = rows[:, 1:][np.arange(_CACHED_IDS) < rows[:, :1]]
        return is_hit, to_list_array(
            counts_to_offsets(rows[:, 0]), ids.astype(np.uint32)
        )

    def put(self, keys: np.ndarray, slots: np.ndarray, ids: pa.ListArray) -> None:
        offsets = ids.offsets.to_numpy()
        cacheable_idx = np.flatnonzero(
            (keys.view(np.uint8)[:, -1] == 0) & (np.diff(offsets) <= _CACHED_IDS)
        )
        insert_idx = cacheable_idx[
            np.unique(slots[cacheable_idx], return_index=True)[1]
        ]
        windows = sliding_window_view(
            np.pad(ids.values.to_numpy(), (0, _CACHED_IDS)), _CACHED_IDS
        )
        self._keys[slots[insert_idx]] = keys[insert_idx]
        self._ids[slots[insert_idx]] = np.column_stack(
            [np.diff(offsets)[insert_idx], windows[offsets[insert_idx]]]
        )


def _concat_words(words: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of ``words`` and each word's offset into them."""
    [data] = pc.binary_join(
        to_list_array([0, len(words)], words), pa.scalar(b"", words.type)
    ).to_pylist()
    return data, counts_to_offsets(pc.binary_length(words).to_numpy())


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask over positions 0 to ``len(data)``, true where a space or newline follows a visible character."""
    is_end = np.zeros(len(data) + 1, bool)
    is_end[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    multibyte_idx = np.flatnonzero(is_end[1:] & (data > 127))
    is_end[multibyte_idx + 1] = ~np.isin(
        data[multibyte_idx - 1].astype(np.int64) * 256 + data[multibyte_idx],
        _UNICODE_SPACE_SUFFIXES,
    )
    return is_end


def _never_merges_words(definition: dict) -> bool:
    """Return whether the tokenizer splits at word boundaries and encodes every input byte exactly once."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    required_options = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    return (
        definition.get("normalizer") is None
        and required_options.items() <= pre_tokenizer.items()
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and all(_is_plain_token(token) for token in definition.get("added_tokens", []))
    )


def _is_plain_token(added_token: dict) -> bool:
    strips_whitespace = added_token["lstrip"] or added_token["rstrip"]
    return not strips_whitespace and all(
        "!" <= char <= "~" for char in added_token["content"]
    )
