"""The token shard file format: token ids packed at a fixed bit width, in blocks that support random access.

A shard contains the following sections in order, all little-endian:

1. byte-aligned blocks of packed token ids, least significant bit first;
2. a block index: the token offset and byte offset of each block, plus an end sentinel;
3. a document index: each document's id, its token offset, and whether it has an id;
4. a trailer: the block count, document count, bits per token id, and magic bytes.

Reading requires only NumPy, so a training job can open a shard without Spark.
"""

from __future__ import annotations

import os
from typing import BinaryIO

import numpy as np

BLOCK_TOKENS = 1 << 16
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("first_token", "<i8"), ("has_id", "?")])

_BLOCK_DTYPE = np.dtype([("first_token", "<i8"), ("first_byte", "<i8")])
_TRAILER_DTYPE = np.dtype(
    [("n_blocks", "<i8"), ("n_documents", "<i8"), ("bits", "<i8"), ("format", "S8")]
)
_FORMAT_MAGIC = b"TOKPACK1"


def bits_per_token(vocabulary_size: int) -> int:
    return max((vocabulary_size - 1).bit_length(), 1)


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack token ids using ``bits`` bits each.

    A group of eight ids fills exactly ``bits`` bytes, so each of the eight lanes is vectorized across groups.
    """
    if not 1 <= bits <= 32 or int(ids.max(initial=0)) >> bits:
        raise ValueError(f"the ids don't fit {bits} bits")
    lanes = (
        np.pad(ids, (0, -len(ids) % 8)).reshape(-1, 8).T.astype(np.uint64, order="C")
    )
    packed = np.zeros((bits, lanes.shape[1]), np.uint8)
    for lane, values in enumerate(lanes):
        byte_offset, shift = divmod(lane * bits, 8)
        for byte in range((shift + bits + 7) // 8):
            packed[byte_offset + byte] |= (values << shift >> 8 * byte).astype(np.uint8)
    return packed.T.tobytes()[: (len(ids) * bits + 7) // 8]


def unpack_ids(packed: bytes, bits: int, count: int) -> np.ndarray:
    n_groups = (count + 7) // 8
    padded = packed + bytes(bits + 8)
    ids = np.empty((n_groups, 8), np.uint32)
    for lane in range(8):
        byte_offset, shift = divmod(lane * bits, 8)
        ids[:, lane] = (
            np.ndarray(n_groups, "<u8", padded, byte_offset, bits) >> shift
            & (1 << bits) - 1
        )
    return ids.ravel()[:count]


class ShardWriter:
    """Streams documents into ``file``, buffering only the block and document indexes in memory."""

    def __init__(self, file: BinaryIO, bits: int) -> None:
        self._file, self._bits = file, bits
        self._blocks: list[tuple[int, int]] = []
        self._documents = bytearray()
        self.n_tokens = self.n_documents = 0

    def add(self, ids: np.ndarray, documents: np.ndarray) -> None:
        """Append ``ids`` and their ``documents``. Each ``first_token`` is a zero-based offset into ``ids``."""
        documents = documents.copy()
        documents["first_token"] += self.n_tokens
        self._documents += documents.tobytes()
        for start in range(0, len(ids), BLOCK_TOKENS):
            self._blocks.append((self.n_tokens + start, self._file.tell()))
            self._file.write(pack_ids(ids[start : start + BLOCK_TOKENS], self._bits))
        self.n_tokens += len(ids)
        self.n_documents += len(documents)

    def finish(self) -> None:
        self._file.write(
            np.array(
                [*self._blocks, (self.n_tokens, self._file.tell())], _BLOCK_DTYPE
            ).tobytes()
        )
        self._file.write(self._documents)
        self._file.write(
            np.array(
                (len(self._blocks), self.n_documents, self._bits, _FORMAT_MAGIC),
                _TRAILER_DTYPE,
            ).tobytes()
        )


class ShardReader:
    """Provides random access to the shard in a seekable ``file``."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        trailer_offset = file.seek(0, os.SEEK_END) - _TRAILER_DTYPE.itemsize
        trailer = self._read(max(trailer_offset, 0), _TRAILER_DTYPE.itemsize)
        if trailer_offset < 0 or not trailer.endswith(_FORMAT_MAGIC):
            raise ValueError("this is not a complete token shard")
        n_blocks, n_documents, self.bits, _ = np.frombuffer(
            trailer, _TRAILER_DTYPE
        ).item()
        doc_index_size = n_documents * DOCUMENT_DTYPE.itemsize
        block_index_size = (n_blocks + 1) * _BLOCK_DTYPE.itemsize
        self.documents = np.frombuffer(
            self._read(trailer_offset - doc_index_size, doc_index_size), DOCUMENT_DTYPE
        )
        self._blocks = np.frombuffer(
            self._read(
                trailer_offset - doc_index_size - block_index_size, block_index_size
            ),
            _BLOCK_DTYPE,
        )
        self.n_tokens = int(self._blocks["first_token"][-1])
        self.document_offsets = np.append(self.documents["first_token"], self.n_tokens)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at offsets ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(
                f"tokens {start} to {stop} are not among the shard's {self.n_tokens}"
            )
        token_offsets = self._blocks["first_token"]
        byte_offsets = self._blocks["first_byte"]
        start_block = np.searchsorted(token_offsets, start, side="right") - 1
        stop_block = np.searchsorted(token_offsets, stop)
        blocks = [
            unpack_ids(
                self._read(byte_offsets[i], byte_offsets[i + 1] - byte_offsets[i]),
                self.bits,
                token_offsets[i + 1] - token_offsets[i],
            )
            for i in range(start_block, stop_block)
        ]
        return np.concatenate([np.empty(0, np.uint32), *blocks])[
            start - token_offsets[start_block] : stop - token_offsets[start_block]
        ]

    def document(self, place: int) -> np.ndarray:
        """Return the token ids of the document at zero-based index ``place`` in the shard."""
        return self.tokens(*self.document_offsets[place : place + 2])

    def _read(self, start: int, size: int) -> bytes:
        self._file.seek(int(start))
        return self._file.read(int(size))
