"""Words of whole texts as numpy arrays.

Arrow batches of texts are read in slices of bounded size, straight from
their byte buffers. A word is a run of bytes that a table calls word bytes;
every class used here splits at ASCII characters only, so working on UTF-8
bytes gives the same words as working on characters. Words get a 64-bit hash,
computed for all words of a slice at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BYTES = np.arange(256)
# Anything but space, tab, line feed, vertical tab, form feed, carriage return.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
# Digits, letters a-z and all non-ASCII characters.
ALPHANUMERIC = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can be used."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _shifted(values: np.ndarray, by: int) -> np.ndarray:
    """values[i + by] at i; zeros where there is none."""
    out = np.zeros_like(values)
    if by < len(values):
        out[: len(values) - by] = values[by:]
    return out


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the `length` word hashes from each position on, built from
    sequences of doubled length. Positions too near the end of the array, or
    whose sequence leaves its document, hold values of no use."""
    out, covered, part, size = None, 0, words, 1
    while covered < length:
        if length & size:
            out = part if out is None else mix(out * np.uint64(_BASE) + _shifted(part, covered))
            covered += size
        part, size = mix(part * np.uint64(0xC2B2AE3D27D4EB4F) + _shifted(part, size)), size * 2
    return out


@dataclass
class Words:
    """The words of some consecutive rows: byte `start` and `end` in `data`,
    and for row r the words `first[r]` to `first[r + 1]`."""

    row: int
    rows: int
    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @cached_property
    def _sums(self) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _powers_of(_BASE, len(self.data)), out=sums[1:])
        return sums

    def hashed_to(self, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes from each word's start to `end`."""
        return mix((self._sums[end] - self._sums[self.start]) * _powers_of(_INVERSE, len(self.data) + 1)[self.start])

    @cached_property
    def hash(self) -> np.ndarray:
        return self.hashed_to(self.end)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def doc(self) -> np.ndarray:
        """Row of each word, counted from the slice's first row."""
        return np.repeat(np.arange(self.rows), self.counts)

    def whole_windows(self, length: int) -> np.ndarray:
        """Whether `length` words from each word on lie in its document."""
        left = np.repeat(self.first[1:], self.counts) - np.arange(len(self.start))
        return left >= length


def byte_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of rows of about `max_bytes`; a
    longer text is a slice of its own. NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        end = min(end, len(texts))
        yield row, data[offsets[row] : offsets[end]], (offsets[row : end + 1] - offsets[row]).astype(np.int64)
        row = end


def words_of(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = True) -> Iterator[Words]:
    """The words of all texts, slice by slice; `lower` turns A-Z to a-z."""
    for row, data, offsets in byte_slices(texts):
        if lower:
            data = LOWER[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = word_bytes[data]
        begins = np.zeros(len(data) + 1, bool)
        begins[offsets] = True  # a word ends with its document
        start = np.flatnonzero(inside[1:] & (~inside[:-1] | begins))
        end = np.flatnonzero(inside[:-1] & (~inside[1:] | begins))
        yield Words(row, len(offsets) - 1, data, offsets, start, end, np.searchsorted(start, offsets))


def column(batch: pa.RecordBatch | pa.Table, name: str, dtype=np.int64) -> np.ndarray:
    """A column without NULLs as a numpy array."""
    return batch.column(name).to_numpy(zero_copy_only=False).astype(dtype) if isinstance(batch, pa.RecordBatch) else batch.column(name).to_numpy().astype(dtype)


def packed(keys: np.ndarray, columns: dict[str, np.ndarray], key_name: str = "bucket", key_type: pa.DataType = pa.int32()) -> pa.RecordBatch:
    """One row for each distinct key, with the key's values of every column as
    the bytes of an array. Values keep their order, so that ids which come in
    runs compress well in a shuffle."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    bounds = np.append(starts, len(keys))
    arrays = [pa.array(keys[starts], key_type)]
    for values in columns.values():
        offsets = (bounds * values.dtype.itemsize).astype(np.int32)
        arrays.append(pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values[order]))]))
    return pa.RecordBatch.from_arrays(arrays, [key_name, *columns])


def unpacked(values: pa.ChunkedArray | pa.Array, dtype) -> np.ndarray:
    """All values of a column of packed arrays, one after the other."""
    chunks = values.chunks if isinstance(values, pa.ChunkedArray) else [values]
    parts = []
    for chunk in chunks:
        if len(chunk):
            ends = np.frombuffer(chunk.buffers()[1], np.int32)[chunk.offset : chunk.offset + len(chunk) + 1]
            if ends[-1] > ends[0]:
                parts.append(np.frombuffer(chunk.buffers()[2], np.uint8)[ends[0] : ends[-1]].copy().view(dtype))
    return np.concatenate(parts) if parts else np.zeros(0, dtype)
