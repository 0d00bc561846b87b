"""Vectorized word tokenization and hashing, operating directly on Arrow's UTF-8 buffer."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from batchgate.llm.arrays import concat_ranges, mix64, segment_sum

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Byte ranges in text order, with the number of ranges per text."""

    starts: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray


@dataclass(frozen=True)
class TextBuffer:
    """Texts stored in a contiguous byte buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        """Build a buffer from a string column, treating nulls as empty strings."""
        column = column.fill_null("").cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def lowered(self) -> TextBuffer:
        """Return a copy with ASCII letters lowercased and all other bytes unchanged."""
        is_upper = self.data - ord("A") < 26
        return TextBuffer(
            self.data | (is_upper.view(np.uint8) * np.uint8(32)), self.offsets
        )

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[:-1] & mask[1:]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        last_idx = np.flatnonzero(mask & ~continues_run[1:])
        return Spans(
            starts,
            last_idx + 1 - starts,
            np.diff(np.searchsorted(starts, self.offsets)),
        )

    def words(self) -> Spans:
        """Return the spans that match ``WORD_PATTERN``."""
        return self.runs(~is_whitespace(self.data))

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range, processing it in 8-byte chunks."""
        windows = uint64_windows(self.data)
        hashes = mix64(windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_spans = np.flatnonzero(lengths > 8)
        num_extra_chunks = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, num_extra_chunks)
        offsets = 8 * concat_ranges(1, num_extra_chunks)
        chunks = (
            windows[starts[span_ids] + offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        hashes[long_spans] += segment_sum(
            mix64(chunks ^ mix64(offsets.view(np.uint64))), num_extra_chunks
        )
        return mix64(hashes + lengths.astype(np.uint64))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - 0x09 < 5)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window at each position as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))
