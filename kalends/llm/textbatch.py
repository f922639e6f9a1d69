"""Arrow text batches as flat numpy byte arrays, for vectorised text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
#: For work whose arrays take around a hundred bytes for each byte of text.
SMALL_CHUNK_BYTES = 1 << 18
_WORD_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 9, 10, 11, 12, 13]] = True
_BYTE_CODE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.int64).astype(np.uint64) | np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes.astype(np.int64)) // limit
        cuts = np.flatnonzero(np.diff(block, prepend=-1)) if len(block) else []
        for start, end in zip(cuts, [*cuts[1:], batch.num_rows], strict=True):
            yield batch.slice(start, end - start)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column and the start of each row (one more entry for the end); nulls are empty."""
    values = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2], np.uint8) if values.buffers()[2] else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_table(name: str, base: np.uint64, size: int) -> np.ndarray:
    known = _powers.get(name)
    if known is None or len(known) < size:
        steps = np.full(max(size, CHUNK_BYTES), base, np.uint64)
        steps[0] = 1
        known = _powers[name] = np.multiply.accumulate(steps)
    return known[:size]


class SpanHasher:
    """64-bit hashes of any spans of a byte array, from one running sum over it.

    Equal byte strings have equal hashes wherever they lie, in any batch and any process.
    """

    def __init__(self, data: np.ndarray):
        inverse = np.uint64(pow(int(_WORD_BASE), -1, 2**64))
        self._back = _power_table("back", inverse, len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODE[data] * _power_table("forth", _WORD_BASE, len(data)), out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return data + (((data >= 65) & (data <= 90)).view(np.uint8) << 5)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every run of bytes other than ASCII white space; words never cross rows."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_IS_SPACE[data]
    edge = np.diff(inside)
    starts, ends = edge[:-1] == 1, edge[1:] == -1
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    borders = borders[(inside[borders] == 1) & (inside[borders + 1] == 1)]
    starts[borders] = True
    ends[borders - 1] = True
    at = np.flatnonzero(starts)
    return at, np.flatnonzero(ends) + 1, np.searchsorted(offsets, at, side="right") - 1
