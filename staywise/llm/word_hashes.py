"""Words of many texts at once, as 64-bit hashes.

Words are runs of bytes other than ASCII white space.  A word's hash depends on
its bytes alone, so it is the same in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time.
SLICE_BYTES = 1 << 21

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_RANDOM = np.random.default_rng(20240229)
BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A well spread one-to-one function of 64-bit integers (splitmix64)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def rolling(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches ``values[start:end]``, whatever their place."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(BASE, len(values)), dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, int(starts[-1]) + 1)[starts] + (ends - starts).astype(np.uint64))


def hashed(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words end."""
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    blank = SPACE[data]
    change = np.flatnonzero(np.diff(np.concatenate([[True], blank, [True]]).astype(np.int8)))
    starts, ends = change[::2], change[1::2]
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    return rolling(BYTE_VALUES[data], starts, ends), np.searchsorted(starts, np.cumsum(lengths + 1))


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``size`` bytes of text, one row at least."""
    offsets = batch[column].cast(pa.large_binary()).buffers()[1]
    shift = batch[column].cast(pa.large_binary()).offset
    ends = np.frombuffer(offsets, dtype=np.int64)[shift : shift + batch.num_rows + 1]
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + size, side="right")) - 1)
        stop = min(stop, batch.num_rows)
        yield start, stop
        start = stop


def texts_of(batch: pa.RecordBatch, column: str, start: int, stop: int) -> list[bytes]:
    """Texts in UTF-8, null as empty."""
    return [x or b"" for x in batch[column].slice(start, stop - start).cast(pa.large_binary()).to_pylist()]
