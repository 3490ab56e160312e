"""Arrays of numbers as bytes that compress well."""

from __future__ import annotations

import numpy as np
import zstandard


def planes(values: np.ndarray) -> bytes:
    """All lowest bytes first, then the next ones; high bytes of small numbers become runs of zeros."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(data, dtype: type) -> np.ndarray:
    """The array that ``planes`` made these bytes of."""
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(dtype).ravel()


def squeezed(values: np.ndarray) -> bytes:
    """``planes`` compressed, for long arrays that pass through Spark as single values."""
    return zstandard.compress(planes(values), 1)


def from_squeezed(data, dtype: type) -> np.ndarray:
    """The array that ``squeezed`` made these bytes of."""
    return from_planes(zstandard.decompress(data), dtype)
