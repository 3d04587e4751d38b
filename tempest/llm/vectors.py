"""Vectors of a column as numpy matrices of scaled integers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LONG = 2.0 ** 63


def scaled(batch: pa.RecordBatch, column: str, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and ``floor(scale * component)`` of the vectors in ``column``,
    one matrix for each length of vector. Vectors that are null or empty, or hold a
    null, NaN or infinite component, are left out. Values beyond a long end at its limits."""
    lists = batch.column(column)
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        matrix = values[starts[rows][:, None] + np.arange(length)]
        usable = np.isfinite(matrix).all(axis=1)
        if usable.any():
            whole = np.floor(scale * matrix[usable])
            yield rows[usable], np.clip(whole, -_LONG, np.nextafter(_LONG, 0)).astype(np.int64)
