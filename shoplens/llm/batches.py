"""Arrow helpers for functions that run inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def texts_of(column: pa.Array | pa.ChunkedArray) -> list[str]:
    """The column as Python strings; a null text counts as empty."""
    return [t or "" for t in column.to_pylist()]


def numpy_of(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A numeric column as a numpy array, without a copy where Arrow allows it."""
    return column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column.to_numpy()


def short_batches(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that few long texts are Python strings at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def run_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Row numbers at which a new group begins in a table sorted by its integer ``keys``."""
    new = np.zeros(table.num_rows, dtype=bool)
    new[:1] = True
    for key in keys:
        values = numpy_of(table[key])
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str], rows: int = 200_000) -> Iterator[pa.Table]:
    """Tables of at least ``rows`` rows (but for the last) that never cut a group in two.

    The batches must arrive sorted by ``keys``.  Only the group still open at a
    table's end is carried over to the next one.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.num_rows
        if size < rows:
            continue
        table = pa.Table.from_batches(held)
        cut = int(run_starts(table, keys)[-1])
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).combine_chunks().to_batches()
            size = table.num_rows - cut
        else:
            rows = max(rows, 2 * size)  # one group fills the table: look again when it has doubled
    if held:
        yield pa.Table.from_batches(held)
