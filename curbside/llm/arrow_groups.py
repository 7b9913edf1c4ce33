"""Working through Arrow batches: by groups of sorted rows, or by slices of bounded text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sorted_groups(batches, key: str):
    """Yield ``(table, starts)``: whole groups of equal ``key`` values and the row where each starts.

    The input must be sorted by ``key`` (an integer column); only the last group of a batch is carried over.
    """
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        keys = table.column(key).to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        if len(starts) > 1:
            yield table.slice(0, int(starts[-1])).combine_chunks(), starts[:-1]
        rest = table.slice(int(starts[-1]))
    if rest is not None:
        yield rest.combine_chunks(), np.array([0])


def text_slices(batches, column: int, max_bytes: int, max_rows: int = 50_000):
    """Slices of the batches whose texts in ``column`` have some ``max_bytes`` together; a longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        before, start = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), 0
        while start < batch.num_rows:
            end = int(np.searchsorted(before, before[start] + max_bytes, side="right")) - 1
            end = max(start + 1, min(end, start + max_rows))
            yield batch.slice(start, end - start)
            start = end
