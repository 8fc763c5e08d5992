"""Moving between Arrow batches and NumPy arrays inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from dialworth.session import register_module_by_value

register_module_by_value(__name__)

BLOCK_ROWS = 50_000


def rebatch(
    batches: Iterable[pa.RecordBatch], block_rows: int = BLOCK_ROWS
) -> Iterator[pa.Table]:
    """Regroup a partition's batches into tables of about ``block_rows`` rows."""
    pending, n_rows = [], 0
    for batch in batches:
        pending.append(batch)
        n_rows += batch.num_rows
        if n_rows >= block_rows:
            yield pa.Table.from_batches(pending)
            pending, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(pending)


def to_column_major(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as a matrix with a line per list position and an entry per row."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    values = lists.flatten().to_numpy()
    return values.reshape(len(lists), values.size // max(len(lists), 1)).T.copy()


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """A list per line of the matrix."""
    n_lines, width = matrix.shape
    offsets = np.arange(n_lines + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
