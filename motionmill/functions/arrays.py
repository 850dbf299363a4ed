"""Convert equal-length lists between Arrow and NumPy without creating per-value Python objects."""

import numpy as np
import pyarrow as pa


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int = -1) -> np.ndarray:
    """Convert equal-length lists to matrix rows. Pass ``width`` if the input may be empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to lists, flattening extra dimensions. Inverse of :func:`to_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * (matrix.size // len(matrix))
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
