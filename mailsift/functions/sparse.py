"""Sparse feature rows as numpy arrays, read straight from Arrow."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def sparse_rows(entries: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries per row, and the feature ids and counts of all rows end to end, of a column of (``feature_id``, ``tf``) lists."""
    lengths = entries.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = entries.flatten()
    return lengths, flat.field("feature_id").to_numpy(zero_copy_only=False), flat.field("tf").to_numpy(zero_copy_only=False)
