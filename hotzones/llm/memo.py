"""Caching of per-word results across batches within a Python worker."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_KEY_BYTES = 48


class ArrowLRUCache:
    """An LRU cache of results for up to `capacity` short string keys.

    Entries are stored in two Arrow arrays. A dict would use five times the memory, and its many
    small objects would prevent the worker from ever releasing it.
    """

    def __init__(self, kind: pa.DataType, capacity: int = 300_000):
        self._keys = pa.array([], pa.string())
        self._values = pa.array([], kind)
        self._capacity = capacity

    def apply(
        self, compute: Callable[[pa.Array], pa.Array], keys: pa.Array
    ) -> pa.Array:
        """Return the results for distinct `keys`, calling `compute` only on cache misses."""
        keys = keys.cast(pa.string())
        key_indices = pc.index_in(self._keys, keys)
        value_indices = np.full(len(keys), -1)
        value_indices[key_indices.drop_null().to_numpy()] = np.flatnonzero(
            key_indices.is_valid()
        )
        all_values = self._values
        if len(misses := np.flatnonzero(value_indices < 0)):
            value_indices[misses] = len(all_values) + np.arange(len(misses))
            all_values = pa.concat_arrays(
                [all_values, compute(keys.take(misses)).cast(all_values.type)]
            )
        values = all_values.take(value_indices)

        is_cacheable = pc.less_equal(pc.binary_length(keys), _MAX_KEY_BYTES)
        is_unused = key_indices.is_null()
        self._keys, self._values = (
            pa.concat_arrays([current.filter(is_cacheable), cached.filter(is_unused)])[
                : self._capacity
            ]
            for current, cached in ((keys, self._keys), (values, self._values))
        )
        return values
