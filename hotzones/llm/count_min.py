"""Count-min sketch for detecting possible duplicates among 64-bit keys.

Counters only increase, so counts are never underestimated and there are no false negatives.
The sketch is split into fixed-size shards, and the shard count scales with the number of keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    getbit,
    posexplode,
    shiftright,
    shiftrightunsigned,
)

from hotzones.llm import ragged
from hotzones.llm.batches import (
    to_list_array,
    map_groups,
    rebatch_arrays,
    flatten_list_array,
)

DEPTH = 2
_WIDTH_BITS = 22
_WIDTH = 2**_WIDTH_BITS
_SHARD_CELLS = DEPTH * _WIDTH

# At this load factor, the false positive rate is about 1 in 70.
KEYS_PER_SHARD = _WIDTH // 8

PARTIAL_SCHEMA = "shard long, cells array<int>, counts array<tinyint>"
_KEY_BATCH_SIZE = 2**20


class CountMin:
    """Sketch layout sized for about `expected_keys` distinct keys.

    Exceeding that number only increases the false positive rate.
    """

    def __init__(self, expected_keys: int):
        self.shards = min(
            expected_keys // KEYS_PER_SHARD + 1, 2 ** (64 - DEPTH * _WIDTH_BITS)
        )
        self.bitmap_bytes = self.shards * _SHARD_CELLS // 8

    def sketch(self, keys: Iterable[np.ndarray]) -> Iterator[list]:
        """Count one partition's keys as sparse `PARTIAL_SCHEMA` rows, with counts capped at two."""
        for (batch,) in rebatch_arrays(
            ([key_array] for key_array in keys), _KEY_BATCH_SIZE
        ):
            cells, counts = np.unique(
                np.concatenate(self._cells(batch)), return_counts=True
            )
            shards, cells = np.divmod(cells, _SHARD_CELLS)
            offsets = ragged.run_offsets(shards)
            yield [
                shards[offsets[:-1]],
                to_list_array(cells, offsets),
                to_list_array(np.minimum(counts, 2), offsets),
            ]

    def merge(self, sketches: DataFrame) -> DataFrame:
        """Merge partial sketches into `(shard, bits)`, with a bit set for each counter above one.

        Even a hot key adds only one entry to its shard per partial sketch.
        """

        def merge_shard(partials: pa.Table) -> list:
            cells = flatten_list_array(partials["cells"])[0]
            counts = flatten_list_array(partials["counts"])[0]
            counters = np.zeros(_SHARD_CELLS, np.int32)
            np.add.at(counters, cells, counts.astype(np.int32))
            bits = np.packbits(counters > 1, bitorder="little").view("<i8")
            return [
                [partials["shard"][0].as_py()],
                to_list_array(bits, np.array([0, len(bits)])),
            ]

        return map_groups(
            sketches, ["shard"], merge_shard, "shard long, bits array<long>"
        )

    def bitmap(self, merged_sketch: DataFrame) -> np.ndarray:
        """Collect a merged sketch to the driver for `may_repeat`. Check `bitmap_bytes` first."""
        table = merged_sketch.toArrow()
        bits = np.zeros((self.shards, _SHARD_CELLS // 64), np.int64)
        bits[table["shard"].to_numpy()] = flatten_list_array(table["bits"])[0].reshape(
            -1, bits.shape[1]
        )
        return bits.ravel()

    def may_repeat(self, bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys whose minimum counter is greater than one."""
        return np.all(
            [bitmap[cells >> 6] >> (cells & 63) & 1 for cells in self._cells(keys)], 0
        )

    def rows_that_may_repeat(
        self, merged_sketch: DataFrame, df: DataFrame
    ) -> DataFrame:
        """Filter to rows whose `key` may be a duplicate.

        Applies the same check as `may_repeat`, but uses joins to support sketches of any size.
        """
        words = merged_sketch.select(
            "shard", posexplode("bits").alias("at", "word")
        ).filter("word != 0")
        words = words.selectExpr(
            f"shard * {_SHARD_CELLS // 64} + at AS word_no", "word"
        )
        for row in range(DEPTH):
            cell = self._cell(col("key"), row)
            joined_df = df.join(words, shiftright(cell, 6) == col("word_no"))
            df = joined_df.filter(getbit("word", (cell % 64).cast("int")) == 1).select(
                df.columns
            )
        return df

    def _cells(self, keys: np.ndarray) -> list[np.ndarray]:
        shard_start = (keys >> DEPTH * _WIDTH_BITS) % self.shards * _SHARD_CELLS
        columns = [keys >> row * _WIDTH_BITS & _WIDTH - 1 for row in range(DEPTH)]
        return [
            (shard_start + row * _WIDTH + columns[row]).view(np.int64)
            for row in range(DEPTH)
        ]

    def _cell(self, key: Column, row: int) -> Column:
        shard_start = (
            shiftrightunsigned(key, DEPTH * _WIDTH_BITS) % self.shards * _SHARD_CELLS
        )
        column = shiftrightunsigned(key, row * _WIDTH_BITS).bitwiseAND(_WIDTH - 1)
        return shard_start + row * _WIDTH + column
