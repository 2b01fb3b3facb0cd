"""Exactly-once Parquet tables for `foreachBatch`, which may deliver a micro-batch twice.

Every write goes to a new directory and is committed once a small index file lists it. Nothing is
modified in place, so a job may fail at any point and readers never see a partial micro-batch. A
table is partitioned into buckets, so that a micro-batch can read only those that it affects.
"""

from __future__ import annotations

import json
import zlib
from collections import deque
from collections.abc import Callable, Collection, Container
from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import LongType, StructField, StructType

from hotzones import files
from hotzones.runtime import job_settings, run_concurrently
from hotzones.sources.tables import create_local_df

# Number of micro-batches between compactions of the directories that a bucket has accumulated.
FOLD_EVERY = 16

# Bucket expression for an append-only table that its job never reads back.
BY_ARRIVAL = "batch_id div 256"

_LIST_WITHOUT_A_JOB = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "128"}

Retention = Callable[[DataFrame], DataFrame]

# Maps each bucket to its data directories, oldest first.
_Index = dict[int, list[str]]


class BatchLog:
    """A table with one result per micro-batch; rewriting a micro-batch replaces its result.

    `bucket` is a SQL expression that maps each row to an integer. Concurrent writers are not
    supported. To seed the table before the stream starts, write the rows as batch -1.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        bucket: str = BY_ARRIVAL,
    ):
        self._spark = spark
        self._path = path
        self._bucket = bucket
        data_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.columns = data_schema.names
        self._schema = StructType([*data_schema, StructField("batch_id", LongType())])
        # Stagger compaction across a job's tables, so that no micro-batch has to compact them all.
        self._turn = 2 * zlib.crc32(path.rpartition("/")[2].encode())
        self._read_text = lru_cache(2)(partial(files.read_text, spark))
        self._own_indexes: deque[tuple[files.ManagedPath, set[str]]] = deque()
        self._own_folders: dict[str, files.ManagedPath] = {}

    def write(
        self,
        rows: DataFrame,
        batch_id: int,
        retain: Retention = lambda rows: rows,
        rewrite: Collection[int] = (),
    ) -> None:
        """Commit the result of a micro-batch. Columns outside the table schema are dropped.

        `retain` reduces existing rows during compaction. Buckets in `rewrite` are compacted now.
        """
        versions = self._versions()
        if versions and versions[-1][0] > batch_id + 1:
            raise RuntimeError(
                f"{self._path} is ahead of micro-batch {batch_id}, so its checkpoint was lost; "
                "start the job in a new folder"
            )
        index = self._index(batch_id, versions)
        to_compact = (
            self._worth_folding(index)
            if (batch_id + self._turn) % FOLD_EVERY == 0
            else {}
        )
        to_compact |= {bucket: index[bucket] for bucket in rewrite}
        outputs = {f"batch{batch_id}": rows.withColumn("batch_id", lit(batch_id))}
        if to_compact:
            outputs = {
                "folded": retain(self._load(rows.sparkSession, to_compact)),
                **outputs,
            }
        for bucket, dir_names in to_compact.items():
            index[bucket] = index[bucket][: -len(dir_names)]
        writes = [partial(self._store, *output) for output in outputs.items()]
        for dir_name in run_concurrently(self._spark, *writes):
            for path in files.glob(
                self._spark, f"{self._path}/{dir_name}", "_bucket=*"
            ):
                index.setdefault(int(path.rpartition("=")[2]), []).append(dir_name)

        attempt = (
            max(
                (number for batch, number, _ in versions if batch == batch_id),
                default=0,
            )
            + 1
        )
        index_file = files.ManagedPath(
            self._spark, f"{self._path}/_index", f"{batch_id}_{attempt}_"
        )
        entries = {
            bucket: dir_names for bucket, dir_names in index.items() if dir_names
        }
        files.write_text(self._spark, index_file.path, json.dumps(entries))
        self._own_indexes.append((index_file, set().union(*entries.values())))
        self.vacuum(keep=FOLD_EVERY + 1)

    def vacuum(self, keep: int) -> None:
        """Delete files written by this instance that its last `keep` commits do not reference."""
        while len(self._own_indexes) > keep:
            self._own_indexes.popleft()[0].remove()
        for name in set(self._own_folders).difference(
            *(used for _, used in self._own_indexes)
        ):
            self._own_folders.pop(name).remove()

    def read(
        self, before: int | None = None, buckets: Container[int] | None = None
    ) -> DataFrame:
        """Read rows with their `batch_id`, optionally `before` a micro-batch or from `buckets`."""
        index = self._index(before)
        pruned = {
            bucket: index[bucket]
            for bucket in index
            if buckets is None or bucket in buckets
        }
        return self._load(self._spark, pruned)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read back the micro-batch that was just written, to avoid recomputing it."""
        return self._load(self._spark, self._added_by(batch_id))

    def buckets(self, before: int | None = None) -> set[int]:
        """Return the non-empty buckets."""
        return set(self._index(before))

    def touched(self, batch_id: int, margin: int = 0) -> set[int]:
        """Return the buckets within `margin` of those that a micro-batch has just written to."""
        offsets = range(-margin, margin + 1)
        return {
            bucket + offset for bucket in self._added_by(batch_id) for offset in offsets
        }

    def batches(self, before: int | None = None) -> range:
        """Return the range of batch IDs that `read` would cover."""
        ids = [
            batch for batch, *_ in self._versions() if before is None or batch < before
        ]
        return range(min(ids[0], 0), ids[-1] + 1) if ids else range(0)

    def _versions(self) -> list[tuple[int, int, str]]:
        paths = files.glob(self._spark, f"{self._path}/_index", "*_*_-*")
        return sorted(
            (*map(int, path.rpartition("/")[2].split("_")[:2]), path) for path in paths
        )

    def _index(self, before: int | None = None, versions: list | None = None) -> _Index:
        for batch, _, path in reversed(
            self._versions() if versions is None else versions
        ):
            if before is None or batch < before:
                entries = json.loads(self._read_text(path))
                return {int(bucket): dir_names for bucket, dir_names in entries.items()}
        return {}

    def _added_by(self, batch_id: int) -> _Index:
        index = self._index(batch_id + 1)
        prefix = f"batch{batch_id}-"
        return {
            key: names[-1:]
            for key, names in index.items()
            if names[-1].startswith(prefix)
        }

    def _worth_folding(self, index: _Index) -> _Index:
        """Select directories to compact. A large first one is not rewritten for a few late rows."""
        candidates = {}
        for bucket, names in index.items():
            if len(names) > 1:
                base_size, *delta_sizes = (
                    files.size(self._spark, self._part(name, bucket)) for name in names
                )
                candidates[bucket] = (
                    names if base_size <= 2 * sum(delta_sizes) else names[1:]
                )
        return {bucket: names for bucket, names in candidates.items() if len(names) > 1}

    def _part(self, dir_name: str, bucket: int) -> str:
        return f"{self._path}/{dir_name}/_bucket={bucket}"

    def _load(self, spark: SparkSession, index: _Index) -> DataFrame:
        paths = [
            files.escape_glob(self._part(name, key))
            for key in index
            for name in index[key]
        ]
        if not paths:
            return create_local_df(spark, [], self._schema)
        with job_settings(spark, _LIST_WITHOUT_A_JOB):
            return spark.read.schema(self._schema).parquet(
                *paths, recursiveFileLookup=True
            )

    def _store(self, prefix: str, rows: DataFrame) -> str:
        output_dir = files.ManagedPath(self._spark, self._path, prefix)
        self._own_folders[dir_name := output_dir.path.rpartition("/")[2]] = output_dir
        bucketed_df = rows.to(self._schema).withColumn("_bucket", expr(self._bucket))
        bucketed_df.write.partitionBy("_bucket").parquet(output_dir.path)
        return dir_name
