"""File utilities for any Hadoop-compatible file system, resolved from the path."""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def _get_java_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape a path for use inside a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under `folder` that match `pattern`."""
    fs, path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    matches = fs.globStatus(path)
    if not matches:
        return []
    # Join the paths into one string in the JVM to avoid several Py4J calls per path.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
    joined_paths = (
        _get_java_class(spark, "scala.collection.mutable.ArraySeq")
        .make(paths)
        .mkString("\0")
    )
    return sorted(joined_paths.split("\0"))


def count_glob_matches(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the paths `glob` would return, without fetching them from the JVM."""
    fs, path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return len(fs.globStatus(path) or ())


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without fetching their names from the JVM."""
    return len(df._jdf.inputFiles())


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def depth(spark: SparkSession, folder: str) -> int:
    """Return the depth of `folder` relative to the file system root."""
    fs, path = _resolve_hadoop_path(spark, folder)
    return fs.makeQualified(path).depth()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to `target`, which must not already exist."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    temp_file = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    fs, temp_path = _resolve_hadoop_path(spark, temp_file)
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()
    move(spark, temp_file, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode("utf-8")
    finally:
        stream.close()


class ManagedPath:
    """A unique path for a new file or folder. The library only ever deletes managed paths."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"

    def remove(self) -> None:
        """Recursively delete the path."""
        fs, path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(path, True)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info) -> None:
        self.remove()


def new_scratch_folder(spark: SparkSession, prefix: str) -> ManagedPath:
    """Name a new folder under `spark.checkpoint.dir`, where every executor can reach it.

    Use it in a `with` block to have it removed afterwards. Only a local session may leave the
    setting out. It then uses the folder that `HOTZONES_SCRATCH` names, or else its warehouse.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = os.environ.get("HOTZONES_SCRATCH") or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    return ManagedPath(spark, root, prefix)
