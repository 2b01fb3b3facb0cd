"""Versioned outputs that a later run replaces in full: models, exports and tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import SparkSession

from hotzones import files

_PUBLISH_MARKER = "_PUBLISHED"


class VersionedOutput:
    """A directory of numbered versions, of which readers get the latest published one.

    Unlike an overwrite, this keeps the output available at all times, and a failed run leaves the
    previous version current. Old versions are retained; cleanup is up to their owner.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")

    @contextmanager
    def replace(self) -> Iterator[str]:
        """Yield a new path to write to; it becomes the latest version if the block succeeds."""
        versions = [
            int(path[-6:])
            for path in files.glob(self._spark, self._folder, "version-??????")
        ]
        path = f"{self._folder}/version-{max(versions, default=0) + 1:06d}"
        yield path
        files.write_text(self._spark, f"{path}/{_PUBLISH_MARKER}", "")

    def latest(self) -> str:
        """Return the path of the latest published version."""
        markers = files.glob(
            self._spark, self._folder, f"version-??????/{_PUBLISH_MARKER}"
        )
        if not markers:
            raise FileNotFoundError(f"nothing has been published in {self._folder}")
        return markers[-1].removesuffix(f"/{_PUBLISH_MARKER}")


def save_kmeans(spark: SparkSession, model: KMeansModel, folder: str) -> None:
    """Save a model in MLlib's format and publish it as the version that `load_kmeans` returns."""
    with VersionedOutput(spark, folder).replace() as path:
        model.save(path)


def load_kmeans(spark: SparkSession, folder: str) -> KMeansModel:
    """Load the latest model published in `folder`."""
    return KMeansModel.load(VersionedOutput(spark, folder).latest())
