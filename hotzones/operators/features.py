"""Feature preparation for clustering: validation, vector assembly and train/test splits."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_max,
    col,
    concat,
    conv,
    lit,
    md5,
    rand,
    substring,
    when,
)

from hotzones.defaults import SEED, TRAIN_PERCENT
from hotzones.functions.distance import Features
from hotzones.functions.fields import is_finite
from hotzones.schemas import COORDINATES

TRAIN, TEST = "train", "test"


def has_valid_features(features: Features = COORDINATES) -> Column:
    """Return a predicate that is true when all features are non-null and finite."""
    if isinstance(features, str):
        # Unlike `forall`, these support codegen. The second check is null if an element is null.
        return is_finite(array_max(features)) & ~array_contains(features, float("-inf"))
    return reduce(operator.and_, map(is_finite, features))


def filter_valid_features(df: DataFrame, features: Features = COORDINATES) -> DataFrame:
    """Return the rows whose features are all non-null and finite."""
    return df.filter(has_valid_features(features))


def assemble_features(
    df: DataFrame, features: Features = COORDINATES, output_col: str = "features"
) -> DataFrame:
    """Filter to rows with valid features and assemble them, unscaled, into an MLlib vector."""
    valid_df = filter_valid_features(df, features)
    if isinstance(features, str):
        return valid_df.withColumn(output_col, array_to_vector(col(features)))
    return VectorAssembler(inputCols=list(features), outputCol=output_col).transform(
        valid_df
    )


def split_by_key(
    df: DataFrame, key: str, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> DataFrame:
    """Add deterministic `bucket` (0 to 99) and `split` columns by hashing the key and seed."""
    digest = md5(concat(lit(f"{seed}:"), col(key).cast("string")))
    bucket = (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")
    split_label = when(col("bucket") < train_percent, TRAIN).otherwise(TEST)
    return df.withColumn("bucket", bucket).withColumn("split", split_label)


def split_at_random(
    df: DataFrame, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> DataFrame:
    """Assign each row a random `split` independently, for tables without a key.

    The assignment depends on partitioning, so materialize the result before reusing it.
    """
    split_label = when(rand(seed) < train_percent / 100, TRAIN).otherwise(TEST)
    return df.withColumn("split", split_label)


def training_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(col("split") == TRAIN)


def held_out_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return df.filter(col("split") == TEST)
