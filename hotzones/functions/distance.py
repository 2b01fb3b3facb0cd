"""Euclidean nearest-center search as a column expression."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    arrow_udf,
    col,
    expr,
    struct,
)

Point = Sequence[float]

# A sequence of numeric column names, or the name of a single array column.
Features = Sequence[str] | str

# When centers x dimensions exceeds this, the generated Java method exceeds the JIT compiler's
# size limit and runs many times slower than a vectorized search in NumPy.
MAX_INLINE_TERMS = 80


def feature_columns(features: Features) -> list[str]:
    """Return the feature column names as a list."""
    return [features] if isinstance(features, str) else list(features)


def coordinates_sql(features: Features, dimensions: int) -> list[str]:
    """Return one SQL expression of type double per feature dimension."""
    if isinstance(features, str):
        return [f"double(get(`{features}`, {axis}))" for axis in range(dimensions)]
    return [f"double(`{name}`)" for name in features]


def double_sql(value: float) -> str:
    """Format a double as a SQL expression without losing precision."""
    return f"double('{float(value)!r}')"


def squared_distance_sql(left: Sequence[str], right: Sequence[str]) -> str:
    """Return SQL for the squared distance between two points given as SQL expressions."""
    return " + ".join(f"pow({a} - {b}, 2)" for a, b in zip(left, right, strict=True))


def argmin_cost(cost_exprs: Sequence[str]) -> Column:
    """Return the non-null minimum of SQL expressions as struct<index, cost>; ties go to the first."""
    costs = expr(f"array({', '.join(cost_exprs)})")
    min_cost = array_min(costs)
    index = (array_position(costs, min_cost) - 1).cast("int")
    return struct(index.alias("index"), min_cost.alias("cost"))


def nearest_center(
    features: Features,
    centers: Sequence[Point],
    max_inline_terms: int = MAX_INLINE_TERMS,
) -> Column:
    """Return each row's nearest center as struct<index, cost>; ties go to the lowest index.

    `cost` is the squared distance. The inline SQL and vectorized implementations sum the same
    terms in the same order, so their results are bitwise identical.
    """
    coordinates = coordinates_sql(features, len(centers[0]))
    if len(centers) * len(coordinates) > max_inline_terms:
        point = col(features) if isinstance(features, str) else array(*features)
        return _make_vectorized_search(np.array(centers, dtype=float))(
            point.cast("array<double>")
        )
    return argmin_cost(
        [
            squared_distance_sql(coordinates, [double_sql(x) for x in center])
            for center in centers
        ]
    )


def _make_vectorized_search(centers: np.ndarray):
    @arrow_udf("index int, cost double")
    def search(points: pa.Array) -> pa.Array:
        values = points.flatten().to_numpy(zero_copy_only=False)
        axes = np.ascontiguousarray(values.reshape(len(points), centers.shape[1]).T)
        best_index = np.zeros(len(points), dtype=np.int32)
        best_cost = np.full(len(points), np.inf)
        with np.errstate(over="ignore"):
            for index, center in enumerate(centers):
                cost = sum((axis - x) ** 2 for axis, x in zip(axes, center))
                best_index[cost < best_cost] = index
                np.minimum(best_cost, cost, out=best_cost)
        return pa.StructArray.from_arrays([best_index, best_cost], ["index", "cost"])

    return search
