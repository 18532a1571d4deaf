"""Vector operations on fixed-length arrays of doubles.

The arithmetic is unrolled element by element, because `zip_with` and `aggregate` are
interpreted and would disable whole-stage code generation.
"""

import json

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: np.ndarray) -> Column:
    """Convert a NumPy array to a literal, sent to the JVM as one JSON string rather than per element."""
    data_type = "array<" * values.ndim + "double" + ">" * values.ndim
    return F.from_json(F.lit(json.dumps(values.tolist())), data_type)


def array_to_columns(vector: Column, length: int) -> list[Column]:
    """Return the elements of an array as separate columns."""
    return [vector[index] for index in range(length)]


def squared_distance(left: Column, right: Column, length: int) -> Column:
    """Return the squared Euclidean distance between two arrays."""
    diffs = (
        a - b
        for a, b in zip(array_to_columns(left, length), array_to_columns(right, length))
    )
    return sum(diff**2 for diff in diffs)


def distance_to_box(vector: Column, low: Column, high: Column, length: int) -> Column:
    """Return the Euclidean distance to the bounding box from `low` to `high`, or 0 inside it."""
    axis_distances = (
        F.greatest(low[index] - value, value - high[index], F.lit(0.0))
        for index, value in enumerate(array_to_columns(vector, length))
    )
    return F.sqrt(sum(distance**2 for distance in axis_distances))
