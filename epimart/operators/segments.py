"""Change point detection: split each key's series into optimal piecewise-constant segments."""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Series of similar length are solved together, in blocks small enough to fit in the CPU cache.
_VALUES_PER_BLOCK = 40_000

# Costs within the tolerance count as tied. The tie-break penalty, added per segment, exceeds the
# tolerance, so ties resolve in favour of fewer segments.
_TIE_TOLERANCE = 1e-11
_SEGMENT_TIE_BREAK_PENALTY = 1e-9


def find_segment_ends(series: Column, penalty: float, min_length: int) -> Column:
    """Return the exclusive end index of each optimal segment in an array of doubles.

    A segmentation costs `penalty` per segment plus the squared deviations from each segment's mean.
    Ties are broken by fewest segments, then by earliest boundaries. A series too short for two
    segments of `min_length` is returned as one segment.

    Uses optimal partitioning (Jackson et al., 2005). The recurrence cannot be expressed in SQL, so
    it runs in NumPy on the executors; runtime is quadratic in the length of a series.
    """

    # Nested so that the helpers are pickled by value and executors do not need this package.
    def segment_block(block: list[np.ndarray]) -> list[list[int]]:
        lengths = np.array([len(values) for values in block])
        max_length = lengths.max()
        row_indices = np.arange(len(block))
        prefix_sums = np.zeros((len(block), max_length + 1))
        for row, values in enumerate(block):
            prefix_sums[row, 1 : len(values) + 1] = np.cumsum(values - values.mean())

        # suffix_cost[:, i] is the minimum cost of values[i:], minus their sum of squares, which is
        # the same for every segmentation. Iterating backwards lets the earliest boundary win ties.
        suffix_cost = np.full_like(prefix_sums, np.inf)
        suffix_cost[row_indices, lengths] = 0.0
        best_end = np.repeat(lengths[:, None], max_length + 1, axis=1)
        for start in range(max_length - min_length, -1, -1):
            min_end = start + min_length
            segment_lengths = np.arange(min_length, max_length - start + 1)
            cost = (
                suffix_cost[:, min_end:]
                - (prefix_sums[:, min_end:] - prefix_sums[:, start, None]) ** 2
                / segment_lengths
            )
            min_cost = cost.min(axis=1)
            in_bounds = min_end <= lengths
            suffix_cost[in_bounds, start] = (
                min_cost[in_bounds] + penalty + _SEGMENT_TIE_BREAK_PENALTY
            )
            best_end[in_bounds, start] = (
                min_end
                + (cost <= min_cost[:, None] + _TIE_TOLERANCE).argmax(axis=1)[in_bounds]
            )

        segment_ends = [[best_end[row, 0]] for row in row_indices]
        for row, ends in enumerate(segment_ends):
            while ends[-1] < lengths[row]:
                ends.append(best_end[row, ends[-1]])
        return segment_ends

    @F.pandas_udf("array<int>")
    def segment_ends_udf(batch: pd.Series) -> pd.Series:
        sorted_batch = batch.sort_values(
            key=lambda arrays: arrays.map(len), ascending=False
        )
        segment_ends = []
        while (offset := len(segment_ends)) < len(batch):
            block_size = max(1, _VALUES_PER_BLOCK // len(sorted_batch.iloc[offset]))
            segment_ends += segment_block(
                list(sorted_batch.iloc[offset : offset + block_size])
            )
        return pd.Series(segment_ends, index=sorted_batch.index).sort_index()

    return segment_ends_udf(series)
