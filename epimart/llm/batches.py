"""Handing rows to NumPy inside a task, in pieces of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# The working arrays for this much text stay in the processor's cache.
SLICE_BYTES = 1 << 17


def text_or_empty(text: Column | str) -> Column:
    """A text as the operators see it: null is empty, and a broken UTF-8 sequence is U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_text_batches(
    text: Column | str,
    returns: str,
    compute: Callable[[list[str]], Sequence],
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """A column that `compute` derives from lists of whole texts, one value for each text."""
    kind = to_arrow_type(DataType.fromDDL(returns))

    def over_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_slices(batch, slice_bytes):
                yield pa.array(compute(texts), kind)

    return F.arrow_udf(over_texts, returns)(text_or_empty(text))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[list[str]]:
    """Texts without nulls, in lists of up to `slice_bytes`. A longer text comes alone and whole."""
    for part in iter_bounded_slices(
        pc.binary_length(texts).to_numpy() + 1, slice_bytes
    ):
        yield texts[part].to_pylist()


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into runs whose sizes add up to at most `limit`, or that hold a single item."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        room = ends[start] - sizes[start] + limit
        stop = max(start + 1, int(np.searchsorted(ends, room, side="right")))
        yield slice(start, stop)
        start = stop


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches that are sorted by numeric `keys`, so that no group lies in two of them.

    Each batch comes with the row offsets that bound its groups. The caller bounds a group's size.
    """
    held = None
    for batch in filter(len, batches):
        rows = batch if held is None else pa.concat_batches([held, batch])
        changes = np.any(
            [column[1:] != column[:-1] for column in columns_to_numpy(rows, *keys)],
            axis=0,
        )
        bounds = np.append(0, np.flatnonzero(changes) + 1)
        if bounds[-1]:
            yield rows[: bounds[-1]], bounds
        held = rows[bounds[-1] :]
    if held is not None:
        yield held, np.array([0, len(held)])


def columns_to_numpy(rows: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Columns of numbers or booleans as NumPy arrays."""
    return [rows[name].to_numpy(zero_copy_only=False) for name in names]


def to_code_points(text: str) -> np.ndarray:
    """The code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def all_characters() -> np.ndarray:
    """Every code point as a one-character string, to build lookup tables from."""
    return np.arange(0x110000, dtype=np.uint32).view("U1")


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, and last of all where they end."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with the given starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def splitmix64(keys: np.ndarray, salt: int | np.ndarray) -> np.ndarray:
    """Random-looking 64-bit integers that depend on nothing but key and salt (SplitMix64)."""
    step = (np.atleast_1d(salt).astype(np.uint64) + np.uint64(1)) * np.uint64(
        0x9E3779B97F4A7C15
    )
    mixed = keys.astype(np.uint64) + step
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> np.uint64(31))).view(np.int64)


def uniform(keys: np.ndarray, salt: int | np.ndarray) -> np.ndarray:
    """Draws from [0, 1) that a task repeats exactly when it is run again."""
    return (splitmix64(keys, salt).view(np.uint64) >> np.uint64(11)) * 2.0**-53
