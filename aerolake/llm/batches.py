"""Running NumPy and Arrow code on the batches of a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Array code is fastest while its temporaries fit the processor's cache.
SLICE_BYTES = 2**19
OUTPUT_BATCH_BYTES = 4 * 2**20


def arrow_batch_udf(
    compute: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """A column function that hands ``compute`` one Arrow array per argument. Other columns stay in the JVM."""

    def apply(*arrays: pa.Array) -> pa.Array:
        return compute(*arrays)

    return arrow_udf(apply, returns)


def in_slices(
    compute: Callable[[pa.Array], pa.Array],
) -> Callable[[pa.Array], pa.Array]:
    """``compute`` for texts of about :data:`SLICE_BYTES` at a time. A longer text is never cut."""

    def sliced(texts: pa.Array) -> pa.Array:
        slice_of_row = np.cumsum(pc.binary_length(texts).to_numpy()) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(slice_of_row)) + 1), len(texts)]
        return pa.concat_arrays(
            [compute(texts[start:end]) for start, end in zip(cuts, cuts[1:])]
        )

    return sliced


def flat_map_rows(
    rows: DataFrame, generate: Callable[..., Iterable[dict]], schema: str
) -> DataFrame:
    """The records that ``generate(*row)`` yields for each row. They leave the worker in batches of bounded size."""
    layout = to_arrow_schema(StructType.fromDDL(schema))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*batch.columns):
                for record in generate(*(value.as_py() for value in row)):
                    held.append(record)
                    size += sum(
                        len(value) if isinstance(value, (bytes, str)) else 8
                        for value in record.values()
                    )
                    if size >= OUTPUT_BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, layout)
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, layout)

    return rows.mapInArrow(expand, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some segments starts when they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` of the given length for each start, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values one to one, with the constants of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def read_uint64_at(data: bytes, positions: np.ndarray) -> np.ndarray:
    """The 64-bit number that starts at each byte position."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))[positions]
