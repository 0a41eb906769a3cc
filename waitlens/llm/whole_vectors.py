"""Vectors of whole numbers: exact scaling, blocks of rows, and inner products without rounding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waitlens.llm.common import map_batches

#: Longest scaled vector that takes part; squares and inner products of such vectors fit in 64 bits.
LONGEST = 2 ** 29
#: Rows in a block.
BLOCK = 8_192


def whole_vector(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component x, worked out in double precision.

    Null for a vector that is null or empty, holds a null or non-finite component, or is so long
    that its square may not fit in 64 bits.
    """
    most = LONGEST / F.sqrt(F.size(vector))
    sound = (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < most, F.lit(False)))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")))


def in_blocks(rows: DataFrame, vector: str = "vector", size: int = BLOCK) -> DataFrame:
    """Pack rows into blocks of vectors of one width.

    Every column becomes one array of all rows' values; arrays are joined end to end.
    """
    fields = [f if isinstance(f.dataType, T.ArrayType) else T.StructField(f.name, T.ArrayType(f.dataType)) for f in rows.schema]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = pc.list_value_length(batch.column(vector)).to_numpy(zero_copy_only=False)
            for width in np.unique(widths):
                same = batch.filter(pa.array(widths == width))
                for first in range(0, same.num_rows, size):
                    columns = [c.flatten() if pa.types.is_list(c.type) else c for c in same.slice(first, size).columns]
                    yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns],
                                                     names=batch.schema.names)

    return map_batches(rows, pack, T.StructType(fields))


def matrix_of(block: dict[str, pa.ListScalar], vector: str, count: int) -> np.ndarray:
    """The block's vectors as rows of 64-bit whole numbers."""
    return block[vector].values.to_numpy(zero_copy_only=False).astype(np.int64).reshape(count, -1)


def lengths(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(matrix.astype(float)).sum(axis=1))


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of every row of ``left`` with every row of ``right``."""
    if lengths(left).max(initial=0) * lengths(right).max(initial=0) < 2 ** 52:
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    return left @ right.T
