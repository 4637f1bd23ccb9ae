"""Arrow batches as plain Python values, for operators that go through rows in order."""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle


def value_lists(batch: pa.RecordBatch) -> list[list]:
    """The columns of ``batch`` as lists of Python values, with None for nulls.

    Text and numbers go through numpy, which makes their values many times faster.
    """
    def values(column: pa.Array) -> list:
        kind = column.type
        number = pa.types.is_integer(kind) or pa.types.is_floating(kind) or pa.types.is_boolean(kind)
        if pa.types.is_string(kind) or number and not column.null_count:
            return column.to_numpy(zero_copy_only=False).tolist()
        return column.to_pylist()

    return [values(c) for c in batch.columns]


# Code of this module runs in Python workers; it travels with each task by
# value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
