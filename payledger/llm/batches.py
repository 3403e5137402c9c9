"""Apply vectorized Arrow transforms to a text column, slicing batches to limit task memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ArrowTransform = Callable[[pa.Array], Sequence[pa.Array | np.ndarray | list]]

# Per-row overhead added to the text size, so that slices of short texts also have a bounded row count.
_ROW_BYTES = 256


def map_column_in_arrow(
    df: DataFrame,
    input_col: str,
    transform: ArrowTransform,
    output_ddl: str,
    slice_bytes: int = 1 << 20,
) -> DataFrame:
    """Replace `input_col` with the columns that `transform` returns, as declared in `output_ddl`."""
    output_schema = StructType.fromDDL(output_ddl)
    passthrough_fields = [field for field in df.schema if field.name != input_col]
    arrow_schema = to_arrow_schema(output_schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, input_col, slice_bytes):
            passthrough = batch.drop_columns(input_col)
            names = [*passthrough.schema.names, *arrow_schema.names]
            typed_outputs = zip(
                transform(batch[input_col]), arrow_schema.types, strict=True
            )
            yield pa.record_batch(
                [
                    *passthrough.columns,
                    *(_to_arrow_array(*pair) for pair in typed_outputs),
                ],
                names,
            )

    return df.mapInArrow(
        transform_batches, StructType([*passthrough_fields, *output_schema])
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `slice_bytes` bytes of `column`, plus one extra row."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch[column]).to_numpy().astype(np.int64) + _ROW_BYTES
        )
        starts = np.flatnonzero(
            np.diff((np.cumsum(row_sizes) - row_sizes) // slice_bytes, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def _to_arrow_array(
    values: pa.Array | np.ndarray | list, data_type: pa.DataType
) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
