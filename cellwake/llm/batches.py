"""Arrow helpers that pass text to Python workers as UTF-8 bytes in size-limited batches."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellwake.llm.arrays import iter_batch_slices

BATCH_BYTES = 2**20

# Added to each row's text size so that batches of empty texts stay bounded.
_ROW_OVERHEAD_BYTES = 256


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    text = col(text) if isinstance(text, str) else text
    return coalesce(text.cast("binary"), lit(b""))


def parse_arrow_schema(schema: str) -> pa.Schema:
    """The Arrow form of a column list such as ``doc_id long, text string``."""
    return to_arrow_schema(StructType.fromDDL(schema))


def rows_to_columns(rows: Sequence[Sequence], num_columns: int) -> list[Sequence]:
    """Transpose rows into columns, returning ``num_columns`` empty columns for empty input."""
    return list(zip(*rows)) or [()] * num_columns


def map_text_batches(
    df: DataFrame,
    func: Callable[[list[bytes], pa.RecordBatch], Sequence],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Transform each Arrow batch with ``func(texts, batch)``, which returns the output columns."""
    arrow_schema = parse_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _slice_by_bytes(batch["text"], batch_bytes):
                columns = func(
                    batch["text"][batch_slice].to_pylist(), batch[batch_slice]
                )
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.withColumn("text", encode_utf8("text")).mapInArrow(apply, schema)


def apply_text_udf(
    func: Callable[..., Sequence],
    schema: str,
    text: Column | str,
    *extra_columns: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF that returns one struct per row.

    ``func`` takes a list of texts and a list per extra column, and returns a column per field.
    """
    arrow_schema = parse_arrow_schema(schema)

    def apply(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        results = [pa.array([], pa.struct(arrow_schema))]
        for batch_slice in _slice_by_bytes(texts, BATCH_BYTES):
            columns = func(
                *(column[batch_slice].to_pylist() for column in (texts, *extra_arrays))
            )
            results.append(
                pa.record_batch(list(columns), schema=arrow_schema).to_struct_array()
            )
        return pa.concat_arrays(results)

    return arrow_udf(apply, schema)(encode_utf8(text), *extra_columns)


def _slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    return iter_batch_slices(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, max_bytes
    )
