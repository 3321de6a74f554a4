"""What the corpus operators share: words, and Arrow batches of whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = ASCII_UPPER.lower()


def words(text: str) -> list[bytes]:
    """Words: runs without space or \\x09-\\x0D, the white space that bytes.split knows."""
    return text.encode("utf-8", "surrogatepass").split()


def ascii_lower(column) -> F.Column:
    """Lower-case A-Z only; null becomes empty."""
    return F.translate(F.coalesce(column, F.lit("")), ASCII_UPPER, ASCII_LOWER)


def join_texts(texts: DataFrame, few: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join whole texts with what is known about each document.

    `few` has one narrow row per document. Each task hashes its share of those rows and
    streams the texts past them, so texts are never sorted or spilled.
    """
    return texts.join(few.hint("shuffle_hash"), on, how)


def map_texts(
    df: DataFrame, schema: str, start: Callable[[], Callable[..., tuple]], rows_per_block: int = 256
) -> DataFrame:
    """One output row per input row from a plain function, in Arrow batches.

    `start` runs once per task and returns the function, which takes the row's
    columns and returns the output row. Blocks of a few hundred rows bound the memory
    of very long texts.
    """
    arrow_schema = to_arrow_schema(_struct(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = start()
        for batch in batches:
            for at in range(0, batch.num_rows, rows_per_block):
                block = batch.slice(at, rows_per_block)
                rows = [each(*row) for row in zip(*(c.to_pylist() for c in block.columns), strict=True)]
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, arrow_schema, strict=True)], schema=arrow_schema
                )

    return df.mapInArrow(run, schema)


def _struct(schema: str) -> StructType:
    return _parse_datatype_string(schema)
