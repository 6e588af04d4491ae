"""Run Python over a text column in Arrow batches, passing other columns through."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType


def with_text_columns(df: DataFrame, compute: Callable[[list[str | None]], list[tuple]], added: pa.Schema) -> DataFrame:
    """Replace ``text`` by the columns of ``added``, which ``compute`` makes as one tuple per text.

    All other columns of ``df`` stay as they are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            made = compute(batch.column(at).to_pylist())
            columns = list(zip(*made)) if made else [()] * len(added)
            others = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*others.columns, *(pa.array(c, f.type) for c, f in zip(columns, added))],
                                             names=[*others.schema.names, *added.names])

    out = StructType([f for f in df.schema if f.name != "text"] + from_arrow_schema(added).fields)
    return df.mapInArrow(run, out)
