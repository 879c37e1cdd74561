"""Running Arrow functions over the rows of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from roadpulse.llm.textarrays import chunks


def add_columns(df: DataFrame, text: str, new: str,
                function: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """Append columns that ``function`` derives from chunks of whole rows.

    ``new`` is their DDL schema.  Input columns of the same name are replaced,
    compared without regard to case as Spark does.
    """
    added = _parse_datatype_string(new)
    names = {f.name.lower() for f in added}
    kept = [f for f in df.schema if f.name.lower() not in names]
    schema = StructType([*kept, *added])
    arrow = to_arrow_schema(schema)
    carried = [f.name for f in kept]

    def run(batches):
        for rows in chunks(batches, text):
            values = [*(rows.column(c) for c in carried), *function(rows)]
            yield pa.RecordBatch.from_arrays(
                [v.cast(f.type) if isinstance(v, pa.Array) else pa.array(v, f.type)
                 for v, f in zip(values, arrow, strict=True)], schema=arrow)

    return df.mapInArrow(run, schema)
