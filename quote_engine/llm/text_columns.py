"""Columns computed from a text by Python, while the row's other columns stay in the JVM."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def with_text_columns(
    rows: DataFrame, text: Column, compute: Callable[[object], tuple], new: T.StructType, keep: list[str]
) -> DataFrame:
    """The columns ``keep`` and those of ``new``, whose values ``compute`` returns for each row's text.

    The function counts as nondeterministic, so that filters on its results do not make Spark run it twice.
    """

    def apply(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [compute(value.as_py()) for value in batch]
            columns = list(zip(*found, strict=True)) or [()] * len(kinds)
            yield pa.StructArray.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)], names
            )

    names = new.fieldNames()
    kinds = [{"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}[f.dataType.simpleString()] for f in new]
    computed = F.arrow_udf(apply, new)
    return rows.select(*keep, computed.asNondeterministic()(text).alias("_new")).select(*keep, "_new.*")
