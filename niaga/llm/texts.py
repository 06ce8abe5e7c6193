"""Running Python code over whole document texts from a DataFrame column.

``per_text`` turns a function over lists of texts into a column expression. Only
the text travels to Python, in Arrow batches; every other column stays in the
JVM, so a table may carry any further columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: Batch function: texts in, one list per result field out.
BatchFunction = Callable[..., list]


def per_text(fields: str, make: Callable[[], BatchFunction], columns: int = 1) -> Callable[..., Column]:
    """A column function returning a struct of ``fields`` for each text.

    ``make`` runs once in each task and returns the function that handles a
    batch: it gets a list of texts (null as None), and a list for each further
    column, and returns one list of values per field. The result counts as non-deterministic for Spark, which keeps the
    optimiser from evaluating it once per use.
    """
    schema = StructType.fromDDL(fields)
    types = [to_arrow_type(f.dataType) for f in schema]
    names = schema.fieldNames()

    def run(batches: Iterator) -> Iterator[pa.Array]:
        handle = make()
        for batch in batches:
            columns = handle(*[c.to_pylist() for c in batch] if isinstance(batch, tuple) else [batch.to_pylist()])
            yield pa.StructArray.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types)], names=names)
        pa.default_memory_pool().release_unused()  # the worker lives on

    taken = pa.Array if columns == 1 else tuple[(pa.Array,) * columns]
    run.__annotations__ = {"batches": Iterator[taken], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, schema).asNondeterministic()


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
