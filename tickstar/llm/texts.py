"""Helpers shared by the text operators: words, Arrow functions and stored intermediate tables."""

from __future__ import annotations

import string
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tickstar.session import scratch_path, ship_package

# The white space that separates words and surrounds lines: space and \x09-\x0D.
BLANKS = " \t\n\x0b\x0c\r"


def lower_words(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8, with only A-Z lower-cased; none for a null text."""
    return text.encode().lower().split() if text else []


def lower_ascii(text: Column) -> Column:
    """A text column with only A-Z lower-cased; plain ASCII texts take Spark's faster ``lower``."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front of it if ``df`` has a column so named."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def struct_udf(fn: Callable[..., tuple], ddl: str):
    """A column function giving each row the tuple ``fn(value, ...)`` as a struct of ``ddl``.

    Values travel in Arrow batches; nulls reach ``fn`` as None.
    """
    schema = StructType.fromDDL(ddl)
    types = [to_arrow_type(f.dataType) for f in schema]
    names = schema.names

    def apply(*columns):
        # One row at a time: the texts of a whole batch would stay in the worker's memory.
        rows = [fn(*(v.as_py() for v in values)) for values in zip(*columns)]
        by_field = zip(*rows) if rows else [[] for _ in names]
        return pa.StructArray.from_arrays([pa.array(list(v), t) for v, t in zip(by_field, types)], names)

    return F.arrow_udf(apply, schema)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    Later steps then start from files that survive a lost executor, instead
    of repeating the work above.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ready(df: DataFrame) -> DataFrame:
    """``df``, once its session's Python workers can import this package."""
    ship_package(df.sparkSession)
    return df
