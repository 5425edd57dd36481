"""Typed loading of untyped extracts (for example CSV files of text columns).

``conform_table`` gives any DataFrame the declared columns and types of a
table: values are converted with ``try_cast`` (a value that cannot be
converted becomes NULL and is listed in ``errors``), lists are read from JSON
or split on commas, times without a zone are UTC, bytes are hexadecimal, a column absent from the input takes its declared
default (``last_update`` takes ``as_of``), and an explicit NULL stays NULL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelmetrics.functions.exprs import utc_literal
from reelmetrics.sources.schema import MODELS, TableModel


def _default(model: TableModel, name: str, dtype: T.DataType, as_of) -> Column:
    if name == "last_update":
        return utc_literal(as_of)
    if name in model.defaults:
        value = model.defaults[name]
        if isinstance(dtype, T.DecimalType):
            value = Decimal(str(value))
        return F.lit(value).cast(dtype)
    return F.lit(None).cast(dtype)


def _convert(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.ArrayType):
        text = c.cast("string")
        parts = F.split(text, ",")
        return F.when(text.isNull(), F.lit(None).cast(dtype)).when(text.startswith("["), F.from_json(text, dtype)).when(
            F.trim(text) == "", F.array().cast(dtype)).otherwise(F.transform(parts, lambda x: F.trim(x)))
    if isinstance(dtype, T.BooleanType):
        text = F.lower(F.trim(c.cast("string")))
        return F.when(text.isin("1", "true", "t", "yes", "y"), True).when(
            text.isin("0", "false", "f", "no", "n"), False)
    if isinstance(dtype, T.TimestampType):
        zoned = c.cast("string").rlike(r"(Z|[+-]\d\d(:?\d\d)?)$") & c.cast("string").contains(":")
        return F.when(zoned, c.try_cast(dtype)).otherwise(F.concat(c.try_cast("timestamp_ntz").cast("string"), F.lit("Z")).try_cast(dtype))
    if isinstance(dtype, T.BinaryType):
        return F.unhex(c.cast("string"))
    if isinstance(dtype, T.DecimalType):  # a value with more decimals than declared is not rounded but rejected
        return F.when(c.try_cast(dtype) == c.try_cast("decimal(38,12)"), c.try_cast(dtype))
    return c.try_cast(dtype)


def conform_table(df: DataFrame, table: str | TableModel, as_of=None, keep: Sequence[str] = ()) -> DataFrame:
    """``df`` with the declared columns of ``table`` and an ``errors`` column
    listing the columns whose non-null input value could not be converted.
    Columns named in ``keep`` stay as they are."""
    model = MODELS[table] if isinstance(table, str) else table
    stamp = as_of if as_of is not None else dt.datetime.now(dt.timezone.utc)
    present = set(df.columns)
    cols, errors = [], []
    for field in model.schema.fields:
        if field.name in present:
            raw = F.col(f"`{field.name}`")
            if df.schema[field.name].dataType == field.dataType:
                value = raw
            else:
                value = _convert(raw, field.dataType)
                errors.append(F.when(raw.isNotNull() & value.isNull(), F.lit(field.name)))
        else:
            value = _default(model, field.name, field.dataType, stamp)
        cols.append(value.alias(field.name))
    err = F.filter(F.array(*errors), lambda x: x.isNotNull()) if errors else F.array().cast("array<string>")
    return df.select(*cols, err.alias("errors"), *keep)


def read_csv_table(spark: SparkSession, path: str, table: str, as_of=None, **options) -> DataFrame:
    """Read a CSV extract of ``table`` (header row, all columns as text) and
    conform it to the declared types."""
    reader = spark.read.option("header", True).option("inferSchema", False)
    for key, value in options.items():
        reader = reader.option(key, value)
    return conform_table(reader.csv(path), table, as_of)
