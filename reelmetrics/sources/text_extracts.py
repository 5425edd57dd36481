"""Tables as text files, without loss, and their typed loading.

A file has one line per row, tabs between values and the column names in its
first line. NULL is ``\\N``; backslashes, tabs, line breaks and zero characters
in texts are escaped with a backslash, so a line is always a whole row and the
files can be split among tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelmetrics.session import run_concurrently
from reelmetrics.sources.conform import conform_table
from reelmetrics.sources.schema import MODELS, RENTER_BATCH, TableModel
from reelmetrics.sources.snapshots import exists, table_path

#: What may follow a backslash, besides another backslash.
ESCAPES = {"t": "\t", "n": "\n", "r": "\r", "0": "\0"}
NULL = r"\N"
#: No quoting and no trimming: each value stands exactly as written.
FORMAT = {"sep": "\t", "header": True, "quote": "", "lineSep": "\n", "encoding": "UTF-8", "emptyValue": "",
          "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
EXTRACTS = {**MODELS, RENTER_BATCH.name: RENTER_BATCH}


def to_text(value: Column, kind: T.DataType) -> Column:
    """A value as escaped text."""
    if isinstance(kind, T.BinaryType):
        value = F.hex(value)
    elif isinstance(kind, T.ArrayType):
        value = F.to_json(value)
    elif isinstance(kind, T.TimestampType):  # as UTC, whatever the session's time zone
        micros = F.unix_micros(value)
        since = F.make_dt_interval(secs=(micros.cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)"))
        value = (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since).cast("string")
    value = F.replace(value.cast("string"), F.lit("\\"), F.lit("\\\\"))
    for letter, character in ESCAPES.items():
        value = F.replace(value, F.lit(character), F.lit("\\" + letter))
    return F.coalesce(value, F.lit(NULL))


def from_text(text: Column) -> Column:
    """The text that was escaped; the reader gives an empty text as NULL."""
    def letters(part: Column) -> Column:
        for letter, character in ESCAPES.items():
            part = F.replace(part, F.lit("\\" + letter), F.lit(character))
        return part

    # Between escaped backslashes every backslash opens an escape.
    plain = F.array_join(F.transform(F.split(text, r"\\\\"), letters), "\\")
    return F.when(text.isNull(), "").when(text == NULL, F.lit(None)).when(text.contains("\\"), plain).otherwise(text)


def write_text_table(df: DataFrame, path: str) -> None:
    df.select(*(to_text(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields)).write.options(**FORMAT).csv(path)


def read_text_table(spark: SparkSession, path: str, model: TableModel, as_of=None) -> DataFrame:
    """The declared columns of a text table, ``errors`` (columns that can't be read as their type) and ``line`` (the values as text).

    A line with too few or too many values has the error ``line``.
    """
    names = spark.read.options(**FORMAT).csv(path).columns
    schema = T.StructType([T.StructField(n, T.StringType()) for n in [*names, "_line"]])
    raw = spark.read.options(**FORMAT, columnNameOfCorruptRecord="_line", enforceSchema=True).schema(schema).csv(path)
    texts = raw.select(*(from_text(F.col(f"`{n}`")).alias(n) for n in names), "_line")
    typed = conform_table(texts.withColumn("_all", F.struct(*names)), model, as_of, keep=("_line", "_all"))
    broken = F.when(F.col("_line").isNotNull(), F.array(F.lit("line"))).otherwise(F.col("errors"))
    return typed.select(*model.column_names, broken.alias("errors"), F.coalesce("_line", F.to_json("_all")).alias("line"))


def load_text_extracts(spark: SparkSession, texts: str, output: str, as_of=None) -> DataFrame:
    """Load the text tables in the folder ``texts`` with their declared types.

    An absent column takes its declared default. Each table is written to
    ``output``; rows with a value that can't be read are set aside whole, with
    the reason, in ``output``/rejected. Returns table_name, rows_loaded and
    rows_rejected.
    """
    def load(name: str) -> tuple[str, int, int]:
        rows = read_text_table(spark, f"{texts.rstrip('/')}/{name}", EXTRACTS[name], as_of)
        good, bad = table_path(output, name), table_path(f"{output.rstrip('/')}/rejected", name)
        rows.where("size(errors) = 0").select(*EXTRACTS[name].column_names).write.parquet(good)
        rows.where("size(errors) > 0").select("errors", "line").write.parquet(bad)
        return name, spark.read.parquet(good).count(), spark.read.parquet(bad).count()

    found = [name for name in EXTRACTS if exists(spark, f"{texts.rstrip('/')}/{name}")]
    return spark.createDataFrame(run_concurrently([lambda n=n: load(n) for n in found]), "table_name string, rows_loaded long, rows_rejected long")
