"""File readers and writers: parquet tables, CSV, delimited text, corpora."""

from __future__ import annotations

import os
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


# Quotes are doubled inside quoted values and outer spaces belong to the value. An empty text is written as "" and a
# null as nothing at all; the reader gets a mark for null that no text holds, as it would take "" for null otherwise.
_VALUES = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_NULL_MARK = "\0null\0"


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, sep: str = ",", header: bool = True,
             multiline: bool = True, line_end: str = "\n") -> DataFrame:
    """Delimited text as written by :func:`write_table`, with every value unchanged.

    An explicit schema avoids the extra scan that infers one; a value that doesn't fit it, a row with more or fewer fields,
    or a header with other names is an error. Large files whose values hold no line breaks are read in parts with ``multiline=False``.
    """
    reader = spark.read.options(**_VALUES, nullValue=_NULL_MARK, sep=sep, header=header, multiLine=multiline, lineSep=line_end,
                                mode="FAILFAST", enforceSchema=False)
    return (reader.schema(schema) if schema is not None else reader.option("inferSchema", True)).csv(path)


def read_delimited(spark: SparkSession, path: str, sep: str | None = None, names: list[str] | None = None,
                   header: bool = False, schema: StructType | str | None = None) -> DataFrame:
    """Headerless delimited text (tab, semicolon) or whitespace-separated numbers.

    ``sep=None`` splits each line on runs of white space and casts the pieces to
    double; otherwise :func:`read_csv` is used with the given separator.
    """
    if sep is None:
        lines = spark.read.text(path)
        parts = F.split(F.trim(F.col("value")), r"\s+")
        width = len(names or [])
        cols = [F.get(parts, i).try_cast("double").alias(n) for i, n in enumerate(names or [])]
        return lines.filter(F.length(F.trim("value")) > 0).select(*cols) if width else lines
    df = read_csv(spark, path, schema, sep, header)
    return df.toDF(*names) if names else df


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """One UTF-8 text file becomes one ``(name, text)`` row, empty files too."""
    files = spark.read.format("binaryFile").load(path)
    texts = files.select(F.substring_index("path", "/", -1).alias("name"), F.decode("content", "UTF-8").alias("text"))
    # Spark lists empty files but doesn't read them.
    listed = spark.createDataFrame([(unquote(f.rsplit("/", 1)[-1]),) for f in files.inputFiles()], "name string")
    return texts.unionByName(listed.join(texts.select("name"), "name", "left_anti").withColumn("text", F.lit("")))


def write_corpus(texts: DataFrame, path: str) -> None:
    """Write each ``(name, text)`` row as a UTF-8 file of that name in the folder ``path``.

    ``path`` may lie in any store that Arrow knows. A task that runs again writes the same files again. A null text is written as an empty file.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")
        store.create_dir(folder)
        for batch in batches:
            for name, text in zip(batch.column("name").to_pylist(), batch.column("text").to_pylist()):
                with store.open_output_stream(f"{folder}/{name}") as file:
                    file.write((text or "").encode())
            yield batch.select(["name"])

    texts.select("name", "text").mapInArrow(write, "name string").write.format("noop").mode("overwrite").save()


def write_table(df: DataFrame, path: str, fmt: str = "tsv", mode: str = "overwrite", sep: str | None = None) -> None:
    """Write results as tab-separated text without header (``tsv``), ``csv`` with header, ``json`` or ``parquet``.

    :func:`read_csv` gives back what ``tsv`` and ``csv`` hold: quotes, separators, line breaks, outer spaces, and null apart from an empty text.
    """
    writer = df.write.mode(mode)
    if fmt in ("tsv", "csv"):
        writer.options(**_VALUES, emptyValue='""', nullValue="", sep=sep or {"tsv": "\t", "csv": ","}[fmt], header=fmt == "csv").csv(path)
    elif fmt == "json":
        writer.json(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def data_dictionary(spark: SparkSession, entries: list[tuple[str, str, str]],
                    overrides: dict[str, str] | None = None) -> DataFrame:
    """A table of ``(column, type, description)`` from literal entries; descriptions
    in ``overrides`` replace the given ones."""
    base = spark.createDataFrame(entries, "column string, type string, description string")
    if not overrides:
        return base
    over = spark.createDataFrame(list(overrides.items()), "column string, _desc string")
    return (base.join(F.broadcast(over), "column", "left")
            .select("column", "type", F.coalesce("_desc", "description").alias("description")))


def schema_dictionary(spark: SparkSession, df: DataFrame, descriptions: dict[str, str] | None = None) -> DataFrame:
    """The data dictionary of a table's schema, with optional descriptions."""
    d = descriptions or {}
    return data_dictionary(spark, [(f.name, f.dataType.simpleString(), d.get(f.name, "")) for f in df.schema.fields])
