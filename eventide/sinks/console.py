"""Print sink: the text form of each record, with an optional label in front.

Printing happens on executors, the way a streaming job's print goes to each
worker's output. ``print_rows`` writes either to the executors' standard
output or, for jobs whose output must be kept, as text files in a folder
(one file per task, like per-worker output logs).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def printed_form(value: Column, label: Column) -> Column:
    """``label> value``, or the value alone when the label is null."""
    text = value.cast("string")
    return F.when(label.isNull(), text).otherwise(F.concat(label, F.lit("> "), text))


def with_label(df: DataFrame, label: str | None) -> DataFrame:
    return df.withColumn("label", F.lit(label).cast("string"))


def _print_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sys.stdout.write("".join(f"{text}\n" for text in batch[0].to_pylist()))
        sys.stdout.flush()
        yield batch.slice(0, 0)


def print_rows(df: DataFrame, value: Column, label: str | None = None, folder: str | None = None) -> None:
    """Print every row's text form, ``label> value``.

    With ``folder`` (which must not exist yet) the text goes to files there;
    otherwise to the standard
    output of the executor that holds the row. Interleaving across tasks is
    not ordered.
    """
    text = df.select(printed_form(value, F.lit(label).cast("string")).alias("value"))
    if folder:
        text.write.text(folder)
    else:
        text.mapInArrow(_print_batches, text.schema).write.format("noop").mode("overwrite").save()


def print_stream(stream: DataFrame, value: Column, label: str | None = None):
    """A streaming print sink: every new row's text form, on the driver's console.

    Returns the ``DataStreamWriter``; start it with a checkpoint location.
    """
    text = stream.select(printed_form(value, F.lit(label).cast("string")).alias("value"))
    return (
        text.writeStream.format("console")
        .option("truncate", "false")
        .option("numRows", str(2**31 - 1))
        .outputMode("append")
    )
