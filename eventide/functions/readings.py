"""Column expressions that parse sensor lines ``id,ts_s,num``.

A line is cut at every comma and trailing empty fields are dropped. It is
valid when at least three fields remain, fields 1 and 3 are integers that fit
INT and field 2 an integer that fits BIGINT; later fields are ignored.
Integers are written ``[+-]?[0-9]+`` in ASCII digits and nothing is trimmed,
so padding, carriage returns, byte order marks, decimal points, letters and
full-width digits all make a line invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import split_dropping_trailing_empty

# Whole-string match of a signed ASCII integer; \z so that a trailing line
# terminator does not slip through as it would with $.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A valid line in one match: three integers, then nothing or a comma and
# anything (later fields, including empty ones, are ignored). Equivalent to
# cutting at commas, dropping trailing empty fields and checking the first
# three. (?s) lets later fields hold any character.
VALID_LINE = r"(?s)^([+-]?[0-9]+),([+-]?[0-9]+),([+-]?[0-9]+)(?:,.*)?\z"

# Quarantine reasons, in the order they are checked.
MISSING_FIELD = "missing_field"
NOT_INTEGER = "not_integer"
OVERFLOW = "overflow"


def reading_fields(line: Column) -> Column:
    """The comma-separated fields of a line, trailing empty fields dropped."""
    return split_dropping_trailing_empty(line, ",")


def _reject_reason(line: Column) -> Column:
    """Why an invalid line was rejected (checked field by field)."""
    fields = reading_fields(line)
    f1, f2, f3 = (F.get(fields, i) for i in range(3))
    well_formed = f1.rlike(INTEGER_PATTERN) & f2.rlike(INTEGER_PATTERN) & f3.rlike(INTEGER_PATTERN)
    return (
        F.when(line.isNull() | (F.size(fields) < 3), F.lit(MISSING_FIELD))
        .when(~well_formed, F.lit(NOT_INTEGER))
        .otherwise(F.lit(OVERFLOW))
    )


def parse_reading_columns(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``id`` INT, ``ts_s`` BIGINT, ``num`` INT and ``reason`` STRING for each line.

    ``reason`` is null for a valid line; otherwise the three values are null
    and ``reason`` says why the line was rejected. Validity is one anchored
    match (``VALID_LINE``) plus three casts, so filters on it stay cheap;
    the field-by-field reason is only worked out for invalid lines.
    """
    line = F.col(line_col)
    staged = df.withColumns({"_ok": line.rlike(VALID_LINE), "_head": F.split(line, ",", 4)})
    matched = F.col("_ok")
    staged = staged.withColumns(
        {
            "id": F.when(matched, F.get("_head", 0).try_cast("int")),
            "ts_s": F.when(matched, F.get("_head", 1).try_cast("bigint")),
            "num": F.when(matched, F.get("_head", 2).try_cast("int")),
        }
    ).drop("_ok", "_head")
    valid = F.col("id").isNotNull() & F.col("ts_s").isNotNull() & F.col("num").isNotNull()
    staged = staged.withColumn("reason", F.when(~valid, _reject_reason(line)))
    return staged.withColumns(
        {
            "id": F.when(valid, F.col("id")),
            "ts_s": F.when(valid, F.col("ts_s")),
            "num": F.when(valid, F.col("num")),
        }
    )


def parsed_reading(line: Column) -> Column:
    """Struct ``(id INT, ts_s BIGINT, num INT, reason STRING)`` for one line.

    The same parse as ``parse_reading_columns`` as a single expression, for
    use where a column function is wanted (a caller's map, a stream).
    """
    matched = line.rlike(VALID_LINE)
    head = F.split(line, ",", 4)
    id_ = F.when(matched, F.get(head, 0).try_cast("int"))
    ts_s = F.when(matched, F.get(head, 1).try_cast("bigint"))
    num = F.when(matched, F.get(head, 2).try_cast("int"))
    valid = id_.isNotNull() & ts_s.isNotNull() & num.isNotNull()
    return F.struct(
        F.when(valid, id_).alias("id"),
        F.when(valid, ts_s).alias("ts_s"),
        F.when(valid, num).alias("num"),
        F.when(~valid, _reject_reason(line)).alias("reason"),
    )


def format_reading(id_: Column, ts_s: Column, num: Column) -> Column:
    """The canonical line ``id,ts_s,num`` in plain decimal."""
    return F.concat_ws(",", id_.cast("string"), ts_s.cast("string"), num.cast("string"))
