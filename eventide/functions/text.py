"""Column expressions for delimited text lines."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_DELIMITER = "|"


def split_dropping_trailing_empty(line: Column, delimiter: str = DEFAULT_DELIMITER) -> Column:
    """Cut ``line`` at every ``delimiter``, the way a line-splitting job does.

    An empty line gives one empty token; otherwise trailing delimiters are
    removed first, so a line of only delimiters gives no token, while leading
    and inner empty tokens are kept. Nothing is trimmed or case-folded. A null
    line gives a null array (and so no rows when exploded).

    ``\\z`` anchors at the very end of the string; ``$`` would also match
    before a final line terminator and cut the wrong pipes.
    """
    sep = re.escape(delimiter)
    stripped = F.regexp_replace(line, f"(?:{sep})+\\z", "")
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, sep, -1))
    )


def pipe_tokens(line: Column) -> Column:
    """Tokens of a pipe-delimited line (see ``split_dropping_trailing_empty``)."""
    return split_dropping_trailing_empty(line, DEFAULT_DELIMITER)
