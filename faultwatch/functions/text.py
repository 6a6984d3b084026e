"""Expressions for manually entered text: key normalization, flag parsing and Markdown escaping."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    nullif,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    trim,
    upper,
    when,
)
from pyspark.sql.types import StringType

# Normalized values of the sheet's flag column that mark a group as critical.
CRITICAL_FLAGS = ("SIM", "S", "YES", "TRUE", "1")


def clean_text(text: Column | str) -> Column:
    """Collapse Unicode whitespace, trim and uppercase. Accents are kept; blanks become null."""
    text = col(text) if isinstance(text, str) else text
    # Fast path: nearly all keys are printable Latin-1 with single spaces. This check takes a third
    # of the time of regexp_replace, which is the most expensive step in most scans.
    is_plain = text.rlike(r"\A[ -~¡-ÿ]*\z") & ~text.contains("  ")
    collapsed = when(is_plain, text).otherwise(
        regexp_replace(text, r"\p{IsWhite_Space}+", " ")
    )
    return nullif(upper(trim(collapsed)), lit(""))


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(r"\P{IsWhite_Space}")


def says_critical(
    flag: Column | str, critical_flags: tuple[str, ...] = CRITICAL_FLAGS
) -> Column:
    """Return whether a raw flag means critical. Null and unrecognized flags evaluate to false."""
    normalized_flags = [" ".join(value.split()).upper() for value in critical_flags]
    return coalesce(clean_text(flag).isin(normalized_flags), lit(False))


def without_accents(text: Column | str) -> Column:
    """Strip combining marks after NFD normalization, using a UDF as Spark has no NFD built-in."""

    @pandas_udf(StringType())
    def decompose(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFD")

    return regexp_replace(decompose(text), r"\p{M}+", "")


def escape_markdown(text: Column | str) -> Column:
    """Backslash-escape characters that would start a Markdown entity in a chat message."""
    return regexp_replace(text, r"([_*`\[])", r"\\$1")


def split_message(text: Column, limit: int) -> Column:
    """Split text into chunks of at most ``limit`` code points, after a newline where possible."""
    remainder = f".{{1,{limit}}}\\z"
    to_line_end = f".{{0,{limit - 1}}}\\n"
    full_chunk = f".{{{limit}}}"
    chunks = regexp_extract_all(
        text, lit(f"(?s){remainder}|{to_line_end}|{full_chunk}"), 0
    )
    return when(length(text) <= limit, array(text)).otherwise(chunks)
