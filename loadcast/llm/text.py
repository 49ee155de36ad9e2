"""Column expressions shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    md5,
    regexp_extract_all,
    struct,
    unhex,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def utf8_bytes(column: str) -> Column:
    return text_or_empty(column).cast("binary")


def extract_words(text: Column, pattern: str = WORD) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def row_key(id_col: str, text_col: str) -> Column:
    """Hash the id and text into a 16-byte surrogate key, since ids may be null or non-unique."""
    return unhex(md5(concat_ws(":", col(id_col).cast("string"), xxhash64(text_col))))


def to_keyed_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return ``key`` with the input columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(row_key(id_col, text_col).alias("key"), struct("*").alias("row"))


def get_column_type(df: DataFrame, column: str) -> str:
    return df.select(column).schema[0].dataType.simpleString()
