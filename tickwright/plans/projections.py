"""Projections that evaluate expensive expressions only once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_fields_once(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating the struct once per row.

    The optimizer pushes a filter below a plain projection by inlining the projected expression at every
    reference. A parser then runs several times, and long expressions exceed the JVM's code size limits.
    A generator's output cannot be inlined this way.
    """
    return rows.select("*", F.inline_outer(F.array(struct_col)))
