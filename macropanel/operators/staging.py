"""Prevent repeated evaluation of expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_evaluated_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how they are used downstream.

    With ``withColumn``, Spark inlines the expression into filters and array lambdas that reference
    the column, repeating work such as string parsing. A generator's output is never inlined, and
    predicates on other columns can still be pushed down past it.
    """
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(fields)))
