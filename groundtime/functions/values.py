"""Column predicates and aggregate expressions shared by reports."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def blank_conditions(df: DataFrame, columns: Iterable[str]) -> dict[str, Column]:
    """Map each column to a condition matching null, empty or space-only values. Tabs do not count as blank."""
    column_types = dict(df.dtypes)
    return {
        name: (
            F.expr(f"`{name}` is null or trim(`{name}`) = ''")
            if column_types[name] == "string"
            else F.isnull(name)
        )
        for name in columns
    }


def any_blank(df: DataFrame, columns: Iterable[str]) -> Column:
    """Check whether any of the columns is blank."""
    return reduce(or_, blank_conditions(df, columns).values())


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or an empty string if there are none."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name as the alias."""
    return [F.sum(name).alias(name) for name in columns]


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_where(condition: Column, column: str) -> Column:
    """Sum `column` over the rows matching `condition`, defaulting to 0."""
    return total(F.when(condition, F.col(column)))


def distinct_sketch(column: str) -> Column:
    """Build a mergeable HyperLogLog sketch of the non-null values, with a standard error of 0.8%.

    Values are hashed first because the sketch would otherwise skip empty strings.
    """
    return F.expr(
        f"hll_sketch_agg(if(`{column}` is null, null, xxhash64(`{column}`)), 14)"
    )
