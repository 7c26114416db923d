"""Exact literals, rounding, and the handling of NaN and infinities."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_literal(value: float | None) -> str:
    """SQL for exactly this double. A bare literal with a decimal point would be read as a decimal."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def array_literal(value: list, kind: str) -> Column:
    """A constant of an array type, handed to the JVM in one call rather than one per element."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def double_array(values: Iterable[float]) -> Column:
    """A constant array of doubles."""
    return array_literal([float(value) for value in values], "array<double>")


def finite_sql(name: str) -> str:
    """SQL for the column as a double, with NaN and infinities turned into null."""
    return f"IF(abs(double(`{name}`)) < double('Infinity'), double(`{name}`), NULL)"


def finite_or_null(name: str) -> Column:
    """The column as a double, with NaN and infinities turned into null."""
    return F.expr(finite_sql(name))


def round_scaled(value: Column, decimals: int) -> Column:
    """Round half to even in binary arithmetic, which is far cheaper per row than ``bround``."""
    scale = float(10**decimals)
    return F.rint(value * scale) / scale


def to_decimal_amount(value: Column) -> Column:
    """A fee or a duration as a decimal, so that its sum does not depend on the order of the rows."""
    return value.cast("decimal(24, 18)")
