"""Array-of-double vector math as JVM column expressions (no Python UDFs)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    """Sum of a[i] * b[i], added left to right."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def sq_norm(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x * x)


def norm(a: Column) -> Column:
    return F.sqrt(sq_norm(a))


def scale(a: Column, by: Column) -> Column:
    return F.transform(a, lambda x: x * by)


def add(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y)


def sub(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x - y)


def unit(a: Column) -> Column:
    """a / |a|; a zero vector stays zero."""
    n = norm(a)
    return F.transform(a, lambda x: F.when(n > 0, x / n).otherwise(F.lit(0.0)))


def _num(v: float) -> str:
    """A double literal in SQL text (repr keeps every digit)."""
    return f"CAST({float(v)!r} AS DOUBLE)"


def minus_const(a: Column, values: Sequence[float]) -> Column:
    """a[i] - values[i] with driver-side constants (a bounded, small vector)."""
    consts = F.expr("array(" + ", ".join(_num(v) for v in values) + ")") if values else F.array().cast("array<double>")
    return sub(a, consts)


def times_matrix(name: str, m: Sequence[Sequence[float]]) -> Column:
    """The vector column ``name`` times a small constant matrix: out[j] = sum_i name[i] * m[i][j].

    The whole product is parsed as one SQL expression, so building it costs a
    single call however large the matrix.
    """
    rows = len(m)
    cols = len(m[0]) if rows else 0
    terms = []
    for j in range(cols):
        terms.append(" + ".join(f"`{name}`[{i}] * {_num(m[i][j])}" for i in range(rows)) or "CAST(0 AS DOUBLE)")
    return F.expr("array(" + ", ".join(terms) + ")") if terms else F.array().cast("array<double>")


def component_sums(vec: str, dim: int, weight: Column | None = None, prefix: str = "_s") -> list[Column]:
    """Aggregate expressions summing each component (optionally weighted)."""
    w = weight if weight is not None else F.lit(1.0)
    return [F.sum(F.col(vec)[i] * w).alias(f"{prefix}{i}") for i in range(dim)]


def assemble(dim: int, prefix: str = "_s") -> Column:
    """Array from the columns made by ``component_sums``."""
    return F.array(*[F.coalesce(F.col(f"{prefix}{i}"), F.lit(0.0)) for i in range(dim)])
