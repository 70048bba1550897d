"""Scoring expressions generated as SQL text, and argmax/argmin with fixed tie breaking.

Model parameters are bounded (classes or clusters x features), so scoring is
compiled into plain column arithmetic. The expression is written as one SQL
string: it reaches the JVM in a single call however many classes there are,
and runs inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def byte_order(values) -> list[str]:
    """Strings sorted by the bytes of their UTF-8 text (Spark's string order)."""
    return sorted(values, key=lambda s: s.encode("utf-8"))


def sql_double(v: float) -> str:
    """A DOUBLE literal that reads back as exactly ``v``."""
    v = float(v)
    if math.isnan(v):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(v):
        return "CAST('Infinity' AS DOUBLE)" if v > 0 else "CAST('-Infinity' AS DOUBLE)"
    return "(" + repr(v).replace("e", "E") + "D)"


def sql_column(name: str) -> str:
    return "CAST(`" + name.replace("`", "``") + "` AS DOUBLE)"


def linear_sql(columns: list[str], weights, intercept: float) -> str:
    """w.x + b, summed left to right, then the intercept."""
    terms = [f"{sql_column(c)} * {sql_double(w)}" for c, w in zip(columns, weights)]
    return "(" + " + ".join(terms) + f") + {sql_double(intercept)}"


def squared_distance_sql(columns: list[str], centre) -> str:
    terms = []
    for c, v in zip(columns, centre):
        d = f"({sql_column(c)} - {sql_double(v)})"
        terms.append(f"{d} * {d}")
    return " + ".join(terms)


def best_position(scores_sql: list[str], highest: bool = True) -> Column:
    """0-based position of the best score; ties go to the earliest position; NULLs never win."""
    arr = "array(" + ", ".join(scores_sql) + ")"
    best = "array_max" if highest else "array_min"
    return F.expr(f"CAST(array_position({arr}, {best}({arr})) AS INT) - 1")


def best_name(scores_sql: list[str], names: list, highest: bool = True) -> Column:
    return F.element_at(F.lit(list(names)), best_position(scores_sql, highest) + 1)


def first_best(scores: list[Column], names: list, highest: bool = True) -> Column:
    """Name of the best of the given score columns; ties to the earliest; NULLs never win."""
    arr = F.array(*[s.cast("double") for s in scores])
    best = F.array_max(arr) if highest else F.array_min(arr)
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.array_position(arr, best).cast("int"))
