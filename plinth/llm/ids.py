"""Ids of any type for operators that work with whole numbers."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from inspect import signature

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from plinth.operators.rows import row_index


def accepts_any_id(*more: str) -> Callable:
    """Let an operator on ``docs`` with ``id_col`` take text and other ids that can be sorted.

    The operator sees each id's place in sorted order, so what depends on the order of ids stays the same. In its
    result, the places in the id column and in the columns ``more`` become ids again. Whole numbers and nulls go through as they are.
    """
    def decorate(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def applied(*args, **options) -> DataFrame:
            given = signature(operator).bind(*args, **options)
            given.apply_defaults()
            docs, id_col = given.arguments["docs"], given.arguments["id_col"]
            if isinstance(docs.schema[id_col].dataType, IntegralType):
                return operator(*args, **options)
            ids = docs.select(F.col(id_col).alias("known")).where("known IS NOT NULL").distinct()
            ids = row_index(ids, [F.col("known")], "place").select("known", F.col("place").cast("long").alias("place"))
            given.arguments["docs"] = _exchanged(docs, id_col, ids, "known", "place")
            found = operator(*given.args, **given.kwargs)
            for column in (id_col, *more):
                if column in found.columns:
                    found = _exchanged(found, column, ids, "place", "known")
            return found
        return applied
    return decorate


def _exchanged(rows: DataFrame, column: str, ids: DataFrame, old: str, new: str) -> DataFrame:
    """The rows with the values of one column looked up in ``ids``."""
    joined = rows.select(F.struct("*").alias("row")).join(ids, F.col(f"row.`{column}`") == F.col(old), "left")
    return joined.select(*[F.col(new).alias(name) if name == column else F.col(f"row.`{name}`") for name in rows.columns])
