"""Schema-driven column handling: renames, selection, alignment, roles and column filters.

Everything here decides from the schema or from one aggregate pass over the rows; only
per-column numbers (never rows) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, NumericType


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename the columns of ``mapping`` that exist; names that are absent are ignored."""
    return df.withColumnsRenamed({old: new for old, new in mapping.items() if old in df.columns})


def select_columns(df: DataFrame, names: list[str] | None = None, prefix: str | None = None,
                   dtype: type | None = None, exclude: list[str] | tuple = ()) -> DataFrame:
    """Keep columns listed in ``names``, starting with ``prefix`` or of type ``dtype``, less ``exclude``.

    With no criterion every column is kept; criteria combine as a union.
    """
    keep = []
    for f in df.schema.fields:
        wanted = names is None and prefix is None and dtype is None
        wanted = wanted or (names is not None and f.name in names)
        wanted = wanted or (prefix is not None and f.name.startswith(prefix))
        wanted = wanted or (dtype is not None and isinstance(f.dataType, dtype))
        if wanted and f.name not in exclude:
            keep.append(f.name)
    return df.select(*keep)


def shared_features(train: DataFrame, test: DataFrame, exclude: list[str] | tuple = (),
                    numeric_only: bool = False) -> list[str]:
    """Columns present on both sides (in training order), less ``exclude``; optionally numeric only."""
    test_types = {f.name: f.dataType for f in test.schema.fields}
    out = []
    for f in train.schema.fields:
        if f.name in exclude or f.name not in test_types:
            continue
        if numeric_only and not (isinstance(f.dataType, NumericType) and isinstance(test_types[f.name], NumericType)):
            continue
        out.append(f.name)
    return out


def align_schema(df: DataFrame, like: DataFrame, fill=0) -> DataFrame:
    """Columns of ``like`` in its order and types: missing ones are ``fill``, extras are dropped."""
    have = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in have else F.lit(fill)).cast(f.dataType).alias(f.name)
                       for f in like.schema.fields])


def column_roles(df: DataFrame, max_levels: int = 20, declared: dict[str, str] | None = None,
                 rsd: float = 0.01) -> dict[str, str]:
    """'numeric' for floating columns, 'categorical' for others with fewer than ``max_levels`` values.

    Columns neither numeric nor categorical are 'other'; ``declared`` roles win. Distinct counts
    come from one HyperLogLog++ aggregate (exact at such small cardinalities), so no column's
    value set is gathered anywhere.
    """
    declared = declared or {}
    floats = (FloatType, DoubleType, DecimalType)
    roles = {f.name: "numeric" for f in df.schema.fields if isinstance(f.dataType, floats)}
    rest = [f.name for f in df.schema.fields if f.name not in roles and f.name not in declared]
    counts = df.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in rest]).first().asDict() if rest else {}
    for c in rest:
        roles[c] = "categorical" if counts[c] < max_levels else "other"
    roles.update(declared)
    return {c: roles[c] for c in df.columns}


def drop_constant_columns(fit: DataFrame, df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop numeric ``cols`` whose deviation on ``fit`` is not positive (constant or all null)."""
    cols = cols or [f.name for f in fit.schema.fields if isinstance(f.dataType, NumericType)]
    sd = fit.agg(*[F.stddev_pop(F.col(c).cast("double")).alias(c) for c in cols]).first().asDict()
    return df.drop(*[c for c in cols if not (sd[c] is not None and sd[c] > 0)])


def drop_null_columns(frames: list[DataFrame], how: str = "any") -> list[DataFrame]:
    """Drop from every frame the columns with any null (``how='any'``) or only nulls (``'all'``) in any frame."""
    bad: set[str] = set()
    for df in frames:
        row = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count(c).alias(c) for c in df.columns]).first().asDict()
        n = row.pop("__n")
        for c, present in row.items():
            if (how == "any" and present < n) or (how == "all" and present == 0):
                bad.add(c)
    return [df.drop(*[c for c in df.columns if c in bad]) for df in frames]


# Names of id and time columns, the most telling first. Names are compared exactly.
ID_NAMES = ["product_id", "prod_id", "id", "ID"]
TIME_NAMES = ["date", "일시", "datetime", "timestamp", "ts", "time"]


def infer_id_column(columns: list[str]) -> str:
    """The first of ID_NAMES that is a column, else the table's first column."""
    return next((name for name in ID_NAMES if name in columns), columns[0])


def time_candidates(columns: list[str]) -> list[str]:
    """The columns that may hold times, in the order of TIME_NAMES."""
    return [name for name in TIME_NAMES if name in columns]
