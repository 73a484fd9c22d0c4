"""DataFrame operators for declarative column cleaning.

Each operator is a ``DataFrame -> DataFrame`` function that only adds
projections and filters to the plan, so Catalyst collapses a whole chain into
one stage and pushes the filters down to the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.fields import decode_json_list, to_double, to_int
from marquee.schema import CATALOG_SCHEMA

ColumnFunction = Callable[[Column], Column]


def _pairs(spec: Mapping | Iterable) -> list[tuple]:
    return list(spec.items()) if isinstance(spec, Mapping) else list(spec)


def _resolve(df: DataFrame, name: str) -> str | None:
    """The frame's own spelling of a column name, matched ignoring case."""
    for existing in df.columns:
        if existing.lower() == name.lower():
            return existing
    return None


def rename_columns(df: DataFrame, renames: Mapping[str, str] | Iterable[tuple[str, str]]) -> DataFrame:
    """Rename columns one entry after another; names that do not exist are ignored."""
    for old, new in _pairs(renames):
        if _resolve(df, old) is not None:
            df = df.withColumnRenamed(_resolve(df, old), new)
    return df


def cast_expr(c: Column, target: str | T.DataType) -> Column:
    """Cast that yields NULL for values that do not convert, in ANSI mode or not.

    Text to an integer type follows the integer rule of ``to_int``; text to a
    floating type accepts plain decimal text only. Other targets use
    ``try_cast``.
    """
    data_type = T._parse_datatype_string(target) if isinstance(target, str) else target
    if isinstance(data_type, T.IntegerType):
        return to_int(c.cast("string"))
    if isinstance(data_type, (T.LongType, T.ShortType, T.ByteType)):
        return to_int(c.cast("string")).try_cast(data_type)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return to_double(c.cast("string")).try_cast(data_type)
    return c.try_cast(data_type)


def cast_columns(df: DataFrame, casts: Mapping[str, str | T.DataType]) -> DataFrame:
    """Cast columns to type names or ``DataType``s, NULL where a value does not convert."""
    present = {name: target for name, target in casts.items() if _resolve(df, name) is not None}
    return df.withColumns({_resolve(df, n): cast_expr(F.col(_resolve(df, n)), t) for n, t in present.items()})


def map_columns(
    df: DataFrame, functions: Mapping[str, ColumnFunction] | Iterable[tuple[str, ColumnFunction]]
) -> DataFrame:
    """Replace columns by functions of themselves, in order, so later entries see earlier results."""
    for name, fn in _pairs(functions):
        df = df.withColumn(name, fn(F.col(name)))
    return df


def drop_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose column is not NULL; blank text and NaN stay."""
    return df.where(F.col(column).isNotNull())


def apply_column_spec(
    df: DataFrame,
    renames: Mapping[str, str] | None = None,
    casts: Mapping[str, str | T.DataType] | None = None,
    functions: Mapping[str, ColumnFunction] | Iterable[tuple[str, ColumnFunction]] | None = None,
    not_null: str | None = None,
) -> DataFrame:
    """Apply renames, casts, column functions and a not-NULL filter, always in that order."""
    if renames:
        df = rename_columns(df, renames)
    if casts:
        df = cast_columns(df, casts)
    if functions:
        df = map_columns(df, functions)
    if not_null:
        df = drop_null_rows(df, not_null)
    return df


def lowercase_names(df: DataFrame) -> DataFrame:
    """Lower-case every column name."""
    return df.toDF(*[name.lower() for name in df.columns])


def drop_invalid_ids(df: DataFrame, row_no: str = "row_no", id_col: str = "id") -> DataFrame:
    """Replace the text row number by an integer id and drop rows without one.

    Header lines and junk row numbers give no id and go. The id takes the row
    number's place in the column order.
    """
    cols = [to_int(F.col(row_no)).alias(id_col) if c == row_no else F.col(c) for c in df.columns]
    return df.select(*cols).where(F.col(id_col).isNotNull())


def conform_schema(stored: DataFrame) -> DataFrame:
    """Convert the old store's rows to the catalog's typed layout and column order.

    Credit lists are decoded from JSON text, runtime follows the integer rule
    and every other column is cast to its catalog type.
    """
    exprs = []
    for field in CATALOG_SCHEMA.fields:
        c = F.col(field.name)
        if field.name in ("stars", "directors"):
            c = decode_json_list(c.cast("string")) if not isinstance(_type_of(stored, field.name), T.ArrayType) else c
        elif field.name == "runtime":
            c = to_int(c.cast("string"))
        else:
            c = c.cast(field.dataType)
        exprs.append(c.alias(field.name))
    return stored.select(*exprs)


def _type_of(df: DataFrame, name: str) -> T.DataType:
    return df.schema[_resolve(df, name)].dataType


DIRECTIONS = {"asc": False, "desc": True}


def keep_first_per_key(
    df: DataFrame, keys: list[str], order: Mapping[str, str] | Iterable[tuple[str, str]]
) -> DataFrame:
    """Keep the first row per key under a multi-column ordering.

    ``order`` maps each column to ``'asc'`` or ``'desc'``; any other word
    raises ``ValueError``. NULL keys form one group. Ascending puts NULLs
    first, descending last. Ties are broken arbitrarily.

    The filter on ``row_number() = 1`` lets Spark keep only the top row per
    key inside each input partition before the shuffle, so a key that holds a
    large share of the rows sends one row per partition, not all of them.
    """
    sort = []
    for name, direction in _pairs(order):
        word = str(direction).lower()
        if word not in DIRECTIONS:
            raise ValueError(f"unknown sort direction {direction!r} for column {name!r}")
        sort.append(F.col(name).desc() if DIRECTIONS[word] else F.col(name).asc())
    window = Window.partitionBy(*keys).orderBy(*sort)
    return df.withColumn("__rank", F.row_number().over(window)).where(F.col("__rank") == 1).drop("__rank")


def upsert_by_key(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Merge incoming rows into stored rows by key.

    Incoming keys must be unique. A key matches with NULL equal to NULL. Every
    stored row whose key is among the incoming keys is replaced by the
    incoming row, every column taken from it even when NULL; other stored rows
    stay and nothing is deleted. Applying the same rows twice changes nothing.

    The plan is one anti-join on the key and a union, so Spark shuffles or
    broadcasts by the key as the sizes warrant.
    """
    keys = incoming.select(F.col(key).alias("__key"))
    kept = stored.join(keys, stored[key].eqNullSafe(keys["__key"]), "left_anti")
    return kept.unionByName(incoming.select(*stored.columns))
