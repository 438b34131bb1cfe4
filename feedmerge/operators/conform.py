"""Make a feed table fit a model schema.

A provider's rows first lose the rows without a usable key, then take the
model's column names, then are conformed: missing model columns are added as
typed NULLs, extra columns are dropped, the rest are cast leniently and the
columns are put in model order.  All of it is one projection, so Catalyst
pushes the key filter into the scan and prunes unread columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmerge.functions.casts import lenient_cast_sql


def require_keys(df: DataFrame, key_cols: Iterable[str]) -> DataFrame:
    """Drop rows where any key column is NULL.  Blank strings pass."""
    cond = None
    for name in key_cols:
        c = F.col(name).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename provider columns to model names; absent source names are ignored."""
    present = {src: dst for src, dst in mapping.items() if src in df.columns}
    return df.withColumnsRenamed(present) if present else df


def conform_schema(df: DataFrame, schema: T.StructType, keep: Iterable[str] = ()) -> DataFrame:
    """Project ``df`` onto ``schema`` in one ``select``.

    Columns named in ``keep`` (bookkeeping such as a priority tag or an
    arrival time) are carried after the model columns unchanged.
    """
    current = df.schema
    keep = [name for name in keep if name not in schema.fieldNames()]
    conformed = [(f.name, f.dataType) for f in schema.fields] + \
        [(name, current[name].dataType) for name in keep if name in current.fieldNames()]
    if [(f.name, f.dataType) for f in current.fields] == conformed:
        return df
    types = {f.name: f.dataType for f in current.fields}
    # One SQL projection: a single call builds the whole select, however wide the schema.
    exprs = []
    for field in schema.fields:
        if field.name in types:
            exprs.append(f"{lenient_cast_sql(field.name, types[field.name], field.dataType)} AS `{field.name}`")
        else:
            exprs.append(f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`")
    exprs += [f"`{name}`" for name in keep if name in types]
    return df.selectExpr(*exprs)
