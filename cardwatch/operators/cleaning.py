"""Cleaning decoded transaction records into typed rows.

`clean_rows` is row-wise (one projection, no shuffle) and works the same on a
batch or a stream. `clean_transactions` adds the one batch-level step, filling
missing coordinates with the batch means, which Spark evaluates as a scalar
subquery (a single partial/final aggregate whose value is broadcast).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch import schema
from cardwatch.functions import calendar, casts, text

COORDINATES = ["Latitude", "Longitude"]


def rename_columns(df: DataFrame) -> DataFrame:
    """`Transaction Date/Time` becomes `Transaction Date Time`; no-op when absent."""
    if schema.TIMESTAMP_SOURCE in df.columns:
        return df.withColumnRenamed(schema.TIMESTAMP_SOURCE, schema.TIMESTAMP)
    return df


def cast_columns(df: DataFrame) -> DataFrame:
    """Apply the lenient cast of every typed column present, in one projection."""
    typed = {}
    for c in df.columns:
        rule = casts.cast_rule(c)
        if rule is not None:
            typed[c] = rule(F.col(f"`{c}`"))
    return df.withColumns(typed)


def clean_rows(decoded: DataFrame, device_profile: str = "staging") -> DataFrame:
    """Row-wise cleaning of decoded records, in a single projection.

    Renames the timestamp, casts the typed columns, parses device type, `os` and
    `browser` under `device_profile`, drops the four unused columns, adds Year,
    Month, Day, Hour and Minute, and unwraps the quoted-list columns. Keeps every
    row and any other column (such as feed metadata).
    """
    df = rename_columns(decoded)
    out: list[Column] = []
    device = F.col("`Device Information`") if "Device Information" in df.columns else None
    for c in df.columns:
        if c in schema.DROPPED_COLUMNS:
            continue
        src = F.col(f"`{c}`")
        rule = casts.cast_rule(c)
        if rule is not None:
            out.append(rule(src).alias(c))
        elif c in schema.LIST_TEXT_COLUMNS:
            out.append(text.first_quoted(src).alias(c))
        else:
            out.append(src)
    if device is not None:
        out += [
            text.device_type(device).alias("device_type"),
            text.device_field(device, "os", device_profile).alias("os"),
            text.device_field(device, "browser", device_profile).alias("browser"),
        ]
    if schema.TIMESTAMP in df.columns:
        ts = casts.to_timestamp(F.col(f"`{schema.TIMESTAMP}`"))
        out += [col.alias(name) for name, col in calendar.time_parts(ts).items()]
    return df.select(*out)


def column_means(df: DataFrame, cols: list[str] = COORDINATES) -> DataFrame:
    """One row: the mean of each column over values that are neither NULL nor NaN."""
    return df.agg(*[
        F.avg(casts.number_or_null(F.col(f"`{c}`"))).alias(c) for c in cols
    ])


def impute_mean(df: DataFrame, cols: list[str] = COORDINATES) -> DataFrame:
    """Replace NULL or NaN in each column by that column's mean over the same rows.

    The means are a scalar subquery: one aggregate over the input, broadcast to
    every task. A column with no value at all fails the job with an error naming it.
    """
    means = column_means(df, cols).select(F.struct(*[F.col(f"`{c}`") for c in cols])).scalar()
    filled = {}
    for c in cols:
        m = means[c]
        fill = F.when(m.isNull(), F.raise_error(F.lit(f"cannot impute {c}: the column has no value"))).otherwise(m)
        src = F.col(f"`{c}`")
        filled[c] = F.when(casts.is_missing_number(src), fill).otherwise(src)
    return df.withColumns(filled)


def clean_transactions(decoded: DataFrame, device_profile: str = "staging") -> DataFrame:
    """Row-wise cleaning followed by the batch-mean fill of Latitude and Longitude."""
    return impute_mean(clean_rows(decoded, device_profile), COORDINATES)


def flag_to_int(c: Column) -> Column:
    """1 for true; 0 for false and for NULL."""
    return F.when(c, F.lit(1)).otherwise(F.lit(0))


def fill_zero(c: Column) -> Column:
    """NULL or NaN becomes 0."""
    return F.when(casts.is_missing_number(c), F.lit(0.0)).otherwise(c.cast("double"))
