"""Column profiles: how many values a column has, how many are missing, and their range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of ``df``, from one pass: row_count, missing_count (NULL or NaN), min_value, mean_value and max_value.

    The last three cover int, bigint and double columns, as doubles; they are NULL for others and where no value is left.
    """
    columns = []
    for field in df.schema.fields:
        c, nothing = F.col(field.name), F.lit(None).cast("double")
        missing = c.isNull() | F.isnan(c) if isinstance(field.dataType, T.DoubleType) else c.isNull()
        value = F.when(~missing, c.cast("double")) if isinstance(field.dataType, (T.IntegerType, T.LongType, T.DoubleType)) else nothing
        columns.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(missing).alias("missing_count"),
                F.min(value).alias("min_value"),
                F.avg(value).alias("mean_value"),
                F.max(value).alias("max_value"),
            )
        )
    return df.agg(F.array(*columns).alias("columns")).select(F.lit(table_name).alias("table_name"), F.inline("columns"))
