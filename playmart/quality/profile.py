"""Column statistics of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.relational import create_literal_df
from playmart.schemas import INT, TEXT, columns


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null, empty string, exact distinct and most frequent value counts.

    All columns are profiled in one scan and one shuffle. The table is unpivoted to one row per cell
    with one value column per data type, so values are compared without being cast to strings.
    """
    types = list(dict.fromkeys([TEXT, *(field.dataType for field in df.schema)]))
    value_cols = [f"slot_{i}" for i in range(len(types))]

    def build_cell_struct(position: int) -> Column:
        field = df.schema[position]
        values = (
            F.col(field.name) if t == field.dataType else F.lit(None).cast(t)
            for t in types
        )
        return F.struct(
            F.lit(position).alias("position"),
            F.isnull(field.name).alias("is_null"),
            *(value.alias(name) for value, name in zip(values, value_cols)),
        )

    unpivoted = df.select(
        F.inline(F.array(*map(build_cell_struct, range(len(df.columns)))))
    )
    count = F.col("count")
    statistics = (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("position")
        .agg(
            F.sum(count).alias("n_rows"),
            F.sum(F.when(F.col("is_null"), count)).alias("n_null"),
            F.sum(F.when(F.col(value_cols[0]) == "", count)).alias("n_empty"),
            F.count_if(~F.col("is_null")).alias("n_distinct"),
            F.max(F.when(~F.col("is_null"), count)).alias("top_count"),
        )
    )
    column_names = create_literal_df(
        df.sparkSession,
        list(enumerate(df.columns)),
        columns(position=INT, column_name=TEXT),
    )
    return column_names.join(statistics, "position", "left").drop("position").fillna(0)
