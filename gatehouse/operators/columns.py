"""Column reshaping helpers for batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType


def flatten_record(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct expression as columns, evaluating it once per row.

    Catalyst inlines a projected expression into every filter that uses it, which would parse a
    payload several times. Wrapping the expression in a generator prevents this.
    """
    return df.select("*", inline(array(struct_col)))


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but downstream filters do not re-evaluate expensive expressions."""
    struct_col = struct(*(value.alias(name) for name, value in columns.items()))
    other_cols = (name for name in df.columns if name not in columns)
    return df.select(*other_cols, inline(array(struct_col)))


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select only the schema's columns, in schema order and cast to its types."""
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def explode_alternatives(*projections: dict[str, Column]) -> Column:
    """Return a generator that expands each input row into one output row per projection."""
    structs = (
        struct(*(value.alias(name) for name, value in columns.items()))
        for columns in projections
    )
    return inline(array(*structs))
