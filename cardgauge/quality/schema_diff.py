"""Schema comparison between two tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardgauge.functions.expressions import to_select_exprs, is_in
from cardgauge.operators.cleaning import clean_strings

# Placeholders reported for the side that is missing a column.
COLUMN_NOT_FOUND = "CNF"
DATA_TYPE_NOT_FOUND = "DTNF"

# Header lines in DESCRIBE output, which are not column names.
_DESCRIBE_HEADERS = ("col_name", "# col_name", "# Partition Information")


def schema_to_df(df: DataFrame) -> DataFrame:
    """Return the schema of ``df`` as rows of column_name and data_type."""
    names, types = zip(*df.dtypes, strict=True)
    fields = F.arrays_zip(
        F.lit(list(names)).alias("column_name"), F.lit(list(types)).alias("data_type")
    )
    return df.sparkSession.tvf.inline(fields).toDF("column_name", "data_type")


def read_describe_output(spark: SparkSession, path: str) -> DataFrame:
    """Read a schema from saved DESCRIBE output, deduplicating the partition columns, which it lists twice."""
    raw_df = spark.read.csv(
        path, schema="column_name string, data_type string", sep="|"
    )
    columns_df = clean_strings(raw_df).where(
        f"NOT {is_in('column_name', _DESCRIBE_HEADERS)}"
    )
    return columns_df.groupBy("column_name").agg(
        F.min(F.lower("data_type")).alias("data_type")
    )


def diff_schemas(qa_schema_df: DataFrame, dev_schema_df: DataFrame) -> DataFrame:
    """Return one row per column that is missing from one side or has mismatched data types."""
    output_exprs = {
        f"{side}_{field}": f"coalesce({side}.{field}, '{placeholder}')"
        for side in ("qa", "dev")
        for field, placeholder in (
            ("column_name", COLUMN_NOT_FOUND),
            ("data_type", DATA_TYPE_NOT_FOUND),
        )
    }
    return (
        qa_schema_df.alias("qa")
        .join(
            dev_schema_df.alias("dev"),
            F.expr("qa.column_name = dev.column_name"),
            "full",
        )
        .where(
            "NOT (qa.column_name <=> dev.column_name AND qa.data_type <=> dev.data_type)"
        )
        .selectExpr(*to_select_exprs(output_exprs))
    )
