"""String cleaning and type casting across a DataFrame's columns."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from cardgauge.config import require
from cardgauge.errors import ConfigError
from cardgauge.functions.expressions import quoted
from cardgauge.functions.text import cleaned


def clean_strings(df: DataFrame) -> DataFrame:
    """Trim every string column and convert blank strings to null."""
    return df.selectExpr(
        *(
            (
                f"{cleaned(quoted(name))} AS {quoted(name)}"
                if data_type == "string"
                else quoted(name)
            )
            for name, data_type in df.dtypes
        )
    )


def select_typed(df: DataFrame, column_specs: Sequence[str]) -> DataFrame:
    """Select and optionally cast the configured columns. Each spec is ``name`` or ``name type``."""
    parsed_specs = [spec.strip().partition(" ") for spec in column_specs]
    unknown_columns = sorted({name for name, _, _ in parsed_specs} - set(df.columns))
    require(
        not unknown_columns,
        f"the column list names unknown columns: {', '.join(unknown_columns)}",
    )
    try:
        return df.selectExpr(
            *(
                (
                    f"CAST({quoted(name)} AS {data_type}) AS {quoted(name)}"
                    if data_type
                    else quoted(name)
                )
                for name, _, data_type in parsed_specs
            )
        )
    except AnalysisException as error:
        raise ConfigError(
            f"the column list has an unusable type: {error.getMessage()}"
        ) from error
