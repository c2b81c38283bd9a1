"""Column-level DataFrame operators. None of them triggers a shuffle."""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType

from doorstep.functions.times import timestamp_literal


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(self, missing: Mapping[str, Sequence[str]]):
        self.missing = dict(missing)
        super().__init__(
            "; ".join(
                f"{table} lacks {', '.join(names)}" for table, names in missing.items()
            )
        )


def require_columns(tables: Mapping[str, tuple[DataFrame, Iterable[str]]]) -> None:
    """Validate that each table has its required columns, reporting all missing columns in a single error."""
    missing = {
        table: [name for name in required if name not in df.columns]
        for table, (df, required) in tables.items()
    }
    if any(missing.values()):
        raise MissingColumnsError(
            {table: names for table, names in missing.items() if names}
        )


def lineage_columns(
    source: str, file: Column, run_ts: datetime | None = None
) -> list[Column]:
    """Return lineage columns for the source, the file and, if ``run_ts`` is given, the ingestion time."""
    timestamp_columns = (
        [] if run_ts is None else [timestamp_literal(run_ts).alias("_ingested_at")]
    )
    return [*timestamp_columns, lit(source).alias("_source"), file.alias("_file")]


def add_layer_timestamp(df: DataFrame, layer: str, run_ts: datetime) -> DataFrame:
    """Add the run timestamp as ``_silver_at`` or ``_gold_at``."""
    return df.withColumn(f"_{layer}_at", timestamp_literal(run_ts))


def drop_columns(
    df: DataFrame, prefix: str | tuple[str, ...] = "_", names: Iterable[str] = ()
) -> DataFrame:
    """Drop columns by prefix and by name. Defaults to the metadata columns of an upstream layer."""
    return df.drop(*(name for name in df.columns if name.startswith(prefix)), *names)


def map_columns(
    df: DataFrame,
    transform: Callable[[Column], Column],
    names: Collection[str] = (),
    dtype: DataType | None = None,
) -> DataFrame:
    """Apply ``transform`` to each existing column in ``names`` and to every column of type ``dtype``."""
    target_columns = [
        field.name
        for field in df.schema
        if field.name in names or field.dataType == dtype
    ]
    return df.withColumns(
        {name: transform(literal_name(name)) for name in target_columns}
    )


def literal_name(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`{}`".format(name.replace("`", "``")))


def all_not_null(*names: str) -> Column:
    """Return a predicate that all given columns are non-null. Unlike ``dropna``, it is pushed down to the scan."""
    return reduce(and_, (col(name).isNotNull() for name in names))


def unpivot_metrics(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot metric columns into (metric, value) rows, keeping null values."""
    as_doubles = df.select(*(col(name).cast("double") for name in metrics))
    return as_doubles.unpivot([], list(metrics), "metric", "value")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
