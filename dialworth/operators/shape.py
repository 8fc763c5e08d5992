"""Column selection, schema validation and reshaping."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from dialworth.functions.columns import col, cols, finite, first_match

_TYPES_BY_KIND = {"numeric": NumericType, "text": StringType}


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Validate that ``df`` is a DataFrame containing all the given columns."""
    if not isinstance(df, DataFrame):
        raise TypeError(f"Expected a Spark DataFrame, got {type(df).__name__}")
    missing_columns = sorted(set(columns) - set(df.columns))
    if missing_columns:
        raise KeyError(f"The table has no column named {', '.join(missing_columns)}")


def columns_of_kind(df: DataFrame, kind: str) -> list[str]:
    """Return the names of the "numeric" or "text" columns in schema order."""
    if kind not in _TYPES_BY_KIND:
        raise ValueError(
            f"Unknown column kind {kind!r}; choose from {', '.join(_TYPES_BY_KIND)}"
        )
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, _TYPES_BY_KIND[kind])
    ]


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Select the columns of the given kind, either "numeric" or "text"."""
    return df.select(cols(columns_of_kind(df, kind)))


def select_features(
    df: DataFrame, key: str, label: str, drop: Sequence[str] = ()
) -> DataFrame:
    """Select the key, features and label in order, excluding ``drop`` to avoid target leakage."""
    require_columns(df, [key, label, *drop])
    features = [name for name in df.columns if name not in (key, label, *drop)]
    return df.select(cols([key, *features, label]))


def non_finite_to_null(df: DataFrame, name: str) -> Column:
    """Return the column with NaN and infinite values replaced by null."""
    is_floating_point = isinstance(df.schema[name].dataType, DoubleType | FloatType)
    return finite(col(name)) if is_floating_point else col(name)


def normalize_missing_values(df: DataFrame) -> DataFrame:
    """Apply :func:`non_finite_to_null` to every column."""
    return df.select([non_finite_to_null(df, name).alias(name) for name in df.columns])


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to ``(column_name, value)`` rows. Non-finite values become null."""
    return _unpivot(df, columns, keep, "double").withColumn(
        "value", finite(col("value"))
    )


def unpivot_text(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns to ``(column_name, value)`` rows, casting the values to string."""
    return _unpivot(df, columns, keep, "string")


def _unpivot(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str], data_type: str
) -> DataFrame:
    require_columns(df, columns)
    if not columns:
        placeholders = {"column_name": F.lit(""), "value": F.lit(None).cast(data_type)}
        return df.select(cols(keep)).withColumns(placeholders).limit(0)
    values = [col(name).cast(data_type).alias(name) for name in columns]
    return df.unpivot(cols(keep), values, "column_name", "value")


def create_column_names_df(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Create one ``column_name`` row per column, so reports can include columns with no values."""
    names = F.lit(list(columns)).cast("array<string>")
    return spark.range(1, numPartitions=1).select(F.explode(names).alias("column_name"))


def lookup_by_column_name(values: Mapping[str, float | None]) -> Column:
    """Look up an unpivoted row's ``column_name`` in ``values``, returning null if it is absent."""
    cases = ((col("column_name") == name, value) for name, value in values.items())
    return first_match(cases).cast("double")


def explode_records(
    records: Mapping[str, Mapping[str, object]], key_column: str = "column_name"
) -> Column:
    """Explode one wide row into one row per record, with the record's key in ``key_column``.

    With aggregate expressions, this generator yields one row per column from a single scan.
    """
    structs = [
        F.struct(
            F.lit(key).alias(key_column),
            *(F.lit(value).alias(field) for field, value in record.items()),
        )
        for key, record in records.items()
    ]
    return F.inline(F.array(*structs))


def compute_once(
    df: DataFrame, keep: Sequence[str], exprs: Mapping[str, Column]
) -> DataFrame:
    """Select ``keep`` and the expensive ``exprs`` so that downstream steps do not recompute them.

    Catalyst inlines a projected expression into every filter that references it, which would
    parse a line once per predicate. A generator acts as an optimization barrier.
    """
    record = F.struct(*(expr.alias(name) for name, expr in exprs.items()))
    return df.select(*cols(keep), F.inline_outer(F.array(record)))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition an input with too few partitions so expensive per-row work uses every core.

    Intended for scans and materialized results: getting the partition count triggers any
    upstream shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)
