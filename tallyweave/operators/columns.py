"""Column helpers for expensive expressions, decimal casts and data-driven column names."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyweave.errors import TooManyColumns

MAX_COLUMNS_SETTING = "spark.sql.pivotMaxValues"


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    After ``withColumns``, Spark inlines an expression into every filter that uses it. Filters are
    not pushed down through a generator, so the columns are produced by a single-row generator.
    """
    parsed = F.array(
        F.struct(*(column.alias(name) for name, column in columns.items()))
    )
    return (
        df.withColumn("_parsed", parsed)
        .select("*", F.inline_outer("_parsed"))
        .drop("_parsed")
    )


def decimals_as_doubles(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply only after all exact sums and comparisons."""
    decimal_cols = [
        name for name, data_type in df.dtypes if data_type.startswith("decimal")
    ]
    return df.withColumns({name: F.expr(f"double({name})") for name in decimal_cols})


def collect_column_specs(df: DataFrame, description: str) -> list[Row]:
    """Collect rows that each describe one output column.

    A schema cannot be distributed, so the column limit of Spark's ``pivot`` applies here too.
    Exceeding it raises ``TooManyColumns`` rather than dropping columns.
    """
    max_columns = int(df.sparkSession.conf.get(MAX_COLUMNS_SETTING))
    specs = df.take(max_columns + 1)
    if len(specs) > max_columns:
        raise TooManyColumns(
            f"more than {max_columns} different {description}; see {MAX_COLUMNS_SETTING}"
        )
    return specs


def deduplicate_column_names(
    labels: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    """Return unique column names for ``labels``, unchanged where possible.

    Parquet readers and databases treat names as case-insensitive, so collisions are detected
    ignoring case. A colliding label gets a numeric suffix, and an empty one becomes ``unnamed``.
    """
    used = {name.lower() for name in taken}
    names = []
    for label in labels:
        base_name = name = label or "unnamed"
        suffix = 1
        while name.lower() in used:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used.add(name.lower())
        names.append(name)
    return names
