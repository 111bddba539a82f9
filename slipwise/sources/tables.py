"""Loading the database exports as typed DataFrames.

Each export is one table stored under ``<root>/<name>.<format>`` (a file or a
folder of part files).  Columns bind by name, case ignored, and are cast to the
declared types of :mod:`slipwise.schema`, so a reordered or upper-case export
gives the same table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slipwise.schema import REPORT_EXPORTS, SCHEMAS, SOURCE_NAMES
from slipwise.sources.storage import join_uri, require_paths


@dataclass
class Exports:
    """The betting database exports one report run works on."""

    bettor: DataFrame | None = None
    slip: DataFrame | None = None
    wager: DataFrame | None = None
    slip_leg: DataFrame | None = None
    inquiry: DataFrame | None = None
    slip_export: DataFrame | None = None

    def by_storage_name(self) -> dict[str, DataFrame]:
        return {name: df for name, df in vars(self).items() if df is not None}


def bind_by_name(df: DataFrame, schema: T.StructType, source: str = "table") -> DataFrame:
    """Selects the declared columns by name, case ignored, cast to their types.

    Raises ``ValueError`` naming the columns the input lacks.  Extra input
    columns are dropped.
    """
    by_lower: dict[str, str] = {}
    for name in df.columns:
        by_lower.setdefault(name.lower(), name)
    missing = [field.name for field in schema.fields if field.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"{source} lacks columns: {', '.join(missing)}")
    return df.select(
        [F.col(f"`{by_lower[field.name.lower()]}`").cast(field.dataType).alias(field.name) for field in schema.fields]
    )


def table_uri(root: str, name: str, fmt: str = "parquet") -> str:
    return join_uri(root, f"{name}.{fmt}")


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Reads one export by its storage name with its declared schema."""
    uri = table_uri(root, name, fmt)
    return bind_by_name(spark.read.format(fmt).load(uri), SCHEMAS[name], name)


def load_tables(
    spark: SparkSession,
    root: str,
    names: tuple[str, ...] = REPORT_EXPORTS,
    fmt: str = "parquet",
) -> Exports:
    """Loads the named exports; fails naming every missing one before reading."""
    require_paths(spark, {name: table_uri(root, name, fmt) for name in names})
    frames = {name: read_table(spark, root, name, fmt) for name in names}
    return Exports(**frames)


def register_tables(exports: Exports) -> dict[str, DataFrame]:
    """Registers the exports as temporary views under their source names.

    The report's SQL names them ``client``, ``ticket``, ``bet`` and
    ``ticket_bet``; all four must be present even though only two feed a figure.
    """
    registered: dict[str, DataFrame] = {}
    for storage_name in REPORT_EXPORTS:
        df = getattr(exports, storage_name)
        if df is None:
            raise ValueError(f"missing source table {storage_name} ({SOURCE_NAMES[storage_name]})")
        df.createOrReplaceTempView(SOURCE_NAMES[storage_name])
        registered[SOURCE_NAMES[storage_name]] = df
    return registered


def registered_row_counts(spark: SparkSession) -> DataFrame:
    """Row count of every registered source name, counted through SQL."""
    parts = [
        f"SELECT '{source}' AS table_name, count(*) AS row_count FROM {source}"
        for source in (SOURCE_NAMES[name] for name in REPORT_EXPORTS)
    ]
    return spark.sql(" UNION ALL ".join(parts))
