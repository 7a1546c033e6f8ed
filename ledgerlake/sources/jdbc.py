"""Writing lake tables to a relational database over JDBC, and reading back.

The caller supplies the JDBC URL and connection properties (user, password,
driver class); the database's JDBC driver must be on Spark's class path.
Writes use a bounded number of connections; reads can be split on a numeric
or date column so each task reads its own range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    mode: str = "overwrite",
    max_connections: int = 8,
    batch_size: int = 10000,
) -> None:
    """Write ``df`` to ``table``; at most ``max_connections`` tasks write at once."""
    writer = df.write.mode(mode).option("numPartitions", max_connections).option("batchsize", batch_size)
    if mode == "overwrite":
        # Keep the table's definition and grants; only its rows are replaced.
        writer = writer.option("truncate", "true")
    writer.jdbc(url, table, properties=properties)


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    split_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 8,
) -> DataFrame:
    """Read ``table``; with ``split_column`` and bounds, in ``partitions``
    parallel range reads."""
    if split_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url, table, column=split_column, lowerBound=lower, upperBound=upper, numPartitions=partitions, properties=properties
    )


def export_tables(
    tables: dict[str, DataFrame], url: str, properties: dict[str, str], max_connections: int = 8
) -> list[tuple[str, int, int]]:
    """Write each table, read it back, and return (name, rows written, rows read)."""
    spark = next(iter(tables.values())).sparkSession
    report = []
    for name, df in tables.items():
        written = df.count()
        write_table(df, url, name, properties, max_connections=max_connections)
        report.append((name, written, read_table(spark, url, name, properties).count()))
    return report
