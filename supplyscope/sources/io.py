"""Reading the procurement tables and writing stored copies of them.

Tables are read as Parquet (or CSV) and conformed to the declared schema:
present columns are cast to their declared type, absent columns are added
with their declared default. Nothing is trimmed, re-cased or de-duplicated.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplyscope.sources.schemas import DEFAULTS, SCHEMAS, TABLES


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def _conform_column(df: DataFrame, field: T.StructField, table: str) -> Column:
    present = {f.name: f.dataType for f in df.schema.fields}
    name, dtype = field.name, field.dataType
    if name not in present:
        default = DEFAULTS.get(table, {}).get(name)
        return F.lit(default).cast(dtype).alias(name)
    src = present[name]
    if src == dtype:
        return F.col(name)
    if isinstance(dtype, T.DateType) and isinstance(src, T.StringType):
        # Text that is not a date becomes NULL rather than failing the load.
        return F.try_to_date(F.col(name)).alias(name)
    if isinstance(dtype, T.DateType) and isinstance(src, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(F.col(name)).alias(name)
    return F.col(name).try_cast(dtype).alias(name)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` in declared order and types."""
    schema = SCHEMAS[table]
    return df.select(*[_conform_column(df, f, table) for f in schema.fields])


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One procurement table from ``root/<table>.parquet`` in its declared shape."""
    return conform(spark.read.parquet(table_path(root, table)), table)


def read_tables(
    spark: SparkSession, root: str, tables: Iterable[str] = TABLES
) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t) for t in tables}


def read_csv_table(spark: SparkSession, path: str, table: str, optional: bool = False) -> DataFrame:
    """A CSV folder with a header row, parsed with the declared schema.

    Empty fields are NULL. With ``optional`` a missing folder yields an empty
    table of the declared schema instead of an error.
    """
    schema = SCHEMAS[table]
    reader = spark.read.schema(schema).option("header", True).option("multiLine", True)
    reader = reader.option("escape", '"').option("dateFormat", "yyyy-MM-dd").option("encoding", "UTF-8")
    reader = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    try:
        return reader.csv(path)
    except Exception as exc:
        if optional and "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header, replacing an earlier export."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("escape", '"')
        .option("quoteAll", False)
        .option("encoding", "UTF-8")
        .option("emptyValue", '""')
        # Padding is data here (stored names keep their spaces).
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _row_counts(spark: SparkSession, counted: Mapping[str, DataFrame]) -> DataFrame:
    parts = [df.select(F.lit(name).alias("table"), F.count(F.lit(1)).alias("n_rows")) for name, df in counted.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def store_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], target: str
) -> DataFrame:
    """Write each table as Parquet under ``target``, replacing earlier copies.

    Returns one row per table with the number of rows read back from storage,
    which is the proof that the write completed.
    """
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{name}")
    stored = {name: spark.read.schema(SCHEMAS.get(name, tables[name].schema)).parquet(f"{target.rstrip('/')}/{name}") for name in tables}
    return _row_counts(spark, stored)


def load_procurement_tables(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Ingest the six raw tables into ``target`` with declared schemas and defaults."""
    return store_tables(spark, read_tables(spark, source), target)


def export_tables_csv(spark: SparkSession, tables: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Export tables as CSV folders and count the rows read back with declared schemas."""
    base = target.rstrip("/")
    for name, df in tables.items():
        write_csv(df, f"{base}/{name}")
    back = {name: read_csv_table(spark, f"{base}/{name}", name) for name in tables}
    return _row_counts(spark, back)


def coerce_dates(df: DataFrame, cols: Iterable[str], strict: bool = False) -> DataFrame:
    """Parse text columns to dates (yyyy-MM-dd).

    Lenient mode turns unparseable text into NULL, as dashboards need; strict
    mode fails the job on the first bad value, as model training needs.
    """
    out = df
    for c in cols:
        parsed = F.try_to_date(F.col(c), "yyyy-MM-dd")
        if strict:
            bad = F.raise_error(F.concat(F.lit(f"bad date in {c}: "), F.col(c))).cast("date")
            parsed = F.when(F.col(c).isNull(), F.lit(None).cast("date")).otherwise(F.coalesce(parsed, bad))
        out = out.withColumn(c, parsed)
    return out


def sql_query(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str, args: dict | None = None) -> DataFrame:
    """Run parameterised Spark SQL over the given tables, each visible under its name.

    Parameters are bound by name (``:name`` markers), never pasted into the text.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or {})
