"""The sales namespace in the Spark catalog: create, insert into and scan typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.schemas import MAX_TEXT, ddl


def _split(name: str) -> tuple[str | None, str]:
    parts = name.split(".")
    return (parts[0], parts[1]) if len(parts) == 2 else (None, name)


def create_table(spark: SparkSession, name: str, schema: T.StructType, location: str | None = None,
                 partition_by=()) -> DataFrame:
    """Create the namespace if missing, then an empty typed table; fails if the table exists.

    Strings are declared ``VARCHAR(255)`` so the catalog rejects longer values on insert.
    """
    namespace, _ = _split(name)
    if namespace:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE {name} ({ddl(schema, MAX_TEXT)}) USING parquet{parts}{loc}")
    return spark.table(name)


def insert_select(df: DataFrame, table: str, columns) -> None:
    """Append ``df`` to ``table``, its values matched by position to ``columns``.

    Unlisted columns become NULL.  Values are cast to the declared types
    with ANSI checks, so a value that does not fit fails the whole insert;
    whole-number doubles are rounded, never truncated, before an INT column.
    """
    spark = df.sparkSession
    columns = list(columns)
    if len(columns) != len(df.columns):
        raise ValueError(f"{len(df.columns)} values for {len(columns)} columns")
    target = spark.table(table).schema
    known = {f.name: f for f in target.fields}
    for c in columns:
        if c not in known:
            raise ValueError(f"table {table} has no column {c!r}")
    by_position = dict(zip(columns, df.columns))
    kinds = dict(df.dtypes)
    select = []
    for f in target.fields:
        if f.name in by_position:
            src = F.col(by_position[f.name])
            if isinstance(f.dataType, T.IntegerType) and kinds[by_position[f.name]] in ("double", "float"):
                src = F.rint(src)
            select.append(src.cast(f.dataType).alias(f.name))
        else:
            select.append(F.lit(None).cast(f.dataType).alias(f.name))
    view = f"_insert_{abs(hash((table, tuple(columns)))) % 10**9}"
    df.select(*select).createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT INTO {table} SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def scan_table(spark: SparkSession, name: str, columns=None) -> DataFrame:
    """Read a table of the namespace, optionally only ``columns`` in that order.

    An unknown table or column raises instead of returning an empty result.
    """
    df = spark.table(name)
    if columns is None:
        return df
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"table {name} has no columns {missing}")
    return df.select(*columns)


def register_file_table(spark: SparkSession, name: str, path: str) -> None:
    """Register an existing Parquet dataset as a table of the namespace."""
    namespace, _ = _split(name)
    if namespace:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")


def run_scan_namespace_table(spark: SparkSession, root: str) -> DataFrame:
    import uuid

    from martlet.sources.files import table_path

    name = f"mydata.sales_geo_{uuid.uuid4().hex[:8]}"
    register_file_table(spark, name, table_path(root, "sales_geo"))
    return scan_table(spark, name, ["customer", "datetime", "item_price"])


def run_insert_select_append(spark: SparkSession, root: str) -> DataFrame:
    import uuid

    from martlet.schemas import SALES_COLUMNS, SALES_GEO
    from martlet.session import work_dir
    from martlet.sources.files import read_table

    name = f"mydata.sales_geo_copy_{uuid.uuid4().hex[:8]}"
    create_table(spark, name, SALES_GEO, work_dir(spark, "insert_select"))
    insert_select(read_table(spark, root, "sales_flat").select(*SALES_COLUMNS), name, SALES_COLUMNS)
    return spark.table(name)


# --- reference SQL (DuckDB dialect) ------------------------------------------------------------

SCANNED_COLUMNS_SQL = "SELECT customer, datetime, item_price FROM sales_geo"

FLAT_INTO_GEO_SQL = """
SELECT datetime, category_1, category_2, product, customer, CAST(NULL AS VARCHAR) AS city,
       CAST(NULL AS VARCHAR) AS region, item_cnt, item_price FROM sales_flat
"""
