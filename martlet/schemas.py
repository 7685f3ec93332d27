"""Declared schemas of the sales namespace.

Types are fixed and declared, never inferred.  Every column is nullable and
no table has a key, so no operator may deduplicate silently.
"""

from __future__ import annotations

from pyspark.sql import types as T

MAX_TEXT = 255  # declared VARCHAR(255) length of every text dimension

PRICE = T.DecimalType(10, 2)
MONEY = T.DecimalType(38, 2)

SALES_COLUMNS = ["datetime", "category_1", "category_2", "product", "customer",
                 "item_cnt", "item_price"]
GEO_COLUMNS = ["datetime", "category_1", "category_2", "product", "customer",
               "city", "region", "item_cnt", "item_price"]
RAW_COLUMNS = GEO_COLUMNS + ["loaded_at"]
TEXT_COLUMNS = ["category_1", "category_2", "product", "customer", "city", "region"]
DIMENSIONS = TEXT_COLUMNS

_TYPES = {
    "datetime": T.TimestampNTZType(),
    "category_1": T.StringType(),
    "category_2": T.StringType(),
    "product": T.StringType(),
    "customer": T.StringType(),
    "city": T.StringType(),
    "region": T.StringType(),
    "item_cnt": T.IntegerType(),
    "item_price": PRICE,
    "loaded_at": T.TimestampType(),
    "month": T.DateType(),
}


def struct(columns) -> T.StructType:
    return T.StructType([T.StructField(c, _TYPES[c], True) for c in columns])


SALES = struct(SALES_COLUMNS)          # the 7-column fact table
SALES_GEO = struct(GEO_COLUMNS)        # the 9-column fact table with geography
RAW_SALES = struct(RAW_COLUMNS)        # the raw store's rows, with arrival time
MART = struct(RAW_COLUMNS + ["month"])  # the month-partitioned analytical mart

LANDING_TEXT_FIELDS = GEO_COLUMNS
LANDING = T.StructType(
    [T.StructField("row_id", T.LongType(), True),
     T.StructField("op", T.StringType(), True),
     T.StructField("changed_at", T.TimestampType(), True),
     T.StructField("batch_id", T.LongType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in LANDING_TEXT_FIELDS])

CHANGES = T.StructType(
    [T.StructField("row_id", T.LongType(), True),
     T.StructField("op", T.StringType(), True),
     T.StructField("changed_at", T.TimestampType(), True),
     T.StructField("batch_id", T.LongType(), True)]
    + [T.StructField(c, _TYPES[c], True) for c in GEO_COLUMNS])

CURRENT_STATE = T.StructType(
    [T.StructField("row_id", T.LongType(), True)]
    + [T.StructField(c, _TYPES[c], True) for c in GEO_COLUMNS]
    + [T.StructField("changed_at", T.TimestampType(), True)])


def ddl(schema: T.StructType, text_length: int | None = MAX_TEXT) -> str:
    """Column list for CREATE TABLE, with strings as VARCHAR(n)."""
    parts = []
    for field in schema.fields:
        if isinstance(field.dataType, T.StringType) and text_length:
            parts.append(f"`{field.name}` VARCHAR({text_length})")
        else:
            parts.append(f"`{field.name}` {field.dataType.simpleString()}")
    return ", ".join(parts)
