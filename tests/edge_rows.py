"""Eight made-up sales_geo rows covering NULLs, a duplicate, an empty string, a quote,
non-ASCII text and year, week and leap-day boundaries."""

import datetime as dt
from decimal import Decimal

from martlet.schemas import SALES_GEO

D = dt.datetime
ROWS = [
    (D(2023, 12, 31, 23, 59, 59), "A", "a1", "P1", "C1", "X", "R1", 2, Decimal("10.00")),
    (D(2024, 1, 1), "A", "a1", "P1", "C1", "X", "R1", 1, Decimal("10.00")),
    (D(2024, 1, 1), "A", "a1", "P1", "C1", "X", "R1", 1, Decimal("10.00")),
    (D(2024, 1, 7, 12), "A", "a2", "P2", "C2", "X", "R2", 3, Decimal("0.10")),
    (D(2024, 2, 29, 8), "B", "a1", "P1", "O'Neil", "Y", "R1", 11, Decimal("101.00")),
    (D(2024, 2, 29, 8), None, "a2", "Товар", "C2", None, "R2", 4, Decimal("2.50")),
    (None, "B", "a2", "P2", None, "Y", None, None, Decimal("5.00")),
    (D(2024, 3, 1), "B", "", "P2", "C1", "Y", "R2", 5, None),
]


def edge_frame(spark):
    return spark.createDataFrame(ROWS, SALES_GEO)
