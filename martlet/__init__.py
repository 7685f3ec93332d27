"""martlet: a PySpark library for sales-style fact tables.

It seeds typed sales tables, loads raw rows into a month-partitioned mart,
keeps a current-state copy from a change feed, and answers the queries
behind a BI dashboard (charts, filters, drills, alerts, reports) as
ordinary DataFrame and Spark SQL plans.
"""

__version__ = "0.1.0"
