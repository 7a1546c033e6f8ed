"""ledgerlake: an e-commerce lakehouse built on Spark.

Landing CSV and ZIP files are loaded once per content hash into raw tables that
carry row-level lineage; typed staging tables are kept current by keyed upserts;
sales, delivery, customer-value and KPI tables are rebuilt from staging; data
quality assertions and an event log with idempotent submission, consumer status
and run state sit beside them. Everything is expressed with the DataFrame, Spark
SQL and Structured Streaming APIs.
"""

__version__ = "0.1.0"
