"""Writers: the JDBC sink for the summary tables, and two Parquet tables that
batches update exactly once without overwriting files."""

from thermograph.sinks.bucketed import BucketedTable
from thermograph.sinks.jdbc import read_tables, write_tables

__all__ = ["BucketedTable", "read_tables", "write_tables"]
