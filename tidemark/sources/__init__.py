"""Readers and writers: Parquet table folders, fetched API pages, REST and JDBC."""
