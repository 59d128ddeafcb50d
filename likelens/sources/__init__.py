"""Readers and writers: declared-schema parquet tables, text folders, literal rows and JDBC."""
