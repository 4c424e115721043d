"""Spark-native signup ingest and analytics.

Reads raw signup lines, cleans them, checks the users-table contract, appends to
Parquet or JDBC tables, reports on the stored users, purges domains outside an
allow-list and generates synthetic users. Every operator is a plain DataFrame or
Column function over built-in Spark expressions.
"""
