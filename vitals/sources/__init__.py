"""Readers for raw Parquet tables, XML and zipped exports, and lab CSV files."""
