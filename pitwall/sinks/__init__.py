"""Stores and serving tables kept as Parquet folders under the shared folder."""
