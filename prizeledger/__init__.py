"""Spark ETL for tournament prize money, from raw responses to a reconciled warehouse and reports."""

__version__ = "0.1.0"
