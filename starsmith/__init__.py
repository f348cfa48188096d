"""Starsmith builds a validated star schema from raw CRM and ERP extracts on Apache Spark."""

__version__ = "0.1.0"
