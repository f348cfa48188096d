"""Warehouse load jobs: full refreshes, incremental merges and exports."""
