"""Data-quality checks on every layer, and the quarantine for order lines that fail them."""
