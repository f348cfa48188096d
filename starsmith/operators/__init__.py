"""Reusable, table-agnostic DataFrame operators that avoid sending a hot key to a single task."""
