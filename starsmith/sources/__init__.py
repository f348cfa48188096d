"""Schemas for the CRM and ERP extracts, and readers for their delivery formats."""
