"""Delivered files -> raw tables, raw-table refresh, and file exports."""
