"""Schemas, readers, writers and storage helpers for the exported ledger tables."""
