"""Readers, schema validation, source joins and committed snapshots."""
