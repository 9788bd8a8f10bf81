"""Readers and writers for tables, uploaded files, per-well outputs and the shared work folder."""
