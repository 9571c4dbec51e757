"""Readers of the landing tables and the first, per-document parsing steps."""
