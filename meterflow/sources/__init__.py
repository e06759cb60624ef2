"""Declared table schemas, readers and snapshot writers."""
