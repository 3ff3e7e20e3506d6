"""Declared schemas, raw table loading and JSON Lines input/output."""
