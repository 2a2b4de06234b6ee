"""Helpers for writing Spark SQL expression text."""

from __future__ import annotations


def sql_string(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_list(values) -> str:
    return ", ".join(sql_string(v) for v in values)
