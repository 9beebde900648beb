"""Deliberately naive DuckDB SQL reference implementations of two corpus reports."""

from pathlib import Path


def load_sql(name: str) -> str:
    return Path(__file__).with_name(f"{name}.sql").read_text("utf-8")
