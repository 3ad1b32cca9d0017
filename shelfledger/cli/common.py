"""Shared helpers for CLI commands."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from shelfledger.session import build_session

_MAX_DISPLAY_ROWS = 30


def session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)


def assignment(text: str) -> tuple[str, str]:
    """Parse an argument of the form ``NAME=VALUE``."""
    name, separator, value = text.partition("=")
    if not name or not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value
