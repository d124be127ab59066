"""Intermediate tables in the shared folder, and joins of long rows with narrow ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vialtrust.session import shared_folder
from vialtrust.session import store as stored

__all__ = ["joined", "shared_folder", "stored"]

#: Up to so many narrow rows are sent to all executors; larger tables are joined by shuffle.
BROADCAST_ROWS = 2_000_000


def joined(large: DataFrame, stored_rows: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join a table of long rows with a stored table of narrow ones.

    The narrow table is counted first. While it is small, the long rows stay where they
    are; beyond that, Spark shuffles both sides and splits skewed keys.
    """
    few = stored_rows.count() <= BROADCAST_ROWS
    return large.join(F.broadcast(stored_rows) if few else stored_rows, on, how)
