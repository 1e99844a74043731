"""Column helpers shared by the corpus operations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    A plain reference inside a lambda would be computed again for every array element once
    the optimizer merges projections.
    """
    return F.transform(F.array(value), use)[0]
