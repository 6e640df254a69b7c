"""Let-bindings for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how many times ``body`` references it.

    Catalyst re-evaluates an expression at every reference inside a conditional branch or a
    generator. The cost is negligible for arithmetic but prohibitive for JSON parsing.
    """
    return F.transform(F.array(value), body)[0]
