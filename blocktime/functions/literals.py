"""Literals for lookup tables that are small enough to inline in the query plan."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a constant array with one JVM call rather than one per element.

    The optimiser constant-folds it to a literal that generated code references as an object, so
    plans that differ only in these values reuse the same compiled code.
    """
    return from_json(lit(json.dumps(values, allow_nan=False)), f"array<{element_type}>")
