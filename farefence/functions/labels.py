"""Small lookup tables expressed as map literals to avoid a join."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lit, map_from_arrays, try_element_at


def translate(label: Column, mapping: Mapping[str, str | int]) -> Column:
    """Look up a label in ``mapping``, returning null if it is not found."""
    keys = lit(list(mapping))
    values = lit(list(mapping.values()))
    return try_element_at(map_from_arrays(keys, values), label)
