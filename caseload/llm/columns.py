"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    call_function,
    coalesce,
    from_json,
    get,
    length,
    lit,
    sequence,
    when,
)


def int_array_literal(values: Iterable[int]) -> Column:
    """Build an integer array literal that is a single query plan node regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def search_sorted_right(sorted_array: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are at most `value`, using binary search."""
    exponents = sequence(length(F.bin(array_size(sorted_array))) - 1, lit(0), lit(-1))

    def advance(count: Column, exponent: Column) -> Column:
        next_count = count + call_function("shiftleft", lit(1), exponent)
        return when(get(sorted_array, next_count - 1) <= value, next_count).otherwise(
            count
        )

    return aggregate(exponents, lit(0), advance)


def sorted_contains(sorted_array: Column, value: Column) -> Column:
    """Check whether a sorted array contains `value` in O(log n). Returns false for a null array."""
    found = get(sorted_array, search_sorted_right(sorted_array, value) - 1) == value
    return coalesce(found, lit(False))
