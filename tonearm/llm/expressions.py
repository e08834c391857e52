"""Array expressions that run in near-linear time in the text length."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    from_json,
    get,
    lit,
    log2,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    The optimizer inlines a named column into the lambdas that use it, so it is recomputed for
    every element. Binding it to a lambda argument prevents this, as arguments are never inlined.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def make_struct(**fields: Column) -> Column:
    """Build a struct from the given fields. Field order determines how the structs sort."""
    return struct(*[value.alias(name) for name, value in fields.items()])


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal, sending the values to the JVM in a single call.

    There must be at least one value, and no value may contain a comma.
    """
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def literal_struct_array(records: list[dict], fields: str) -> Column:
    """Build a struct array literal. Iterating over it keeps the plan small for any record count."""
    return from_json(lit(json.dumps(records)), f"array<struct<{fields}>>")


def power_of_two(exponent: Column, integer_type: str = "int") -> Column:
    return call_function("shiftleft", lit(1).cast(integer_type), exponent.cast("int"))


def window_starts(items: Column, width: int) -> Column:
    """Return the zero-based start index of each sliding window of `width` items."""
    last_start = size(items) - width
    return when(last_start >= 0, sequence(lit(0), last_start)).otherwise(array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with an associative function such as addition.

    Appending to an array copies it, so a plain fold is quadratic. This uses a Hillis-Steele scan
    instead, doubling the offset at each step.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        offset = power_of_two(step)
        return transform(
            acc,
            lambda value, i: when(
                i >= offset, combine(acc[i - offset], value)
            ).otherwise(value),
        )

    def scan(items: Column) -> Column:
        steps = sequence(lit(0), log2(size(items) + 1).cast("int"))
        return aggregate(steps, items, scan_step)

    return let(values, scan)


def has_adjacent_duplicate(
    items: Column, index: Column, key: Callable[[Column], Column]
) -> Column:
    """Check whether the item at `index` in a sorted array has the same `key` as a neighbour."""
    current_key = key(items[index])
    previous_key = key(get(items, index - 1))
    next_key = key(get(items, index + 1))
    return current_key.eqNullSafe(previous_key) | current_key.eqNullSafe(next_key)


def array_bisect_right(sorted_items: Column, length: int, value: Column) -> Column:
    """Count the items <= `value` in an ascending array of size `length`, using binary search."""
    strides = literal_array(
        [1 << bit for bit in range(length.bit_length(), -1, -1)], "int"
    )

    def search(target: Column) -> Column:
        def advance(count: Column, stride: Column) -> Column:
            can_advance = get(sorted_items, count + stride - 1) <= target
            return when(can_advance, count + stride).otherwise(count)

        return aggregate(strides, lit(0), advance)

    return let(value, search)
