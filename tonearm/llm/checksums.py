"""Checksum and format validators that filter out false-positive identifier matches."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    conv,
    forall,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    substr,
    substring,
    transform,
    translate,
    when,
)


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda acc, number: acc + number)


def has_digits(value: Column, fewest: int, most: int) -> Column:
    return length(extract_digits(value)).between(fewest, most)


def passes_luhn(value: Column, fewest: int, most: int) -> Column:
    """Check that `value` has between `fewest` and `most` digits and a valid Luhn check digit."""

    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index_from_right % 2 == 1, doubled).otherwise(digit).cast("int")

    checksum = _array_sum(
        transform(split(reverse(extract_digits(value)), ""), weight_digit)
    )
    return when(has_digits(value, fewest, most), checksum % 10 == 0).otherwise(False)


def passes_mod97(iban: Column) -> Column:
    """Check an IBAN per ISO 13616: with its first four characters moved last, it is 1 mod 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    compact = replace(iban, lit(" "))
    rotated = concat(substr(compact, lit(5)), substring(compact, 1, 4))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def passes_routing_check(number: Column) -> Column:
    """Check a US bank routing number: digits weighted 3, 7, 1 must sum to a multiple of ten."""
    weights = lit([3, 7, 1])
    weighted = transform(
        split(number, ""), lambda digit, i: digit.cast("int") * weights[i % 3]
    )
    return _array_sum(weighted) % 10 == 0


def has_byte_parts(address: Column) -> Column:
    """Check that each dot-separated octet is an integer no greater than 255."""
    octets = split(address, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )
