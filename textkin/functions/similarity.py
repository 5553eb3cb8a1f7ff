"""Jaccard similarity and compact set representations for storage and comparison."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    array_join,
    array_size,
    coalesce,
    isnotnull,
    least,
    lit,
    rint,
    sha2,
    sort_array,
    substring,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
)

SLIDER_STEPS = 100


def jaccard_from_counts(
    intersection_size: Column | str, union_size: Column | str
) -> Column:
    """Compute Jaccard similarity from intersection and union sizes. Two empty sets score 1.0."""
    return coalesce(
        try_divide(intersection_size, union_size), when(isnotnull(union_size), 1.0)
    )


def shared_count(first: Column | str, second: Column | str) -> Column:
    """Return the size of the intersection of two sets."""
    return array_size(array_intersect(first, second)).cast("long")


def jaccard(first: Column | str, second: Column | str) -> Column:
    """Compute the Jaccard similarity of two arrays of distinct elements."""
    intersection_size = shared_count(first, second)
    return jaccard_from_counts(
        intersection_size, array_size(first) + array_size(second) - intersection_size
    )


def hash_elements(strings: Column | str) -> Column:
    """Hash each string in a set to 64 bits, leaving a third of the bytes to shuffle and compare.

    The collision probability for two sets of a thousand elements is about 1e-13.
    """
    return transform(strings, lambda string: xxhash64(string))


def fingerprint(strings: Column | str) -> Column:
    """Compute an order-independent 128-bit hash of a set of single-line strings."""
    serialized = array_join(array_append(sort_array(strings), ""), "\n")
    return unhex(substring(sha2(serialized, 256), 1, 32))


def slider_step(similarity: Column) -> Column:
    """Return the largest integer ``t <= 100`` with ``similarity >= t / 100``; null if negative."""
    nearest = rint(least(similarity, lit(1.0)) * SLIDER_STEPS).cast("int")
    step = when(similarity >= nearest / SLIDER_STEPS, nearest).otherwise(nearest - 1)
    return when(similarity >= 0, step)
