"""Brute-force reference implementations of the iterative calculations."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from fractions import Fraction
from itertools import count


def group_by_key(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def clip(values: list[int]) -> tuple[dict[int, int], float]:
    """Apply three-sigma clipping; return each outlier's removal iteration and the inlier mean."""
    removal_iterations = {}
    for iteration in count(1):
        mean = Fraction(sum(values), len(values))
        variance = sum((value - mean) ** 2 for value in values) / len(values)
        outliers = {value for value in values if (value - mean) ** 2 > 9 * variance}
        if not outliers:
            return removal_iterations, float(mean)
        removal_iterations.update(dict.fromkeys(outliers, iteration))
        values = [value for value in values if value not in outliers]
