"""Brute-force reference implementations for validating the distributed algorithms."""

import re
import unicodedata
from functools import cache

import numpy as np


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def merge_overlapping_sets(sets):
    """Merge sets that share members into connected components."""
    groups = []
    for members in map(set, sets):
        overlapping = [group for group in groups if group & members]
        groups = [group for group in groups if not group & members] + [
            members.union(*overlapping)
        ]
    return groups


def iterative_proportional_fit(table, row_totals, column_totals):
    table = np.array(table, dtype=float)
    for _ in range(2_000):
        table *= (row_totals / table.sum(axis=1))[:, None]
        table *= column_totals / table.sum(axis=0)
    return table


@cache
def fold(name):
    return re.sub("[^A-Za-z0-9]", "", unicodedata.normalize("NFD", name)).lower()
