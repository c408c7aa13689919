"""Recovery measures that compare traffic and revenue to the baseline year.

Percentages are unrounded ratios of sums, and are null if an operand is null or the denominator is zero.
"""
