"""Place name normalization for matching regardless of case, accents or punctuation."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from climbout.functions.columns import ColumnOrName, as_column

# The Angstrom sign is the last code point whose canonical decomposition contains an ASCII letter.
LAST_ACCENTED_LETTER = 0x212B


@cache
def base_letters() -> dict[str, str]:
    """Map accented characters to their ASCII base letters using Unicode NFD decomposition."""
    characters = map(chr, range(0x80, LAST_ACCENTED_LETTER + 1))
    bases = {
        character: unicodedata.normalize("NFD", character)[0]
        for character in characters
    }
    return {
        character: base
        for character, base in bases.items()
        if base.isascii() and base.isalnum()
    }


def normalize_name(name: ColumnOrName) -> Column:
    """Return the name in lowercase, keeping only the ASCII letters and digits of its NFD form."""
    accent_map = base_letters()
    translated = F.translate(name, "".join(accent_map), "".join(accent_map.values()))
    unaccented = F.when(
        F.octet_length(name) == F.length(name), as_column(name)
    ).otherwise(translated)
    return F.lower(F.regexp_replace(unaccented, "[^A-Za-z0-9]+", ""))
