"""Normalization of region names received from callers and meters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, upper, when

# Unicode whitespace plus U+001C to U+001F; the highest such code point is U+3000.
_WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))


def normalize_name(name: Column, known_names: Sequence[str] = ()) -> Column:
    """Trim whitespace, then uppercase with full Unicode case mapping (sharp s becomes SS).

    ``known_names`` lists normalized names that most rows are expected to contain already. Those
    rows skip normalization.
    """
    normalized = upper(btrim(name, lit(_WHITESPACE_CHARS)))
    canonical_names = [known for known in known_names if known == known.strip().upper()]
    return (
        when(name.isin(canonical_names), name).otherwise(normalized)
        if canonical_names
        else normalized
    )


def known_name(name: Column, known_names: Sequence[str]) -> Column:
    """Return the normalized name if it is in ``known_names``, otherwise null."""
    normalized = normalize_name(name, known_names)
    return when(normalized.isin(list(known_names)), normalized)
