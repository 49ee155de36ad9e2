"""The model's input domain: three calendar ranges and a region mapping.

All model features are discrete, so the domain is a finite *grid* of *cells*. Its size is
independent of the number of requests or readings, so jobs can aggregate a table of any size to
one row per cell, or broadcast join a per-cell table to a table of any size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loadcast.execution import ROW_OVERHEAD_BYTES

CALENDAR_COLS = ("hour", "day", "month")
CELL_COLS = (*CALENDAR_COLS, "region")
FEATURE_COLS = (*CALENDAR_COLS, "region_index")

# Capped because the mapping is configuration: manifests and error messages list every region name.
MAX_REGIONS = 100_000


@dataclass(frozen=True)
class Bounds:
    """Inclusive ranges of the calendar features. Days run from Sunday (1) to Saturday (7)."""

    hour: tuple[int, int] = (0, 23)
    day: tuple[int, int] = (1, 7)
    month: tuple[int, int] = (1, 12)

    def __post_init__(self) -> None:
        for name, (low, high) in self.ranges.items():
            if not 0 <= low <= high:
                raise ValueError(
                    f"The {name} range needs 0 <= low <= high, not {low} and {high}."
                )

    @property
    def ranges(self) -> dict[str, tuple[int, int]]:
        return {name: getattr(self, name) for name in CALENDAR_COLS}

    @property
    def slot_count(self) -> int:
        """Number of (hour, day, month) combinations, i.e. the number of cells per region."""
        return math.prod(high - low + 1 for low, high in self.ranges.values())


DEFAULT_BOUNDS = Bounds()


@dataclass(frozen=True)
class Grid:
    """All cells within ``bounds`` for the (name, index) pairs in ``regions``, ordered by name."""

    regions: tuple[tuple[str, int], ...]
    bounds: Bounds = DEFAULT_BOUNDS

    @classmethod
    def of(cls, mapping: Mapping[str, int], bounds: Bounds = DEFAULT_BOUNDS) -> Grid:
        return cls(tuple(sorted(mapping.items())), bounds)

    @classmethod
    def from_table(cls, regions_df: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> Grid:
        """Load a (region, region_index) dimension table. Names must be unique and normalized."""
        rows = regions_df.select("region", "region_index").take(MAX_REGIONS + 1)
        if len(rows) > MAX_REGIONS:
            raise ValueError(
                f"A region mapping can hold at most {MAX_REGIONS} regions."
            )
        return cls.of(dict(rows), bounds)

    @property
    def mapping(self) -> dict[str, int]:
        return dict(self.regions)

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.regions]

    @property
    def indexes(self) -> list[int]:
        return [index for _, index in self.regions]

    @property
    def cell_count(self) -> int:
        return len(self.regions) * self.bounds.slot_count

    @property
    def region_table_bytes(self) -> int:
        """Upper bound on the size of a table with one row per region and a few numeric columns."""
        return sum(ROW_OVERHEAD_BYTES + len(name.encode()) for name in self.names)

    def table_bytes(self, values_per_cell: int = 1) -> int:
        """Return an upper bound on the size of a table with at most one row per cell.

        Each row holds ``values_per_cell`` numeric values.
        """
        key_bytes = self.region_table_bytes * self.bounds.slot_count
        return key_bytes + self.cell_count * values_per_cell * 8
