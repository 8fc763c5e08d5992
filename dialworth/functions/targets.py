"""Target variable transforms: log scaling and binning into labelled segments."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from dialworth.functions.columns import finite, first_match


def log_target(value: Column) -> Column:
    """Return ``ln(1 + value)`` to reduce the skew of long-tailed prices; null at or below -1."""
    return F.log1p(value)


def restore_target(prediction: Column) -> Column:
    """Invert :func:`log_target`, clipping negative results to 0; null if not finite."""
    restored = finite(F.expm1(prediction))
    return F.when(restored < 0, 0.0).otherwise(restored)


@dataclass(frozen=True)
class Segmentation:
    """Labelled bins defined by ascending ``edges``.

    ``closed`` sets which side of each bin is inclusive: "right" gives ``(a, b]`` and "left" gives
    ``[a, b)``. The first bin always includes the lowest edge. Out-of-range values are
    labelled ``outside``.
    """

    edges: tuple[float, ...]
    labels: tuple[str, ...]
    closed: Literal["left", "right"]
    outside: str | None = None

    def __post_init__(self) -> None:
        if self.closed not in ("left", "right"):
            raise ValueError(f"closed must be 'left' or 'right', not {self.closed!r}")
        if len(self.edges) != len(self.labels) + 1:
            raise ValueError("A segmentation needs one edge more than it has labels")
        if any(low >= high for low, high in pairwise(self.edges)):
            raise ValueError("Segment edges must be strictly ascending")

    def ordinal(self, value: Column) -> Column:
        """Return the value's 0-based bin index, or null if it is out of range."""
        bin_index = first_match(
            (value <= high if self.closed == "right" else value < high, index)
            for index, high in enumerate(self.edges[1:])
        )
        return F.when(value >= self.edges[0], bin_index)

    def label(self, value: Column) -> Column:
        """Return the value's bin label, preserving nulls."""
        bin_label = F.get(F.lit(list(self.labels)), self.ordinal(value))
        return F.when(value.isNotNull(), F.coalesce(bin_label, F.lit(self.outside)))
