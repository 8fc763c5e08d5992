"""Indicator (one-hot and dummy) encoding of string columns.

A row sets at most one indicator per column, so the encoding is stored as the array ``slots``,
which holds each column's active indicator index or ``MISSING_INDEX``. Row width is independent
of cardinality, and the levels are stored in a DataFrame, so rare levels are never dropped.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import TypedDict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialworth.features.stage import FittedStage, LearningStage
from dialworth.functions.columns import col, cols
from dialworth.operators.joins import LookupTable, lookup_join, estimate_row_bytes
from dialworth.operators.ranking import with_row_number
from dialworth.operators.shape import (
    lookup_by_column_name,
    require_columns,
    unpivot_text,
)
from dialworth.sources.scratch import materialize

MISSING_INDEX = -1
_MAX_OUTPUT_COLUMNS = 5000
# Within these limits, searching an array literal is faster than a join.
_LISTED_LEVELS, _LISTED_BYTES = 32, 2**16


class _EncodingLayout(TypedDict):
    """A column's slot indices, the byte size of its levels and, if small enough, the levels."""

    first_slot: int
    null_slot: int
    n_bytes: int
    listed: list[str | None] | None


@dataclass(eq=False)
class LevelEncoder(LearningStage):
    """Indexes each column's levels in code point order, with consecutive indices across columns.

    ``drop_first`` omits the indicator for each column's first level. With ``null_level``, a null
    seen during fitting is treated as the column's last level.
    """

    columns: Sequence[str]
    drop_first: bool = False
    null_level: bool = True

    @classmethod
    def dummies(cls, columns: Sequence[str]) -> "LevelEncoder":
        """Create a dummy encoder that encodes both the first level and null as all zeros."""
        return cls(columns, drop_first=True, null_level=False)

    def _fit(self, dataset: DataFrame) -> "LevelEncoderModel":
        unpivoted_df = unpivot_text(dataset, self.columns).withColumnRenamed(
            "value", "level"
        )
        if not self.null_level:
            unpivoted_df = unpivoted_df.filter("level IS NOT NULL")
        levels_df = materialize(unpivoted_df.distinct())
        stats_df = levels_df.groupBy("column_name").agg(
            F.count("*"),
            F.bool_or(col("level").isNull()),
            F.sum(estimate_row_bytes(levels_df)),
        )
        stats_by_column = {name: stats for name, *stats in stats_df.collect()}

        n_dropped = int(self.drop_first)
        n_slots, layouts = 0, {}
        for name in self.columns:
            n_levels, has_null, n_bytes = stats_by_column.get(name, (0, False, 0))
            first_slot = n_slots
            n_slots = n_slots + max(n_levels - n_dropped, 0)
            layouts[name] = _EncodingLayout(
                first_slot=first_slot,
                null_slot=(
                    n_slots - 1 if has_null and n_slots > first_slot else MISSING_INDEX
                ),
                n_bytes=n_bytes,
                listed=(
                    []
                    if n_levels <= _LISTED_LEVELS and n_bytes <= _LISTED_BYTES
                    else None
                ),
            )

        order_by = [F.asc_nulls_last("level")]
        max_rows = n_slots + len(self.columns)
        ranked_df = with_row_number(
            levels_df, order_by, "place", ["column_name"], -n_dropped, max_rows
        )
        slot = lookup_by_column_name(
            {name: layout["first_slot"] for name, layout in layouts.items()}
        ) + col("place")
        index_df = ranked_df.filter("place >= 0").withColumn("slot", slot.cast("int"))
        index_df = materialize(index_df.select("slot", "column_name", "level"))
        inline_columns = [
            name for name, layout in layouts.items() if layout["listed"] is not None
        ]
        for _, name, level in sorted(
            index_df.filter(col("column_name").isin(inline_columns)).collect()
        ):
            layouts[name]["listed"].append(level)
        return LevelEncoderModel(layouts, n_slots, index_df)


@dataclass(eq=False)
class LevelEncoderModel(FittedStage):
    """Adds the ``slots`` column. Values not seen during fitting set no indicator."""

    columns: Mapping[str, _EncodingLayout]
    n_slots: int
    levels: DataFrame

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.columns)
        encoded_df, slots = dataset, []
        for index, (name, layout) in enumerate(self.columns.items()):
            if layout["listed"] is None:
                levels_df = self.levels.filter(col("column_name") == name).select(
                    "level", "slot"
                )
                lookup = LookupTable(
                    levels_df.toDF(name, f"_slot_{index}"), layout["n_bytes"]
                )
                encoded_df = lookup_join(encoded_df, lookup, [name])
                slot = col(f"_slot_{index}")
            else:
                slot = _get_level_index(
                    col(name), layout["listed"], layout["first_slot"]
                )
            fallback_slot = F.when(col(name).isNull(), layout["null_slot"]).otherwise(
                MISSING_INDEX
            )
            slots.append(F.coalesce(slot, fallback_slot))
        slots = F.array(*slots) if slots else F.array().cast("array<int>")
        return encoded_df.select(*cols(dataset.columns), slots.alias("slots"))

    def indicators(self) -> DataFrame:
        """Return one ``slot, column_name, level, name`` row per indicator."""
        name = _indicator_name(col("column_name"), col("level"))
        return self.levels.withColumn("name", name)

    def hot_names(self) -> Column:
        """Return the names of an encoded row's active indicators, in slot order."""
        names = F.array(
            *(_indicator_name(F.lit(name), col(name)) for name in self.columns)
        )
        return F.array_compact(
            F.zip_with(
                "slots", names, lambda slot, name: F.when(slot != MISSING_INDEX, name)
            )
        )

    def widen(self, dataset: DataFrame) -> DataFrame:
        """Replace the categorical columns with one named 0/1 column per indicator."""
        if self.n_slots > _MAX_OUTPUT_COLUMNS:
            raise ValueError(
                f"{self.n_slots} indicators are too many columns; use transform"
            )
        indicators = [
            col(row.column_name).eqNullSafe(row.level).cast("int").alias(row.name)
            for row in sorted(self.indicators().collect())
        ]
        passthrough_columns = [
            name for name in dataset.columns if name not in self.columns
        ]
        return dataset.select(*cols(passthrough_columns), *indicators)


def _get_level_index(
    value: Column, levels: Sequence[str | None], first_slot: int
) -> Column:
    """Return the value's slot index, numbering ``levels`` consecutively from ``first_slot``."""
    position = F.array_position(
        F.lit(list(levels)).cast("array<string>"), value.cast("string")
    )
    return F.get(
        F.lit([MISSING_INDEX, *range(first_slot, first_slot + len(levels))]), position
    )


def _indicator_name(column_name: Column, level: Column) -> Column:
    """Return ``<column>_<level>``, or just the column name for a null level."""
    return F.concat_ws("_", column_name, level)


def hot_slots() -> Column:
    """Return the indices of an encoded row's active indicators, in ascending order."""
    return F.array_remove("slots", MISSING_INDEX)
