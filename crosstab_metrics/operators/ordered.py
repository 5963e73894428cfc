"""Row numbers, forward fill and backward fill within groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crosstab_metrics.operators.groups import apply_by_group_size
from crosstab_metrics.operators.joins import null_safe_join
from crosstab_metrics.settings import MAX_GROUP_ROWS
from crosstab_metrics.sources.scratch import checkpoint

PIECE_COLUMN = "_piece"
_POSITION_COLUMN = "_position"


@dataclass(frozen=True)
class OrderedScan:
    """Compute columns that depend on row order within a group.

    ``order`` must be unique within each group of ``keys``. ``number`` names a 1-based row number
    column. ``previous`` and ``following`` map each output column to a source column. The output is
    the source's nearest non-null value in a preceding or following row, respectively.
    """

    keys: Sequence[str]
    order: Sequence[str]
    number: str | None = None
    previous: Mapping[str, str] = field(default_factory=dict)
    following: Mapping[str, str] = field(default_factory=dict)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the output columns to ``df``, splitting groups too large for one task into pieces."""

        def scan_large_groups(large_df: DataFrame) -> DataFrame:
            max_rows = MAX_GROUP_ROWS.of(df.sparkSession)
            return self.apply_to_pieces(
                split_by_range(large_df, [*self.keys, *self.order], max_rows)
            )

        return apply_by_group_size(
            df, self.keys, self.apply_to_small_groups, scan_large_groups
        )

    def apply_to_small_groups(self, df: DataFrame) -> DataFrame:
        """Add the output columns for groups known to fit in one task."""
        window = Window.partitionBy(*self.keys)
        asc_window = window.orderBy(*self.order)
        columns = {
            name: _previous_non_null(source, asc_window)
            for name, source in self.previous.items()
        }
        for name, source in self.following.items():
            columns[name] = _previous_non_null(
                source, window.orderBy(*map(F.desc, self.order))
            )
        if self.number:
            columns[self.number] = F.row_number().over(asc_window).cast("long")
        return df.withColumns(columns)

    def apply_to_pieces(self, pieces: DataFrame) -> DataFrame:
        """Add the output columns to the result of ``split_by_range``.

        Each piece is scanned independently. Row offsets and fill values that cross piece
        boundaries are computed from one summary row per piece and joined back.
        """
        piece_keys = [*self.keys, PIECE_COLUMN]
        scanned = replace(
            self, keys=piece_keys, order=[_POSITION_COLUMN]
        ).apply_to_small_groups(pieces)
        merged_columns = {
            name: F.coalesce(name, _carry_column_name(name))
            for name in (*self.previous, *self.following)
        }
        if self.number:
            merged_columns[self.number] = F.col(self.number) + F.col("_earlier_rows")
        joined = null_safe_join(scanned, self._surroundings(pieces), piece_keys)
        return (
            joined.withColumns(merged_columns)
            .select(*scanned.columns)
            .drop(PIECE_COLUMN, _POSITION_COLUMN)
        )

    def _surroundings(self, pieces: DataFrame) -> DataFrame:
        """Return each piece's row offset in its group and the nearest non-null values outside it."""

        def boundary_value(
            agg_func: Callable[[str, Column], Column], name: str, source: str
        ) -> Column:
            position = F.when(F.col(source).isNotNull(), F.col(_POSITION_COLUMN))
            return agg_func(source, position).alias(name)

        summaries = pieces.groupBy(*self.keys, PIECE_COLUMN).agg(
            F.count("*").alias("_rows"),
            *(boundary_value(F.max_by, *pair) for pair in self.previous.items()),
            *(boundary_value(F.min_by, *pair) for pair in self.following.items()),
        )
        summary_scan = OrderedScan(
            self.keys,
            [PIECE_COLUMN],
            previous={_carry_column_name(name): name for name in self.previous},
            following={_carry_column_name(name): name for name in self.following},
        )
        running_count = F.sum("_rows").over(
            Window.partitionBy(*self.keys).orderBy(PIECE_COLUMN)
        )
        return (
            summary_scan.apply_to_small_groups(summaries)
            .withColumn("_earlier_rows", running_count - F.col("_rows"))
            .drop(*self.previous, *self.following)
        )


def split_by_range(df: DataFrame, order_by: Sequence[str], max_rows: int) -> DataFrame:
    """Add ``PIECE_COLUMN``, splitting the sorted rows into contiguous pieces of at most ``max_rows``.

    Range partitioning distributes the sort across tasks. The checkpoint fixes the partition
    boundaries, which Spark would otherwise resample for every downstream consumer.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = checkpoint(
        sorted_df.withColumn(_POSITION_COLUMN, F.monotonically_increasing_id())
    )
    return indexed_df.withColumn(
        PIECE_COLUMN, F.expr(f"{_POSITION_COLUMN} div {max_rows}")
    )


def _previous_non_null(source: str, window: WindowSpec) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.last(source, ignorenulls=True).over(preceding_window)


def _carry_column_name(name: str) -> str:
    return f"_outside_{name}"
