"""Per-unit telemetry time series, with each unit's lifetime and remaining useful life (RUL)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.functions.grouping import aggregate
from wearwatch.functions.rules import is_healthy
from wearwatch.functions.values import comma_separated
from wearwatch.operators.blocks import BlockPartitioner
from wearwatch.schema import READING_KEYS, UNIT_KEYS

# Maximum number of unit lifetimes (two numbers each) to broadcast to executors.
MAX_BROADCAST_UNITS = 500_000


def deduplicate(rows: DataFrame, keys: Sequence[str] = READING_KEYS) -> DataFrame:
    """Return one row per key, assuming rows with the same key are identical. Duplicates are combined map-side."""
    agg_exprs = {name: f"max({name})" for name in rows.columns if name not in keys}
    return aggregate(rows, keys, **agg_exprs) if agg_exprs else rows.distinct()


def deduplicate_with_rul(
    blocks_df: DataFrame, partitioner: BlockPartitioner
) -> DataFrame:
    """Deduplicate the output of ``BlockPartitioner.overlap`` and add ``position``, ``max_cycle`` and ``rul``.

    ``position`` is 1-based within the block and counts context rows, so ``position >= n`` means a full
    window of ``n`` readings ends at that row. A unit's maximum cycle is treated as its end of life.
    """
    ranked_df = partitioner.distribute(blocks_df).selectExpr(
        "*",
        f"cycles <=> lag(cycles) {partitioner.over()} AS is_copy",
        f"dense_rank() {partitioner.over()} AS position",
        f"coalesce(series_end, max(cycles) {partitioner.over_all()}) AS max_cycle",
    )
    return ranked_df.filter("NOT is_copy").selectExpr(
        "* EXCEPT (series_end, is_copy)", "max_cycle - cycles AS rul"
    )


@dataclass(frozen=True)
class UnitSeries:
    """Telemetry rows and the partitioner that splits each unit's series into blocks.

    Attributes:
        has_copies: Whether the rows may contain exact duplicates. If False, ``readings`` skips a shuffle.
    """

    rows: DataFrame
    blocks: BlockPartitioner
    has_copies: bool = True

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str] = UNIT_KEYS,
        window: int = 1,
        has_copies: bool = True,
    ) -> UnitSeries:
        """Plan the partitioning of ``rows`` for windows of up to ``window`` readings. ``keys`` identify a unit."""
        return cls(
            rows, BlockPartitioner.plan(rows, keys, context=window - 1), has_copies
        )

    @property
    def keys(self) -> tuple[str, ...]:
        return self.blocks.keys

    def with_rows(self, rows: DataFrame, has_copies: bool | None = None) -> UnitSeries:
        """Reuse the partition plan for the same readings with different columns, such as scores."""
        return replace(
            self,
            rows=rows,
            has_copies=self.has_copies if has_copies is None else has_copies,
        )

    def select(self, *expressions: str) -> UnitSeries:
        """Select the key columns and the given SQL expressions."""
        return self.with_rows(self.rows.selectExpr(*self.keys, "cycles", *expressions))

    def readings(self) -> DataFrame:
        """Return the deduplicated readings."""
        if not self.has_copies:
            return self.rows
        keys = [*self.keys, "cycles"]
        return deduplicate(
            self.rows if self.blocks.has_heavy_copies else self.rows.repartition(*keys),
            keys,
        )

    def healthy_start(self, healthy_fraction: float) -> UnitSeries | None:
        """Filter to healthy readings without shuffling them. Return None if there are too many units to broadcast."""
        lifetimes_df = aggregate(self.rows, self.keys, max_cycle="max(cycles)")
        n_rows = self.blocks.n_rows
        has_few_rows = n_rows is not None and n_rows <= MAX_BROADCAST_UNITS
        if not has_few_rows and lifetimes_df.count() > MAX_BROADCAST_UNITS:
            return None
        joined_df = self.rows.join(F.broadcast(lifetimes_df), list(self.keys))
        return self.with_rows(
            joined_df.filter(is_healthy(healthy_fraction)).drop("max_cycle")
        )

    def in_blocks(self) -> DataFrame:
        """Prepare readings for trailing windows by adding context rows and the ``deduplicate_with_rul`` columns.

        A single shuffle and sort handles both deduplication and window ordering. A separate
        deduplication shuffle runs only when there are enough duplicates to overload a block.
        """
        rows = self.readings() if self.blocks.has_heavy_copies else self.rows
        return deduplicate_with_rul(self.blocks.overlap(rows), self.blocks)

    def with_remaining_life(self) -> DataFrame:
        """Return one row per reading, with its ``block`` and the ``deduplicate_with_rul`` columns."""
        return self.in_blocks().filter("NOT is_context").drop("is_context")


def get_latest_readings(
    readings: DataFrame, n_readings: int, keys: Sequence[str] = UNIT_KEYS
) -> UnitSeries:
    """Return the latest ``n_readings`` readings per unit. Spark applies the per-unit limit before the shuffle."""
    recency_expr = f"row_number() OVER (PARTITION BY {comma_separated(keys)} ORDER BY cycles DESC) AS recency"
    latest_df = (
        readings.selectExpr("*", recency_expr)
        .filter(f"recency <= {n_readings}")
        .drop("recency")
    )
    return UnitSeries(
        latest_df,
        BlockPartitioner(tuple(keys), context=n_readings - 1),
        has_copies=False,
    )
