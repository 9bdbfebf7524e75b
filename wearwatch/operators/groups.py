"""Grouped readings with one model per group, such as per fleet.

There may be millions of groups, so scalers and models stay in DataFrames and are never collected. Group
sizes may also be heavily skewed, so groups are split into blocks and the model is replicated to each block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from wearwatch.functions.values import comma_separated
from wearwatch.operators.blocks import BlockPartitioner
from wearwatch.schema import READING_KEYS
from wearwatch.sources.tables import arrow_schema, columns_ddl


@dataclass(frozen=True)
class GroupedReadings:
    """Deduplicated readings, with each group range-partitioned into blocks by ``(unit_id, cycles)``."""

    rows: DataFrame
    blocks: BlockPartitioner

    @classmethod
    def of(
        cls, readings: DataFrame, by: Sequence[str], window: int = 1
    ) -> GroupedReadings:
        keyed_df = readings.selectExpr(
            "*", f"struct({comma_separated(READING_KEYS)}) AS reading"
        )
        return cls(keyed_df, BlockPartitioner.plan(keyed_df, by, "reading", window - 1))

    @property
    def by(self) -> list[str]:
        return list(self.blocks.keys)

    def join(self, per_group_df: DataFrame) -> DataFrame:
        """Join each reading to its group's row in ``per_group_df``."""
        return self.blocks.join(self.blocks.assign(self.rows), per_group_df)

    def apply(
        self,
        models: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        ddl: str,
    ) -> DataFrame:
        """Run ``func(readings, model_rows)`` on each block. The readings are sorted and include context rows."""
        by = self.by
        partition_cols = self.blocks.partition
        ddl = comma_separated([ddl, *columns_ddl(self.rows, by), "block int"])
        empty_result = arrow_schema(ddl).empty_table()

        def process_block(rows: pa.Table, model: pa.Table) -> pa.Table:
            if not rows.num_rows:
                return empty_result
            result = func(
                rows.sort_by([(name, "ascending") for name in READING_KEYS]), model
            )
            for name in [*by, "block"]:
                result = result.append_column(
                    name, pa.repeat(rows[name][0], result.num_rows)
                )
            return result

        input_dfs = (
            self.blocks.overlap(self.rows).drop("reading", "series_end"),
            self.blocks.spread(models),
        )
        grouped_readings, grouped_models = (
            self.blocks.distribute(df).groupBy(*partition_cols) for df in input_dfs
        )
        return grouped_readings.cogroup(grouped_models).applyInArrow(process_block, ddl)
