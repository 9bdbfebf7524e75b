"""Skew-resistant ordered operations on series of any length.

``Window.partitionBy(unit)`` sends a whole series to one task, which fails when one unit accounts for a
third of the data. ``BlockPartitioner`` splits long series into blocks of similar size, each of which can
be prefixed with a copy of the preceding rows. Trailing windows, running totals and per-series joins
then run by ``(series, block)`` and give exactly the same results as on the unsplit series.

Block boundaries are values of the order column itself, so gaps and uneven spacing do not skew block sizes.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.functions.grouping import aggregate
from wearwatch.functions.values import comma_separated, alias_expressions
from wearwatch.session import task_count

log = logging.getLogger(__name__)

BLOCK_ROWS_SETTING = "spark.wearwatch.blockRows"
DEFAULT_BLOCK_ROWS = 16_384
# Beyond this many blocks the block size grows instead, which keeps the broadcast boundaries at a few megabytes.
MAX_BLOCKS = 100_000
# Boundaries are chosen from a sample of about this many rows per block, so the sample size is bounded too.
SAMPLES_PER_BLOCK = 256

_BLOCK_INDEX_EXPR = "shiftright(edges_passed, 1)"


@dataclass(frozen=True)
class BlockPartitioner:
    """Range-partitions a table's long series into blocks. If ``cuts`` is None, every series is known to be short.

    Attributes:
        keys: The columns that identify a series.
        order: The column that a series is sorted by.
        context: The number of preceding rows that ``overlap`` is guaranteed to copy into a block.
        n_rows: The table's row count, if known.
        cuts: One row per split series. Its ascending ``edges`` hold, for each block after the first,
            the start of its context and then its own start. ``series_end`` is the series' largest cycle.
        max_edges: The length of the longest ``edges`` array.
        has_heavy_copies: Whether any block is oversized due to duplicate order values, which cannot be split.
    """

    keys: tuple[str, ...]
    order: str = "cycles"
    context: int = 0
    n_rows: int | None = None
    cuts: DataFrame | None = None
    max_edges: int = 0
    has_heavy_copies: bool = False

    @classmethod
    def plan(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: str = "cycles",
        context: int = 0,
    ) -> BlockPartitioner:
        """Count the rows of each series and split the long ones. Reads only the key and order columns."""
        spark = rows.sparkSession
        block_rows = int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))
        end_expr = "max(cycles)" if order == "cycles" else "bigint(NULL)"
        agg_exprs = alias_expressions(
            {
                "series_end": end_expr,
                "n_rows": "count(*)",
                "is_total": "grouping_id() > 0",
            }
        )
        sizes = rows.groupingSets([keys, []], *keys).agg(*map(F.expr, agg_exprs))
        # A series outside the longest MAX_BLOCKS is no longer than their mean, so it fits in one block.
        largest_first = sizes.filter(f"is_total OR n_rows > {2 * block_rows}").orderBy(
            F.desc("n_rows"), *keys
        )
        top_sizes = largest_first.limit(MAX_BLOCKS + 1).toArrow()
        unsplit_plan = cls(
            tuple(keys), order, context, pc.max(top_sizes["n_rows"]).as_py() or 0
        )
        long_series = top_sizes.filter(~pc.field("is_total"))
        if not long_series.num_rows:
            return unsplit_plan
        block_rows = max(
            block_rows, pc.sum(long_series["n_rows"]).as_py() // MAX_BLOCKS
        )
        log.info(
            "Cutting %d long series into blocks of about %d rows",
            long_series.num_rows,
            block_rows,
        )
        return unsplit_plan._cut(
            rows, long_series.select([*keys, "series_end"]), block_rows
        )

    def _cut(
        self, rows: DataFrame, long_series: pa.Table, block_rows: int
    ) -> BlockPartitioner:
        """Place a block boundary at every n-th distinct value of a sample.

        Sampled values come from real rows, so a lag of ``context`` samples spans at least that many rows.
        """
        spark, order = rows.sparkSession, self.order
        samples_per_block = max(min(SAMPLES_PER_BLOCK, block_rows), 2 * self.context)
        series_cols = [*self.keys, "series_end"]
        values = rows.select(*self.keys, order).filter(f"{order} IS NOT NULL")
        sample = values.sample(1 / math.ceil(block_rows / samples_per_block), seed=0)
        long_series_sample = sample.join(
            F.broadcast(spark.createDataFrame(long_series)), list(self.keys)
        )
        over_clause = (
            f"OVER (PARTITION BY {comma_separated(self.keys)} ORDER BY {order})"
        )
        numbered = aggregate(
            long_series_sample, [*series_cols, order], n="count(*)"
        ).selectExpr(
            "*",
            f"lag({order}, {self.context}) {over_clause} AS lead_in",
            f"(row_number() {over_clause} - 1) DIV {samples_per_block} AS block",
        )
        starts = aggregate(
            numbered,
            [*series_cols, "block"],
            pair=f"array(min(lead_in), min({order}))",
            n="sum(n)",
        )
        edges_expr = "flatten(sort_array(collect_list(pair) FILTER (WHERE block > 0)))"
        boundaries = aggregate(
            starts,
            series_cols,
            edges=edges_expr,
            is_swollen=f"max(n) > {4 * samples_per_block}",
        ).toArrow()
        return replace(
            self,
            cuts=spark.createDataFrame(boundaries.drop_columns("is_swollen")),
            max_edges=pc.max(pc.list_value_length(boundaries["edges"])).as_py() or 0,
            has_heavy_copies=bool(pc.any(boundaries["is_swollen"]).as_py()),
        )

    @property
    def partition(self) -> list[str]:
        """The columns to partition windows and joins by."""
        return [*self.keys] if self.cuts is None else [*self.keys, "block"]

    def over(self, frame: str = "") -> str:
        """Return the ``OVER`` clause for an ordered window within a block."""
        return f"OVER (PARTITION BY {comma_separated(self.partition)} ORDER BY {self.order} {frame})"

    def over_last(self, n_rows: int) -> str:
        """Return the ``OVER`` clause for a trailing window of ``n_rows`` rows, for use on the output of ``overlap``."""
        self.require_context(n_rows)
        return self.over(f"ROWS BETWEEN {n_rows - 1} PRECEDING AND CURRENT ROW")

    def over_all(self) -> str:
        """Return the ``OVER`` clause for a whole block, ordered so that it shares a sort with the other windows."""
        return self.over("ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING")

    def require_context(self, window: int) -> None:
        if window - 1 > self.context:
            raise ValueError(
                f"The series were planned for windows of up to {self.context + 1} rows, not {window}."
            )

    def distribute(self, rows: DataFrame) -> DataFrame:
        """Repartition rows by block. Spark skips the shuffle if they are already partitioned that way."""
        if self.n_rows is None:
            return rows.repartition(*self.partition)
        return rows.repartition(
            task_count(rows.sparkSession, self.n_rows), *self.partition
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's ``block``."""
        return self._place(rows, f"array({_BLOCK_INDEX_EXPR})").drop(
            "is_context", "series_end"
        )

    def overlap(self, rows: DataFrame) -> DataFrame:
        """Add ``block``, and copy the rows preceding each block into it with ``is_context`` set.

        Also adds ``series_end``, which is null for an unsplit series.
        """
        return self._place(
            rows, f"sequence({_BLOCK_INDEX_EXPR}, shiftright(edges_passed + 1, 1))"
        )

    def spread(self, per_series: DataFrame) -> DataFrame:
        """Replicate each row of a per-series table for every block of its series."""
        if self.cuts is None:
            return per_series
        last_blocks = self.cuts.selectExpr(
            *self.keys, "shiftright(size(edges), 1) AS last_block"
        )
        joined = per_series.join(F.broadcast(last_blocks), list(self.keys), "left")
        return joined.selectExpr(
            "*", "explode(sequence(0, coalesce(last_block, 0))) AS block"
        ).drop("last_block")

    def join(
        self, rows: DataFrame, per_series: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a per-series table to ``rows``, using their ``block`` column to salt the join key of long series."""
        return rows.join(self.spread(per_series), self.partition, how)

    def merge(
        self, rows: DataFrame, per_series: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Like ``join``, but use a sort-merge join so that rows already partitioned by block are not moved.

        Without the hint, Spark overestimates the size of a computed per-series table and may broadcast ``rows``.
        """
        return rows.join(self.spread(per_series).hint("merge"), self.partition, how)

    def with_totals(self, rows: DataFrame, **agg_exprs: str) -> DataFrame:
        """Add series-level aggregates to each row. ``rows`` must not contain context rows."""
        if self.cuts is None:
            return rows.selectExpr(
                "*",
                *alias_expressions(
                    {
                        name: f"{sql} {self.over_all()}"
                        for name, sql in agg_exprs.items()
                    }
                ),
            )
        return self.merge(rows, aggregate(rows, self.keys, **agg_exprs))

    def with_running_sums(
        self, rows: DataFrame, totals: Mapping[str, str] | None = None, **exprs: str
    ) -> DataFrame:
        """Add per-series running sums of ``exprs`` and overall sums of ``totals`` to the output of ``assign``."""
        return self._running(
            rows, exprs, totals or {}, "sum", "{here} + coalesce({before}, 0)"
        )

    def with_running_maxima(self, rows: DataFrame, **exprs: str) -> DataFrame:
        """Add per-series running maxima of ``exprs`` to the output of ``assign``."""
        return self._running(rows, exprs, {}, "max", "greatest({here}, {before})")

    def _running(
        self,
        rows: DataFrame,
        exprs: Mapping[str, str],
        totals: Mapping[str, str],
        agg_func: str,
        combine_template: str,
    ) -> DataFrame:
        """Compute a running ``agg_func`` within each block and combine it with the aggregate of preceding blocks."""
        agg_exprs = {
            name: f"{agg_func}({expr})" for name, expr in {**exprs, **totals}.items()
        }
        running_exprs = {
            name: f"{agg_exprs[name]} {self.over('ROWS UNBOUNDED PRECEDING')}"
            for name in exprs
        }
        if self.cuts is None:
            total_exprs = {
                name: f"{agg_exprs[name]} {self.over_all()}" for name in totals
            }
            return self.distribute(rows).selectExpr(
                "*", *alias_expressions(running_exprs | total_exprs)
            )
        series_window = f"PARTITION BY {comma_separated(self.keys)}"
        preceding_window = f"{series_window} ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        prefix_exprs = {
            f"before_{name}": f"{agg_func}({name}) OVER ({preceding_window})"
            for name in exprs
        }
        total_exprs = {
            name: f"{agg_func}({name}) OVER ({series_window})" for name in totals
        }
        per_block = aggregate(rows, self.partition, **agg_exprs).selectExpr(
            *self.partition, *alias_expressions(prefix_exprs | total_exprs)
        )
        combined_exprs = {
            name: combine_template.format(here=sql, before=f"before_{name}")
            for name, sql in running_exprs.items()
        }
        joined = self.distribute(rows).join(
            per_block.hint("shuffle_hash"), self.partition
        )
        return joined.selectExpr(
            *rows.columns, *alias_expressions(combined_exprs), *totals
        )

    def _place(self, rows: DataFrame, block_ids_expr: str) -> DataFrame:
        """Count the edges at or before each row by binary search, and emit it once per block in ``block_ids_expr``."""
        if self.cuts is None:
            return rows.selectExpr(
                "*", "bigint(NULL) AS series_end", "0 AS block", "false AS is_context"
            )
        rows = rows.join(F.broadcast(self.cuts), list(self.keys), "left").selectExpr(
            "*", "0 AS edges_passed"
        )
        for bit in reversed(range(self.max_edges.bit_length())):
            probe_index = f"edges_passed + {1 << bit}"
            step_expr = f"IF(try_element_at(edges, {probe_index}) <= {self.order}, {probe_index}, edges_passed)"
            rows = rows.withColumn("edges_passed", F.expr(step_expr))
        # Explode even a single block ID. Otherwise the optimizer traces a join on the block back
        # through every step of the binary search, and the resulting expression triples in size at each step.
        exploded = rows.selectExpr(
            "* EXCEPT (edges)", f"explode({block_ids_expr}) AS block"
        )
        return exploded.selectExpr(
            "* EXCEPT (edges_passed)", f"block > {_BLOCK_INDEX_EXPR} AS is_context"
        )
