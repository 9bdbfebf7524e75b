"""Salted joins for skewed keys, such as large duplicate groups or common passages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys with more rows than this are split into salt buckets of about this size.
ROWS_PER_SALT = 4_096
# Caps the broadcast size (16 bytes per key). Remaining keys are not salted; each has under 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 16_384


@dataclass(frozen=True)
class HotKeys:
    """Hot keys of a skewed join. ``parts`` holds each key's hash and salt bucket count, or is None if no key is hot."""

    parts: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, on: list[str]) -> HotKeys:
        """Detect hot keys in the ``on`` columns by counting all rows, with partial aggregation before the shuffle."""
        counts = (
            df.groupBy(F.xxhash64(*on).alias("hot_hash"))
            .count()
            .filter(F.col("count") > ROWS_PER_SALT)
        )
        top_keys = counts.orderBy(F.desc("count"), "hot_hash").limit(MAX_HOT_KEYS)
        salt_counts = top_keys.select(
            "hot_hash", F.ceil(F.col("count") / ROWS_PER_SALT).alias("n_parts")
        ).toArrow()
        return cls(
            df.sparkSession.createDataFrame(salt_counts)
            if salt_counts.num_rows
            else None
        )

    def join(
        self, left: DataFrame, right: DataFrame, on: list[str], how: str = "inner"
    ) -> DataFrame:
        """Perform a salted join, equivalent to ``left.join(right, on, how)`` for inner and left joins.

        Hot-key rows in ``left`` are spread across salt buckets, and matching ``right`` rows are replicated to each.
        The salt is a hash of all the row's columns, so it is deterministic across task retries.
        """
        if self.parts is None:
            return left.join(right, on, how)
        row_salt = F.pmod(F.xxhash64(*left.columns), F.col("n_parts"))
        all_salts = F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
        salted = self._with_parts(left, on).select(
            *left.columns, row_salt.alias("hot_part")
        )
        replicated = self._with_parts(right, on).select(
            *right.columns, all_salts.alias("hot_part")
        )
        return salted.join(replicated, [*on, "hot_part"], how).drop("hot_part")

    def _with_parts(self, df: DataFrame, on: list[str]) -> DataFrame:
        joined = df.join(
            F.broadcast(self.parts), F.xxhash64(*on) == F.col("hot_hash"), "left"
        )
        return joined.withColumn("n_parts", F.coalesce("n_parts", F.lit(1)))
