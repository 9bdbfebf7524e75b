"""Tests that partitioning series into blocks balances the load without changing results."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.checks import collect_sorted_rows
from tests.made_up import make_df
from wearwatch.operators import blocks as blocks_module
from wearwatch.operators.blocks import BLOCK_ROWS_SETTING, BlockPartitioner
from wearwatch.operators.series import UnitSeries
from wearwatch.operators.windows import compute_rolling_means

SPACINGS = {
    "dense": "id",
    "sparse": "id * 1000000007",
    "dense with a far outlier": "IF(id = 0, 4000000000000000000, id)",
    "beyond double precision": "4000000000000000000 + id",
}


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS_SETTING, "1024")
    return session


@pytest.mark.parametrize("spacing", SPACINGS)
def test_long_series_is_split_evenly_regardless_of_cycle_spacing(session, spacing):
    df = session.range(60_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 200) AS unit_id", f"{SPACINGS[spacing]} AS cycles"
    )
    partitioned = (
        BlockPartitioner.plan(df, ["unit_id"], context=19).overlap(df).toPandas()
    )
    assert (~partitioned["is_context"]).sum() == 60_000
    assert partitioned.groupby(["unit_id", "block"]).size().max() < 1500
    assert partitioned["is_context"].sum() < 2500
    assert partitioned.query("unit_id != 0")["block"].max() == 0


def test_boundary_count_is_capped_for_large_input(session, monkeypatch):
    monkeypatch.setattr(blocks_module, "MAX_BLOCKS", 8)
    df = session.range(200_000).selectExpr(
        "IF(id % 2 = 0, 0, id % 41) AS unit_id", "id AS cycles"
    )
    boundary_rows = BlockPartitioner.plan(df, ["unit_id"]).cuts.collect()
    assert len(boundary_rows) == 8
    assert 2 * 5 <= sum(len(row.edges) for row in boundary_rows) <= 2 * 8


@pytest.mark.parametrize(
    ("cycle", "is_heavy"),
    [("id - id % 50 DIV 49", False), ("IF(id % 3 = 0, 5, id)", True)],
)
def test_deduplication_uses_separate_shuffle_only_for_skewed_duplicates(
    session, cycle, is_heavy
):
    series = UnitSeries.of(
        session.range(30_000).selectExpr(
            "id DIV 100000 AS unit_id", f"{cycle} AS cycles"
        )
    )
    assert series.blocks.has_heavy_copies == is_heavy
    assert series.with_remaining_life().count() == series.rows.distinct().count()


def test_series_with_max_blocks_can_be_planned_and_joined(spark):
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS_SETTING, "1")
    df = session.range(2 * blocks_module.MAX_BLOCKS).selectExpr(
        "id DIV 1000000 AS unit_id", "id AS cycles"
    )
    partitioner = BlockPartitioner.plan(df, ["unit_id"])
    assert partitioner.max_edges == 2 * (blocks_module.MAX_BLOCKS - 1)
    assert (
        partitioner.with_running_sums(partitioner.assign(df), n="1")
        .where("n = cycles + 1")
        .count()
        == partitioner.n_rows
    )


def test_short_series_are_not_split(spark):
    assert (
        BlockPartitioner.plan(
            spark.range(100).selectExpr("id % 2 AS unit_id", "id AS cycles"),
            ["unit_id"],
        ).cuts
        is None
    )


def test_rejects_window_longer_than_planned(spark):
    series = UnitSeries.of(
        make_df(spark, "unit_id bigint, cycles bigint, x double", (1, 1, 1.0)), window=3
    )
    with pytest.raises(ValueError, match="up to 3 rows"):
        compute_rolling_means(series.in_blocks(), series.blocks, {"mean": ("x", 4)})


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(seed=st.integers(0, 1000), window=st.integers(1, 12))
def test_window_aggregates_match_unpartitioned_series(cutting_spark, seed, window):
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(
        {
            "unit_id": rng.choice([1, 1, 1, 2, 3], 500),
            "cycles": np.cumsum(rng.choice([1, 1, 3, 10**12], 500)) - 10**13,
            "x": np.where(rng.random(500) < 0.02, np.nan, rng.normal(size=500)),
            "n": rng.integers(-9, 10, 500),
        }
    )
    series = UnitSeries.of(
        cutting_spark.createDataFrame(pd.concat([pdf, pdf[::7]])), window=window
    )
    partitioner = series.blocks
    assert partitioner.max_edges > 8

    df = compute_rolling_means(series.in_blocks(), partitioner, {"mean": ("x", window)})
    df = partitioner.with_totals(
        partitioner.with_running_sums(df, so_far="n"), total="sum(n)"
    )
    running_max_df = partitioner.with_running_maxima(
        partitioner.assign(series.readings()), highest="n * cycles"
    )
    result = (
        df.join(running_max_df.select("cycles", "highest"), "cycles")
        .toPandas()
        .sort_values("cycles")
    )

    by_unit = pdf.assign(product=pdf["n"] * pdf["cycles"]).groupby("unit_id")
    np.testing.assert_allclose(
        result["mean"],
        by_unit["x"].transform(lambda x: x.rolling(window).mean()),
        atol=1e-12,
    )
    np.testing.assert_array_equal(
        result["rul"], by_unit["cycles"].transform("max") - pdf["cycles"]
    )
    np.testing.assert_array_equal(result["so_far"], by_unit["n"].cumsum())
    np.testing.assert_array_equal(result["total"], by_unit["n"].transform("sum"))
    np.testing.assert_array_equal(result["highest"], by_unit["product"].cummax())


def test_long_series_of_duplicates_deduplicates_to_one_reading(cutting_spark):
    df = cutting_spark.range(500).selectExpr("1L AS unit_id", "7L AS cycles")
    assert collect_sorted_rows(
        UnitSeries.of(df, window=5).with_remaining_life(), "cycles", "rul"
    ) == [(7, 0)]
