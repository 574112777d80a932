"""Distributed quintiles and running totals against Spark's single-partition window."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from payvista.operators.ranking import global_ntile, global_position
from payvista.operators.segments import merchant_segments


@pytest.mark.parametrize("n", [1, 3, 5, 7, 23, 101])
@pytest.mark.parametrize("parts", [1, 3, 8])
def test_ntile_matches_window(spark, n, parts):
    rnd = random.Random(n * 31 + parts)
    rows = [(f"M{i:04d}", rnd.randint(0, 3), Decimal(rnd.randint(0, 5))) for i in range(n)]
    df = spark.createDataFrame(rows, "merchant_id string, f long, m decimal(38,2)")
    order = [F.col("f"), F.col("m").desc(), F.col("merchant_id")]
    got = {r.merchant_id: r.q for r in global_ntile(df, order, 5, "q", partitions=parts).collect()}
    want = {r.merchant_id: r.q for r in df.withColumn("q", F.ntile(5).over(Window.orderBy(*order))).collect()}
    assert got == want


def test_tied_merchants_split_in_id_order(spark):
    df = spark.createDataFrame([(f"M{i}", 0) for i in range(7)], "merchant_id string, f long")
    got = [r.q for r in global_ntile(df, [F.col("f"), F.col("merchant_id")], 5, "q", partitions=3)
           .orderBy("merchant_id").collect()]
    assert got == [1, 1, 2, 2, 3, 4, 5]


def test_running_weight(spark):
    rnd = random.Random(5)
    rows = [(f"M{rnd.randint(0, 10**6):07d}-{i}", rnd.randint(1, 50)) for i in range(200)]
    df = spark.createDataFrame(rows, "merchant_id string, w long")
    got = {r.merchant_id: (r._pos, r.cum) for r in
           global_position(df, [F.col("merchant_id")], weight="w", partitions=6, running_col="cum").collect()}
    running, want = 0, {}
    for i, (mid, w) in enumerate(sorted(rows)):
        running += w
        want[mid] = (i + 1, running)
    assert got == want


GRID = {  # R_score -> segment for FM_score 1 .. 5 in half steps
    5: ["New"] * 4 + ["Needs Attention", "Loyal"] + ["Champions"] * 3,
    4: ["New"] * 4 + ["Needs Attention", "Loyal"] + ["Champions"] * 3,
    3: ["Needs Attention"] * 5 + ["Loyal"] * 4,
    2: ["Dormant"] * 4 + ["Needs Attention"] + ["At Risk"] * 4,
    1: ["Dormant"] * 4 + ["Needs Attention"] + ["At Risk"] * 4,
}


def test_all_segment_rules(spark):
    rows, want = [], {}
    for r in range(1, 6):
        for f in range(1, 6):
            for m in range(1, 6):
                mid = f"M{r}{f}{m}"
                rows.append((mid, "x", 1, 1, Decimal("1.00"), r, f, m))
                want[mid] = GRID[r][f + m - 2]
    scores = spark.createDataFrame(rows, "merchant_id string, industry string, recency_days long, frequency long, "
                                         "monetary decimal(38,2), R_score long, F_score long, M_score long")
    got = {x.merchant_id: x.segment for x in merchant_segments(scores).collect()}
    assert got == want


@pytest.mark.parametrize("rows", [None, 10**9, 10])
def test_both_paths_agree(spark, rows):
    rnd = random.Random(11)
    data = [(f"M{i:03d}", rnd.randint(0, 4), rnd.randint(1, 9)) for i in range(37)]
    df = spark.createDataFrame(data, "merchant_id string, f long, w long")
    order = [F.col("f").desc(), F.col("merchant_id")]
    from payvista.operators.ranking import running_total
    got = {r.merchant_id: (r.q, r.cum) for r in
           running_total(global_ntile(df, order, 5, "q", partitions=4), order, "w", "cum", 4).collect()}
    want = {r.merchant_id: (r.q, r.cum) for r in df.select(
        "merchant_id", F.ntile(5).over(Window.orderBy(*order)).alias("q"),
        F.sum("w").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)).alias("cum")).collect()}
    assert got == want


@pytest.mark.parametrize("rows", [None, 10])
def test_sql_text_sort_keys(spark, rows):
    """Sort keys given as SQL text rank exactly like the same keys given as Columns."""
    rnd = random.Random(23)
    data = [(f"M{i:03d}", rnd.randint(0, 3), rnd.randint(0, 2)) for i in range(29)]
    df = spark.createDataFrame(data, "merchant_id string, f long, m long")
    text = ["f DESC", "m", "merchant_id"]
    cols = [F.col("f").desc(), F.col("m"), F.col("merchant_id")]
    got = {r.merchant_id: r.q for r in global_ntile(df, text, 5, "q", partitions=3).collect()}
    want = {r.merchant_id: r.q for r in df.withColumn("q", F.ntile(5).over(Window.orderBy(*cols))).collect()}
    assert got == want
