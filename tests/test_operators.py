"""Scalable operators against their single-window or plain-Python forms."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from ledgerline.operators.sequence import (
    previous_value, running_max_before, running_total, top_k_per_group,
)


@pytest.fixture(scope="module")
def ordered(spark):
    rng = random.Random(3)
    rows = []
    for g, n in (("hot", 3000), ("a", 40), ("b", 1)):
        for i in rng.sample(range(n * 5), n):
            rows.append((g, i, rng.randrange(-50, 1000)))
    return spark.createDataFrame(rows, "g string, o bigint, v bigint")


def test_previous_value(ordered):
    w = Window.partitionBy("g").orderBy("o")
    want = {(r.g, r.o): r.p for r in ordered.select("g", "o", F.lag("v").over(w).alias("p")).collect()}
    got = {(r.g, r.o): r.p for r in previous_value(ordered, ["g"], "o", "v", "p", width=97).collect()}
    assert got == want


def test_running_max_before(ordered):
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    want = {(r.g, r.o): r.m for r in ordered.select("g", "o", F.max("v").over(w).alias("m")).collect()}
    got = {(r.g, r.o): r.m for r in running_max_before(ordered, ["g"], "o", "v", "m", width=53).collect()}
    assert got == want


def test_running_total(ordered):
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    want = {(r.g, r.o): r.s for r in ordered.select("g", "o", F.sum("v").over(w).alias("s")).collect()}
    got = {(r.g, r.o): r.s for r in running_total(ordered, ["g"], "o", "v", "s", width=61).collect()}
    assert got == want


def test_top_k_per_group(ordered):
    got = top_k_per_group(ordered, ["g"], [F.col("v").desc(), F.col("o").asc()], 5,
                          spread_col="o", spread=7).collect()
    pdf = ordered.toPandas().sort_values(["g", "v", "o"], ascending=[True, False, True])
    want = {(g, i + 1): (row.o, row.v) for g, grp in pdf.groupby("g") for i, row in
            enumerate(grp.head(5).itertuples())}
    assert {(r.g, r.rank): (r.o, r.v) for r in got} == want
