"""Forests over many tasks: ranges from all rows, and the same trees however rows are dealt."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from voltide.operators import models


def test_same_forest_however_rows_are_dealt(spark):
    x = F.col("id") % 97
    rows = spark.range(3_000).select(
        F.lit("T").alias("ticker"), F.timestamp_seconds("id").alias("date"), F.lit("train").alias("split"), (x > 40).cast("int").alias("regime"),
        F.array(x.cast("double"), (F.col("id") % 89).cast("double")).alias("features"))
    one, many = (models.fit_forest(rows.repartition(n), 2, trees=8, depth=2).stages[-1] for n in (1, 7))
    assert (one.chances == many.chances).all() and (one.importances == many.importances).all()
    # The first tree that tries the deciding feature at its root splits it where the classes part.
    roots = [(f[0], limit[0]) for f, limit in zip(*one.levels[0])]
    assert any(f == 0 and abs(one.cuts[0][limit // 2 - 1] - 40.5) < 4 for f, limit in roots)
