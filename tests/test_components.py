"""Connected components: what they find and what they leave on disk."""

from __future__ import annotations

import re
import time

from starmart.operators.components import min_label_components


def shuffles_on_disk(spark) -> set[int]:
    files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles().mkString("\n")
    return {int(n) for n in re.findall(r"shuffle_(\d+)_", files)}


def test_finished_rounds_leave_no_shuffle_files(spark):
    before = shuffles_on_disk(spark)
    chain = spark.range(16).selectExpr("id as node", "explode(array(id, id + 1)) as group")
    labels = min_label_components(chain.select("node"), chain)
    assert {row.label for row in labels.collect()} == {0}
    for _ in range(100):  # Spark deletes the files in the background
        left = shuffles_on_disk(spark) - before
        if len(left) <= 5:
            break
        time.sleep(0.1)
    assert len(left) <= 5  # those of the last round
