"""The refreshes of a warehouse, each kept as one unit: which stored version of every table belongs together.

A table's earlier versions stay in folders of their own (see tables.py). A refresh is recorded once all its tables are
written, in a single small file, with each version's folder, row count and content digest. Going back then only
points the tables at those folders again: nothing is copied or built anew.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.audit import content_digests
from starmart.sources.tables import Warehouse


class RefreshHistory:
    """The recorded refreshes of a warehouse, under <root>/refreshes."""

    def __init__(self, wh: Warehouse):
        self.wh, self.spark, self.path = wh, wh.spark, f"{wh.root}/refreshes"

    def record(self, tables: Sequence[str]) -> str:
        """Records the present versions of the tables (layer.name) as one refresh and returns its id."""
        refresh = f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        places = self.spark.createDataFrame([(t, self.wh.location(*t.split("."))) for t in tables], "table_name string, location string")
        contents = content_digests({t: self.wh.table(*t.split(".")) for t in tables})
        record = contents.join(places, "table_name").withColumn("refresh", F.lit(refresh))
        record.coalesce(1).write.mode("append").parquet(self.path)
        return refresh

    def entries(self, refresh: str) -> DataFrame:
        """(table_name, rows_count, digest, location) of every table of a refresh."""
        return self.spark.read.parquet(self.path).where(F.col("refresh") == refresh).drop("refresh")

    def table(self, refresh: str, table: str) -> DataFrame:
        """A table as the refresh left it, whatever it holds now."""
        return self.spark.read.parquet(self.entries(refresh).where(F.col("table_name") == table).first()["location"])

    def restore(self, refresh: str) -> None:
        """Brings all tables of a refresh back to it.

        Every stored version is first read and compared with its digest, so that a missing or damaged one leaves all
        tables as they are. A restore that was stopped midway is completed by running it again.
        """
        entries = self.entries(refresh).collect()
        if not entries:
            raise ValueError(f"no refresh {refresh!r} under {self.path}")
        stored = content_digests({e.table_name: self.spark.read.parquet(e.location) for e in entries})
        found = {r.table_name: r.digest for r in stored.collect()}
        damaged = sorted(e.table_name for e in entries if found[e.table_name] != e.digest)
        if damaged:
            raise RuntimeError(f"stored versions differ from what refresh {refresh} wrote: {', '.join(damaged)}")
        for e in entries:
            self.wh.point(e.table_name, e.location)
