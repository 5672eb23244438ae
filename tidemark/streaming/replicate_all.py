"""Continuous replication of every keyed table, with its schema changes.

All tables are buckets of one generic table, so one pointer publishes a
micro-batch for all of them at once. Rows keep the image and schema version they
were written with; statements are kept beside them. A micro-batch without
statements writes only the keys it changes. One with statements first carries
rows whose key columns it changes to their new keys, and drops those of tables that
it drops, truncates or creates anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.images import image_map
from tidemark.operators.ddl_log import ddl_events
from tidemark.operators.events import bounded_broadcast
from tidemark.operators.replay import base_rows, replay
from tidemark.operators.typed_replay import GENERIC, TABLE, Schemas, final_rows, generic_events, judge_events, load_dumps, passed, read_schemas, row_key
from tidemark.session import cut_lineage
from tidemark.sources.sinks import write_table
from tidemark.streaming.replicate import BucketedReplica, coordinates
from tidemark.streaming.staging import StagingSink


class AllTablesSink:
    """``foreachBatch`` target for changes in the staged log's form.

    ``staging`` stages them exactly once. ``tables`` and ``columns`` are the
    catalogs, ``dumps`` the snapshot rows by table. Everything is kept under ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, staging: StagingSink, tables: DataFrame, columns: DataFrame, dumps: dict[str, DataFrame], n_buckets: int = 64) -> None:
        self.spark, self.root, self.staging = spark, root, staging
        self.tables, self.columns, self.dumps = tables, columns, dumps
        self.replica = BucketedReplica(spark, f"{root}/replica", GENERIC, n_buckets)
        self._schemas: Schemas | None = None
        if self.replica.pointer() is None:
            self.replica.publish(base_rows(self.start(self.schemas(-1), -1), GENERIC), {"epoch": -1, "last_coordinates": {}})

    def log(self, epoch: int) -> DataFrame | None:
        """All rows staged up to a micro-batch."""
        ledger = self.staging.ledger()
        if ledger is None:
            return None
        return self.staging.staged().join(ledger.where(F.col("epoch") <= epoch).select("batch_id"), "batch_id", "left_semi")

    def read_schemas(self, epoch: int) -> Schemas:
        """The schemas after a micro-batch."""
        log, none = self.log(epoch), self.spark.createDataFrame([], "source string, log_seq bigint, log_pos bigint, statement string")
        return read_schemas(none if log is None else ddl_events(log), self.tables, self.columns)

    def schemas(self, epoch: int) -> Schemas:
        """The schemas of the published replica, whose last micro-batch is ``epoch``."""
        if self._schemas is None:
            self._schemas = self.read_schemas(epoch)
        return self._schemas

    def start(self, schemas: Schemas, epoch: int) -> DataFrame:
        # Written before rows are chosen, or Spark would parse an image again for each of its checks.
        loaded = write_table(load_dumps(schemas, self.dumps, self.columns), f"{self.root}/loaded/epoch={epoch}")
        return loaded.where(passed()).select("source", "generic.*")

    def carried(self, old: Schemas, new: Schemas) -> DataFrame:
        """The replica's rows, written under ``old`` schemas, under ``new`` ones."""
        place = [*TABLE, "version"]
        known = old.ways.select(*place, F.col("keys").alias("old_keys"))
        ways = cut_lineage(new.ways.select(*place, "keys").join(known, place, "left").withColumn("same", F.col("keys").eqNullSafe(F.col("old_keys"))))
        live = bounded_broadcast(new.active.select(*TABLE, "since"))
        rows = self.replica.rows().join(live, [*TABLE, "since"])
        kept = rows.join(bounded_broadcast(ways.where("same").select(*place)), place).select("source", *GENERIC.names())
        changed = ways.where(~F.col("same")).select(*place, "keys")
        if changed.isEmpty():
            return kept
        moved = rows.withColumn("_v", image_map("image")).join(bounded_broadcast(changed), place)
        return kept.unionByName(moved.withColumn("key", row_key(F.col("_v"))).select("source", *GENERIC.names()))

    def replay_epoch(self, staged: DataFrame, epoch: int) -> None:
        """Apply one staged micro-batch and publish all tables together."""
        seen = self.replica.pointer()["last_coordinates"]
        first, last = coordinates(staged, F.min), coordinates(staged, F.max)
        meta = {"epoch": epoch, "last_coordinates": seen | {k: max(v, seen.get(k, v)) for k, v in last.items()}}
        late = any(v < seen.get(k, v) for k, v in first.items())
        altered = not staged.where("op = 'ddl'").isEmpty()
        old = None if late else self.schemas(self.replica.pointer()["epoch"])
        schemas = self.read_schemas(epoch) if altered or late else old
        # Changes that come after later ones of their source are replayed from the start.
        log = self.log(epoch) if late else staged
        events = write_table(judge_events(log, schemas), f"{self.root}/events/epoch={epoch}")
        if altered or late:
            base = self.start(schemas, epoch) if late else self.carried(old, schemas)
            self.replica.publish(replay(base, generic_events(events), GENERIC).rows, meta)
        else:
            self.replica.apply(generic_events(events), meta)
        self._schemas = schemas
        self.staging.mark_replayed(epoch)

    def finish_pending(self) -> None:
        """Replay micro-batches that were staged but not published."""
        ledger = self.staging.ledger()
        if ledger is None:
            return
        done = self.replica.pointer()["epoch"]
        for epoch in sorted(r["epoch"] for r in ledger.where(~F.col("replayed")).select("epoch").distinct().collect()):
            if epoch > done:
                self.replay_epoch(self.staging.staged().join(self.staging.batch_ids(epoch).select("batch_id"), "batch_id", "left_semi"), epoch)
            else:
                self.staging.mark_replayed(epoch)

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        if epoch > self.replica.pointer()["epoch"]:
            staged = self.staging.stage(batch, epoch)
            if not staged.isEmpty():
                self.replay_epoch(staged, epoch)

    def rows(self) -> DataFrame:
        """Live rows of all tables with their fields."""
        return final_rows(self.replica.rows(), self.schemas(self.replica.pointer()["epoch"]))
