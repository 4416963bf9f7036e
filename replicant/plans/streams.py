"""Streaming and backfill jobs.

Each job takes a data folder holding the logs and exports, streams the logs
from where they lie with an available-now trigger, and returns the final table.
All writes go to a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException

from replicant.entity import Entity
from replicant.operators.changes import dump_changes, flatten
from replicant.operators.deadletters import dead_letters
from replicant.operators.validate import classify, invalid, valid
from replicant.plans import tables
from replicant.plans.scratch import scratch_dir
from replicant.presets import ENTITIES, INVENTORY, PRODUCTS, WAREHOUSES
from replicant.sinks import dead_letters as dl_sink
from replicant.sinks import parquet_replica
from replicant.sources.envelope import decode_envelope
from replicant.sources.logs import dump_schema, land_slice, stored_log, time_bounds
from replicant.streaming import freshness, monitor, stock
from replicant.streaming import replicate as rep

LANDING_SLICES = 4


def replay(spark: SparkSession, logs: dict[str, DataFrame], root: str, run: Callable[[int], None],
           slices: int = LANDING_SLICES) -> dict[str, str]:
    """Land each log into ``root/landing/<name>`` slice by slice, calling ``run(i)`` after slice i.

    ``run`` starts the streaming queries with an available-now trigger and
    waits for them; each run picks up exactly the files landed since the
    last one, from the queries' checkpoints, as a scheduled incremental job
    would.  Returns the landing folder of every log.
    """
    paths = {name: f"{root}/landing/{name}" for name in logs}
    lo, hi = time_bounds(list(logs.values()))
    for i in range(slices):
        for name, log in logs.items():
            if lo is None:
                log.write.mode("append").parquet(paths[name])
            else:
                land_slice(log, paths[name], lo, hi, i, slices)
        run(i)
    return paths


def source_of(data_dir: str, entity: Entity) -> str:
    return stored_log(tables.log_path(data_dir, entity))


def _logs(spark: SparkSession, data_dir: str, entities: list[Entity]) -> dict[str, DataFrame]:
    return {e.topic: tables.log(spark, data_dir, e) for e in entities}


def replicate(spark: SparkSession, data_dir: str, entity: Entity, slices: int = 0) -> tuple[rep.Layout, DataFrame]:
    """Bootstrap from the export, stream the whole log, and return the layout and final replica.

    With slices, the log is first dealt to that many runs on one checkpoint.
    """
    layout = rep.Layout(scratch_dir(spark, f"replicate-{entity.name}"))
    rep.bootstrap(tables.dump(spark, data_dir, entity), entity, layout)
    if slices:
        source = f"{layout.root}/landing/{entity.topic}"
        replay(spark, _logs(spark, data_dir, [entity]), layout.root,
               lambda i: rep.await_all(spark, [rep.start(spark, entity, source, layout)]), slices)
    else:
        rep.await_all(spark, [rep.start(spark, entity, source_of(data_dir, entity), layout)])
    return layout, rep.read_replica(spark, entity, layout)


def replicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products replica kept current from its change log, rejects to erp.products.dlq."""
    return replicate(spark, data_dir, PRODUCTS)[1]


def replicate_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouses replica kept current from its change log, rejects to erp.warehouses.dlq."""
    return replicate(spark, data_dir, WAREHOUSES)[1]


def replicate_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory replica kept current from its change log, rejects to erp.inventory.dlq."""
    return replicate(spark, data_dir, INVENTORY)[1]


def parquet_replica_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory streamed into per-batch change folders; the current state read from all folders."""
    return replicate(spark, data_dir, INVENTORY)[1]


def _entity_summary(spark: SparkSession, layout: rep.Layout) -> DataFrame:
    """Per entity: rows of its final replica and records in its dead-letter sink."""
    parts = []
    for e in ENTITIES.values():
        for kind, frame in (("live_rows", rep.read_replica(spark, e, layout)),
                            ("dead_letters", rep.read_dead_letters(spark, e, layout))):
            parts.append(frame.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(e.name).alias("entity"), F.lit(kind).alias("kind"), "n"))
    counts = reduce(DataFrame.unionByName, parts)
    return counts.groupBy("entity").agg(
        F.sum(F.when(F.col("kind") == "live_rows", F.col("n"))).cast("bigint").alias("live_rows"),
        F.sum(F.when(F.col("kind") == "dead_letters", F.col("n"))).cast("bigint").alias("dead_letters"),
    )


def replicate_all_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three replications as one job; the first failing query ends it."""
    layout = rep.Layout(scratch_dir(spark, "replicate-all"))
    for e in ENTITIES.values():
        rep.bootstrap(tables.dump(spark, data_dir, e), e, layout)

    rep.await_all(spark, [rep.start(spark, e, source_of(data_dir, e), layout) for e in ENTITIES.values()])
    return _entity_summary(spark, layout)


class _StopOnce:
    """Fails the first batch it sees once, after its writes and before its commit."""

    def __init__(self):
        self.fired = False

    def __call__(self, batch_id: int) -> None:
        if not self.fired:
            self.fired = True
            raise RuntimeError(f"replication stopped after writing batch {batch_id}")


def stream_resume(spark: SparkSession, data_dir: str, stop_in_slice: int = 1) -> DataFrame:
    """Stop inventory replication between a batch's writes and its commit, restart, finish."""
    layout = rep.Layout(scratch_dir(spark, "stream-resume"))
    rep.bootstrap(tables.dump(spark, data_dir, INVENTORY), INVENTORY, layout)
    source = f"{layout.root}/landing/{INVENTORY.topic}"

    def run(i: int) -> None:
        if i == stop_in_slice:
            stopping = rep.start(spark, INVENTORY, source, layout, after_write=_StopOnce())
            try:
                rep.await_all(spark, [stopping])
            except StreamingQueryException:
                pass
            else:
                raise RuntimeError("the replication was expected to stop")
        rep.await_all(spark, [rep.start(spark, INVENTORY, source, layout)])
    replay(spark, _logs(spark, data_dir, [INVENTORY]), layout.root, run, slices=6)
    return rep.read_replica(spark, INVENTORY, layout)


def replica_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and hour of its log, how far the newest applied change lay behind the newest received record."""
    layout = rep.Layout(scratch_dir(spark, "replica-freshness"))
    rep.await_all(spark, [rep.start(spark, e, source_of(data_dir, e), layout) for e in ENTITIES.values()])
    return reduce(DataFrame.unionByName, [
        freshness.hourly_lag(freshness.read_figures(spark, layout.figures(e))).select(F.lit(e.name).alias("entity"), "*") for e in ENTITIES.values()])


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected record of the three logs appended to its table's dead-letter sink."""
    root = scratch_dir(spark, "stream-dead-letters")
    layout = rep.Layout(root)

    queries = []
    for e in ENTITIES.values():
        letters = dead_letters(invalid(rep.classified_stream(spark, e, source_of(data_dir, e))))
        queries.append(dl_sink.start_append(letters, layout.dead_letters(e), f"{root}/checkpoints/dlq-{e.name}"))
    rep.await_all(spark, queries)
    return reduce(DataFrame.unionByName, [dl_sink.read(spark, layout.dead_letters(e)) for e in ENTITIES.values()])


def batch_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three replicas and their dead letters rebuilt in one batch run over the whole logs."""
    layout = rep.Layout(scratch_dir(spark, "backfill"))
    backfill(spark, data_dir, layout)
    return _entity_summary(spark, layout)


def backfill(spark: SparkSession, data_dir: str, layout: rep.Layout) -> None:
    """Batch form of the replication: the export as batch 0, the whole log as batch 1.

    Writes as the streaming job does.  Folders of earlier runs, compacted
    ones too, are then no longer read, so a rerun gives the tables of its own
    input.
    """
    for e in ENTITIES.values():
        export = rep.bootstrap(tables.dump(spark, data_dir, e), e, layout)
        classified = classify(decode_envelope(tables.log(spark, data_dir, e), e), e)
        logged = rep.BatchWriter(e, layout).write(classified, 1)
        parquet_replica.keep_only(spark, layout.replica(e), e, [export, logged])


def parquet_replica_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch inventory change folders rewritten as one compacted set.

    The folders are the export as batch 0 and the valid changes cut into one
    uncompacted batch per arrival day, as a day-batched sink would leave them.
    """
    root = scratch_dir(spark, "replica-compaction") + "/replica"
    parquet_replica.write_snapshot(tables.dump(spark, data_dir, INVENTORY), root, INVENTORY)
    classified = classify(decode_envelope(tables.log(spark, data_dir, INVENTORY), INVENTORY), INVENTORY)
    day = F.to_date(F.to_utc_timestamp("timestamp", F.current_timezone()))
    batch = (F.datediff(day, F.lit("1970-01-01").cast("date")) + 1).cast("bigint")
    by_day = flatten(valid(classified).withColumn("batch_id", batch), INVENTORY, keep=("batch_id",))
    by_day.withColumn("version", F.lit(parquet_replica.new_version())).write.mode("append").partitionBy("batch_id", "version").parquet(root)
    parquet_replica.compact(spark, root, INVENTORY)
    return parquet_replica.read_latest(spark, root, INVENTORY)


def _view(spark: SparkSession, data_dir: str, build: Callable[[DataFrame], DataFrame], keys: list[str], label: str) -> DataFrame:
    """Run a monitor view over the streams of all three logs and read its rows."""
    root = scratch_dir(spark, label)
    per_topic = [rep.classified_stream(spark, e, source_of(data_dir, e)).select(
        "topic", "partition", "offset", "timestamp", "op", "error_type") for e in ENTITIES.values()]
    view = build(monitor.union_all(per_topic))
    rep.await_all(spark, [monitor.start_view(view, f"{root}/view", f"{root}/checkpoints/view", label.replace("-", "_"))])
    return monitor.read_view(spark, f"{root}/view", keys)


def changes_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming count of valid changes per topic, op and hour of arrival."""
    return monitor.changes_per_hour(_view(spark, data_dir, monitor.valid_positions_per_hour, monitor.POSITION_KEYS, "changes-per-hour"))


def dead_letter_rate_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming share of rejected records per topic and hour of arrival."""
    return _view(spark, data_dir, monitor.reject_share_per_hour, ["topic", "window_start"], "dead-letter-rate")


def stock_by_category(spark: SparkSession, data_dir: str, slices: int = 0) -> DataFrame:
    """Live inventory rows and units in stock per product category, kept by streams over both logs.

    The exports are streamed too, as changes ahead of every logged one.  With
    slices, the logs are first dealt to that many runs on one checkpoint.
    """
    root = scratch_dir(spark, "stock-by-category")

    def changes(entity: Entity, source: str) -> DataFrame:
        export = spark.readStream.schema(dump_schema(entity)).parquet(stored_log(tables.dump_path(data_dir, entity)))
        return dump_changes(export, entity).unionByName(flatten(valid(rep.classified_stream(spark, entity, source)), entity))

    def run(sources: dict[str, str]) -> None:
        inventory, products = (changes(e, sources[e.topic]) for e in (INVENTORY, PRODUCTS))
        rep.await_all(spark, [stock.start_moves(inventory, f"{root}/moves", f"{root}/checkpoints/moves")])
        totals = stock.category_moves(products, stock.read_moves(spark, f"{root}/moves"))
        rep.await_all(spark, [stock.start_totals(totals, f"{root}/totals", f"{root}/checkpoints/totals")])

    logs = _logs(spark, data_dir, [INVENTORY, PRODUCTS])
    if slices:
        replay(spark, logs, root, lambda i: run({topic: f"{root}/landing/{topic}" for topic in logs}), slices)
    else:
        run({e.topic: source_of(data_dir, e) for e in (INVENTORY, PRODUCTS)})
    return stock.read_totals(spark, f"{root}/totals")
