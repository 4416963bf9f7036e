"""Streaming replication equals the batch replica, for any batch cut and after a restart."""

import pytest
from pyspark.sql import functions as F

from replicant.plans import pipeline, streams
from replicant.presets import ENTITIES, INVENTORY, PRODUCTS
from replicant.sinks import parquet_replica


from helpers import same_rows


@pytest.mark.parametrize("files", [0, 3])
def test_stream_equals_batch_for_any_cut(spark, small, files):
    _, replica = streams.replicate(spark, small, INVENTORY, slices=files)
    assert same_rows(replica, pipeline.replica(spark, small, INVENTORY))


def test_products_stream_on_odd_rows(spark, odd):
    _, replica = streams.replicate(spark, odd, PRODUCTS, slices=2)
    assert same_rows(replica, pipeline.replica(spark, odd, PRODUCTS))
    assert replica.count() == replica.select("product_id").distinct().count()


def test_restart_between_write_and_commit(spark, small):
    resumed = streams.stream_resume(spark, small)
    assert same_rows(resumed, pipeline.replica(spark, small, INVENTORY))


def test_dead_letter_streams_hold_every_reject(spark, small):
    from replicant.operators.validate import invalid
    letters = streams.stream_dead_letters(spark, small)
    want = sum(invalid(pipeline.classified(spark, small, e)).count() for e in ENTITIES.values())
    assert letters.count() == want


def test_backfill_matches_streaming_summary(spark, small):
    assert same_rows(streams.batch_backfill(spark, small), streams.replicate_all_entities(spark, small))


def test_compaction_is_idempotent_and_keeps_deletes(spark, small):
    from replicant.plans.scratch import scratch_dir
    root = scratch_dir(spark, "compaction-test")
    streams_layout, _ = streams.replicate(spark, small, INVENTORY, slices=2)
    src = streams_layout.replica(INVENTORY)
    before = parquet_replica.read_latest(spark, src, INVENTORY)
    spark.read.parquet(src).write.partitionBy("batch_id", "version").parquet(root)
    parquet_replica.compact(spark, root, INVENTORY)
    once = parquet_replica.read_latest(spark, root, INVENTORY)
    assert same_rows(once, before)
    deletes = once.filter(F.col("op") == "d").count()
    parquet_replica.compact(spark, root, INVENTORY)
    assert same_rows(parquet_replica.read_latest(spark, root, INVENTORY), before)
    assert deletes == before.filter(F.col("op") == "d").count()


def test_hourly_views_match_batch_counts(spark, small):
    rate = streams.dead_letter_rate_per_hour(spark, small)
    total = sum(pipeline.classified(spark, small, e).count() for e in ENTITIES.values())
    assert rate.agg(F.sum("records")).first()[0] == total
    changes = streams.changes_per_hour(spark, small)
    from replicant.operators.validate import valid
    distinct_valid = sum(valid(pipeline.classified(spark, small, e)).dropDuplicates(["partition", "offset"]).count()
                         for e in ENTITIES.values())
    assert changes.agg(F.sum("changes")).first()[0] == distinct_valid


def test_late_records_and_copies_are_counted_once_each(spark, tmp_path):
    from datetime import timedelta

    from helpers import ARRIVAL, envelope, inventory_row, log_frame, record
    from replicant.sources.logs import read_log_stream
    from replicant.streaming import monitor
    from replicant.streaming.replicate import await_all, classified_stream
    change = envelope("u", None, inventory_row())
    runs = [[record("t", 5, change), record("t", 5, change), record("t", 40_000, change)],
            [record("t", 5, change), record("t", 6, change, ts=ARRIVAL - timedelta(hours=3)), record("t", 7, change)]]
    for rows in runs:
        log_frame(spark, rows).write.mode("append").parquet(str(tmp_path / "log"))
        stream = classified_stream(spark, INVENTORY, read_log_stream(spark, str(tmp_path / "log")))
        await_all(spark, [monitor.start_view(monitor.valid_positions_per_hour(stream), str(tmp_path / "view"), str(tmp_path / "state"), "late")])
    view = monitor.read_view(spark, str(tmp_path / "view"), monitor.POSITION_KEYS)
    assert sorted((r.window_start.hour, r.changes) for r in monitor.changes_per_hour(view).collect()) == [(2, 1), (5, 3)]


def test_a_batch_that_runs_again_after_compaction_loses_nothing(spark, small, tmp_path):
    from pyspark.errors import StreamingQueryException

    from replicant.plans import tables
    from replicant.streaming import replicate as rep
    layout = rep.Layout(str(tmp_path))
    rep.bootstrap(tables.dump(spark, small, INVENTORY), INVENTORY, layout)
    source = streams.stored_log(tables.log_path(small, INVENTORY))

    def stop(batch_id):
        raise RuntimeError("stopped before the commit")
    with pytest.raises(StreamingQueryException):
        rep.await_all(spark, [rep.start(spark, INVENTORY, source, layout, after_write=stop)])
    want = pipeline.replica(spark, small, INVENTORY)
    assert len(parquet_replica.compact(spark, layout.replica(INVENTORY), INVENTORY)) == 2
    assert same_rows(rep.read_replica(spark, INVENTORY, layout), want)
    rep.await_all(spark, [rep.start(spark, INVENTORY, source, layout)])
    assert same_rows(rep.read_replica(spark, INVENTORY, layout), want)


def test_a_batch_written_again_after_compaction_counts_again(spark, tmp_path):
    from replicant.operators.changes import change_columns
    root = str(tmp_path / "replica")

    def change(offset, quantity, key=1):
        return ("u", key, 8, 4, quantity, None, 0, offset)

    def write(batch_id, *rows):
        types = "op string, inventory_id long, product_id long, warehouse_id long, quantity int, updated_at timestamp, partition int, offset long"
        assert types.replace(",", "").split()[::2] == change_columns(INVENTORY)
        parquet_replica.write_batch(spark.createDataFrame(rows, types), root, batch_id, INVENTORY)

    def quantities():
        return {r.inventory_id: r.quantity for r in parquet_replica.read_current(spark, root, INVENTORY).collect()}
    write(1, change(5, 50), change(3, 30))
    parquet_replica.compact(spark, root, INVENTORY)
    write(1, change(5, 50), change(7, 70), change(8, 80, key=2))
    assert quantities() == {1: 70, 2: 80}
    assert len(parquet_replica.compact(spark, root, INVENTORY)) == 2
    assert len(parquet_replica.compact(spark, root, INVENTORY)) == 1
    assert quantities() == {1: 70, 2: 80}
    write(2, change(9, 90))
    assert quantities() == {1: 90, 2: 80}


def test_a_second_backfill_gives_the_tables_of_its_own_input(spark, small, tmp_path):
    from replicant.plans import tables
    from replicant.streaming import replicate as rep
    layout, early = rep.Layout(str(tmp_path / "run")), str(tmp_path / "early")
    for e in ENTITIES.values():
        log = tables.log(spark, small, e)
        log.filter(F.col("timestamp") < "2026-03-05").write.parquet(tables.log_path(early, e))
        # Some exported rows are gone when the export is repeated.
        tables.dump(spark, small, e).union(tables.dump(spark, small, e).limit(1).withColumn(e.key, F.lit(-5).cast("long"))).write.parquet(tables.dump_path(early, e))
    streams.backfill(spark, early, layout)
    for e in ENTITIES.values():
        assert same_rows(rep.read_replica(spark, e, layout), pipeline.replica(spark, early, e))
        parquet_replica.compact(spark, layout.replica(e), e)
    streams.backfill(spark, small, layout)
    for e in ENTITIES.values():
        assert same_rows(rep.read_replica(spark, e, layout), pipeline.replica(spark, small, e))


def test_batches_are_bounded_and_keep_no_payload_but_of_rejects(spark, small, tmp_path):
    from replicant.plans import tables
    from replicant.streaming import replicate as rep
    tables.log(spark, small, INVENTORY).repartition(5).write.parquet(str(tmp_path / "log"))
    layout, batches = rep.Layout(str(tmp_path / "run")), []
    rep.bootstrap(tables.dump(spark, small, INVENTORY), INVENTORY, layout)
    rep.await_all(spark, [rep.start(spark, INVENTORY, str(tmp_path / "log"), layout, batch_bytes=1, after_write=batches.append)])
    assert batches == [0, 1, 2, 3, 4]
    assert same_rows(rep.read_replica(spark, INVENTORY, layout), pipeline.replica(spark, small, INVENTORY))
    kept = rep.written_columns(pipeline.classified(spark, small, INVENTORY), INVENTORY)
    assert kept.filter("error_type IS NULL AND raw_value IS NOT NULL").count() == 0


def test_freshness_matches_a_plain_computation_for_any_cut(spark, small, tmp_path):
    from replicant.plans import tables
    from replicant.streaming import freshness
    from replicant.streaming import replicate as rep
    records = [(r.timestamp, r.error_type is None) for r in pipeline.classified(spark, small, INVENTORY).select("timestamp", "error_type").collect()]
    want = {}
    for hour in {t.replace(minute=0, second=0, microsecond=0) for t, _ in records}:
        end = hour.timestamp() + 3600
        received = max(t for t, _ in records if hour.timestamp() <= t.timestamp() < end)
        applied = max((t for t, ok in records if ok and t.timestamp() < end), default=None)
        want[hour] = (received, applied, applied and (received - applied).total_seconds())

    def rows(frame):
        return {r.window_start: (r.newest_received, r.newest_applied, r.lag_seconds) for r in frame.collect()}
    assert rows(streams.replica_freshness(spark, small).filter("entity = 'inventory'")) == want
    layout = rep.Layout(str(tmp_path))
    streams.replay(spark, {INVENTORY.topic: tables.log(spark, small, INVENTORY)}, layout.root,
                   lambda i: rep.await_all(spark, [rep.start(spark, INVENTORY, f"{layout.root}/landing/{INVENTORY.topic}", layout)]), 3)
    assert rows(freshness.hourly_lag(freshness.read_figures(spark, layout.figures(INVENTORY)))) == want


def test_an_earlier_failure_ends_the_other_queries(spark, tmp_path):
    from pyspark.errors import StreamingQueryException

    from replicant.streaming.replicate import await_all

    def fail(batch, batch_id):
        raise RuntimeError("bad batch")
    ticks = spark.readStream.format("rate").load()
    going = ticks.writeStream.format("noop").option("checkpointLocation", str(tmp_path / "a")).start()
    failed = ticks.writeStream.foreachBatch(fail).option("checkpointLocation", str(tmp_path / "b")).start()
    with pytest.raises(StreamingQueryException):
        failed.awaitTermination()
    with pytest.raises(StreamingQueryException):
        await_all(spark, [going, failed])
    assert not going.isActive


def test_category_totals_do_not_depend_on_how_the_logs_are_cut(spark, small):
    whole = streams.stock_by_category(spark, small)
    assert whole.count() > 1
    assert same_rows(streams.stock_by_category(spark, small, slices=3), whole)


def test_units_follow_products_that_change_category_or_vanish(spark, tmp_path):
    from replicant.streaming import stock
    from replicant.streaming.replicate import await_all
    item, product = "op string, inventory_id long, product_id long, quantity int, partition int, offset long", "op string, product_id long, category string, partition int, offset long"
    runs = [  # inventory changes, product changes, totals after both
        ([("r", 1, 8, 5, None, -1), ("r", 1, 8, 5, None, -1), ("r", 2, 9, 3, None, -1)], [("r", 8, "a", None, -1), ("r", 9, "A ", None, -1)], {("a", 1, 5), ("A ", 1, 3)}),
        ([], [("u", 8, "b", 0, 4), ("u", 8, "late", 0, 3)], {("b", 1, 5), ("A ", 1, 3)}),
        ([("u", 1, 9, 7, 0, 2), ("u", 1, 9, 6, 0, 1), ("c", 3, 77, 0, 0, 3)], [], {("A ", 2, 10), (None, 1, 0)}),
        ([("d", 2, None, None, 0, 4)], [("d", 9, None, 0, 9)], {(None, 2, 7)}),
    ]
    for items, products, want in runs:
        spark.createDataFrame(items, item).write.mode("append").parquet(str(tmp_path / "items"))
        spark.createDataFrame(products, product).write.mode("append").parquet(str(tmp_path / "products"))
        await_all(spark, [stock.start_moves(spark.readStream.schema(item).parquet(str(tmp_path / "items")), str(tmp_path / "moves"), str(tmp_path / "state1"))])
        totals = stock.category_moves(spark.readStream.schema(product).parquet(str(tmp_path / "products")), stock.read_moves(spark, str(tmp_path / "moves")))
        await_all(spark, [stock.start_totals(totals, str(tmp_path / "totals"), str(tmp_path / "state2"))])
        assert set(map(tuple, stock.read_totals(spark, str(tmp_path / "totals")).collect())) == want


def test_stock_of_many_rows_is_remembered_in_few_blocks(spark, tmp_path):
    from replicant.streaming import stock
    from replicant.streaming.replicate import await_all
    rows, exported = spark.range(20_000), [F.lit("r").alias("op"), F.lit(None).cast("int").alias("partition"), F.lit(-1).cast("long").alias("offset")]
    # Half of the inventory rows name product 8, the others a product each.
    items = rows.select(F.col("id").alias("inventory_id"), F.when(F.col("id") < 10_000, 8).otherwise(F.col("id")).alias("product_id"), F.lit(3).alias("quantity"), *exported)
    products = rows.select(F.col("id").alias("product_id"), F.lit("a").alias("category"), *exported)
    items.write.parquet(str(tmp_path / "items"))
    products.write.parquet(str(tmp_path / "products"))

    moving = stock.start_moves(spark.readStream.schema(items.schema).parquet(str(tmp_path / "items")), str(tmp_path / "moves"), str(tmp_path / "state1"))
    await_all(spark, [moving])
    moves = stock.read_moves(spark, str(tmp_path / "moves"))
    totals = stock.category_moves(spark.readStream.schema(products.schema).parquet(str(tmp_path / "products")), moves)
    adding = stock.start_totals(totals, str(tmp_path / "totals"), str(tmp_path / "state2"))
    await_all(spark, [adding])
    for query in (moving, adding):
        assert 0 < query.lastProgress["stateOperators"][0]["numRowsTotal"] < 5_000
    assert spark.read.parquet(str(tmp_path / "moves")).filter("product_id = 8").count() < 5_000
    assert list(map(tuple, stock.read_totals(spark, str(tmp_path / "totals")).collect())) == [("a", 20_000, 60_000)]
