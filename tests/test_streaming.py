import os

from pyspark.sql import functions as F

from horae.operators import cleaning as C
from horae.operators import hourly as H
from horae.plans import streaming_queries
from horae.session import ScratchSpace
from horae.streaming.jobs import DayRows, HourlyState, hourly_stats_watermarked

READINGS = "column1 double, column2 double, column3 string, column4 timestamp_ntz"


def _land(df, folder, parts):
    """Split a table into several files in a landing folder, one micro-batch each."""
    pieces = df.randomSplit([1.0] * parts, seed=11)
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp{i}")
        (f,) = [p for p in os.listdir(f"{folder}/tmp{i}") if p.endswith(".parquet")]
        os.replace(f"{folder}/tmp{i}/{f}", f"{folder}/part{i:03d}.parquet")


def test_hourly_state_matches_batch_with_restart(spark, small_dir, scratch):
    readings = spark.read.parquet(f"{small_dir}/readings.parquet")
    _land(readings, f"{scratch}/in", 3)
    schema = readings.schema

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("pathGlobFilter", "*.parquet").parquet(f"{scratch}/in")
        state = HourlyState(spark, f"{scratch}/state", enrich=True)
        state.start(stream, f"{scratch}/ck").awaitTermination()
        return state

    run()
    # Land more rows (repeats of old ones plus late rows), then restart from the checkpoint.
    late = readings.limit(500).withColumn("column1", F.col("column1") + 1000)
    _land(late.union(readings.limit(200)), f"{scratch}/in2", 1)
    os.replace(f"{scratch}/in2/part000.parquet", f"{scratch}/in/part900.parquet")
    state = run()
    allrows = readings.union(late).union(readings.limit(200))
    want_stats = H.hourly_stats(C.clean(allrows))
    got = state.stats()
    assert got.count() == want_stats.count()
    key = ["hour", "unique_values_count"]
    assert got.select(*key).exceptAll(want_stats.select(*key)).count() == 0
    diff = got.join(want_stats, "hour").where(
        F.abs(got.mean_column2 - want_stats.mean_column2) > 1e-9
    )
    assert diff.count() == 0
    rows = C.clean(allrows)
    stats, n = H.materialized_stats(H.hourly_stats(rows))
    want = H.join_nearest_fallback(rows, stats, n)
    enriched = state.enriched()
    assert enriched.count() == want.count()
    cols = ["column1", "column2", "column3", "column4", "hour", "unique_values_count"]
    assert enriched.select(*cols).exceptAll(want.select(*cols)).count() == 0


def test_watermarked_stats_close_hours(spark, small_dir, scratch):
    readings = spark.read.parquet(f"{small_dir}/readings.parquet")
    _land(readings, f"{scratch}/in", 2)
    stream = spark.readStream.schema(readings.schema).option("maxFilesPerTrigger", 1).option("pathGlobFilter", "*.parquet").parquet(f"{scratch}/in")
    q = hourly_stats_watermarked(stream).writeStream.format("memory").queryName("wm_test").outputMode("append").trigger(availableNow=True).start()
    q.awaitTermination()
    got = spark.sql("SELECT * FROM wm_test")
    exact = H.hourly_stats(C.clean(readings))
    assert 0 < got.count() <= exact.count()
    assert got.select("hour").exceptAll(exact.select("hour")).count() == 0


def test_small_files_share_a_micro_batch(spark, scratch):
    rows = spark.range(50).selectExpr("double(id) column1", "double(id) column2", "'a1' column3", "timestamp_ntz'2025-01-01 05:00:00' column4")
    rows.repartition(5).write.parquet(f"{scratch}/readings.parquet")
    sizes = []
    stream = streaming_queries._stream(spark, scratch, "readings", READINGS)
    writer = stream.writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count())).option("checkpointLocation", f"{scratch}/ck")
    writer.trigger(availableNow=True).start().awaitTermination()
    assert sizes == [50]


def test_a_batch_adds_one_file_to_each_day_and_reads_only_its_days(spark, scratch):
    hours = "make_timestamp_ntz(2025, 1, 1 + int(id % 3), 5 + int(id % 7), 0, 0)"
    rows = spark.range(300).repartition(6).selectExpr("double(id) column1", "double(id) column2", "'a1' column3", f"{hours} column4")
    stored = DayRows(spark, f"{scratch}/rows")
    assert sorted(stored.append(rows, 0)) == ["2025-01-01", "2025-01-02", "2025-01-03"]
    assert stored.append(rows.limit(10), 1)
    assert stored.read().count() == 300
    assert len(stored.read().inputFiles()) == 3
    (file,) = stored.read(["2025-01-02", "2030-01-01"]).inputFiles()
    assert "day_key=2025-01-02" in file
    assert stored.read(["2030-01-01"]).count() == 0


def test_hours_at_both_ends_of_the_calendar(spark, scratch):
    times = "CASE id WHEN 0 THEN timestamp_ntz'0001-01-01 05:00:00' ELSE timestamp_ntz'9999-12-31 05:00:00' END"
    rows = spark.range(2).selectExpr("double(id) column1", "double(id) column2", "'a1' column3", f"{times} column4")
    state = HourlyState(spark, f"{scratch}/state", enrich=True)
    state.process(rows, 0)
    assert state.enriched().where("hour = base_hour").count() == 2


def test_a_backlog_is_one_batch_that_joins_nothing(spark, scratch):
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    spark.range(1).selectExpr("double(id) column1").write.parquet(f"{scratch}/readings.parquet")
    stream = streaming_queries._stream(spark, scratch, "readings", READINGS)
    assert "maxBytesPerTrigger" not in stream._jdf.queryExecution().logical().toString()
    assert plan(DayRows(spark, f"{scratch}/rows").read(["2025-01-01"])).startswith("LocalRelation <empty>")


def test_enriched_rows_of_several_batches(spark, scratch):
    hours = "make_timestamp_ntz(2025, 1, 1 + int(id % 3), 5 + int(id % 7), 40, 0)"
    rows = spark.range(400).selectExpr("double(id) column1", "double(id) column2", "'a1' column3", f"IF(id % 50 = 0, NULL, {hours}) column4")
    state = HourlyState(spark, f"{scratch}/state", enrich=True)
    for i in range(2):
        state.process(rows.where(F.col("column1") % 2 == i), i)
    stats, n = H.materialized_stats(H.hourly_stats(rows))
    want = H.join_nearest_fallback(rows, stats, n)
    assert state.enriched().count() == 400 and state.enriched().exceptAll(want.select(*state.enriched().columns)).count() == 0
    assert len(state.enriched().inputFiles()) <= len(state.rows.read().inputFiles())


def test_many_days_are_listed_by_few_tasks(spark, scratch):
    readings = spark.range(200).selectExpr("double(id) column1", "double(id) column2", "concat('a', id) column3", "timestamp_ntz'2025-01-01 12:00:00' + make_interval(0, 0, 0, int(id)) column4")
    rows = DayRows(spark, f"{scratch}/rows")
    rows.append(readings, 0)
    context = spark.sparkContext
    context.setJobGroup(scratch, "listing")
    try:
        assert rows.read().count() == 200
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup(scratch) for stage in tracker.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages if stage) < 100
    assert spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism", None) is None


def test_a_first_batch_is_stored_without_a_copy(spark, scratch, monkeypatch):
    """Repeated rows and rows without time or measure, alone and beside earlier ones."""
    spark.range(400).selectExpr("double(id % 100) column1", "IF(id % 7 = 0, NULL, double(id % 50)) column2", "'a1' column3", "IF(id % 10 = 0, NULL, make_timestamp_ntz(2025, 1, 1 + int(id % 2), 5, 0, 0)) column4").write.parquet(f"{scratch}/in")
    readings, bounds, copies = spark.read.parquet(f"{scratch}/in"), [], []
    hourly_stats, materialize = H.hourly_stats, ScratchSpace.materialize
    monkeypatch.setattr(H, "hourly_stats", lambda rows, row_bound: bounds.append(row_bound) or hourly_stats(rows, row_bound))
    monkeypatch.setattr(ScratchSpace, "materialize", lambda self, rows, name: copies.append(name) or materialize(self, rows, name))
    state = HourlyState(spark, f"{scratch}/state")
    stream = spark.readStream.schema(readings.schema).parquet(f"{scratch}/in")
    state.start(stream, f"{scratch}/ck").awaitTermination()
    want = C.clean(readings)
    assert copies == [] and state.rows.read().select(*want.columns).exceptAll(want).count() == 0
    by_hour = want.where("column4 IS NOT NULL").groupBy("column4").count()
    most, timed = by_hour.selectExpr("max(count)", "sum(count)").first()
    assert bounds == [most] and timed > most
    state.process(readings.unionByName(readings.limit(10).withColumn("column1", F.lit(-1.0))), 1)
    assert copies == ["batch-rows"] and bounds[1] >= most
    assert state.rows.read().count() == want.count() + C.clean(readings.limit(10).withColumn("column1", F.lit(-1.0))).count()


def test_a_first_batch_without_rows(spark, scratch):
    rows = spark.range(3).selectExpr("double(id) column1", "double(id) column2", "'a1' column3", "timestamp_ntz'2025-01-01 05:00:00' column4")
    state = HourlyState(spark, f"{scratch}/state", enrich=True)
    state.process(rows.where("column1 < 0"), 0)
    assert state.rows.read().count() == 0 and state.stats().count() == 0
    state.process(rows, 1)
    assert state.enriched().count() == 3
