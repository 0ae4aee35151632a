"""The partitioned target: replace, clear, append, restart and replay."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from obsload import spec
from obsload.plans import batches, replay, restart
from obsload.plans import target as target_jobs
from obsload.sinks.target import TargetTable, has_key, import_target
from obsload.sources.feed import resolve_process_date
from obsload.sources.tables import read_analyses, read_loaded, read_run_requests
from tests.conftest import data_dir, new_name
from tests.helpers import analyses_df, analysis
from tests.rows import as_multiset, diff


def without_ids(df):
    return as_multiset([tuple(r) for r in df.drop("id").collect()])


@pytest.fixture
def small(spark):
    return data_dir("sf0.001")


def fresh_target(spark, tables, scratch):
    return import_target(spark, read_loaded(spark, tables), new_name(), os.path.join(scratch, "target"))


def test_partitioned_write_keeps_keys_as_text(spark, small, scratch_dir):
    t = fresh_target(spark, data_dir("odd"), scratch_dir)
    stored = t.read()
    assert as_multiset(stored.collect()) == as_multiset(read_loaded(spark, data_dir("odd")).collect())
    keys = {r[0] for r in stored.select("process_date").distinct().collect()}
    assert None in keys and any(k and len(k) < 10 for k in keys)


def test_read_batches_prunes_partitions(spark, small, scratch_dir):
    t = fresh_target(spark, small, scratch_dir)
    plan = t.read_batches("2019-06-30", "2019-07-28")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "process_date" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "PushedFilters: []" in plan


def test_reload_replaces_only_its_batch_and_is_idempotent(spark, small, scratch_dir):
    t = fresh_target(spark, small, scratch_dir)
    before = t.read()
    others = without_ids(before.where(F.col("process_date").isNull() | (F.col("process_date") != "2019-07-14")))
    clean = batches.clean_batch(read_analyses(spark, small), "2019-07-14")
    target_jobs.reload_batch(t, clean, "2019-07-14")
    once = without_ids(t.read())
    target_jobs.reload_batch(t, clean, "2019-07-14")
    twice = t.read()
    assert once == without_ids(twice)
    assert without_ids(twice.where(F.col("process_date").isNull() | (F.col("process_date") != "2019-07-14"))) == others
    ids = [r[0] for r in twice.select("id").collect()]
    assert len(ids) == len(set(ids))


def test_reload_with_empty_batch_clears_it(spark, small, scratch_dir):
    t = fresh_target(spark, small, scratch_dir)
    empty = batches.clean_batch(read_analyses(spark, small), "2019-07-14").limit(0)
    target_jobs.reload_batch(t, empty, "2019-07-14")
    assert t.read().where(F.col("process_date") == "2019-07-14").count() == 0


@pytest.mark.parametrize("published", [0, 1])
def test_a_stopped_replacement_leaves_whole_batches(spark, scratch_dir, monkeypatch, published):
    """A stop before or between the swaps leaves old or new batches, and a rerun completes it."""

    # Made-up rows.
    def rows(*numbered):
        return spark.createDataFrame([(f"event-{i}", i, d) for i, d in numbered], "datetime_event string, id long, process_date string")

    stored = lambda: {key: sorted(r.id for r in t.read().where(has_key([key])).collect()) for key in t.keys()}
    t = TargetTable(spark, new_name(), os.path.join(scratch_dir, "t"), schema=rows((1, "")).schema).ensure()
    assert t.read().count() == 0 and t.max_id() == 0
    t.append(rows((1, "2019-07-14"), (2, "2019-07-14"), (3, "2019-07-21"), (4, None), (5, "it's \\ a/key=%")))
    before = stored()
    assert before == {"2019-07-14": [1, 2], "2019-07-21": [3], None: [4], "it's \\ a/key=%": [5]}
    new = rows((16, "2019-07-14"), (17, "2019-07-14"), (18, "2019-07-21"))
    run_sql, swaps = type(spark).sql, []

    def stopping(session, text, *args, **kwargs):
        if "SET LOCATION" in text:
            if len(swaps) == published:
                raise KeyboardInterrupt
            swaps.append(text)
        return run_sql(session, text, *args, **kwargs)

    with monkeypatch.context() as stopped:
        stopped.setattr(type(spark), "sql", stopping)
        with pytest.raises(KeyboardInterrupt):
            t.replace_batches(new, ["2019-07-14", "2019-07-21"])
    after = {"2019-07-14": [16, 17], "2019-07-21": [18]}
    assert sum(stored()[key] == after[key] for key in after) == published
    assert all(ids in (before[key], after.get(key)) for key, ids in stored().items())
    assert t.max_id() == max(i for ids in stored().values() for i in ids)
    t.replace_batches(new, ["2019-07-14", "2019-07-21"])
    assert stored() == before | after and t.max_id() == 18
    t.append(rows((19, "2019-07-21"), (20, "2019-07-28"), (21, None)))
    t.clear_batch("2019-07-14")
    assert stored() == {"2019-07-21": [18, 19], "2019-07-28": [20], None: [4, 21], "it's \\ a/key=%": [5]}
    t.clear_batches([None])
    assert t.max_id() == 20


def test_plain_sql_reads_the_table_by_name(spark, scratch_dir):
    t = fresh_target(spark, data_dir("odd"), scratch_dir)
    loaded = read_loaded(spark, data_dir("odd"))
    select = lambda where="": as_multiset(spark.sql(f"SELECT * FROM {t.name} {where}").collect())
    assert select() == as_multiset(loaded.collect())
    for r in loaded.select("process_date").distinct().limit(5).collect():
        where = "process_date IS NULL" if r[0] is None else f"process_date = '{r[0]}'"
        assert select(f"WHERE {where}") == as_multiset(loaded.where(where).collect())
    t.clear_batch("2019-07-14")
    assert not select("WHERE process_date = '2019-07-14'")


def test_invalid_new_rows_leave_target_unchanged(spark, small, scratch_dir):
    t = fresh_target(spark, small, scratch_dir)
    before = as_multiset(t.read().collect())
    clean = batches.clean_batch(read_analyses(spark, small), "2019-07-14").withColumn("speed", F.lit(None).cast("float"))
    with pytest.raises(ValueError):
        target_jobs.reload_batch(t, clean, "2019-07-14")
    assert as_multiset(t.read().collect()) == before


def test_delete_of_missing_batch_changes_nothing(spark, small, scratch_dir):
    t = fresh_target(spark, small, scratch_dir)
    before = as_multiset(t.read().collect())
    t.clear_batch("1999-01-03")
    assert as_multiset(t.read().collect()) == before
    with pytest.raises(ValueError):
        t.clear_batch("not a date")


def test_backfill_equals_reloads_in_order(spark, small, scratch_dir):
    first, last = "2019-06-02", "2019-08-25"
    a = read_analyses(spark, small)
    one = fresh_target(spark, small, os.path.join(scratch_dir, "one"))
    target_jobs.backfill_reload(one, batches.weekly_clean_batches(a, first, last), first, last)
    many = fresh_target(spark, small, os.path.join(scratch_dir, "many"))
    for d in target_jobs.range_dates(first, last):
        target_jobs.reload_batch(many, batches.clean_batch(a, d), d)
    got, want = as_multiset(one.read().collect()), as_multiset(many.read().collect())
    assert got == want, diff(got, want)


def test_restart_after_stop_finishes_the_same_work(spark, small, scratch_dir):
    first, last = "2016-01-03", "2025-12-21"
    a = read_analyses(spark, small)
    ref = fresh_target(spark, small, os.path.join(scratch_dir, "ref"))
    target_jobs.backfill_reload(ref, batches.weekly_clean_batches(a, first, last), first, last)
    t = fresh_target(spark, small, os.path.join(scratch_dir, "restarted"))
    outside = as_multiset(t.read().where(~F.col("process_date").isin(*target_jobs.range_dates(first, last)) | F.col("process_date").isNull()).collect())
    job = os.path.join(scratch_dir, "job")
    restart.restart_backfill(a, t, first, last, job, chunk_weeks=100, stop_after_chunks=2)
    restart.restart_backfill(a, t, first, last, job, chunk_weeks=100, stop_after_chunks=1)
    restart.restart_backfill(a, t, first, last, job, chunk_weeks=100)
    final = t.read()
    assert without_ids(final) == without_ids(ref.read())
    ids = [r[0] for r in final.select("id").collect()]
    assert len(ids) == len(set(ids))
    kept = as_multiset(final.where(~F.col("process_date").isin(*target_jobs.range_dates(first, last)) | F.col("process_date").isNull()).collect())
    assert kept == outside


def test_backfill_again_loads_new_data_and_other_targets(spark, small, scratch_dir):
    a = read_analyses(spark, small)
    first, last, job = "2019-07-07", "2019-07-21", os.path.join(scratch_dir, "job")
    one, two = (TargetTable(spark, new_name(), os.path.join(scratch_dir, name)).ensure() for name in ("one", "two"))
    early = a.where(F.col("time21_5") < "2019-07-12")
    restart.restart_backfill(early, one, first, last, job)
    before = one.read().count()
    restart.restart_backfill(a, one, first, last, job)
    restart.restart_backfill(a, two, first, last, job)
    wanted = batches.weekly_clean_batches(a, first, last).count()
    assert before < one.read().count() == two.read().count() == wanted


def test_replay_equals_sequential_reloads(spark, small, scratch_dir):
    tables = data_dir("sf0.01")
    requests = read_run_requests(spark, tables)
    a = read_analyses(spark, tables)
    fast = fresh_target(spark, tables, os.path.join(scratch_dir, "fast"))
    replay.replay_run_requests(requests, a, fast, os.path.join(scratch_dir, "runs"))
    slow = fresh_target(spark, tables, os.path.join(scratch_dir, "slow"))
    resolved = resolve_process_date(requests).join(requests.select("run_id", "requested_at"), "run_id")
    for r in resolved.orderBy("requested_at", "run_id").collect():
        if r["valid"]:
            target_jobs.reload_batch(slow, batches.clean_batch(a, r["process_date"]), r["process_date"])
    got, want = as_multiset(fast.read().collect()), as_multiset(slow.read().collect())
    assert got == want, diff(got, want)
    runs = spark.read.parquet(os.path.join(scratch_dir, "runs"))
    assert runs.count() == requests.count()


def test_upsert_keeps_smallest_stored_id(spark, small, scratch_dir):
    t = fresh_target(spark, small, scratch_dir)
    clean = batches.clean_batch(read_analyses(spark, small), "2019-07-14")
    stored = t.read().where(F.col("process_date") == "2019-07-14")
    smallest = {r[0]: r[1] for r in stored.groupBy("datetime_event").agg(F.min("id")).collect()}
    target_jobs.upsert_batch(t, clean, "2019-07-14")
    after = {r["datetime_event"]: r["id"] for r in t.read().where(F.col("process_date") == "2019-07-14").collect()}
    for key in {r[0] for r in clean.select("datetime_event").collect()} & set(smallest):
        assert after[key] == smallest[key]


def test_target_columns_are_declared_order(spark, small, scratch_dir):
    t = fresh_target(spark, small, scratch_dir)
    assert t.read().columns == spec.TARGET_COLUMNS
    t2 = TargetTable(spark, new_name(), os.path.join(scratch_dir, "new")).ensure()
    assert t2.read().count() == 0 and t2.exists()


def test_weekly_backfill_is_the_union_of_single_weeks(spark, small):
    a = read_analyses(spark, small)
    first, last = "2019-06-02", "2019-09-29"
    union = None
    for d in target_jobs.range_dates(first, last):
        one = batches.clean_batch(a, d)
        union = one if union is None else union.unionByName(one)
    got = as_multiset(batches.weekly_clean_batches(a, first, last).collect())
    assert got == as_multiset(union.collect())


def test_refresh_touches_changed_batches_only_and_repeats(spark, scratch_dir):
    base = {"time21_5": "2019-07-10T03:07Z", "landed_at": dt.datetime(2019, 7, 11)}
    late = {"landed_at": dt.datetime(2020, 1, 1)}
    rows = [
        analysis(src_seq=1, **base),
        analysis(src_seq=2, **base | late),  # loses to the first
        analysis(src_seq=3, **base | late | {"time21_5": "2019-07-11T00:00Z", "speed": 1.0}),  # filtered out
        analysis(src_seq=4, **base | late | {"time21_5": "2019-07-17T00:00Z"}),
    ]
    t = TargetTable(spark, new_name(), os.path.join(scratch_dir, "t")).ensure()
    old = batches.clean_batch(analyses_df(spark, rows[:1]), "2019-07-14").withColumn("note", F.lit("as loaded"))
    target_jobs.append_batch(t, old)
    for first_id in (2, 3):
        target_jobs.refresh_new_arrivals(t, analyses_df(spark, rows), "2019-07-07", "2019-07-28", "2019-12-31T23:59")
        found = sorted((r.process_date, r.datetime_event, r.note, r.id) for r in t.read().collect())
        assert found == [("2019-07-14", "2019-07-10T03:07Z", "as loaded", 1), ("2019-07-21", "2019-07-17T00:00Z", "ok", first_id)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_repair_is_complete_and_repeats(spark, scratch_dir, tables):
    t = fresh_target(spark, data_dir(tables), scratch_dir)
    quarantine = os.path.join(scratch_dir, "quarantine")
    unreadable = t.read().limit(1).withColumn("datetime_event", F.lit("2019-02-30T00:00Z")).withColumn("id", F.lit(-1).cast("long"))
    t.append(unreadable)
    target_jobs.repair_target(t, quarantine)
    once = as_multiset(t.read().collect())
    target_jobs.repair_target(t, quarantine)
    assert as_multiset(t.read().collect()) == once
    assert [r.id for r in spark.read.parquet(quarantine).where("id < 0").collect()] == [-1]
    audit = {r.check_name: r.n_rows for r in target_jobs.target_audit(t.read()).collect()}
    assert [audit[c] for c in ("null_batch", "unpadded_batch", "double_loaded", "date_mismatch")] == [0] * 4
