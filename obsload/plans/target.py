"""Jobs on the accumulated target: reload, backfill, append, upsert, repair and audits.

New rows get dense ids above the largest stored id, in order of
``(process_date, datetime_event)``; see :mod:`obsload.operators.ids`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsload import spec
from obsload.functions.times import event_time_parts, parse_date_text, sunday_on_or_after
from obsload.operators.dedup import keep_first
from obsload.operators.ids import assign_dense_ids
from obsload.plans.batches import date_spine, weekly_clean_batches
from obsload.sinks.target import TargetTable, has_key, stage

DATA_COLUMNS = [c for c in spec.TARGET_COLUMNS if c not in ("datetime_event", "id", "process_date")]


def with_new_ids(clean: DataFrame, base: int) -> DataFrame:
    """Clean rows as target rows, numbered ``base+1 ..`` by (process_date, datetime_event).

    The rows lie in partitions ordered by batch, ready to be written."""
    return assign_dense_ids(clean, ["process_date", "datetime_event"], base).select(*spec.TARGET_COLUMNS)


def range_dates(first: str | dt.date, last: str | dt.date) -> list[str]:
    f, l = spec.as_date(first), spec.as_date(last)
    out = []
    while f <= l:
        out.append(f.isoformat())
        f += dt.timedelta(days=7)
    return out


def reload_batch(target: TargetTable, clean: DataFrame, process_date: str | dt.date) -> None:
    """Replace batch D with ``clean`` under new ids.
    An empty ``clean`` leaves batch D empty; other batches never change."""
    target.replace_batches(with_new_ids(clean, target.max_id()), [spec.date_text(process_date)], arranged=True)


def backfill_reload(target: TargetTable, clean: DataFrame, first: str | dt.date, last: str | dt.date) -> None:
    """Replace every weekly batch of ``[first, last]`` with its rows of ``clean`` in one job."""
    target.replace_batches(with_new_ids(clean, target.max_id()), range_dates(first, last), arranged=True)


def refresh_new_arrivals(target: TargetTable, analyses: DataFrame, first: str | dt.date, last: str | dt.date, since: str) -> None:
    """Replace the weekly batches of ``[first, last]`` that analyses landed at or after ``since``
    (a UTC time) have changed.

    Arrivals that are filtered out, or lose deduplication to an earlier analysis, change
    nothing, so a batch counts only if its clean rows include a new one."""
    clean = stage(weekly_clean_batches(analyses, first, last, keep=["landed_at"]), target.spark, "refresh-clean")
    is_new = F.col("landed_at") >= F.lit(since).cast("timestamp_ntz")
    changed = [r[0] for r in clean.where(is_new).select("process_date").distinct().collect()]  # at most one per week
    if changed:
        rows = clean.drop("landed_at").where(F.col("process_date").isin(changed))
        target.replace_batches(with_new_ids(rows, target.max_id()), changed, arranged=True)


def append_batch(target: TargetTable, clean: DataFrame) -> None:
    """Append clean rows with new ids above the largest stored id; stored rows stay."""
    target.append(with_new_ids(clean, target.max_id()), arranged=True)


def upsert_rows(stored: DataFrame, clean: DataFrame, process_date: str | dt.date, base: int) -> DataFrame:
    """The new content of batch D after merging ``clean`` into it by event-time text.

    A matched key becomes one row with the clean values and the smallest stored id;
    unmatched clean rows get ids above ``base``; unmatched stored rows stay."""
    d = spec.date_text(process_date)
    batch = stored.where(F.col("process_date") == F.lit(d))
    stored_ids = batch.groupBy("datetime_event").agg(F.min("id").alias("_min_id"))
    matched = clean.join(stored_ids, "datetime_event").withColumn("id", F.col("_min_id")).select(*spec.TARGET_COLUMNS)
    inserted = with_new_ids(clean.join(stored_ids, "datetime_event", "left_anti"), base)
    untouched = batch.join(clean.select("datetime_event"), "datetime_event", "left_anti").select(*spec.TARGET_COLUMNS)
    return matched.unionByName(inserted).unionByName(untouched)


def upsert_batch(target: TargetTable, clean: DataFrame, process_date: str | dt.date) -> None:
    """Merge a clean batch into its stored batch."""
    d = spec.date_text(process_date)
    target.replace_batches(upsert_rows(target.read(), clean, d, target.max_id()), [d])


def _padded_key(col: str = "process_date"):
    parsed = parse_date_text(col)
    return parsed, parsed.isNotNull() & (F.col(col) != parsed.cast("string"))


def normalize_keys(rows: DataFrame) -> DataFrame:
    """Rows with unpadded batch keys rewritten as ``yyyy-MM-dd``; a rewritten row whose
    event-time text already sits in the properly keyed batch is dropped."""
    parsed, unpadded = _padded_key()
    marked = rows.withColumn("_unpadded", unpadded).withColumn("_key", F.when(unpadded, parsed.cast("string")).otherwise(F.col("process_date")))
    proper = marked.where(~F.col("_unpadded")).select(F.col("_key").alias("_k"), F.col("datetime_event").alias("_e")).distinct()
    moved = marked.where(F.col("_unpadded")).join(
        proper, (F.col("_key") == F.col("_k")) & (F.col("datetime_event") == F.col("_e")), "left_anti"
    )
    kept = marked.where(~F.col("_unpadded")).unionByName(moved)
    return kept.withColumn("process_date", F.col("_key")).select(*spec.TARGET_COLUMNS)


def normalize_batch_keys(target: TargetTable) -> None:
    """Repair unpadded batch keys: rewrite the affected padded batches and remove the
    unpadded ones; other batches are not rewritten."""
    stored = target.read()
    keys = target.spark.createDataFrame([(key,) for key in target.keys()], "process_date string")
    bad_keys = [r[0] for r in keys.where(_padded_key()[1]).collect()]
    if not bad_keys:
        return
    fixed_keys = sorted({spec.date_text(k) for k in bad_keys})
    affected = stored.where(F.col("process_date").isin(*bad_keys, *fixed_keys))
    target.replace_batches(normalize_keys(affected), [*bad_keys, *fixed_keys], validate=False)


def repaired(stored: DataFrame) -> DataFrame:
    """``stored`` with the batch key, date and time that each row should have; ``_old_key`` is
    the key it has and ``_wrong`` tells whether anything changed.

    A key that names a date is written ``yyyy-MM-dd``; any other becomes the first Sunday on or
    after the event.  Rows whose event time does not parse keep everything and are wrong."""
    parts = event_time_parts("datetime_event")
    key = F.coalesce(parse_date_text("process_date"), sunday_on_or_after(parts["date"])).cast("string")
    new = {"process_date": key, "date_event": parts["date_event"], "time_event": parts["time_event"]}
    good = F.lit(True)
    for name, value in new.items():
        good = good & F.col(name).eqNullSafe(value)
    readable = parts["date"].isNotNull()
    return stored.select(
        *[F.when(readable, new[c]).otherwise(F.col(c)).alias(c) if c in new else c for c in stored.columns],
        F.col("process_date").alias("_old_key"),
        (~(readable & good)).alias("_wrong"),
        readable.alias("_readable"),
    )


def repair_target(target: TargetTable, quarantine_location: str) -> None:
    """Repair broken batch keys, double loads and wrong event dates, and move rows whose event
    time does not parse to the quarantine table, which gets them first.

    Each batch then holds one row per event-time text, the one with the highest id.  Only
    batches with something to repair are written; repairing again changes nothing."""
    rows = repaired(target.read())
    # Which batches are affected is found without their texts and measures.
    per_event = rows.groupBy("_readable", "process_date", "datetime_event").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("_wrong").alias("_n_wrong")
    )
    touched = per_event.where((F.col("_n_wrong") > 0) | (F.col("_n") > 1)).select("process_date")
    moved = rows.where(~F.col("_old_key").eqNullSafe(F.col("process_date"))).select("_old_key")
    keys = {r[0] for r in touched.union(moved).distinct().collect()}  # batches, old and new
    if not keys:
        return
    affected = rows.where(has_key(keys))
    unreadable = affected.where(~F.col("_readable")).select(*spec.TARGET_COLUMNS)
    unreadable.write.mode("append").parquet(quarantine_location)
    kept = keep_first(affected.where("_readable"), ["process_date", "datetime_event"], [F.col("id").desc()])
    target.replace_batches(kept.select(*spec.TARGET_COLUMNS), keys, validate=False)


def batch_diff(stored: DataFrame, clean: DataFrame, process_date: str | dt.date) -> DataFrame:
    """Per event-time text of batch D, stored or new: added, removed, changed or same."""
    d = spec.date_text(process_date)
    s = stored.where(F.col("process_date") == F.lit(d)).select("datetime_event", *[F.col(c).alias(f"s_{c}") for c in DATA_COLUMNS], F.lit(1).alias("_s"))
    c = clean.select("datetime_event", *[F.col(x).alias(f"c_{x}") for x in DATA_COLUMNS], F.lit(1).alias("_c"))
    same_row = F.lit(True)
    for x in DATA_COLUMNS:
        same_row = same_row & F.col(f"s_{x}").eqNullSafe(F.col(f"c_{x}"))
    joined = s.join(c, "datetime_event", "full")
    per_key = joined.groupBy("datetime_event").agg(
        F.count("_s").alias("n_stored"),
        F.max("_c").alias("_in_clean"),
        F.count_if(F.col("_s").isNotNull() & F.col("_c").isNotNull() & ~same_row).alias("_n_diff"),
    )
    change = (
        F.when(F.col("n_stored") == 0, "added")
        .when(F.col("_in_clean").isNull(), "removed")
        .when(F.col("_n_diff") > 0, "changed")
        .otherwise("same")
    )
    return per_key.select("datetime_event", change.alias("change"), F.col("n_stored").cast("long"))


def boundary_overlap(stored: DataFrame) -> DataFrame:
    """Event-time texts stored under two or more distinct batch keys."""
    return (
        stored.where(F.col("process_date").isNotNull())
        .groupBy("datetime_event")
        .agg(
            F.count_distinct("process_date").alias("n_batches"),
            F.min("process_date").alias("first_batch"),
            F.max("process_date").alias("last_batch"),
        )
        .where(F.col("n_batches") >= 2)
    )


def cme_batch_span(stored: DataFrame) -> DataFrame:
    """First and last batch date and number of batch dates that hold each CME id.  Spellings
    of one date are one batch; rows without an id or a real batch date do not count."""
    dated = stored.select("associatedCMEID", parse_date_text("process_date").cast("string").alias("_batch")).dropna()
    return dated.groupBy("associatedCMEID").agg(
        F.min("_batch").alias("first_batch"), F.max("_batch").alias("last_batch"), F.count_distinct("_batch").alias("n_batches")
    )


def distinct_events(stored: DataFrame) -> DataFrame:
    """One current row per event-time text: latest batch by date, then highest id."""
    rank = parse_date_text("process_date")
    return keep_first(stored, ["datetime_event"], [rank.desc_nulls_last(), F.col("id").desc()]).select(*spec.TARGET_COLUMNS)


def target_audit(stored: DataFrame) -> DataFrame:
    """One row per check with the number of rows that fail it, zeros included."""
    null_required = F.lit(False)
    for c in spec.TARGET_NOT_NULL:
        null_required = null_required | F.col(c).isNull()
    too_long_chars = F.lit(False)
    too_long_bytes = F.lit(False)
    for c in spec.TARGET_TEXT:
        too_long_chars = too_long_chars | (F.coalesce(F.char_length(c), F.lit(0)) > spec.TEXT_WIDTH)
        too_long_bytes = too_long_bytes | (F.coalesce(F.octet_length(c), F.lit(0)) > spec.TEXT_WIDTH)
    parsed, unpadded = _padded_key()
    parts = event_time_parts("datetime_event")
    mismatch = (
        parts["ts"].isNull()
        | ~F.col("date_event").eqNullSafe(parts["date_event"])
        | ~F.col("time_event").eqNullSafe(parts["time_event"])
    )
    # Row checks ride along with the per-id counts: one scan and one shuffle for both,
    # partially aggregated before the shuffle.
    flags = {
        "null_required": null_required,
        "null_batch": F.col("process_date").isNull(),
        "unpadded_batch": unpadded,
        "too_long_chars": too_long_chars,
        "too_long_bytes": too_long_bytes,
        "date_mismatch": mismatch,
    }
    per_id = stored.groupBy("id").agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(c).alias(k) for k, c in flags.items()])
    row_checks = per_id.agg(
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("duplicate_id"),
        *[F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in flags],
    )
    others = [c for c in spec.TARGET_COLUMNS if c != "id"]
    double = (
        stored.groupBy(*others).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("double_loaded"))
    )

    def as_rows(agg: DataFrame) -> DataFrame:
        return agg.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).cast("long").alias("n_rows")) for c in agg.columns])
            ).alias("_c")
        ).select("_c.*")

    return as_rows(row_checks).unionByName(as_rows(double))


def missing_batches(stored: DataFrame, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Weekly dates with no batch stored under their ``yyyy-MM-dd`` text, with the number
    of rows stored under another spelling of the same date."""
    spark = stored.sparkSession
    spine = date_spine(spark, first, last).select(F.col("process_date").cast("string").alias("process_date"))
    parsed = parse_date_text("process_date")
    keys = stored.where(parsed.isNotNull()).groupBy("process_date").agg(F.count(F.lit(1)).alias("n"))
    exact = keys.select("process_date")
    other = keys.where(F.col("process_date") != parse_date_text("process_date").cast("string")).groupBy(
        parse_date_text("process_date").cast("string").alias("d")
    ).agg(F.sum("n").alias("unpadded_rows"))
    return (
        spine.join(exact, "process_date", "left_anti")
        .join(other, spine.process_date == other.d, "left")
        .select("process_date", F.coalesce(F.col("unpadded_rows"), F.lit(0)).cast("long").alias("unpadded_rows"))
    )


def assign_ids(stored: DataFrame, clean: DataFrame) -> DataFrame:
    """Ids for new clean rows: dense, above the largest stored id."""
    base = int(stored.agg(F.max("id")).collect()[0][0] or 0)
    return assign_dense_ids(clean.select("process_date", "datetime_event"), ["process_date", "datetime_event"], base)
