"""Archive, shards and the pipeline."""

import base64
import hashlib
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from obsload.llm import jobs, sharding, warc

PAGES = [(1, "http://a", "<p>x</p>"), (2, "http://b", "<p>x</p>"), (3, None, None), (4, "http://d", ""), (5, "http://e", "é" * 9000), (2, "http://b", "<p>x</p>"), (None, "http://f", "<p>y</p>")]


def test_archive_gives_back_every_record(spark, scratch_dir):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc.write_archive(pages, f"{scratch_dir}/archive", "page_id", "url", "html")
    assert spark.read.parquet(f"{scratch_dir}/archive/payloads").count() == 4
    rows = warc.read_archive(spark, f"{scratch_dir}/archive").collect()
    assert sorted((str(r["record_id"]), bytes(r["payload"])) for r in rows) == sorted((str(i), (html or "").encode()) for i, _, html in PAGES)
    for row in rows:
        head, _, rest = bytes(row["record"]).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        digest = base64.b32encode(hashlib.sha1(row["payload"]).digest()).decode()
        assert row["payload_digest"] == digest and fields["WARC-Payload-Digest"] == f"sha1:{digest}"
        assert len(rest) == int(fields["Content-Length"]) + 4 and fields["WARC-Type"] == row["record_type"]
    kinds = Counter((str(r["record_id"]), r["record_type"], r["refers_to"]) for r in rows)
    assert kinds == Counter([("1", "revisit", 2), ("2", "response", None), ("2", "response", None), ("3", "revisit", 4), ("4", "response", None), ("5", "response", None), ("None", "response", None)])


def test_short_payloads_are_never_revisits(spark, scratch_dir):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc.write_archive(pages, f"{scratch_dir}/archive", "page_id", "url", "html", min_revisit_bytes=100)
    assert {r["record_type"] for r in warc.read_archive(spark, f"{scratch_dir}/archive").collect()} == {"response"}


def test_new_shard_takes_rows_only_into_itself(spark):
    rows = [(i, i % 7, "x") for i in range(4000)] + [(None, i, "y") for i in range(50)] + [(5, 5, "x")]
    records = spark.createDataFrame(rows, "doc_id long, crc long, place string")
    rows = sharding.assign_shards(records, "doc_id", "crc", [1.0, 1.0, 2.0, 1.0], slices=8).collect()
    assert len(rows) == 4051
    assert all(r["grown_shard"] in (r["shard"], 4) for r in rows)
    again = {r["doc_id"]: r["shard"] for r in sharding.assign_shards(records, "doc_id", "crc", [1.0, 1.0, 2.0, 1.0, 1.25]).collect()}
    assert all(again[r["doc_id"]] == r["grown_shard"] for r in rows if r["doc_id"] is not None)
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(some) == list(range(len(some))) for some in slots.values())
    assert 1.7 < len(slots[2]) / len(slots[0]) < 2.3
    assert sharding.assign_shards(records.where("false"), "doc_id", "crc", [1.0]).count() == 0


def test_pipeline_runs_end_to_end(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = jobs.read_documents(spark, tables)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.staged(stage(spark, docs, tables), "stage")
        assert docs.columns == before.columns and 0 < docs.count() <= before.count()
    packed = corpus_pipeline.run(spark, tables)
    assert packed.select("doc_id").distinct().count() == docs.count()


@pytest.mark.parametrize("lang, kept", [(None, {1, 2}), ("de", {1, 2, 4})])
def test_documents_stay_with_and_without_languages(documents, spark, lang, kept):
    rows = [(1, "der Hund und die Katze"), (2, "東京"), (3, "12 !"), (None, None)] + [(4, "ein Haus")] * (lang is not None)
    table = documents(rows).withColumn("lang", F.lit(lang).cast("string"))
    assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, table, "").collect()} == kept


def test_stages_take_any_column_names_and_empty_tables(spark):
    text = lambda i: " ".join(f"der Hund {i} und die Katze {i + k} gehen" for k in range(4))
    rows = [(i, text(i), "de", "x", i, None) for i in range(6)] + [(7, text(1), None, None, None, 1.5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, `content-type` string, `a b` int, `a.b` double")
    for docs, left in ((table, True), (table.limit(0), False)):
        columns = docs.columns
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = corpus_pipeline.staged(stage(spark, docs, ""), "stage")
            assert docs.columns == columns
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
        assert (packed.count() > 0) == left
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    path = f"{spark.conf.get('spark.checkpoint.dir')}/empty-archive"
    warc.write_archive(pages, path, "page_id", "url", "html")
    assert warc.read_archive(spark, path).count() == 0
