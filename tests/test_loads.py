"""Bulk loads and snapshot publishing write their tables, and repeating them is safe."""

import datetime as dt
import json

from pyspark.sql import functions as F

from ledgerlake.plans import loads, reports
from ledgerlake.schemas import CURRENCIES
from ledgerlake.sources.feeds import stream_records
from ledgerlake.sources.files import read_table


def test_second_load_of_same_batch_appends_nothing(spark, sf001, tmp_path):
    managers = str(tmp_path / "managers")
    read_table(spark, sf001, "managers").write.parquet(managers)
    requests = read_table(spark, sf001, "manager_requests")
    first = loads.load_managers(spark, managers, requests, str(tmp_path / "out"))
    accepted = first.where(F.col("status") == "accepted").count()
    stored = spark.read.parquet(managers)
    assert stored.count() == 40 + accepted
    assert stored.select("id").distinct().count() == stored.count()
    second = loads.load_managers(spark, managers, requests, str(tmp_path / "out"))
    assert second.where(F.col("status") == "accepted").count() == 0
    assert spark.read.parquet(managers).count() == 40 + accepted


def test_client_and_currency_loads_assign_fresh_ids(spark, sf001, tmp_path):
    persons, managers, currencies = (str(tmp_path / n) for n in ("p", "m", "c"))
    read_table(spark, sf001, "persons").write.parquet(persons)
    read_table(spark, sf001, "managers").write.parquet(managers)
    read_table(spark, sf001, "currencies").write.parquet(currencies)
    out = loads.load_clients(spark, persons, managers, read_table(spark, sf001, "client_requests"),
                             str(tmp_path / "o1"))
    top = read_table(spark, sf001, "persons").agg(F.max("id")).first()[0]
    ids = [r.client_id for r in out.where("status = 'accepted'").collect()]
    assert ids and min(ids) > top and len(set(ids)) == len(ids)
    cur = loads.load_currencies(spark, currencies, read_table(spark, sf001, "currency_lines"),
                                str(tmp_path / "o2"))
    again = loads.load_currencies(spark, currencies, read_table(spark, sf001, "currency_lines"),
                                  str(tmp_path / "o3"))
    assert cur.where("status = 'accepted'").count() > 0
    assert again.where("status = 'accepted'").count() == 0


def test_currency_ids_fit_their_column_however_far_apart_the_lines_are(spark, tmp_path):
    stored, far = str(tmp_path / "currencies"), 3_000_000_000
    spark.createDataFrame([(29, "peso", 0.5)], CURRENCIES).write.parquet(stored)
    lines = spark.createDataFrame([(1, "yen,0.5"), (far, "krona,0.1"), (far + 1, "peso,2"), (2 * far, "rand,0.05")],
                                  "line_no long, line string")
    out = {r.name: r for r in loads.load_currencies(spark, stored, lines, str(tmp_path / "out")).collect()}
    assert out["peso"].status == "rejected" and out["peso"].currency_id is None
    assert sorted(out[n].currency_id for n in ("yen", "krona", "rand")) == [30, 31, 32]
    assert {(r.id, r.name) for r in spark.read.parquet(stored).collect()} == (
        {(29, "peso")} | {(out[n].currency_id, n) for n in ("yen", "krona", "rand")})


def test_snapshot_feed_appends_full_copies(spark, sf001, tmp_path):
    feed = str(tmp_path / "feed")
    t1 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2025, 1, 11, tzinfo=dt.timezone.utc)
    loads.source_snapshot_feed(spark, sf001, feed, t1)
    out = loads.source_snapshot_feed(spark, sf001, feed, t2)
    n = read_table(spark, sf001, "persons").count()
    assert out.count() == 2 * n
    assert out.select("snapshot_ts").distinct().count() == 2


def test_every_source_table_is_polled_into_its_own_feed(spark, odd, tmp_path):
    polls = [dt.datetime(2025, 1, d, tzinfo=dt.timezone.utc) for d in (1, 11)]
    feeds = str(tmp_path / "feeds")
    once = loads.publish_source_snapshots(spark, odd, feeds, polls[0]).collect()
    persons = {r.id: r for r in read_table(spark, odd, "persons").collect()}
    fields = [{"type": "int64", "optional": False, "field": "id"}, {"type": "string", "optional": True, "field": "name"},
              {"type": "int64", "optional": True, "field": "manager_id"}]
    found = {r.id: json.loads(r.value) for r in once if r.feed == "person"}
    assert found == {i: {"schema": {"type": "struct", "fields": fields, "optional": False, "name": "person"},
                         "payload": {"id": i, "name": r.name, "manager_id": r.manager_id}} for i, r in persons.items()}
    assert any(r.name is None or r.manager_id is None for r in persons.values())
    kinds = {r.feed: [(f["field"], f["type"], f["optional"]) for f in json.loads(r.value)["schema"]["fields"]] for r in once}
    assert kinds["currency"] == [("id", "int32", False), ("name", "string", True), ("exchangerate", "double", True)]
    assert kinds["creditsperclient"] == [("client_id", "int64", False), ("total_credits", "double", True)]
    sums = {r.client_id: r.total_credits for r in reports.credits_per_client(spark, odd).collect()}
    assert {r.id: json.loads(r.value)["payload"]["total_credits"] for r in once if r.feed == "creditsperclient"} == sums

    assert loads.publish_source_snapshots(spark, odd, feeds, polls[1]).count() == 2 * len(once)
    query = (stream_records(spark, str(tmp_path / "feeds" / "manager")).writeStream.format("memory").queryName("managers_polled")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("managers_polled").count() == 2 * read_table(spark, odd, "managers").count()
