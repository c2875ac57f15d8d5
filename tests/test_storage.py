"""Keyed tables, envelopes and ranged reads."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from murmuration.functions.envelope import decode_envelope, encode_envelope, parse_messages, serialize_tweet
from murmuration.operators.decode import decode_records, good_tweets
from murmuration.plans.tweets import decoded_tweet_structs, serialize_tweets
from murmuration.session import scratch_dir
from murmuration.sinks.keyed_table import KeyedTable
from murmuration.sinks.topics import append_to_folder, read_topics
from murmuration.sources.jdbc import range_predicates, read_in_ranges
from murmuration.sources.tables import read_table, table_path


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_replaces_and_replays(spark):
    table = KeyedTable(spark, scratch_dir(spark, "t-upsert"), ["k"])
    table.upsert(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v bigint"), 0)
    batch = spark.createDataFrame([("a", 5), ("c", 2), (None, 9)], "k string, v bigint")
    for n in (1, 2):
        rejected = table.upsert(batch, n)
        assert rows_of(rejected) == [(None, 9)]
    assert rows_of(table.read()) == [("a", 5), ("b", 1), ("c", 2)]
    # The changelog keeps every version in write order.
    assert table.changes().filter(F.col("k") == "a").count() == 3


def test_last_row_in_batch_order_wins(spark):
    table = KeyedTable(spark, scratch_dir(spark, "t-order"), ["k"])
    batch = spark.createDataFrame([("a", 0, 0), ("a", 7, 1), ("b", 3, 5), ("b", 0, 4)], "k string, v bigint, o int")
    table.upsert(batch, 0, order=F.col("o"))
    assert rows_of(table.read().select("k", "v")) == [("a", 7), ("b", 3)]


def test_messages_parsed_before_are_not_parsed_again(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None)], "k int, word string")
    # Made-up junk for the test: no JSON, no field list, no object, no value.
    junk = spark.createDataFrame([(3, "{x"), (4, '{"payload":{}}'), (5, '{"payload":5}'), (6, None)], "k int, value string")
    messages = encode_envelope(rows, ["k"]).unionByName(junk)
    parsed = parse_messages(messages).persist()
    good, bad = decode_envelope(parsed, keep=["k"])
    above_cache = good._jdf.queryExecution().optimizedPlan().toString().split("InMemoryRelation")[0]
    assert "from_json" not in above_cache and "parseJson" not in above_cache
    assert rows_of(good) == [(1, "a"), (2, None)]
    assert bad.columns == ["k", "value", "reject_reason"]
    assert [r.reject_reason for r in bad.orderBy("k").collect()] == ["bad_json", "no_schema", "no_payload", "null_value"]
    parsed.unpersist()


def test_schema_evolves_with_new_columns(spark):
    table = KeyedTable(spark, scratch_dir(spark, "t-evolve"), ["k"])
    assert not table.exists()
    table.upsert(spark.createDataFrame([("a", 1)], "k string, v bigint"), 0)
    table.upsert(spark.createDataFrame([("b", 2, "x")], "k string, v bigint, extra string"), 1)
    assert rows_of(table.read().select("k", "v", "extra")) == [("a", 1, None), ("b", 2, "x")]


def test_replace_where_leaves_other_scopes(spark):
    table = KeyedTable(spark, scratch_dir(spark, "t-replace"), ["d", "w"])
    table.upsert(spark.createDataFrame([("1", "x", 1), ("2", "x", 1), ("2", "y", 1)], "d string, w string, c bigint"), 0)
    fresh = spark.createDataFrame([("2", "x", 5)], "d string, w string, c bigint")
    for n in (1, 2):
        table.replace_where(fresh, F.col("d") == "2", n)
    assert rows_of(table.read()) == [("1", "x", 1), ("2", "x", 5)]


def test_envelope_round_trip_is_exact(spark, sf001):
    stored = read_table(spark, sf001, "detail_store")
    key = ["__connect_topic", "__connect_partition", "__connect_offset"]
    messages = encode_envelope(stored, key)
    first = json.loads(messages.first().value)
    assert list(first) == ["payload", "schema"]
    assert first["schema"]["fields"][0] == {"field": "Positive", "type": "double", "optional": True}
    rows, rejects = decode_envelope(messages, keep=key)
    assert rejects.count() == 0
    assert rows_of(rows.select(*stored.columns)) == rows_of(stored)


def test_envelope_rejects_junk(spark):
    junk = spark.createDataFrame([("{x",), ('{"schema":{}}',), (None,), ('{"payload":5}',)], "value string")
    rows, rejects = decode_envelope(junk)
    assert rows.count() == 0
    assert sorted(r.reject_reason for r in rejects.collect()) == ["bad_json", "no_payload", "no_payload", "null_value"]


def test_serialized_tweets_decode_back(spark, sf001):
    original = decoded_tweet_structs(spark, sf001)
    text = serialize_tweets(spark, sf001)
    assert text.filter(F.col("json").contains(":null")).count() == 0
    again = decode_records(text.select("topic", "partition", "offset",
                                       F.concat(F.lit('{"payload":'), "json", F.lit("}")).alias("value")))
    back = good_tweets(again).select("topic", "partition", "offset", F.to_json("tweet").alias("t"))
    want = original.select("topic", "partition", "offset", F.to_json(
        F.from_json(serialize_tweet(F.col("tweet")), original.schema["tweet"].dataType)).alias("t"))
    assert rows_of(back) == rows_of(want)


@pytest.mark.parametrize("ranges", [1, 2, 3, 7])
def test_ranged_reads_return_every_row_once(spark, sf001, ranges):
    path = table_path(sf001, "detail_store")
    whole = spark.read.parquet(path)
    for lower, upper in [(0, 1000), (10, 20), (-5, 5)]:
        got = read_in_ranges(spark, path, "__connect_offset", lower, upper, ranges)
        assert rows_of(got) == rows_of(whole)
    assert len(range_predicates("c", 0, 100, ranges)) == ranges


def test_compaction_keeps_the_table_and_prunes_old_batches(spark):
    table = KeyedTable(spark, scratch_dir(spark, "t-compact"), ["k"])
    for n, v in enumerate([1, 2, 3]):
        table.upsert(spark.createDataFrame([("a", v), (f"k{n}", v)], "k string, v bigint"), n)
    table.replace_where(spark.createDataFrame([], "k string, v bigint"), F.col("k") == "k0", 3)
    before = rows_of(table.read())
    snap = table.compact()
    assert rows_of(table.read()) == before == [("a", 3), ("k1", 2), ("k2", 3)]
    table.upsert(spark.createDataFrame([("a", 9)], "k string, v bigint"), snap + 1)
    assert rows_of(table.read()) == [("a", 9), ("k1", 2), ("k2", 3)]
    read = {f.split("/batch=")[1].split("/part")[0] for f in table.read().inputFiles()}
    assert read == {f"{snap}/snapshot=true", f"{snap + 1}/snapshot=false"}


def test_compaction_beside_a_running_writer(spark, tmp_path):
    """The writer goes on with its own batch numbers; its newer rows always win."""
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"])
    rows = lambda value, keys: spark.createDataFrame([(k, value) for k in keys], "k int, v string")
    table.upsert(rows("a", range(5)), 0)
    table.upsert(rows("b", range(3)), 1)
    table.compact()
    table.upsert(rows("c", range(1, 4)), 2)
    want = {0: "b", 1: "c", 2: "c", 3: "c", 4: "a"}
    assert {r.k: r.v for r in table.read().collect()} == want
    # Rows without the mark of a complete folder, as a writer that died leaves them, are ignored.
    stale = rows("stale", range(2)).selectExpr("k", "v", "0L AS _seq", "false AS _deleted")
    for folder in ("batch=2/snapshot=true", "batch=3/snapshot=false"):
        stale.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table.path}/{folder}")
    assert {r.k: r.v for r in table.read().collect()} == want
    assert table.changes().count() == 11


def test_writers_at_the_same_time_lose_nothing(spark, tmp_path):
    """Three writers with their own batch numbers and a compaction run side by side."""
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"])
    table.upsert(spark.createDataFrame([(-1, -1)], "k int, v int"), 0)

    def write(writer: int) -> None:
        for i in range(4):
            n = 1 + 3 * i + writer
            table.upsert(spark.range(n * 10, n * 10 + 10).selectExpr("CAST(id AS int) k", f"{n} v"), n)

    def compact() -> None:
        for _ in range(4):
            table.compact()

    with ThreadPoolExecutor(4) as pool:
        for done in [pool.submit(write, w) for w in range(3)] + [pool.submit(compact)]:
            done.result()
    assert rows_of(table.read()) == [(-1, -1)] + [(n * 10 + i, n) for n in range(1, 13) for i in range(10)]
    assert table.changes().count() == 121


def test_outputs_append_to_topics_at_the_same_time(spark, tmp_path):
    topics = ["a", "b", "c"]
    messages = {t: spark.range(500).selectExpr(f"'{t}' topic", "string(id) key", "'{}' value") for t in topics}
    with ThreadPoolExecutor(3) as pool:
        for done in [pool.submit(lambda t=t: [append_to_folder(messages[t], str(tmp_path / "t"), n) for n in range(4)]) for t in topics]:
            done.result()
    landed = read_topics(spark, str(tmp_path / "t"))
    assert rows_of(landed.groupBy("topic").count()) == [(t, 2000) for t in topics]
    assert landed.select("topic", "partition", "offset").distinct().count() == 6000


def test_removed_keys_are_gone(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"])
    table.upsert(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), 0)
    for n in (1, 2):
        table.remove(spark.createDataFrame([(1,), (1,), (5,)], "k int"), n)
    assert rows_of(table.read()) == [(2, "b")]


def test_empty_first_upsert_makes_an_empty_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"])
    table.upsert(spark.createDataFrame([], "k int, v string"), 0)
    assert table.exists() and table.read().columns == ["k", "v"] and table.read().count() == 0


def test_only_strict_json_decodes(spark):
    good = '{"payload": {"id": 7, "text": "a"}}'
    # Deliberately broken copies of one record.
    broken = {"behind": good + " x", "two": good + "," + good, "quotes": good.replace('"', "'"), "cut": good[:-4],
              "closed": good + "]", "closed twice": good + "]} x", "reopened": good + '],"x":[{}', "listed": "[" + good + "]"}
    values = {"lead": "\n\t " + good, "trail": good + "\r\n", **broken}
    rows = spark.createDataFrame(list(values.items()), "name string, value string")
    found = {r.name: r.reject_reason for r in decode_records(rows).collect()}
    assert found == {"lead": None, "trail": None, **dict.fromkeys(broken, "bad_json")}


def test_text_fields_take_text_only(spark):
    # Made-up payloads; the first ones put something else where the model has a text.
    wrong = [{"text": 5}, {"text": {"a": 1}}, {"text": ["x"]}, {"lang": True}, {"user": {"name": 3}},
             {"retweeted_status": {"user": {"location": {}}}}, {"entities": {"urls": [{"url": "x"}, {"url": 1.5}]}}]
    right = [{"text": None}, {"text": 'say "text": 5'}, {"place": {"name": 5, "text": [1]}}, {"is_retweet": 1, "more": {"text": 5}}, {}]
    rows = [(i, json.dumps({"payload": {"id": i, **fields}, "schema": {"name": 1}})) for i, fields in enumerate(wrong + right)]
    decoded = decode_records(spark.createDataFrame(rows, "i int, value string")).select("i", "reject_reason", "tweet.id").collect()
    assert {r.i: (r.reject_reason, r.id) for r in decoded} == {
        i: ("bad_type", None) if i < len(wrong) else (None, i) for i in range(len(rows))
    }
