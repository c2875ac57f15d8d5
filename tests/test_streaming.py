"""The streaming jobs equal their batch results across files, restarts and late rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from murmuration.plans.sentiment import job_detail_rows, lexicon_scorer, gazetteer_detector
from murmuration.plans.words import tracked_word_counts, word_counts_daily
from murmuration.session import scratch_dir
from murmuration.sources.feed import read_feed, read_feed_stream
from murmuration.streaming import jobs as J

DETAIL = ["topic", "partition", "offset", "Positive", "Negative", "Neutral", "Mixed", "overallSentiment",
          "tweetText", "tweetID", "userFollowers", "userID", "date"]


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def land(spark, tables_dir, folder, cut_days):
    """Land the feed as one file per broker-time slice, in arrival order."""
    feed = read_feed(spark, tables_dir)
    bounds = [None, *cut_days, None]
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = feed
        if lo:
            part = part.filter(F.col("timestamp") >= F.lit(lo).cast("timestamp"))
        if hi:
            part = part.filter(F.col("timestamp") < F.lit(hi).cast("timestamp"))
        part.coalesce(1).write.parquet(f"{folder}/slice={i:02d}")


def test_word_counts_stream_equals_batch_across_restarts(spark, sf001):
    root = scratch_dir(spark, "t-stream")
    land(spark, sf001, f"{root}/landing", ["2020-09-10", "2020-09-20"])
    for _ in range(2):
        # Two runs over the same files: the second resumes and adds nothing.
        feed = read_feed_stream(spark, f"{root}/landing/*", "*.parquet", max_files_per_trigger=1)
        table = J.run_word_count_job(spark, feed, f"{root}/job", terms=None)
        assert rows_of(table.read().select("date", "word", "count")) == rows_of(word_counts_daily(spark, sf001))
    # Emitted counts strictly increase per key, batch after batch.
    log = table.changes().groupBy("date", "word").agg(
        F.sort_array(F.collect_list(F.struct("batch", "count"))).alias("v"))
    for r in log.collect():
        counts = [x["count"] for x in r.v]
        assert counts == sorted(set(counts))


def test_tracked_job_equals_batch(spark, sf001):
    root = scratch_dir(spark, "t-tracked")
    table = J.run_word_count_job(spark, read_feed_stream(spark, sf001, "tweet_feed.parquet"), root)
    assert rows_of(table.read().select("date", "word", "count")) == rows_of(tracked_word_counts(spark, sf001))
    rejects = J.rejects_table(spark, root)
    assert rejects.count() == 16


def test_sentiment_fanout_outputs_agree(spark, sf001):
    root = scratch_dir(spark, "t-fanout")
    tables = J.run_sentiment_entity_job(
        spark, read_feed_stream(spark, sf001, "tweet_feed.parquet"), root,
        lexicon_scorer(spark, sf001), gazetteer_detector(spark, sf001), n=1,
    )
    detail = tables["detail"].read().select(*DETAIL)
    assert rows_of(detail) == rows_of(job_detail_rows(spark, sf001, n=1).select(*DETAIL))
    entities = tables["entities"].read()
    joined = entities.join(detail, ["topic", "partition", "offset"], "left_anti")
    assert joined.count() == 0
    counts = tables["label_counts"].read()
    dated = detail.filter(F.col("date").isNotNull()).count()
    assert counts.agg(F.sum("count")).first()[0] == dated


def test_stream_label_counts_equal_batch(spark, sf001):
    from murmuration.plans.sentiment import sentiment_counts_hourly

    root = scratch_dir(spark, "t-labels")
    tables = J.run_sentiment_entity_job(
        spark, read_feed_stream(spark, sf001, "tweet_feed.parquet"), root,
        lexicon_scorer(spark, sf001), gazetteer_detector(spark, sf001), n=10, terms=None,
    )
    got = tables["label_counts"].read().select("date", "overallSentiment", "count")
    assert rows_of(got) == rows_of(sentiment_counts_hourly(spark, sf001, n=10))


def test_a_feed_of_part_files_streams_like_one_file(spark, sf0001):
    from murmuration.streaming.feed_jobs import feed_stream

    folder = scratch_dir(spark, "part-files")
    read_feed(spark, sf0001).repartition(3).write.parquet(f"{folder}/tweet_feed.parquet")
    counts = []
    for tables in (sf0001, folder):
        out = scratch_dir(spark, "streamed")
        query = feed_stream(spark, tables).writeStream.format("parquet").option("path", f"{out}/rows").option("checkpointLocation", f"{out}/state")
        query.trigger(availableNow=True).start().awaitTermination()
        counts.append(spark.read.parquet(f"{out}/rows").count())
    assert counts[0] == counts[1] == read_feed(spark, sf0001).count()


def test_filters_run_before_positions_are_deduplicated(spark, sf0001):
    from murmuration.sources.feed import dedupe_positions

    rows = dedupe_positions(read_feed(spark, sf0001).select("topic", "partition", "offset", F.length("value").alias("n"))).filter("n > 900")
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Filter")


def test_published_topics_load_into_tables_equal_to_the_jobs_own(spark, sf0001):
    from murmuration.sinks import topics as T
    from murmuration.streaming.feed_jobs import feed_stream, load_topics
    from murmuration.streaming.routing import routed_counts

    root = scratch_dir(spark, "topics")
    feed, topics = feed_stream(spark, sf0001), f"{root}/topics"
    words = J.run_word_count_job(spark, feed, root, topics_dir=topics)
    tables = J.run_sentiment_entity_job(spark, feed, root, lexicon_scorer(spark, sf0001), gazetteer_detector(spark, sf0001),
                                        n=1, topics_dir=topics)
    own = {T.WORD_COUNT_TOPIC: words, T.DETAIL_TOPIC: tables["detail"], T.ENTITY_TOPIC: tables["entities"],
           T.LABEL_COUNT_TOPIC: tables["label_counts"]}
    for run in ("first", "again"):  # the second run loads every message once more
        load_topics(spark, topics, f"{root}/loaded", f"{root}/{run}")
        for topic, table in own.items():
            want = table.read()
            got = T.read_loaded(spark, f"{root}/loaded/{T.table_name(topic)}", T.TABLE_KEYS[topic])
            assert want.count() > 0
            assert sorted(map(str, got.select(*want.columns).collect())) == sorted(map(str, want.collect()))
    silent = routed_counts(spark, f"{root}/nothing").collect()
    assert {(r.topic, r.messages) for r in silent} == {(t, 0) for t in T.OUTPUT_TOPICS}


def test_word_reports_read_the_counts_a_job_keeps(spark, sf0001):
    from murmuration.plans.words import top_words_per_day, top_words_report

    feed = read_feed_stream(spark, sf0001, "tweet_feed.parquet")
    table = J.run_word_count_job(spark, feed, scratch_dir(spark, "kept"), dedupe_horizon="60 days")
    for report in (top_words_report, top_words_per_day):
        stored = report(spark, sf0001, stored_counts=table.read())
        assert not any("tweet_feed" in f for f in stored.inputFiles())
        assert rows_of(stored) == rows_of(report(spark, sf0001))


def test_a_job_runs_until_stopped_and_resumes(spark, sf0001):
    from murmuration.streaming.running import BatchCounts

    root = scratch_dir(spark, "t-running")
    land(spark, sf0001, f"{root}/all", ["2020-09-15"])
    landing = f"{root}/landing"
    slices = [spark.read.parquet(f"{root}/all/slice={i:02d}") for i in range(2)]
    reports = []
    counts = BatchCounts(lambda run, batch, found: reports.append(found))
    spark.streams.addListener(counts)
    try:
        for rows in slices:
            rows.write.mode("append").parquet(landing)
            want = spark.read.parquet(landing).select("topic", "partition", "offset").distinct().count()
            with J.start_word_count_job(spark, read_feed_stream(spark, landing), f"{root}/job", terms=None, interval="1 second") as job:
                assert job.active() and not job.wait(1)
                for _ in range(120):
                    seen = spark.read.schema("topic string").parquet(f"{root}/job/stages/decoded").count()
                    if seen == want and sum(r.get("records", 0) for r in reports) and not job.wait(3):
                        break
                    job.wait(0.5)
            assert not job.active() and not job.failures()
            assert reports  # counts arrived during the run
    finally:
        spark.streams.removeListener(counts)
    # What a stop cut off is done by the next run; nothing is lost or counted twice.
    table = J.run_word_count_job(spark, read_feed_stream(spark, landing), f"{root}/job", terms=None)
    assert rows_of(table.read().select("date", "word", "count")) == rows_of(word_counts_daily(spark, sf0001))


def test_a_failing_query_ends_the_job_with_its_reason(spark, sf0001):
    from murmuration.operators.entities import gazetteer_detector as detector

    def broken(tweets):
        return tweets.withColumns({c: F.raise_error(F.lit("no scores today")).cast("double") for c in ("Positive", "Negative", "Neutral", "Mixed")}).withColumn("overallSentiment", F.lit("NEUTRAL"))

    job = J.start_sentiment_entity_job(spark, read_feed_stream(spark, sf0001, "tweet_feed.parquet"), scratch_dir(spark, "t-fail"),
                                       broken, detector([]), n=1, terms=None, interval="1 second")
    with pytest.raises(RuntimeError, match="scored: .*no scores today"):
        job.wait(120)
    assert not any(q.isActive for q in job.queries.values())


def test_latest_delivers_what_lands_between_two_runs_once(spark, sf0001):
    from murmuration.streaming.feed_jobs import read_tweet_stream

    folder = scratch_dir(spark, "t-latest")
    feed = read_feed(spark, sf0001).dropDuplicates(["topic", "partition", "offset"])
    path = f"{folder}/tables/tweet_feed.parquet"
    feed.write.parquet(path)
    run = lambda: read_tweet_stream(spark, f"{folder}/tables", "latest", f"{folder}/job")
    assert run().count() == 0
    for n in (1, 2):
        feed.limit(5).withColumn("offset", F.col("offset") + n * 10**9).write.mode("append").parquet(path)
        for _ in range(2):
            assert run().count() == 5 * n


def test_batch_metrics_arrive_while_the_job_runs(spark, sf001):
    from murmuration.plans.tweets import quarantine_bad_records, source_tracked_terms
    from murmuration.streaming.feed_jobs import batch_metrics

    reports = []
    row = batch_metrics(spark, sf001, lambda run, batch, counts: reports.append(counts)).first()
    feed = read_feed(spark, sf001)
    words = tracked_word_counts(spark, sf001).agg(F.sum("count")).first()[0]
    assert tuple(row) == (feed.count(), feed.select("topic", "partition", "offset").distinct().count(),
                          quarantine_bad_records(spark, sf001).count(), source_tracked_terms(spark, sf001).count(), words)
    assert sum(r.get("words", 0) for r in reports) == words


def test_backfill_replaces_its_days_only_and_sets_rejects_aside(spark, sf0001):
    from murmuration.plans.tweets import quarantine_bad_records
    from murmuration.streaming.feed_jobs import backfill_word_counts

    root = scratch_dir(spark, "t-backfill")
    want = rows_of(tracked_word_counts(spark, sf0001))
    days = ("2020-09-10", "2020-09-20")
    stale = spark.createDataFrame([("2020-09-09", "kept", 7), ("2020-09-12", "gone", 7)], "date string, word string, count long")
    table = J.KeyedTable(spark, f"{root}/tables/word_counts", ["date", "word"])
    table.upsert(stale, 0)
    for _ in range(2):
        assert rows_of(backfill_word_counts(spark, sf0001, *days, root=root)) == [r for r in want if days[0] <= r[0] <= days[1]]
        assert rows_of(table.read().filter("date < '2020-09-10'")) == [("2020-09-09", "kept", 7)]
    columns = ["topic", "partition", "offset", "value", "reason"]
    as_text = lambda df: sorted(str(tuple(r)) for r in df.select(*columns).collect())
    assert as_text(J.rejects_table(spark, root)) == as_text(quarantine_bad_records(spark, sf0001))
