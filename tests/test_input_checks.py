"""Input that does not fit its declared schema, and results that must not
depend on the session: each case once went wrong unseen."""

from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pulsesync.functions.keys import email_key
from pulsesync.functions.timefns import sync_stamp
from pulsesync.operators.publish import send_batches
from pulsesync.operators.ranges import positioned
from pulsesync.sources.readers import Tables, read_heartbeats


@pytest.fixture()
def heartbeats(spark, sf0001):
    return Tables(spark, sf0001).heartbeats.limit(50)


def test_a_missing_or_retyped_column_is_refused(spark, heartbeats, tmp_path):
    for name, bad in {"missing": heartbeats.drop("user_id"), "retyped": heartbeats.withColumn("time", F.col("time").cast("string"))}.items():
        bad.write.parquet(f"{tmp_path}/{name}")
        with pytest.raises(ValueError, match="columns missing or of another type"):
            read_heartbeats(spark, f"{tmp_path}/{name}")


def test_a_malformed_text_row_is_refused(spark, heartbeats, tmp_path):
    heartbeats.select("id").withColumn("id", F.concat("id", F.lit("x"))).write.csv(f"{tmp_path}/csv")
    with pytest.raises(Exception, match="MALFORMED|malformed|FAILFAST"):
        read_heartbeats(spark, f"{tmp_path}/csv", fmt="csv").collect()


def test_positions_hold_with_all_columns_and_many_partitions(spark):
    rows = spark.range(200_000).select(F.xxhash64("id").cast("string").alias("id"), F.timestamp_seconds(F.pmod(F.hash("id"), F.lit(5000))).alias("created_at"), F.rand(1).alias("x"))
    ranked = positioned(rows.repartition(16)).withColumn("wanted", F.row_number().over(Window.orderBy("created_at", "id")))
    assert ranked.where("position != wanted").count() == 0


def test_stamps_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        stamps = [spark.range(1).select(sync_stamp(datetime(2025, 3, 9, 2, 30, 0, us))).first()[0] for us in (0, 120_000, 999_999)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert stamps == ["2025-03-09T02:30:00.000Z", "2025-03-09T02:30:00.120Z", "2025-03-09T02:30:00.999Z"]


def test_counts_are_sent_as_integers(spark):
    def send(records):
        assert all(type(r["fields"]["n"]) in (int, type(None)) for r in records)

    updates = spark.createDataFrame([(f"r{i}", i if i % 3 else None) for i in range(40)], "record_id string, n long")
    assert {r["status"] for r in send_batches(updates, send).collect()} == {"sent"}


def test_only_spaces_and_tabs_are_trimmed_from_emails(spark):
    frame = spark.createDataFrame([(" A@b\t",), ("a@b \n",)], "email string")
    assert [r[0] for r in frame.select(email_key("email")).collect()] == ["a@b", "a@b \n"]
