"""Streams give the batch result after a restart, with late rows and replayed batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dimloom import schemas as S
from dimloom.plans import table_jobs, users
from dimloom.sources.tables import read_table
from dimloom.streaming import signups, streams


def _land(df, path, order_by, files=3):
    df.repartitionByRange(files, order_by).write.mode("append").parquet(path)


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_user_streams_resume_and_count_late_rows(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    source = read_table(spark, tables, "app_users")
    lookup = table_jobs.rating_lookup(spark, tables)
    landing, out, counts = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "counts")
    # Newest ids land first; the second wave holds the highest ids, among them users
    # created years earlier.
    cut = source.approxQuantile("user_id", [0.7], 0.0)[0]

    def run():
        stream = streams.parquet_stream(spark, landing, source.schema, max_files_per_trigger=1)
        streams.user_dimension_stream(stream, lookup, out, str(tmp_path / "ck_dim")).awaitTermination()
        stream = streams.parquet_stream(spark, landing, source.schema, max_files_per_trigger=1)
        streams.rating_daily_counts_stream(stream, lookup, counts, str(tmp_path / "ck_counts")).awaitTermination()

    assert streams.read_running_counts(spark, counts).count() == 0
    _land(source.where(F.col("user_id") <= cut), landing, "user_id")
    run()
    assert streams.compact_running_counts(spark, counts) >= 0
    _land(source.where(F.col("user_id") > cut), landing, "user_id")
    run()
    run()
    batch = users.user_dimension(source, lookup)
    assert _rows(spark.read.parquet(out)) == _rows(batch)
    expected_counts = (batch.groupBy(F.to_date("Fecha_Creacion").alias("signup_day"),
                                     F.col("Vpc_Desarrollo_Op").alias("rating_code"))
                       .agg(F.count(F.lit(1)).alias("users")))
    assert _rows(streams.read_running_counts(spark, counts)) == _rows(expected_counts)


def test_catalog_stream_keeps_repeats(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    lines = read_table(spark, tables, "catalog_entries")
    manifest = read_table(spark, tables, "catalog_manifest")
    landing = str(tmp_path / "landing")
    lines.write.parquet(landing)
    stream = streams.parquet_stream(spark, landing, lines.schema)
    streams.catalog_conform_stream(stream, manifest, str(tmp_path / "out"), str(tmp_path / "ck"),
                                   table_jobs.LOAD_DAY).awaitTermination()
    expected = table_jobs.conformed_full(spark, tables)
    assert _rows(spark.read.parquet(str(tmp_path / "out")).select(*S.CONFORMED_COLUMNS)) == _rows(expected)


def _signups(spark, hours, path, first_id):
    rows = [(first_id + i, dt.datetime(2024, 1, 1) + dt.timedelta(hours=h, minutes=i % 60)) for i, h in enumerate(hours)]
    spark.createDataFrame(rows, "user_id long, created_at timestamp_ntz").coalesce(1).write.mode("append").parquet(path)


def test_signup_hours_are_published_once_with_late_rows_set_aside(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / x) for x in ("landing", "out", "checkpoint"))

    def run():
        stream = streams.parquet_stream(spark, landing, spark.read.parquet(landing).schema, max_files_per_trigger=1)
        signups.signups_per_hour_stream(stream, out, checkpoint, open_hours=2, settle_rows=5).awaitTermination()

    def hours(ended=False):
        rows = signups.read_signup_hours(spark, out, ended).collect()
        return {int((r.signup_hour - dt.datetime(2024, 1, 1)).total_seconds() // 3600): (r.users, r.late_users) for r in rows}

    years_ahead = 50_000
    assert hours() == {}
    # The median of the first rows is hour 4: hours 0 and 1 close, in spite of the row years ahead.
    _signups(spark, [0, 0, 1, 4, 4, 4, 5, years_ahead], landing, 0)
    run()
    assert hours() == {0: (2, 0), 1: (1, 0)}
    # Too few rows to close more; the one of hour 1 is late, that of hour 3 isn't.
    _signups(spark, [1, 3, 5], landing, 100)
    run()
    assert hours() == {0: (2, 0), 1: (2, 1)}
    _signups(spark, [9] * 6 + [-30], landing, 200)
    run()
    run()
    assert hours() == {0: (2, 0), 1: (2, 1), 3: (1, 0), 4: (3, 0), 5: (2, 0), -30: (1, 1)}
    assert hours(ended=True) == {**hours(), 9: (6, 0), years_ahead: (1, 0)}


def test_signup_hours_survive_a_batch_run_twice(spark, tmp_path):
    """A run that stopped after writing a batch but before recording it runs the batch again."""
    landing, out, checkpoint = (str(tmp_path / x) for x in ("landing", "out", "checkpoint"))

    def run():
        stream = streams.parquet_stream(spark, landing, spark.read.parquet(landing).schema)
        signups.signups_per_hour_stream(stream, out, checkpoint, open_hours=1, settle_rows=2).awaitTermination()
        return _rows(signups.read_signup_hours(spark, out, ended=True))

    _signups(spark, [0, 5, 5], landing, 0)
    run()
    _signups(spark, [0, 5, 8, 8, 8, 8], landing, 100)
    once = run()
    for record in (tmp_path / "checkpoint" / "commits").glob("*1*"):
        record.unlink()
    assert run() == once
