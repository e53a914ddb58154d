"""Command line: ``python -m heatwave <job> ...``.

Jobs:

* ``wordcount INPUT_DIR OUTPUT_DIR`` - count words in a folder of text files
  and write ``(word,count)`` lines to a new folder (the default job).
* ``upsert FEED_DIR TABLES_DIR CHECKPOINT`` - stream feed files into the
  newer-wins city table (``cascade`` adds the hot table).
* ``archive FEED_DIR ARCHIVE_DIR CHECKPOINT`` - archive parsed readings to
  Parquet partitioned by city.
* ``alerts FEED_DIR ALERTS_DIR CHECKPOINT`` - follow heat alerts per city.
* ``windows ARCHIVE_DIR COUNTS_DIR CHECKPOINT`` - count a stream of archived readings in
  watermarked sliding windows.
* ``hotcities CSV_DIR OUTPUT_DIR CHECKPOINT`` - stream city-temperature CSV files to CSV
  files of the cities above 35.
* ``report CSV_GLOB`` - describe and count headerless CSV files and run ``--sql`` over them
  (view ``global_temp.sheet``, columns ``_c0`` to ``_c8``).

Streams run with one-second micro-batches until stopped; ``--drain`` stops
once the files present at start are processed.
"""

from __future__ import annotations

import argparse

from heatwave.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="heatwave")
    parser.add_argument("job", choices=["wordcount", "upsert", "cascade", "archive", "alerts", "windows", "hotcities", "report"])
    parser.add_argument("paths", nargs="+")
    parser.add_argument("--master", default=None)
    parser.add_argument("--drain", action="store_true")
    parser.add_argument("--parent", help="initial parent table (Parquet)")
    parser.add_argument("--child", help="initial hot table (Parquet)")
    parser.add_argument("--sql", default="SELECT * FROM global_temp.sheet", help="statement of the report")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)

    if args.job == "wordcount":
        from heatwave.plans.text import text_word_count_job

        text_word_count_job(spark, args.paths[0], args.paths[1])
        return

    if args.job == "report":
        from heatwave.plans.sheets import sql_report
        from heatwave.sources.files import csv_folder

        sql_report(csv_folder(spark, args.paths[0], 9).drop("file_name"), "sheet", args.sql)
        return

    from heatwave.sources.files import stream_csv_files
    from heatwave.streaming import alerts, drops
    from heatwave.streaming import feed as jobs
    from heatwave.streaming.sinks import KeyedTables

    trigger = {"availableNow": True} if args.drain else jobs.ONE_SECOND
    feed_dir, out_dir, checkpoint = args.paths[:3]
    if args.job == "windows":
        stream = spark.readStream.schema(jobs.ARCHIVE_READ_SCHEMA).parquet(feed_dir)
        jobs.start_window_count(stream, out_dir, checkpoint, trigger).awaitTermination()
        return
    if args.job == "hotcities":
        drops.start_hot_city_csv(stream_csv_files(spark, feed_dir), out_dir, checkpoint, trigger).awaitTermination()
        return
    stream = jobs.feed_stream(spark, feed_dir)
    if args.job == "alerts":
        query = alerts.start_hot_alerts(stream, out_dir, checkpoint, trigger)
    elif args.job == "archive":
        query = jobs.start_archive(stream, out_dir, checkpoint, trigger if args.drain else jobs.ONE_MINUTE)
    else:
        empty = spark.createDataFrame([], "city STRING, date TIMESTAMP, temperature INT")
        initial = {"parent": spark.read.parquet(args.parent) if args.parent else empty}
        if args.job == "cascade":
            initial["child"] = spark.read.parquet(args.child) if args.child else empty
        tables = KeyedTables(spark, out_dir, initial)
        query = jobs.start_keyed_merge(stream, tables, args.job, checkpoint, trigger, quarantine_dir=f"{out_dir}/_quarantine")
    query.awaitTermination()


if __name__ == "__main__":
    main()
