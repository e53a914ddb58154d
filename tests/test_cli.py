"""The command-line word count: a folder of text files in, (word,count) lines out."""

import os

import pytest

from heatwave.__main__ import main


def test_wordcount_command(spark, work_dir):
    src = f"{work_dir}/in"
    os.makedirs(f"{src}/sub")
    with open(f"{src}/one.txt", "w", encoding="utf-8") as fh:
        fh.write("a b a\n\n  \nb, c\n")
    with open(f"{src}/sub/two.txt", "w", encoding="utf-8") as fh:
        fh.write("a\tb a\n")
    main(["wordcount", src, f"{work_dir}/out"])
    got = sorted(r.value for r in spark.read.text(f"{work_dir}/out").collect())
    assert got == sorted(["(a,3)", "(b,1)", "(,1)", "(b,,1)", "(c,1)", "(a\tb,1)"])
    with pytest.raises(Exception, match="already exists"):
        main(["wordcount", src, f"{work_dir}/out"])


def test_feed_and_csv_commands(spark, work_dir, capsys):
    from heatwave.streaming import alerts
    from tests.test_streams import made_up_feed, write_feed_files

    write_feed_files(spark, f"{work_dir}/feed", made_up_feed(n=60), 2)
    main(["archive", f"{work_dir}/feed", f"{work_dir}/archive", f"{work_dir}/c1", "--drain"])
    main(["windows", f"{work_dir}/archive", f"{work_dir}/counts", f"{work_dir}/c2", "--drain"])
    assert spark.read.parquet(f"{work_dir}/counts").where("n > 1").count() > 0
    main(["alerts", f"{work_dir}/feed", f"{work_dir}/alerts", f"{work_dir}/c3", "--drain"])
    assert alerts.read_alerts(spark, f"{work_dir}/alerts").count() > 0
    os.makedirs(f"{work_dir}/csv")
    with open(f"{work_dir}/csv/a.csv", "w", encoding="utf-8") as fh:
        fh.write("Oslo,41\nRome,20\n")
    main(["hotcities", f"{work_dir}/csv", f"{work_dir}/hot", f"{work_dir}/c4", "--drain"])
    assert [r.value for r in spark.read.text(f"{work_dir}/hot").collect()] == ["Oslo"]
    main(["report", f"{work_dir}/csv/*.csv", "--sql", "SELECT _c0 FROM global_temp.sheet WHERE _c1 < 30"])
    printed = capsys.readouterr().out
    assert "rows: 2" in printed and "Rome" in printed and "Oslo" not in printed.split("rows: 2")[1]
