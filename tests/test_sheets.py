"""CSV drops: grade sheets, timed values and city temperatures on hand-made lines."""

import datetime as dt
import glob

from heatwave.operators import sheets
from heatwave.plans import sheets as sheet_plans


def lines_of(spark, lines):
    rows = [(i + 1, "drop/a.csv", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id BIGINT, file_name STRING, line_no INT, line STRING")


def test_grades_csv_rules(spark):
    # Made-up student rows for the test.
    lines = [
        "student_no,name,program,hw1,hw2,hw3,hw4,exam,total",
        'S1,"Last, First",EE,1,2,3,4,30, 49.5 ',
        "S2,Plain Name,CS,,,,,abs,n/a",
        "",
        "S3,Short,EE,1,2,3",
        "S4,Long,EE,1,2,3,4,5,6,7",
    ]
    rows = sheets.grades(lines_of(spark, lines)).collect()
    assert len(rows) == 5
    assert rows[1]._c1 == "Last, First" and rows[1]._c8 == " 49.5 "
    assert rows[2]._c3 is None and rows[2]._c8 == "n/a"
    assert rows[3]._c6 is None and rows[3]._c8 is None
    assert rows[4]._c8 == "6"


def test_numeric_filter_and_program_summary(spark, work_dir):
    lines = ["student_no,name,program,a,b,c,d,e,total", "S1,A,EE,,,,,,49.5", "S2,B,EE,,,,,,n/a",
             "S3,C,CS,,,,,,9", "S3,C,CS,,,,,, 12 "]
    table = sheets.grades(lines_of(spark, lines))
    table.createOrReplaceTempView(sheet_plans.GRADES_VIEW)
    names = sorted(r._c1 for r in spark.sql(sheet_plans.GRADES_NUMERIC_FILTER_SQL).collect())
    assert names == ["A", "C"]
    by_program = {r.program: (r.n, r.totals, r.avg_total) for r in spark.sql(sheet_plans.GRADES_BY_PROGRAM_SQL).collect()}
    assert by_program["EE"] == (2, 1, 49.5)
    assert by_program["CS"] == (2, 2, 10.5)
    assert by_program["program"] == (1, 0, None)
    best = {r.student_no: (r.n, r.best_total) for r in spark.sql(sheet_plans.STUDENT_BEST_TOTAL_SQL).collect()}
    assert best["S3"] == (2, 12.0)
    assert best["student_no"] == (1, None)


def test_timed_value_average_example(spark):
    lines = ["2024-01-01 10:00:00,1", "2024-01-01 10:00:00,x", "2024-01-01T10:30:00,2.5", "bad,7", "", "2024-01-01 11:00:00,1.2.3"]
    table = sheets.timed_values(lines_of(spark, lines))
    table.createOrReplaceGlobalTempView(sheet_plans.TIMED_VALUES_VIEW)
    rows = table.collect()
    assert len(rows) == 5
    assert rows[2].time_stamp is not None and rows[3].time_stamp is None
    assert rows[0].epoch_seconds == int(dt.datetime(2024, 1, 1, 10, tzinfo=dt.timezone.utc).timestamp())
    avg = spark.sql(sheet_plans.TIMED_VALUE_AVERAGE_SQL).first().avg_value
    # 1, x, 2.5, 7 (bad time but numeric value), 1.2.3 -> mean of 1, 2.5, 7
    assert abs(avg - (1 + 2.5 + 7) / 3) < 1e-9
    hourly = {r.hour.hour: (r.n, r["values"], r.avg_value) for r in spark.sql(sheet_plans.TIMED_VALUE_HOURLY_SQL).collect()}
    assert hourly[10] == (3, 2, 1.75)
    assert hourly[11] == (1, 0, None)


def test_city_temp_read_and_rejects(spark):
    lines = ["city,temperature", "Oslo,41", "Rome, 41", "Riga,+38", "Baku,36.0", "Lima;40", '"Falywick, North",44',
             "", "Oslo,41", ",50", "Kiev,41,extra", "  ,12"]
    typed = sheets.city_temps(lines_of(spark, lines)).collect()
    assert [(r.city, r.temperature) for r in typed] == [
        ("city", None), ("Oslo", 41), ("Rome", None), ("Riga", 38), ("Baku", None), ("Lima;40", None),
        ("Falywick, North", 44), ("Oslo", 41), (None, 50), ("Kiev", 41), ("  ", 12),
    ]
    rejects = [r.line for r in sheets.city_temp_rejects(lines_of(spark, lines)).collect()]
    assert rejects == ["city,temperature", "Rome, 41", "Baku,36.0", "Lima;40"]


def test_export_refuses_overlap(spark, work_dir):
    table = sheets.timed_values(lines_of(spark, ["2024-01-01 10:00:00,1"]))
    try:
        sheet_plans.export_timed_values(table, f"{work_dir}/in/out", inputs=[f"{work_dir}/in"])
    except ValueError:
        pass
    else:
        raise AssertionError("overlapping output accepted")
    sheet_plans.export_timed_values(table, f"{work_dir}/out", inputs=[f"{work_dir}/in"])
    parts = glob.glob(f"{work_dir}/out/part-*")
    assert len(parts) == 1
    assert open(parts[0]).read().strip() == "2024-01-01 10:00:00,1,2024-01-01 10:00:00,1704103200"


def test_export_refuses_a_folder_that_its_input_pattern_covers(spark, work_dir):
    import pytest

    from heatwave.plans.sheets import export_timed_values

    with pytest.raises(ValueError):
        export_timed_values(spark.range(1).toDF("x"), f"{work_dir}/in/out", inputs=[f"{work_dir}/in/*.csv"])


def write_files(folder, texts):
    import os

    for name, text in texts.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", encoding="utf-8") as fh:
            fh.write(text)


def test_drop_audit_counts_rows_of_each_file(spark, work_dir):
    # Made-up drops: headers, quoted commas, blanks and unreadable numbers.
    write_files(f"{work_dir}/drops", {
        "citytemp/a 1.csv": 'city,temperature\nOslo,41\n"Bay, North",40\n\n   \nRome,4,1\nRiga\n',
        "citytemp/empty.csv": "\n\n", "citytemp/note.txt": "not a drop\n",
        "timed/b.csv": "2024-01-01 10:00:00,1.5\n2024-01-01T10:00:00, 2\nlater,3\n2024-01-01 10:00:00,n/a,x\n",
        "grades/g.csv": 'S1,"Last, First",EE,1,2,3,4,30,49.5\nS2,Name,CS,1,2,3,4,30,n/a,more\n'})
    found = sheet_plans.csv_drop_audit(spark, {
        "city_temp_lines": f"{work_dir}/drops/citytemp/*.csv", "timed_value_lines": f"{work_dir}/drops/timed/*.csv",
        "grade_lines": f"{work_dir}/drops/grades"})
    assert sorted(map(tuple, found.collect())) == [
        ("city_temp_lines", "a 1.csv", 6, 2, 1, 3), ("city_temp_lines", "empty.csv", 0, 0, 0, 0),
        ("grade_lines", "g.csv", 2, 0, 1, 1), ("timed_value_lines", "b.csv", 4, 0, 1, 2)]


def test_timed_value_files_are_exported_once(spark, work_dir):
    write_files(f"{work_dir}/in", {"x/a.csv": "2024-01-01 10:00:00,1\n", "y/b.csv": 'bad,"2"\n\n', "y/c.txt": "9,9\n"})
    found = sheet_plans.timed_values_export(spark, f"{work_dir}/in/*/*.csv", f"{work_dir}/exported")
    assert found.columns == ["_c0", "_c1", "time_stamp", "epoch_seconds"]
    assert sorted((r._c0, r._c1, r.epoch_seconds) for r in found.collect()) == [("2024-01-01 10:00:00", "1", 1704103200), ("bad", "2", None)]
    assert spark.read.text(f"{work_dir}/exported").count() == 2
