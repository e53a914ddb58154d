"""CSV-drop queries against a plain-Python reading of the same lines at sf0.01."""

import csv
import datetime as dt
import math
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from heatwave.plans import sheets

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
INTEGER = re.compile(r"[+-]?[0-9]+")


def lines_of(data_dir, table):
    t = pq.read_table(os.path.join(data_dir, "sf0.01", f"{table}.parquet")).to_pydict()
    return list(zip(t["file_name"], t["line_no"], t["line"]))


def csv_row(line, n):
    fields = next(csv.reader([line]))
    fields = [None if f == "" else f for f in fields][:n]
    return tuple(fields + [None] * (n - len(fields)))


def number(text):
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if DECIMAL.fullmatch(t) else None


@pytest.fixture(scope="module")
def grades(data_dir):
    return [csv_row(line, 9) for _, _, line in lines_of(data_dir, "grade_lines") if line != ""]


def test_grade_table(spark, data_dir, grades):
    got = Counter(tuple(r) for r in sheets.grade_table(spark, os.path.join(data_dir, "sf0.01")).collect())
    assert got == Counter(grades)
    assert sheets.csv_row_count(spark, os.path.join(data_dir, "sf0.01")).first().n == len(grades)


def test_grade_sql_reports(spark, data_dir, grades):
    root = os.path.join(data_dir, "sf0.01")
    want_names = Counter(r[1] for r in grades if number(r[8]) is not None and number(r[8]) > 10)
    assert Counter(r._c1 for r in sheets.grades_numeric_filter(spark, root).collect()) == want_names

    by_program = defaultdict(list)
    for r in grades:
        by_program[r[2]].append(number(r[8]))
    want = {}
    for p, vals in by_program.items():
        nums = [v for v in vals if v is not None]
        want[p] = (len(vals), len(nums), round(sum(nums) / len(nums), 9) if nums else None)
    got = {r.program: (r.n, r.totals, None if r.avg_total is None else round(r.avg_total, 9))
           for r in sheets.grades_by_program(spark, root).collect()}
    assert got == want

    best = defaultdict(list)
    for r in grades:
        if r[0] is not None:
            best[r[0]].append(number(r[8]))
    want_best = {k: (len(v), max((x for x in v if x is not None), default=None)) for k, v in best.items()}
    got_best = {r.student_no: (r.n, r.best_total) for r in sheets.student_best_total(spark, root).collect()}
    assert got_best == want_best


def parse_time(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text.replace("T", " "), "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def test_timed_values(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = [csv_row(line, 2) for _, _, line in lines_of(data_dir, "timed_value_lines") if line != ""]
    want = Counter()
    for c0, c1 in rows:
        t = parse_time(c0)
        want[(c0, c1, None if t is None else int(t.timestamp()))] += 1
    got = Counter((r._c0, r._c1, r.epoch_seconds) for r in sheets.timed_value_table(spark, root).collect())
    assert got == want
    nums = [number(c1) for _, c1 in rows if number(c1) is not None]
    avg = sheets.timed_value_average(spark, root).first().avg_value
    assert math.isclose(avg, sum(nums) / len(nums), rel_tol=1e-12)
    hourly = defaultdict(list)
    for c0, c1 in rows:
        t = parse_time(c0)
        if t is not None:
            hourly[t.replace(minute=0, second=0)].append(number(c1))
    got_hourly = {r.hour.replace(tzinfo=dt.timezone.utc): (r.n, r["values"]) for r in
                  sheets.timed_value_hourly_average(spark, root).collect()}
    assert got_hourly == {h: (len(v), sum(x is not None for x in v)) for h, v in hourly.items()}


def test_city_temps_and_rejects(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    lines = [(f, n, line) for f, n, line in lines_of(data_dir, "city_temp_lines") if line != ""]
    typed = []
    for f, n, line in lines:
        city, temp = csv_row(line, 2)
        value = int(temp) if temp is not None and INTEGER.fullmatch(temp) and abs(int(temp)) < 2**31 else None
        typed.append((f, n, line, city, value))
    got = Counter((r.city, r.temperature) for r in sheets.city_temp_csv_read(spark, root).collect())
    assert got == Counter((c, v) for _, _, _, c, v in typed)
    rejects = Counter((r.file_name, r.line_no, r.line) for r in sheets.city_temp_csv_rejects(spark, root).collect())
    assert rejects == Counter((f, n, line) for f, n, line, _, v in typed if v is None)


def test_grade_book(spark, data_dir):
    first = {}
    for name, no, line in sorted(lines_of(data_dir, "grade_lines")):
        if line != "" and ((row := csv_row(line, 9))[0] or "").lower() != "student_no":
            first.setdefault((name, row), no)
    want = Counter()
    for (name, row), no in first.items():
        scores, total = [number(x) for x in row[3:8]], number(row[8])
        restored = total is None and None not in scores
        want[(name, no, *row[:3], *scores, sum(scores) if restored else total, restored)] += 1
    found = sheets.grade_book(spark, os.path.join(data_dir, "sf0.01"))
    assert Counter(map(tuple, found.collect())) == want and any(x[-1] for x in want)
