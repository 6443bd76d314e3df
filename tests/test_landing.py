"""Landed-line parsing against Python's csv module on lines built here."""

from __future__ import annotations

import csv

import pytest

from shoplake.schema import EVENT_COLUMNS
from shoplake.sources import landing

HEADER = ",".join(EVENT_COLUMNS)
REORDERED = ",".join(reversed(EVENT_COLUMNS))
# Made-up landed files: a BOM, carriage returns, quoted brands with commas
# and quotes, short and long lines, bad numbers, and a header-only file.
FILES = {
    "landing/a.csv": ["﻿" + HEADER,
                      "2024-04-01 00:00:01 UTC,view,1,2000000000000000001,x.y,acme,1.50,7,s1",
                      '2024-04-01 00:00:02 UTC,cart,1,2,,"alpha, beta co",2.00,7,s1\r',
                      '2024-04-01 00:00:03 UTC,view,1,2,,"say ""hi""",,,',
                      "2024-04-01 00:00:04 UTC,view,1,2,c,d,3.00,7",
                      "2024-04-01 00:00:05 UTC,view,1,2,c,d,3.00,7,s1,extra",
                      "2024-04-01 00:00:06 UTC,view,one,2,c,d,3.00,7,s1",
                      "bad time,VIEW ,5,6,c, d ,1e1,8,s2"],
    "landing/b.csv": [REORDERED, "s9,8,4.25,b,c.d,3,9,purchase,2024-04-02 10:00:00"],
    "landing/c.csv": [HEADER],
}


def lines_frame(spark, files):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no long, line string")


def brute_force(files):
    good, bad = {}, set()
    numeric = {"product_id": int, "category_id": int, "user_id": int, "price": float}
    for name, lines in files.items():
        header = next(csv.reader([lines[0].lstrip("﻿").rstrip("\r")]))
        for no, line in enumerate(lines[1:], start=1):
            values = next(csv.reader([line.rstrip("\r")]), [])
            if len(values) != len(header):
                bad.add((name, no))
                continue
            row = {}
            ok = True
            for c in EVENT_COLUMNS:
                v = values[header.index(c)] or None
                if v is not None and c in numeric:
                    try:
                        v = numeric[c](v)
                    except ValueError:
                        ok = False
                row[c] = v
            if ok:
                good[(name, no)] = tuple(row[c] for c in EVENT_COLUMNS)
            else:
                bad.add((name, no))
    return good, bad


def test_lines_bind_by_header_and_bad_lines_are_quarantined(spark):
    events, quarantine = landing.bind_lines(lines_frame(spark, FILES))
    got = {(r["source_file"], r["line_no"]): tuple(r[c] for c in EVENT_COLUMNS)
           for r in events.collect()}
    good, bad = brute_force(FILES)
    assert got == good
    assert {(r["source_file"], r["line_no"]) for r in quarantine.collect()} == bad


def test_file_report(spark):
    rows = {r["source_file"]: r for r in landing.file_report(lines_frame(spark, FILES)).collect()}
    assert (rows["landing/a.csv"]["header_ok"], rows["landing/a.csv"]["reordered"]) == (True, False)
    assert (rows["landing/a.csv"]["data_lines"], rows["landing/a.csv"]["bad_lines"]) == (7, 2)
    assert (rows["landing/b.csv"]["header_ok"], rows["landing/b.csv"]["reordered"]) == (True, True)
    assert (rows["landing/c.csv"]["data_lines"], rows["landing/c.csv"]["bad_lines"]) == (0, 0)


def test_incomplete_header_fails(spark):
    files = {"landing/x.csv": ["event_time,event_type", "2024-04-01 00:00:00,view"]}
    with pytest.raises(ValueError, match="incomplete headers"):
        landing.bind_lines(lines_frame(spark, files))
    report = landing.file_report(lines_frame(spark, files)).first()
    assert report["header_ok"] is False and report["bad_lines"] == 0


def test_stray_quotes_long_fields_and_files_without_header(spark):
    long = "x" * 50_000
    # Made-up lines: quotes inside plain text, a very long field, an empty last line.
    files = {"landing/q.csv": [HEADER, 'now,view,1,2,c,tv 17" wide,1.0,7,s"1',
                               f'now,view,1,2,c,"{long}",1.0,7,s', ""]}
    lines = lines_frame(spark, files).unionByName(spark.createDataFrame(
        [("landing/none.csv", 3, "now,view,1,2,c,d,1.0,7,s")], "source_file string, line_no long, line string"))
    events, quarantine = landing.bind_lines(lines)
    assert [(r["brand"], r["user_session"]) for r in events.orderBy("line_no").collect()] == [
        ('tv 17" wide', 's"1'), (long, "s")]
    assert {(r["source_file"], r["line_no"], r["reason"]) for r in quarantine.collect()} == {
        ("landing/q.csv", 3, "field_count"), ("landing/none.csv", 3, "no_header")}
