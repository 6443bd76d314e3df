"""Reports over landed CSV lines: typed rows, quarantine and file checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.plans.common import LANDING, table
from shoplake.schema import EVENT_COLUMNS
from shoplake.sources import landing


def landing_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Typed event rows of all landed files (bad lines set aside)."""
    events, _ = landing.bind_lines(table(spark, root, LANDING))
    return events


def landing_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines that cannot become event rows, with file, line and reason."""
    _, quarantine = landing.bind_lines(table(spark, root, LANDING))
    return quarantine


def landing_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Header check, column order and good/bad line counts per landed file."""
    return landing.file_report(table(spark, root, LANDING))


_CANONICAL = "[" + ", ".join(f"'{c}'" for c in EVENT_COLUMNS) + "]"

# Cleaned lines with their field count and quote-resolved field values.
LANDING_FIELDS_SQL = """
l AS (
  SELECT source_file, line_no,
         CASE WHEN line_no = 0
              THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^' || chr(65279), '')
              ELSE regexp_replace(line, '\\r$', '') END AS text
  FROM landing_lines),
f AS (
  SELECT source_file, line_no, text,
         len(string_split(regexp_replace(text, '"([^"]|"")*"', '', 'g'), ',')) AS n,
         list_transform(regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
                        lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"')
                                  ELSE x END) AS vals
  FROM l),
h AS (SELECT source_file, n AS hn, vals AS names FROM f WHERE line_no = 0)"""

LANDING_FILE_REPORT_SQL = f"""
WITH {LANDING_FIELDS_SQL},
ok AS (SELECT source_file, names, hn = 9 AND list_sort(names) = list_sort({_CANONICAL}) AS header_ok
       FROM h)
SELECT ok.source_file, ok.header_ok, ok.header_ok AND ok.names <> {_CANONICAL} AS reordered,
       count(d.line_no)::BIGINT AS data_lines,
       count(d.line_no) FILTER (WHERE d.n <> h.hn)::BIGINT AS bad_lines
FROM ok JOIN h USING (source_file)
LEFT JOIN f d ON d.source_file = ok.source_file AND d.line_no > 0
GROUP BY ok.source_file, ok.header_ok, ok.names"""


def _value(c: str) -> str:
    return f"nullif(vals[list_position(names, '{c}')], '')"


_TYPED = {"product_id": "BIGINT", "category_id": "BIGINT", "price": "DOUBLE", "user_id": "BIGINT"}

LANDING_CSV_SCAN_SQL = f"""
WITH {LANDING_FIELDS_SQL},
v AS (
  SELECT f.source_file, f.line_no, f.n, h.hn,
         {", ".join(f"{_value(c)} AS {c}" for c in EVENT_COLUMNS)}
  FROM f JOIN h USING (source_file) WHERE f.line_no > 0)
SELECT source_file, line_no,
       {", ".join(f"TRY_CAST({c} AS {_TYPED[c]}) AS {c}" if c in _TYPED else c
                  for c in EVENT_COLUMNS)}
FROM v
WHERE n = hn
  AND {" AND ".join(f"({c} IS NULL OR TRY_CAST({c} AS {t}) IS NOT NULL)"
                    for c, t in _TYPED.items())}"""

LANDING_QUARANTINE_SQL = f"""
WITH {LANDING_FIELDS_SQL},
v AS (
  SELECT f.source_file, f.line_no, f.text, f.n, h.hn,
         {", ".join(f"{_value(c)} AS {c}" for c in _TYPED)}
  FROM f JOIN h USING (source_file) WHERE f.line_no > 0)
SELECT source_file, line_no, text AS line,
       CASE WHEN n <> hn THEN 'field_count' ELSE 'bad_number' END AS reason
FROM v
WHERE n <> hn
   OR NOT ({" AND ".join(f"({c} IS NULL OR TRY_CAST({c} AS {t}) IS NOT NULL)"
                         for c, t in _TYPED.items())})"""
