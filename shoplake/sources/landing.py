"""Landed CSV files kept as lines: (source_file, line_no, line).

Line 0 of a file is its header.  Headers bind fields to event columns by
name, in any order.  Fields are split on commas outside double quotes; a
doubled quote inside quotes stands for one quote, and a quote inside
unquoted text is text.  A byte-order mark at the start of a file and a
carriage return at the end of a line are ignored.

Data lines meet their file's header in a join on the file name, where
adaptive execution broadcasts a small side and splits a file that holds a
large share of all lines.  Spark's CSV parser reads the lines, with one
schema for each number of fields that headers have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.schema import EVENT_COLUMNS, RAW_TYPES

# One header field followed by its comma: quoted, or text without commas.
_NAME = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_CSV = {"quote": '"', "escape": '"', "columnNameOfCorruptRecord": "malformed"}


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop a trailing carriage return, and the byte-order mark of line 0."""
    no_cr = F.regexp_replace(line, "\r$", "")
    return F.when(line_no == 0, F.regexp_replace(no_cr, "^\ufeff", "")).otherwise(no_cr)


def header_names(text: Column) -> Column:
    """The names of a header line as an array of text, quotes resolved."""
    names = F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(_NAME), 1)
    return F.transform(names, lambda t: F.when(
        t.startswith('"'),
        F.replace(F.substring(t, 2, F.length(t) - 2), F.lit('""'), F.lit('"'))).otherwise(t))


def headers_of(lines: DataFrame) -> DataFrame:
    """``source_file`` and the ``names`` of its header line."""
    return (lines.where(F.col("line_no") == 0)
            .select("source_file", header_names(clean_line(F.col("line"), F.col("line_no")))
                    .alias("names")))


def with_values(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Data lines with their header's ``names`` and their own ``values``.

    ``values`` is NULL for a line with another number of fields than its
    header, and for lines of a file without a header.
    """
    widths = [r["n"] for r in headers.select(F.size("names").alias("n")).distinct().collect()]
    text = clean_line(F.col("line"), F.col("line_no"))
    data = (lines.where(F.col("line_no") > 0).select("source_file", "line_no", text.alias("text"))
            .join(headers, "source_file", "left"))
    for n in widths:
        schema = ", ".join([*(f"f{i} string" for i in range(n)), "malformed string"])
        line = F.when((F.size("names") == n) & ((F.col("text") != "") | F.lit(n == 1)),
                      F.from_csv("text", schema, _CSV))
        # Exploding the single struct keeps Spark from parsing a line once per field.
        data = data.select("*", F.explode(F.array(line)).alias(f"csv{n}"))
    values = [F.when(F.col(f"csv{n}").isNotNull() & F.col(f"csv{n}.malformed").isNull(),
                     F.array(*[F.col(f"csv{n}.f{i}") for i in range(n)])) for n in widths]
    none = F.lit(None).cast("array<string>")
    return data.select("source_file", "line_no", "text", "names",
                       F.coalesce(*values, none).alias("values"))


def _missing_names() -> Column:
    return F.filter(F.array(*[F.lit(c) for c in EVENT_COLUMNS]),
                    lambda c: ~F.array_contains(F.col("names"), c))


def header_problems(headers: DataFrame) -> DataFrame:
    """Files whose header lacks an event column, with the missing names."""
    return (headers.select("source_file", _missing_names().alias("missing"))
            .where(F.size("missing") > 0))


def bind_lines(lines: DataFrame, need_headers: bool = True) -> tuple[DataFrame, DataFrame]:
    """Split landed lines into typed event rows and quarantined lines.

    Returns ``(events, quarantine)``.  Events carry source_file, line_no
    and the nine event columns (event_time as raw text, empty fields
    NULL).  A line is quarantined, with its file, number, text and reason,
    when its file has no header ('no_header'), its field count differs from
    its header's ('field_count') or a numeric field is neither empty nor a
    number ('bad_number').  A file whose header lacks an event column
    raises ``ValueError``, or counts as one without a header if
    ``need_headers`` is off.
    """
    headers = headers_of(lines)
    if need_headers:
        bad = header_problems(headers).limit(20).collect()
        if bad:
            detail = "; ".join(f"{r['source_file']} lacks {list(r['missing'])}" for r in bad)
            raise ValueError(f"landed files with incomplete headers: {detail}")
    headers = headers.where(F.size(_missing_names()) == 0)
    joined = with_values(lines, headers)
    cols, bad_number = [], F.lit(False)
    for c in EVENT_COLUMNS:
        raw = F.nullif(F.get("values", F.array_position("names", F.lit(c)).cast("int") - 1), F.lit(""))
        if RAW_TYPES[c].simpleString() == "string":
            cols.append(raw.alias(c))
            continue
        typed = raw.try_cast(RAW_TYPES[c])
        bad_number = bad_number | (raw.isNotNull() & typed.isNull())
        cols.append(typed.alias(c))
    reason = (F.when(F.col("names").isNull(), F.lit("no_header"))
              .when(F.col("values").isNull(), F.lit("field_count"))
              .when(bad_number, F.lit("bad_number")))
    staged = joined.select("source_file", "line_no", "text", reason.alias("reason"), *cols)
    events = staged.where(F.col("reason").isNull()).select("source_file", "line_no", *EVENT_COLUMNS)
    quarantine = staged.where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", F.col("text").alias("line"), "reason")
    return events, quarantine


def file_report(lines: DataFrame) -> DataFrame:
    """Per landed file: header check, column order, data and bad line counts."""
    headers = headers_of(lines)
    counts = with_values(lines, headers).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("data_lines"), F.count_if(F.col("values").isNull()).alias("bad_lines"))
    canonical = F.array(*[F.lit(c) for c in EVENT_COLUMNS])
    names = F.col("names")
    header_ok = F.coalesce(F.array_sort(names) == F.array_sort(canonical), F.lit(False))
    return headers.join(counts, "source_file", "full").select(
        "source_file", header_ok.alias("header_ok"), (header_ok & (names != canonical)).alias("reordered"),
        F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
        F.coalesce("bad_lines", F.lit(0)).cast("long").alias("bad_lines"))
