"""CSV line parsing: hand-made dirty lines and equivalent SQL on sf0.01."""

from __future__ import annotations

from support import assert_same_rows, duck

from grantlake.sources import csv_text

# Made-up landed lines: quoted delimiters, doubled quotes, short, long and empty lines.
LINES = [
    ("a.csv", 1, "id;title;;note"),
    ("a.csv", 2, '1;"Solar; film";x;y'),
    ("a.csv", 3, '2;"Say ""hi""";;'),
    ("a.csv", 4, "3;short"),
    ("a.csv", 5, ""),
    ("a.csv", 6, "4;a;b;c;d"),
    ("a.csv", 7, ';"open quote;rest'),
    ("b.CSV", 1, "projectId,topic"),
    ("b.CSV", 2, 'P1,"T,1"'),
    ("b.CSV", 3, "P2"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "src_file string, line_no bigint, line string")


def test_parse_lines_handles_quotes_and_padding(spark):
    got = {(r.src_file, r.line_no, r.field_no): (r.column_name, r.value)
           for r in csv_text.parse_lines(_lines(spark)).collect()}
    assert got[("a.csv", 2, 2)] == ("title", "Solar; film")
    assert got[("a.csv", 2, 4)] == ("note", "y")
    assert ("a.csv", 2, 3) not in got                  # blank-named column dropped
    assert got[("a.csv", 3, 2)] == ("title", 'Say "hi"')
    assert got[("a.csv", 3, 4)] == ("note", None)
    assert got[("a.csv", 4, 4)] == ("note", None)      # padded
    assert ("a.csv", 6, 1) not in got                  # too many fields
    assert got[("a.csv", 7, 1)] == ("id", None)
    assert got[("a.csv", 7, 2)] == ("title", '"open quote;rest')
    assert got[("b.CSV", 2, 2)] == ("topic", "T,1")
    assert got[("b.CSV", 3, 2)] == ("topic", None)


def test_reject_report_counts(spark):
    rows = {r.src_file: r for r in csv_text.reject_report(_lines(spark)).collect()}
    a = rows["a.csv"]
    assert (a.delimiter, a.columns, a.data_lines, a.accepted, a.rejected, a.padded, a.empty_lines) \
        == (";", 3, 6, 4, 1, 2, 1)
    b = rows["b.CSV"]
    assert (b.delimiter, b.columns, b.data_lines, b.accepted, b.padded) == (",", 2, 2, 2, 1)


def test_parse_matches_sql(spark, sf_dir):
    from grantlake.sources.landing import Landing
    con = duck(sf_dir)
    lines = Landing(spark, sf_dir).csv_lines
    assert_same_rows(csv_text.parse_lines(lines), con, csv_text.PARSE_LANDED_CSV_SQL)
    assert_same_rows(csv_text.reject_report(lines), con, csv_text.CSV_REJECT_REPORT_SQL)


def test_a_field_may_hold_very_many_quotes(spark):
    # Made up: a million doubled quotes, closed and left open.
    line = '1;"' + '""' * 1_000_000 + '";x'
    fields = spark.createDataFrame([(line,), (line.replace('";x', ""),)], "line string").select(
        csv_text.split_fields("line", csv_text.F.lit(";")).alias("f")).collect()
    assert [len(r.f) for r in fields] == [3, 2]
    assert len(fields[0].f[1]) == 2_000_002 and fields[0].f[2] == "x"
