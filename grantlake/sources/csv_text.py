"""Tolerant parsing of landed CSV text lines.

Input rows are ``(src_file, line_no, line)`` with line 1 the header.  The
delimiter of a file is ';' when its header contains one, else ','.  A line
splits on delimiters outside double quotes; surrounding quotes are removed
and a doubled quote inside them becomes one quote.  Lines with more fields
than the header are rejected and counted; shorter lines are padded with
nulls; empty lines are skipped.

The split is one linear regular expression per line, evaluated by Spark's
built-in ``regexp_extract_all`` (no Python per row).  Each field match
consumes its leading delimiter (a delimiter is prefixed to the line), so
empty fields are never lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.functions.text import utrim


def field_pattern(delimiter: str) -> str:
    """Regex whose group 1 is one raw field, for a line prefixed with ``delimiter``.

    Its parts never give back what they matched, so that a field with very many
    quotes takes neither time nor stack to go back over.
    """
    d = delimiter
    return f'{d}((?:[^{d}"]++|"[^"]*+"|"[^"]*+$)*+)'


def split_fields(line: str | Column, delimiter: str | Column) -> Column:
    """Raw fields of a CSV line (quotes still in place)."""
    line = F.col(line) if isinstance(line, str) else line
    delimiter = F.col(delimiter) if isinstance(delimiter, str) else delimiter
    semi = F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(field_pattern(";")), 1)
    comma = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(field_pattern(",")), 1)
    return F.when(delimiter == F.lit(";"), semi).otherwise(comma)


def unquote(field: Column) -> Column:
    """Remove surrounding quotes and undouble inner quotes; other fields stay as they are."""
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.replace(field.substr(F.lit(2), F.length(field) - F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: delimiter and header names (as parsed fields)."""
    head = lines.where(F.col("line_no") == 1)
    delimiter = F.when(F.col("line").contains(";"), F.lit(";")).otherwise(F.lit(","))
    return head.select("src_file", delimiter.alias("delimiter"), "line").select(
        "src_file", "delimiter",
        F.transform(split_fields("line", "delimiter"), unquote).alias("header"))


def classified_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their fields and a status: accepted, rejected or empty."""
    data = lines.where(F.col("line_no") > 1).join(headers(lines), "src_file")
    fields = F.transform(split_fields("line", "delimiter"), unquote)
    n = F.size("fields")
    status = (F.when(F.col("line") == "", F.lit("empty"))
              .when(n > F.size("header"), F.lit("rejected"))
              .otherwise(F.lit("accepted")))
    return (data.withColumn("fields", fields)
            .withColumn("status", status)
            .withColumn("padded", (F.col("status") == "accepted") & (n < F.size("header"))))


def parse_lines(lines: DataFrame) -> DataFrame:
    """One row per accepted data line and named header column, with the field value."""
    ok = classified_lines(lines).where(F.col("status") == "accepted")
    cells = ok.select("src_file", "line_no", "fields",
                      F.posexplode("header").alias("_pos", "column_name"))
    value = F.try_element_at(F.col("fields"), (F.col("_pos") + 1).cast("int"))
    named = ~(F.col("column_name").isNull() | (utrim("column_name") == ""))
    return cells.where(named).select(
        "src_file", "line_no", (F.col("_pos") + 1).cast("int").alias("field_no"),
        "column_name", F.nullif(value, F.lit("")).alias("value"))


def reject_report(lines: DataFrame) -> DataFrame:
    """Per file: delimiter, named columns and counts of accepted, rejected, padded, empty lines."""
    heads = headers(lines)
    named = F.size(F.filter("header", lambda h: h.isNotNull() & (utrim(h) != "")))
    counts = classified_lines(lines).groupBy("src_file").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(F.col("status") == "accepted", 1)).alias("accepted"),
        F.count(F.when(F.col("status") == "rejected", 1)).alias("rejected"),
        F.count(F.when(F.col("padded"), 1)).alias("padded"),
        F.count(F.when(F.col("status") == "empty", 1)).alias("empty_lines"))
    zero = F.lit(0).cast("bigint")
    return heads.join(counts, "src_file", "left").select(
        "src_file", "delimiter", named.cast("int").alias("columns"),
        *[F.coalesce(c, zero).alias(c) for c in
          ("data_lines", "accepted", "rejected", "padded", "empty_lines")])


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB, RE2 regular expressions).

def _sql_pattern(delimiter: str) -> str:
    """:func:`field_pattern` for RE2, which never goes back and has no marks for that."""
    return field_pattern(delimiter).replace("++", "+").replace("*+", "*")


_FIELDS_SQL = (
    "list_transform("
    "CASE WHEN {d} = ';' THEN regexp_extract_all(';' || {line}, '" + _sql_pattern(";") + "', 1) "
    "ELSE regexp_extract_all(',' || {line}, '" + _sql_pattern(",") + "', 1) END, "
    "lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '\"') AND ends_with(f, '\"') "
    "THEN replace(f[2:length(f) - 1], '\"\"', '\"') ELSE f END)")

_LINES_SQL = f"""
h AS (SELECT src_file, d, {_FIELDS_SQL.format(d='d', line='line')} AS header
      FROM (SELECT src_file, line, CASE WHEN contains(line, ';') THEN ';' ELSE ',' END AS d
            FROM csv_lines WHERE line_no = 1)),
l AS (SELECT c.src_file, c.line_no, c.line, h.d, h.header,
             {_FIELDS_SQL.format(d='h.d', line='c.line')} AS fields
      FROM csv_lines c JOIN h ON h.src_file = c.src_file WHERE c.line_no > 1),
s AS (SELECT *, CASE WHEN line = '' THEN 'empty'
                     WHEN len(fields) > len(header) THEN 'rejected' ELSE 'accepted' END AS status
      FROM l)"""

PARSE_LANDED_CSV_SQL = f"""
WITH {_LINES_SQL}
SELECT src_file, line_no, CAST(i AS INTEGER) AS field_no, header[i] AS column_name,
       nullif(fields[i], '') AS value
FROM (SELECT *, unnest(range(1, len(header) + 1)) AS i FROM s WHERE status = 'accepted')
WHERE header[i] IS NOT NULL AND trim(header[i]) <> ''
"""

CSV_REJECT_REPORT_SQL = f"""
WITH {_LINES_SQL},
c AS (SELECT src_file, count(*) AS data_lines,
             count(*) FILTER (WHERE status = 'accepted') AS accepted,
             count(*) FILTER (WHERE status = 'rejected') AS rejected,
             count(*) FILTER (WHERE status = 'accepted' AND len(fields) < len(header)) AS padded,
             count(*) FILTER (WHERE status = 'empty') AS empty_lines
      FROM s GROUP BY src_file)
SELECT h.src_file, h.d AS delimiter,
       CAST(len(list_filter(h.header, lambda x: x IS NOT NULL AND trim(x) <> '')) AS INTEGER) AS columns,
       coalesce(c.data_lines, 0) AS data_lines, coalesce(c.accepted, 0) AS accepted,
       coalesce(c.rejected, 0) AS rejected, coalesce(c.padded, 0) AS padded,
       coalesce(c.empty_lines, 0) AS empty_lines
FROM h LEFT JOIN c ON c.src_file = h.src_file
"""
