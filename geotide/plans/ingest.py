"""Ingest jobs: raw message export lines to a typed messages table, the malformed-line audit,
and the complaint-to-incident merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_root
from ..sources import message_files, message_lines
from ..sources.tables import read_table, write_and_read, write_table


def ingest_message_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse export lines once, write the messages table, the quarantine of rejected lines and a
    per-file report of accepted and rejected counts; return the written messages table."""
    parsed = write_and_read(message_lines.parse_lines(lines), f"{out_dir}/_parsed")
    write_table(message_lines.rejected_lines(parsed), f"{out_dir}/quarantine")
    write_table(message_lines.file_report(parsed), f"{out_dir}/file_report")
    return write_and_read(message_lines.valid_messages(parsed), f"{out_dir}/messages")


def message_csv_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed messages from raw export lines, malformed records rejected to a quarantine."""
    root = out_dir or table_root(spark, "message_csv_ingest", data_dir)
    return ingest_message_lines(read_table(spark, data_dir, "post_lines"), root)


def message_folder_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed messages of all export files below ``folder``, also those whose text holds line breaks.

    Writes the messages table and a quarantine of rejected records; a rerun replaces both."""
    root = out_dir or table_root(spark, "message_folder_ingest", folder)
    lines = write_and_read(message_files.numbered_lines(spark, folder), f"{root}/_lines")
    parsed = write_and_read(message_lines.parse_records(message_files.records(lines)), f"{root}/_parsed")
    write_table(message_lines.rejected_lines(parsed), f"{root}/quarantine")
    return write_and_read(message_lines.valid_messages(parsed), f"{root}/messages").select("file_name", *message_lines.MESSAGE_FIELDS)


def message_malformed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed message line with field count, reason and previous line (no cap)."""
    return message_lines.malformed_audit(read_table(spark, data_dir, "post_lines"))


_PARSED_SQL = r"""
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line,
         regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS body
  FROM post_lines),
r AS (
  SELECT *, string_split(body, '"') AS pieces FROM l
  WHERE line_no <> 1 AND NOT regexp_full_match(body, '\s*')),
s AS (
  SELECT file_name, line_no, line,
         (length(body) - length(replace(body, '"', ''))) % 2 = 1 AS open_quote,
         CAST(1 + list_sum(list_transform(pieces, lambda p, i:
              CASE WHEN i % 2 = 1 THEN length(p) - length(replace(p, ',', '')) ELSE 0 END)) AS INTEGER)
           AS field_count,
         string_split(array_to_string(list_transform(pieces, lambda p, i:
              CASE WHEN i % 2 = 1 THEN replace(p, ',', chr(1)) ELSE p END), '"'), chr(1)) AS raw
  FROM r),
u AS (
  SELECT file_name, line_no, line, open_quote, field_count,
         list_transform(raw, lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                  THEN replace(f[2:length(f) - 1], '""', '"')
                                  WHEN f = '' THEN NULL ELSE f END) AS v
  FROM s),
t AS (
  SELECT file_name, line_no, line, field_count,
    CASE WHEN open_quote THEN 'open_quote'
         WHEN field_count <> 9 THEN 'field_count'
         WHEN coalesce(v[2], '') = '' OR coalesce(v[4], '') = '' OR coalesce(v[5], '') = ''
              OR coalesce(v[6], '') = '' THEN 'missing_value'
         WHEN (coalesce(v[1], '') <> '' AND NOT (regexp_full_match(v[1], '[+-]?[0-9]+') AND TRY_CAST(v[1] AS BIGINT) IS NOT NULL))
              OR (coalesce(v[7], '') <> '' AND NOT (regexp_full_match(v[7], '[+-]?[0-9]+') AND TRY_CAST(v[7] AS BIGINT) IS NOT NULL))
              OR NOT (regexp_full_match(v[2], '[+-]?[0-9]+') AND TRY_CAST(v[2] AS BIGINT) IS NOT NULL)
              OR NOT regexp_full_match(v[4], '[+-]?[0-9]+(\.[0-9]+)?')
              OR NOT regexp_full_match(v[5], '[+-]?[0-9]+(\.[0-9]+)?') THEN 'bad_number'
    END AS reason, v
  FROM u)
"""

MESSAGE_CSV_INGEST_SQL = _PARSED_SQL + """
SELECT file_name, line_no, TRY_CAST(v[1] AS BIGINT) AS id, TRY_CAST(v[2] AS BIGINT) AS "timestamp",
       v[3] AS postal_code, TRY_CAST(v[4] AS DOUBLE) AS lon, TRY_CAST(v[5] AS DOUBLE) AS lat, v[6] AS tweet,
       TRY_CAST(v[7] AS BIGINT) AS user_id, v[8] AS application, v[9] AS source
FROM t WHERE reason IS NULL
"""

MESSAGE_MALFORMED_AUDIT_SQL = _PARSED_SQL + """
SELECT t.file_name, t.line_no, t.line, t.field_count, t.reason,
       regexp_replace(p.line, '\\r$', '') AS previous_line
FROM t LEFT JOIN post_lines p ON p.file_name = t.file_name AND p.line_no = t.line_no - 1
WHERE t.reason IS NOT NULL
"""
