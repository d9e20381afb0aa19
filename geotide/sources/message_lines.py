"""Raw message CSV exports: parsing of records, validation and the malformed audit.

Fields are separated by commas outside double quotes, where a double quote toggles "inside" and a
doubled quote toggles twice; a quoted field loses its quotes and a doubled quote inside becomes one
quote; an empty unquoted field is null.  Here each physical line is one record; ``message_files``
reads files whose records may span lines.

Records are split by one possessive regular expression, which reads a line once and in the JVM, so very
long texts cost no more than their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Header of a message export, in field order.
EXPORT_FIELDS = ("id", "timestamp", "postalCode", "lon", "lat", "tweet", "user_id", "application", "source")
#: Output names of the typed fields (postalCode renamed).
MESSAGE_FIELDS = ("id", "timestamp", "postal_code", "lon", "lat", "tweet", "user_id", "application", "source")

#: One field with the comma before it: plain characters and whole quoted parts.
_FIELD = r',((?:[^",]++|"[^"]*+")*+)'
_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def clean_line(line: Column) -> Column:
    """Line without a trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def strip_bom(line: Column) -> Column:
    return F.regexp_replace(line, "^\ufeff", "")


def quote_count(line: Column) -> Column:
    return F.length(line) - F.length(F.regexp_replace(line, '"', ""))


def outside_comma_count(line: Column) -> Column:
    """Commas outside double quotes (an unbalanced opening quote puts every later comma inside)."""
    pieces = F.split(line, '"', -1)
    outside = F.filter(pieces, lambda p, i: i % 2 == 0)
    return F.aggregate(outside, F.lit(0), lambda acc, p: acc + (F.length(p) - F.length(F.regexp_replace(p, ",", ""))))


def split_fields(line: Column) -> Column:
    """Raw field texts of a record with balanced quotes, split on commas outside quotes (quotes still in place)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """Field value: outer quotes removed and doubled quotes undone; empty unquoted field -> null."""
    quoted = field.rlike('(?s)^".*"\\z') & (F.length(field) >= 2)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).when(field == "", F.lit(None)).otherwise(field)


def _is_long(v: Column) -> Column:
    """Optionally signed integer that fits in 64 bits."""
    return v.rlike(_INTEGER) & v.try_cast("bigint").isNotNull()


def parse_lines(lines: DataFrame) -> DataFrame:
    """Judge and parse every record line of ``lines`` (``file_name, line_no, line``).

    Header lines (line 1 of a file) and blank lines are dropped.  The result has the raw
    ``line`` (carriage return removed), ``field_count``, ``reason`` (null for a valid record) and
    the nine typed fields.  Reasons, first that applies: ``open_quote``, ``field_count``,
    ``missing_value`` (timestamp, lon, lat or tweet empty), ``bad_number``.
    """
    text = clean_line(F.col("line"))
    return parse_records(lines.select("file_name", F.col("line_no").cast("bigint").alias("line_no"), text.alias("line"),
                                      strip_bom(text).alias("_body")))


def parse_records(records: DataFrame) -> DataFrame:
    """``parse_lines`` for records ``file_name, line_no, line, _body``: ``_body`` is parsed, ``line`` reported."""
    staged = records.filter((F.col("line_no") != 1) & ~F.col("_body").rlike(r"^\s*$")).select("file_name", "line_no", "line",
                           (quote_count(F.col("_body")) % 2 == 1).alias("_open"),
                           (outside_comma_count(F.col("_body")) + 1).cast("int").alias("field_count"),
                           split_fields(F.col("_body")).alias("_raw"))
    values = {name: unquote(F.get(F.col("_raw"), i)) for i, name in enumerate(MESSAGE_FIELDS)}
    # The field values come out of a one-row generator: a filter on the reason (valid or rejected
    # lines) then stays above the split instead of being pushed below it with the split inlined
    # into every field reference, which would split each line once per reference.
    staged = staged.select("file_name", "line_no", "line", "_open", "field_count",
                           F.inline(F.array(F.struct(*[v.alias(f"_{k}") for k, v in values.items()]))))

    def v(name: str) -> Column:
        return F.col(f"_{name}")

    def empty(c: Column) -> Column:
        return F.coalesce(c == "", F.lit(True))

    missing = empty(v("timestamp")) | empty(v("lon")) | empty(v("lat")) | empty(v("tweet"))
    bad_int = ((~empty(v("id")) & ~_is_long(v("id")))
               | (~empty(v("user_id")) & ~_is_long(v("user_id")))
               | ~_is_long(v("timestamp")))
    bad_dec = ~v("lon").rlike(_DECIMAL) | ~v("lat").rlike(_DECIMAL)
    reason = (F.when(F.col("_open"), F.lit("open_quote"))
              .when(F.col("field_count") != len(MESSAGE_FIELDS), F.lit("field_count"))
              .when(missing, F.lit("missing_value"))
              .when(bad_int | bad_dec, F.lit("bad_number")))
    return staged.select(
        "file_name", "line_no", "line", "field_count", reason.alias("reason"),
        v("id").try_cast("bigint").alias("id"),
        v("timestamp").try_cast("bigint").alias("timestamp"),
        v("postal_code").alias("postal_code"),
        v("lon").try_cast("double").alias("lon"),
        v("lat").try_cast("double").alias("lat"),
        v("tweet").alias("tweet"),
        v("user_id").try_cast("bigint").alias("user_id"),
        v("application").alias("application"),
        v("source").alias("source"),
    )


def valid_messages(parsed: DataFrame) -> DataFrame:
    """Valid records with their typed fields, keyed by ``file_name, line_no``."""
    return parsed.filter(F.col("reason").isNull()).select("file_name", "line_no", *MESSAGE_FIELDS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: file, line number, line text, field count and reason."""
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "field_count", "reason")


def file_report(parsed: DataFrame) -> DataFrame:
    """Accepted and rejected record counts per file."""
    return parsed.groupBy("file_name").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
        F.count(F.col("reason")).alias("rejected"))


def malformed_audit(lines: DataFrame) -> DataFrame:
    """Every invalid record line with its field count, reason and the line before it.

    The previous line comes from an equi-join on ``(file_name, line_no - 1)``; the invalid side
    is a small fraction of the lines, so adaptive execution can broadcast it after measuring it.
    """
    bad = rejected_lines(parse_lines(lines))
    prev = lines.select("file_name", (F.col("line_no").cast("bigint") + 1).alias("line_no"),
                        clean_line(F.col("line")).alias("previous_line"))
    return (bad.join(prev, ["file_name", "line_no"], "left")
            .select("file_name", "line_no", "line", "field_count", "reason", "previous_line"))


def messages_as_posts(messages: DataFrame) -> DataFrame:
    """Parsed export records under the message-table names used by the jobs."""
    return messages.select(F.col("id").alias("post_id"), F.col("timestamp").alias("epoch_s"),
                           "postal_code", "lon", "lat", "tweet", "user_id", "application", "source")
