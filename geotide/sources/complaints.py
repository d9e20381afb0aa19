"""Incident complaint records: typing, repeat collapse, quarantine and the single-day filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import date_time_to_timestamp, parse_mdy

#: Columns of the typed incidents table.
INCIDENT_COLUMNS = ("cmplnt_num", "from_date", "from_ts", "to_date", "to_ts", "report_date",
                    "offense", "law_category", "precinct", "lat", "lon")

_RAW_USED = ("cmplnt_num", "cmplnt_fr_dt", "cmplnt_fr_tm", "cmplnt_to_dt", "cmplnt_to_tm", "rpt_dt",
             "ofns_desc", "law_cat_cd", "addr_pct_cd", "latitude", "longitude")


def collapse_repeats(complaints: DataFrame) -> DataFrame:
    """One row per ``cmplnt_num``.  Repeats are exact copies, so any copy will do; the
    aggregation behind ``dropDuplicates`` combines copies map-side before the shuffle, so a
    complaint delivered many times does not pile up in one task."""
    return complaints.select(*_RAW_USED).dropDuplicates(["cmplnt_num"])


def type_complaints(raw: DataFrame) -> DataFrame:
    """Typed incident rows from raw complaint text columns (no repeat collapse)."""
    from_date = parse_mdy(F.col("cmplnt_fr_dt"))
    to_date = parse_mdy(F.col("cmplnt_to_dt"))
    return raw.select(
        F.col("cmplnt_num").cast("bigint").alias("cmplnt_num"),
        from_date.alias("from_date"),
        date_time_to_timestamp(from_date, F.col("cmplnt_fr_tm")).alias("from_ts"),
        to_date.alias("to_date"),
        date_time_to_timestamp(to_date, F.col("cmplnt_to_tm")).alias("to_ts"),
        parse_mdy(F.col("rpt_dt")).alias("report_date"),
        F.upper(F.trim(F.col("ofns_desc"))).alias("offense"),
        F.col("law_cat_cd").alias("law_category"),
        F.expr("try_cast(addr_pct_cd as int)").alias("precinct"),
        F.col("latitude").cast("double").alias("lat"),
        F.col("longitude").cast("double").alias("lon"),
    )


def ingest_complaints(complaints: DataFrame) -> DataFrame:
    """Typed incidents, one row per complaint number (rows without a start date included)."""
    return type_complaints(collapse_repeats(complaints))


def quarantined(incidents: DataFrame) -> DataFrame:
    """Incidents whose start date is null or not a real date."""
    return incidents.filter(F.col("from_date").isNull())


def single_day_incidents(complaints: DataFrame) -> DataFrame:
    """Incidents that began and ended on the same day, or have no end date.

    A present end date that is invalid or differs from the start drops the row; rows without
    coordinates are kept with null lat/lon.  Output: ``cmplnt_num, date, lat, lon``.
    """
    raw = complaints.select("cmplnt_num", "cmplnt_fr_dt", "cmplnt_to_dt", "latitude", "longitude")
    start = parse_mdy(F.col("cmplnt_fr_dt"))
    end = parse_mdy(F.col("cmplnt_to_dt"))
    keep = start.isNotNull() & (F.col("cmplnt_to_dt").isNull() | F.coalesce(end == start, F.lit(False)))
    # Copies are identical, so filtering before the collapse is exact and shrinks the shuffle.
    return raw.filter(keep).select(
        F.col("cmplnt_num").cast("bigint").alias("cmplnt_num"),
        start.alias("date"),
        F.col("latitude").cast("double").alias("lat"),
        F.col("longitude").cast("double").alias("lon"),
    ).dropDuplicates(["cmplnt_num"])
