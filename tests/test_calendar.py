import datetime as dt

import numpy as np

from pyspark.sql import functions as F

from geotide.functions.calendar import epoch_to_date, parse_mdy
from geotide.plans.daily import filter_by_dates
from geotide.sources.complaints import single_day_incidents


def test_parse_mdy(spark):
    cases = [("3/4/2015", dt.date(2015, 3, 4)), ("03/05/2015", dt.date(2015, 3, 5)), ("2/30/2016", None),
             ("13/41/2015", None), ("00/00/0000", None), (" 3/4/2015", None), ("2015-03-04", None),
             ("unknown", None), ("", None), (None, None), ("1/1/1015", dt.date(1015, 1, 1))]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    assert [r.d for r in df.select(parse_mdy(F.col("s")).alias("d")).collect()] == [w for _, w in cases]


def test_date_range_edges(spark):
    start, end = dt.date(2016, 3, 3), dt.date(2016, 3, 5)
    s = int(dt.datetime(2016, 3, 3, tzinfo=dt.timezone.utc).timestamp())
    e = int(dt.datetime(2016, 3, 5, tzinfo=dt.timezone.utc).timestamp())
    stamps = [s - 1, s, s + 1, e - 1, e, e + 86400]
    df = spark.createDataFrame([(t,) for t in stamps], "epoch_s bigint")
    got = sorted(r.date for r in filter_by_dates(df, start, end).collect())
    assert got == [dt.date(2016, 3, 3), dt.date(2016, 3, 3), dt.date(2016, 3, 4)]


def test_epoch_to_date_negative(spark):
    df = spark.createDataFrame([(-1,), (0,)], "e bigint")
    assert [r.d for r in df.select(epoch_to_date(F.col("e")).alias("d")).collect()] == [
        dt.date(1969, 12, 31), dt.date(1970, 1, 1)]


def test_single_day_incident_cases(spark):
    rows = [(1, None, "3/3/2015", 34.8748, 72.3483), (2, "3/4/2015", None, 34.8748, 72.3483),
            (3, "3/5/2015", "03/05/2015", 34.8748, 72.3483), (4, "3/6/2015", "3/7/2015", 1.0, 1.0),
            (5, "3/8/2015", "junk", 1.0, 1.0), (2, "3/4/2015", None, 34.8748, 72.3483),
            (6, "3/9/2015", None, None, None)]
    df = spark.createDataFrame(rows, "cmplnt_num bigint, cmplnt_fr_dt string, cmplnt_to_dt string, "
                                     "latitude float, longitude float")
    got = {r.cmplnt_num: (r.date, r.lat) for r in single_day_incidents(df).collect()}
    assert set(got) == {2, 3, 6}
    assert got[2][0] == dt.date(2015, 3, 4) and got[3][0] == dt.date(2015, 3, 5)
    assert got[2][1] == float(np.float32(34.8748))
    assert got[6][1] is None
