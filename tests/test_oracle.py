"""Every query with a SQL statement of its result is checked against DuckDB over the same tables."""

import importlib
import os

import pytest

from compare import assert_same, duck

MODULES = ("daily", "volume", "ingest", "regions", "text", "upsert", "hourly", "forecast")


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"geotide.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_") and hasattr(mod, name[:-4].lower()):
                out.append((m, name[:-4].lower()))
    return out


@pytest.fixture(scope="module")
def con(sf_small):
    return duck(sf_small)


@pytest.mark.parametrize("module,name", _cases())
def test_matches_sql(spark, sf_small, con, module, name):
    mod = importlib.import_module(f"geotide.plans.{module}")
    assert_same(getattr(mod, name)(spark, sf_small), con, getattr(mod, name.upper() + "_SQL"))


@pytest.mark.parametrize("module,name", [c for c in _cases() if c[1] in (
    "message_cells", "cell_day_counts", "duplicate_audit", "message_csv_ingest", "message_malformed_audit",
    "precinct_points_within", "message_sentiment", "complaint_ingest", "entity_counts", "hour_week_pivot",
    "hour_month_pivot", "cell_hour_message_counts", "zip_area_message_counts", "null_audit", "trailing_volume",
    "incident_single_day", "next_hour_labels", "precinct_hour_stats", "grouped_tf", "grouped_tfidf")])
def test_matches_sql_on_odd_rows(spark, data_root, module, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    mod = importlib.import_module(f"geotide.plans.{module}")
    assert_same(getattr(mod, name)(spark, odd), duck(odd), getattr(mod, name.upper() + "_SQL"))
