import datetime as dt
import math

from geotide.functions.grid import CITY_GRID
from geotide.plans import forecast


def test_backtest_days_equal_single_day_forecasts(spark, sf_small, tmp_path):
    days = [dt.date(2016, 3, 1), dt.date(2016, 3, 2), dt.date(2016, 3, 3)]
    out = str(tmp_path / "backtest")
    got = forecast.daily_backtest(spark, sf_small, days[0], days[-1], min_total=0, out_dir=out, parallelism=3)
    rows = got.collect()
    assert {r.prediction_date for r in rows} == set(days)
    for d in days:
        single = {r.grid_square: (r.probability, r.complaint_count, r.label)
                  for r in forecast.daily_incident_forecast(spark, sf_small, d).collect()}
        mine = {r.grid_square: (r.probability, r.complaint_count, r.label) for r in rows if r.prediction_date == d}
        assert mine.keys() == single.keys()
        for cell, (p, n, y) in mine.items():
            assert abs(p - single[cell][0]) < 1e-9 and (n, y) == single[cell][1:]
    # A rerun finds every day written and returns the same rows without refitting.
    again = forecast.daily_backtest(spark, sf_small, days[0], days[-1], min_total=0, out_dir=out, parallelism=3)
    assert sorted(again.collect()) == sorted(rows)


def test_scores_and_map_follow_the_forecast(spark, sf_tiny, tmp_path):
    day = dt.date(2016, 8, 2)
    score, = forecast.daily_backtest_scores(spark, sf_tiny, day, day, out_dir=str(tmp_path)).collect()
    cells = {r.grid_square: r for r in forecast.daily_incident_forecast(spark, sf_tiny, day).collect()}
    assert score.positives + score.negatives == len(cells) and score.positives == sum(r.label for r in cells.values())
    losses = [-math.log(r.probability if r.label else 1 - r.probability) for r in cells.values()]
    assert abs(score.log_loss - sum(losses) / len(losses)) < 1e-9
    places = forecast.forecast_map(spark, sf_tiny, day, str(tmp_path)).collect()
    assert len(places) == CITY_GRID.grid_size == spark.read.parquet(str(tmp_path / "cell_bounds")).count()
    for r in places:
        assert CITY_GRID.cell_of(r.lat_max, r.lon_max) == r.grid_square != CITY_GRID.cell_of(r.lat_min, r.lon_max)
        assert (r.probability is None) == (r.grid_square not in cells)
        assert r.probability is None or abs(r.probability - cells[r.grid_square].probability) < 1e-9
