"""The forest reports of the hourly model, held against one another on one set of model rows."""

import pytest

from geotide.plans import hourly


@pytest.fixture(scope="module")
def rows(spark, sf_small):
    return hourly.model_rows(spark, sf_small)


def test_every_report_covers_all_training_rows(spark, sf_small, rows, monkeypatch):
    monkeypatch.setattr(hourly, "model_rows", lambda *_: rows)
    held, models = hourly.held_out_predictions(rows, hourly.forest())
    held = held.collect()
    train = rows.filter("split = 'train'").count()
    accuracy = {r.fold: r for r in hourly.hourly_forest_cv(spark, sf_small).collect()}
    areas = {r.fold: r for r in hourly.forest_cv_auc(spark, sf_small).collect()}
    assert accuracy[None].rows == train == len(held) == areas[None].positives + areas[None].negatives
    for fold in range(6):
        mine = [r for r in held if r.fold == fold]
        assert accuracy[fold].accuracy == pytest.approx(sum(r.label == r.prediction for r in mine) / len(mine))
        pairs = [(p.score > n.score) + (p.score == n.score) / 2 for p in mine if p.label for n in mine if not n.label]
        assert areas[fold].auc == (pytest.approx(sum(pairs) / len(pairs)) if pairs else None)


def test_importances_and_forecast(spark, sf_small, rows, monkeypatch):
    monkeypatch.setattr(hourly, "model_rows", lambda *_: rows)
    top = hourly.feature_importances(spark, sf_small).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, 11)) and {r.feature for r in top} <= set(hourly.FEATURES)
    assert [r.importance for r in top] == sorted((r.importance for r in top), reverse=True) and sum(r.importance for r in top) <= 1.000001
    forecast = hourly.hourly_test_forecast(spark, sf_small).collect()
    assert {(r.precinct, r.hour) for r in forecast} == {tuple(r) for r in rows.filter("split = 'test'").select("precinct", "hour").collect()}
    assert all(0 <= r.probability <= 1 and r.prediction == (r.probability > 0.5) for r in forecast)


def test_months_reach_the_scan(spark, sf_small, capsys):
    hourly._hourly_inputs(spark, sf_small)[0].explain("formatted")
    plan = next(line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line and "epoch_s" in line)
    assert "GreaterThanOrEqual(epoch_s,1470009600)" in plan and "LessThan(epoch_s,1480550400)" in plan


def test_deep_forests_keep_the_node_of_each_row(rows):
    train = rows.filter("split = 'train'")
    deep = hourly.forest(max_depth=None, min_leaf=1)
    assert deep.getCacheNodeIds()
    plain = deep.copy().setCacheNodeIds(False)
    assert deep.fit(train).toDebugString.split("\n")[1:] == plain.fit(train).toDebugString.split("\n")[1:]


def test_deep_forests_take_few_tasks_and_do_not_depend_on_how_rows_came(rows, monkeypatch):
    fitted = []

    def fit_once(data, estimator):
        model = estimator.copy().setMaxDepth(3).fit(data.filter("split = 'train'"))
        fitted.append((data.rdd.getNumPartitions(), model.toDebugString.split("\n")[1:]))
        return None, []
    monkeypatch.setattr(hourly, "held_out_predictions", fit_once)
    monkeypatch.setattr(hourly, "ROWS_PER_TASK", -(-rows.count() // 3))
    for parts in (2, 7):
        hourly.deep_forests(rows.repartition(parts))
    assert fitted[0][0] == 3 and fitted[0] == fitted[1]
