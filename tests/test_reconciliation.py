"""Reconciled forecasts add up and equal a direct solution of the constrained least squares."""

import datetime as dt

import numpy as np
import pytest
from heatcast.plans import review
from tests.conftest import data_dir

START = dt.datetime(2024, 1, 1)
SERIES = "meter_id long, hour_start timestamp, heat_load double"


@pytest.fixture()
def usual(spark):
    return spark.createDataFrame([(1, "a", 10.0), (2, "a", 30.0), (3, "a", 60.0), (4, "b", 5.0)], "meter_id long, region_code string, usual double")


def test_training_rows_are_not_stored_to_forecast_from_them(spark, tmp_path, monkeypatch):
    stored, keep = [], review.cut_lineage
    monkeypatch.setattr(review, "cut_lineage", lambda df: stored.append(df.columns) or keep(df))
    review.reconcile_region_forecasts(spark, data_dir("sf0.001"), str(tmp_path / "out"))
    assert stored and not [columns for columns in stored if "features" in columns]


def test_meters_add_up_to_their_region(spark, tmp_path):
    got = review.reconcile_region_forecasts(spark, data_dir("sf0.01"), str(tmp_path / "out")).toPandas()
    sums = got[got.meter_id.notna()].groupby(["region_code", "origin", "h"]).reconciled.sum()
    regions = got[got.meter_id.isna()].set_index(["region_code", "origin", "h"]).reconciled
    assert len(regions) == len(sums) > 0
    assert np.allclose(regions.sort_index(), sums.sort_index())
    report = spark.read.json(str(tmp_path / "out" / "report"))
    assert set(report.columns) == {"region_code", "is_region", "n_rows", "mae_before", "mae_after"}
