"""Queries without reference SQL, checked against brute-force computations in Python."""

import datetime as dt
import math
import xml.etree.ElementTree as ET

import pandas as pd

from heatcast.plans import jobs
from tests.conftest import data_dir


def _rank_ok(values, q, value, tolerance=0.01):
    """The value's rank range in the sorted values lies within tolerance * n of ceil(q * n)."""
    s = sorted(values)
    n = len(s)
    target = max(1, math.ceil(q * n))
    lo = sum(1 for v in s if v < value) + 1
    hi = sum(1 for v in s if v <= value)
    return hi >= lo and (lo - tolerance * n <= target <= hi + tolerance * n)


def test_approx_hourly_load_quantiles_within_rank_error(spark):
    d = data_dir("sf0.001")
    hourly = jobs.hourly_mean_load(spark, d).toPandas()
    got = jobs.approx_hourly_load_quantiles(spark, d).toPandas()
    assert len(got) == 3 * hourly["meter_id"].nunique()
    for r in got.itertuples():
        vals = hourly.loc[hourly.meter_id == r.meter_id, "heat_load"].tolist()
        assert r.n == len(vals)
        assert _rank_ok(vals, r.q, r.value)


def test_approx_temperature_quantiles_within_rank_error(spark):
    d = data_dir("odd")
    regional = jobs.station_mean_weather(spark, d).toPandas()
    regional["year_month"] = regional.local_time.dt.strftime("%Y-%m")
    got = jobs.approx_temperature_quantiles(spark, d).toPandas()
    groups = regional.dropna(subset=["temperature_2m"]).groupby(["region_code", "year_month"])
    assert len(got) == 9 * groups.ngroups
    for r in got.itertuples():
        vals = groups.get_group((r.region_code, r.year_month))["temperature_2m"].tolist()
        assert r.n == len(vals) and _rank_ok(vals, r.q, r.value)


def test_approx_reporting_hours_within_five_percent(spark):
    d = data_dir("sf0.01")
    hourly = jobs.hourly_mean_load(spark, d).toPandas()
    meters = pd.read_parquet(f"{d}/meters.parquet")[["meter_id", "region_code"]]
    j = hourly.merge(meters, on="meter_id")
    j["year"] = j.hour_start.dt.tz_localize("UTC").dt.tz_convert("Europe/Helsinki").dt.year
    exact = j.groupby(["region_code", "year"]).hour_start.nunique()
    got = jobs.approx_reporting_hours(spark, d).toPandas().set_index(["region_code", "year"]).n_hours_approx
    assert set(got.index) == set(exact.index)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def _parse_prices(docs):
    ns = {"d": ""}
    best = {}
    for doc in docs.itertuples():
        root = ET.fromstring(doc.xml.encode("utf-8"))
        uri = root.tag[1:root.tag.index("}")] if root.tag.startswith("{") else ""
        ns["d"] = uri
        for s_pos, ts in enumerate(root.findall("d:TimeSeries", ns)):
            periods = ts.findall("d:Period", ns)
            if not periods:
                continue
            start = periods[0].find("d:timeInterval/d:start", ns)
            if start is None:
                continue
            t0 = dt.datetime.strptime(start.text, "%Y-%m-%dT%H:%MZ")
            for p_pos, pt in enumerate(periods[0].findall("d:Point", ns)):
                pos, amt = pt.find("d:position", ns), pt.find("d:price.amount", ns)
                if pos is None or amt is None:
                    continue
                key = (doc.area, t0 + dt.timedelta(hours=int(pos.text) - 1))
                order = (doc.received_at, doc.doc_id, s_pos, p_pos)
                if key not in best or order > best[key][0]:
                    best[key] = (order, float(amt.text))
    return {k: v for k, (_, v) in best.items()}


def test_price_documents_against_python_xml_parse(spark):
    for folder in ("sf0.001", "odd"):
        d = data_dir(folder)
        docs = pd.read_parquet(f"{d}/price_documents.parquet")
        expected = _parse_prices(docs)
        got = {(r.area, r.price_time): r.price for r in jobs.ingest_price_documents(spark, d).collect()}
        assert got == expected


def test_loss_curves_against_python_json(spark):
    import json

    d = data_dir("odd")
    logs = pd.read_parquet(f"{d}/loss_curves.parquet")
    expected = set()
    for r in logs.itertuples():
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        for run, curves in (body or {}).items():
            for curve, pts in (curves or {}).items():
                for pos, p in enumerate(pts or []):
                    expected.add((r.log_id, run, curve, pos, p.get("step"), p.get("value")))
    got = {tuple(x) for x in jobs.read_loss_curves(spark, d).collect()}
    assert got == expected


def _plain_decimal(text):
    import re

    t = text.strip()
    return float(t) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t) else None


def _iso_instant(text):
    import re

    if not isinstance(text, str) or not re.fullmatch(
            r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})", text):
        return None
    try:
        t = pd.Timestamp(text)
    except ValueError:
        return None
    return t.tz_convert("UTC").tz_localize(None).to_pydatetime()


def test_meter_pages_against_python_json(spark):
    import json

    for folder in ("sf0.001", "odd"):
        d = data_dir(folder)
        pages = pd.read_parquet(f"{d}/meter_pages.parquet")
        expected = set()
        for p in pages.itertuples():
            try:
                body = json.loads(p.body)
            except ValueError:
                continue
            data = body.get("data") if isinstance(body, dict) else None
            if not isinstance(data, list):
                continue
            for pos, e in enumerate(data, start=1):
                if not isinstance(e, dict):
                    continue
                t = _iso_instant(e.get("startTime"))
                v = e.get("value")
                if isinstance(v, bool) or v is None:
                    load = None
                elif isinstance(v, (int, float)):
                    load = float(v) if math.isfinite(v) else None
                else:
                    load = _plain_decimal(str(v))
                if t is not None and load is not None:
                    expected.add((p.page_id, p.meter_id, pos, t, load))
        got = {tuple(x) for x in jobs.ingest_meter_pages(spark, d).collect()}
        assert got == expected


def test_metric_reports_against_python_json(spark):
    import json

    for folder in ("sf0.01", "odd"):
        d = data_dir(folder)
        reports = pd.read_parquet(f"{d}/metric_reports.parquet")
        expected = set()
        for r in reports.itertuples():
            try:
                body = json.loads(r.body)
            except ValueError:
                continue
            if not isinstance(body, dict):
                continue
            arrays = []
            if isinstance(body.get("mae_per_horizon"), list):
                arrays.append((body.get("model"), body["mae_per_horizon"]))
            for k, v in body.items():
                if isinstance(v, dict) and isinstance(v.get("mae_per_horizon"), list):
                    arrays.append((k, v["mae_per_horizon"]))
            for model, arr in arrays:
                for h, m in enumerate(arr, start=1):
                    expected.add((r.report_id, model, h, None if m is None else float(m)))
        got = {tuple(x) for x in jobs.read_metric_reports(spark, d).collect()}
        assert got == expected
