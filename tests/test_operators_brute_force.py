"""Operators without a fixed SQL statement, checked against brute-force versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal as D

import numpy as np
from pyspark.sql import functions as F

from caudal.operators.quantiles import exact_quantiles
from caudal.operators.series import negative_streaks
from caudal.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from caudal.plans import analytics, distribution
from caudal.schema import LEDGER_SCHEMA


def _ledger(spark, rows):
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def _random_ledger(seed=7, n=4000):
    rnd = random.Random(seed)
    rows = []
    start = dt.date(2024, 1, 1)
    for i in range(n):
        hot = rnd.random() < 0.35  # one hot group holds about a third of the rows
        rows.append((
            i,
            start + dt.timedelta(days=rnd.randrange(200)),
            1 if hot else rnd.randrange(2, 6),
            rnd.choice(["ingreso", "egreso", "traspaso", None]),
            D(rnd.choice([rnd.randrange(-5000, 10**7), 100000, 250050])) / 100,
            rnd.choice(["PEN", "USD"]),
            "Hot" if hot else f"C{int(rnd.paretovariate(1.2)) % 300}",
            None,
        ))
    return rows


def test_exact_quantiles_match_numpy(spark):
    rows = _random_ledger()
    got = {(r.producto_id, r.moneda): (r.n, r.q25, r.q75)
           for r in exact_quantiles(_ledger(spark, rows), ["producto_id", "moneda"], "monto", [0.25, 0.75]).collect()}
    groups = {}
    for r in rows:
        groups.setdefault((r[2], r[5]), []).append(float(r[4]))
    assert set(got) == set(groups)
    for key, values in groups.items():
        n, q25, q75 = got[key]
        assert n == len(values)
        assert math.isclose(q25, np.quantile(values, 0.25), rel_tol=1e-12, abs_tol=1e-9)
        assert math.isclose(q75, np.quantile(values, 0.75), rel_tol=1e-12, abs_tol=1e-9)


def test_unusual_amounts_match_brute_force(spark):
    rows = _random_ledger(seed=11)
    rows += [(10**6, dt.date(2024, 5, 1), 1, "ingreso", D("99999999.99"), "PEN", "X", None)]
    got = sorted(r.id_movimiento for r in distribution.unusual_amounts(_ledger(spark, rows)).collect())
    groups = {}
    for r in rows:
        groups.setdefault((r[2], r[5]), []).append(float(r[4]))
    want = []
    for r in rows:
        values = groups[(r[2], r[5])]
        q1, q3 = np.quantile(values, 0.25), np.quantile(values, 0.75)
        if float(r[4]) < q1 - 3 * (q3 - q1) or float(r[4]) > q3 + 3 * (q3 - q1):
            want.append(r[0])
    assert got == sorted(want) and 10**6 in got


def test_approx_quantiles_rank_error(spark):
    rows = _random_ledger(seed=3)
    result = approx_quantiles(_ledger(spark, rows), ["producto_id", "moneda"], "monto", [0.5, 0.9, 0.99]).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r[2], r[5]), []).append(r[4])
    for r in result:
        values = sorted(groups[(r.producto_id, r.moneda)])
        n = len(values)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "must be an amount of the group"
            target = math.ceil(p * n)
            assert min(abs(k - target) for k in ranks) <= math.ceil(0.01 * n)


def test_approx_distinct_within_bounds(spark):
    rows = _random_ledger(seed=5)
    got = {(r.producto_id, r.moneda): r.n_distintos
           for r in approx_distinct(_ledger(spark, rows), ["producto_id", "moneda"], "contraparte").collect()}
    exact = {}
    for r in rows:
        if r[6] is not None:
            exact.setdefault((r[2], r[5]), set()).add(r[6])
    for key, names in exact.items():
        assert abs(got[key] - len(names)) <= max(0.05 * len(names), 0)


def test_heavy_hitters_bounds(spark):
    rows = _random_ledger(seed=9, n=6000)
    df = _ledger(spark, rows).repartition(6)
    n = len(rows)
    counts = {}
    for r in rows:
        counts[r[6]] = counts.get(r[6], 0) + 1
    got = {r.contraparte: r.n for r in heavy_hitters(df, "contraparte", k=50).collect()}
    for name, estimate in got.items():
        assert counts[name] - n / 51 <= estimate <= counts[name]
    listed = {r.contraparte for r in distribution.approx_heavy_counterparties(df, k=1000).collect()}
    assert {c for c, k in counts.items() if k >= 0.02 * n} <= listed
    assert not {c for c in listed if counts[c] < 0.01 * n}


def test_negative_streaks_brute_force(spark):
    rnd = random.Random(1)
    days = sorted(rnd.sample(range(300), 120))
    flows = [D(rnd.randrange(-100, 60)) for _ in days]
    base = dt.date(2024, 1, 1)
    df = spark.createDataFrame([(base + dt.timedelta(days=d), f) for d, f in zip(days, flows)], "fecha date, flujo decimal(15,2)")
    got = sorted((r.inicio, r.fin, r.n_dias, r.flujo_total) for r in negative_streaks(df, "fecha", "flujo").collect())
    want, run = [], []
    for d, f in list(zip(days, flows)) + [(None, D(0))]:
        if d is not None and f < 0:
            run.append((d, f))
        elif run:
            want.append((base + dt.timedelta(days=run[0][0]), base + dt.timedelta(days=run[-1][0]), len(run), sum(x for _, x in run)))
            run = []
    assert got == sorted(want)


def test_recovery_days_brute_force(spark):
    rnd = random.Random(2)
    base = dt.date(2024, 1, 1)
    rows = []
    for i in range(150):
        day = base + dt.timedelta(days=i * 2)
        rows.append((i, day, 1, rnd.choice(["ingreso", "egreso"]), D(rnd.randrange(1, 1000)), "PEN", "A", None))
    ledger = _ledger(spark, rows)
    got = {r.fecha: (r.nivel_previo, r.fecha_recuperacion, r.dias) for r in analytics.balance_recovery_days(ledger).collect()}
    flows = [(r[1], r[4] if r[3] == "ingreso" else -r[4]) for r in rows]
    balances, total = [], D(0)
    for day, f in flows:
        total += f
        balances.append((day, f, total))
    want = {}
    for i, (day, f, _) in enumerate(balances):
        if f < 0:
            level = balances[i - 1][2] if i > 0 else D(0)
            found = next((d for d, _, b in balances[i + 1:] if b >= level), None)
            want[day] = (level, found, (found - day).days if found else None)
    assert got == want


def test_trend_matches_numpy(spark):
    rnd = random.Random(4)
    base = dt.date(2019, 1, 1)
    rows = [(i, base + dt.timedelta(days=i * 3), 1, "ingreso", D(1000 + 5 * i + rnd.randrange(-50, 50)), "PEN", "A", None)
            for i in range(200)]
    r = analytics.net_flow_trend(_ledger(spark, rows)).first()
    x = np.array([i * 3 for i in range(200)], dtype=float)
    y = np.array([float(row[4]) for row in rows])
    slope, intercept = np.polyfit(x, y, 1)
    r2 = 1 - ((y - (slope * x + intercept)) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert r.n_dias == 200
    assert math.isclose(r.pendiente, slope, rel_tol=1e-9)
    assert math.isclose(r.intercepto, intercept, rel_tol=1e-9)
    assert math.isclose(r.r2, r2, rel_tol=1e-9)


def test_forecast_shape_and_balance(spark):
    base = dt.date(2024, 1, 1)
    rows = [(i, base + dt.timedelta(days=i), 1, "ingreso" if i % 7 else "egreso", D(100), "PEN", "A", None) for i in range(120)]
    out = analytics.net_flow_forecast(_ledger(spark, rows), horizon_days=14).orderBy("fecha").collect()
    assert len(out) == 14 and out[0].fecha == base + dt.timedelta(days=120)
    last_balance = sum(100 if i % 7 else -100 for i in range(120))
    assert math.isclose(out[0].saldo_proyectado, last_balance + out[0].flujo_pronosticado, rel_tol=1e-9)


def test_repartitioning_changes_nothing(spark, sf0001):
    from caudal import jobs
    from caudal.sources import tables
    ledger = tables.stored_ledger(spark, sf0001)
    a = analytics.rolling_30d_net_flow(ledger).collect()
    b = analytics.rolling_30d_net_flow(ledger.repartition(17)).collect()
    assert sorted(a) == sorted(b)
    daily = jobs.daily_report(spark, sf0001)
    last = daily.groupBy("moneda").agg(F.max_by("saldo_acumulado", "fecha").alias("s")).collect()
    net = jobs.clean_movements(spark, sf0001).groupBy("moneda").agg(F.sum("monto_neto").alias("s")).collect()
    assert sorted(last) == sorted(net)
