"""Analyses without reference SQL against plain-Python versions, on the sheets and on small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import re
import uuid
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from plant_analytics.operators import companies, levels
from plant_analytics.plans import dashboard, jobs
from plant_analytics.sources.store import read_current
from tests.frames import make

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def latest(root: str, name: str, key: str) -> pd.DataFrame:
    return pd.read_parquet(f"{root}/{name}.parquet").sort_values("Entry_Time").drop_duplicates(key, keep="last")


@FOLDERS
def test_cut_to_sew_time(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    cut, sewn = defaultdict(Counter), defaultdict(Counter)
    for r in latest(root, "cutting_data", "Cutting_ID").itertuples():
        good = r.Cut_Qty - (0 if r.Reject_Qty != r.Reject_Qty else r.Reject_Qty)
        if good > 0:
            cut[r.Order_ID][r.Cutting_Date] += int(good)
    for r in latest(root, "production_data", "Run_ID").itertuples():
        if r.Actual_Qty > 0:
            sewn[r.Order_ID][r.Production_Date] += int(r.Actual_Qty)
    want = {}
    for order in cut.keys() & sewn.keys():
        # One entry per piece, in order.
        dates = zip(*(np.repeat(pd.to_datetime(sorted(d)).to_numpy(), [d[k] for k in sorted(d)]) for d in (sewn[order], cut[order])))
        waits = Counter(int((s - c) / np.timedelta64(1, "D")) for s, c in dates)
        n = sum(waits.values())
        want[order] = (n, sum(w * k for w, k in waits.items()) / n, max(waits), sum(k for w, k in waits.items() if w < 0))
    got = {r["Order_ID"]: tuple(r)[1:] for r in jobs.cut_to_sew_time(spark, root).collect()}
    assert got.keys() == want.keys() and len(want) > 5
    assert all(g[0::2] == w[0::2] and g[3] == w[3] and math.isclose(g[1], w[1], abs_tol=1e-9) for g, w in ((got[k], want[k]) for k in want))


@FOLDERS
def test_staff_retention(spark, data_dir, folder):
    root, end = f"{data_dir}/{folder}", dt.date(2026, 1, 1)
    left = defaultdict(list)
    for r in pd.read_parquet(f"{root}/employee_master.parquet").itertuples():
        left[r.Employee_ID, r.Department, r.Join_Date].append(r.Exit_Date)
    lengths = defaultdict(list)
    for (_, department, joined), exits in left.items():
        known = [e for e in exits if e is not None and e == e]
        last = max(known) if known and max(known) < end else None
        if joined < end and (last or end) >= joined:
            lengths[department].append((((last or end) - joined).days, last is not None))
    want = {}
    for department, own in lengths.items():
        for after in (30, 90, 180, 365, 730):
            share = 1.0
            for d in sorted({n for n, ended in own if ended and n <= after}):
                share *= 1 - sum(n == d and ended for n, ended in own) / sum(n >= d for n, _ in own)
            want[department, after] = (len(own), sum(n >= after for n, _ in own), share)
    got = {(r["Department"], r["after_days"]): tuple(r)[2:] for r in jobs.staff_retention(spark, root).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][:2] == want[k][:2] and math.isclose(got[k][2], want[k][2], abs_tol=1e-9) for k in want)


def plain_periods(values: list[int], min_days: int, strictness: float) -> tuple[float, int]:
    """Least total and number of periods over all ways to cut a short series."""
    n = len(values)
    v = sum((a - b) ** 2 for a, b in zip(values, values[1:])) / (n - 1) / 2

    def apart(x: list[int]) -> float:
        return sum((a - sum(x) / len(x)) ** 2 for a in x)

    found = []
    for k in range(n // min_days):
        for inner in itertools.combinations(range(min_days, n), k):
            cuts = [0, *inner, n]
            if all(b - a >= min_days for a, b in zip(cuts, cuts[1:])):
                found.append((round(sum(apart(values[a:b]) for a, b in zip(cuts, cuts[1:])) + k * strictness * v * math.log(n), 6), k + 1))
    return min(found)


def test_periods_are_the_best_ones():
    random = np.random.default_rng(3)
    for k in range(60):
        values = random.integers(90, 110, 15) + np.repeat(random.choice([0, 0, 40, 90], 3), 5)
        cuts = levels.steady_periods(values.astype(float), 3, 1.0)
        total = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(cuts, cuts[1:]))
        v = (np.diff(values) ** 2).mean() / 2
        assert (round(total + (len(cuts) - 2) * v * math.log(15), 6), len(cuts) - 1) == plain_periods(values.tolist(), 3, 1.0)
    assert levels.steady_periods(np.full(40, 7.0), 7, 3) == [0, 40] and levels.steady_periods(np.arange(13.0), 7, 3) == [0, 13]


def test_line_output_shifts(spark, data_dir):
    day = dt.date(2025, 1, 1)
    runs = [dict(Run_ID=k, Factory_ID="F", Line_ID="L", Production_Date=day + dt.timedelta(k), Actual_Qty=100 + 200 * (k >= 20) + k % 2,
                 Entry_Time=dt.datetime(2025, 6, 1)) for k in range(45)]
    stale = {**runs[3], "Actual_Qty": 9999, "Entry_Time": dt.datetime(2025, 5, 1)}
    rows = sorted(map(tuple, levels.line_output_shifts(make(spark, "production_data", [*runs, runs[5], stale])).collect()))
    assert rows == [("F", "L", day, dt.date(2025, 1, 20), 20, 100.5, None), ("F", "L", dt.date(2025, 1, 21), dt.date(2025, 2, 14), 25, 300.48, 300.48 - 100.5)]
    p = latest(f"{data_dir}/odd", "production_data", "Run_ID").dropna(subset=["Actual_Qty"])
    days = {k: len(g) for k, g in p.groupby(["Factory_ID", "Line_ID", "Production_Date"], dropna=False).size().groupby(level=[0, 1], dropna=False)}
    total = Counter()
    for r in jobs.line_output_shifts(spark, f"{data_dir}/odd").collect():
        total[r["Factory_ID"], r["Line_ID"]] += r["day_count"]
    assert total == days


@FOLDERS
def test_like_for_like_defect_rates(spark, data_dir, folder):
    q = pd.read_parquet(f"{data_dir}/{folder}/quality_data.parquet").drop_duplicates("Inspection_ID")
    q = q[(q.Inspection_Qty > 0) & (q.Defect_Qty >= 0) & (q.Defect_Qty <= q.Inspection_Qty)]
    lines = sorted(set(zip(q.Factory_ID, q.Line_ID)))
    # A dense fit: one column per effect.
    names = [*lines, *sorted(q.Style_ID.dropna().unique()), *sorted(q.Inspection_Stage.unique())]
    column = {name: k + 1 for k, name in enumerate(names)}
    x = np.zeros((len(q), len(names) + 1))
    x[:, 0] = 1
    for row, r in enumerate(q.itertuples()):
        for name in ((r.Factory_ID, r.Line_ID), r.Style_ID, r.Inspection_Stage):
            if name in column:
                x[row, column[name]] = 1
    n, d, ridge = q.Inspection_Qty.to_numpy(float), q.Defect_Qty.to_numpy(float), np.r_[0, np.ones(len(names))]
    beta = np.zeros(len(names) + 1)
    beta[0] = math.log(d.sum() / (n.sum() - d.sum()))
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ beta))
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (n * p - d) + ridge * beta)
        beta -= step * min(1, 2 / np.abs(step).max())
    got = {(r["Factory_ID"], r["Line_ID"]): r for r in jobs.like_for_like_defect_rates(spark, f"{data_dir}/{folder}").collect()}
    assert sorted(got) == lines
    for line in lines:
        own = q[(q.Factory_ID == line[0]) & (q.Line_ID == line[1])]
        assert got[line]["inspection_qty"] == own.Inspection_Qty.sum() and math.isclose(got[line]["defect_rate"], own.Defect_Qty.sum() / own.Inspection_Qty.sum())
        assert math.isclose(got[line]["odds_ratio"], math.exp(beta[column[line]]), rel_tol=1e-6)


def test_lines_without_any_defect_are_equal(spark):
    rows = [dict(Inspection_ID=k, Factory_ID="F", Line_ID=f"L{k % 2}", Inspection_Stage="End", Inspection_Qty=10, Defect_Qty=0) for k in range(4)]
    from plant_analytics.operators.like_for_like import like_for_like_defect_rates
    assert sorted(tuple(r)[2:] for r in like_for_like_defect_rates(make(spark, "quality_data", rows)).collect()) == [(20, 0.0, 1.0)] * 2


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain_groups(rows: list[tuple]) -> set[tuple]:
    """(kind, code, smallest code, size) of all codes in groups, comparing every name with every other."""
    names = defaultdict(set)
    for kind, code, name in rows:
        if code is not None and name is not None:
            names[kind, code].add(" ".join(name.lower().split()))
    first = {c: c for c in names}
    for (a, own), (b, other) in itertools.combinations(names.items(), 2):
        if a[0] == b[0] and any(abs(len(x) - len(y)) <= 2 and re.sub("[^0-9]", "", x) == re.sub("[^0-9]", "", y) and edits(x, y) <= 2
                                for x in own for y in other):
            low, high = sorted((first[a], first[b]))
            first = {c: low if f == high else f for c, f in first.items()}
    sizes = Counter(first.values())
    return {(*c, f[1], sizes[f]) for c, f in first.items() if sizes[f] > 1}


def test_duplicate_companies(spark, data_dir):
    # Company names made up for the test.
    base = ["Nordwolle Trading", "Nordwole  trading ", "NORDWOLLE TRADNG", "Nordwolle Trade", "Unit 12 Mills", "Unit 13 Mills", "unit 12 mill", "ab", "c", "", " ", "xyz",
            "Éclat Textile", "éclat textiles", "Eclat Textiles", "Long Chain A", "Long Chain AB", "Long Chain ABCD", "Long Chain ABCDEF", None]
    suppliers = [dict(Supplier_ID=f"S{k:02}", Supplier_Name=n) for k, n in enumerate(base)] + [
        dict(Supplier_ID="S00", Supplier_Name="Quite Another"), dict(Supplier_ID="S50", Supplier_Name="quite other"), dict(Supplier_ID=None, Supplier_Name="xyz")]
    buyers = [dict(Buyer_ID="B1", Buyer_Name="Nordwolle Trading"), dict(Buyer_ID="B1", Buyer_Name="Nordwolle Trading"), dict(Buyer_ID="B2", Buyer_Name="xyz")]
    got = companies.duplicate_companies(make(spark, "supplier_master", suppliers), make(spark, "buyer_master", buyers)).collect()
    want = plain_groups([("supplier", s["Supplier_ID"], s["Supplier_Name"]) for s in suppliers] + [("buyer", b["Buyer_ID"], b["Buyer_Name"]) for b in buyers])
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 10
    root = f"{data_dir}/odd"
    rows = [(kind, *r) for kind, name, columns in (("supplier", "supplier_master", ["Supplier_ID", "Supplier_Name"]), ("buyer", "buyer_master", ["Buyer_ID", "Buyer_Name"]))
            for r in pd.read_parquet(f"{root}/{name}.parquet", columns=columns).itertuples(index=False)]
    assert {tuple(r) for r in jobs.duplicate_companies(spark, root).collect()} == plain_groups(rows)


def test_dashboard_model(spark, data_dir, scratch):
    root, out = f"{data_dir}/odd", os.path.join(scratch, f"dashboard-{uuid.uuid4().hex[:8]}")
    counts = {r["table_name"]: (r["row_count"], r["added_rows"]) for r in dashboard.dashboard_model(spark, root, out).collect()}
    sheets = {name: pd.read_parquet(f"{root}/{name}.parquet") for name, _ in (*dashboard.MASTERS.values(), *dashboard.FACTS.values())}
    for table, (sheet, keys) in dashboard.MASTERS.items():
        keys = list(keys)
        every = pd.concat([s[keys] for s in sheets.values() if set(keys) <= set(s.columns)]).dropna().drop_duplicates()
        known = sheets[sheet][keys].dropna().drop_duplicates()
        assert counts[table] == (len(every), len(every) - len(known))
        written = read_current(spark, out, table)
        assert written.columns == list(sheets[sheet].columns) and written.select(*keys).distinct().count() == len(every)
    newest = sheets["order_master"].sort_values("Last_Updated").drop_duplicates("Order_ID", keep="last").set_index("Order_ID").Order_Status
    assert all(r["Order_Status"] == newest.get(r["Order_ID"]) for r in read_current(spark, out, "order").collect())
    for table, (sheet, key) in dashboard.FACTS.items():
        assert counts[table] == (sheets[sheet][key].nunique(), 0)
