"""The backtest against an evaluation that goes through the judged clients one by one."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from recoflow.plans import training_jobs as jobs
from recoflow.sources.tables import read_table
from tests.conftest import assert_same_rows


def test_backtest_equals_a_sequential_evaluation(spark, data_root):
    tables_dir, cutoff, eps = f"{data_root}/sf0.001", jobs.BACKTEST_CUTOFF, 3.0
    history, service = (read_table(spark, tables_dir, name) for name in ("history", "service"))
    before = history.where(F.col("update_time") <= F.lit(cutoff))
    labels, client_rows, service_rows, markov_rows = jobs.model_tables(before, service, eps)
    assert labels.select("cluster").distinct().count() > 1
    catalog = {r.id for r in service.collect()}
    events = [r for r in history.dropna().collect() if r.update_type in ("START", "END") and r.service in catalog]
    moment = cutoff.replace(tzinfo=None)
    latest, later = defaultdict(dict), defaultdict(set)
    for r in events:
        if r.update_time <= moment:
            times = latest[r.client, r.service]
            times[r.update_type] = max(times.get(r.update_type, r.update_time), r.update_time)
        elif r.update_type == "START":
            later[r.client].add(r.service)
    active = {pair for pair, t in latest.items() if "START" in t and ("END" not in t or t["START"] >= t["END"])}
    judged = sorted({client for client, _ in active} & set(later))

    def vectors(rows, key):
        out = defaultdict(dict)
        for r in rows.collect():
            out[r[key]][r.cluster] = r.weight
        return out

    services, clients = vectors(service_rows, "service"), vectors(client_rows, "client")
    moves = [(r.src, r.dst, r.p) for r in markov_rows.collect()]

    def nearest(v):
        rate = lambda w: round(sum((v.get(k, 0) - w.get(k, 0)) ** 2 for k in {*v, *w}) ** 0.5, 6)
        return [s for _, s in sorted((rate(w), s) for s, w in services.items())[:10]]

    def predicted(client):
        last = min(((-t["START"].timestamp(), s) for (c, s), t in latest.items() if c == client and "START" in t))[1]
        out = defaultdict(float)
        for src, dst, p in moves:
            out[dst] += services[last].get(src, 0) * p
        return out

    counts = Counter(s for _, s in active)
    popular = sorted(catalog, key=lambda s: (-counts[s], s))[:10]
    expected = []
    for method, make in (("short", lambda c: nearest(predicted(c))), ("long", lambda c: nearest(clients[c])),
                         ("popular", lambda c: popular)):
        ranks = [[i + 1 for i, s in enumerate(make(c)) if s in later[c]] for c in judged]
        expected.append((method, len(judged), sum(len(later[c]) for c in judged), sum(map(len, ranks)),
                         sum(map(bool, ranks)) / len(judged), sum(1 / r[0] for r in ranks if r) / len(judged)))
    assert_same_rows(jobs.backtest_recommender(spark, tables_dir, eps=eps).collect(), expected)
