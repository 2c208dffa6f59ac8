"""Audiences of services against all scores, over several tasks and with many ties."""

from __future__ import annotations

import random
import re

import pytest

from recoflow.operators import tables
from recoflow.operators.audiences import nearest_clients


@pytest.mark.parametrize("size", [3, 40])
def test_audiences_equal_all_scores(spark, size):
    rng = random.Random(6)
    vector = lambda: {k: rng.choice([0.0, 0.25, 0.5, 1.0]) for k in rng.sample([-1, 0, 1, 2], rng.randint(0, 4))}
    clients = {f"c{i}": vector() for i in range(1_500)}
    services = {f"s{i}": vector() for i in range(12)}
    # One service is held by all clients but two.
    active = {(c, s) for c in clients for s in rng.sample(sorted(services), 2)} | {(c, "s3") for c in list(clients)[2:]}
    active -= {("c0", "s3"), ("c1", "s3")}
    expected = []
    for s, v in services.items():
        rates = sorted((round(sum((v.get(k, 0) - w.get(k, 0)) ** 2 for k in (-1, 0, 1, 2)) ** 0.5, 6), c)
                       for c, w in clients.items() if (c, s) not in active)
        expected += [(s, i + 1, c, rate) for i, (rate, c) in enumerate(rates[:size])]
    found = nearest_clients(
        spark.createDataFrame(list(clients.items()), "client string, clusters map<int,double>").repartition(7),
        spark.createDataFrame(list(services.items()), "service string, clusters map<int,double>"),
        spark.createDataFrame(sorted(active), "client string, service string"), size)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert sum(row[0] == "s3" for row in expected) == 2


def test_clients_are_dealt_out_by_the_number_of_pairs(spark, monkeypatch, capsys):
    monkeypatch.setattr(tables, "_TASK_PAIRS", 1_000, raising=False)
    clients = spark.createDataFrame([(f"c{i}", {0: i / 500}) for i in range(500)], "client string, clusters map<int,double>")
    services = spark.createDataFrame([(f"s{i}", {0: i / 20}) for i in range(20)], "service string, clusters map<int,double>")
    nearest_clients(clients, services, spark.createDataFrame([], "client string, service string"), 3).explain()
    assert re.search(r"rangepartitioning\(client#\d+ ASC NULLS FIRST, 10\)", capsys.readouterr().out)
