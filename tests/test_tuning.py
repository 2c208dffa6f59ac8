"""Every combination of clustering parameters against a clustering of its own."""

from __future__ import annotations

import random
from collections import Counter

from recoflow.operators.tuning import MIN_SAMPLES, RADII, tune_clustering
from recoflow.plans import similarity_jobs, training_jobs
from tests.brute_force import sequential_dbscan, set_distances
from tests.conftest import duck_views


def single_runs(catalog, sets, radii, min_samples):
    distances = set_distances([sets[s] for s in catalog])
    for eps in radii:
        for m in min_samples:
            sizes = Counter(sequential_dbscan(catalog, distances, eps, m).values())
            noise = sizes.pop(-1, 0)
            yield eps, m, len(sizes), int(((distances <= eps).sum(axis=1) >= m).sum()), noise, max(sizes.values(), default=0)


def test_grid_over_random_sets(spark):
    rng = random.Random(4)
    catalog = [f"s{i:02d}" for i in range(45)]
    groups = [[f"c{rng.randrange(60)}" for _ in range(rng.randint(0, 25))] for _ in range(6)]
    sets = {s: set(rng.sample(group := rng.choice(groups), int(len(group) * rng.random()))) | (
        {f"x{rng.randrange(99)}" for _ in range(rng.randrange(4))}) for s in catalog}
    sizes = spark.createDataFrame([(s, len(sets[s])) for s in catalog], "service string, n long")
    shared = spark.createDataFrame([(a, b, len(sets[a] & sets[b])) for a in catalog for b in catalog
                                    if a < b and sets[a] & sets[b]], "service string, other string, shared long")
    radii = [1.0, 1.5, 2.0, 2.5, 3.0, 4.0]
    expected = sorted(single_runs(catalog, sets, radii, MIN_SAMPLES))
    assert sorted(map(tuple, tune_clustering(sizes, shared, radii).collect())) == expected
    assert len({row[2] for row in expected}) > 3


def test_job_equals_27_single_runs(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    con = duck_views(tables_dir)
    sets = {r[0]: set() for r in con.execute("SELECT id FROM service").fetchall()}
    for client, service in con.execute(similarity_jobs.CATALOG_ACTIVE_SQL).fetchall():
        sets[service].add(client)
    found = sorted(map(tuple, training_jobs.tune_service_clustering(spark, tables_dir).collect()))
    assert found == sorted(single_runs(sorted(sets), sets, RADII, MIN_SAMPLES)) and len(found) == 27
