"""JSON documents and request responses, parsed back and compared with the lists."""

from __future__ import annotations

import json

from recoflow.plans import recommend_jobs


def _lists(spark, tables_dir):
    lists = {}
    for r in recommend_jobs.recommend_all_clients(spark, tables_dir).collect():
        lists.setdefault(r["client"], []).append((r["rank"], r["service"], r["rate"]))
    return {c: [(s, rate) for _, s, rate in sorted(items)] for c, items in lists.items()}


def _same(items, expected):
    return len(items) == len(expected) and all(
        i["service"] == s and abs(i["rate"] - rate) <= 1e-9 * max(1.0, abs(rate))
        for i, (s, rate) in zip(items, expected))


def test_documents_round_trip(spark, data_root, tmp_path):
    tables_dir = f"{data_root}/sf0.001"
    expected = _lists(spark, tables_dir)
    docs = recommend_jobs.recommendation_json_documents(spark, tables_dir, str(tmp_path)).collect()
    assert {d["client"] for d in docs} == set(expected)
    for d in docs:
        assert _same(json.loads(d["document"])["result"], expected[d["client"]])


def test_responses_follow_requests(spark, data_root, tmp_path):
    tables_dir = f"{data_root}/odd"
    expected = _lists(spark, tables_dir)
    statuses = {r["request_id"]: (r["client"], r["status"])
                for r in recommend_jobs.parse_recommendation_requests(spark, tables_dir, str(tmp_path / "p")).collect()}
    responses = recommend_jobs.serve_recommendation_requests(spark, tables_dir, str(tmp_path / "s")).collect()
    assert {r["request_id"] for r in responses} == {rid for rid, (_, st) in statuses.items() if st == "ok"}
    for r in responses:
        assert r["client"] == statuses[r["request_id"]][0]
        assert _same(json.loads(r["response"])["result"], expected.get(r["client"], []))
    quarantined = spark.read.parquet(str(tmp_path / "s" / "quarantine")).collect()
    assert {q["request_id"] for q in quarantined} == {rid for rid, (_, st) in statuses.items() if st != "ok"}
    assert all(q["status"] != "ok" for q in quarantined)


def test_lists_for_requested_clients_equal_the_full_lists(spark, data_root):
    tables_dir = f"{data_root}/odd"
    full = recommend_jobs.recommend_all_clients(spark, tables_dir)
    some = sorted({r["client"] for r in full.select("client").distinct().collect()})[::3]
    # One id no table holds, made up for the test.
    wanted = spark.createDataFrame([(c,) for c in some + ["not-a-known-client"]], "client string")
    got = recommend_jobs.lists_for_clients(spark, tables_dir, wanted).collect()
    expected = [r for r in full.collect() if r["client"] in set(some)]
    assert sorted(map(tuple, got), key=lambda t: t[:2]) == sorted(map(tuple, expected), key=lambda t: t[:2])
    assert {r["client"] for r in got} == set(some)
