"""Secret scans against plain patterns, and the ledger over several scans. All credentials here are invented."""

from __future__ import annotations

import hashlib
import re

import pytest

from recoflow.llm import secret_scan
from recoflow.llm.secret_scan import BASE_RULES, RULES, Rule, SecretLedger, find_secrets
from recoflow.session import work_dir

DOCS = "doc_id long, text string, blob string, rules int, spans string"
# Invented values in the shape of credentials.
TEXTS = [
    'é password = "abcdefgh12" and PASSWD:short', "token: secret\" = abcdefgh", "api-key=zzzzzzzz apiKey=zzzzzzzz",
    "AKIA" + "A1" * 6 + " AKIAAKIA AKIA" + "B" * 12 + "-", "0123456789abcdef" * 2 + " " + "f" * 31, "ſecret=abcdefghij",
    "toKen = 'x'*10 " * 50 + "secret='" + "a0" * 20 + "'", "plain words only", "", None, "-----BEGIN RSA PRIVATE KEY-----",
]


def plain_spans(text: str | None) -> list[tuple]:
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    found = [(m.start(), 1, m.end(), "assign") for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 8]
    found += [(m.start(), 2, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 3, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


@pytest.fixture()
def docs(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(100 + i, TEXTS[0]) for i in range(30)] + [(None, TEXTS[4]), (3, TEXTS[3])]
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows], DOCS)


def test_base_rules_find_what_plain_patterns_find(spark, docs):
    found = find_secrets(docs, SecretLedger(spark, work_dir(spark, "secrets"), BASE_RULES)).collect()
    expected = [(r.doc_id, plain_spans(r.text)) for r in docs.collect()]
    assert sorted(((r.doc_id, [tuple(s) for s in r.spans]) for r in found), key=repr) == sorted(expected, key=repr)


def test_only_unseen_texts_and_rules_are_scanned(spark, docs):
    ledger = SecretLedger(spark, work_dir(spark, "secrets"), BASE_RULES)
    find_secrets(docs, ledger)
    scanned = ledger.read().count()
    assert ledger.read().select("blob").distinct().count() == len({t or "" for t in TEXTS})
    find_secrets(docs, ledger)
    assert ledger.read().count() == scanned
    later = docs.limit(0).union(spark.createDataFrame([(7, "token = 99999999", "x", 1, "y"), (8, TEXTS[0], "x", 1, "y")], DOCS))
    assert [len(r.spans) for r in find_secrets(later, ledger).orderBy("doc_id").collect()] == [1, 1]
    assert ledger.read().count() == scanned + 1
    stricter = [Rule("assign", BASE_RULES[0].pattern, 2, 12, version=2), *BASE_RULES[1:]]
    again = SecretLedger(spark, ledger.path, stricter)
    assert [len(r.spans) for r in find_secrets(later, again).orderBy("doc_id").collect()] == [0, 0]
    new = again.read().where("array_contains(rules, 'assign@2')")
    assert new.count() == 2 and new.where("size(rules) > 1").count() == 0


def test_query_digests_base_spans_only(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in secret_scan.document_secrets(spark, str(tmp_path)).collect()}
    for i, text in enumerate(TEXTS):
        spans = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in plain_spans(text))
        assert rows[i].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert rows[i].n_assign == spans.count("assign") and rows[i].n_hex == spans.count("hex")
    assert rows[10].spans == "private_key:0:31" and len(RULES) > len(BASE_RULES)


def test_empty_table(spark, docs):
    assert find_secrets(docs.limit(0), SecretLedger(spark, work_dir(spark, "secrets"))).count() == 0
