"""Secret scans against plain regular expressions, and scans that follow each other."""

import re

import pytest
from pyspark.sql import functions as F

from shelfshare.llm import jobs, secret_ledger
from shelfshare.llm.secret_ledger import Ledger, Rule

# Made-up credentials.
KEY = "AKIA" + "ABCDEFGH12345678"
TEXTS = [
    f'é password = "{KEY}" and token:abcdef api_key=0123456789abcdef0123 TOKEN==longenough123',
    "token=secret:abcdefghijklmnop",
    None,
    "",
    "deadbeef" * 3 + " x " + KEY + " " + "deadbeef" * 2,
    "-----BEGIN RSA PRIVATE KEY----- 字字 secret='AAAAAAAAAAAA'",
    "nothing here",
]


def plain(text):
    text = text or ""
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(found))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, len(t or ""), "x") for i, t in enumerate(texts)], "doc_id long, text string, n_chars long, blob string")


def test_places_of_all_kinds(spark, tmp_path):
    docs = frame(spark, TEXTS + TEXTS)
    got = {r.doc_id: r for r in secret_ledger.report(docs, Ledger(spark, str(tmp_path / "ledger"))).collect()}
    assert [got[i].base_spans for i in range(len(got))] == [plain(t) for t in TEXTS + TEXTS]
    assert got[5].spans.startswith("private_key:0:31,") and got[0].n_assign == 3


def test_private_keys_are_found_whole(spark, tmp_path):
    # Made-up keys.
    first, last = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    lines = ["MIIEab+/" * 8] * 3 + ["Qz09"]
    body = "\n".join(lines)
    keys = [
        f"{first}\n{body}\n{last}",
        f"{first}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n{body}\n{last}",
        f"{first}\n{body}",
        f"{first}\nProc-Type: 4,ENCRYPTED\n\n{body}",
        f"{first} {' '.join(lines[:3])} Qz0=",
        "\\n".join([first, *lines, last]),
        "\\n".join([first, *lines]),
        f"{first}\n" + "\n".join(lines[:1] * 20000) + f"\n{last}",
        first,
    ]
    docs = frame(spark, [f"before {k}\nand after - {first}" for k in keys])
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    got = {r.doc_id: r.spans for r in secret_ledger.report(docs, ledger).collect()}
    assert [f"private_key:7:{7 + len(k)}" in got[i].split(",") for i, k in enumerate(keys)] == [True] * len(keys)
    assert {r.text for r in secret_ledger.redacted(docs, ledger).collect()} == {"before [secret]\nand after - [secret]"}


def test_only_new_texts_and_rules_are_scanned(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    old, new = Rule("word", "a+"), Rule("word", "b+", version=2)
    first = frame(spark, ["aa b", "c"])
    assert {(r.start, r.stop) for r in ledger.scan(first, (old,)).collect()} == {(0, 2)}
    scanned = ledger.scanned().count()
    assert ledger.scan(first, (old,)).count() == 1 and ledger.scanned().count() == scanned
    ledger.scan(frame(spark, ["aa b", "xa"]), (old,))
    assert ledger.scanned().count() == scanned + 1
    assert {(r.start, r.stop) for r in ledger.scan(first, (new,)).collect()} == {(3, 4)}


@pytest.mark.parametrize("few", [1 << 17, 0])
def test_secrets_are_cut_out(spark, tmp_path, monkeypatch, few):
    monkeypatch.setattr(secret_ledger, "MAX_BROADCAST_SPANS", few)
    docs = frame(spark, TEXTS)
    got = secret_ledger.redacted(docs, Ledger(spark, str(tmp_path / "ledger")))
    assert got.columns == docs.columns
    rows = {r.doc_id: r for r in got.collect()}
    assert rows[4].text == "[secret] x [secret] [secret]" and rows[4].n_chars == 28
    assert rows[5].text == "[secret] 字字 [secret]'"
    assert [rows[i].text for i in (2, 3, 6)] == [None, "", "nothing here"]
    assert secret_ledger.redacted(docs.limit(0), Ledger(spark, str(tmp_path / "other"))).count() == 0


def test_a_lasting_ledger_scans_only_new_texts(spark, tmp_path):
    # Made-up credentials.
    folder = str(tmp_path / "corpus")
    put = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    texts = ["password = abcdefghijkl1", "nothing", "nothing"]
    scanned = lambda: sorted(r.n for r in secret_ledger.session_ledger(spark).scanned().groupBy("blob").agg(F.count("*").alias("n")).collect())
    spark.conf.set(secret_ledger.LEDGER_CONF, str(tmp_path / "ledger"))
    try:
        put(texts)
        first = {r.doc_id: tuple(r) for r in jobs.document_secrets(spark, folder).collect()}
        assert scanned() == [1, 1]
        put([*texts, "token: mnopqrstuvwx2"])
        second = {r.doc_id: tuple(r) for r in jobs.document_secrets(spark, folder).collect()}
        assert scanned() == [1, 1, 1]
    finally:
        spark.conf.unset(secret_ledger.LEDGER_CONF)
    assert first == {i: second[i] for i in first}
    assert [second[i][1] for i in range(4)] == [1, 0, 0, 1]
