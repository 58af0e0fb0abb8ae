"""Credentials in made-up texts, against plain searches and counts."""

from __future__ import annotations

import re

from tallyhall.llm import secret_scan

SCHEMA = "doc_id string, text string, repository string, owner string, kind int, value string"
#: Made up for the test.
HEX, OWN, COMMON = "0123456789abcdef0123", "Xk29fQz7LmT4vRb81NcW", "Qw3rTy7UiOp9AsDf2GhJ"


def spans_of(spark, rows):
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA)
    return {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.find_secrets(docs).collect()}


def test_patterns(spark):
    texts = {
        "assigned": f"é API_KEY = '{HEX}' and token:short", "after": "secret: token: abcdefghijklmnop",
        "twice": "password=token=abcdefghijkl", "access": "AKIAABCDEFGHIJKLMN AKIAABC", "folded": "toKen=abcdefghijklmnop",
        "null": None, "empty": "", "long": "word " * 50_000 + f"passwd={HEX}"}
    found = spans_of(spark, [(key, text, key, "me") for key, text in texts.items()])
    plain = [("assign", r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
             ("access", "(AKIA[A-Z0-9]+)", 18), ("hex", "([0-9a-f]+)", 16)]
    for key, text in texts.items():
        wanted = sorted((m.start(), order, m.end()) for order, (_, pattern, least) in enumerate(plain)
                        for m in re.finditer(pattern, text or "", re.ASCII | re.IGNORECASE if order == 0 else 0) if len(m[1]) >= least)
        assert [(start, kind, end) for kind, start, end, *_ in found[key]] == [(a, plain[o][0], b) for a, o, b in wanted], key
    assert found["folded"] == [] and found["twice"] and not found["after"]


def test_values_of_few_owners_are_live(spark):
    rows = [(f"copy{i}", f"see {COMMON} and token = {HEX}", f"repo{i}", f"owner{i}") for i in range(4)]
    rows += [("mine", f"see {OWN}", "repo8", "me"), ("again", f"{OWN}.", "repo9", "me"), ("again", f"{OWN}.", "repo9", "me")]
    rows += [("named", "see aVeryLongNameWithoutDigits and averylongword1234567", None, None), ("homeless", OWN, None, None)]
    found = spans_of(spark, rows)
    for i in range(4):
        assert [(kind, repositories, owners, live) for kind, _, _, repositories, owners, live in found[f"copy{i}"]] == [
            ("assign", 4, 4, False), ("hex", 4, 4, False)]
    assert found["mine"] == [("opaque", 4, 24, 3, 2, True)] and found["again"] == [("opaque", 0, 20, 3, 2, True)]
    assert found["homeless"] == found["again"] and found["named"] == []


def test_repeated_rows_and_empty_tables(spark):
    row = ("a", f"token={HEX}", "r", "o", 1, "x")
    assert secret_scan.find_secrets(spark.createDataFrame([row, row], SCHEMA)).count() == 2
    assert secret_scan.find_secrets(spark.createDataFrame([], SCHEMA)).collect() == []
