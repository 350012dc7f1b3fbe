"""All credentials here are made up for the tests."""

import pytest

from tidemark.llm.secret_scan import BASE_RULES, RULES, Ledger, Rule

KEY = "AKIA" + "Q7" * 8
LINES = [
    ("assign", "password = hunter2hunter2", [(0, 25)]),
    ("assign", "my API_KEY: 'abcdefgh' and Token=\"12345678\"", [(3, 21), (27, 42)]),
    ("assign", "token: short", []),
    ("assign", "passwd=token= abcdefghij", []),
    ("assign", "ſecret=abcdefgh", []),
    ("assign", "é🙂 secret=abcdefgh", [(3, 18)]),
    ("access", f"x{KEY}x", [(1, 21)]),
    ("access", "AKIA123", []),
    ("hex", "g" + "0af" * 11, [(1, 34)]),
    ("hex", "0af" * 10, []),
    ("private_key", "-----BEGIN RSA PRIVATE KEY-----\nAAAA\n-----END RSA PRIVATE KEY-----", [(0, 66)]),
    ("login", "see https://bob:pa55@host/x", [(4, 21)]),
]


@pytest.mark.parametrize("kind, text, spans", LINES)
def test_rules(kind, text, spans):
    assert next(r for r in RULES if r.kind == kind).spans(text) == spans


def spans_of(frame, key="path"):
    return sorted(((r[key], [(f.kind, f.start, f.stop) for f in r.found]) for r in frame.collect()), key=str)


FILES = "path string, text string, blob string, copy int"


def test_each_text_is_scanned_once_per_rule_version(spark, scratch):
    ledger = Ledger(spark, f"{scratch}/ledger")
    secret, clean = f"{KEY} password={'0af' * 12}", "nothing here"
    first = [("a", secret, "x", 1), ("b", secret, None, None), ("c", clean, "x", 1), ("d", None, "x", 1), ("d", "", "x", 1), (None, clean, "x", 1)]
    found = spans_of(ledger.scan(spark.createDataFrame(first, FILES), BASE_RULES))
    of_secret = [("access", 0, 20), ("assign", 21, 66), ("hex", 30, 66)]
    assert found == sorted([("a", of_secret), ("b", of_secret), ("c", []), ("d", []), ("d", []), (None, [])], key=str)
    assert ledger.rows().count() == 3

    later = [*first, ("a", secret + " ", "x", 1), ("e", secret, "x", 1)]
    found = spans_of(ledger.scan(spark.createDataFrame(later, FILES), BASE_RULES))
    assert found.count(("a", of_secret)) == 2 and ("e", of_secret) in found
    assert ledger.rows().count() == 4

    newer = (*BASE_RULES[:2], Rule("hex", r"[0-9a-f]{36,}", version=2))
    assert ("e", of_secret) in spans_of(ledger.scan(spark.createDataFrame(later, FILES), newer))
    added = ledger.rows().where("size(rules) = 1").collect()
    assert len(added) == 4 and all(r.rules == ["hex/2"] for r in added)
    ledger.scan(spark.createDataFrame(later, FILES), newer)
    assert ledger.rows().count() == 8


def test_same_start_follows_the_order_of_rules(spark, scratch):
    rules = (Rule("b", "ab"), Rule("a", "abc"))
    files = spark.createDataFrame([("x", "abc", "", 1)], FILES)
    assert spans_of(Ledger(spark, f"{scratch}/ledger").scan(files, rules)) == [("x", [("b", 0, 2), ("a", 0, 3)])]


def test_no_files(spark, scratch):
    ledger = Ledger(spark, f"{scratch}/ledger")
    assert ledger.scan(spark.createDataFrame([], FILES)).count() == 0
    assert ledger.scan(spark.createDataFrame([], FILES)).count() == 0
