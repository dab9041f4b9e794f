import random
import re
from hashlib import sha256

import pytest

from horae.llm import secret_scan
from horae.llm.queries import secret_spans
from horae.llm.secret_scan import BASE_RULES, KEY_RULES, Query, Rule, scan_secrets, trigram_query

RULES = BASE_RULES + KEY_RULES


def plain_spans(text, rules=RULES):
    """Every rule searched in the whole text."""
    found = []
    for k, rule in enumerate(rules):
        for m in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(m[rule.measured]) >= rule.least:
                found.append((m.start(), k, m.end()))
    return [(rules[k].kind, a, b) for a, k, b in sorted(found)]


def found_spans(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
    return [[tuple(x) for x in r.secrets] for r in scan_secrets(docs, **options).orderBy("doc_id").collect()]


def test_queries_of_expressions():
    every = lambda *trigrams: Query(frozenset(x.encode() for x in trigrams))
    assert trigram_query("AKIA[A-Z0-9]+") == every("aki", "kia")
    assert trigram_query("ab?c+d") == Query() == trigram_query("[0-9a-f]+") == trigram_query("(abcd)*x") == trigram_query("é{9}")
    assert trigram_query("(?:abc){1,}") == every("abc")
    assert trigram_query("a[bc]de") == Query(either=((every("abd", "bde"), every("acd", "cde")),))
    # "keys" asks for more than "key" and adds nothing.
    assert trigram_query("key|keys") == every("key")
    assert trigram_query("x.*(foo|b.r|bar)y") == Query()


@pytest.mark.parametrize("seed", range(3))
def test_same_as_searching_every_text(spark, monkeypatch, seed):
    """Texts of fragments made up for the test, some of which form matches."""
    monkeypatch.setattr(secret_scan, "SEGMENT_BYTES", 300)
    rng = random.Random(seed)
    parts = ["token", "TOKEN", "api", "_", "key", "=", ": ", '"', "'", "abcdef", "0123456789abcdef", "AKIA", "Z9" * 9, "é", " ", "xoxb-", "://", "a:b@c", "https", "ghp_", "K" * 36, "secret", "-----BEGIN ", "RSA ", "PRIVATE KEY-----"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(300)] + [None, ""]
    assert found_spans(spark, texts) == [plain_spans(x) for x in texts]


def test_short_matches_are_dropped_and_not_retried(spark):
    texts = ["token:token:abcdefg", "secret=abc", "secret=abcdef", "ToKen = 'abcdef'", "AKIA" + "A" * 15, "AKIA" + "A" * 16, "Key apiKey=abcdef"]
    assert found_spans(spark, texts) == [[], [], [("assign", 0, 13)], [("assign", 0, 15)], [], [("access", 0, 20)], []]


def test_long_repeated_and_clashing_inputs(spark):
    long = "é" * 3_000_000 + " password=hunter22 " + "x" * 3_000_000
    docs = spark.createDataFrame([(long, "old")] * 2, "text string, secrets string")
    rows = scan_secrets(docs).select("secrets").collect()
    assert [[tuple(x) for x in r.secrets] for r in rows] == [[("assign", 3_000_001, 3_000_018)]] * 2
    assert scan_secrets(docs.limit(0)).count() == 0
    only = Rule("ticket", "TICKET-[0-9]+")
    assert found_spans(spark, ["ticket-1", "TICKET-22"], rules=(only,)) == [[], [("ticket", 0, 9)]]


def test_documents_table(spark, data_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id", "text").collect()}
    joined = lambda spans: ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)
    rows = secret_spans(spark, f"{data_dir}/odd").collect()
    assert len(rows) == len(texts) and sum(r.n_assign for r in rows)
    for r in rows:
        base = plain_spans(texts[r.doc_id], BASE_RULES)
        assert r.base_sha256 == sha256(joined(base).encode()).hexdigest() and r.spans == joined(plain_spans(texts[r.doc_id]))
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(kind == x.kind for kind, _, _ in base) for x in BASE_RULES]
