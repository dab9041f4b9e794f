import hashlib
import random
import re

import numpy as np
import pytest

from horae.llm.personal_data import KINDS, Tagger, all_spans, fit_tagger, passes_luhn, pattern_spans, tagged_spans, train_tagger
from horae.llm.queries import personal_data_spans


def plain_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    found = []
    for k, kind in enumerate(KINDS):
        for m in re.finditer(patterns[kind], text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(x) <= 255 for x in re.findall("[0-9]+", m[0])), "card": 12 <= len(digits) <= 19 and passes_luhn(digits), "phone": 9 <= len(digits) <= 15}
            if good[kind]:
                found.append((m.start(), k, m.end()))
    return sorted(found)


def test_patterns_as_plain_search():
    rng = random.Random(4)
    # Made-up pieces of addresses and numbers.
    pieces = ["a", "b.c", "@", "x@y.z", "1", "23", ".", "-", " ", "+", "(", "1.2.3.4", "+49 30 1234567", "4111 1111 1111 1111", "é", "_", "%", "\n", "300.1.1.1"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 12)))
        assert pattern_spans(text) == plain_spans(text), text
    assert pattern_spans("a" * 200_000 + "@" + "1" * 200_000) == []


def test_gradient():
    rng = np.random.default_rng(3)
    tagger = Tagger({name: x.astype(np.float64) for name, x in Tagger.new().values.items()})
    chars, tags = rng.integers(0, 128, (3, 64)), rng.integers(0, 9, (3, 64))

    def likelihood():
        from horae.llm.personal_data import log_sum

        scores, _ = tagger.emissions(chars)
        moves, total = tagger.values["moves"], scores[0]
        own = scores[0][np.arange(3), tags[:, 0]].copy()
        for t in range(1, 64):
            total = log_sum(total[:, :, None] + moves, 1) + scores[t]
            own += scores[t][np.arange(3), tags[:, t]] + moves[tags[:, t - 1], tags[:, t]]
        return (own - log_sum(total, 1)).mean()

    slopes = tagger.slopes(chars, tags)
    for name, at in (("out", (3, 2)), ("moves", (1, 4)), ("w0", (5, 30)), ("w1", (14, 61)), ("embed", (chars[0, 0], 3))):
        value = tagger.values[name][at]
        tagger.values[name][at] = value + 1e-4
        high = likelihood()
        tagger.values[name][at] = value - 1e-4
        assert slopes[name][at] == pytest.approx((high - likelihood()) / 2e-4, rel=0.02, abs=1e-4), name
        tagger.values[name][at] = value


def test_the_window_that_sees_a_character_best_decides():
    class Fixed:
        """Gives the windows of a text fixed tags."""

        def __init__(self, *tags):
            self.tags = np.zeros((2, 64), np.int64)
            for window, start, end in tags:
                self.tags[window, start:end] = 8
                self.tags[window, start] = 7

        def decode(self, chars):
            return self.tags

    # Windows start at 0 and 32.
    text = "x" * 40 + "1" + "x" * 59
    assert tagged_spans(text, Fixed((1, 4, 14))) == []
    assert tagged_spans(text, Fixed((0, 50, 60))) == []
    assert tagged_spans(text, Fixed((0, 36, 46))) == [(36, 3, 46)]
    assert tagged_spans(text, Fixed((0, 40, 56), (1, 8, 24))) == [(40, 3, 56)]


def test_documents(spark, data_dir, odd_dir):
    texts = {}
    for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect():
        spans = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in plain_spans(r.text or ""))
        texts.setdefault(r.doc_id, set()).add((hashlib.sha256(spans.encode()).hexdigest(), spans))
    rows = personal_data_spans(spark, odd_dir).collect()
    for r in rows:
        base = dict(texts[r.doc_id])
        assert r.base_sha256 in base
        assert set(filter(None, base[r.base_sha256].split(","))) <= set(r.spans.split(","))
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    tagger = train_tagger(docs.where("doc_id % 2 = 0"))
    known = hits = found = 0
    for r in docs.where("doc_id % 2 = 1 and text rlike '[0-9@]'").collect():
        base, tagged = set(pattern_spans(r.text)), set(tagged_spans(r.text, tagger))
        known, hits, found = known + len(base), hits + len(base & tagged), found + len(tagged)
    assert hits > 0.8 * known and hits > 0.6 * found
    assert train_tagger(docs.limit(0)) is None and all_spans("1.2.3.4", None)[1] == [(0, 1, 7)]
