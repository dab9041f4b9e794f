import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from horae.llm import exact_copies, near_copies
from horae.llm.exact_copies import add_documents, copies_of, drop_copies, find_copies
from horae.llm.near_copies import choose_bands, drop_near, join_near
from horae.session import ScratchSpace
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, digest int, node string"


def table(spark, rows):
    return spark.createDataFrame([(i, t, 0, None) for i, t in rows], SCHEMA)


def check_copies(rows, found):
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    expected = Counter()
    for ids in groups.values():
        keep = max(ids, key=lambda x: (x is not None, x or 0))
        expected.update((i, keep, len(ids)) for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in found) == expected
    kept = Counter(r.digest if len(groups) > 1 else b"" for r in found if r.kept)
    assert sum(kept.values()) == len(groups)


ROWS = [(1, "a"), (2, "a"), (2, "a"), (3, "b"), (4, None), (5, ""), (None, "c"), (None, "c"), (6, "A"), (6, "x"), (7, "a "), (None, "x")]


def test_exact_copies(spark):
    docs = table(spark, ROWS)
    check_copies(ROWS, find_copies(docs).collect())
    stay = drop_copies(docs)
    assert stay.columns == docs.columns
    assert sorted((str(r.doc_id), r.text or "") for r in stay.collect()) == sorted([("2", "a"), ("3", "b"), ("5", ""), ("None", "c"), ("6", "A"), ("6", "x"), ("7", "a ")])
    assert find_copies(docs.limit(0)).collect() == [] and drop_copies(docs.limit(0)).collect() == []


def test_state_lasts_between_calls_and_full_texts_count(spark, scratch):
    docs = table(spark, ROWS)
    for rows in (ROWS[:5], ROWS[5:]):
        add_documents(table(spark, rows), f"{scratch}/real")
    check_copies(ROWS, copies_of(spark, f"{scratch}/real").collect())
    # A digest of no use: all texts share it.
    add_documents(docs, f"{scratch}/weak", digest=F.lit(b"same").cast("binary"))
    check_copies(ROWS, copies_of(spark, f"{scratch}/weak").collect())


def test_bands():
    bands, rows = choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999


def grams(text):
    words = near_copies.WORD.findall((text or "").encode().lower())
    size = min(5, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


@pytest.mark.parametrize("seed", range(2))
def test_near_copies_as_all_pairs(spark, seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    rows = [(None, "w1 w2"), (900, "W1, w2!"), (901, ""), (902, None), (903, "?"), (904, "w1")]
    for i in range(60):
        text = rng.choices(words, k=rng.choice([4, 30, 80, 200]))
        for _ in range(rng.choice([1, 1, 2, 4])):
            own = list(text)
            for _ in range(rng.choice([0, 0, 1, 2])):
                own[rng.randrange(len(own))] = rng.choice(words)
            rows.append((rng.randrange(400), " ".join(own)))
    rows.append(rows[-1])
    docs = table(spark, rows)
    texts = sorted({t or "" for _, t in rows})
    sets, links, root = {t: grams(t) for t in texts}, Counter(), {t: t for t in texts}

    def top(t):
        while root[t] != t:
            t = root[t]
        return t

    for a, b in combinations(texts, 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links.update((a, b))
            root[top(a)] = top(b)
    ids = {}
    for i, t in rows:
        ids.setdefault(top(t or ""), []).append(i)
    least = {k: min(v, key=lambda x: (x is None, x or 0)) for k, v in ids.items()}
    expected = Counter((i, least[top(t or "")], links[t or ""]) for i, t in rows)
    assert Counter((r.doc_id, r.class_id, r.n_links) for r in join_near(docs).collect()) == expected
    stay = drop_near(docs)
    assert stay.columns == docs.columns
    assert Counter(top(r.text or "") for r in stay.collect()) == Counter(ids.keys())


@pytest.mark.parametrize("block", [2048, 40])
def test_large_group_and_empty_table(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", block)
    rng = random.Random(3)
    base = [f"v{i}" for i in range(400)]
    rows = []
    for i in range(150):
        own = list(base)
        own[rng.randrange(400)] = f"x{i}"
        rows.append((i, " ".join(own)))
    found = join_near(table(spark, rows)).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 149)}
    assert join_near(table(spark, []).limit(0)).collect() == [] and drop_near(table(spark, [])).collect() == []


@pytest.mark.parametrize("block", [2048, 7])
def test_classes_within_a_crowded_bucket_are_whole(spark, monkeypatch, block):
    """Texts that are near only a few others, in a bucket far larger than its pivots."""
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", block)
    sets, members, expected = [], [], {}
    for i in range(60):
        own = list(range(1000 * (i // 3), 1000 * (i // 3) + 100))
        own[i % 3] = 10**6 + i
        node = bytes([i * 37 % 60])
        sets.append((node, own))
        members.append((1, node, len(own), True))
        expected.setdefault(i // 3, set()).add(node)
    space = ScratchSpace(spark)
    classes = near_copies.find_classes(
        spark.createDataFrame(members, "bucket long, node binary, size int, large boolean"), spark.createDataFrame(sets, "node binary, grams array<long>"), 0.8, space
    )
    found = {}
    for r in classes.collect():
        found.setdefault(bytes(r.root), {bytes(r.root)}).add(bytes(r.node))
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, expected.values()))
    space.release()


def test_joining_links_join_what_all_links_do():
    rng = np.random.default_rng(5)
    for count in (1, 12, 40):
        linked = np.triu(rng.random((count, count)) < 1.2 / count, 1)
        few = np.zeros_like(linked)
        for a, b in (links := near_copies.joining_links(linked | linked.T)):
            few[a, b] = True
        reach = [np.linalg.matrix_power(np.eye(count) + x + x.T, count) > 0 for x in (linked, few)]
        assert (reach[0] == reach[1]).all() and len(links) == count - len(np.unique(reach[0], axis=0))
