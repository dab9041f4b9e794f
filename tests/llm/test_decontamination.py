import random
from collections import Counter

from horae.llm.decontamination import drop_contaminated, find_passages


def shingles(words):
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def similarity(a, b):
    both = sum((a & b).values())
    return both / (sum(a.values()) + sum(b.values()) - both) if a and b else 0


def test_as_all_windows(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}é" for i in range(400)]
    items = [(i, rng.choices(vocabulary, k=rng.choice([5, 12, 40, 60]))) for i in range(12)]
    docs = []
    for i in range(60):
        words = rng.choices(vocabulary, k=rng.choice([3, 20, 200]))
        if i % 2:
            own = list(rng.choice(items)[1])
            for _ in range(rng.choice([0, 0, 1, 2])):
                own[rng.randrange(len(own))] = rng.choice(vocabulary)
            at = rng.randrange(len(words))
            words[at:at] = own
        docs.append((i // 2, words))
    expected = set()
    for doc_id, words in docs:
        for item_id, item in items:
            own = shingles(item)
            starts = range(max(1, len(words) - len(item) + 1))
            if max(similarity(shingles(words[s : s + len(item)]), own) for s in starts) >= 0.8:
                expected.add((doc_id, " ".join(words), item_id))
    rows = [(i, " ".join(w).upper().replace(" ", ", ", 3), 1) for i, w in docs] + [(None, None, 2), (7, "", 3)]
    table = spark.createDataFrame(rows + rows[:5], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items] + [(99, None), (98, "w1é w2é"), (0, " ".join(items[0][1]))], "item_id long, text string")
    found = find_passages(table, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(d, i) for d, _, i in expected} and len(found) == len(expected)
    stay = drop_contaminated(table, benchmark)
    bad = {(d, t) for d, t, _ in expected}
    assert stay.columns == table.columns
    assert stay.count() == sum((i, (t or "").lower().replace(",", "")) not in bad for i, t, _ in rows + rows[:5])
    assert find_passages(table.limit(0), benchmark).count() == 0 and drop_contaminated(table, benchmark.limit(0)).count() == table.count()
