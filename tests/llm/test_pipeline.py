import random

import corpus_pipeline
from horae.llm import queries


def made_tables(spark, folder):
    """Documents made up for the test, whose first letter of ``source`` says what should happen to them."""
    rng = random.Random(4)
    words = ["".join(rng.choices("bcdfglmnprst", k=2)) + "".join(rng.choices("aeiou", k=2)) + "".join(rng.choices("bcdfglmnprst", k=2)) for _ in range(900)]
    text = lambda count: " ".join(rng.choices(words, k=count))
    insults = [f"insult{x}" for x in "abcdefgh"]
    rows, benchmark = [], [(i, text(30)) for i in range(5)]
    for _ in range(300):
        rows.append(("keep", text(rng.randint(20, 120))))
    for _ in range(80):
        rows.append(("toxic", f"{text(15)} {' '.join(rng.choices(insults, k=12))} {text(15)}"))
    for k in range(10):
        rows += [("same", text(60))] * 3
        whole = text(80)
        rows += [("near", f"{whole} {end}") for end in ("one", "two")]
    rows += [("leak", f"{text(20)} {item} {text(20)}") for _, item in benchmark]
    rows += [("empty", None), ("empty", ""), ("short", "tiny note")]
    docs = [(i, body, source, 0.5, 1) for i, (source, body) in enumerate(rows)]
    spark.createDataFrame(docs, "doc_id long, text string, source string, digest double, toxic int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(source == "toxic")) for i, (source, _) in enumerate(rows)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return rows


def test_stages_drop_what_they_should_and_nothing_else(spark, scratch):
    rows = made_tables(spark, scratch)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, gone = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{len(gone)}")
        docs = spark.read.parquet(f"{scratch}/{len(gone)}")
        assert docs.columns == columns
        gone[name] = sorted(rows[i][0] for i in before - {r.doc_id for r in docs.select("doc_id").collect()})
    assert gone == {"toxicity": ["toxic"] * 80, "exact copies": ["empty"] + ["same"] * 20, "near copies": ["near"] * 10, "benchmark passages": ["leak"] * 5}
    _, packed = corpus_pipeline.STAGES[-1]
    assert packed(spark, docs, scratch).select("doc_id").distinct().count() == docs.count()


def test_empty_and_odd_tables(spark, scratch, odd_dir):
    made_tables(spark, f"{scratch}/full")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{scratch}/full/{name}.parquet").limit(0).write.parquet(f"{scratch}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
    packed = corpus_pipeline.run(spark, odd_dir)
    left = packed.select("doc_id").distinct().count()
    assert 0 < left < spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    assert {"doc_id", "sequence_id", "offset", "length"} <= set(packed.columns)


def test_queries_return_a_row_for_each_document(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    ids = sorted(str(r.doc_id) for r in docs.select("doc_id").collect())
    for query in (queries.coded_tokens, queries.exact_duplicates, queries.toxic_documents, queries.similar_documents):
        assert sorted(str(r.doc_id) for r in query(spark, odd_dir).select("doc_id").collect()) == ids
