import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from horae.llm.token_files import STRETCH, Codebook, code_lengths, read_token_files, write_token_files
from horae.llm.tokens import read_vocabulary


def huffman_cost(counts):
    import heapq

    heap, cost = list(counts), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        cost += both
        heapq.heappush(heap, both)
    return cost


@pytest.mark.parametrize("n", [1, 2, 3, 50, 3000])
def test_code_lengths(n):
    rng = random.Random(n)
    counts = np.array([int(rng.paretovariate(0.7)) for _ in range(n)])
    free = code_lengths(counts, 40)
    assert n == 1 or (free * counts).sum() == huffman_cost(counts.tolist())
    tight = code_lengths(counts, max(1, (n - 1).bit_length()))
    assert tight.max() <= max(1, (n - 1).bit_length()) and sum(2.0**-tight) <= 1


@pytest.mark.parametrize("count", [1, STRETCH - 1, STRETCH, STRETCH + 1, 5 * STRETCH + 77])
def test_round_trip_of_a_block(count):
    rng = np.random.default_rng(count)
    ids = np.minimum(rng.zipf(1.3, count), 40_000).astype(np.uint32)
    symbols, counts = np.unique(ids, return_counts=True)
    book = Codebook(symbols, code_lengths(counts, 18))
    payload, checkpoints = book.encode(ids)
    assert (book.decode(payload, checkpoints, count) == ids).all()


def test_files(spark, small_dir, odd_dir, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    for folder in (small_dir, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        to = f"{scratch}/{os.path.basename(folder)}"
        write_token_files(docs.withColumnRenamed("lang", "part"), read_vocabulary(path), to)
        rows = sorted(read_token_files(spark, to).collect(), key=lambda r: r.start)
        keys = [(r.doc_id is not None, r.doc_id or 0) for r in rows]
        assert keys == sorted(keys)
        end = 0
        for r in rows:
            assert r.start == end
            end += len(r.ids) // 4
        expected = [(str(r.doc_id), whole.encode(r.text or "", add_special_tokens=False).ids + [1]) for r in docs.collect()]
        assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == sorted(expected)


def test_empty_table(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), read_vocabulary(path), f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").collect() == []
