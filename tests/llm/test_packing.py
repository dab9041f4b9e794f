import os
import random
import sys
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from horae.llm.packing import best_fit_runs, document_pieces, pack_best_fit, pack_documents
from horae.llm.tokens import TextEncoder, read_vocabulary


@pytest.fixture(scope="module")
def vocabulary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_packed(rows, capacity):
    """Sequences are filled from 0 without gaps and never beyond the capacity."""
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def plain_best_fit(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= length]
        gap = min(fits) if fits else capacity
        if fits:
            gaps.remove(gap)
        gaps.append(gap - length)
    return len(gaps)


@pytest.mark.parametrize("seed", range(6))
def test_as_good_as_packing_one_by_one(spark, seed):
    rng = random.Random(seed)
    capacity = rng.choice([7, 30, 100])
    lengths = [rng.choice([capacity, 1, rng.randint(1, capacity), capacity // 3]) for _ in range(rng.choice([1, 40, 400]))]
    table = spark.createDataFrame([(n, "x", i % 3) for i, n in enumerate(lengths)], "length long, offset string, id long")
    rows = pack_best_fit(table, capacity).collect()
    assert sorted(r.length for r in rows) == sorted(lengths)
    assert check_packed(rows, capacity) == plain_best_fit(lengths, capacity)


def test_empty_table_and_wrong_lengths(spark):
    table = spark.createDataFrame([(1, 5)], "id long, length long")
    assert pack_best_fit(table.limit(0), 8).collect() == []
    for capacity in (4,):
        with pytest.raises(ValueError):
            pack_best_fit(table, capacity)
    assert best_fit_runs({}, 10) == []


def test_words_give_the_ids_of_the_whole_text(vocabulary_path):
    encoder, whole = TextEncoder(read_vocabulary(vocabulary_path)), Tokenizer.from_file(vocabulary_path)
    assert encoder.by_word
    texts = ["", " ", "It's one\t two\r\nthree  four five", "İSTANBUL ΣΑΣ éa ́b", "<|endoftext|> x", "a" * 5000, "12 3,4 don't 'll", "日本 語　x", None]
    for text in texts:
        assert encoder.encode(text).tolist() == whole.encode(text or "", add_special_tokens=False).ids + [1]
    other = TextEncoder(read_vocabulary(os.path.join(os.path.dirname(vocabulary_path), "byte_bpe_50k.json")))
    assert not other.by_word and other.encode("a b")[-1] == 1


def test_words_share_the_ids_of_their_runs(vocabulary_path):
    encoder, whole = TextEncoder(read_vocabulary(vocabulary_path)), Tokenizer.from_file(vocabulary_path)
    encoder.encode("maison Maison, (MAISON) maison's maison.")
    assert set(encoder.runs.ids) == {"maison", ",", "(", ")", "'s", "."}
    # Made-up texts of characters that vocabularies treat apart.
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choice("abstrevlmdABÉéß×ªΣ'''’019 \n\t.!-<|>_\u0301") for _ in range(rng.randint(0, 60)))
        assert encoder.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids + [1]


def test_many_texts_are_taken_apart_together(vocabulary_path, monkeypatch):
    content, whole = read_vocabulary(vocabulary_path), Tokenizer.from_file(vocabulary_path)
    assert TextEncoder(content).vocabulary is TextEncoder(content).vocabulary
    # Made-up texts; an end of one and the start of the next must not share a run or word.
    texts = ["It", "'s 12", None, "", "3 don't", "日本|", "x É× ÷é ´\u00a0é", "'", "re  \n", "Àÿ­ " * 90, "b" * 300, "''ll've'"]
    expected = [whole.encode(text or "", add_special_tokens=False).ids + [1] for text in texts]
    for chars in (1, 50, 10**6):
        monkeypatch.setattr("horae.llm.tokens.PART_CHARS", chars)
        encoder = TextEncoder(content)
        calls, encode = [], encoder.runs.encode
        encoder.runs.encode = lambda runs: calls.extend(runs) or encode(runs)
        assert [ids.tolist() for ids in encoder.encode_all(texts * 2)] == expected * 2
        assert len(calls) == len(set(calls))


def test_new_runs_are_encoded_without_a_call_for_each(vocabulary_path):
    encoder, whole = TextEncoder(read_vocabulary(vocabulary_path)), Tokenizer.from_file(vocabulary_path)
    # Made-up words, each of them new to the encoder.
    rng = random.Random(3)
    text = " ".join({"".join(rng.choices("abcdeéèüñstrlß", k=9)) for _ in range(20_000)})
    encoder.encode("one")  # the first text loads modules
    calls = []
    sys.setprofile(lambda frame, event, value: calls.append(event))
    try:
        ids = encoder.encode(text)
    finally:
        sys.setprofile(None)
    assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids + [1]
    assert len(encoder.runs.ids) > 19_000 and len(calls) < 5_000


def test_plain_and_other_words_keep_their_order(vocabulary_path):
    whole = Tokenizer.from_file(vocabulary_path)
    # Made-up texts: words of other scripts and signs between plain ones, and alone.
    for text in ("one 日本 two| three İx four", "日本 語x", "¦ one ¶ two § | three", "\u0301 one \u200b"):
        encoder = TextEncoder(read_vocabulary(vocabulary_path))
        assert encoder.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids + [1]


def test_documents(spark, small_dir, odd_dir, vocabulary_path):
    whole = Tokenizer.from_file(vocabulary_path)
    for folder, capacity in ((small_dir, 4096), (odd_dir, 100)):
        docs = spark.read.parquet(f"{folder}/documents.parquet").withColumnRenamed("lang", "length")
        rows = pack_documents(docs, read_vocabulary(vocabulary_path), capacity).collect()
        check_packed(rows, capacity)
        found, expected = [], []
        for r in docs.collect():
            ids = np.array(whole.encode(r.text or "", add_special_tokens=False).ids + [1], "<u4")
            for piece, start in enumerate(range(0, len(ids), capacity)):
                own = ids[start : start + capacity]
                expected.append((str(r.doc_id), piece, start, len(own), zlib.crc32(own.tobytes())))
        found = [(str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in rows]
        assert sorted(found) == sorted(expected)
    assert document_pieces(docs.limit(0), read_vocabulary(vocabulary_path), 9).count() == 0


def test_texts_are_read_as_they_are_encoded(vocabulary_path, monkeypatch):
    monkeypatch.setattr("horae.llm.tokens.PART_CHARS", 100)
    texts = iter(["ten chars "] * 1000)
    next(TextEncoder(read_vocabulary(vocabulary_path)).encode_all(texts))
    assert len(list(texts)) > 980
