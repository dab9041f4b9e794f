"""Token ids of whole texts, by a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa

# Id that ends each document.
END_ID = 1
# Characters of distinct runs whose ids are kept between texts (some 80 MB of memory).
KEPT_CHARS = 3_000_000
# Texts are taken apart together up to about this size; longer ones are cut at spaces.
PART_CHARS = 1_000_000
# Words encoded together, which bounds the library's memory.
BATCH_WORDS = 2_000
# Characters that may stand between words encoded together.
MARKS = "¦¶§|"

# How many word vocabularies take a text apart: lower case, then these runs.
LOWER_CASE = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]
RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Words of Latin letters, digits and ASCII marks, in which the runs are found here. The bar
# is left out, as it stands in the names of special tokens.
PLAIN_WORD = re.compile("[!-{}~À-ÖØ-öø-ÿ]*")
# What a byte of UTF-8 is part of. Latin letters beyond ASCII are two bytes, the first of them LATIN.
GAP, LETTER, DIGIT, MARK, OTHER = range(5)
LATIN = 0xC3
KINDS = np.full(256, OTHER, np.uint8)
KINDS[list(b" \n")] = GAP
KINDS[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{}~")] = MARK
KINDS[list(b"0123456789")] = DIGIT
KINDS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), LATIN, *range(0x80, 0xC0)]] = LETTER
# How byte-level vocabularies write each byte: as in Latin-1, but for those beyond ASCII that have no visible character there.
WRITTEN = np.arange(256, dtype="<u2")
WRITTEN[0x80:0xA1] = np.arange(290, 323)
WRITTEN[0xAD] = 323


def read_vocabulary(path: str) -> str:
    """The vocabulary file's content, to be sent to the executors (some MB)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class Vocabulary:
    """A vocabulary's tokenizer, and a shorter way for the runs of plain words where it has one."""

    def __init__(self, content: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(content)
        self.by_word = self.ids("One, two\nthree") == [x for word in ("One,", "two", "three") for x in self.ids(word)] and not self.ids(" \n")
        # A rare character that is one id of its own, unlike unknown ones.
        self.mark = next((x for x in MARKS if len(self.ids(x)) == 1 and self.ids(x) != self.ids("\uE000")), None)
        self.runs, self.is_last = None, np.zeros(0, bool)
        if self.by_word and self.takes_runs():
            self.runs = Tokenizer(self.tokenizer.model)
            self.runs.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
            tokens, suffix = self.tokenizer.get_vocab(), self.tokenizer.model.end_of_word_suffix
            self.is_last = np.zeros(max(tokens.values()) + 1, bool)
            self.is_last[[i for token, i in tokens.items() if token.endswith(suffix)]] = True

    def takes_runs(self) -> bool:
        """Whether the vocabulary takes texts apart as said above and marks the last id of each run."""
        lower, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if not lower or not split or not getattr(self.tokenizer.model, "end_of_word_suffix", None):
            return False
        steps = json.loads(split.__getstate__()).get("pretokenizers", [])
        return (
            json.loads(lower.__getstate__()).get("normalizers") == LOWER_CASE
            and [x["type"] for x in steps] == ["Split", "ByteLevel"]
            and (steps[0]["pattern"], steps[0]["behavior"], steps[0]["invert"]) == ({"Regex": RUNS}, "Removed", True)
            and not steps[1]["add_prefix_space"] and not steps[1]["use_regex"]
            and all("|" in x.content for x in self.tokenizer.get_added_tokens_decoder().values())
        )

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each has.

        They are encoded as one text with a mark between them, which takes less time than
        encoding each alone.
        """
        if self.mark:
            ids = np.array(self.ids(f" {self.mark} ".join(words)), "<u4")
            is_mark = ids == self.ids(self.mark)[0]
            if is_mark.sum() == len(words) - 1:  # else a word itself holds the mark
                return ids[~is_mark], np.diff(np.flatnonzero(is_mark), prepend=-1, append=len(ids)) - 1
        own = [x.ids for x in self.tokenizer.encode_batch(words, add_special_tokens=False)]
        return np.array(list(chain.from_iterable(own)), "<u4"), np.array(list(map(len, own)), np.int64)

    def encode_runs(self, runs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all runs of plain words, and how many each has; their last ids tell them apart."""
        written = WRITTEN[np.frombuffer(" ".join(runs).encode(), np.uint8)].tobytes().decode("utf-16-le")
        ids = np.array(self.runs.encode_batch_fast([written], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(self.is_last[ids]) + 1
        return (ids, np.diff(ends, prepend=0)) if len(ends) == len(runs) else self.encode_words(runs)


def ids_at(places: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the words at these places, one after the other, and where each word's end."""
    counts = sizes[places]
    ends = np.cumsum(counts)
    shift = (np.cumsum(sizes) - sizes)[places] - (ends - counts)
    return ids[np.repeat(shift, counts) + np.arange(counts.sum())], ends


@lru_cache(maxsize=1)
def read_once(content: str) -> Vocabulary:
    """The vocabulary, kept for the next task of the same process."""
    return Vocabulary(content)


class Known:
    """Ids of the runs or words met so far, forgotten when they become too many."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.ids: dict[str, int] = {}  # each word's place in the order of ``all_ids``
        self.all_ids, self.sizes, self.chars = np.zeros(0, "<u4"), np.zeros(0, np.int64), 0

    def places(self, words: list[str]) -> np.ndarray:
        """Where the ids of these different words are kept."""
        places = np.fromiter(map(self.ids.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(places < 0)
        if len(new) and self.chars > KEPT_CHARS:
            self.forget()
            new = np.arange(len(words))
        if len(new):
            fresh = [words[i] for i in new.tolist()]
            found = [self.encode(fresh[start : start + BATCH_WORDS]) for start in range(0, len(fresh), BATCH_WORDS)]
            places[new] = np.arange(len(new)) + len(self.ids)
            self.ids.update(zip(fresh, places[new].tolist()))
            self.all_ids = np.concatenate([self.all_ids, *(ids for ids, _ in found)])
            self.sizes = np.concatenate([self.sizes, *(sizes for _, sizes in found)])
            self.chars += sum(map(len, fresh))
        return places


class TextEncoder:
    """Encodes whole texts, each distinct run or word once.

    Vocabularies that drop white space give a text the ids of its words, one
    after the other, and most give a word those of its runs. With such a vocabulary,
    many texts are taken apart together, and ids met before are reused,
    which takes a fraction of the time; with any other, each text is encoded whole.
    """

    def __init__(self, vocabulary: str):
        self.vocabulary = read_once(vocabulary)
        self.by_word = self.vocabulary.by_word
        self.kinds = (KINDS if self.vocabulary.runs else np.where(KINDS == GAP, KINDS, OTHER)).astype(np.uint8).tobytes()
        self.runs = Known(self.encode_each)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids (unsigned 32-bit, little-endian) of a text and the end id; NULL counts as empty."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, as of :meth:`encode`."""
        end = np.array([END_ID], "<u4")
        if not self.by_word:
            yield from (np.append(np.array(self.vocabulary.ids(text or ""), "<u4"), end) for text in texts)
            return
        own: list[np.ndarray] = []
        for group in groups(texts):
            for ids, (_, is_last) in zip(self.encode_parts([part for part, _ in group]), group):
                own.append(ids)
                if is_last:
                    yield np.concatenate([*own, end])
                    own = []

    def encode_parts(self, texts: list[str]) -> list[np.ndarray]:
        data = [text.encode() for text in texts]
        starts, runs = take_apart(b" ".join(data), self.kinds)
        found = runs.dictionary_encode()
        places = self.runs.places(found.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids, ends = ids_at(places[found.indices.to_numpy()], self.runs.all_ids, self.runs.sizes)
        return np.split(ids, np.append(0, ends)[np.searchsorted(starts, np.cumsum([len(x) + 1 for x in data])[:-1])])

    def encode_each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all runs or words, and how many each has."""
        if not self.vocabulary.runs:
            return self.vocabulary.encode_words(words)
        if PLAIN_WORD.fullmatch("".join(words)):
            return self.vocabulary.encode_runs(words)
        other = np.array([PLAIN_WORD.fullmatch(word) is None for word in words])
        ids, sizes = self.vocabulary.encode_words(list(compress(words, other)))
        if not other.all():
            of_runs = self.vocabulary.encode_runs(list(compress(words, ~other)))
            ids, sizes = np.append(of_runs[0], ids), np.append(of_runs[1], sizes)
        places = np.argsort(np.argsort(other, kind="stable"))  # the runs come first in ``ids``
        return ids_at(places, ids, sizes)[0], sizes[places]


def take_apart(data: bytes, kinds_of: bytes) -> tuple[np.ndarray, pa.StringArray]:
    """Where the runs of a UTF-8 text start, and the runs: in lower case, or whole words as they are where they aren't plain."""
    data = bytearray(data + b"   ")  # so that each apostrophe has two bytes after it
    text, low, kinds = (np.frombuffer(x, np.uint8) for x in (data, data.lower(), data.translate(kinds_of)))
    second = np.flatnonzero(text == LATIN) + 1
    if len(second):
        letter = text[second]
        kinds[second[(letter == 0x97) | (letter == 0xB7)]] = OTHER  # the signs for times and divided by
        low[second[(letter < 0x9F) & (letter != 0x97)]] += 32
    first = np.append(True, (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT))

    # An apostrophe that starts a run takes these letters with it.
    at = np.flatnonzero(text == ord("'"))
    at = at[kinds[at - 1] != MARK]
    one, two = low[at + 1], low[at + 2]
    size = np.isin(one, list(b"stmd")) + 2 * (np.isin(one, list(b"rv")) & (two == ord("e")) | (one == ord("l")) & (two == ord("l")))
    at, size = at[size > 0], size[size > 0]
    after = at + 1 + size
    first[at + 1] = False
    first[after[kinds[after] == LETTER]] = True

    others = np.flatnonzero(kinds == OTHER)
    if len(others):
        gaps = np.append(-1, np.flatnonzero(kinds == GAP))
        word = np.unique(np.searchsorted(gaps, others))
        start, size = gaps[word - 1] + 1, gaps[word] - gaps[word - 1] - 1
        whole = np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())
        low[whole] = text[whole]
        first[whole] = False
        first[start] = True

    edges = np.flatnonzero(first)
    is_run = kinds[edges] != GAP
    ends = np.append(0, np.cumsum(np.diff(edges, append=len(text))[is_run])).astype(np.int32)
    solid = low.tobytes().translate(None, b" \n")
    return edges[is_run], pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(solid))


def groups(texts: Iterable[str | None]) -> Iterator[list[tuple[str, bool]]]:
    """The parts of all texts, and whether each is its text's last, in lists of about ``PART_CHARS``."""
    group, chars = [], 0
    for text in texts:
        for part, is_last in parts(text or ""):
            group.append((part, is_last))
            chars += len(part)
            if chars >= PART_CHARS:
                yield group
                group, chars = [], 0
    if group:
        yield group


def parts(text: str) -> Iterator[tuple[str, bool]]:
    start = 0
    while len(text) - start > PART_CHARS and (cut := text.find(" ", start + PART_CHARS)) >= 0:
        yield text[start:cut], False
        start = cut + 1
    yield text[start:], True
