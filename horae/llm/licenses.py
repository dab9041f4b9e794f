"""License scans: wording templates matched over the words of a text.

A template is license wording with markup for what may differ:

* ``<<optional>> ... <</optional>>`` encloses words that may be absent; regions nest.
* ``<<words 1-6 [a-z]+>>`` stands for one to six words that each match the pattern.

Everything else is mandatory. Each template becomes an automaton over words,
which accepts a passage only if all mandatory words stand there in order, with
nothing between them that the markup doesn't allow. Case (A-Z) and punctuation
don't count.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word in lower-cased UTF-8: ASCII digits and letters, and all that isn't ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
MARKUP = re.compile(r"(<<.*?>>)")


@dataclass(frozen=True)
class Template:
    label: str
    wording: str
    # A phrase only names a license; other templates are license notices or texts.
    phrase: bool = False


PHRASES = (
    Template("gpl", "GNU General Public License", phrase=True),
    Template("apache", "Apache License", phrase=True),
    Template("cc-by", "CC BY", phrase=True),
    Template("mit", "MIT License", phrase=True),
)

# Typographic quotes aren't ASCII and so belong to the words in them; hence the patterns for "as is".
NOTICES = (
    Template("apache-2.0", "Apache License <<optional>>Version<</optional>> 2 <<optional>>0<</optional>>"),
    Template("gpl-2.0", "GNU General Public License <<optional>>as published by the Free Software Foundation <<optional>>either<</optional>><</optional>> <<optional>>version<</optional>> 2"),
    Template("gpl-3.0", "GNU General Public License <<optional>>as published by the Free Software Foundation <<optional>>either<</optional>><</optional>> <<optional>>version<</optional>> 3"),
    Template("cc-by-nc", "CC BY NC <<optional>><<words 1-2 [0-9]>><</optional>>"),
    Template("cc-by-sa", "CC BY SA <<optional>><<words 1-2 [0-9]>><</optional>>"),
    Template("cc-by-nd", "CC BY ND <<optional>><<words 1-2 [0-9]>><</optional>>"),
    Template("cc-by-nc-sa", "CC BY NC SA <<optional>><<words 1-2 [0-9]>><</optional>>"),
    Template(
        "mit-text",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "<<optional>>and associated documentation files (the <<words 1-2 .+>>)<</optional>>, to deal in <<words 1-3 .+>> "
        "without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the <<words 1-2 .+>>, and to permit persons to whom the <<words 1-2 .+>> is furnished "
        "to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice <<optional>>(including the next paragraph)<</optional>> "
        "shall be included in all copies or substantial portions of the <<words 1-2 .+>>. "
        "The <<words 1-2 .+>> is provided <<words 1-1 [^0-9a-z]*as>> <<words 1-1 is[^0-9a-z]*>>, without warranty of any kind, express or implied, including but not limited "
        "to the warranties of merchantability, fitness for a particular purpose and noninfringement. "
        "In no event shall <<words 1-20 .+>> be liable for any claim, damages or other liability, whether in an action of "
        "contract, tort or otherwise, arising from, out of or in connection with the <<words 1-2 .+>> or the use or other "
        "dealings in the <<words 1-1 .+>>",
    ),
    Template(
        "isc-text",
        "Permission to use, copy, modify, <<optional>>and<</optional>> <<optional>>or<</optional>> distribute this software "
        "<<optional>>and its documentation<</optional>> for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies. "
        "The software is provided <<words 1-1 [^0-9a-z]*as>> <<words 1-1 is[^0-9a-z]*>> and <<words 1-20 .+>> <<words 1-1 disclaims?>> all warranties with regard to this "
        "software including all implied warranties of merchantability and fitness. "
        "In no event shall <<words 1-20 .+>> be liable for any special, direct, indirect, or consequential damages or any "
        "damages whatsoever resulting from loss of use, data or profits, whether in an action of contract, negligence or "
        "other tortious action, arising out of or in connection with the use or performance of this software",
    ),
    Template(
        "bsd-text",
        "Redistribution and use <<optional>>of this software<</optional>> in source and binary forms, with or without "
        "modification, are permitted provided that the following conditions are met: "
        "<<words 0-1 [0-9a-z]>> Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. "
        "<<words 0-1 [0-9a-z]>> Redistributions in binary form must reproduce the above copyright notice, this list of "
        "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
        "<<optional>><<words 0-1 [0-9a-z]>> All advertising materials mentioning features or use of this software must display "
        "the following acknowledgement: This product includes software developed by <<words 1-20 .+>><</optional>> "
        "<<optional>><<words 0-1 [0-9a-z]>> Neither the name <<words 1-20 .+>> nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior written permission<</optional>> "
        "<<optional>><<words 0-1 [0-9a-z]>> The name of <<words 1-20 .+>> may not be used "
        "to endorse or promote products derived from this software without specific prior written permission<</optional>> "
        "This software is provided by <<words 1-20 .+>> <<words 1-1 [^0-9a-z]*as>> <<words 1-1 is[^0-9a-z]*>> and any express or implied warranties, including, but not "
        "limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed. "
        "In no event shall <<words 1-20 .+>> be liable for any direct, indirect, incidental, special, exemplary, or "
        "consequential damages (including, but not limited to, procurement of substitute goods or services; loss of use, "
        "data, or profits; or business interruption) however caused and on any theory of liability, whether in contract, "
        "strict liability, or tort (including negligence or otherwise) arising in any way out of the use of this software, "
        "even if advised of the possibility of such damage",
    ),
)


def split_words(text: str) -> list[bytes]:
    return WORD.findall(text.encode().lower())


@dataclass
class Automaton:
    """States are numbered; 0 starts. ``ends`` holds the accepting states."""

    mandatory: int = 0
    by_word: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    by_pattern: list[tuple[re.Pattern, int] | None] = field(default_factory=lambda: [None])
    free: list[list[int]] = field(default_factory=lambda: [[]])
    last: int = 0

    def add(self, *before: int) -> int:
        """A new state, reached from those before without a word."""
        self.by_word.append({})
        self.by_pattern.append(None)
        self.free.append([])
        for state in before:
            self.free[state].append(len(self.free) - 1)
        return len(self.free) - 1

    def reach(self, state: int) -> frozenset[int]:
        found, todo = {state}, [state]
        while todo:
            for near in self.free[todo.pop()]:
                if near not in found:
                    found.add(near)
                    todo.append(near)
        return frozenset(found)

    def step(self, states: frozenset[int], word: bytes) -> frozenset[int]:
        found: set[int] = set()
        for state in states:
            if (after := self.by_word[state].get(word)) is not None:
                found |= self.reach(after)
            if (rule := self.by_pattern[state]) and rule[0].fullmatch(word):
                found |= self.reach(rule[1])
        return frozenset(found)


def compile_template(wording: str) -> Automaton:
    """The automaton of a template; an error if it doesn't start with a mandatory word."""
    made, state, opened = Automaton(), 0, []
    for part in MARKUP.split(wording):
        if part == "<<optional>>":
            state = made.add(state)
            opened.append(state)
        elif part == "<</optional>>":
            state = made.add(state, opened.pop())
        elif rule := re.fullmatch(r"<<words (\d+)-(\d+) (.+)>>", part):
            least, most, pattern = int(rule[1]), int(rule[2]), re.compile(rule[3].encode())
            state = made.add(state)
            stops = []
            for count in range(most):
                if count >= least:
                    stops.append(state)
                after = made.add()
                made.by_pattern[state] = (pattern, after)
                state = after
            state = made.add(state, *stops)
        elif part.startswith("<<"):
            raise ValueError(f"unknown markup in a license template: {part}")
        else:
            for word in split_words(part):
                after = made.add()
                made.by_word[state][word] = after
                made.mandatory += not opened
                state = after
    if opened or not made.by_word[0]:
        raise ValueError("a license template starts with a mandatory word and closes its optional regions")
    made.last = state
    return made


def scan_words(data: bytes, automata: list[Automaton], starts: dict[bytes, list[int]]) -> tuple[int, list[tuple[int, int, int]]]:
    """The number of words, and (template, first word, word after the last) of the longest match from each place.

    One pass over the text; only matches under way are kept.
    """
    count, live, found = 0, [], {}
    for match in WORD.finditer(data):
        word = match[0]
        if live or word in starts:
            for which in starts.get(word, ()):
                live.append((which, count, automata[which].reach(0)))
            moved = []
            for which, start, states in live:
                if after := automata[which].step(states, word):
                    moved.append((which, start, after))
                    if automata[which].last in after:
                        found[which, start] = count + 1
            live = moved
        count += 1
    return count, sorted((which, start, end) for (which, start), end in found.items())


FOUND = "struct<n_words:long,matches:array<struct<label:string,phrase:boolean,mandatory:int,first_word:long,end_word:long>>>"


def license_matches(text: Column, templates: tuple[Template, ...] = PHRASES + NOTICES) -> Column:
    """Of each text, its number of words and every passage that a template accepts.

    Words are counted from 0; ``end_word`` is the word after the last. ``mandatory``
    is the template's number of mandatory words. NULL counts as empty.
    """
    automata = [compile_template(x.wording) for x in templates]
    starts: dict[bytes, list[int]] = {}
    for which, automaton in enumerate(automata):
        for word in automaton.by_word[0]:
            starts.setdefault(word, []).append(which)
    kind = pa.struct([("n_words", pa.int64()), ("matches", pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("mandatory", pa.int32()), ("first_word", pa.int64()), ("end_word", pa.int64())])))])

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            count, found = scan_words((text.as_py() or b"").lower(), automata, starts)
            rows.append({"n_words": count, "matches": [{"label": templates[k].label, "phrase": templates[k].phrase, "mandatory": automata[k].mandatory, "first_word": a, "end_word": b} for k, a, b in found]})
        return pa.array(rows, type=kind)

    return scan(text.cast("binary"))


def scan_licenses(docs: DataFrame, text: str = "text", found: str = "licenses") -> DataFrame:
    """``docs`` with a column ``found`` (replaced if there) as of :func:`license_matches`.

    Every row stays, in every case: NULL and empty texts have no words and no
    matches, and repeated rows are scanned each.
    """
    return docs.withColumn(found, license_matches(F.col(text)))
