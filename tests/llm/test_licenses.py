import re

import pytest

from horae.llm.licenses import NOTICES, PHRASES, Template, compile_template, license_matches, scan_licenses
from horae.llm.queries import license_scan
from pyspark.sql import functions as F


def matches(spark, texts, templates):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    found = rows.select("id", license_matches(F.col("text"), templates).alias("x")).orderBy("id").collect()
    return [(r.x.n_words, [(m.label, m.first_word, m.end_word) for m in r.x.matches]) for r in found]


def test_optional_and_replaceable_regions(spark):
    template = Template("t", "licensed <<optional>>to <<words 1-2 [a-z]+>><</optional>> under terms")
    texts = [
        "It is LICENSED under, terms.",
        "licensed to you under terms",
        "licensed to all users under terms",
        "licensed to all good users under terms",
        "licensed to 7 under terms",
        "licensed under other terms",
        "", None,
    ]
    assert matches(spark, texts, (template,)) == [
        (5, [("t", 2, 5)]), (5, [("t", 0, 5)]), (6, [("t", 0, 6)]), (7, []), (5, []), (4, []), (0, []), (0, []),
    ]


def test_longest_match_and_overlapping_places(spark):
    template = Template("t", "a <<words 0-3 .+>> a")
    assert matches(spark, ["a a b a"], (template,)) == [(4, [("t", 0, 4), ("t", 1, 4)])]


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES
OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
NAMES = """3. Neither the name of the University nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
BSD = f"""Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{NAMES}
THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS ``AS IS'' AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
REGENTS OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING,
BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING
IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def without(text, start, end):
    """``text`` without what stands from ``start`` up to ``end``."""
    return text[: text.index(start)] + text[text.index(end) :]


def test_license_texts_match_to_their_end(spark):
    whole = [(MIT, "mit-text"), (ISC, "isc-text"), (BSD, "bsd-text"), (BSD.replace(NAMES, ""), "bsd-text"), (MIT.replace('"AS IS"', "\u201cAS IS\u201d"), "mit-text")]
    for (text, label), (count, found) in zip(whole, matches(spark, [f"{x} The end" for x, _ in whole], NOTICES)):
        assert found == [(label, 0, count - 2)]
    others = [
        without(MIT, ", subject to", "\n\nTHE SOFTWARE"),  # MIT-0
        MIT.replace("\n\nTHE", "\n\nThe Software shall be used for Good, not Evil.\n\nTHE"),  # JSON license
        without(ISC, ",\nprovided", "\n\nTHE SOFTWARE"),  # 0BSD
        # Conditions made up for the test.
        BSD.replace(NAMES, "3. Redistributions must not be sold.\n"),
        BSD.replace("must retain", "need not retain"),
    ]
    assert all(text not in (MIT, ISC, BSD) for text in others)
    assert [found for _, found in matches(spark, others, NOTICES)] == [[]] * 5


def test_gpl_notices(spark):
    start = "GNU General Public License as published by the Free Software Foundation; "
    texts = [start + "version 2 of the License", start + "either version 2 of the License", start + "version 3", "GNU General Public License version 3"]
    found = [[label for label, _, _ in x] for _, x in matches(spark, texts, NOTICES)]
    assert found == [["gpl-2.0"], ["gpl-2.0"], ["gpl-3.0"], ["gpl-3.0"]]


def test_templates_must_start_with_a_mandatory_word():
    for wording in ("<<optional>>the<</optional>> license", "license <<optional>>x", "license <<other>>"):
        with pytest.raises((ValueError, IndexError)):
            compile_template(wording)


def test_other_columns_stay(spark):
    docs = spark.createDataFrame([(1, "MIT License", 5, None)] * 2, "doc_id long, text string, licenses int, label string")
    found = scan_licenses(docs)
    assert found.columns == ["doc_id", "text", "licenses", "label"]
    assert found.count() == 2 and scan_licenses(docs.limit(0)).count() == 0


def test_phrases_as_plain_search(spark, small_dir, odd_dir):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for folder in (small_dir, odd_dir):
        texts = {}
        for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
            texts.setdefault(r.doc_id, []).append(word.findall((r.text or "").translate(lower)))
        for row in license_scan(spark, folder).collect():
            expected = []
            for words in texts[row.doc_id]:
                found = [(i, x.label) for x in PHRASES for p in [x.wording.lower().split()] for i in range(len(words)) if words[i : i + len(p)] == p]
                places = [i for i, _ in found] or [None]
                expected.append((len(words), len(found), min(places), max(places), ",".join(sorted({x for _, x in found}))))
            assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) in expected
            assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
            assert 0 <= row.score < 1 and (row.score > 0) == bool(row.labels)
