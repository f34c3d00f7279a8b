"""Operators on single texts against plain versions. All texts, names, numbers
and credentials here are made up for the tests."""

import hashlib
import random
import re
import textwrap
import time

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from tripsentinel.llm import (
    byte_bpe,
    fingerprints,
    licence_scan,
    main_text,
    near_duplicates,
    personal_data,
    quality,
    shingles,
    url_filter,
)


@pytest.fixture(scope="module")
def odd_texts():
    pieces = ["abc", "the", "'s", " ", "  ", "\n", "\t", "é", "中文", "²½", "😀", "_", "!!", "12", "a" * 300, "\x1c", "\xa0", "."]
    draw = random.Random(5)
    return [None, "", " ", "\n", *("".join(draw.choices(pieces, k=draw.randint(1, 25))) for _ in range(400))]


def documents(spark, texts):
    """Rows with an extra column named like one that an operator uses inside."""
    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, fp string")


def by_id(df, key="doc_id"):
    return sorted(df.collect(), key=lambda row: row[key])


def test_tokens_equal_the_plain_merge_rule(spark, odd_texts):
    ranks = byte_bpe.read_ranks(byte_bpe.rank_file())
    plain = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text, row in zip(odd_texts, by_id(byte_bpe.token_digests(spark, documents(spark, odd_texts)))):
        ids = plain.encode_ordinary(text or "")
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_prefix_table_appends_and_edits():
    encoder, draw = byte_bpe.ByteBpe(byte_bpe.read_ranks(byte_bpe.rank_file())), random.Random(3)
    for _ in range(200):
        old = bytes(draw.choices(b"the singa\xc3\xa9", k=draw.randint(0, 90)))
        start = draw.randint(0, len(old))
        end, new = draw.randint(start, len(old)), bytes(draw.choices(b"then", k=draw.randint(0, 9)))
        table = byte_bpe.PrefixTable(encoder, old)
        table.replace(start, end, new)
        table.append(b"thing")
        assert table.last == byte_bpe.PrefixTable(encoder, old[:start] + new + old[end:] + b"thing").last


def plain_findings(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(x) > 255 for x in m[0].split(".")):
                continue
            if kind == "card" and not (16 <= len(digits) <= 19 and personal_data.passes_luhn(digits)):
                continue
            if kind == "phone" and not 8 <= len(digits) <= 15:
                continue
            yield kind, m.start(), m.end()


def test_findings_equal_the_patterns():
    draw = random.Random(7)
    pieces = ["4111111111111111", "1.2.3.4", "300.1.1.1", ".", "-", " ", "+1 (555) 010-", "12", "a@b", "@", "x.org", "+", "%", "é", "5", "\n"]
    for _ in range(4000):
        text = "".join(draw.choices(pieces, k=draw.randint(0, 14)))
        base = [span for span in personal_data.find_spans(text) if span[0] in personal_data.BASE_KINDS]
        assert base == list(plain_findings(text)), text


def test_luhn_and_accounts():
    assert personal_data.passes_luhn("4111111111111111") and not personal_data.passes_luhn("4111111111111112")
    text = "IBAN GB82 WEST 1234 5698 7654 32 and http://me:hidden@host password=abcdefgh1"
    assert [text[s:e] for k, s, e in personal_data.find_spans(text) if k == "account"] == ["GB82 WEST 1234 5698 7654 32", "me:hidden", "abcdefgh1"]
    assert personal_data.redact_text("to me.you@x.org, 1.2.3.4") == "to <email>, <ip>"
    assert personal_data.redact_text(None) is None


def test_accounts_after_their_names():
    # Made-up credentials; the account numbers are the published examples of their format.
    key = "0123456789abcdef0123456789abcdef01234567"
    texts = {
        f'Was. token = "{key}" and on': [key],
        "Password: hunter22x, api_key=Zz9-Zz9-Zz9\nSECRET = 'two words'": ["hunter22x", "Zz9-Zz9-Zz9", "two words"],
        '{"userName": "jdoe", "db_password" : "a;b c"}': ["jdoe", "a;b c"],
        "IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX": ["DE89 3704 0044 0532 0130 00"],
        "Iban: DE89 3704 0044 0532 0130 00 EUR 500": ["DE89 3704 0044 0532 0130 00"],
        "IBAN DE88 3704 0044 0532 0130 00": [],
        "The secret: everybody knows. The key: practise. sorted(x, key=itemgetter(1)); user: everyone": [],
    }
    for text, accounts in texts.items():
        assert [text[s:e] for k, s, e in personal_data.find_spans(text) if k == "account"] == accounts, text


def test_simhash_groups_equal_brute_force(spark):
    draw = random.Random(1)
    base = [draw.choices([f"w{i}" for i in range(50)], k=60) for _ in range(6)]
    texts = [None, "", "  ", "One two", "one TWO", "É", "é"]
    for words in base * 20:
        copy = list(words)
        copy[draw.randrange(60)] = "changed"
        texts += [" ".join(copy), " ".join(words)]
    rows = by_id(near_duplicates.near_duplicate_groups(documents(spark, texts)))

    def plain(text):
        words = [w.lower() for w in re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())]
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = [plain(text) for text in texts]
    assert [row["fingerprint"] for row in rows] == [f"{p:016x}" for p in prints]
    labels = list(range(len(texts)))
    while True:
        new = [min(labels[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
        if new == labels:
            break
        labels = new
    assert [row["component_id"] for row in rows] == labels


def test_close_pairs_lose_none(spark):
    draw = random.Random(2)
    values = {draw.getrandbits(64) for _ in range(20)}
    for value in list(values):
        for bits in (1, 2, 3, 4) * 6:
            values.add(value ^ sum(1 << b for b in draw.sample(range(64), bits)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = {(r["a"], r["b"]) for r in near_duplicates.close_pairs(spark.createDataFrame([(v,) for v in signed], "fp long")).collect()}
    assert found == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}


def test_document_groups_are_not_broadcast(spark, capsys):
    near_duplicates.near_duplicate_groups(documents(spark, ["a b c d", "a b c d", "e f g h"])).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_close_pairs_are_not_broadcast(spark, capsys):
    # A small table of fingerprints, of which the join makes 8 times as many rows.
    near_duplicates.close_pairs(spark.range(1000).withColumnRenamed("id", "fp")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_both_sides_of_close_pairs_share_one_shuffle(spark, capsys):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        near_duplicates.close_pairs(spark.range(1000).withColumnRenamed("id", "fp")).explain()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert "ReusedExchange" in capsys.readouterr().out


def test_edits_are_taken_from_the_next_lower_id(spark, odd_texts):
    rows = by_id(fingerprints.compare_edits(documents(spark, odd_texts)))
    for i, row in enumerate(rows):
        own, following = odd_texts[i] or "", odd_texts[i - 1] or ""
        third = len(own) // 3
        edited = own[: len(own) - third] + following[:third]
        assert row["n_chars"] == len(own)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= row["near_edited"] <= 1 and (own != edited or row["near_edited"] == 1)
    assert fingerprints.compare_edits(documents(spark, ["x"]).limit(0)).count() == 0


def hashes_after_edit(own, following):
    return fingerprints.edited_hashes(
        shingles.words(fingerprints.edit(own, following)),
        len(shingles.words(following[: len(own) // 3])),
        shingles.shingle_hashes(own, 5),
        shingles.shingle_hashes(following, 5),
    )


def test_edited_texts_have_the_hashes_of_their_words():
    draw = random.Random(9)

    def text(size):
        return "".join(draw.choice(["a", "Bc", "déf", "\u2003", "GHIJ"]) + draw.choice(["", " ", " ", "\n\t"]) for _ in range(size))

    for size in [*range(60)] * 10 + [3000]:
        own, following = text(size), text(draw.choice([0, 5, size, 2 * size]))
        found = hashes_after_edit(own, following)
        assert found.tolist() == shingles.shingle_hashes(fingerprints.edit(own, following), 5).tolist()
        assert fingerprints.distinct(found).tolist() == np.unique(found).tolist()


def test_edited_texts_are_hashed_at_the_cuts_only(monkeypatch):
    hashed = []
    monkeypatch.setattr(fingerprints, "run_hashes", lambda found, size: hashed.append(len(found)) or shingles.run_hashes(found, size))
    hashes_after_edit(" ".join(map(str, range(3000))), " ".join(map(str, range(5000))))
    assert sum(hashed) == 15


def test_shingles_are_runs_of_words():
    for text in (None, "", " \n", "One", "One  two", "a B\tc d É f", "x " * 50):
        found = (text or "").encode().lower().split()
        runs = [b" ".join(found[i : i + 3]) for i in range(max(len(found) - 2, min(len(found), 1)))]
        assert shingles.shingle_hashes(text, 3).tolist() == [xxhash.xxh64_intdigest(run, 42) for run in runs]


def test_sketches_estimate_containment():
    draw = random.Random(4)
    book = " ".join(f"w{draw.randrange(5000)}" for _ in range(20000))
    chapter, other = " ".join(book.split()[:3000]), " ".join(f"v{i}" for i in range(3000))
    a, b, c = map(fingerprints.sketch, (chapter, book, other))
    assert fingerprints.containment(a, b) > 0.99 and fingerprints.containment(c, b) == 0
    assert abs(fingerprints.containment(b, a) - 0.15) < 0.03
    assert np.array_equal(fingerprints.merged(a, c), np.union1d(a, c))


PAGE = """<html><body><header><h1>Site</h1></header><nav><a href=1>Home</a></nav><aside>Other, more, words. Here.</aside>
<article class="post"><header><h1>Head &amp; line</h1></header><p><b>First   <a href="x">link</a> text,
and so on.<br><p>x<ul><li>one<li>two</ul><script>var a="</p>"</script><div class="comments"><p>Liked it, a lot.</p></div></article>
<form>Send</form><footer>&copy; nobody</footer></body></html>"""


def test_main_text():
    assert main_text.extract_text(PAGE) == "Head & line\n\nFirst link text, and so on.\n\nx\n\none\n\ntwo"
    plain = PAGE.replace("<article", "<div").replace("</article", "</div")
    assert "First link text, and so on." in main_text.extract_text(plain) and "Home" not in main_text.extract_text(plain)
    assert [main_text.extract_text(x) for x in (None, "", "<p>a < b", "no tags", "<div")] == ["", "", "a < b", "no tags", "<div"]


def test_main_text_keeps_whole_articles():
    article = "<article><h1>Title</h1><p>One, two. Three, four, and so on.</p></article>"
    whole = "Title\n\nOne, two. Three, four, and so on."
    for page in (
        f"<body><div class='content has-sidebar'>{article}<div class=sidebar>More, and more.</div></div>",
        f"<body><div class='with-comments'>{article}</div>",
        f"<body><form id=search>{article}</form>",
        f"<body><div class='content sidebar-left'>{article}</div><div class=related><article>A teaser.</article></div>",
        f"<body>{article}<footer>{'All, of the small print. ' * 20}</footer>",
        f"<html><head><title>T</title><body>{article}",
        f"<html><head><meta charset=utf-8>{article}",
        f"<body><div class='notice'>{article.replace('article', 'div')}</div><p>Bye",
    ):
        assert main_text.extract_text(page) == whole, page


def test_main_text_rejects_paths_beside_the_article():
    text = "<p>This is a sentence, and a long one, of the article. It goes on, as they do.</p>" * 8
    page = f"""<body><main><article><h1><a href=1>Title</a></h1>{text}<h2>Part</h2><p>Short</p>
    <ul><li><a href=2>Linked one</a><li><a href=3>Linked two</a></ul></article>
    <div><h3>Beside</h3><p>A teaser.</p><p>Another teaser.</p></div><ul><li><a href=4>Elsewhere</a></ul></main>"""
    found = main_text.extract_text(page).split("\n\n")
    assert found[0] == "Title" and found[-2:] == ["Part", "Short"] and len(found) == 11


def test_url_verdicts(spark):
    urls = {
        "http://A.example.NET/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.example.net/de/1?x": ("a.example.net", "/de/1", "net/", "block"),
        "http://anet/": ("anet", "/", None, "allow"),
        "x://casinowin.example.org#/fr/": ("casinowin.example.org", "", None, "block"),
        "x://casinowin.example.org/fr/": ("casinowin.example.org", "/fr/", "org/fr/", "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    plain = [f"http://shop{i}.garden.example.org/{i}" for i in range(50)]
    pages = spark.createDataFrame(list(enumerate([*urls, *plain])), "page_id long, url string")
    rows = by_id(url_filter.judge_urls(pages), "page_id")
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in rows[: len(urls)]] == list(urls.values())
    assert all(r["verdict"] == "allow" for r in rows[len(urls) :])
    assert url_filter.WordModel.of({}).split("cheappillsonline") == ["cheap", "pills", "online"]
    assert url_filter.judge_urls(pages.limit(0), text=F.col("url")).count() == 0


def test_url_words_are_learned_from_pages(spark):
    # Made up: unlisted words of hosts that also have a cue word mark other hosts.
    text = "<p class=zebra>The weather, and a forecast</p> for hot singles <b>nearby"
    urls = ["http://hotsinglescasino.example.org/"] * 30 + ["http://weatherforecast.example.org/"] * 60 + ["http://hotsingles.example.org/"]
    rows = [(i, url, None if i % 7 == 0 else text, "clash") for i, url in enumerate(urls)]
    pages = spark.createDataFrame(rows + rows[:1], "page_id long, url string, html string, host string")
    counts = url_filter.word_counts(pages.select(F.col("html").alias("text")))
    assert "zebra" not in counts and counts["weather"] == sum(i % 7 != 0 for i in range(91))
    words = url_filter.WordModel.of(counts)
    assert words.split("weatherforecast") == ["weather", "forecast"] and words.split("hotsingles") == ["hot", "singles"]
    assert words.split("qzxvkw") == [url_filter.NAME]
    judged = by_id(url_filter.judge_urls(pages, text=F.col("html")), "page_id")
    assert [r["verdict"] for r in judged] == ["block"] * 31 + ["allow"] * 60 + ["block"]


def test_licences(spark):
    texts = [
        "Some text.\nReleased under the MIT License.",
        "Licensed under the Apache License, Version 2.0. All rights reserved.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction.\nThe above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "You need a licence to fish.",
        None,
        "",
    ]
    rows = by_id(licence_scan.scan_licences(documents(spark, texts)))
    assert [row["licences"] for row in rows] == [["MIT"], ["Apache-2.0", "all-rights-reserved"], ["MIT"], [], [], []]
    assert [row["all_known"] for row in rows] == [True, True, True, False, True, True]


MIT = """MIT License

Copyright (c) 2020 Nobody

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD_3 = """Copyright (c) 2020, Nobody
All rights reserved.

Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
GPL_3 = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.

You should have received a copy of the GNU General Public License along with this program. If not, see <https://www.gnu.org/licenses/>."""
APACHE = """Copyright 2020 Nobody

Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."""


def test_whole_licence_texts(spark):
    whole = {
        "MIT": MIT,
        "BSD-3-Clause": BSD_3,
        "BSD-2-Clause": re.sub(r"3\. Neither.*\n\n", "", BSD_3),
        "GPL-3.0-or-later": GPL_3,
        "GPL-2.0-or-later": GPL_3.replace("software:", "software;").replace("version 3", "version 2"),
        "Apache-2.0": APACHE,
    }
    texts = []
    for text in whole.values():
        for mark, width in (("", 10_000), ("", 72), (" * ", 60), ("# ", 75)):
            lines = [line for part in text.split("\n") for line in textwrap.wrap(part, width) or [""]]
            texts.append("\n".join(mark + line for line in lines))
    rows = by_id(licence_scan.scan_licences(documents(spark, texts)))
    assert [row["licences"] for row in rows] == [[name] for name in whole for _ in range(4)]
    assert all(row["all_known"] for row in rows)


def test_quality_on_held_out_documents(spark):
    draw, rows, labels = random.Random(9), [], []
    for i in range(600):
        good = i % 3 > 0
        words = draw.choices([f"word{j}" for j in range(400)], k=80) if good else ["SPAM!!"] * 40
        rows.append((i, " ".join(words), draw.choice(["en", None]), f"s{i % 7}", len(words)))
        if i % 2:
            labels.append((i, int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    marks = spark.createDataFrame(labels, "doc_id long, quality int")
    found = by_id(quality.score_documents(docs, marks))
    assert np.mean([row["keep"] == (row["doc_id"] % 3 > 0) for row in found if row["doc_id"] % 2 == 0]) > 0.98
    assert all(row["keep"] for row in quality.score_documents(docs, marks.limit(0)).collect())


def test_toxic_documents_are_rejected(spark):
    draw, rows = random.Random(10), []
    for i in range(900):
        words = draw.choices([f"word{chr(97 + j % 26)}{chr(97 + j // 26)}" for j in range(400)], k=80)
        if i % 5 == 0:  # made-up insults in otherwise good prose
            words[draw.randrange(80)] = draw.choice(["Blorgface", "snizzlehead"])
        rows.append((i, " ".join(words), "en", f"s{i % 7}", 80))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    marks = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(900) if i % 3], "doc_id long, quality int, toxic int")
    found = by_id(quality.score_documents(docs, marks))
    assert np.mean([row["keep"] == (row["doc_id"] % 5 > 0) for row in found if row["doc_id"] % 3 == 0]) > 0.98


def test_classifiers_learn_from_documents_without_a_label(spark):
    # Labelled texts show one made-up junk word, unlabelled ones of the same source another as well.
    draw, rows = random.Random(11), []
    for i in range(3000):
        junk = i % 2
        words = draw.choices([f"word{chr(97 + j % 26)}{chr(97 + j // 26)}" for j in range(300)], k=60)
        if junk:
            words[:2] = ["blorg", "zork"] if i >= 400 else ["blorg", "blorg"]
        if i >= 2800:
            words[0] = "zork" if junk else words[0]
        rows.append((i, " ".join(words), "en", "dump" if junk else "press", 400))
    rows += [(5000, " ".join(["zork", *rows[0][1].split()[1:]]), "en", "elsewhere", 400), (5001, None, None, None, None), (5002, "", "en", "press", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    marks = spark.createDataFrame([(i, 1 - i % 2) for i in range(400)], "doc_id long, quality int")
    model = quality.train(docs, marks)
    zork, plain = quality.word_buckets("zork")[0], quality.word_buckets("wordaa")[0]
    assert model.quality.words[zork] < -2 and model.quality.words[plain] == 0
    found = {row["doc_id"]: row for row in quality.score_documents(docs, marks).collect()}
    assert len(found) == len(rows) and all(0 <= row["quality"] <= 1 for row in found.values())
    assert found[5000]["by_text"] < 0.5
    assert quality.score_documents(docs.limit(0), marks).count() == 0


def test_sums_over_parts_fit_like_all_rows_at_once():
    draw = np.random.default_rng(3)
    x, y = np.c_[draw.normal(size=(500, 3)), np.ones(500)], draw.integers(0, 2, 500)
    parts = [quality.newton_sums(x[i::7], y[i::7], np.ones(len(y[i::7])), np.zeros(4)) for i in range(7)]
    whole = quality.newton_sums(x, y, np.ones(500), np.zeros(4))
    assert all(np.allclose(sum(part), all_) for part, all_ in zip(zip(*parts), whole))


def test_a_passage_is_contained_in_its_text(spark):
    words = [f"w{i}" for i in range(3000)]
    long = np.unique(fingerprints.shingle_hashes(" ".join(words), 5))
    for size in (5, 9, 14, 40, 400):
        for start in range(0, 2500, 250):
            passage = np.unique(fingerprints.shingle_hashes(" ".join(words[start : start + size]), 5))
            assert fingerprints.compared(passage, long)[1] == 1
    halves = [" ".join(words[:1504]), " ".join(words[1500:])]
    assert (fingerprints.merged(*map(fingerprints.sketch, halves)) == fingerprints.sketch(" ".join(words))).all()


def test_hostile_texts_take_seconds(spark):
    start = time.perf_counter()
    assert personal_data.find_spans("0" * 5000 + "1.1.1.1") == [("ip", 0, 5007)]
    assert main_text.extract_text("<div>x, " * 20_000).count("x") > 19_000
    docs = documents(spark, ["Copyright 1990 Person\n" * 20_000 + "MIT License"])
    assert "MIT" in licence_scan.scan_licences(docs).first()["licences"]
    assert time.perf_counter() - start < 90
