"""Repetition rules, quality scores, URL verdicts and licences on made-up rows."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from regiostat.llm.licenses import BSD_CONDITIONS, BSD_NAMES, BSD_WARRANTY, TEXTS, scan_licenses
from regiostat.llm.quality_model import STATISTICS, document_statistics, fit_quality, score_quality
from regiostat.llm.repetition import drop_repetitive, repetition
from regiostat.llm.url_filter import judge_urls
from tests.llm.conftest import frame, made_up_text


def counted(text):
    """Words, their characters, symbols, repeated lines and words in repeated windows, one by one."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often, inside, seen, lines = Counter(windows), set(), set(), 0
    for i, window in enumerate(windows):
        if often[window] > 1:
            inside.update(range(i, i + 8))
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), lines, len(inside)


def test_repetition_counts_match_a_plain_count(spark, odd_rows, no_docs):
    half = made_up_text(8, 60)
    more = [(20, half + "\n" + half, "a"), (21, "a b\n" * 30, "a"), (22, "x # y\n\nx # y\n \n \n", "a"), (23, made_up_text(9, 40) + "\r\n" + made_up_text(9, 40), "a")]
    docs = frame(spark, odd_rows + more)
    got = docs.select("text", repetition(F.col("text")).alias("r")).select("text", "r.*").collect()
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counted(r.text)
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)
    kept = {r.doc_id for r in drop_repetitive(docs).collect()}
    assert kept == {4, 5, None, 6, 11} and drop_repetitive(docs).columns == docs.columns
    assert drop_repetitive(no_docs).count() == 0


def test_quality_is_learned_and_held_out_texts_are_told_apart(spark, odd_docs):
    # Made-up texts: plain words are good, words with symbols are not.
    rows = [(i, made_up_text(i, 80) if i % 3 else made_up_text(i, 80).replace(" ", "$$ "), "a") for i in range(400)]
    docs = frame(spark, rows).withColumn("statistics", document_statistics(F.col("text"))).withColumn("key", F.col("doc_id"))
    known = docs.where("doc_id < 300").withColumn("label", F.when(F.col("doc_id") % 50 == 1, None).otherwise((F.col("doc_id") % 3 > 0).cast("int")))
    model = fit_quality(known, size=64)
    scores = {r.doc_id: r.s for r in docs.where("doc_id >= 300").select("doc_id", score_quality(F.col("statistics"), model).alias("s")).collect()}
    assert all((score >= 0.3) == (doc_id % 3 > 0) for doc_id, score in scores.items())
    odd = odd_docs.select(document_statistics(F.col("text")).alias("v")).select("v", score_quality(F.col("v"), model).alias("s")).collect()
    assert all(0 <= r.s <= 1 and len(r.v) == len(STATISTICS) for r in odd)
    assert fit_quality(known.where("false")) is None
    assert docs.limit(1).select(score_quality(F.col("statistics"), None).alias("s")).first().s == 0.5


def test_url_parts_rules_and_model(spark):
    urls = [
        (1, "http://Ads.Example.com/DE/x?q=/en/"), (2, "https://example.com/de/1"), (3, "no scheme"), (4, None), (5, "x://notexample.com/de/"),
        (6, "http://a.org#top"), (7, "http://a.org/fr/b?c"), (7, "http://a.org/fr/b?c"), (8, "http://example.net/en/"), (9, "http://example.net/es/"), (10, "http://É.org/🙂"),
    ]
    pages = spark.createDataFrame([(*u, "x", 0.5) for u in urls], "page_id long, url string, host string, score double")
    got = {r.row.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]).collect()}
    assert got[1][:3] == ("ads.example.com", "/DE/x", None)
    assert got[2] == ("example.com", "/de/1", "example.com/de/", "block")
    assert got[3][:3] == got[4][:3] == ("", "", None)
    assert got[5][2] is None and got[6][:3] == ("a.org", "", None)
    assert got[7] == ("a.org", "/fr/b", "org/fr/", "allow")
    assert got[8][2:] == ("example.net/en/", "allow") and got[9][2:] == ("net/", "block")
    assert {v[3] for v in got.values()} <= {"allow", "block"}
    assert judge_urls(pages.where("false"), ["net/"], ["org/"]).count() == 0


def test_the_url_model_carries_rules_over_to_similar_urls(spark):
    rows = [(i, f"http://{'spam-pills' if i % 2 else 'daily-news'}{i}.{'net' if i < 300 and i % 2 else 'org' if i < 300 else 'com'}/p/{i}") for i in range(400)]
    judged = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), ["net/"], ["org/"])
    open_ones = judged.where("rule IS NULL").selectExpr("row.page_id % 2 = 1 AS spam", "verdict").collect()
    right = sum((r.verdict == "block") == r.spam for r in open_ones)
    assert len(open_ones) == 100 and right >= 95


def test_urls_are_judged_by_their_query_too(spark):
    rows = [(i, f"http://site.{'net' if i % 2 else 'org'}/a?go={'casino-win' if i % 2 else 'school-book'}{i}") for i in range(300)]
    rows += [(1000, "http://site.com/a?go=casino-win"), (1001, "http://site.com/a?go=school-book"), (1002, "casino-win casino-win"), (1003, "school-book, school-book"), (1004, "http://site.com/" + "school-book/" * 5000)]
    judged = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), ["net/"], ["org/"])
    got = {r.page_id: r.verdict for r in judged.where("rule IS NULL").select("row.page_id", "verdict").collect()}
    assert got == {1000: "block", 1001: "allow", 1002: "block", 1003: "allow", 1004: "allow"}


@pytest.mark.parametrize("blocked, allowed", [(["net/"], []), ([], ["net/"]), ([], [])])
def test_without_two_kinds_of_decided_urls_all_others_are_allowed(spark, blocked, allowed):
    rows = [(i, f"http://a{i}.{'net' if i % 2 else 'org'}/p") for i in range(40)]
    judged = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), blocked, allowed).where("rule IS NULL").collect()
    assert len(judged) >= 20 and {(r.score, r.verdict) for r in judged} == {(0.0, "allow")}


@pytest.fixture(scope="module")
def files(spark):
    mit, gpl = "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
    rows = [
        ("lib/LICENSE", "text\n" + mit), ("lib/a.py", "x"), ("lib/deep//er/b.py", None), ("lib/deep/c.py", "code\n  " + gpl), ("lib/deep/COPYING.txt", gpl),
        ("other/d.py", "a licence to nothing known"), ("top.py", ""), (None, mit), ("lib/a.py", "x"), ("LICENSED/e.py", ""),
    ]
    return spark.createDataFrame([(*row, "n", 1.0) for row in rows], "path string, text string, license string, score double")


def test_licences_from_notices_and_directories(files):
    got = [(r.row.path, r.license, r.score is not None, r.inherited_from) for r in scan_licenses(files).collect()]
    assert sorted(got, key=repr) == sorted(
        [
            ("lib/LICENSE", "MIT", True, None), ("lib/a.py", "MIT", False, "lib"), ("lib/a.py", "MIT", False, "lib"), ("lib/deep//er/b.py", "GPL-3.0", False, "lib/deep"),
            ("lib/deep/c.py", "GPL-3.0", True, None), ("lib/deep/COPYING.txt", "GPL-3.0", True, None), ("other/d.py", None, False, None), ("top.py", None, False, None),
            (None, "MIT", True, None), ("LICENSED/e.py", None, False, None),
        ],
        key=repr,
    )
    assert scan_licenses(files.where("false")).count() == 0


def found_licences(spark, rows):
    return {r.row.path: r.license for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}


def test_licences_from_identifiers_headers_and_whole_texts(spark):
    gpl = "# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation; either version {} of the License, or\n# (at your option) any later version.\nimport os"
    own = "Copyright (c) 2020 A. Nyone\n\n"
    texts = {path.stem: path.read_text() for path in TEXTS.glob("*.txt")}
    wanted = {
        "a/1.c": ("MIT", "/* SPDX-License-Identifier: MIT */\nint x;"), "a/2.c": ("Apache-2.0", "// SPDX-License-Identifier: Apache-2.0"), "a/3.c": ("GPL-2.0", "// SPDX-License-Identifier: GPL-2.0-or-later\n"),
        "a/4.c": ("MIT OR Apache-2.0", "# SPDX-License-Identifier: MIT OR Apache-2.0\n"), "a/5.py": ("GPL-2.0", gpl.format(2)), "a/6.py": ("GPL-3.0", gpl.format(3)),
        "b2/LICENSE": ("BSD-2-Clause", own + BSD_CONDITIONS + BSD_WARRANTY), "b3/LICENSE": ("BSD-3-Clause", own + BSD_CONDITIONS + BSD_NAMES + BSD_WARRANTY), "b3/x.c": ("BSD-3-Clause", ""),
        **{f"{name}/COPYING": (name, text) for name, text in texts.items()}, **{f"{name}/src/x.c": (name, "int x;") for name in texts},
        "own/LICENSE": (None, "This licence lets you look at the program on days when it rains, and on no other day."),
    }
    assert found_licences(spark, [(path, text) for path, (_, text) in wanted.items()]) == {path: name for path, (name, _) in wanted.items()}


def test_notices_inside_longer_lines_count(spark):
    before = made_up_text(5, 22).replace("\n", " ") + ". "
    apache = (
        'Copyright 2020 A. Nyone. Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
        " See the License for the specific language governing permissions and limitations under the License."
    )
    wanted = {"a": ("MIT", before + "Released under the MIT License."), "b": ("Apache-2.0", apache), "c": ("CC-BY-NC-4.0", before * 9 + "Licensed under CC BY-NC 4.0. " + before * 9), "d": (None, before + "No license is known. " + before)}
    assert found_licences(spark, [(path, text) for path, (_, text) in wanted.items()]) == {path: name for path, (name, _) in wanted.items()}
