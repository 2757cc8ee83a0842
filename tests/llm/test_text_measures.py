import random
import re
from collections import Counter

from riskframes.llm.licenses import find_licenses
from riskframes.llm.quality import host_rates, keep_good, quality_report


def rows_by(df, key):
    return {row[key]: row for row in df.collect()}


DOCS = "doc_id long, text string, source string, n_words string"


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "one", "a b c d e", "a b c d e f a b c d e", "x " * 40, "l 1\nl 1\n\nl 1 \n", "é😀 |<>#*$%& ü\x0bz\x0cq\rr"]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "dd\t", "#", "é "]) for _ in range(rng.randint(1, 60))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, f"host{i % 3}" if i % 7 else None, "clash") for i, t in enumerate(texts)], DOCS)
    got = rows_by(quality_report(docs), "doc_id")
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        row, want = got[i], brute(text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want, text
        assert row.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (row.base_failed and row.kept)


def test_a_host_of_failures_loses_its_documents_and_small_hosts_are_not_judged_on_chance(spark):
    good = " ".join(f"w{i}" for i in range(30))
    rows = [(i, "bad", "spam.example", "") for i in range(95)] + [(i, good, "spam.example", "") for i in range(95, 100)]
    rows += [(100 + i, good, f"site{i % 9}.example", "") for i in range(400)]
    rows += [(900, "short", "tiny.example", ""), (901, good, None, "")]
    docs = spark.createDataFrame(rows, DOCS)
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*range(100, 500), 901}
    judged = docs.selectExpr("source", "length(text) < 10 as failed")
    rates = rows_by(host_rates(judged, "source", "failed"), "host")
    assert rates["spam.example"].rate > 0.8 and rates["tiny.example"].rate < 0.7


def test_quality_of_an_empty_table(spark):
    assert quality_report(spark.createDataFrame([], DOCS)).count() == 0


def test_licences_are_found_by_their_sentences_in_order(spark):
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that\n"
        "the following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this list of\n"
        "conditions and the following disclaimer.\n2. Redistributions in binary form must reproduce the above copyright notice, this\n"
        "list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
    )
    names = "\nNeither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    texts = {
        1: "Some words\nLicensed under the Apache License, Version 2.0.",
        2: "A tale. Released under the MIT License. The end.",
        3: bsd,
        4: bsd + names,
        5: "Licensed under CC BY-NC 4.0.\nThis work is licensed under the GNU General Public License, version 3.",
        6: "He asked for permission and got a licence to drive.",
        7: None,
        8: "",
    }
    docs = spark.createDataFrame([(i, t, None, "clash") for i, t in texts.items()], DOCS)
    got = {i: sorted(r.licenses) for i, r in rows_by(find_licenses(docs), "doc_id").items()}
    assert got == {1: ["Apache-2.0"], 2: ["MIT"], 3: ["BSD-2-Clause"], 4: ["BSD-3-Clause"], 5: ["CC-BY-NC-4.0", "GPL-3.0-only"], 6: [], 7: [], 8: []}


def _licenses(spark, texts, **more):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.licenses for r in find_licenses(docs, **more).orderBy("doc_id").collect()]


def test_common_notices_name_their_licence(spark):
    gnu = "This program is free software{} you can redistribute it and/or modify\nit under the terms of the GNU {} as published by\nthe Free Software Foundation{} version {} of the License{}"
    later = ", or\n(at your option) any later version."
    notices = {
        "Some prose. All rights reserved.": "All-Rights-Reserved",
        "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy": "MPL-2.0",
        gnu.format(":", "General Public License", ", either", 3, later): "GPL-3.0-or-later",
        gnu.format(";", "General Public License", "; either", 2, later): "GPL-2.0-or-later",
        gnu.format(";", "General Public License", ";", 2, "."): "GPL-2.0-only",
        gnu.format(":", "Affero General Public License", ", either", 3, later): "AGPL-3.0-or-later",
        "Licensed under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1-only",
        "Released under the GPL v2.": "GPL-2.0-only",
        "This work is licensed under CC0 1.0 Universal.": "CC0-1.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
    }
    assert _licenses(spark, notices) == [[name] for name in notices.values()]


def test_added_sentences_need_no_word_of_the_built_in_ones(spark):
    assert _licenses(spark, ["Free for all. Take it!", "Take"], sentences={"take it": "take"}, rules=[("Gift", ["take"])]) == [["Gift"], []]


def test_a_notice_without_a_full_stop_ends_with_its_line(spark):
    texts = ["Released under the MIT License\nCopyright 2020 X", "# Page 3\n# Licensed under the Apache License,\n# Version 2.0\n# Next page", "Not released under the MIT License\nX"]
    assert _licenses(spark, texts) == [["MIT"], ["Apache-2.0"], []]


def test_hosts_that_fail_equally_often_are_not_judged_on_chance(spark):
    """Every page fails with the same chance, most hosts have one page: no host may stand out."""
    rng = random.Random(6)
    rows = [(f"h{i}", rng.random() < 0.3) for i in range(3000) for _ in range(rng.choice([1, 1, 1, 2, 5]))]
    rates = host_rates(spark.createDataFrame(rows, "source string, failed boolean"), "source", "failed").collect()
    assert max(r.rate for r in rates) < 0.45
