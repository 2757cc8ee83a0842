"""Licence notices in documents, recognised sentence by sentence.

The text is normalised and searched for known licence sentences, which may stand
on lines of their own without a full stop; the identifiers found, in text order, are matched against rules that name a licence
by an ordered run of sentences. Everything is a DataFrame expression over one
scan, without a shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What short notices call a licence, normalised, by the identifier of the notice.
NAMES = {
    "apache-2.0-notice": ["the apache license version 2.0", "the apache license 2.0", "the apache 2.0 license"],
    "mit-notice": ["the mit license"],
    "bsd-2-notice": ["the bsd 2 clause license", "the 2 clause bsd license"],
    "bsd-3-notice": ["the bsd 3 clause license", "the 3 clause bsd license"],
    "isc-notice": ["the isc license"],
    "mpl-2.0-notice": ["the mozilla public license version 2.0", "the mozilla public license 2.0", "the mpl 2.0"],
    "gpl-2.0-notice": ["the gnu general public license version 2", "the gnu general public license v2", "the gnu general public license v2.0", "the gnu gpl version 2", "the gnu gpl v2", "the gpl version 2", "the gpl v2", "the gplv2"],
    "gpl-3.0-notice": ["the gnu general public license version 3", "the gnu general public license v3", "the gnu general public license v3.0", "the gnu gpl version 3", "the gnu gpl v3", "the gpl version 3", "the gpl v3", "the gplv3"],
    "lgpl-2.1-notice": ["the gnu lesser general public license version 2.1", "the gnu lesser general public license v2.1", "the gnu lgpl version 2.1", "the lgpl version 2.1", "the lgpl v2.1", "the lgplv2.1"],
    "lgpl-3.0-notice": ["the gnu lesser general public license version 3", "the gnu lesser general public license v3", "the gnu lesser general public license v3.0", "the gnu lgpl version 3", "the lgpl version 3", "the lgpl v3", "the lgplv3"],
    "agpl-3.0-notice": ["the gnu affero general public license version 3", "the gnu affero general public license v3", "the gnu affero general public license v3.0", "the gnu agpl version 3", "the agpl version 3", "the agpl v3", "the agplv3"],
    "cc0-1.0-notice": ["cc0", "cc0 1.0", "cc0 1.0 universal", "the cc0 1.0 universal license", "the creative commons zero v1.0 universal license"],
    "unlicense-notice": ["the unlicense"],
    "cc-by-4.0-notice": ["cc by 4.0", "a creative commons attribution 4.0 international license"],
    "cc-by-sa-4.0-notice": ["cc by sa 4.0", "a creative commons attribution sharealike 4.0 international license"],
    "cc-by-nc-4.0-notice": ["cc by nc 4.0", "a creative commons attribution noncommercial 4.0 international license"],
}
SUBJECTS = ["", "this work is ", "this software is ", "this project is "]

# Sentences of public licences and notices, normalised, with an identifier for each.
SENTENCES = {f"{subject}{verb} under {name}": notice for notice, names in NAMES.items() for name in names for verb in ("licensed", "released", "distributed") for subject in SUBJECTS} | {
    "all rights reserved": "rights-reserved",
    "licensed under the apache license version 2.0 the license": "apache-2.0-notice",
    "you may not use this file except in compliance with the license": "apache-2.0-compliance",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-condition",
    "this source code form is subject to the terms of the mozilla public license v": "mpl-2.0-form",  # "v." ends a sentence
    "this is free and unencumbered software released into the public domain": "unlicense-grant",
    "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work": "cc0-1.0-waiver",
    "to the extent possible under law the author s have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide": "cc0-1.0-waiver",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-names",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
}

# The GNU licences share their wording; each licence has its versions.
GNU = {"gpl": ("general", ["2", "3"]), "lgpl": ("lesser general", ["2.1", "3"]), "agpl": ("affero general", ["3"])}
for _key, (_kind, _versions) in GNU.items():
    for _subject in ("program", "library", "software", "file"):
        _terms = f"this {_subject} is free software you can redistribute it and or modify it under the terms of the gnu {_kind} public license"
        for _version in _versions:
            _id = f"{_key}-{_version if '.' in _version else _version + '.0'}"
            _by = "as published by the free software foundation"
            SENTENCES[f"{_terms} {_by} either version {_version} of the license or at your option any later version"] = f"{_id}-or-later-grant"
            SENTENCES[f"{_terms} {_by} version {_version} of the license"] = f"{_id}-grant"
            SENTENCES[f"{_terms} version {_version} {_by}"] = f"{_id}-grant"

# Licences by ordered runs of sentences; longer runs stand before the runs that they contain.
RULES = [
    # The BSD licences open with reserved rights, which they then grant.
    ("BSD-3-Clause", ["rights-reserved", "bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-3-notice"]),
    ("BSD-2-Clause", ["rights-reserved", "bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-2-Clause", ["bsd-2-notice"]),
    ("MIT", ["mit-notice", "mit-grant", "mit-condition"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("MIT", ["mit-notice"]),
    ("Apache-2.0", ["apache-2.0-notice", "apache-2.0-compliance"]),
    ("Apache-2.0", ["apache-2.0-notice"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-notice"]),
    ("MPL-2.0", ["mpl-2.0-form"]),
    ("MPL-2.0", ["mpl-2.0-notice"]),
    *((f"{name}-{end}", [f"{name.lower()}-{grant}"]) for name in ("GPL-3.0", "GPL-2.0", "LGPL-3.0", "LGPL-2.1", "AGPL-3.0") for end, grant in (("only", "notice"), ("only", "grant"), ("or-later", "or-later-grant"))),
    ("CC0-1.0", ["cc0-1.0-waiver"]),
    ("CC0-1.0", ["cc0-1.0-notice"]),
    ("Unlicense", ["unlicense-grant"]),
    ("Unlicense", ["unlicense-notice"]),
    ("CC-BY-4.0", ["cc-by-4.0-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4.0-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4.0-notice"]),
    ("All-Rights-Reserved", ["rights-reserved"]),
]


def _cues(known: dict[str, str]) -> str:
    """A pattern that every text with a known sentence matches: the longest word of each."""
    words = {max(sentence.split(" "), key=len) for sentence in known}
    return "|".join(sorted(re.escape(w) for w in words if not any(o != w and o in w for o in words)))


def _marked(text: Column) -> Column:
    """Lower case letters and digits, with points kept inside version numbers.

    ``E`` marks the end of a sentence or paragraph, ``L`` that of a line or clause.
    """
    ends = F.regexp_replace(F.lower(text), r"[.!?]\s+|\n\s*\n", "E")
    lines = F.regexp_replace(ends, r"[;:]\s+|\n", "L")
    plain = F.regexp_replace(lines, r"(?<![0-9])\.|\.(?![0-9])|[^a-z0-9.EL]+", " ")
    return F.btrim(F.regexp_replace(F.regexp_replace(plain, " *([EL])[ EL]*", "$1"), " +", " "))


def _found(text: Column, known: dict[str, str]) -> Column:
    """Known sentences in text order: each starts and ends with a line, clause or sentence, and may run over lines and clauses."""
    longest_first = sorted(known, key=lambda s: (-len(s), s))
    sentences = "|".join(re.escape(s).replace("\\ ", "[ L]") for s in longest_first)
    return F.transform(F.regexp_extract_all(_marked(text), F.lit(f"(?<![^EL])(?:{sentences})(?![^EL])"), F.lit(0)), lambda s: F.translate(s, "L", " "))


def find_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", sentences: dict[str, str] | None = None, rules: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """``(doc_id, licenses, sentence_ids)``: licences that each document states, and the known sentences found.

    ``licenses`` names each licence once, in the order of the rules. Both are
    empty for documents without a notice and for null or empty texts; repeated
    rows are scanned each.
    """
    known, ordered = sentences or SENTENCES, rules or RULES
    table = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))
    ids = F.transform(_found(F.col(text), known), lambda s: table[s])
    none = F.array().cast("array<string>")
    found = docs.select(F.col(doc_id).alias("doc_id"), F.when(F.lower(text).rlike(_cues(known)), ids).otherwise(none).alias("sentence_ids"))

    runs = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(f"|{'||'.join(run)}|").alias("run")) for name, run in ordered))
    line = F.concat(F.lit("|"), F.concat_ws("||", "sentence_ids"), F.lit("|"))
    start = F.struct(line.alias("rest"), none.alias("names"))

    def match(state: Column, rule: Column) -> Column:
        hit = F.contains(state["rest"], rule["run"])
        return F.when(hit, F.struct(F.replace(state["rest"], rule["run"], F.lit("")).alias("rest"), F.array_append(state["names"], rule["name"]).alias("names"))).otherwise(state)

    matched = F.aggregate(runs, start, match, lambda state: F.array_distinct(state["names"]))
    return found.select("doc_id", F.when(F.size("sentence_ids") > 0, matched).otherwise(none).alias("licenses"), "sentence_ids")
