"""Licence scans by sentences: which licences does a text state?

A text's sentences are normalised and mapped to identifiers of sentences known
from licence notices. Rules, tried in order, then turn runs of identifiers into
licences; a sentence counts for one rule only, so a full notice is not reported
again as the shorter notices that it contains.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: "Not licensed under ..." states no licence.
UNDER = (
    r"(?<!not )(?<!not be )(?<!not yet )(?<!never )(?<!no longer )"
    r"(licensed|released|distributed|available) under (the |a |an )?(terms of (the |a )?)?"
)
#: A licence's name as the title of its text.
TITLE = r"^(the )?{}(?= copyright\b| version\b|$)"
GPL = r"(gnu )?(general public license|gpl)"
GRANT = r"under the terms of the gnu {} general public license as published by the free software foundation either version {}"
CC = UNDER + r"(cc|creative commons) "
NC, ND, SA = r"(nc|non ?commercial)", r"(nd|no ?deriv(ative)?s?( works)?)", r"(sa|share ?alike)"

#: Known sentences, lower-case and without punctuation, as patterns to be found whole.
SENTENCES = {
    "apache-2-named": UNDER + r"apache (software )?(license )?(version |v )?v?2",
    "apache-2-title": TITLE.format("apache license( version)? 2 0( january 2004)?"),
    "apache-compliance": r"you may not use this file except in compliance with the license",
    "apache-copy": r"you may obtain a copy of the license at",
    "apache-as-is": r"unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis",
    "mit-named": UNDER + r"(mit|expat) licen[cs]e",
    "mit-title": TITLE.format("mit license( mit)?"),
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is": r"(the|this) software is provided (by the [a-z ]+ )?as is",
    "gpl-3-named": UNDER + GPL + r" ?(version |v )?v?3",
    "gpl-3-title": TITLE.format("gnu general public license version 3( 29 june 2007)?"),
    "gpl-2-named": UNDER + GPL + r" ?(version |v )?v?2",
    "gpl-2-title": TITLE.format("gnu general public license version 2( june 1991)?"),
    "gpl-named": UNDER + GPL + r"\b(?! ?(version |v )?v?[23])",
    "gpl-grant-3": r"under the terms of the gnu general public license as published by the free software foundation either version 3",
    "gpl-grant-2": r"under the terms of the gnu general public license as published by the free software foundation either version 2",
    "gpl-no-warranty": r"this program is distributed in the hope that it will be useful but without any warranty",
    "gpl-copy": r"you should have received a copy of the gnu general public license",
    "bsd-3-named": UNDER + r"((new|revised|modified) bsd|bsd 3 clause|3 clause bsd)",
    "bsd-2-named": UNDER + r"((simplified|free) ?bsd|bsd 2 clause|2 clause bsd)",
    "bsd-named": UNDER + r"bsd( style)? licen[cs]e",
    "bsd-3-title": TITLE.format("(bsd 3 clause|3 clause bsd) license"),
    "bsd-2-title": TITLE.format("(bsd 2 clause|2 clause bsd) license"),
    "bsd-intro": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorse": r"may be used to endorse or promote products derived from this software",
    "lgpl-grant-3": GRANT.format("lesser", "3"),
    "lgpl-grant-2.1": GRANT.format("lesser", "2 1"),
    "lgpl-grant-2": GRANT.format("(library|lesser)", r"2\b(?! 1)"),
    "lgpl-3-named": UNDER + r"(gnu )?(lesser general public license|lgpl) ?(version |v )?v?3",
    "lgpl-2.1-named": UNDER + r"(gnu )?(lesser general public license|lgpl) ?(version |v )?v?2 1",
    "lgpl-named": UNDER + r"(gnu )?((lesser|library) general public license|lgpl)(?! ?(version |v )?v?(3|2 1))",
    "agpl-grant-3": GRANT.format("affero", "3"),
    "agpl-named": UNDER + r"(gnu )?(affero general public license|agpl)",
    "mpl-2-notice": r"this source code form is subject to the terms of the mozilla public license",
    "mpl-1.1-notice": r"subject to the mozilla public license version 1 1",
    "mpl-2-named": UNDER + r"(mozilla public license|mpl) ?(version |v )?v?2",
    "mpl-named": UNDER + r"(mozilla public license|mpl)(?! ?(version |v )?v?2)",
    "isc-named": UNDER + r"isc license",
    "isc-grant": r"permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted provided",
    "0bsd-grant": r"permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted(?! provided)",
    "epl-2-named": UNDER + r"(eclipse public license|epl) ?(version |v )?v?2",
    "epl-1-named": UNDER + r"(eclipse public license|epl) ?(version |v )?v?1",
    "epl-named": UNDER + r"(eclipse public license|epl)(?! ?(version |v )?v?[12])",
    "cc-by": CC + rf"(by|attribution)\b(?! ({NC}|{ND}|{SA})\b)",
    "cc-by-sa": CC + rf"(by|attribution) {SA}\b",
    "cc-by-nc": CC + rf"(by|attribution) {NC}\b(?! ({ND}|{SA})\b)",
    "cc-by-nc-sa": CC + rf"(by|attribution) {NC} {SA}\b",
    "cc-by-nc-nd": CC + rf"(by|attribution) ({NC} {ND}|{ND} {NC})\b",
    "cc-by-nd": CC + rf"(by|attribution) {ND}\b(?! {NC}\b)",
    "cc0": r"(cc0|dedicated to the public domain|released into the public domain)",
    "all-rights": r"all rights reserved",
}

#: Licences and the sentences that state them, in order; the first rules are the most specific.
RULES = (
    ("Apache-2.0", ("apache-2-named", "apache-compliance", "apache-copy", "apache-as-is")),
    ("BSD-3-Clause", ("bsd-intro", "bsd-source", "bsd-binary", "bsd-endorse", "as-is")),
    ("BSD-3-Clause", ("bsd-intro", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-intro", "bsd-source", "bsd-binary", "as-is")),
    ("BSD-2-Clause", ("bsd-intro", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice", "as-is")),
    ("GPL-3.0-or-later", ("gpl-grant-3", "gpl-no-warranty", "gpl-copy")),
    ("GPL-2.0-or-later", ("gpl-grant-2", "gpl-no-warranty", "gpl-copy")),
    ("GPL-3.0-or-later", ("gpl-grant-3",)),
    ("GPL-2.0-or-later", ("gpl-grant-2",)),
    ("LGPL-3.0-or-later", ("lgpl-grant-3",)),
    ("LGPL-2.1-or-later", ("lgpl-grant-2.1",)),
    ("LGPL-2.0-or-later", ("lgpl-grant-2",)),
    ("AGPL-3.0-or-later", ("agpl-grant-3",)),
    ("Apache-2.0", ("apache-2-named",)),
    ("MIT", ("mit-grant",)),
    ("MIT", ("mit-named",)),
    ("MIT", ("mit-title",)),
    ("Apache-2.0", ("apache-2-title",)),
    ("GPL-3.0", ("gpl-3-named",)),
    ("GPL-2.0", ("gpl-2-named",)),
    ("GPL-3.0", ("gpl-3-title",)),
    ("GPL-2.0", ("gpl-2-title",)),
    ("GPL", ("gpl-named",)),
    ("LGPL-3.0", ("lgpl-3-named",)),
    ("LGPL-2.1", ("lgpl-2.1-named",)),
    ("LGPL", ("lgpl-named",)),
    ("AGPL-3.0", ("agpl-named",)),
    ("MPL-2.0", ("mpl-2-notice",)),
    ("MPL-2.0", ("mpl-2-named",)),
    ("MPL-1.1", ("mpl-1.1-notice",)),
    ("MPL", ("mpl-named",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-named",)),
    ("0BSD", ("0bsd-grant",)),
    ("EPL-2.0", ("epl-2-named",)),
    ("EPL-1.0", ("epl-1-named",)),
    ("EPL", ("epl-named",)),
    ("BSD-3-Clause", ("bsd-3-named",)),
    ("BSD-2-Clause", ("bsd-2-named",)),
    ("BSD-3-Clause", ("bsd-3-title",)),
    ("BSD-2-Clause", ("bsd-2-title",)),
    ("BSD", ("bsd-named",)),
    ("CC-BY-NC-ND", ("cc-by-nc-nd",)),
    ("CC-BY-NC-SA", ("cc-by-nc-sa",)),
    ("CC-BY-NC", ("cc-by-nc",)),
    ("CC-BY-SA", ("cc-by-sa",)),
    ("CC-BY-ND", ("cc-by-nd",)),
    ("CC-BY", ("cc-by",)),
    ("CC0-1.0", ("cc0",)),
    ("all rights reserved", ("all-rights",)),
)

#: Every known sentence has one of these parts; texts and sentences without any are passed over.
SIGNS = ("licen", "permission", "redistribution", "warrant", "as is", "rights reserved", "public domain", "cc0", "endorse", "gpl", "apache", "bsd")
KNOWN = [(name, re.compile(rf"\b(?:{pattern})")) for name, pattern in SENTENCES.items()]
#: Sentence ends; those in "v. 2" and "; either version 2" are none.
END = re.compile(r"(?<!\bv)[.;:!?]+\s++(?!\W*either\W+version)|\n\s*\n")
OTHER = re.compile(r"[^a-z0-9]+")
#: A machine-readable licence line: identifiers joined by AND, OR and WITH.
_ID = r"\(*[A-Za-z0-9](?:[\w.+-]*[\w+])?\)*"
SPDX = re.compile(rf"(?i:spdx-license-identifier)[ \t]*:[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)")
NAMES = {name.lower(): name for name, _ in RULES}


def spdx_names(expression: str) -> list[str]:
    """The licences of an SPDX expression, spelled as in ``RULES`` where they are the same."""
    names = []
    for name in re.sub(r"\s+WITH\s+\S+|[()]", " ", expression).split():
        if name not in ("AND", "OR", "NONE", "NOASSERTION"):
            same = re.sub(r"-only$|(?<=^cc-by)((-nc|-nd|-sa)*)-\d.*$", r"\1", name.lower()).replace("+", "-or-later")
            names.append(NAMES.get(same, name))
    return names


def sentences(text: str) -> list[str]:
    """Identifiers of the known licence sentences of a text, in order; ``?`` for others that speak of a licence.

    An SPDX line gives ``spdx:`` and the name for each licence it lists.
    """
    plain = OTHER.sub(" ", text.lower())  # a sign may be wrapped over two lines
    if not any(sign in plain for sign in SIGNS):
        return []
    found = []
    for i, part in enumerate(SPDX.split(text)):
        if i % 2:
            found += [f"spdx:{name}" for name in spdx_names(part)]
            continue
        for sentence in END.split(part.lower()):
            words = OTHER.sub(" ", sentence).strip()
            if any(sign in words for sign in SIGNS):
                hits = sorted((m.start(), name) for name, known in KNOWN if (m := known.search(words)))
                found += [name for _, name in hits] or ["?"] * ("licen" in words)
    return found


def licenses(found: list[str]) -> list[str]:
    """The licences that runs of sentence identifiers state, in the order of the text."""
    left, stated = list(found), [(at, x[5:]) for at, x in enumerate(found) if x.startswith("spdx:")]
    for name, rule in RULES:
        for at in range(len(left) - len(rule) + 1):
            if tuple(left[at : at + len(rule)]) == rule:
                left[at : at + len(rule)] = [""] * len(rule)
                stated.append((at, name))
    return list(dict.fromkeys(name for _, name in sorted(stated)))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, licenses, sentences, unknown) of every document.

    ``licenses`` lists each licence stated, ``sentences`` the identifiers it was
    found by, and ``unknown`` counts other sentences that speak of a licence.
    Null and empty texts state none; repeated rows each give their row.
    """

    @F.arrow_udf("array<string>")
    def known(texts: pa.Array) -> pa.Array:
        return pa.array([sentences(t.as_py() or "") for t in texts], pa.list_(pa.string()))

    @F.arrow_udf("array<string>")
    def stated(found: pa.Array) -> pa.Array:
        return pa.array([licenses(x) for x in found.to_pylist()], pa.list_(pa.string()))

    found = docs.select("doc_id", known("text").alias("found"))
    return found.select(
        "doc_id",
        stated("found").alias("licenses"),
        F.filter("found", lambda x: x != "?").alias("sentences"),
        F.size(F.filter("found", lambda x: x == "?")).cast("long").alias("unknown"),
    )
