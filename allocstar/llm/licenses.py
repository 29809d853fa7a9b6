"""Recognise licences by their sentences.

Known licence sentences have identifiers. A text becomes the sequence of identifiers of
its known sentences, and ordered rules turn runs of identifiers into licences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allocstar.llm.common import read_table

#: Identifier of each known sentence. Case, punctuation and line breaks don't matter.
SENTENCES = {
    "all rights reserved": "rights-reserved",
    "all rights are reserved": "rights-reserved",
    "you may not use this file except in compliance with the license": "apache-comply",
    "you may obtain a copy of the license at": "apache-copy",
    "permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"software\"), to deal in the software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the software, and to "
    "permit persons to whom the software is furnished to do so, subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    "the software": "mit-condition",
    "redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission": "bsd-endorse",
    "this source code form is subject to the terms of the mozilla public license, v. 2.0": "MPL-2.0",
    "permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies": "ISC",
    "to the extent possible under law, the author has waived all copyright and related or neighboring rights to this "
    "work": "CC0-1.0",
    "this is free and unencumbered software released into the public domain": "Unlicense",
}
#: Names under which a notice can mention a licence, besides the GNU and Creative Commons ones.
NAMES = {
    "MIT": ["mit license", "mit licence", "mit", "mit license (mit)", "mit open source license", "expat license", "mit/x11 license"],
    "Apache-2.0": ["apache license, version 2.0", "apache license 2.0", "apache license v2.0", "apache license, version 2", "apache 2.0 license",
                   "apache 2.0", "apache software license, version 2.0", "apache software license 2.0", "apache license 2.0 (apache-2.0)"],
    "BSD-3-Clause": ["bsd 3-clause license", "3-clause bsd license", "bsd 3-clause", "new bsd license", "modified bsd license"],
    "BSD-2-Clause": ["bsd 2-clause license", "2-clause bsd license", "bsd 2-clause", "simplified bsd license", "freebsd license"],
    "0BSD": ["0bsd", "0bsd license", "zero-clause bsd license", "bsd zero clause license"],
    "ISC": ["isc license", "isc"],
    "MPL-2.0": ["mozilla public license 2.0", "mozilla public license, version 2.0", "mozilla public license, v. 2.0",
                "mozilla public license v2.0", "mpl 2.0", "mpl v2.0"],
    "EPL-1.0": ["eclipse public license 1.0", "eclipse public license, version 1.0", "eclipse public license v1.0", "epl 1.0"],
    "EPL-2.0": ["eclipse public license 2.0", "eclipse public license, version 2.0", "eclipse public license v2.0",
                "eclipse public license v. 2.0", "epl 2.0"],
    "BSL-1.0": ["boost software license, version 1.0", "boost software license 1.0", "bsl 1.0"],
    "Zlib": ["zlib license", "zlib"],
    "Artistic-2.0": ["artistic license 2.0", "artistic license, version 2.0", "artistic 2.0"],
    "EUPL-1.2": ["european union public licence 1.2", "european union public licence, version 1.2", "eupl 1.2", "eupl v1.2"],
    "Unlicense": ["unlicense", "unlicense license"],
    "CC0-1.0": ["cc0 1.0", "cc0", "cc0 1.0 universal", "cc0 1.0 license", "cc0 license", "creative commons zero v1.0 universal",
                "creative commons cc0 1.0 universal", "creative commons cc0 license"],
}
#: Short name, long name and versions of the GNU licences.
GNU = [("gpl", "general public license", ("2", "3")), ("lgpl", "lesser general public license", ("2.1", "3")),
       ("lgpl", "library general public license", ("2",)), ("agpl", "affero general public license", ("3",))]
GNU_GRANT = "free software: you can redistribute it and/or modify it under the terms of the gnu "
ONLY, LATER = ("", " only"), (" or later", " or any later version", " or (at your option) any later version", " or newer")
CREATIVE_COMMONS = {"by": "attribution", "by-sa": "attribution-sharealike", "by-nc": "attribution-noncommercial",
                    "by-nc-sa": "attribution-noncommercial-sharealike", "by-nd": "attribution-noderivatives",
                    "by-nc-nd": "attribution-noncommercial-noderivatives"}
#: A notice names its licence after one of these.
OPENINGS = [f"{verb} under {terms}{article}" for verb in ("licensed", "released", "distributed", "published", "provided", "available", "made available")
            for terms in ("", "the terms of ", "the terms and conditions of ") for article in ("", "the ", "a ", "an ")]
OPENINGS += ["spdx-license-identifier", "license", "licence"]
#: With one of these words a sentence goes on after the name without changing the licence.
ASIDES = {"see", "unless", "except", "http", "https"}
#: SPDX has no name for this notice.
RESERVED = "LicenseRef-All-Rights-Reserved"
#: Licence of each run of identifiers; earlier rules win where several begin. Other identifiers are licences (SPDX names) themselves.
RULES = [
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("MIT", "mit-grant", "mit-condition"), "MIT"),
    (("mit-grant", "mit-condition"), "MIT"),
    (("Apache-2.0", "apache-comply", "apache-copy"), "Apache-2.0"),
    (("rights-reserved",), RESERVED),
]
PARTS = {name for rule, _ in RULES for name in rule if name.islower()}

#: A piece of text up to a line break, or to the end of a sentence before white space.
PIECE = re.compile(r"[^\s].*?(?:[.!?:;](?=\s)|(?=\n)|\Z)")
WORDS = re.compile(r"[^\W_]+")
#: What a notice is about, as in "This software is" or "Unless otherwise noted, the text is".
SUBJECT = re.compile(r"(?:(?:except|unless)\s[^.,\n]{1,60},\s+)?(?!(?:no|none|nothing|if|whether|when)\b)(?:[\w'-]+(?:\.\w+)*\s+){1,6}?(?:is|are)\s+"
                     r"(?=(?:licensed|released|distributed|published|provided|available|made|free)\s)", re.IGNORECASE)
CLAIM = re.compile(r"(?:\bcopyright\b|\(c\)|©).*\ball\s+rights\s+reserved\W*\Z", re.IGNORECASE)


def _names() -> Iterator[tuple[str, str]]:
    """Every name of a licence, with the licence."""
    for licence, names in NAMES.items():
        yield from ((name, licence) for name in [licence, *names])
    for short, long, versions in GNU:
        for version in versions:
            full = version if "." in version else f"{version}.0"
            titles = [f"{gnu}{name}{sign}{number}" for gnu in ("", "gnu ") for name in (short, long, f"{long} ({short})")
                      for sign in (" ", " v", " version ", " v. ") for number in {version, full}]
            titles += [f"{gnu}{short}v{number}" for gnu in ("", "gnu ") for number in {version, full}]
            for endings, kind in ((ONLY, "only"), (LATER, "or-later")):
                yield from ((title + license_ + end, f"{short.upper()}-{full}-{kind}") for title in titles for license_ in ("", " license")
                            for end in endings)
    for short, long in CREATIVE_COMMONS.items():
        spellings = {long, long.replace("noncommercial", "non-commercial"), long.replace("noderivatives", "noderivs")}
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            titles = [f"{cc}{short} {version}" for cc in ("cc ", "creative commons ", "creative commons cc ")]
            titles += [f"creative commons {name} {order}" for name in spellings for order in (
                version, f"{version} international", f"{version} unported", f"license {version}", f"{version} generic")]
            for title in titles:
                yield from ((title + end, f"CC-{short.upper()}-{version}") for end in (
                    "", " license", " licence", f" (cc {short} {version})", f" license (cc {short} {version})"))


def _grants() -> Iterator[tuple[str, str]]:
    """Every sentence by which a GNU licence is given."""
    published = " as published by the free software foundation"
    for short, long, versions in GNU:
        for version in versions:
            licence = f"{short.upper()}-{version if '.' in version else version + '.0'}"
            for number in {version, licence.split("-")[1]}:
                for said in (f"{published}, either version {number} of the license", f"{published}, version {number} of the license",
                             f"{published}; version {number}", f", version {number}{published}", f" version {number}"):
                    if "either" not in said:
                        yield GNU_GRANT + long + said, f"{licence}-only"
                    yield from ((GNU_GRANT + long + said + end, f"{licence}-or-later") for end in LATER)


def _add(tree: dict, sentence: str, key: str, value: object) -> None:
    for word in WORDS.findall(sentence.lower()):
        tree = tree.setdefault(word, {})
    tree[key] = value


def _known_words() -> dict:
    """Known sentences as a tree of words. Upper-case keys hold the identifier ("ID") or lead on to the names ("NAMES")."""
    sentences, names = {}, {}
    for name, licence in _names():
        _add(names, name, "ID", licence)
        _add(names, f"{name} (the license)", "ID", licence)
    for sentence, identifier in [*SENTENCES.items(), *_grants()]:
        _add(sentences, sentence, "ID", identifier)
    for opening in OPENINGS:
        _add(sentences, opening, "NAMES", names)
    return sentences


KNOWN = _known_words()


def _sentence_at(text: str, pieces: list[tuple[int, int]], i: int) -> tuple[str, int] | None:
    """Identifier and last piece of the longest known sentence that begins with a piece."""
    first = WORDS.search(text, *pieces[i])
    if not first:
        return None
    subject = SUBJECT.match(text, first.start())
    begin, nodes, best = subject.end() if subject else first.start(), [KNOWN], None
    for j in range(i, len(pieces)):
        named = None
        for word in WORDS.finditer(text, max(begin, pieces[j][0]), pieces[j][1]):
            said = word.group().lower()
            if named and said in ASIDES:
                return named, j
            nodes = [n[said] for node in nodes for n in (node, node.get("NAMES", {})) if said in n]
            if not nodes:
                return best
            named = next((n["ID"] for n in nodes if "ID" in n), None)
        best = (named, j) if named else best
    return best


def known_sentences(text: str) -> list[tuple[str, int, int]]:
    """Identifier, start and end of every known sentence of a text, in order."""
    pieces = [(m.start(), m.end()) for m in PIECE.finditer(text)]
    found, i = [], 0
    while i < len(pieces):
        best = _sentence_at(text, pieces, i)
        start, end = pieces[i]
        if not best and "reserved" in text[max(start, end - 12):end].lower() and CLAIM.search(text[text.rfind("\n", 0, start) + 1:end]):
            best = "rights-reserved", i
        if best:
            found.append((best[0], start, pieces[best[1]][1]))
            i = best[1]
        i += 1
    return found


def licences_of(text: str | None) -> list[tuple[str, int, int]]:
    """Licence, start and end of each notice in a text.

    "All rights reserved" right before another notice belongs to that one's copyright line
    and is no notice of its own.
    """
    text = text or ""
    sentences = known_sentences(text)
    found, i = [], 0
    while i < len(sentences):
        name = sentences[i][0]
        size, licence = next(((len(rule), licence) for rule, licence in RULES
                              if tuple(s[0] for s in sentences[i:i + len(rule)]) == rule), (1, None if name in PARTS else name))
        if licence:
            start, end = sentences[i][1], sentences[i + size - 1][2]
            if found and name != "rights-reserved" and found[-1][0] == RESERVED and not WORDS.search(text, found[-1][2], start):
                found.pop()
            found.append((licence, start, end))
        i += size
    return found


def scan_licences(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``licences``: licence, start and end (in characters) of each notice in the whole text.

    Texts without a known notice, empty and null ones have an empty list. An existing
    column ``licences`` is replaced.
    """

    @F.pandas_udf("array<struct<licence: string, start: int, end: int>>")
    def scanned(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(licences_of, na_action=None)

    return df.withColumn("licences", scanned(F.col(text_col)))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licences(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "licences")
