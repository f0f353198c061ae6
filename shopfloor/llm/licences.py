"""Licence notices inside documents.

A notice is found in one of two ways.  Names of licences, with their version and
terms in every usual writing, are looked up word for word, and count where words
like "licensed under the" lead up to them and the phrase doesn't go on to name
something else ("the MIT OpenCourseWare programme").  Wordings of notices and of short
licences are templates: both sides are reduced to lower-case words and compared
by the Dice coefficient of their word bigrams, in every stretch of the text that
is as long as the template, so a notice is found wherever it stands, also over
several lines.  Words that tell licences apart, such as version numbers and
ShareAlike, must be the template's own however similar the rest is.

The whole text of a licence is told by its heading and is one notice, whatever other
licences it speaks of.
"""

from __future__ import annotations

import functools
import re
from dataclasses import dataclass
from functools import cached_property
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.sources.tables import table_path

LEAST_SIMILARITY = 0.8
NOTICES = "array<struct<licence string, similarity double, first_word bigint, words int>>"

_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so")
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
_BSD_CLAUSES = (_BSD + ": Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of "
                "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. ")
_BSD_ADVERT = ("All advertising materials mentioning features or use of this software must display the following acknowledgement: "
               "This product includes software developed by the organization. ")
_BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
              "products derived from this software without specific prior written permission. ")
_AS_IS = "This software is provided by the copyright holders and contributors \"as is\""
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_GNU = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
_GNU_VERSIONS = {"GPL": ("1.0", "2.0", "3.0"), "LGPL": ("2.0", "2.1", "3.0"), "AGPL": ("1.0", "3.0")}
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
       "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_CC_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def _gnu_notices():
    for kind, name in _GNU.items():
        terms = (f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
                 "Public License as published by the Free Software Foundation")
        yield kind, terms
        for version in _GNU_VERSIONS[kind]:
            number = version.removesuffix(".0")
            yield f"{kind}-{version}", f"This work is licensed under the GNU {name} Public License, version {number}."
            yield f"{kind}-{version}", f"{terms}, version {number}"
            yield f"{kind}-{version}", f"{terms}, version {number} of the License."
            yield (f"{kind}-{version}-or-later",
                   f"{terms}, either version {number} of the License, or (at your option) any later version.")


# Usual wording of licence notices and of short licences, by SPDX name.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", _MIT),
    ("MIT-0", _MIT + ". The software is provided \"as is\", without warranty of any kind"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at"),
    *_gnu_notices(),
    *((f"MPL-{v}", f"This Source Code Form is subject to the terms of the Mozilla Public License, v. {v}.") for v in ("1.1", "2.0")),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use "
                "this file except in compliance with the License."),
    ("CDDL-1.0", "The contents of this file are subject to the terms of the Common Development and Distribution License (the "
                 "\"License\"). You may not use this file except in compliance with the License."),
    *((f"EPL-{v}", "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
                   f"v{v} which accompanies this distribution") for v in ("1.0", "2.0")),
    ("BSD", _BSD),
    ("BSD-2-Clause", _BSD_CLAUSES + _AS_IS),
    ("BSD-3-Clause", _BSD_CLAUSES + _BSD_NAMES + _AS_IS),
    ("BSD-4-Clause", _BSD_CLAUSES + _BSD_ADVERT + _BSD_NAMES + _AS_IS),
    ("ISC", _ISC + ", provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", _ISC + ". The software is provided \"as is\" and the author disclaims all warranties"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software. Permission is granted to anyone to use this software "
             "for any purpose, including commercial applications, and to alter it and redistribute it freely"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
                "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, "
                "execute, and transmit the Software"),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
                  "use, compile, sell, or distribute this software"),
    ("WTFPL", "Everyone is permitted to copy and distribute verbatim or modified copies of this license document, and changing it is "
              "allowed as long as the name is changed."),
    ("GFDL-1.3", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation "
                 "License, Version 1.3"),
    ("GFDL-1.2", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation "
                 "License, Version 1.2"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    *((f"CC-{kind}-{v}", f"This work is licensed under a Creative Commons {terms} {v} {region} License.")
      for kind, terms in _CC.items() for v, region in _CC_VERSIONS.items()),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
)

_TERMS_END, _ALL_THERE_IS = "END OF TERMS AND CONDITIONS", "That's all there is to it!"
# Headings of whole licence texts, by SPDX name, with words that end the text or its appendix.
WHOLE_TEXTS = (
    ("GPL-1.0", "GNU General Public License Version 1, February 1989", _TERMS_END, _ALL_THERE_IS),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991", _TERMS_END,
     "use the GNU Lesser General Public License instead of this License", "use the GNU Library General Public License instead of this License"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007", _TERMS_END, "licenses/why-not-lgpl.html"),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991", _TERMS_END, _ALL_THERE_IS),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999", _TERMS_END, _ALL_THERE_IS),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007", "authorization for you to choose that version for the Library"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007", _TERMS_END, "how to apply and follow the GNU AGPL"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004", _TERMS_END, "limitations under the License"),
    ("Artistic-1.0", "The \"Artistic License\" Preamble", "The End"),
    ("Artistic-2.0", "The Artistic License 2.0 Copyright (c) 2000-2006, The Perl Foundation", "even if advised of the possibility of such damage"),
)

# Names of licences that have versions, by the SPDX name without its version.
_VERSIONED = {
    "Apache": (("Apache License", "Apache Software License", "Apache"), ("1.0", "1.1", "2.0")),
    "MPL": (("Mozilla Public License", "MPL"), ("1.0", "1.1", "2.0")),
    "EPL": (("Eclipse Public License", "EPL"), ("1.0", "2.0")),
    "EUPL": (("European Union Public License", "EUPL"), ("1.0", "1.1", "1.2")),
    "CDDL": (("Common Development and Distribution License", "CDDL"), ("1.0", "1.1")),
    "CPL": (("Common Public License",), ("1.0",)),
    "OSL": (("Open Software License", "OSL"), ("1.0", "1.1", "2.0", "2.1", "3.0")),
    "AFL": (("Academic Free License", "AFL"), ("1.1", "1.2", "2.0", "2.1", "3.0")),
    "Artistic": (("Artistic License", "Perl Artistic License", "Artistic"), ("1.0", "2.0")),
    "BSL": (("Boost Software License", "Boost", "BSL"), ("1.0",)),
    "BUSL": (("Business Source License", "BUSL"), ("1.1",)),
    "SSPL": (("Server Side Public License", "SSPL"), ("1.0",)),
    "GFDL": (("GNU Free Documentation License", "GNU FDL", "GFDL"), ("1.1", "1.2", "1.3")),
    "OFL": (("SIL Open Font License", "Open Font License", "SIL OFL", "OFL"), ("1.0", "1.1")),
    "ODbL": (("Open Database License", "Open Data Commons Open Database License", "ODbL"), ("1.0",)),
    "ODC-By": (("Open Data Commons Attribution License", "ODC-By"), ("1.0",)),
    "PDDL": (("Open Data Commons Public Domain Dedication and License", "PDDL"), ("1.0",)),
    "CECILL": (("CeCILL License", "CeCILL"), ("1.0", "1.1", "2.0", "2.1")),
    "LPPL": (("LaTeX Project Public License", "LPPL"), ("1.0", "1.1", "1.2", "1.3a", "1.3c")),
    "PHP": (("PHP License",), ("3.0", "3.01")),
    "ZPL": (("Zope Public License", "ZPL"), ("1.1", "2.0", "2.1")),
    "PSF": (("Python Software Foundation License", "PSF License"), ("2.0",)),
    "UPL": (("Universal Permissive License", "UPL"), ("1.0",)),
    "MulanPSL": (("Mulan Permissive Software License", "Mulan PSL"), ("1.0", "2.0")),
    "CC0": (("Creative Commons Zero", "Creative Commons CC0", "CC0", "CC Zero"), ("1.0",)),
}
_UNVERSIONED = {
    "MIT": ("MIT", "Expat"), "MIT-0": ("MIT-0", "MIT No Attribution"), "ISC": ("ISC",), "Zlib": ("zlib", "zlib/libpng"), "WTFPL": ("WTFPL",),
    "Unlicense": ("Unlicense",), "0BSD": ("0BSD", "Zero-Clause BSD", "BSD Zero Clause"), "BSD": ("BSD", "BSD-style"),
    "BSD-2-Clause": ("BSD-2-Clause", "2-Clause BSD", "BSD 2-Clause", "Two-Clause BSD", "BSD Two-Clause", "Simplified BSD", "FreeBSD"),
    "BSD-3-Clause": ("BSD-3-Clause", "3-Clause BSD", "Three-Clause BSD", "BSD Three-Clause", "New BSD", "Modified BSD", "Revised BSD"),
    "BSD-4-Clause": ("BSD-4-Clause", "4-Clause BSD", "Four-Clause BSD", "Original BSD"),
    "PostgreSQL": ("PostgreSQL",), "NCSA": ("NCSA", "University of Illinois/NCSA Open Source"), "Ruby": ("Ruby",), "Vim": ("Vim",),
    "MS-PL": ("MS-PL", "Microsoft Public"), "MS-RL": ("MS-RL", "Microsoft Reciprocal"),
}
_LATER = ("or later", "or newer", "or any later version", "or later version", "or at your option any later version")
# Names without a version; what is found with one goes first.
_FAMILIES = frozenset({*_GNU, "BSD"})
_TELLING = frozenset({"lesser", "affero", "sharealike", "alike", "noncommercial", "noderivatives", "noderivs", "derivatives", "derivs"})
_WORD = re.compile(r"\w+")
_NUMBER = re.compile(r"v?(\d+)")


def _plain(text: str) -> str:
    return text.lower().replace("licence", "license")


def _words(text: str) -> list[str]:
    return _WORD.findall(_plain(text))


def _with_version(name: str, version: str):
    """Usual writings of a licence's name with a version."""
    for number in {version, version.removesuffix(".0")}:
        yield from (f"{name} {number}", f"{name} version {number}", f"{name} v{number}", f"{name} v {number}", f"{name}v{number}",
                    f"{name}{number}", f"version {number} of the {name}")


def _creative_commons_names():
    """``(licence, name)`` for each choice of terms."""
    share, trade = ("ShareAlike", "Share Alike"), ("NonCommercial", "Non Commercial")
    change = ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivs", "No Derivative Works")
    spelt = {"SA": share, "NC": trade, "ND": change}
    for kind in _CC:
        extra = kind.split("-")[1:]
        for order in {tuple(extra), tuple(reversed(extra))}:
            for terms in product(*(spelt[e] for e in order)):
                long = " ".join(("Attribution", *terms))
                yield from ((f"CC-{kind}", f"{start}{long}{end}") for start in ("Creative Commons ", "CC ") for end in ("", " License", f" {kind}", f" CC {kind}"))
            short = " ".join(("BY", *order))
            yield from ((f"CC-{kind}", start + short) for start in ("CC ", "Creative Commons ", "creativecommons.org/licenses/",
                                                                   "http creativecommons.org/licenses/", "https creativecommons.org/licenses/"))


@functools.cache
def licence_names() -> tuple[dict[tuple[str, ...], str], dict[str, int]]:
    """Licences by the words of their names, and the most words of a name by its first word."""
    names: dict[tuple[str, ...], str] = {}

    def add(licence: str, name: str) -> None:
        names.setdefault(tuple(_words(name)), licence)

    for licence, known in _UNVERSIONED.items():
        for name in known:
            add(licence, name)
    for licence, (known, versions) in _VERSIONED.items():
        for name in known:
            for version in versions:
                for written in _with_version(name, version):
                    add(f"{licence}-{version}", written)
            only = f"{licence}-{versions[0]}" if len(versions) == 1 else licence
            if name.lower() not in ("boost", "apache", "artistic"):
                add(only, name)
            else:
                names.setdefault((name.lower(), "license"), only)
    for kind, long in _GNU.items():
        full = [f"GNU {long} Public License", f"{long} Public License"] + ["GNU Library General Public License"] * (kind == "LGPL")
        for name in (*full, *(f"{f} {kind}" for f in full), f"GNU {kind}", kind, f"{kind} License"):
            add(kind, name)
            for version in _GNU_VERSIONS[kind]:
                for written in _with_version(name, version):
                    add(f"{kind}-{version}", written)
                    add(f"{kind}-{version}-only", f"{written} only")
                    for later in _LATER:
                        add(f"{kind}-{version}-or-later", f"{written} {later}")
    for licence, name in _creative_commons_names():
        add(licence, name)
        for version in _CC_VERSIONS:
            for written in _with_version(name, version):
                add(f"{licence}-{version}", written)
    longest: dict[str, int] = {}
    for words in names:
        longest[words[0]] = max(longest.get(words[0], 0), len(words))
    return names, longest


# What leads up to the name of a licence in a notice.
LEADS = frozenset(tuple(_words(" ".join(lead))) for lead in (
    *product(("", "This work is", "This program is", "This software is", "This project is", "This document is", "This article is"),
             ("licensed", "dual licensed", "released", "distributed", "published", "available", "made available", "provided", "shared"),
             ("under", "under the terms of", "under the terms and conditions of", "under the conditions of"), ("", "the", "a", "an")),
    *product(("subject to the terms of", "covered by", "governed by"), ("", "the", "a", "an")),
    ("SPDX-License-Identifier:",), ("License:",)))
# What may follow a name and belongs to it.
_ENDINGS = frozenset({"license", "international", "unported", "generic"})
# Words after a name that do not go on to name something else.
_GOES_ON = _ENDINGS | {"licenses", "terms", "or", "and", "with", "by", "for", "in", "on", "at", "from", "to", "see", "as", "unless", "which",
                       "is", "are", "but", "version", "v"}
_MOST_LEAD = max(map(len, LEADS))
_JOINED = frozenset({("or",), ("and",), ("or", "the"), ("and", "the"), ("or", "under", "the"), ("and", "under", "the")})


def _phrase_ends(text: str) -> list[bool]:
    """For each word whether more than spaces or a hyphen lie between it and the next."""
    text = _plain(text)
    places = [m.span() for m in _WORD.finditer(text)]
    return [bool(text[end:start].strip(" -")) for (_, end), (start, _) in zip(places, places[1:])] + [True]


def named_licences(text: str) -> list[tuple[str, int, int]]:
    """``(licence, first word, words)`` of names that a notice leads up to, or that are joined to such a name."""
    words, ends = _words(text), None
    names, longest = licence_names()
    found, end = [], -1  # where the last name of a notice ends
    at = 0
    for first, word in enumerate(words):
        if first < at or word not in longest:
            continue
        size = next((n for n in range(min(longest[word], len(words) - first), 0, -1) if tuple(words[first:first + n]) in names), 0)
        if not size:
            continue
        licence = names[tuple(words[first:first + size])]
        lead = next((n for n in range(min(_MOST_LEAD, first), 0, -1) if tuple(words[first - n:first]) in LEADS), 0)
        if not lead and (end < 0 or tuple(words[end:first]) not in _JOINED):
            continue
        name, labelled = words[first:first + size], lead and words[first - 1] in ("identifier", "license")
        complete = (labelled or name[-1] == "license" or any(c.isdigit() for word in name for c in word)
                    or first + size == len(words) or words[first + size] in _GOES_ON)
        if not complete:
            ends = ends or _phrase_ends(text)
            complete = ends[first + size - 1]
        while words[first + size:first + size + 1] and words[first + size] in _ENDINGS:
            size += 1
        if complete:
            found.append((licence, first - lead, lead + size))
            at = end = first + size
    return found


@dataclass(frozen=True)
class Template:
    """Wording of a notice; for the heading of a whole text, also the ``endings`` of that text."""

    licence: str
    text: str
    endings: tuple[str, ...] = ()

    @cached_property
    def words(self) -> list[str]:
        return _words(self.text)

    @cached_property
    def telling(self) -> tuple[list[str], list[str]]:
        return _telling(self.words)

    @cached_property
    def bigrams(self) -> frozenset[tuple[str, str]]:
        return frozenset(zip(self.words, self.words[1:]))

    def can_match(self, pairs: set[tuple[str, str]], least: float) -> bool:
        """Whether a text with these bigrams can be similar enough."""
        # 2 * shared / (size + text) >= least, and shared <= text.
        return len(self.bigrams & pairs) >= len(self.bigrams) * least / (2 - least)

    def tells_the_same(self, words: list[str], first: int, end: int) -> bool:
        """Whether a stretch names the template's own terms and version, read to the end of the version."""
        while end < len(words) and words[end].isdigit() and _NUMBER.fullmatch(words[end - 1]):
            end += 1
        terms, numbers = _telling(words[first:end])
        return terms == self.telling[0] and (not self.telling[1] or numbers == self.telling[1])

    def matches(self, words: list[str], pairs: list[tuple[int, tuple[str, str]]], least: float) -> list[tuple[float, int, int]]:
        """``(similarity, first word, words)`` of stretches as long as the template that are similar enough.

        ``pairs`` are the text's bigrams that any template has, with their places.
        """
        size, length = len(self.bigrams), len(self.words)
        hits = [hit for hit in pairs if hit[1] in self.bigrams]
        found, end = [], 0
        counts: dict[tuple[str, str], int] = {}
        for first, pair in hits:
            while end < len(hits) and hits[end][0] < first + length - 1:
                counts[hits[end][1]] = counts.get(hits[end][1], 0) + 1
                end += 1
            stretch = min(length, len(words) - first)
            similarity = 2 * len(counts) / (size + stretch - 1)
            if similarity >= least and self.tells_the_same(words, first, first + stretch):
                found.append((min(1.0, similarity), first, stretch))
            counts[pair] -= 1
            if not counts[pair]:
                del counts[pair]
        return found


def _telling(words: list[str]) -> tuple[list[str], list[str]]:
    """The words that tell licences apart: terms, and numbers without their zeros (2.0 is 2)."""
    numbers = [m[1] for m in map(_NUMBER.fullmatch, words) if m and m[1] != "0"]
    return [w for w in words if w in _TELLING], numbers


def notices(text: str, templates: list[Template], least: float = LEAST_SIMILARITY) -> list[dict]:
    """Licence notices of a text in order; of overlapping ones the most similar, then the longest.

    A licence family without a version gives way to any other licence.  A whole
    licence text is one notice from its heading to its end.
    """
    words = _words(text)
    known = _all_bigrams(tuple(templates))
    pairs = [(i, pair) for i, pair in enumerate(zip(words, words[1:])) if pair in known]
    present = {pair for _, pair in pairs}
    found = [(t.licence not in _FAMILIES, similarity, size, -first, t.licence, t.endings) for t in templates if t.can_match(present, least)
             for similarity, first, size in t.matches(words, pairs, least)]
    found += [(licence not in _FAMILIES, 1.0, size, -first, licence, ()) for licence, first, size in named_licences(text)]
    kept: list[dict] = []
    endings: dict[int, tuple[str, ...]] = {}
    for _, similarity, size, first, licence, ends in sorted(found, reverse=True):
        if all(-first >= k["first_word"] + k["words"] or -first + size <= k["first_word"] for k in kept):
            kept.append({"licence": licence, "similarity": similarity, "first_word": -first, "words": size})
            if ends:
                endings[-first] = ends
    return _whole_texts(sorted(kept, key=lambda k: k["first_word"]), words, endings)


def _whole_texts(found: list[dict], words: list[str], endings: dict[int, tuple[str, ...]]) -> list[dict]:
    """Notices in which each heading, a key of ``endings``, reaches to the end of its text and covers what lies between."""
    headings = sorted(endings)
    following = dict(zip(headings, [*headings[1:], len(words)]))
    kept, end = [], 0
    for notice in found:
        first = notice["first_word"]
        if first < end:
            continue
        if first in endings:
            text = f" {' '.join(words[first:following[first]])} "
            places = [(text.find(f" {ending} "), ending) for ending in (" ".join(_words(e)) for e in endings[first])]
            size = max((text.count(" ", 0, at + 1) + ending.count(" ") for at, ending in places if at >= 0), default=0)
            notice["words"] = max(notice["words"], size)
            end = first + notice["words"]
        kept.append(notice)
    return kept


@functools.lru_cache(maxsize=8)
def _all_bigrams(templates: tuple[Template, ...]) -> frozenset[tuple[str, str]]:
    return frozenset().union(*(t.bigrams for t in templates))


def known_templates(templates=TEMPLATES, whole_texts=WHOLE_TEXTS) -> list[Template]:
    return [Template(*t) for t in templates] + [Template(licence, heading, tuple(ends)) for licence, heading, *ends in whole_texts]


def notice_finder(templates=TEMPLATES, whole_texts=WHOLE_TEXTS, least: float = LEAST_SIMILARITY):
    """A column function: text to its licence notices; none for null and empty texts."""
    known = known_templates(templates, whole_texts)

    @F.arrow_udf(NOTICES)
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct({"licence": pa.string(), "similarity": pa.float64(),
                                   "first_word": pa.int64(), "words": pa.int32()}))
        return pa.array((notices(t or "", known, least) for t in texts.to_pylist()), kind)
    return find


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in every document: which licence, how similar, and where."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    return documents.select("doc_id", F.inline(notice_finder()("text")))
