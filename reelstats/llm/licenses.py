"""Find licence notices in texts with ordered signature rules.

A rule is a pattern over a text's words (lower case, single spaces between
them).  Hundreds of patterns can't all be tried on every text, so each names
keywords, one of which its matches must hold.  One automaton finds which keywords a text
has, and only their rules run.

Detections overlap: a full notice holds the licence's name, and "GNU Lesser
General Public License" holds other names.  A detection is suppressed when it
lies inside another one of the same or higher priority.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.decontamination import normalised_words

# Phrases that always count, wherever their words follow one another.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Licences by label: patterns of their names.  "(?: v| version)?" and the like stay optional.
_VERSION = r"(?: (?:v|version|ver))?"
NAMES = {
    "agpl-3.0": rf"(?:gnu )?affero general public licen[sc]e(?:{_VERSION} ?3(?: 0)?)?",
    "apache-1.1": rf"apache (?:software )?licen[sc]e{_VERSION} 1 1",
    "apache-2.0": rf"apache (?:software )?licen[sc]e{_VERSION} 2(?: 0)?",
    "artistic-2.0": rf"artistic licen[sc]e{_VERSION} 2(?: 0)?",
    "bsd-2-clause": r"(?:simplified bsd|bsd 2 clause|2 clause bsd)(?: licen[sc]e)?",
    "bsd-3-clause": r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)(?: licen[sc]e)?",
    "bsd": r"bsd(?: style)? licen[sc]e",
    "bsl-1.0": r"boost software licen[sc]e(?: 1 0)?",
    "cc0-1.0": r"(?:creative commons zero|cc0)(?: 1 0)?(?: universal)?",
    "cc-by-3.0": r"(?:cc by|creative commons attribution)(?: licen[sc]e)? 3 0",
    "cc-by-4.0": r"(?:cc by|creative commons attribution)(?: licen[sc]e)? 4 0",
    "cc-by-sa": r"(?:cc by sa|creative commons attribution share ?alike)(?: [1-4] [05])?",
    "cc-by-nc": r"(?:cc by nc|creative commons attribution non ?commercial)(?: [1-4] [05])?",
    "cc-by-nd": r"(?:cc by nd|creative commons attribution no ?deriv(?:atives|s)?)(?: [1-4] [05])?",
    "cc-by-nc-sa": r"(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: [1-4] [05])?",
    "cc-by-nc-nd": r"(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:atives|s)?)(?: [1-4] [05])?",
    "cddl-1.0": r"common development and distribution licen[sc]e",
    "cecill": r"cecill(?: [bc])?(?: free software)? licen[sc]e(?: agreement)?",
    "cpl-1.0": r"common public licen[sc]e",
    "epl-1.0": rf"eclipse public licen[sc]e{_VERSION} 1(?: 0)?",
    "epl-2.0": rf"eclipse public licen[sc]e{_VERSION} 2(?: 0)?",
    "eupl": r"european union public licen[sc]e",
    "gfdl": r"gnu free documentation licen[sc]e",
    "gpl-1.0": rf"gnu general public licen[sc]e{_VERSION} 1",
    "gpl-2.0": rf"gnu general public licen[sc]e{_VERSION} 2",
    "gpl-3.0": rf"gnu general public licen[sc]e{_VERSION} 3",
    "isc": r"isc licen[sc]e",
    "lgpl-2.1": rf"gnu (?:lesser|library) general public licen[sc]e{_VERSION} 2(?: 1)?",
    "lgpl-3.0": rf"gnu lesser general public licen[sc]e{_VERSION} 3",
    "lgpl": r"gnu (?:lesser|library) general public licen[sc]e",
    "mit": r"mit licen[sc]e",
    "mpl-1.1": rf"mozilla public licen[sc]e{_VERSION} 1 1",
    "mpl-2.0": rf"mozilla public licen[sc]e{_VERSION} 2(?: 0)?",
    "ms-pl": r"microsoft public licen[sc]e",
    "ncsa": r"university of illinois ncsa open source licen[sc]e",
    "odbl": r"open (?:data commons open )?database licen[sc]e",
    "ofl-1.1": r"sil open font licen[sc]e",
    "openssl": r"openssl licen[sc]e",
    "osl-3.0": r"open software licen[sc]e",
    "php-3.0": r"php licen[sc]e",
    "postgresql": r"postgresql licen[sc]e",
    "psf-2.0": r"python software foundation licen[sc]e",
    "unlicense": r"the unlicen[sc]e",
    "upl-1.0": r"universal permissive licen[sc]e",
    "wtfpl": r"do what the fuck you want to public licen[sc]e",
    "zlib": r"zlib(?: libpng)? licen[sc]e",
    "zpl": r"zope public licen[sc]e",
}



def _numbered(short: str, number: str) -> tuple[str, ...]:
    """Ways to write an abbreviation with its version, as in GPLv3, GPL v3 and GPL-3.0."""
    return tuple(f"{short}{between}{number}" for between in ("", " ", "v", " v", " version "))


# Abbreviations that mean a licence wherever they stand; ".0" may follow.
ABBREVIATIONS = {
    "agpl-3.0": _numbered("agpl", "3"),
    "epl-1.0": _numbered("epl", "1"),
    "epl-2.0": _numbered("epl", "2"),
    "gpl-1.0": _numbered("gpl", "1"),
    "gpl-2.0": _numbered("gpl", "2"),
    "gpl-3.0": _numbered("gpl", "3"),
    "lgpl-2.0": _numbered("lgpl", "2"),
    "lgpl-2.1": _numbered("lgpl", "2 1"),
    "lgpl-3.0": _numbered("lgpl", "3"),
    "mpl-1.1": _numbered("mpl", "1 1"),
    "mpl-2.0": _numbered("mpl", "2"),
}

# Short names that also mean other things, such as a university or a web server: they count after a statement only.
SHORT_NAMES = {
    "agpl": ("agpl",),
    "apache-2.0": _numbered("apache", "2"),
    "bsd": ("bsd",),
    "bsd-2-clause": ("bsd 2 clause", "2 clause bsd"),
    "bsd-3-clause": ("bsd 3 clause", "3 clause bsd"),
    "gpl": ("gpl",),
    "lgpl": ("lgpl",),
    "mit": ("mit", "expat"),
}

# Further SPDX identifiers; those of the licences above follow from their labels.
IDENTIFIERS = """
0BSD AFL-2.1 AFL-3.0 AGPL-1.0 APSL-2.0 Apache-1.0 Artistic-1.0 BSD-1-Clause BSD-2-Clause-Patent BSD-3-Clause-Clear
BSD-4-Clause BUSL-1.1 BlueOak-1.0.0 CC-BY-1.0 CC-BY-2.0 CC-BY-2.5 CDDL-1.1 CPAL-1.0 ECL-2.0 EFL-2.0 Elastic-2.0 FTL HPND
ICU IJG IPL-1.0 JSON LGPL-2.0 LPPL-1.3c Libpng Linux-OpenIB MIT-0 MPL-1.0 MS-RL MulanPSL-2.0 NPL-1.1 NTP ODC-By-1.0
OFL-1.0 OLDAP-2.8 OSL-2.1 PDDL-1.0 PHP-3.01 Python-2.0 QPL-1.0 RPL-1.5 Ruby SISSL SSPL-1.0 Sleepycat TCL
Unicode-3.0 Unicode-DFS-2016 Vim W3C X11 blessing bzip2-1.0.6 curl libtiff
""".split()

# Sentences of licence texts and notices that name no licence.
NOTICES = {
    "mit": [
        r"permission is hereby granted free of charge to any person obtaining a copy of this software",
        r"the software is provided as is without warranty of any kind express or implied",
    ],
    "bsd": [
        r"redistribution and use in source and binary forms with or without modification are permitted",
        r"redistributions of source code must retain the above copyright notice",
    ],
    "isc": [r"permission to use copy modify and or distribute this software for any purpose with or without fee"],
    "gpl": [
        r"this program is free software you can redistribute it and or modify it",
        r"you should have received a copy of the gnu general public licen[sc]e",
    ],
    "unlicense": [r"this is free and unencumbered software released into the public domain"],
    "public-domain": [
        r"(?:released|dedicated|placed) (?:in|into|to) the public domain",
        r"this work is in the public domain",
    ],
    "all-rights-reserved": [r"all rights reserved", r"tous droits réservés", r"alle rechte vorbehalten",
                            r"todos los derechos reservados"],
    "proprietary": [r"(?:proprietary and confidential|unauthorized copying of this file)"],
}

# How a text may say that a licence applies, strongest first: prefix, priority, confidence.
STATEMENTS = [
    (r"spdx licen[sc]e identifier ", 4, 1.0),
    (r"(?:is |are )?(?:licen[sc]ed|released|distributed|published|made available|available) under (?:the )?(?:terms of )?(?:the )?", 3, 0.95),
    (r"(?:subject to|governed by|covered by|terms of) (?:the )?(?:terms of )?(?:the )?", 3, 0.9),
    (r"licen[sc]e ", 2, 0.85),
    (r"", 1, 0.7),
]


@dataclass(frozen=True)
class Rule:
    """A signature: what to look for, which keywords it needs one of, and how it ranks."""

    label: str
    pattern: re.Pattern
    keywords: tuple[str, ...]
    priority: int
    confidence: float


def _bounded(pattern: str) -> re.Pattern:
    return re.compile(rf"(?<![^ ])(?:{pattern})(?![^ ])")


# Words that matches hold, any of these, for names in which no part is common to all forms.
KEYWORDS = {
    "bsd-2-clause": ("bsd",),
    "bsd-3-clause": ("bsd",),
    "cc0-1.0": ("cc0", "creative commons"),
    **{label: ("cc by", "creative commons") for label in NAMES if label.startswith("cc-by")},
    "proprietary": ("proprietary and confidential", "unauthorized copying"),
}


def _keywords(label: str, pattern: str) -> tuple[str, ...]:
    """What a text must hold for the pattern to match: the longest piece of it that is plain text."""
    if label in KEYWORDS:
        return KEYWORDS[label]
    plain, before = pattern, ""
    while plain != before:  # groups from the inside out, then character classes and optional characters
        plain, before = re.sub(r"\([^()]*\)\??", "\n", plain), plain
    return (max(re.sub(r"\[[^]]*\]|.\?", "\n", plain).split("\n"), key=len),)


def default_rules() -> list[Rule]:
    """Every statement with every licence's names and identifier, the notices, and the base phrases."""
    rules = []
    patterns = [(label, name, _keywords(label, name), 1) for label, name in NAMES.items()]
    for forms, least in ((ABBREVIATIONS, 1), (SHORT_NAMES, 2)):
        patterns += [(label, rf"(?:gnu )?(?:{'|'.join(names)})(?: 0)?", names, least) for label, names in forms.items()]
    for prefix, priority, confidence in STATEMENTS:
        if priority == 4:
            for label in {*NAMES, *ABBREVIATIONS, *SHORT_NAMES, *(i.lower() for i in IDENTIFIERS)}:
                identifier = re.sub(r"[-.]", " ", label)
                rules.append(Rule(label, _bounded(prefix + identifier), ("spdx",), priority, confidence))
        else:
            rules += [Rule(label, _bounded(prefix + pattern), keywords, priority, confidence)
                      for label, pattern, keywords, least in patterns if priority >= least]
    for label, patterns in NOTICES.items():
        rules += [Rule(label, _bounded(p), _keywords(label, p), 3, 0.9) for p in patterns]
    rules += [Rule(label, _bounded(phrase), (phrase,), 1, 0.6) for phrase, label in PHRASES.items()]
    return sorted(rules, key=lambda r: (-r.priority, r.label))


def _word_numbers(text: str, places: list[int]) -> list[int]:
    """Which word starts at each place of the text; places ascend."""
    numbers, at, number = [], 0, 0
    for place in places:
        number += text.count(" ", at, place)
        numbers.append(number)
        at = place
    return numbers


class LicenceScanner:
    """Rules compiled for scanning many texts."""

    def __init__(self, rules: list[Rule]):
        self.rules = rules
        by_keyword: dict[str, list[int]] = {}
        for i, rule in enumerate(rules):
            for keyword in rule.keywords:
                by_keyword.setdefault(keyword, []).append(i)
        self.keywords = ahocorasick.Automaton()
        for keyword, members in by_keyword.items():
            self.keywords.add_word(keyword, members)
        self.keywords.make_automaton()
        self.phrases = [(_bounded(phrase), phrase, label) for phrase, label in PHRASES.items()]

    def detections(self, text: str) -> list[tuple[int, int, Rule]]:
        """Detections that no other one suppresses, by place; ``text`` holds normalised words."""
        wanted: set[int] = set()
        for _, members in self.keywords.iter(text):
            wanted.update(members)
        found = [(*m.span(), self.rules[i]) for i in sorted(wanted) for m in self.rules[i].pattern.finditer(text)]
        # By start, longest first: only an earlier detection can hold a later one.
        found.sort(key=lambda d: (d[0], -d[1], -d[2].priority))
        kept, reach = [], {}
        for begin, end, rule in found:
            if not any(r >= end and p >= rule.priority for p, r in reach.items()):
                kept.append((begin, end, rule))
            reach[rule.priority] = max(reach.get(rule.priority, 0), end)
        return kept

    def scan(self, text: str | None) -> dict:
        words = normalised_words(text)
        plain = b" ".join(words).decode()
        base = [(m.start(), label)
                for pattern, phrase, label in self.phrases if phrase in plain for m in pattern.finditer(plain)]
        found = self.detections(plain)
        starts, base_labels = _word_numbers(plain, sorted(at for at, _ in base)), {label for _, label in base}
        return {
            "n_words": len(words), "n_base": len(base),
            "first_word": min(starts, default=None), "last_word": max(starts, default=None),
            "base_labels": sorted(base_labels),
            "labels": sorted(base_labels | {rule.label for _, _, rule in found}),
            "score": max([rule.confidence for _, _, rule in found] + [0.6] * bool(base), default=0.0),
            "detections": [
                {"label": r.label, "first_word": first, "n_words": plain.count(" ", a, b) + 1}
                for first, (a, b, r) in zip(_word_numbers(plain, [a for a, _, _ in found]), found)
            ],
        }


_INTS = ("n_words", "n_base", "first_word", "last_word")
RESULT = (
    "struct<n_words: bigint, n_base: bigint, first_word: bigint, last_word: bigint, base_labels: array<string>, "
    "labels: array<string>, score: double, detections: array<struct<label: string, first_word: bigint, n_words: bigint>>>"
)
_ARROW = pa.struct(
    [(n, pa.int64()) for n in _INTS]
    + [("base_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64())]
    + [("detections", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())])))]
)


def licence_notices(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """``docs`` with a struct column ``licences`` (replaced if present), for every row.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    places of the base phrases, ``labels`` and ``detections`` what all rules
    found, and ``score`` the confidence of the surest detection.  A null or
    empty text has no words, no labels and score 0.
    """

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenceScanner(default_rules() if rules is None else rules)
        for texts in batches:
            yield pa.array([scanner.scan(t) for t in texts.to_pylist()], _ARROW)

    scan.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn("licences", F.arrow_udf(scan, RESULT).asNondeterministic()("text"))
