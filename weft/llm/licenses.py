"""License scan: ordered signature rules over the words of whole texts.

Texts are reduced to lower-case words (letters and digits; anything else
separates), so one regular expression covers all punctuation and line breaks.
A rule runs only where its keyword occurs. Of overlapping detections, one that
lies within a detection of the same or a higher priority is suppressed, so that
"gnu lesser general public license version 3" is not also reported as a
mention of some public license. Texts of licenses that do not name themselves are
known by their characteristic clauses; such a detection takes in an "all rights
reserved" of the copyright lines right before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from weft.llm.words import blocks, map_arrow, texts_of

#: Bytes of a word stay, A-Z become a-z, all other ASCII bytes become spaces.
TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)

#: Phrases that are reported wherever their words stand consecutively, whatever else is found there.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Label, keyword, and the full name as a pattern over words.
NAMED = [
    ("0bsd", "0bsd", "0bsd|bsd zero clause license|zero clause bsd"),
    ("aladdin", "aladdin", "aladdin free public license"),
    ("apache-1.0", "apache", "apache (?:software )?license (?:version )?1 0"),
    ("apache-1.1", "apache", "apache (?:software )?license (?:version )?1 1"),
    ("apache-2", "apache", "apache (?:software )?license (?:version |v)?2(?: 0)?"),
    ("apsl-2.0", "apple", "apple public source license(?: version)?(?: 2 0)?"),
    ("artistic-1.0", "artistic", "artistic license (?:version )?1 0"),
    ("artistic-2.0", "artistic", "artistic license (?:version )?2 0"),
    ("beerware", "beer", "beer ?ware license"),
    ("blueoak-1.0.0", "blue", "blue oak model license(?: 1 0 0)?"),
    ("bsd-2-clause", "bsd", "(?:simplified|freebsd|2 clause|two clause) bsd(?: license)?|bsd (?:2|two) clause(?: license)?"),
    ("bsd-3-clause", "bsd", "(?:new|modified|revised|3 clause|three clause) bsd(?: license)?|bsd (?:3|three) clause(?: license)?"),
    ("bsd-4-clause", "bsd", "(?:original|old|4 clause|four clause) bsd(?: license)?|bsd (?:4|four) clause(?: license)?"),
    ("bsl-1.0", "boost", "boost software license(?: version)?(?: 1 0)?"),
    ("busl-1.1", "business", "business source license(?: version)?(?: 1 1)?"),
    ("bzip2-1.0.6", "bzip2", "bzip2(?: and libbzip2)? license"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cddl-1.0", "cddl|distribution", "cddl 1 0|common development and distribution license(?: version)?(?: 1 0)?"),
    ("cecill-2.1", "cecill", "cecill (?:version )?2 1|cecill free software license"),
    ("commons-clause", "commons", "commons clause license condition"),
    ("cpal-1.0", "attribution", "common public attribution license(?: version)?(?: 1 0)?"),
    ("cpl-1.0", "common", "common public license(?: version)?(?: 1 0)?"),
    ("curl", "curl", "curl license"),
    ("ecl-2.0", "educational", "educational community license(?: version)?(?: 2 0)?"),
    ("efl-2.0", "eiffel", "eiffel forum license(?: version)?(?: 2 0?)?"),
    ("elastic-2.0", "elastic", "elastic license(?: version)?(?: 2 0)?"),
    ("epl-1.0", "eclipse", "eclipse public license (?:version |v ?)?1 0"),
    ("epl-2.0", "eclipse", "eclipse public license (?:version |v ?)?2 0"),
    ("eupl-1.1", "european", "european union public licen[cs]e (?:version |v ?)?1 1"),
    ("eupl-1.2", "european", "european union public licen[cs]e (?:version |v ?)?1 2"),
    ("fair", "fair", "fair license"),
    ("ftl", "freetype", "freetype (?:project )?license"),
    ("hpnd", "historical", "historical permission notice and disclaimer"),
    ("icu", "icu", "icu license"),
    ("ijg", "jpeg", "independent jpeg group license"),
    ("imagemagick", "imagemagick", "imagemagick license"),
    ("intel", "intel", "intel open source license"),
    ("ipl-1.0", "ibm", "ibm public license(?: version)?(?: 1 0)?"),
    ("isc", "isc", "isc license|internet systems consortium license"),
    ("json", "json", "json license"),
    ("lppl-1.3c", "latex", "latex project public license(?: version)?(?: 1 3c?)?"),
    ("libpng", "libpng", "libpng license"),
    ("mit", "mit", "mit license|license mit|the expat license|mit expat"),
    ("mit-0", "mit", "mit no attribution(?: license)?"),
    ("mpl-1.0", "mozilla", "mozilla public license (?:version |v ?)?1 0"),
    ("mpl-1.1", "mozilla", "mozilla public license (?:version |v ?)?1 1"),
    ("mpl-2.0", "mozilla", "mozilla public license (?:version |v ?)?2 0"),
    ("ms-pl", "microsoft", "microsoft public license"),
    ("ms-rl", "microsoft", "microsoft reciprocal license"),
    ("mulanpsl-2.0", "mulan", "mulan (?:psl|permissive software license)(?: v(?:ersion )?2)?"),
    ("ncsa", "ncsa|illinois", "university of illinois ncsa open source license|ncsa license"),
    ("odbl-1.0", "database", "open (?:data commons open )?database license(?: version)?(?: 1 0)?"),
    ("odc-by-1.0", "commons", "open data commons attribution license(?: version)?(?: 1 0)?"),
    ("ofl-1.1", "font", "sil open font license(?: version)?(?: 1 1)?"),
    ("openssl", "openssl", "openssl license"),
    ("osl-3.0", "open", "open software license(?: version)?(?: 3 0)?"),
    ("afl-3.0", "academic", "academic free license(?: version)?(?: 3 0)?"),
    ("pddl-1.0", "dedication", "public domain dedication and license(?: version)?(?: 1 0)?"),
    ("php-3.01", "php", "php license(?: version)?(?: 3 0 ?1)?"),
    ("postgresql", "postgresql", "postgresql license"),
    ("psf-2.0", "python", "python software foundation license(?: version)?(?: 2)?"),
    ("qpl-1.0", "q", "q public license(?: version)?(?: 1 0)?"),
    ("ruby", "ruby", "ruby license"),
    ("sleepycat", "sleepycat", "sleepycat license"),
    ("sspl-1.0", "server", "server side public license(?: version)?(?: 1)?"),
    ("unlicense", "unlicense", "the unlicense|unlicense org"),
    ("upl-1.0", "permissive", "universal permissive license(?: version)?(?: 1 0)?"),
    ("vim", "vim", "vim license"),
    ("w3c", "w3c", "w3c software notice and license"),
    ("wtfpl", "wtfpl|fuck", "wtfpl|do what the fuck you want to public license"),
    ("x11", "x11", "x11 license"),
    ("zlib", "zlib", "zlib(?: libpng)? license"),
    ("zpl-2.1", "zope", "zope public license(?: version)?(?: 2 1)?"),
    ("public-domain", "domain", "(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("proprietary", "reserved", "all rights reserved"),
]

#: The licenses of one family differ in version and scope, which their names state in a regular way.
GNU = {"gpl": "gnu general public license", "lgpl": "gnu (?:lesser|library) general public license", "agpl": "gnu affero general public license", "gfdl": "gnu free documentation license"}
GNU_VERSIONS = {"gpl": ["1", "2", "3"], "lgpl": ["2", "2.1", "3"], "agpl": ["1", "3"], "gfdl": ["1.1", "1.2", "1.3"]}
CREATIVE_COMMONS = {"by": "attribution", "by-sa": "attribution share ?alike", "by-nd": "attribution no ?deriv(?:ative)?s?(?: works)?", "by-nc": "attribution non ?commercial", "by-nc-sa": "attribution non ?commercial share ?alike", "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"}
CREATIVE_COMMONS_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]

#: Copyright lines before a license text, from their first "all rights reserved" on.
RESERVED = "(?:all rights reserved (?:(?:portions )?copyright (?:(?!all rights reserved )[^ ]+ ){1,20}?)?){0,200}"
MIT_GRANT = "permission is hereby granted free of charge to any person obtaining a copy"
BSD_GRANT = "redistribution and use (?:of this software )?in source and binary forms"
ENDORSEMENT = "names? of (?:[^ ]+ ){1,40}?used to endorse or promote products"

#: Label, keyword, and clauses of the license's own text. Of those that match the same words, the first counts.
CLAUSES = [
    ("bsd-4-clause", "advertising", f"{BSD_GRANT} (?:[^ ]+ ){{0,120}}?all advertising materials mentioning features (?:[^ ]+ ){{0,60}}?{ENDORSEMENT}"),
    ("bsd-3-clause", "redistribution", f"{BSD_GRANT} (?:[^ ]+ ){{0,120}}?{ENDORSEMENT}"),
    ("bsd-2-clause", "redistribution", BSD_GRANT),
    ("mit-0", "hereby", f"{MIT_GRANT} (?:[^ ]+ ){{0,60}}?furnished to do so(?! subject)"),
    ("ncsa", "hereby", f"{MIT_GRANT} (?:[^ ]+ ){{0,10}}?to deal with the software"),
    ("mit", "hereby", f"{MIT_GRANT}|permission is hereby granted free of charge(?! to any person or organization)"),
    ("bsl-1.0", "hereby", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("isc", "hereby", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided"),
    ("0bsd", "hereby", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("postgresql", "hereby", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("hpnd", "hereby", "permission to use copy modify (?:and )?distribute (?:and sell )?this software and its documentation for any purpose (?:and )?(?:is hereby granted )?without fee"),
    ("zlib", "liable", "in no event will the authors? be held liable for any damages arising from the use of this software"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
]

#: Priorities: a stated identifier or address, clauses of the text itself, a full name with its version, a family's name alone.
IDENTIFIER, CLAUSE, NAME, MENTION = 4, 3, 2, 1
CONFIDENCE = {IDENTIFIER: 1.0, CLAUSE: 0.95, NAME: 0.9, MENTION: 0.5}


class Rule(NamedTuple):
    """``pattern`` matches whole words; it is tried only where one of the ``keywords`` occurs."""

    label: str
    priority: int
    keywords: tuple[bytes, ...]
    pattern: re.Pattern[bytes]


class Detection(NamedTuple):
    """A label found at the words from ``first`` up to ``end`` (exclusive)."""

    label: str
    priority: int
    first: int
    end: int


def _rule(label: str, priority: int, keywords: str, pattern: str) -> Rule:
    return Rule(label, priority, tuple(k.encode() for k in keywords.split("|")), re.compile(f"(?<= )(?:{pattern})(?= )".encode()))


def _words(identifier: str) -> str:
    return re.sub(r"[.-]", " ", identifier)


def signature_rules() -> list[Rule]:
    """All rules in order: identifiers first, then clauses, full names, and mentions of a family."""
    rules = [_rule(label, CLAUSE, keyword, f"{RESERVED}(?:{clause})") for label, keyword, clause in CLAUSES]
    for label, keywords, name in NAMED:
        rules.append(_rule(label, IDENTIFIER, "identifier", f"spdx license identifier {_words(label)}"))
        rules.append(_rule(label, IDENTIFIER, "opensource", f"opensource org licen[sc]es? {_words(label)}"))
        rules.append(_rule(label, NAME, keywords, name))
    for family, name in GNU.items():
        for version in GNU_VERSIONS[family]:
            spoken = _words(version)
            for suffix, scope in (("", ""), ("-only", " only"), ("-or-later", " or (?:\\(?at your option\\)? ?)?(?:any )?later(?: version)?")):
                label = f"{family}-{version}{suffix}"
                rules.append(_rule(label, IDENTIFIER, "identifier", f"spdx license identifier {family} {spoken}(?: 0)?{_words(suffix)}"))
                rules.append(_rule(label, NAME, "gnu", f"{name} (?:as published by the free software foundation )?(?:either )?(?:version |v ?)?{spoken}(?: 0)?{scope}"))
                rules.append(_rule(label, NAME, family, f"{family} ?(?:version |v ?)?{spoken}(?: 0)?{scope}"))
        rules.append(_rule(family, MENTION, "gnu", name))
    for terms, name in CREATIVE_COMMONS.items():
        label = f"cc-{terms}"
        for version in CREATIVE_COMMONS_VERSIONS:
            rules.append(_rule(f"{label}-{version}", IDENTIFIER, "creativecommons", f"creativecommons org licenses {_words(terms)} {_words(version)}"))
            rules.append(_rule(f"{label}-{version}", NAME, "cc", f"{_words(label)} {_words(version)}"))
            rules.append(_rule(f"{label}-{version}", NAME, "creative", f"creative commons {name} (?:\\w+ )?(?:license )?{_words(version)}"))
        rules.append(_rule(label, MENTION, "cc", _words(label)))
        rules.append(_rule(label, MENTION, "creative", f"creative commons {name}"))
    for label, keyword in (("apache", "apache"), ("bsd", "bsd"), ("mpl", "mozilla public"), ("epl", "eclipse public"), ("eupl", "european union public")):
        rules.append(_rule(label, MENTION, keyword, f"{keyword} licen[sc]e"))
    return sorted(rules, key=lambda r: -r.priority)


def detect(words: bytes, rules: list[Rule]) -> list[Detection]:
    """Detections that remain, by position. ``words``: the text's words with a space before, between and after them."""
    present: dict[bytes, bool] = {}
    found: list[tuple[int, int, int, str]] = []
    for rule in rules:
        for keyword in rule.keywords:
            if keyword not in present:
                present[keyword] = keyword in words
        if any(present[k] for k in rule.keywords):
            found += [(m.start(), m.end(), rule.priority, rule.label) for m in rule.pattern.finditer(words)]
    kept: list[tuple[int, int, int, str]] = []
    reach: dict[int, int] = {}
    # Longer detections come before those they contain; reach is how far those of a priority extend so far.
    for start, end, priority, label in sorted(found, key=lambda d: (d[0], -d[1], -d[2])):
        if all(end > far for p, far in reach.items() if p >= priority):
            kept.append((start, end, priority, label))
        reach[priority] = max(end, reach.get(priority, 0))
    detections, counted, place = [], 0, 0
    for start, end, priority, label in kept:
        place += words.count(b" ", counted, start) if start > counted else 0
        counted = max(counted, start)
        detections.append(Detection(label, priority, place - 1, place + words.count(b" ", start, end)))
    return detections


def phrase_places(words: bytes, phrases: list[bytes]) -> list[tuple[int, int]]:
    """``(first word, phrase)`` of every place where a phrase's words stand consecutively."""
    places = []
    for k, phrase in enumerate(phrases):
        at, word, counted = words.find(b" " + phrase + b" "), 0, 0
        while at >= 0:
            word += words.count(b" ", counted, at)
            counted = at
            places.append((word, k))
            at = words.find(b" " + phrase + b" ", at + 1)
    return places


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """License signatures of each row's whole text.

    Returns ``id``, ``n_words``, ``places`` (array of label and first word, one
    for each place of a fixed phrase), ``detections`` (array of label, priority,
    first word and end, after suppression) and ``score``, the highest confidence
    of what was found (0 without any). Null and empty texts have no words;
    repeated rows are scanned one by one.
    """
    source = texts_of(docs, id_column, text_column)
    phrases = [p.encode() for p in PHRASES]
    labels = list(PHRASES.values())
    place_type = pa.struct([("label", pa.string()), ("first", pa.int64())])
    found_type = pa.struct([("label", pa.string()), ("priority", pa.int32()), ("first", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = signature_rules()
        for batch, texts in blocks(batches, "text"):
            counts, places, detections, scores = [], [], [], []
            for text in texts:
                split = (text or b"").translate(TO_WORDS).split()
                words = b" " + b" ".join(split) + b" " if split else b""
                own = phrase_places(words, phrases)
                kept = detect(words, rules)
                counts.append(len(split))
                places.append([{"label": labels[k], "first": word} for word, k in own])
                detections.append([d._asdict() for d in kept])
                scores.append(max([CONFIDENCE[d.priority] for d in kept] + [CONFIDENCE[NAME]] * bool(own), default=0.0))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(counts, pa.int64()),
                    pa.array(places, pa.list_(place_type)),
                    pa.array(detections, pa.list_(found_type)),
                    pa.array(scores, pa.float64()),
                ],
                ["id", "n_words", "places", "detections", "score"],
            )

    id_type = source.schema["id"].dataType.simpleString()
    return map_arrow(
        source,
        scan,
        f"id {id_type}, n_words bigint, places array<struct<label:string,first:bigint>>, "
        "detections array<struct<label:string,priority:int,first:bigint,end:bigint>>, score double",
    )
