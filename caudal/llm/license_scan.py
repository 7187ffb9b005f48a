"""Find licences in texts with ordered rules over their words.

Every rule is a regular expression over a text's lower-case words and is tried
only if the text holds the rule's keyword.  Rules come in kinds, the surest
first.  A find that lies within another of the same or a surer kind is
suppressed, so "GNU Lesser General Public License 2.1" is not also a find of
the General Public License.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds of rules, the surest first, with the confidence of a find.
KINDS = {"text": 1.0, "tag": 1.0, "notice": 0.95, "name": 0.8, "phrase": 0.5}

# Phrases that hint at a licence without naming one exactly, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Licences: SPDX name, keyword, and the words of its usual names.  "#2 0" stands for a version
# with or without "version" or "v" before it.
LICENSES = """
Apache-1.0 | apache | apache(?: software)? license #1 0
Apache-1.1 | apache | apache(?: software)? license #1 1
Apache-2.0 | apache | apache(?: software)?(?: license)? #2(?: 0)?
MIT | mit | (?:mit|expat)(?: x11)?(?: style)? licen[sc]e
MIT-0 | mit | mit no attribution(?: license)?
X11 | x11 | x11 license
ISC | isc | isc license
0BSD | bsd | (?:zero clause bsd|bsd zero clause|free public) license
BSD-1-Clause | bsd | (?:1|one) clause bsd license
BSD-2-Clause | bsd | (?:(?:2|two) clause bsd|simplified bsd|freebsd) license
BSD-3-Clause | bsd | (?:(?:3|three) clause bsd|(?:new|revised|modified) bsd) license
BSD-4-Clause | bsd | (?:(?:4|four) clause bsd|original bsd) license
GPL-1.0 | gnu | gnu (?:gpl|general public license) #1(?: 0)?
GPL-2.0 | gnu | gnu (?:gpl|general public license) #2(?: 0)?
GPL-3.0 | gnu | gnu (?:gpl|general public license) #3(?: 0)?
GPL-2.0 | gplv2 | gplv2
GPL-3.0 | gplv3 | gplv3
LGPL-2.0 | gnu | gnu (?:lgpl|library general public license) #2(?: 0)?
LGPL-2.1 | gnu | gnu (?:lgpl|lesser general public license) #2 1
LGPL-3.0 | gnu | gnu (?:lgpl|lesser general public license) #3(?: 0)?
LGPL-2.1 | lgplv2 | lgplv2(?: 1)?
LGPL-3.0 | lgplv3 | lgplv3
AGPL-3.0 | affero | (?:gnu )?affero general public license(?: #3(?: 0)?)?
AGPL-3.0 | agplv3 | agplv3
AGPL-1.0 | affero | affero general public license #1(?: 0)?
GFDL-1.1 | gnu | gnu free documentation license #1 1
GFDL-1.2 | gnu | gnu free documentation license #1 2
GFDL-1.3 | gnu | gnu free documentation license #1 3
MPL-1.0 | mozilla | mozilla public license #1 0
MPL-1.1 | mozilla | mozilla public license #1 1
MPL-2.0 | mozilla | mozilla public license #2(?: 0)?
EPL-1.0 | eclipse | eclipse public license #1(?: 0)?
EPL-2.0 | eclipse | eclipse public license #2(?: 0)?
CDDL-1.0 | cddl | common development and distribution license(?: cddl)?(?: #1 0)?
CDDL-1.1 | cddl | common development and distribution license(?: cddl)? #1 1
CPL-1.0 | common | common public license(?: #1 0)?
IPL-1.0 | ibm | ibm public license(?: #1 0)?
EUPL-1.1 | european | european union public licen[cs]e #1 1
EUPL-1.2 | european | european union public licen[cs]e #1 2
CECILL-2.1 | cecill | cecill(?: free software)?(?: license)?(?: agreement)? #2 1
CECILL-B | cecill | cecill b(?: license)?
CECILL-C | cecill | cecill c(?: license)?
Artistic-1.0 | artistic | artistic license(?: #1 0)?
Artistic-2.0 | artistic | artistic license #2(?: 0)?
BSL-1.0 | boost | boost software license(?: #1 0)?
BUSL-1.1 | business | business source license(?: #1 1)?
Elastic-2.0 | elastic | elastic license #2(?: 0)?
SSPL-1.0 | server | server side public license(?: #1)?
Unlicense | unlicense | (?:the )?unlicense
WTFPL | wtfpl | wtfpl
Zlib | zlib | zlib(?: libpng)? license
libpng-2.0 | libpng | libpng license(?: #2)?
PostgreSQL | postgresql | postgresql license
Python-2.0 | python | (?:python software foundation|psf) license(?: #2(?: 0)?)?
Ruby | ruby | ruby license
PHP-3.01 | php | php license(?: #3 01)?
Vim | vim | vim license
curl | curl | curl license
OpenSSL | openssl | openssl license
NCSA | ncsa | (?:university of illinois )?ncsa(?: open source)? license
AFL-3.0 | academic | academic free license(?: #3(?: 0)?)?
OSL-3.0 | open | open software license(?: #3(?: 0)?)?
MS-PL | microsoft | microsoft public license
MS-RL | microsoft | microsoft reciprocal license
QPL-1.0 | q | q public license(?: #1 0)?
Sleepycat | sleepycat | sleepycat license
OFL-1.1 | sil | sil open font license(?: #1 1)?
UPL-1.0 | universal | universal permissive license(?: #1 0)?
NPL-1.1 | netscape | netscape public license(?: #1 1)?
LPPL-1.3c | latex | latex project public license(?: #1 3c)?
ODbL-1.0 | database | open(?: data commons)? database license(?: #1 0)?
ODC-By-1.0 | attribution | open data commons attribution license(?: #1 0)?
PDDL-1.0 | domain | public domain dedication(?: and)? license(?: #1 0)?
OGL-UK-3.0 | government | open government licen[cs]e(?: #3 0)?
CC0-1.0 | cc0 | cc0(?: #1 0)?(?: universal)?
CC-BY-1.0 | cc | cc by #1 0
CC-BY-2.0 | cc | cc by #2 0
CC-BY-2.5 | cc | cc by #2 5
CC-BY-3.0 | cc | cc by #3 0
CC-BY-4.0 | cc | cc by #4 0
CC-BY-SA-1.0 | cc | cc by sa #1 0
CC-BY-SA-2.0 | cc | cc by sa #2 0
CC-BY-SA-2.5 | cc | cc by sa #2 5
CC-BY-SA-3.0 | cc | cc by sa #3 0
CC-BY-SA-4.0 | cc | cc by sa #4 0
CC-BY-NC-3.0 | cc | cc by nc #3 0
CC-BY-NC-4.0 | cc | cc by nc #4 0
CC-BY-ND-3.0 | cc | cc by nd #3 0
CC-BY-ND-4.0 | cc | cc by nd #4 0
CC-BY-NC-SA-3.0 | cc | cc by nc sa #3 0
CC-BY-NC-SA-4.0 | cc | cc by nc sa #4 0
CC-BY-NC-ND-3.0 | cc | cc by nc nd #3 0
CC-BY-NC-ND-4.0 | cc | cc by nc nd #4 0
CC-BY-4.0 | creative | creative commons attribution #4 0(?: international)?(?: license)?
CC-BY-3.0 | creative | creative commons attribution #3 0(?: unported)?(?: license)?
CC-BY-SA-4.0 | creative | creative commons attribution share ?alike #4 0(?: international)?(?: license)?
CC-BY-SA-3.0 | creative | creative commons attribution share ?alike #3 0(?: unported)?(?: license)?
CC-BY-NC-4.0 | creative | creative commons attribution non ?commercial #4 0(?: international)?(?: license)?
CC-BY-ND-4.0 | creative | creative commons attribution no ?deriv(?:ative)?s #4 0(?: international)?(?: license)?
CC-BY-NC-SA-4.0 | creative | creative commons attribution non ?commercial share ?alike #4 0(?: international)?(?: license)?
"""

# Sentences that only one licence or family has: label, keyword, and the words themselves.
TEXTS = """
MIT | hereby | permission is hereby granted free of charge to any person obtaining a copy of this software
BSL-1.0 | hereby | permission is hereby granted free of charge to any person or organization obtaining a copy of the software
ISC | hereby | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted
BSD | redistribution | redistribution and use in source and binary forms with or without modification are permitted
Apache-2.0 | compliance | you may not use this file except in compliance with the license
GPL-2.0 | redistribute | you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2
GPL-3.0 | redistribute | you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3
LGPL-2.1 | redistribute | you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1
LGPL-3.0 | redistribute | you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3
AGPL-3.0 | redistribute | you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3
MPL-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
Unlicense | unencumbered | this is free and unencumbered software released into the public domain
Zlib | warranty | this software is provided as is without any express or implied warranty in no event will the authors be held liable
WTFPL | fuck | do what the fuck you want to public license
"""


class Rule(NamedTuple):
    kind: str
    label: str
    keyword: bytes
    pattern: re.Pattern


def _rule(kind: str, label: str, keyword: str, words: str) -> Rule:
    """A rule for whole words; every word of a text has one space before it and one after it."""
    words = re.sub(r"#(\d+)", r"(?:version |ver |v )?v?\1", words)
    return Rule(kind, label.lower(), keyword.encode(), re.compile(f" {words}(?= )".encode()))


def _listed(table: str) -> Iterator[list[str]]:
    return (line.split(" | ") for line in table.strip().splitlines())


def license_rules() -> list[Rule]:
    """All rules: four for each name of a licence, and one for each typical sentence and phrase."""
    rules = [_rule("text", *fields) for fields in _listed(TEXTS)]
    for label, keyword, name in _listed(LICENSES):
        tag = re.sub(r"[^a-z0-9]+", " ", label.lower())
        rules += [
            _rule("tag", label, "spdx", f"spdx license identifier {tag}(?: only| or later)?"),
            _rule("notice", label, keyword, f"under (?:the )?(?:terms (?:and conditions )?of )?(?:the )?{name}"),
            _rule("name", label, keyword, name),
        ]
        if " " in tag:
            rules.append(_rule("name", label, tag.split()[0], tag))
    return rules + [_rule("phrase", label, words.split()[0], words) for words, label in PHRASES.items()]


RULES = license_rules()

_BY_KEYWORD: dict[bytes, list[int]] = defaultdict(list)
for _at, _item in enumerate(RULES):
    _BY_KEYWORD[_item.keyword].append(_at)

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
"""Each byte of a text as part of a word (A-Z as a-z) or as a space."""

FOUND = "array<struct<kind: string, label: string, start: long, stop: long, kept: boolean>>"


def suppressed(finds: list[tuple[int, int, int]]) -> list[bool]:
    """Which of the finds (kind, start, stop) lie within another of the same or a surer kind.

    Of finds in the same place and of the same kind the first stays.
    """
    lost = [False] * len(finds)
    reach: list[tuple[int, int]] = []
    for kind in sorted({f[0] for f in finds}):
        own = [k for k, f in enumerate(finds) if f[0] == kind]
        both = sorted([(start, -stop, -1) for start, stop in reach] + [(finds[k][1], -finds[k][2], k) for k in own])
        furthest, reach = -1, []
        for start, stop, k in both:
            if -stop > furthest:
                furthest = -stop
                reach.append((start, -stop))
            elif k >= 0:
                lost[k] = True
    return lost


def scan_text(text: bytes) -> tuple[int, list[dict]]:
    """Number of words of a UTF-8 text, and its finds with the words where they start and stop."""
    words = text.translate(_LETTERS).split()
    rules = sorted({at for word in _BY_KEYWORD.keys() & words for at in _BY_KEYWORD[word]})
    if not rules:
        return len(words), []
    line = b" " + b" ".join(words) + b" "
    hits = [(at, m.start(), m.end()) for at in rules for m in RULES[at].pattern.finditer(line)]
    if not hits:
        return len(words), []
    spaces = np.flatnonzero(np.frombuffer(line, dtype=np.uint8) == 32)
    starts, stops = (np.searchsorted(spaces, [h[k] for h in hits]).tolist() for k in (1, 2))
    order = list(KINDS)
    lost = suppressed([(order.index(RULES[h[0]].kind), a, b) for h, a, b in zip(hits, starts, stops)])
    return len(words), [
        {"kind": RULES[h[0]].kind, "label": RULES[h[0]].label, "start": a, "stop": b, "kept": not gone}
        for h, a, b, gone in zip(hits, starts, stops, lost)
    ]


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            rows = batch.slice(at, 1000)
            found = [scan_text(text or b"") for text in rows.column(1).to_pylist()]
            kind = pa.list_(pa.struct([
                ("kind", pa.string()), ("label", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("kept", pa.bool_()),
            ]))
            yield pa.record_batch(
                [rows.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([f for _, f in found], kind)],
                names=["doc_id", "n_words", "finds"],
            )


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, finds``: every find of a licence in every whole text.

    A find has its kind of rule, label, first word, the word after its last
    (counted from 0), and whether it is kept or lies within a surer one.  A null
    or empty text has no words and no finds; repeated rows are scanned each for
    itself; an empty table gives an empty result.  Only the two named columns
    are read, so others may have any name.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(_scanned, f"doc_id long, n_words long, finds {FOUND}")


def confidence(finds: str) -> Column:
    """Confidence of the surest kept find, 0 without any."""
    sure = F.create_map(*[F.lit(x) for pair in KINDS.items() for x in pair])
    return F.coalesce(F.array_max(F.transform(F.filter(finds, lambda f: f["kept"]), lambda f: sure[f["kind"]])), F.lit(0.0))
