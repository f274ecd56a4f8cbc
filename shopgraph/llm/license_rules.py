"""Signatures of licenses in text that is reduced to lower-case words with single blanks between.

Each license has a name and, where one exists, an identifier; every way of stating a license gives a rule
from them. Sentences that only one license text has are rules of their own.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """Every match of ``pattern`` contains one of the ``keywords``. A higher ``priority`` wins."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    score: float


# Label, keywords, pattern of the name, pattern of the identifier. More exact names come before wider ones.
LICENSES = [
    ("mit", "mit", "mit(?: expat)?", "mit"),
    ("mit-0", "mit", "mit no attribution", "mit 0"),
    ("apache-2", "apache", "apache(?: software)?(?: license)?(?: version)?(?: v)? ?2(?: 0)?", "apache 2 0"),
    ("apache-1.1", "apache", "apache(?: software)?(?: license)?(?: version)? 1 1", "apache 1 1"),
    ("apache-1", "apache", "apache(?: software)?(?: license)?(?: version)? 1 0", "apache 1 0"),
    ("gpl-3", "gpl|general public license", "(?:gnu )?(?:gpl|general public license)(?: gpl)?(?: version)? ?v?3(?: 0)?", "gpl 3 0(?: only| or later)?"),
    ("gpl-2", "gpl|general public license", "(?:gnu )?(?:gpl|general public license)(?: gpl)?(?: version)? ?v?2(?: 0)?", "gpl 2 0(?: only| or later)?"),
    ("gpl-1", "gpl|general public license", "(?:gnu )?(?:gpl|general public license)(?: gpl)?(?: version)? ?v?1(?: 0)?", "gpl 1 0(?: only| or later)?"),
    ("lgpl-3", "lgpl|lesser general|library general", "(?:gnu )?(?:lgpl|lesser general public license)(?: lgpl)?(?: version)? ?v?3(?: 0)?", "lgpl 3 0(?: only| or later)?"),
    ("lgpl-2.1", "lgpl|lesser general|library general", "(?:gnu )?(?:lgpl|lesser general public license)(?: lgpl)?(?: version)? ?v?2 1", "lgpl 2 1(?: only| or later)?"),
    ("lgpl-2", "lgpl|lesser general|library general", "(?:gnu )?(?:lgpl|library general public license)(?: lgpl)?(?: version)? ?v?2(?: 0)?", "lgpl 2 0(?: only| or later)?"),
    ("agpl-3", "agpl|affero", "(?:gnu )?(?:agpl|affero general public license)(?: agpl)?(?: version)? ?v?3(?: 0)?", "agpl 3 0(?: only| or later)?"),
    ("gfdl-1.3", "gfdl|free documentation", "(?:gnu )?(?:gfdl|free documentation license)(?: version)? ?1 3", "gfdl 1 3(?: only| or later)?"),
    ("gfdl-1.2", "gfdl|free documentation", "(?:gnu )?(?:gfdl|free documentation license)(?: version)? ?1 2", "gfdl 1 2(?: only| or later)?"),
    ("bsd-2-clause", "bsd", "(?:(?:2 clause|two clause|simplified|freebsd) bsd|bsd 2 clause)", "bsd 2 clause"),
    ("bsd-3-clause", "bsd", "(?:(?:3 clause|three clause|new|modified|revised) bsd|bsd 3 clause)", "bsd 3 clause"),
    ("bsd-4-clause", "bsd", "(?:4 clause|four clause|original) bsd", "bsd 4 clause"),
    ("0bsd", "bsd", "(?:zero clause|0 clause) bsd", "0bsd"),
    ("mpl-2", "mpl|mozilla", "(?:mpl|mozilla public license)(?: version)? ?2(?: 0)?", "mpl 2 0"),
    ("mpl-1.1", "mpl|mozilla", "(?:mpl|mozilla public license)(?: version)? ?1 1", "mpl 1 1"),
    ("epl-2", "epl|eclipse", "(?:epl|eclipse public license)(?: version)?(?: v)? ?2(?: 0)?", "epl 2 0"),
    ("epl-1", "epl|eclipse", "(?:epl|eclipse public license)(?: version)?(?: v)? ?1(?: 0)?", "epl 1 0"),
    ("eupl-1.2", "eupl|european union public", "(?:eupl|european union public licen[cs]e)(?: version)?(?: v)? ?1 2", "eupl 1 2"),
    ("cddl-1.1", "cddl|common development", "(?:cddl|common development and distribution license)(?: version)? ?1 1", "cddl 1 1"),
    ("cddl-1", "cddl|common development", "(?:cddl|common development and distribution license)(?: version)? ?1 0", "cddl 1 0"),
    ("cpl-1", "cpl|common public license", "common public license(?: version)? ?1 0", "cpl 1 0"),
    ("isc", "isc", "isc", "isc"),
    ("zlib", "zlib", "zlib(?: libpng)?", "zlib"),
    ("bsl-1", "bsl 1|boost", "boost(?: software)?(?: license)?(?: version)?(?: 1 0)?", "bsl 1 0"),
    ("unlicense", "unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl(?: version 2)?", "wtfpl"),
    ("artistic-2", "artistic", "artistic(?: license)?(?: version)? 2(?: 0)?", "artistic 2 0"),
    ("artistic-1", "artistic", "artistic(?: license)?(?: version)? 1(?: 0)?", "artistic 1 0"),
    ("postgresql", "postgresql", "postgresql", "postgresql"),
    ("python-2", "psf|python", "(?:psf|python software foundation)(?: license)?(?: version 2)?", "(?:psf|python) 2 0"),
    ("ofl-1.1", "ofl|open font", "(?:sil )?(?:ofl|open font license)(?: version)?(?: 1 1)?", "ofl 1 1"),
    ("odbl-1", "odbl|open database", "(?:odbl|open database license)(?: v1 0| 1 0)?", "odbl 1 0"),
    ("odc-by-1", "odc by|open data commons", "(?:odc by|open data commons attribution license)(?: v1 0| 1 0)?", "odc by 1 0"),
    ("pddl-1", "pddl|public domain dedication", "(?:pddl|public domain dedication and license)(?: v1 0| 1 0)?", "pddl 1 0"),
    ("ogl-uk-3", "ogl uk|open government", "open government licence(?: v3 0| version 3| 3 0)?", "ogl uk 3 0"),
    ("ms-pl", "ms pl|microsoft public", "(?:ms pl|microsoft public license)", "ms pl"),
    ("ms-rl", "ms rl|microsoft reciprocal", "(?:ms rl|microsoft reciprocal license)", "ms rl"),
    ("afl-3", "afl|academic free", "academic free license(?: version)?(?: 3 0)?", "afl 3 0"),
    ("osl-3", "osl|open software", "open software license(?: version)?(?: 3 0)?", "osl 3 0"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa(?: open source)?", "ncsa"),
    ("openssl", "openssl", "openssl", "openssl"),
    ("php-3.01", "php", "php(?: license)?(?: version)? ?3 01", "php 3 01"),
    ("ruby", "ruby", "ruby", "ruby"),
    ("vim", "vim", "vim", "vim"),
    ("busl-1.1", "busl|business source", "business source license(?: 1 1)?", "busl 1 1"),
    ("sspl-1", "sspl|server side public", "(?:sspl|server side public license)(?: version 1| v1)?", "sspl 1 0"),
    ("elastic-2", "elastic", "elastic(?: license)?(?: 2 0)?", "elastic 2 0"),
    ("openrail-m", "rail", "(?:creativeml )?open ?rail m?", "openrail m?"),
    ("cc0-1", "cc0|creative commons zero", "(?:cc0|creative commons zero)(?: 1 0)?(?: universal)?", "cc0 1 0"),
    ("cc-by-nc-nd", "cc by|creative commons", "(?:cc|creative commons) (?:by nc nd|attribution non ?commercial no ?deriv(?:ative)?s?)(?: [1-4] [05])?", "cc by nc nd [1-4] [05]"),
    ("cc-by-nc-sa", "cc by|creative commons", "(?:cc|creative commons) (?:by nc sa|attribution non ?commercial share ?alike)(?: [1-4] [05])?", "cc by nc sa [1-4] [05]"),
    ("cc-by-nc", "cc by|creative commons", "(?:cc|creative commons) (?:by nc|attribution non ?commercial)(?: [1-4] [05])?", "cc by nc [1-4] [05]"),
    ("cc-by-nd", "cc by|creative commons", "(?:cc|creative commons) (?:by nd|attribution no ?deriv(?:ative)?s?)(?: [1-4] [05])?", "cc by nd [1-4] [05]"),
    ("cc-by-sa", "cc by|creative commons", "(?:cc|creative commons) (?:by sa|attribution share ?alike)(?: [1-4] [05])?", "cc by sa [1-4] [05]"),
    ("cc-by", "cc by|creative commons", "(?:cc by|creative commons attribution)(?: [1-4] [05])?", "cc by [1-4] [05]"),
    # Families, for statements that name no version. A statement with a version is longer and wins.
    ("gpl", "gpl|general public license", "(?:gnu )?(?:gpl|general public license)", "gpl"),
    ("lgpl", "lgpl|lesser general|library general", "(?:gnu )?(?:lgpl|(?:lesser|library) general public license)", "lgpl"),
    ("agpl", "agpl|affero", "(?:gnu )?(?:agpl|affero general public license)", "agpl"),
    ("gfdl", "gfdl|free documentation", "(?:gnu )?(?:gfdl|free documentation license)", "gfdl"),
    ("bsd", "bsd", "bsd(?: style)?", "bsd"),
    ("apache", "apache", "apache(?: software)?", "apache"),
    ("mpl", "mpl|mozilla", "(?:mpl|mozilla public)", "mpl"),
    ("epl", "epl|eclipse", "(?:epl|eclipse public)", "epl"),
    ("artistic", "artistic", "artistic", "artistic"),
    ("cc", "creative commons", "creative commons", "creative commons"),
]

# Statements with an order of words of their own: label, keywords and pattern.
STATEMENTS = [
    ("gpl-3", "general public license", "gnu general public license(?: version)? ?v?3(?: 0)?"),
    ("gpl-2", "general public license", "gnu general public license(?: version)? ?v?2(?: 0)?"),
    ("lgpl-3", "lesser general", "gnu lesser general public license(?: version)? ?v?3(?: 0)?"),
    ("lgpl-2.1", "lesser general", "gnu lesser general public license(?: version)? ?v?2 1"),
    ("agpl-3", "affero", "gnu affero general public license(?: version)? ?v?3(?: 0)?"),
    ("gfdl-1.3", "free documentation", "gnu free documentation license(?: version)? ?v?1 3"),
    ("gpl-3", "version 3 of the", "version 3 of the (?:gnu )?(?:gpl|general public) licen[cs]e"),
    ("gpl-2", "version 2 of the", "version 2 of the (?:gnu )?(?:gpl|general public) licen[cs]e"),
    ("lgpl-3", "version 3 of the", "version 3 of the (?:gnu )?(?:lgpl|lesser general public) licen[cs]e"),
    ("lgpl-2.1", "version 2 1 of the", "version 2 1 of the (?:gnu )?(?:lgpl|lesser general public) licen[cs]e"),
    ("apache-2", "version 2 0 of the", "version 2 0 of the apache(?: software)? licen[cs]e"),
    ("gpl-3", "gpl", "gpl licen[cs]e(?: version)? ?v?3(?: 0)?"),
    ("gpl-2", "gpl", "gpl licen[cs]e(?: version)? ?v?2(?: 0)?"),
    ("apache-2", "apache", "apache(?: software)? licen[cs]e(?: version)? ?v?2(?: 0)?"),
    ("apache-1.1", "apache", "apache(?: software)? licen[cs]e(?: version)? 1 1"),
    ("mpl-2", "mozilla", "mozilla public licen[cs]e(?: version)? ?v?2(?: 0)?"),
    ("mpl-1.1", "mozilla", "mozilla public licen[cs]e(?: version)? ?v?1 1"),
    ("epl-2", "eclipse", "eclipse public licen[cs]e(?: version)? ?v? ?2(?: 0)?"),
    ("epl-1", "eclipse", "eclipse public licen[cs]e(?: version)? ?v? ?1(?: 0)?"),
    ("eupl-1.2", "european union public", "european union public licen[cs]e(?: version)? ?v? ?1 2"),
    ("bsl-1", "boost software", "boost software licen[cs]e(?: version)? 1 0"),
    ("artistic-2", "artistic", "artistic licen[cs]e(?: version)? 2(?: 0)?"),
    ("bsd-3-clause", "bsd", "bsd 3 clause(?: new or revised)? licen[cs]ed?"),
    ("bsd-2-clause", "bsd", "bsd 2 clause(?: simplified)? licen[cs]ed?"),
    ("ofl-1.1", "open font", "sil open font licen[cs]e(?: version)? 1 1"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("gpl", "received a copy", "you should have received a copy of the gnu general public license"),
    ("lgpl", "received a copy", "you should have received a copy of the gnu lesser general public license"),
    ("agpl", "received a copy", "you should have received a copy of the gnu affero general public license"),
    ("proprietary", "proprietary", "(?:under|subject to) (?:a|the) (?:proprietary|commercial) licen[cs]e"),
    ("public-domain", "public domain", "(?:is|are|placed) in the public domain"),
]

# Sentences of license texts: label and words.
SENTENCES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "this library is free software you can redistribute it and or modify it"),
    ("agpl-3", "remote network interaction use with the gnu general public license"),
    ("apache-2", "you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "do what the fuck you want to public license"),
    ("bsl-1", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("public-domain", "released into the public domain"),
    ("public-domain", "dedicated to the public domain"),
    ("all-rights-reserved", "copyright all rights reserved"),
]

_GRANT = "(?:licen[cs]ed|released|distributed|available|published|provided|offered|covered|governed) (?:(?:to|for|you|use) )?"
_UNDER = "(?:under|by) (?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?"
_KIND = "(?: (?:international|unported|generic|universal))?(?: public)?(?: licen[cs]e)?"


def license_rules() -> list[Rule]:
    """All rules, most exact first: identifier tags, grants, license texts, names followed by "license"."""
    rules = []
    for label, keywords, name, identifier in LICENSES:
        own = tuple(keywords.split("|"))
        rules += [
            Rule(label, own, f"spdx license identifier {identifier}", 5, 1.0),
            Rule(label, own, f"{_GRANT}{_UNDER}{name}{_KIND}", 4, 0.95),
            Rule(label, own, f"(?:licen[cs]e|licen[cs]es) {identifier}", 2, 0.7),
            Rule(label, own, f"{name}(?: international| unported| generic)?(?: public)? licen[cs]ed?", 2, 0.6),
        ]
    rules += [Rule(label, (keyword,), pattern, 3, 0.9) for label, keyword, pattern in STATEMENTS]
    rules += [Rule(label, (words,), words, 3, 0.9) for label, words in SENTENCES]
    return rules


# Every match of every rule contains one of these words; a text without any needs no further look.
GATE_WORDS = ("licen", "permission", "released", "distributed", "available", "published", "provided", "offered",
              "covered", "governed", "public domain", "redistribut", "rights reserved", "free software",
              "remote network", "source code form")
