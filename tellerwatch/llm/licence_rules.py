"""Patterns for known licence sentences, and rules mapping sentence sequences to licences.

Patterns are matched against normalised sentences: lower case, with the American spelling of
"license", and with words and version numbers separated only by single spaces.
"""

from typing import NamedTuple

# Licence categories, from least to most restrictive.
PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED, PROPRIETARY = FREEDOMS = (
    "public_domain",
    "permissive",
    "copyleft",
    "restricted",
    "proprietary",
)

# Words that introduce a named licence grant, followed by "under", "by" or "the terms of".
_GRANT_VERBS_UNDER = (
    "licensed released distributed published available provided offered covered".split()
)
_GRANT_VERBS_BY = "covered governed".split()
_MODIFY, _SUBJECT = "modify", "subject"

# Every sentence pattern contains one of these keywords, so sentences without any are skipped.
# This prefilter runs before normalisation, so a keyword must not span multiple words.
LICENCE_KEYWORDS = (
    *"licen right permi warrant liable redistribut domain commons cc".split(),
    *"advertis misrepresent reproduction".split(),
    *sorted({*_GRANT_VERBS_UNDER, *_GRANT_VERBS_BY, _MODIFY, _SUBJECT}),
)

# Id for a sentence that mentions a licence but is not recognised. These need manual review.
UNKNOWN = "Unknown"


class LicenceRule(NamedTuple):
    """A licence and the ordered sentence ids that identify it. ``?`` marks an optional id."""

    licence: str
    freedom: str
    sentences: str


_GRANT_PATTERN = (
    f"(?<!not )(?:(?:(?:{'|'.join(_GRANT_VERBS_UNDER)}) under|(?:{'|'.join(_GRANT_VERBS_BY)}) by)"
    "(?: the terms of)?|spdx license identifier|^license)"
    "(?: either(?: of)?| both)?(?: the| an?)?"
)
_VERSION_PREFIX_PATTERN = (
    "(?: license)?(?: as published by the free software foundation)?(?: either)?"
    " ?(?:version |v ?)?"
)
_CREATIVE_COMMONS = "(?:cc by|creative commons attribution)"
_NC = " (?:nc|non ?commercial)"
_ND = " (?:nd|no ?deriv(?:ative)?s)"
_SA = " (?:sa|share ?alike)"

# Licences that a single sentence can grant by name: (SPDX family, pattern, versions, category).
# If one name is a prefix of another, the longer name must come first.
_NAMED_LICENCES = (
    ("AGPL", "(?:gnu )?(?:affero general public|agpl)", ("3.0",), COPYLEFT),
    (
        "LGPL",
        "(?:gnu )?(?:(?:lesser|library) general public|lgpl)",
        ("2.0", "2.1", "3.0"),
        COPYLEFT,
    ),
    ("GPL", "(?:gnu )?(?:general public|gpl)", ("2.0", "3.0"), COPYLEFT),
    ("GFDL", "(?:gnu free documentation|gfdl)", ("1.2", "1.3"), COPYLEFT),
    ("MPL", "(?:mozilla public|mpl)", ("1.1", "2.0"), COPYLEFT),
    ("EPL", "(?:eclipse public|epl)", ("1.0", "2.0"), COPYLEFT),
    ("EUPL", "(?:european union public|eupl)", ("1.1", "1.2"), COPYLEFT),
    ("CDDL", "(?:common development and distribution|cddl)", ("1.0", "1.1"), COPYLEFT),
    ("ODbL-1.0", "(?:open database license|odbl)", (), COPYLEFT),
    ("SSPL-1.0", "(?:server side public|sspl)", (), RESTRICTED),
    ("BUSL-1.1", "(?:business source license|busl)", (), RESTRICTED),
    ("BSL-1.0", r"(?:boost software|bsl 1\.0)", (), PERMISSIVE),
    ("Zlib", "zlib", (), PERMISSIVE),
    ("0BSD", "(?:0bsd|bsd zero clause|zero clause bsd)", (), PERMISSIVE),
    ("Apache", "apache(?: software)?", ("1.1", "2.0"), PERMISSIVE),
    ("BSD-3-Clause", "(?:bsd 3 clause|3 clause bsd|new bsd)", (), PERMISSIVE),
    ("BSD-2-Clause", "(?:bsd 2 clause|2 clause bsd|simplified bsd)", (), PERMISSIVE),
    ("MIT", "mit(?: license|$)", (), PERMISSIVE),
    ("ISC", "isc(?: license|$)", (), PERMISSIVE),
    ("Unlicense", "unlicense", (), PUBLIC_DOMAIN),
    ("CC0-1.0", "(?:cc0|creative commons (?:cc0|zero))", (), PUBLIC_DOMAIN),
    ("CC-BY-NC-ND", _CREATIVE_COMMONS + _NC + _ND, ("3.0", "4.0"), RESTRICTED),
    ("CC-BY-NC-SA", _CREATIVE_COMMONS + _NC + _SA, ("3.0", "4.0"), RESTRICTED),
    ("CC-BY-NC", _CREATIVE_COMMONS + _NC, ("3.0", "4.0"), RESTRICTED),
    ("CC-BY-ND", _CREATIVE_COMMONS + _ND, ("3.0", "4.0"), RESTRICTED),
    ("CC-BY-SA", _CREATIVE_COMMONS + _SA, ("3.0", "4.0"), COPYLEFT),
    ("CC-BY", _CREATIVE_COMMONS, ("3.0", "4.0"), PERMISSIVE),
)

# Titles of the full GNU licence texts.
_GNU_TITLES = {
    "GPL-2.0": "gnu general public license version 2 june 1991",
    "GPL-3.0": "gnu general public license version 3 29 june 2007",
    "LGPL-2.1": r"gnu lesser general public license version 2\.1 february 1999",
    "LGPL-3.0": "gnu lesser general public license version 3 29 june 2007",
    "AGPL-3.0": "gnu affero general public license version 3 19 november 2007",
}

# Distinctive phrases that identify sentences in the standard licence texts and notices.
_STANDARD_SENTENCES = {
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": "the above copyright notice and this permission notice shall be included",
    "BoostGrant": "permission is hereby granted free of charge to any person or organization",
    "BoostNotice": "the copyright notices in the software and this entire statement",
    "ZlibGrant": "permission is granted to anyone to use this software for any purpose",
    "ZlibOrigin": "the origin of this software must not be misrepresented",
    "ZlibAltered": "must be plainly marked as such and must not be misrepresented",
    "ZeroBsdGrant": "permission to use copy modify .{1,60} with or without fee is hereby granted$",
    "IscGrant": "permission to use copy modify and(?: or)? distribute this software for any",
    "BsdGrant": "redistribution and use in source and binary forms",
    "BsdSource": "redistributions of source code must retain",
    "BsdBinary": "redistributions in binary form must reproduce",
    "BsdAdvertise": "all advertising materials mentioning features or use of this software",
    "BsdEndorse": "derived from this software without specific prior written permission",
    "ApacheTitle": r"apache license version 2\.0 january 2004",
    "ApacheTerms": "terms and conditions for use reproduction and distribution",
    "ApacheComply": "you may not use this file except in compliance with the license",
    "ApacheCopy": "you may obtain a copy of the license at",
    **{f"Title-{licence}": title for licence, title in _GNU_TITLES.items()},
    "GnuVerbatim": "everyone is permitted to copy and distribute verbatim copies",
    "GnuCopy": "you should have received a copy of the gnu (?:[a-z]+ )?general public license",
    "UnlicenseGrant": "free and unencumbered software released into the public domain",
    "Dedication": "(?:dedicated to|released into|placed in|this work is in) the public domain",
    "NoWarranty": "without (?:any )?warrant(?:y|ies)|(?:disclaims all|implied) warranties",
    "NoLiability": "in no event shall .{1,80} be liable",
    "AllRights": "all rights reserved",
}

_TERMS_PATTERN = f"(?:{_GRANT_PATTERN}|(?:{_MODIFY} (?:it|this document) under|is {_SUBJECT} to) the terms of the)"

# A sentence matching `NAMED_GRANT_PATTERN` may list more licences, each after a match of
# `CONJUNCTION_PATTERN`. Each such clause becomes a separate sentence starting with `GRANT_PREFIX`.
_LICENCE_NAME_PATTERN = (
    rf"(?:mit|isc|{'|'.join(name for _, name, _, _ in _NAMED_LICENCES)})(?:\b|v?\d)"
)
NAMED_GRANT_PATTERN = rf"\b{_TERMS_PATTERN} {_LICENCE_NAME_PATTERN}"
CONJUNCTION_PATTERN = (
    " (?:and or|or|and) (?:at your option )?(?:under )?(?:the terms of )?(?:the |an? )?"
    f"(?={_LICENCE_NAME_PATTERN})"
)
GRANT_PREFIX = "licensed under "


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return rf"{_VERSION_PREFIX_PATTERN}{major}(?:\.{minor}){'?' if minor == '0' else ''}(?!\.)"


_GRANTS = [
    (
        f"{family}-{version}" if version else family,
        freedom,
        f"{_TERMS_PATTERN} {name}{suffix}",
    )
    for family, name, versions, freedom in _NAMED_LICENCES
    for version, suffix in (*((v, _version_pattern(v)) for v in versions), ("", ""))
]

# A sentence is assigned the id of the first matching pattern.
SENTENCES = {
    **{f"Under-{licence}": pattern for licence, _, pattern in _GRANTS},
    **_STANDARD_SENTENCES,
    UNKNOWN: f"licensed under|spdx license identifier|{_GRANT_PATTERN} .{{1,80}} license",
}

# Rules are applied in order and consume the sentences they match. A rule must therefore precede any
# that matches a subset of its sentences. "All rights reserved" before a grant is consumed with the
# grant, so it is not reported as a separate licence.
RULES = (
    LicenceRule(
        "BSD-4-Clause",
        PERMISSIVE,
        "AllRights? BsdGrant BsdSource BsdBinary BsdAdvertise",
    ),
    LicenceRule(
        "BSD-3-Clause", PERMISSIVE, "AllRights? BsdGrant BsdSource BsdBinary BsdEndorse"
    ),
    LicenceRule("BSD-2-Clause", PERMISSIVE, "AllRights? BsdGrant BsdSource BsdBinary"),
    LicenceRule("BSD-1-Clause", PERMISSIVE, "AllRights? BsdGrant BsdSource NoWarranty"),
    LicenceRule("MIT", PERMISSIVE, "AllRights? MitGrant MitNotice"),
    LicenceRule("MIT-0", PERMISSIVE, "AllRights? MitGrant NoWarranty"),
    LicenceRule("ISC", PERMISSIVE, "AllRights? IscGrant NoWarranty"),
    LicenceRule("0BSD", PERMISSIVE, "AllRights? ZeroBsdGrant NoWarranty"),
    LicenceRule("BSL-1.0", PERMISSIVE, "AllRights? BoostGrant BoostNotice"),
    LicenceRule(
        "Zlib", PERMISSIVE, "AllRights? NoWarranty? ZlibGrant ZlibOrigin ZlibAltered"
    ),
    LicenceRule("Unlicense", PUBLIC_DOMAIN, "UnlicenseGrant"),
    *(
        LicenceRule(licence, COPYLEFT, f"Title-{licence} GnuVerbatim")
        for licence in _GNU_TITLES
    ),
    LicenceRule("Apache-2.0", PERMISSIVE, "AllRights? ApacheTitle ApacheTerms"),
    LicenceRule(
        "Apache-2.0", PERMISSIVE, "AllRights? Under-Apache-2.0 ApacheComply? ApacheCopy"
    ),
    *(
        LicenceRule(licence, freedom, f"AllRights? Under-{licence}")
        for licence, freedom, _ in _GRANTS
    ),
    LicenceRule("LicenseRef-Public-Domain", PUBLIC_DOMAIN, "Dedication"),
    LicenceRule("LicenseRef-Unknown", RESTRICTED, UNKNOWN),
    LicenceRule("LicenseRef-All-Rights-Reserved", PROPRIETARY, "AllRights"),
)
