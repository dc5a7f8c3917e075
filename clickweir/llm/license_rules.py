"""Licence scan definitions: normalisation rules, sentence patterns from public licence notices, and matching rules."""

from __future__ import annotations

from typing import NamedTuple

# Keyword prefilter: a lowercased sentence with none of these is treated as prose. Every known sentence contains one.
LEGAL_WORDS = (
    "licen",
    "copyright",
    "©",
    "rights",
    "domain",
    "warrant",
    "liable",
    "redistribut",
    "permission",
    "commons",
    "gpl",
    "cc by",
    "cc-by",
    "cc0",
)

# (pattern, replacement) pairs that normalise spelling variants, applied in order to a lowercased sentence.
NORMALISATION_RULES = (
    (r"©|\(c\)", " copyright "),
    (r"(?<=[0-9])\+", " or later"),
    (r"(?<![0-9])\.|\.(?![0-9])", " "),
    (r"[^\p{L}0-9.]+", " "),
    (r"licenc", "licens"),
    (r"(?:gnu )?affero general public license", "agpl"),
    (r"(?:gnu )?(?:lesser|library) general public license", "lgpl"),
    (r"(?:gnu )?general public license", "gpl"),
    (r"mozilla public license", "mpl"),
    (r"eclipse public license", "epl"),
    (r"creative commons attribution|creativecommons org licenses by", "cc by"),
    (r"non ?commercial", "nc"),
    (r"share ?alike", "sa"),
    (r"no ?deriv(?:ative)?s", "nd"),
    (r"(?:\bversion |\bv ?|(?<=gpl)v?)(?=[0-9])", " "),
    (r"(?<=[0-9])\.0\b", ""),
    (r" +", " "),
)

# GNU licence versions and Creative Commons terms and versions, as written in SPDX identifiers.
_GNU_LICENSES = (
    ("AGPL", "3.0"),
    ("LGPL", "3.0"),
    ("LGPL", "2.1"),
    ("LGPL", "2.0"),
    ("GPL", "3.0"),
    ("GPL", "2.0"),
)
_CC_TERMS = ("BY-NC-SA", "BY-NC-ND", "BY-NC", "BY-SA", "BY-ND", "BY")
_CC_VERSIONS = ("4.0", "3.0", "2.0")

# Requiring this prefix before a licence name distinguishes a grant from a mention.
_UNDER_LICENSE_PATTERN = r"(?:under|subject to|license(?: identifier)?)(?: the terms(?: and conditions)? of)?(?: the| an?)?(?: gnu)? "
_BY_FSF_PATTERN = (
    r"(?: license)?(?: as published by the free software foundation)?(?: either)?"
)


def _build_version_pattern(version: str) -> str:
    return version.removesuffix(".0").replace(".", r"\.")


def _build_cc_pattern(terms: str) -> str:
    return "cc " + terms.lower().replace("-", " ")


# Maps each sentence id to a regex, matched on word boundaries against the normalised sentence.
SENTENCE_PATTERNS = {
    "Denial": r"(?:not|never|no longer) (?:\w+ )?(?:licensed|released|distributed|available|in the public domain)",
    "Copyright": r"copyright (?:19|20)[0-9]{2}",
    "AllRightsReserved": r"all rights reserved",
    "PublicDomain": r"(?:is in|placed in|released into|dedicated to) the public domain",
    "UnlicenseGrant": r"this is free and unencumbered software",
    "MitGrant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": r"copyright notice and this permission notice shall be included in all copies",
    "IscGrant": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without",
    "BsdGrant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": r"redistributions of source code must retain",
    "BsdBinary": r"redistributions in binary form must reproduce",
    "BsdNoEndorsement": r"used to endorse or promote products derived from this software",
    "AsIs": r"(?:provided(?: by(?: \w+){1,12})?|distributed on an) as is",
    "NoLiability": r"in no event shall",
    "GnuNoWarranty": r"distributed in the hope that it will be useful",
    "GnuCopy": r"you should have received a copy of the [al]?gpl",
    "ApacheCompliance": r"you may not use this file except in compliance with the license",
    "ApacheCopy": r"you may obtain a copy of the license at",
    "SeeLicense": r"see the (?:license|[al]?gpl) for",
    "OrLater": r"or later|any later version",
    "UnderMit": _UNDER_LICENSE_PATTERN + r"mit|mit licensed",
    "UnderIsc": _UNDER_LICENSE_PATTERN + r"isc",
    "UnderUnlicense": _UNDER_LICENSE_PATTERN + r"unlicense",
    "UnderCc0": _UNDER_LICENSE_PATTERN + r"(?:creative commons )?(?:cc0|zero)",
    "UnderApache2": _UNDER_LICENSE_PATTERN + r"apache(?: software)?(?: license)? 2",
    "UnderMpl2": _UNDER_LICENSE_PATTERN + r"mpl 2",
    "UnderEpl2": _UNDER_LICENSE_PATTERN + r"epl 2",
    "UnderBsd3": _UNDER_LICENSE_PATTERN + r"(?:bsd 3 clause|3 clause bsd|new bsd)",
    "UnderBsd2": _UNDER_LICENSE_PATTERN
    + r"(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    **{
        f"Under{name}-{version}": f"{_UNDER_LICENSE_PATTERN}{name.lower()}{_BY_FSF_PATTERN} {_build_version_pattern(version)}"
        for name, version in _GNU_LICENSES
    },
    **{
        f"CC-{terms}-{version}": f"{_build_cc_pattern(terms)} {_build_version_pattern(version)}"
        for terms in _CC_TERMS
        for version in _CC_VERSIONS
    },
}

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)


class LicenseRule(NamedTuple):
    """Matches a licence by a ``sequence`` of consecutive sentence ids. ``A|B`` matches either; ``A?`` is optional."""

    license: str
    category: str
    sequence: str


def _cc_category(terms: str) -> str:
    category_by_term = {
        "NC": "non_commercial",
        "ND": "no_derivatives",
        "SA": "copyleft",
        "BY": "permissive",
    }
    return next(
        category for term, category in category_by_term.items() if term in terms
    )


# "All rights reserved" directly before a grant is part of that licence's notice.
_HEADER_SEQUENCE = "AllRightsReserved? Copyright? "

# Order matters: each rule only matches sentences that earlier rules have not consumed.
RULES = (
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        _HEADER_SEQUENCE + "BsdGrant BsdSource BsdBinary BsdNoEndorsement",
    ),
    LicenseRule(
        "BSD-2-Clause",
        "permissive",
        _HEADER_SEQUENCE + "BsdGrant BsdSource BsdBinary AsIs",
    ),
    LicenseRule("BSD-3-Clause", "permissive", _HEADER_SEQUENCE + "UnderBsd3"),
    LicenseRule("BSD-2-Clause", "permissive", _HEADER_SEQUENCE + "UnderBsd2"),
    LicenseRule("MIT", "permissive", _HEADER_SEQUENCE + "MitGrant MitNotice"),
    LicenseRule("MIT", "permissive", _HEADER_SEQUENCE + "UnderMit"),
    LicenseRule("ISC", "permissive", _HEADER_SEQUENCE + "IscGrant|UnderIsc"),
    LicenseRule("Apache-2.0", "permissive", _HEADER_SEQUENCE + "UnderApache2"),
    LicenseRule("MPL-2.0", "copyleft", _HEADER_SEQUENCE + "UnderMpl2"),
    LicenseRule("EPL-2.0", "copyleft", _HEADER_SEQUENCE + "UnderEpl2"),
    *(
        LicenseRule(
            f"{name}-{v}-or-later",
            "copyleft",
            f"{_HEADER_SEQUENCE}Under{name}-{v} OrLater",
        )
        for name, v in _GNU_LICENSES
    ),
    *(
        LicenseRule(
            f"{name}-{v}-only", "copyleft", f"{_HEADER_SEQUENCE}Under{name}-{v}"
        )
        for name, v in _GNU_LICENSES
    ),
    *(
        LicenseRule(f"CC-{t}-{v}", _cc_category(t), f"{_HEADER_SEQUENCE}CC-{t}-{v}")
        for t in _CC_TERMS
        for v in _CC_VERSIONS
    ),
    LicenseRule("CC0-1.0", "public_domain", "PublicDomain? UnderCc0"),
    LicenseRule(
        "Unlicense", "public_domain", "UnlicenseGrant|UnderUnlicense PublicDomain?"
    ),
    LicenseRule("LicenseRef-Public-Domain", "public_domain", "PublicDomain"),
    LicenseRule("LicenseRef-All-Rights-Reserved", "proprietary", "AllRightsReserved"),
)
