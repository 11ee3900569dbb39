"""Sentence patterns for licence texts and notices, and rules that map sentence sequences to licences.

Patterns match normalised sentences: lower case, American spelling, and every run of non-alphanumeric characters
replaced by one space, so "Licence, v2.0" becomes "license v2 0".
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A rule that detects ``license`` when ``sentences`` occur in order, with no other known sentence between them."""

    license: str
    terms: str
    sentences: tuple[str, ...]


# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "restricted",
    "proprietary",
)
PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED, PROPRIETARY = LICENSE_CATEGORIES

# Prefilter keywords. Every known sentence contains at least one; the first three cover ``GRANT_PATTERN``. They are
# matched before normalisation, so a keyword must not span multiple words.
KEYWORDS = (
    "licen",
    "under",
    "by",
    "received",
    "reserved",
    "redistribut",
    "permission",
    "warrant",
    "domain",
)

GRANT_PATTERN = r"(licensed|released|distributed|published|available|provided|covered|governed|it) (under|by)|\blicense\b"

GNU_FAMILIES = {
    "AGPL": ("affero general public license|agpl", ("3.0",)),
    "LGPL": ("(lesser|library) general public license|lgpl", ("3.0", "2.1", "2.0")),
    "GFDL": ("free documentation license", ("1.3", "1.2")),
    "GPL": ("general public license|gpl", ("3.0", "2.0")),
}
OR_LATER_PATTERN = "( 0)?( of the license)? or( at your option)?( any)? later"
CC_FAMILIES = {
    "CC-BY-NC-SA": ("nc sa", "non ?commercial share ?alike", RESTRICTED),
    "CC-BY-NC-ND": ("nc nd", "non ?commercial no ?deriv(ative)?s", RESTRICTED),
    "CC-BY-NC": ("nc", "non ?commercial", RESTRICTED),
    "CC-BY-ND": ("nd", "no ?deriv(ative)?s", RESTRICTED),
    "CC-BY-SA": ("sa", "share ?alike", COPYLEFT),
    "CC-BY": ("", "", PERMISSIVE),
}
CC_VERSIONS = ("4.0", "3.0", "2.0")
OTHER_LICENSES = {
    "MIT OR Apache-2.0": (
        "mit( license)? or( the)? apache|apache( license)?( version)? 2 0 or( the)? mit",
        PERMISSIVE,
    ),
    "Apache-2.0": ("apache( software)?( license)? (version |v ?)?2", PERMISSIVE),
    "MIT": ("mit licensed?|(under( the)?|license( identifier)?) mit", PERMISSIVE),
    "BSD-3-Clause": ("bsd 3 clause|(3 clause|new|modified) bsd", PERMISSIVE),
    "BSD-2-Clause": ("bsd 2 clause|(2 clause|simplified) bsd", PERMISSIVE),
    "BSD": ("bsd( style)? licensed?", PERMISSIVE),
    "ISC": ("isc licensed?|license( identifier)? isc", PERMISSIVE),
    "BSL-1.0": ("boost software license|bsl 1 0", PERMISSIVE),
    "MPL-2.0": ("(mozilla public license|mpl) (version |v ?)?2", COPYLEFT),
    "EPL-2.0": ("(eclipse public license|epl) (version |v ?)?2", COPYLEFT),
    "CC0-1.0": ("cc0|creative commons zero", PUBLIC_DOMAIN),
    "Unlicense": ("unlicense", PUBLIC_DOMAIN),
}


def _build_named_licenses() -> dict[str, tuple[str, str]]:
    """Map each licence to its name pattern and category. Specific names precede the general names they contain."""
    licenses = {}
    for family, (name_pattern, versions) in GNU_FAMILIES.items():
        for version in versions:
            version_pattern = version.removesuffix(".0").replace(".", " ")
            versioned_pattern = rf"({name_pattern})( ?v? ?| .{{0,80}}version ){version_pattern}|version {version_pattern}( 0)? of the gnu ({name_pattern})"
            licenses[f"{family}-{version}-or-later"] = (
                f"({versioned_pattern}){OR_LATER_PATTERN}",
                COPYLEFT,
            )
            licenses[f"{family}-{version}"] = versioned_pattern, COPYLEFT
        licenses[family] = name_pattern, COPYLEFT
    for family, (short_name, long_name, category) in CC_FAMILIES.items():
        name_pattern = f"{f'cc by {short_name}'.strip()}|{f'creative commons attribution {long_name}'.strip()}"
        licenses |= {
            f"{family}-{cc_version}": (
                f"({name_pattern}) v?{cc_version.replace('.', ' ')}",
                category,
            )
            for cc_version in CC_VERSIONS
        }
        licenses[family] = name_pattern, category
    return licenses | OTHER_LICENSES


NAMED_LICENSES = _build_named_licenses()

# Maps each sentence identifier to the patterns that must all match. The first matching entry wins.
SENTENCE_PATTERNS = {
    "denial": (
        r"(not|never|no longer) (be )?(licensed|released|distributed|available) under",
    ),
    "copy-received": ("should have received a copy of",),
    "see-details": ("see the .{0,60}license for (more details|the specific language)",),
    "mit-grant": (
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    "mit-notice": (
        "the above copyright notice and this permission notice shall be included",
    ),
    "mit-as-is": ("the software is provided as is without warranty of any kind",),
    "isc-grant": (
        "permission to use copy modify and( or)? distribute this software for any purpose with or without",
    ),
    "isc-as-is": (
        "the software is provided as is and the authors? disclaims? all warranties",
    ),
    "bsd-grant": ("redistribution and use in source and binary forms",),
    "bsd-source": ("redistributions of source code must retain",),
    "bsd-binary": ("redistributions in binary form must reproduce",),
    "bsd-endorse": (
        "used to endorse or promote products derived from this software without .{0,30}permission",
    ),
    "zlib-grant": (
        "permission is granted to anyone to use this software for any purpose including commercial",
    ),
    "unlicense-grant": (
        "free and unencumbered software released into the public domain",
    ),
    **{
        f"names-{name}": (pattern, GRANT_PATTERN)
        for name, (pattern, _) in NAMED_LICENSES.items()
    },
    "public-domain": (
        "(is|are|released|placed|dedicated) (in|into|to) the public domain",
    ),
    "rights-reserved": ("all rights reserved",),
}

_FULL_TEXT_RULES = (
    LicenseRule(
        "BSD-3-Clause",
        PERMISSIVE,
        ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"),
    ),
    LicenseRule("BSD-2-Clause", PERMISSIVE, ("bsd-grant", "bsd-source", "bsd-binary")),
    LicenseRule("BSD-1-Clause", PERMISSIVE, ("bsd-grant", "bsd-source")),
    LicenseRule("MIT", PERMISSIVE, ("mit-grant", "mit-notice", "mit-as-is")),
    LicenseRule("MIT-0", PERMISSIVE, ("mit-grant", "mit-as-is")),
    LicenseRule("ISC", PERMISSIVE, ("isc-grant", "isc-as-is")),
    LicenseRule("Zlib", PERMISSIVE, ("zlib-grant",)),
    LicenseRule("Unlicense", PUBLIC_DOMAIN, ("unlicense-grant",)),
    *(
        LicenseRule(name, category, (f"names-{name}",))
        for name, (_, category) in NAMED_LICENSES.items()
    ),
    LicenseRule("Public-Domain", PUBLIC_DOMAIN, ("public-domain",)),
)

# Each rule consumes the sentences it matches, so longer rules come first. "All rights reserved" immediately before a
# grant is treated as part of that licence's notice.
RULES = (
    *(
        rule._replace(sentences=(*prefix, *rule.sentences))
        for rule in _FULL_TEXT_RULES
        for prefix in (("rights-reserved",), ())
    ),
    LicenseRule("All-Rights-Reserved", PROPRIETARY, ("rights-reserved",)),
)
