"""Keywords, spelling normalisations, sentence patterns and matching rules for licence detection.

Patterns are Java regular expressions over normalised sentences: lower-case words and numbers separated by
single spaces, so "Version 2.0" becomes "2 0". Licences are named by their SPDX identifiers.
"""

from typing import NamedTuple

# From least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)

# Sentences with none of these keywords are treated as unrelated to licensing.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "rights reserved",
    "public domain",
    "creative commons",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
    "released under",
    "distribut",
    "permission",
    "warrant",
    "liable",
    "advertising",
    "misrepresented",
)

# Replacements that map spelling variants to a canonical form, applied in order.
SPELLING_NORMALISATIONS = (
    (r"licenc(?=e|ing)", "licens"),
    (r"(?:gnu )?(?:lesser|library) (?:general public license|gpl)", "lgpl"),
    (r"(?:gnu )?affero (?:general public license|gpl)", "agpl"),
    (r"(?:gnu )?general public license|gnu gpl", "gpl"),
    (r"(?:gnu )?free documentation license", "gfdl"),
    (r"mozilla public license", "mpl"),
    (r"eclipse public license", "epl"),
    (r"apache (?:software )?license", "apache"),
    (r" as published by the free software foundation(?: either)?", ""),
    (r"(?:(?<=gpl)| )(?:version|ver|v) ?(?=\d)", " "),
    (r"creative commons", "cc"),
    (r"cc attribution", "cc by"),
    (r"non ?commercial", "nc"),
    (r"share ?alike", "sa"),
    (r"no ?deriv[a-z]*(?: works)?", "nd"),
)

# A licence name only counts when it appears in a grant statement or in the licence's title.
GRANT_PATTERN = (
    r" (?:licensed|licenses this|released|distributed|available|published|provided|modify|used) (?:[a-z]+ ){0,6}under "
    r"| subject to the (?:terms of|[a-z]+ \d) | governed by |^ (?:spdx license identifier|license) "
    r"|^ (?:the )?[a-z]+ (?:license (?:[a-z]+ )?|\d (?:\d+ )?[a-z]+ \d{4} .*)$"
)
NEGATION_PATTERN = r" (?:not|never|no longer|isn t) (?:[a-z]+ )?(?:licensed|released|distributed|available|published|subject) "

_GNU_LICENSES = {
    "GPL-2.0": "gpl 2",
    "GPL-3.0": "gpl 3",
    "AGPL-3.0": "agpl 3",
    "GFDL-1.2": "gfdl 1 2",
    "GFDL-1.3": "gfdl 1 3",
}
_LESSER_GNU_LICENSES = {
    "LGPL-2.0": "lgpl 2(?! 1 )",
    "LGPL-2.1": "lgpl 2 1",
    "LGPL-3.0": "lgpl 3",
}
_CREATIVE_COMMONS_CATEGORIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-NC": "restricted",
    "BY-ND": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}

# Licences detected by name: licence id -> (category, name pattern).
NAMED_LICENSES = {
    "MIT": ("permissive", "(?:mit|expat)(?= license| or | and | $)"),
    "ISC": ("permissive", "isc"),
    "Zlib": ("permissive", "zlib"),
    "BSD-2-Clause": ("permissive", "bsd 2 clause|(?:2 clause|simplified) bsd"),
    "BSD-3-Clause": (
        "permissive",
        "bsd 3 clause|(?:3 clause|new|modified|revised) bsd",
    ),
    "Apache-2.0": ("permissive", "apache 2"),
    "BSL-1.0": ("permissive", "boost software license|bsl 1 0"),
    "MPL-1.1": ("weak_copyleft", "mpl 1 1"),
    "MPL-2.0": ("weak_copyleft", "mpl 2"),
    "EPL-1.0": ("weak_copyleft", "epl 1"),
    "EPL-2.0": ("weak_copyleft", "epl 2"),
    "CC0-1.0": ("public_domain", "cc0|cc zero"),
    "Unlicense": ("public_domain", "unlicense"),
    **{name: ("copyleft", pattern) for name, pattern in _GNU_LICENSES.items()},
    **{
        name: ("weak_copyleft", pattern)
        for name, pattern in _LESSER_GNU_LICENSES.items()
    },
    **{
        f"CC-{terms}-{version}": (
            category,
            f"cc {terms} {version}".lower().replace("-", " ").replace(".", " "),
        )
        for terms, category in _CREATIVE_COMMONS_CATEGORIES.items()
        for version in ("2.0", "3.0", "4.0")
    },
    # Unversioned licence names.
    "GPL": ("copyleft", r"gpl(?! \d)"),
    "LGPL": ("weak_copyleft", r"lgpl(?! \d)"),
    **{
        f"CC-{terms}": (
            category,
            f"cc {terms.lower().replace('-', ' ')}(?! (?:nc|nd|sa|[234] 0) )",
        )
        for terms, category in _CREATIVE_COMMONS_CATEGORIES.items()
    },
}

# Known sentences from licence texts and notices: sentence id -> distinguishing pattern.
SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:c |copyright )?\d{4}",
    "rights-reserved": "all rights reserved",
    "or-later": "any later version|or later",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": "copyright notice and this permission notice (?:[a-z]+ ){0,4}shall be included in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the (?:above )?copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd-endorsement": "to endorse or promote products derived from this software without specific prior",
    "isc-grant": "to use copy modify and (?:or )?distribute this software for any purpose with or without fee",
    "isc-notice": "provided that the above copyright notice and this permission notice appear in all copies",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "zlib-origin": "the origin of this software must not be misrepresented",
    "zlib-altered": "altered source versions must be plainly marked as such",
    "unlicense-grant": "this is free and unencumbered software",
    "public-domain": "(?<!not )(?:is|are|placed|released|dedicated) (?:in|into|to) the public domain",
    "no-warranty": "(?:provided|distributed) (?:[a-z]+ ){0,7}as is|without any warranty",
    "no-liability": "in no event (?:shall|will)",
    "see-license": "(?:obtain|received|if) a copy of the|see the (?:[a-z]+ )?(?:license|[al]?gpl) for",
}


class LicenseRule(NamedTuple):
    """A rule that matches a licence when its sentences appear in order, with no other legal sentence in between."""

    license: str
    category: str
    sentences: tuple[str, ...]


def get_grant_sentence_id(license_id: str) -> str:
    """Return the id for sentences that grant the given licence by name."""
    return f"under-{license_id}"


_BSD_START = ("bsd-grant", "bsd-source", "bsd-binary")

# Rules are applied in order and consume the sentences they match, so a rule must precede any that is its prefix.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD_START, "bsd-advertising", "bsd-endorsement"),
    ),
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD_START, "bsd-endorsement")),
    LicenseRule("BSD-2-Clause", "permissive", (*_BSD_START, "no-warranty")),
    LicenseRule("MIT", "permissive", ("mit-grant", "mit-notice")),
    LicenseRule("MIT-0", "permissive", ("mit-grant", "no-warranty")),
    LicenseRule("ISC", "permissive", ("isc-grant", "isc-notice")),
    LicenseRule("0BSD", "permissive", ("isc-grant", "no-warranty")),
    LicenseRule("Zlib", "permissive", ("zlib-grant", "zlib-origin", "zlib-altered")),
    LicenseRule("Unlicense", "public_domain", ("unlicense-grant", "public-domain")),
    *(
        LicenseRule(
            f"{name}-or-later",
            NAMED_LICENSES[name][0],
            (get_grant_sentence_id(name), "or-later"),
        )
        for name in _GNU_LICENSES | _LESSER_GNU_LICENSES
    ),
    *(
        LicenseRule(name, category, (get_grant_sentence_id(name),))
        for name, (category, _) in NAMED_LICENSES.items()
    ),
    LicenseRule("Public-Domain", "public_domain", ("public-domain",)),
    LicenseRule("All-Rights-Reserved", "proprietary", ("rights-reserved",)),
)
