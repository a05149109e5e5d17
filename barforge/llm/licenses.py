"""Licence detection from sentences: known sentences in a known order.

A text is normalised (lower case, letters, digits and single spaces), so that it
does not matter how its lines are wrapped. Each known licence sentence or name in it
gives an identifier. The sequence of identifiers is then matched against rules: a
licence is found when its identifiers occur in the rule's order, other text between
them or not.

Null and empty texts match nothing; repeated rows are scanned each; an empty
table gives no rows; further columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characteristic public licence sentences, normalised, and their identifiers.
SENTENCES = {
    "licensed under the apache license version 2 0 the license": "apache-grant",
    "you may not use this file except in compliance with the license": "apache-use",
    "you may obtain a copy of the license at": "apache-copy",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-notice",
    "the software is provided as is without warranty of any kind": "mit-warranty",
    "free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation": "gpl-grant",
    "free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation": "lgpl-grant",
    "free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation": "agpl-grant",
    "either version 3 of the license or at your option any later version": "gpl3-version",
    "either version 2 1 of the license or at your option any later version": "gpl21-version",
    "either version 2 of the license or at your option any later version": "gpl2-version",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of [a-z0-9 ]+? nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-names",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl2-notice",
    "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted": "isc-grant",
    "provided that the above copyright notice and this permission notice appear in all copies": "isc-notice",
    "this is free and unencumbered software released into the public domain": "unlicense-grant",
    "the person who associated a work with this deed has dedicated the work to the public domain": "cc0-deed",
    "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license": "boost-grant",
    "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely": "zlib-grant",
}


def _versioned(name: str, version: str) -> str:
    """A licence name with its version before or after it."""
    return rf"(?:version {version} of the (?:{name})|(?:{name}) ?(?:license )?(?:version |v ?)?{version}(?: 0)?)"


# Short forms that mean a licence only after these words.
_AFTER = "(?:under|identifier|either)(?: either)?(?: of)?(?: the)? "
_GNU = "(?:gnu )?(?<!lesser |library |affero )general public license(?: gpl)?|(?:gnu )?gpl"
_LESSER = "(?:gnu )?(?:lesser|library) general public license(?: lgpl)?|(?:gnu )?lgpl"
_AFFERO = "(?:gnu )?affero general public license(?: agpl)?|(?:gnu )?agpl"
_LATER = "(?: or later|(?: or)?(?: at your option)? any later version)"
_CC = "(?:cc|creative commons) (?:by|attribution)"
_NC, _SA, _ND = " (?:nc|non ?commercial)", " (?:sa|share ?alike)", " (?:nd|no ?deriv(?:ative)?s)"
# Identifier and pattern of the names by which notices refer to a licence, and the licence.
NAMES = {
    "apache-short": (rf"apache (?:software )?license (?:version |v ?)?2(?: 0)?|apache 2(?: 0)? license|(?:{_AFTER}|or )apache 2(?: 0)?", "Apache-2.0"),
    "mit-short": (rf"mit license|{_AFTER}mit", "MIT"),
    "gpl3-later-short": (_versioned(_GNU, "3") + _LATER, "GPL-3.0-or-later"),
    "gpl3-short": (_versioned(_GNU, "3"), "GPL-3.0"),
    "gpl2-later-short": (_versioned(_GNU, "2") + _LATER, "GPL-2.0-or-later"),
    "gpl2-short": (_versioned(_GNU, "2"), "GPL-2.0"),
    "lgpl3-later-short": (_versioned(_LESSER, "3") + _LATER, "LGPL-3.0-or-later"),
    "lgpl3-short": (_versioned(_LESSER, "3"), "LGPL-3.0"),
    "lgpl21-later-short": (_versioned(_LESSER, "2 1") + _LATER, "LGPL-2.1-or-later"),
    "lgpl21-short": (_versioned(_LESSER, "2 1"), "LGPL-2.1"),
    "agpl3-later-short": (_versioned(_AFFERO, "3") + _LATER, "AGPL-3.0-or-later"),
    "agpl3-short": (_versioned(_AFFERO, "3"), "AGPL-3.0"),
    "mpl2-short": (_versioned("mozilla public license|mpl", "2"), "MPL-2.0"),
    "epl2-short": (_versioned("eclipse public license|epl", "2"), "EPL-2.0"),
    "isc-short": (rf"isc license|{_AFTER}isc", "ISC"),
    "bsd3-short": (r"bsd 3 clause|(?:3|three) clause bsd|(?:new|modified) bsd license", "BSD-3-Clause"),
    "bsd2-short": (r"bsd 2 clause|(?:2|two) clause bsd|(?:simplified|freebsd) bsd license", "BSD-2-Clause"),
    "unlicense-short": (rf"the unlicense|{_AFTER}unlicense", "Unlicense"),
    "boost-short": (r"boost software license|bsl 1 0", "BSL-1.0"),
    "zlib-short": (rf"zlib license|{_AFTER}zlib", "Zlib"),
    "cc0-short": (r"cc0(?: 1 0)?|creative commons zero", "CC0-1.0"),
    "cc-by-nc-sa-short": (f"{_CC}{_NC}{_SA} 4 0", "CC-BY-NC-SA-4.0"),
    "cc-by-nc-nd-short": (f"{_CC}{_NC}{_ND} 4 0", "CC-BY-NC-ND-4.0"),
    "cc-by-nc-short": (f"{_CC}{_NC} 4 0", "CC-BY-NC-4.0"),
    "cc-by-sa-short": (f"{_CC}{_SA} 4 0", "CC-BY-SA-4.0"),
    "cc-by-nd-short": (f"{_CC}{_ND} 4 0", "CC-BY-ND-4.0"),
    "cc-by-short": (f"{_CC} 4 0", "CC-BY-4.0"),
}
# Licence, then the identifiers its rule needs, in order. A licence may have several rules.
RULES = [
    *((licence, [name]) for name, (_, licence) in NAMES.items()),
    ("Apache-2.0", ["apache-grant"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("GPL-3.0-or-later", ["gpl-grant", "gpl3-version"]),
    ("GPL-2.0-or-later", ["gpl-grant", "gpl2-version"]),
    ("LGPL-3.0-or-later", ["lgpl-grant", "gpl3-version"]),
    ("LGPL-2.1-or-later", ["lgpl-grant", "gpl21-version"]),
    ("AGPL-3.0-or-later", ["agpl-grant", "gpl3-version"]),
    ("MPL-2.0", ["mpl2-notice"]),
    ("ISC", ["isc-grant", "isc-notice"]),
    ("Unlicense", ["unlicense-grant"]),
    ("CC0-1.0", ["cc0-deed"]),
    ("BSL-1.0", ["boost-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
]
# A licence whose text begins another's: the identifier that makes it the other one, unless the text starts anew.
EXTENDED = {"BSD-2-Clause": ("bsd-names", "bsd-grant")}
# Longer sentences first, as some begin with others; then the names in their order.
_PATTERNS = [(x, SENTENCES[x]) for x in sorted(SENTENCES, key=len, reverse=True)] + [
    (pattern, name) for name, (pattern, _) in NAMES.items()]
_ANY = r"\b(?:" + "|".join(pattern for pattern, _ in _PATTERNS) + r")\b"
# Every sentence and name holds one of these, and few texts do; the others need no search.
_HINT = (r"(?i)licen|permission|redistribut|warranty|software|domain|gpl|mpl|epl|bsd|bsl|zlib|apache|creative|"
         r"\bcc|(?:under|identifier|either|of|the)[^a-z0-9]+(?:mit|isc)\b")


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences and names of a text, in its order."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[^a-z0-9]+", " ")
    return F.transform(F.regexp_extract_all(plain, F.lit(_ANY), F.lit(0)), lambda found: F.coalesce(
        *(F.when(found.rlike(f"^(?:{pattern})$"), F.lit(name)) for pattern, name in _PATTERNS)))


def _rule_pattern(licence: str, rule: list[str]) -> str:
    """The rule's identifiers in order, other ones between them or not."""
    pattern = ".*".join(f" {s} " for s in rule)
    if licence in EXTENDED and len(rule) > 1:
        more, anew = EXTENDED[licence]
        pattern += f"(?!(?:(?! {anew} ).)* {more} )"
    return pattern


def detect(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the known sentences and names in order and the licences whose rule they satisfy."""
    none = F.expr("cast(array() as array<string>)")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.when(
        F.col(text_col).rlike(_HINT), sentence_ids(F.col(text_col))).otherwise(none).alias("sentences"))
    order = F.concat(F.lit(" "), F.concat_ws("  ", "sentences"), F.lit(" "))
    hits = F.array(*(F.when(order.rlike(_rule_pattern(name, rule)), F.lit(name)) for name, rule in RULES))
    return rows.select("doc_id", "sentences", F.array_distinct(
        F.filter(hits, lambda x: x.isNotNull())).alias("licenses"))
