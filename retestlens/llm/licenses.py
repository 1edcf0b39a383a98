"""Licence recognition by known sentences.

A text is normalised (lower case, letters and digits only) and searched for known
licence sentences. These may be wrapped over lines, also in comments; each has to
begin and end where a sentence or a line does. The identifiers
found, in text order, are then matched against ordered licence rules: the first
rule whose identifier sequence occurs wins its identifiers, so a full licence
text is reported once and not again through one of its parts.

Everything is a column expression on the row itself: no shuffle, no join.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known sentences by identifier, as they appear after normalisation.
SENTENCES = {
    "apache2_short": "licensed under the apache license version 2 0",
    "apache2_grant": "licensed under the apache license version 2 0 the license",
    "apache2_use": "you may not use this file except in compliance with the license",
    "apache2_copy": "you may obtain a copy of the license at http www apache org licenses license 2 0",
    "mit_short": "released under the mit license",
    "mit_short_alt": "licensed under the mit license",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "notice_kept": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "isc_grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd_source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd_names": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "gpl3_short": "this work is licensed under the gnu general public license version 3",
    "gpl_warranty": "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose",
    "ccbync4_short": "licensed under cc by nc 4 0",
    "ccby4_short": "licensed under cc by 4 0",
    "ccby4_long": "this work is licensed under a creative commons attribution 4 0 international license",
    "mpl2_terms": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "0bsd_grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "apache2_as_is": "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "apache2_see": "see the license for the specific language governing permissions and limitations under the license",
    "bsl1_grant": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license the software to use reproduce display distribute execute and transmit the software and to prepare derivative works of the software and to permit third parties to whom the software is furnished to do so all subject to the following",
    "cc0_title": "cc0 1 0 universal",
    "cc0_short": "licensed under cc0 1 0",
    "ccbysa4_short": "licensed under cc by sa 4 0",
    "ccbysa4_long": "this work is licensed under a creative commons attribution sharealike 4 0 international license",
    "epl1_terms": "this program and the accompanying materials are made available under the terms of the eclipse public license v1 0 which accompanies this distribution and is available at http www eclipse org legal epl v10 html",
    "epl2_terms": "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0 which is available at https www eclipse org legal epl 2 0",
    "unlicense_domain": "this is free and unencumbered software released into the public domain",
    "unlicense_free": "anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a compiled binary for any purpose commercial or non commercial and by any means",
    "zlib_as_is": "this software is provided as is without any express or implied warranty",
    "zlib_liable": "in no event will the authors be held liable for any damages arising from the use of this software",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions",
}

#: GNU licences by the name and version in their notices.
GNU = {
    ("general", "2"): "GPL-2.0", ("general", "3"): "GPL-3.0",
    ("library general", "2"): "LGPL-2.0", ("lesser general", "2 1"): "LGPL-2.1", ("lesser general", "3"): "LGPL-3.0",
    ("affero general", "3"): "AGPL-3.0",
}
GNU_NOTICE = "this {} is free software you can redistribute it and or modify it under the terms of the gnu {} public license"
GNU_RULES = []
for (family, version), name in GNU.items():
    for thing in ("program", "library"):
        notice = GNU_NOTICE.format(thing, family)
        SENTENCES |= {
            f"{name}_{thing}_later": f"{notice} as published by the free software foundation either version {version} of the license or at your option any later version",
            f"{name}_{thing}_only": f"{notice} version {version} as published by the free software foundation",
        }
        GNU_RULES += [(f"{name}-or-later", (f"{name}_{thing}_later",)), (f"{name}-only", (f"{name}_{thing}_only",))]

#: Licence rules, tried in this order: a licence and the sentence identifiers that state it, in order.
RULES = (
    ("BSD-3-Clause", ("bsd_grant", "bsd_source", "bsd_binary", "bsd_names")),
    ("BSD-2-Clause", ("bsd_grant", "bsd_source", "bsd_binary")),
    ("Apache-2.0", ("apache2_grant", "apache2_use", "apache2_copy")),
    ("GPL-3.0-or-later", ("GPL-3.0_program_later", "gpl_warranty")),
    ("MIT", ("mit_grant", "notice_kept")),
    ("GPL-3.0-or-later", ("GPL-3.0_program_later",)),
    ("ISC", ("isc_grant",)),
    ("Apache-2.0", ("apache2_short",)),
    ("Apache-2.0", ("apache2_grant",)),
    ("MIT", ("mit_short",)),
    ("MIT", ("mit_short_alt",)),
    ("GPL-3.0-only", ("gpl3_short",)),
    ("CC-BY-NC-4.0", ("ccbync4_short",)),
    ("CC-BY-4.0", ("ccby4_short",)),
    ("CC-BY-4.0", ("ccby4_long",)),
    ("MPL-2.0", ("mpl2_terms",)),
    ("0BSD", ("0bsd_grant",)),
    ("BSL-1.0", ("bsl1_grant",)),
    ("CC0-1.0", ("cc0_title",)),
    ("CC0-1.0", ("cc0_short",)),
    ("CC-BY-SA-4.0", ("ccbysa4_short",)),
    ("CC-BY-SA-4.0", ("ccbysa4_long",)),
    ("EPL-1.0", ("epl1_terms",)),
    ("EPL-2.0", ("epl2_terms",)),
    ("Unlicense", ("unlicense_domain", "unlicense_free")),
    ("Unlicense", ("unlicense_domain",)),
    ("Zlib", ("zlib_as_is", "zlib_liable", "zlib_grant")),
    ("Zlib", ("zlib_grant",)),
    *GNU_RULES,
)

#: Every known sentence holds one of these, so texts and sentences without them need no lookup.
MARKERS = "licen[sc]|permission|redistribut|warrant|copyright|liable|public domain|free to copy|cc0"

#: An identifier line as in ``SPDX-License-Identifier: (MIT OR Apache-2.0)``, the expression as its group.
SPDX_NAME = r"\(*+[A-Za-z0-9][\w.+-]*+\)*+"
SPDX_LINE = rf"(?i:SPDX-License-Identifier):[ \t]*+({SPDX_NAME}(?:[ \t]++(?:AND|OR|WITH)[ \t]++{SPDX_NAME})*+)"


# What stands between words, by what it ends: upper-case letters, which no normalised text has.
SENTENCE_END, LINE_END = "S", "L"
OTHER = r"[^\p{L}\p{N}]"
#: A run between words that ends a sentence: with a sign before white space, or with a blank line.
ENDS_SENTENCE = rf"(?<!{OTHER})(?:[^\p{{L}}\p{{N}}.?;:]*+[.?;:][^\p{{L}}\p{{N}}\s]*+\s|[^\p{{L}}\p{{N}}\n]*+\n[^\p{{L}}\p{{N}}\n]*+\n){OTHER}*+"
#: Any other that holds a line break.
ENDS_LINE = rf"(?<!{OTHER})[^\p{{L}}\p{{N}}\n]*+\n{OTHER}*+"
#: Comment leaders that are words; all others are signs.
LEADER = r"(?m)^[ \t]*+(?:dnl|rem)(?=\s|$)"


def normalise(c: Column) -> Column:
    """Lower-case words with one character between them: ``SENTENCE_END``, ``LINE_END`` or a space."""
    c = F.regexp_replace(F.regexp_replace(F.lower(c), LEADER, ""), ENDS_SENTENCE, SENTENCE_END)
    c = F.regexp_replace(c, ENDS_LINE, LINE_END)
    return F.regexp_replace(c, OTHER + "++", " ")


def spdx_names(text: Column) -> Column:
    """Licences named in identifier lines, in text order, without exceptions that follow ``WITH``."""
    lines = F.regexp_extract_all(text, F.lit(SPDX_LINE), F.lit(1))
    names = F.transform(lines, lambda line: F.split(F.regexp_replace(line, r"[ \t]+WITH[ \t]+[\w.+-]+|[()]", ""), r"[ \t]+(?:AND|OR)[ \t]+"))
    return F.flatten(names)


def sentence_pattern(bodies) -> str:
    """Matches each of the normalised sentences, the longest first, between ends of sentences or lines."""
    gap = f"[ {LINE_END}{SENTENCE_END}]"  # they may hold signs such as in "free software:" or "v. 2.0"
    either = "|".join(gap.join(map(re.escape, b.split())) for b in sorted(bodies, key=len, reverse=True))
    edge = f"[{SENTENCE_END}{LINE_END}]"
    return f"(?:(?<={edge})|^ ?)(?:{either})(?= ?$|{edge})"


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sentences: dict[str, str] = SENTENCES,
    rules=RULES,
) -> DataFrame:
    """One row per input row: its id, ``sentence_ids``, ``licenses`` and ``unknown_sentences``.

    ``sentence_ids`` lists the known sentences in text order, ``licenses`` the
    licences whose rules they satisfy (each once, in rule order) and then those
    that SPDX identifier lines name, and
    ``unknown_sentences`` counts sentences, or what known ones leave of them,
    that speak of a licence but are not known. Other sentences may stand
    between those of a rule. Null and empty texts give empty lists; repeated
    rows are judged one by one; other input columns are ignored.
    """
    text = F.col(text_col)
    known = F.create_map(*[F.lit(x) for name, body in sentences.items() for x in (body, name)])
    pattern = F.lit(sentence_pattern(sentences.values()))
    body = lambda s: F.trim(F.translate(s, SENTENCE_END + LINE_END, "  "))
    none = F.array().cast("array<string>")
    out = docs.select(F.col(id_col), F.when(text.rlike("(?i)" + MARKERS), normalise(F.regexp_replace(text, SPDX_LINE, "\n\n"))).alias("_words"), F.coalesce(spdx_names(text), none).alias("_named"))
    ids = F.transform(F.regexp_extract_all("_words", pattern, F.lit(0)), lambda s: F.try_element_at(known, body(s)))
    others = F.split(F.regexp_replace("_words", pattern, F.lit(SENTENCE_END)), SENTENCE_END)
    out = out.select(
        id_col,
        "_named",
        F.coalesce(ids, none).alias("sentence_ids"),
        F.size(F.filter(F.coalesce(others, none), lambda s: s.rlike(MARKERS))).cast("long").alias("unknown_sentences"),
    )
    # Identifiers are joined as |a|b|c|; a rule that applies takes its part out.
    rest = F.concat(F.lit("|"), F.array_join("sentence_ids", "|"), F.lit("|"))

    def apply(state: Column, rule: Column) -> Column:
        hit = F.contains(state["rest"], rule["ids"])
        return F.when(
            hit,
            F.struct(
                F.replace(state["rest"], rule["ids"], F.lit("|")).alias("rest"),
                F.array_append(state["found"], rule["name"]).alias("found"),
            ),
        ).otherwise(state)

    rule_list = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("|" + "|".join(seq) + "|").alias("ids")) for name, seq in rules])
    start = F.struct(rest.alias("rest"), F.array().cast("array<string>").alias("found"))
    matched = F.aggregate(rule_list, start, apply, lambda s: F.array_distinct(s["found"]))
    licenses = F.when(F.size("sentence_ids") > 0, matched).otherwise(none)
    return out.select(id_col, "sentence_ids", F.array_union(licenses, "_named").alias("licenses"), "unknown_sentences")
