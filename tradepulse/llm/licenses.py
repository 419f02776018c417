"""Licences that texts state, recognised from sequences of known licence sentences."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepulse.llm.corpus import documents, let

# Families of licences that come in numbered versions: their names, and the versions known.
GNU_FAMILIES = {
    "Gpl": (["gnu general public license", "gnu gpl", "gpl"], ["2", "3"]),
    "Lgpl": (["gnu lesser general public license", "gnu lgpl", "lgpl"], ["2.1", "3"]),
    "Agpl": (["gnu affero general public license", "gnu agpl", "agpl"], ["3"]),
}
# What the parts of a Creative Commons licence are called.
CREATIVE_COMMONS = {
    "by": "attribution", "by-sa": "attribution-sharealike", "by-nd": "attribution-noderivatives", "by-nc": "attribution-noncommercial",
    "by-nc-sa": "attribution-noncommercial-sharealike", "by-nc-nd": "attribution-noncommercial-noderivatives",
}


def _version_names(names: list[str], version: str) -> list[str]:
    """The ways to write a name with a version: "gpl version 3", "gpl v3.0", "gplv3", "gpl-3.0"."""
    numbers = [version] if "." in version else [version, f"{version}.0"]
    return [name + mark + number for name in names for number in numbers for mark in (" version ", " v", " ", "v", "-")]


# Names of licences, as they follow "licensed under the": identifier -> names.
NAMES = {
    "ApacheLic2": ["apache license version 2.0", "apache license v2.0", "apache license 2.0", "apache 2.0 license", "apache-2.0 license", "apache-2.0", "apache 2.0"],
    "MitLic": ["mit license", "mit"],
    "Mpl2Lic": _version_names(["mozilla public license", "mpl"], "2.0"),
    **{
        f"{family}{version}{later}": [name + end for name in _version_names(names, version) for end in ends]
        for family, (names, versions) in GNU_FAMILIES.items() for version in versions
        for later, ends in (("Lic", [""]), ("Later", [" or later", " or any later version", " or at your option any later version"]))
    },
    **{
        f"Cc-{parts}": [f"cc {parts} 4.0", f"cc-{parts}-4.0", *(f"creative commons {name} 4.0{end} license" for end in ("", " international"))]
        for parts, name in CREATIVE_COMMONS.items()
    },
}

# Other known sentences: identifier -> the sentence as `known_sentences` normalises it. <name> stands for
# up to eight words, which may hold full stops.
SENTENCES = {
    "ApacheUse": ["you may not use this file except in compliance with the license"],
    "ApacheCopy": [
        "you may obtain a copy of the license at",
        "you may obtain a copy of the license at http://www.apache.org/licenses/license-2.0",
    ],
    "MitLic": ["mit license", "the mit license mit"],
    "MitGrant": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation "
        "the rights to use copy modify merge publish distribute sublicense and/or sell copies of the software and to "
        "permit persons to whom the software is furnished to do so subject to the following conditions",
    ],
    "MitNotice": [
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the software",
    ],
    "GplFree": [
        "you can redistribute it and/or modify it under the terms of the gnu general public "
        "license as published by the free software foundation either version 3 of the license or at your option any later "
        "version",
    ],
    "Gpl2Free": [
        "you can redistribute it and/or modify it under the terms of the gnu general public "
        "license as published by the free software foundation either version 2 of the license or at your option any later "
        "version",
    ],
    "BsdGrant": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met",
    ],
    "BsdSource": [
        "redistributions of source code must retain the above copyright notice this list of conditions and the following "
        "disclaimer",
    ],
    "BsdBinary": [
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution",
    ],
    "BsdEndorse": [
        "neither the name of <name> nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission",
    ],
    "Mpl2": [
        "this source code form is subject to the terms of the mozilla public license v 2.0",
    ],
    "Unlicense": ["this is free and unencumbered software released into the public domain"],
    "IscGrant": [
        "permission to use copy modify and/or distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies",
    ],
}

# Rules, tried in this order: licence -> a sequence of sentence identifiers. Identifiers that a
# rule used are not seen by later rules.
RULES = [
    ("Apache-2.0", ["ApacheLic2", "ApacheUse", "ApacheCopy"]),
    ("Apache-2.0", ["ApacheLic2"]),
    ("MIT", ["MitLic", "MitGrant", "MitNotice"]),
    ("MIT", ["MitGrant", "MitNotice"]),
    ("MIT", ["MitLic"]),
    ("GPL-3.0-or-later", ["GplFree"]),
    ("GPL-2.0-or-later", ["Gpl2Free"]),
    *(
        (f"{family.upper()}-{version if '.' in version else version + '.0'}{end}", [f"{family}{version}{later}"])
        for family, (_, versions) in GNU_FAMILIES.items() for version in reversed(versions) for later, end in (("Later", "-or-later"), ("Lic", ""))
    ),
    ("BSD-3-Clause", ["BsdGrant", "BsdSource", "BsdBinary", "BsdEndorse"]),
    ("BSD-2-Clause", ["BsdGrant", "BsdSource", "BsdBinary"]),
    *((f"CC-{parts.upper()}-4.0", [f"Cc-{parts}"]) for parts in CREATIVE_COMMONS),
    ("MPL-2.0", ["Mpl2"]),
    ("MPL-2.0", ["Mpl2Lic"]),
    ("Unlicense", ["Unlicense"]),
    ("ISC", ["IscGrant"]),
]

# Every known sentence holds one of these; a text without them states no known licence.
STEMS = r"licen[cs]e|copyright|permission|redistribut|unencumbered|gpl|apache|mozilla|mpl|under\s+(?:an?\s+|the\s+)?(?:terms\s+of\s+the\s+)?(?:mit|cc|creative)"

# "This project is licensed under the terms of the", and what may follow the licence's name.
_BEFORE_NAME = (
    "(?:(?:this|the) [a-z-]+ is )?(?:licensed|released|distributed|published|provided|(?:made )?available) under (?:an? |the )?(?:terms of (?:the )?)?"
)
_AFTER_NAME = "(?: the license)?"
_TAG = r"(?i)SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+() \t-]+)"


def _pattern(text: str) -> str:
    return re.escape(text).replace("\\ ", " ").replace("<name>", r"\S+(?:\s+\S+){0,7}?")


def _longest_first(known: dict[str, list[str]]) -> str:
    return "|".join(_pattern(text) for text in sorted((t for texts in known.values() for t in texts), key=len, reverse=True))


# A known sentence, the longest at its place, between two ends of sentences or lines.
_KNOWN = f"{_longest_first(SENTENCES)}|{_BEFORE_NAME}(?:{_longest_first(NAMES)}){_AFTER_NAME}".replace(" ", r"[ \n]+")
_STATED = rf"(?:^|(?<=[\u0001\n])) *({_KNOWN})(?= *(?:$|[\u0001\n]))"


def known_sentences(text: Column) -> Column:
    """The known sentences of a text in order, as lower-case words with "license" for "licence".

    Comment marks at line starts, quotation marks, brackets and commas go, and so do lines that
    begin with a copyright statement. A sentence ends at . ! ? ; or : before white space and at
    a blank line. It may also begin or end at any other line break, as a licence line often has
    no full stop before it, or run across line breaks, as notices are often wrapped.
    """
    plain = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    bare = F.regexp_replace(plain, r"(?m)^[ \t]*(?://+|#+|/?\*+/?|--+|;+)[ \t]*", "")
    ended = F.regexp_replace(bare, r"(?m)[.!?;:]+(?=\s|$)|^\s*$|^(?:copyright|\(c\)|©).*$", "\u0001")
    words = F.regexp_replace(ended, r"[^\p{L}\p{N}./:\u0001\n-]+", " ")
    return F.transform(F.regexp_extract_all(words, F.lit(_STATED), F.lit(1)), lambda x: F.regexp_replace(x, r"[ \n]+", " "))


def _identifier(sentence: Column) -> Column:
    """The identifier of a known sentence."""
    fixed = {text: name for name, texts in SENTENCES.items() for text in texts if "<name>" not in text}
    named = {f"under {text}": name for name, texts in NAMES.items() for text in texts}
    known = F.create_map(*(F.lit(x) for pair in (fixed | named).items() for x in pair))
    bare = F.regexp_replace(sentence, f"^{_BEFORE_NAME}(.*?){_AFTER_NAME}$", "under $1")
    found = F.coalesce(F.element_at(known, sentence), F.element_at(known, bare))
    for name, texts in SENTENCES.items():
        for text in texts:
            if "<name>" in text:
                found = F.coalesce(found, F.when(sentence.rlike(f"^{_pattern(text)}$"), F.lit(name)))
    return found


def tagged_licenses(text: Column) -> Column:
    """The licences that SPDX tags in a text name, without exceptions to them."""
    named = F.array_join(F.regexp_extract_all(text, F.lit(_TAG), F.lit(1)), " AND ")
    names = F.split(F.regexp_replace(named, r"\bWITH\s+\S+|\b(?:AND|OR)\b|[()]", " "), r"\s+")
    return F.array_distinct(F.filter(names, lambda x: x != ""))


def _match_rules(found: Column) -> Column:
    """Licences of an identifier sequence, and the identifiers that no rule used."""
    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(f" {'  '.join(ids)} ").alias("ids")) for name, ids in RULES))

    def apply(state: Column, rule: Column) -> Column:
        hit = F.contains(state["left"], rule["ids"])
        return F.struct(
            F.when(hit, F.replace(state["left"], rule["ids"], F.lit("|"))).otherwise(state["left"]).alias("left"),
            F.when(hit, F.array_union(state["licenses"], F.array(rule["name"]))).otherwise(state["licenses"]).alias("licenses"),
        )

    # Each identifier has a space on either side, so that it only matches as a whole.
    sequence = F.array_join(F.transform(found, lambda x: F.concat(F.lit(" "), x, F.lit(" "))), "")
    return F.aggregate(rules, F.struct(sequence.alias("left"), F.array().cast("array<string>").alias("licenses")), apply)


def find_licenses(docs: DataFrame) -> DataFrame:
    """The licences that each document states.

    Known licence sentences are searched for in the normalised text, and the identifiers found are
    matched, in text order, against the ordered rules. Licences that SPDX tags name come on top. The
    table of sentences is part of the code, so each row is judged where it is read: nothing is shuffled.

    Null or empty text states none. Rows are independent, so repeated ones get equal results.
    Returns doc_id, licenses (distinct, in rule order, then from tags), sentence_ids (in text order), and
    unexplained_ids, licence sentences that no rule accounts for.
    """
    ids = F.transform(known_sentences(F.col("text")), _identifier)
    none = F.array().cast("array<string>")
    tags = F.when(F.contains(F.lower("text"), F.lit("spdx-license-identifier")), tagged_licenses(F.col("text"))).otherwise(none)
    found = docs.select(
        "doc_id", F.when(F.lower("text").rlike(STEMS), ids).otherwise(none).alias("sentence_ids"), tags.alias("tags")
    )
    judged = found.withColumn("match", F.when(F.size("sentence_ids") > 0, _match_rules(F.col("sentence_ids"))))
    left = F.filter(F.split(F.translate("match.left", "|", " "), " +"), lambda x: x != "")
    return judged.select(
        "doc_id", F.array_union(F.coalesce("match.licenses", none), "tags").alias("licenses"), "sentence_ids", F.coalesce(left, none).alias("unexplained_ids")
    )


def find_licenses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences stated by every document."""
    return find_licenses(documents(spark, tables_dir))
