"""License notices in texts, by ordered signature rules in built-in functions.

A text is reduced to its words. Only texts that hold one of a few keywords are
looked at further, and there only the places where a rule can begin. At each
such place the first matching rule counts, by priority and then length; a
notice inside another one of the same or a higher priority is dropped.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The label of each phrase whose places are always reported.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# License families: label and the names they go by, as patterns over words in
# lower case. The first word of a name has to be plain but for one [choice].
FAMILIES = {
    "gpl": ["gnu general public licen[cs]e", "gnu gpl", "gpl"],
    "lgpl": ["gnu lesser general public licen[cs]e", "gnu library general public licen[cs]e", "gnu lgpl", "lgpl"],
    "agpl": ["gnu affero general public licen[cs]e", "affero general public licen[cs]e", "gnu agpl", "agpl"],
    "gfdl": ["gnu free documentation licen[cs]e", "gfdl"],
    "apache": ["apache licen[cs]e", "apache software licen[cs]e"],
    "mit": ["mit licen[cs]e", "expat licen[cs]e", "x11 licen[cs]e"],
    "bsd": ["bsd licen[cs]e", "bsd [234] clause(?: licen[cs]e)?", "[0234] clause bsd(?: licen[cs]e)?",
            "simplified bsd licen[cs]e", "modified bsd licen[cs]e", "new bsd licen[cs]e"],
    "isc": ["isc licen[cs]e"],
    "mpl": ["mozilla public licen[cs]e", "mpl"],
    "epl": ["eclipse public licen[cs]e"],
    "eupl": ["european union public licen[cs]e", "eupl"],
    "cddl": ["common development and distribution licen[cs]e", "cddl"],
    "cpl": ["common public licen[cs]e"],
    "artistic": ["artistic licen[cs]e", "perl artistic licen[cs]e"],
    "boost": ["boost software licen[cs]e"],
    "zlib": ["zlib licen[cs]e", "zlib libpng licen[cs]e"],
    "unlicense": ["unlicense"],
    "wtfpl": ["wtfpl", "do what the fuck you want to public licen[cs]e"],
    "postgresql": ["postgresql licen[cs]e"],
    "python": ["python software foundation licen[cs]e", "psf licen[cs]e"],
    "php": ["php licen[cs]e"],
    "ruby": ["ruby licen[cs]e"],
    "openssl": ["openssl licen[cs]e"],
    "ofl": ["sil open font licen[cs]e", "open font licen[cs]e"],
    "odbl": ["open database licen[cs]e", "odbl"],
    "ms-pl": ["microsoft public licen[cs]e"],
    "ms-rl": ["microsoft reciprocal licen[cs]e"],
    "upl": ["universal permissive licen[cs]e"],
    "cecill": ["cecill licen[cs]e", "cecill"],
    "cc-by-nc-sa": ["cc by nc sa", "creative commons attribution noncommercial sharealike"],
    "cc-by-nc-nd": ["cc by nc nd", "creative commons attribution noncommercial noderivatives"],
    "cc-by-nc": ["cc by nc", "creative commons attribution noncommercial"],
    "cc-by-sa": ["cc by sa", "creative commons attribution sharealike"],
    "cc-by-nd": ["cc by nd", "creative commons attribution noderivatives"],
    "cc-by": ["cc by", "creative commons attribution"],
    "cc0": ["cc0", "creative commons zero"],
}

# How notices are worded around a name, from the weakest to the strongest. Each
# wording applies to each name, which gives several hundred rules.
VERSION = r"(?: version| v)? [0-9]+(?: [0-9]+)?(?: or later| or any later version| only| international| unported)?"
GRANTS = ("licensed under", "released under", "distributed under", "available under", "published under")
WORDINGS = [
    ("{name}", 1),
    ("{name}" + VERSION, 2),
    *((grant + " (?:the )?(?:terms of (?:the )?)?{name}(?:" + VERSION + ")?", 3) for grant in GRANTS),
]
IDENTIFIER = ("spdx license identifier {label}(?: [0-9]+)*(?: or later| only)?", 4)
STRONGEST = 4
CONTEXT_WORDS = 24

# Short forms of names that have no word of their own for the version.
SHORT_FORMS = {
    "gpl": ["gplv[123](?: [0-9])?(?: or later| only)?", "gpl[23](?: [0-9])?"],
    "lgpl": ["lgplv[23](?: [0-9])?(?: or later| only)?", "lgpl[23](?: [0-9])?"],
    "agpl": ["agplv[13](?: [0-9])?(?: or later| only)?", "agpl[13](?: [0-9])?"],
    "mpl": ["mplv[12](?: [0-9])?", "mpl[12](?: [0-9])?"],
    "apache": ["apache(?: version| v)? 2(?: 0)?(?: licen[cs]e[d]?)", "apache 2 0", "apache v2(?: 0)?", "apache2 licen[cs]e", "asl 2 0"],
    "bsd": ["bsd[234](?: clause)?(?: licen[cs]e)"],
}
# Sentences by which a license's own text is known, from a word on that is rare
# enough to look at each of its places.
SENTENCES = {
    "mit": ["permission is hereby granted free of charge to any person obtaining a copy of this software",
            "above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted",
            "redistributions of source code must retain the above copyright notice",
            "redistributions in binary form must reproduce the above copyright notice",
            "neither the name of .{1,80} nor the names of its contributors may be used"],
    "isc": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
            "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted"],
    "gpl": ["program is free software you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e"],
    "lgpl": ["library is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public licen[cs]e"],
    "agpl": ["program is free software you can redistribute it and or modify it under the terms of the gnu affero general public licen[cs]e"],
    "gfdl": ["permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation licen[cs]e"],
    "apache": ["file except in compliance with the licen[cs]e",
               "unless required by applicable law or agreed to in writing software distributed under the licen[cs]e is distributed on an .?as is.? basis"],
    "mpl": ["source code form is subject to the terms of the mozilla public licen[cs]e"],
    "epl": ["accompanying materials are made available under the terms of the eclipse public licen[cs]e"],
    "cddl": ["contents of this file are subject to the terms of the common development and distribution licen[cs]e"],
    "boost": ["permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"],
    "zlib": ["software is provided .?as is.? without any express or implied warranty in no event will the authors be held liable",
             "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"],
    "unlicense": ["unencumbered software released into the public domain"],
    "wtfpl": ["everyone is permitted to copy and distribute verbatim or modified copies of this licen[cs]e document"],
    "postgresql": ["permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement"],
    "ofl": ["font software is licensed under the sil open font licen[cs]e"],
    "artistic": ["intent of this document is to state the conditions under which a package may be copied"],
    "cc0": ["person who associated a work with this deed has dedicated the work to the public domain"],
}
# Every rule's notice holds one of these.
KEYWORDS = (r"licen[cs]e|\b(?:cc by|cc0|a?gpl|lgpl|gfdl|mpl|eupl|cddl|wtfpl|odbl|cecill|bsd [234]|clause bsd|creative commons"
            r"|(?:[al]?gpl|mpl)v?[123]|apache v?2|asl 2|permission (?:is|to use)|redistributions?|above copyright notice"
            r"|neither the name|altered source versions|software is provided as is|unencumbered software"
            r"|intent of this document|dedicated the work)\b")
# The plain first word of a rule, with one choice of characters at most.
FIRST_WORD = re.compile(r"(\w*)(?:\[(\w+)\])?(\w*)")
# Text between words: ASCII characters that are neither letters nor digits.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Rule:
    label: str
    priority: int
    pattern: str


def rules_by_first_word() -> dict[str, list[Rule]]:
    """All rules, under the word that their notices begin with."""
    found = defaultdict(list)
    for label, names in FAMILIES.items():
        texts = [(wording.format(name=name), priority) for name in names for wording, priority in WORDINGS]
        texts += [(form, 2) for form in SHORT_FORMS.get(label, [])] + [(words, 3) for words in SENTENCES.get(label, [])]
        texts += [(f"{grant} (?:the )?(?:terms of (?:the )?)?{form}", 3) for form in SHORT_FORMS.get(label, []) for grant in GRANTS]
        texts.append((IDENTIFIER[0].format(label=label.replace("-", " ")), IDENTIFIER[1]))
        for pattern, priority in texts:
            before, choice, after = FIRST_WORD.match(pattern).groups()
            for letter in choice or [""]:
                found[before + letter + after].append(Rule(label, priority, rf"^(?:{pattern})(?= |\z)"))
    return dict(found)


def _count_words(text: Column) -> Column:
    """Words in a text whose words are separated by single spaces."""
    return F.when(text == "", 0).otherwise(F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1)


def find_licenses(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the license notices of every whole text.

    n_words counts the words: runs of letters, digits and non-ASCII characters.
    `phrases` lists every place of a phrase in PHRASES as (start, label), and
    `notices` what is left of the rules' matches as (start, end, priority,
    label); places count words from 0, `end` is exclusive. Both are in order of
    their start. NULL and texts without words have 0 words and no notices.
    Every row stays; columns named as the added ones are replaced.
    """
    # Lower case changes no word's borders and no letter of a license name
    # other than A-Z.
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), BETWEEN, " "))
    rows = documents.drop("n_words", "phrases", "notices").select(F.struct("*").alias("row"), plain.alias("plain"))
    rows = rows.withColumns({
        "n_words": _count_words(F.col("plain")).cast("bigint"),
        "words": F.when(F.col("plain").rlike(KEYWORDS), F.split("plain", " "))}).drop("plain")

    rules = rules_by_first_word()
    table = F.create_map(*(part for word, own in sorted(rules.items()) for part in (
        F.lit(word), F.array(*(F.struct(F.lit(r.priority).alias("priority"), F.lit(r.label).alias("label"),
                                        F.lit(r.pattern).alias("pattern")) for r in own)))))
    starting = F.transform("words", lambda w, i: F.when(w.isin(*rules), i))
    rows = rows.withColumn("starts", F.filter(starting, F.isnotnull))
    places = F.transform("starts", lambda i: F.struct(
        i.alias("start"), F.get("words", i).alias("word"),
        F.array_join(F.slice("words", i + 1, CONTEXT_WORDS), " ").alias("context")))
    rows = rows.withColumn("places", places).drop("words", "starts")

    phrase = F.transform("places", lambda p: F.struct(
        p["start"].alias("start"),
        F.coalesce(*(F.when(p["context"].rlike(rf"^{words}( |\z)"), label) for words, label in PHRASES.items())).alias("label")))

    def best(place: Column) -> Column:
        """The rule that counts at a place, NULL if none matches."""
        matches = F.transform(table[place["word"]], lambda rule: F.struct(
            rule["priority"].alias("priority"),
            _count_words(F.call_function("regexp_extract", place["context"], rule["pattern"], F.lit(0))).alias("length"),
            rule["label"].alias("label")))
        return F.array_max(F.filter(matches, lambda m: m["length"] > 0))

    found = F.transform("places", lambda p: F.struct(p["start"].alias("start"), best(p).alias("rule")))
    notice = F.transform(F.filter(found, lambda n: n["rule"].isNotNull()), lambda n: F.struct(
        n["start"].alias("start"), (n["start"] + n["rule"]["length"]).alias("end"),
        n["rule"]["priority"].alias("priority"), n["rule"]["label"].alias("label")))
    rows = rows.withColumns({"phrases": F.filter(phrase, lambda p: p["label"].isNotNull()), "all": notice})

    def inside(one: Column, number: Column) -> Column:
        """Whether an earlier notice holds this one. Notices are shorter than
        CONTEXT_WORDS and start at different words, so only that many can."""
        before = F.slice("all", F.greatest(number - CONTEXT_WORDS, F.lit(0)) + 1, F.least(number, F.lit(CONTEXT_WORDS)))
        return F.exists(before, lambda other: (other["end"] >= one["end"]) & (other["priority"] >= one["priority"]))

    kept = F.filter("all", lambda one, number: ~inside(one, number))
    rows = rows.withColumn("notices", kept).drop("places", "all")
    rows = rows.withColumns({name: F.coalesce(name, F.array().cast(rows.schema[name].dataType)) for name in ("phrases", "notices")})
    return rows.select("row.*", "n_words", "phrases", "notices")
