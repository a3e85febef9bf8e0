"""Find licence statements by ordered signature rules.

A text is read as lower-case words with single spaces.  Each rule has a cue, a keyword, a
pattern over the words, a priority and a confidence.  Only texts with a cue, such as
"licen" or "under", are searched, and in them only rules whose keyword occurs.  Where detections
overlap, one that lies inside another is dropped, and of two with equal ends the rule
with the smaller priority number stays.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersync.llm.licence_notices import LEAD, NOTICES
from rostersync.llm.mixing import count_matches

# Licence families: label, keyword, name in running text, and its versions (words only).
FAMILIES = [
    ("apache", "apache", "apache(?: software)?(?: licen[cs]e)?", ["1", "1 1", "2"]),
    ("gpl", "gpl", "(?:gnu )?gpl", ["1", "2", "3"]),
    ("gpl", "general public", "(?:gnu )?general public licen[cs]e", ["1", "2", "3"]),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", ["2", "2 1", "3"]),
    ("lgpl", "lesser general", "(?:gnu )?lesser general public licen[cs]e", ["2 1", "3"]),
    ("lgpl", "library general", "(?:gnu )?library general public licen[cs]e", ["2"]),
    ("agpl", "agpl", "(?:gnu )?agpl", ["3"]),
    ("agpl", "affero", "(?:gnu )?affero general public licen[cs]e", ["3"]),
    ("mpl", "mpl", "mpl", ["1 1", "2"]),
    ("mpl", "mozilla public", "mozilla public licen[cs]e", ["1 1", "2"]),
    ("epl", "epl", "epl", ["1", "2"]),
    ("epl", "eclipse public", "eclipse public licen[cs]e", ["1", "2"]),
    ("cddl", "cddl", "cddl", ["1", "1 1"]),
    ("artistic", "artistic", "artistic(?: licen[cs]e)?", ["1", "2"]),
    ("boost", "boost", "boost(?: software)?(?: licen[cs]e)?", ["1"]),
    ("ofl", "open font", "(?:sil )?open font licen[cs]e", ["1 1"]),
]

# Families named without a version: label, keyword, name.  Names that are common words need "licence".
UNVERSIONED = [
    ("apache", "apache", "apache(?: software)? licen[cs]e"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("gpl", "general public", "(?:gnu )?general public licen[cs]e"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("lgpl", "general public", "(?:gnu )?(?:lesser|library) general public licen[cs]e"),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("agpl", "affero", "(?:gnu )?affero general public licen[cs]e"),
    ("mpl", "mpl", "mpl"),
    ("mpl", "mozilla public", "mozilla public licen[cs]e"),
    ("epl", "epl", "epl"),
    ("epl", "eclipse public", "eclipse public licen[cs]e"),
    ("cddl", "cddl", "cddl"),
    ("artistic", "artistic", "artistic licen[cs]e"),
    ("boost", "boost", "boost(?: software)? licen[cs]e"),
    ("ofl", "open font", "(?:sil )?open font licen[cs]e"),
    ("bsd", "bsd", "bsd(?: style)?"),
]

# Licences named in one way whatever the version: label, keyword, name.
NAMES = [
    ("mit", "mit", "mit(?: x11)?"),
    ("mit", "expat", "expat"),
    ("bsd-0", "bsd", "(?:0|zero) clause bsd"),
    ("bsd-2", "bsd", "(?:2|two) clause bsd|(?:simplified|freebsd) bsd|bsd 2(?: clause)?"),
    ("bsd-3", "bsd", "(?:3|three) clause bsd|(?:new|revised|modified) bsd|bsd 3(?: clause)?"),
    ("bsd-4", "bsd", "(?:4|four) clause bsd|original bsd|bsd 4(?: clause)?"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("odbl-1", "open database", "open database licen[cs]e"),
    ("psf-2", "python software", "python software foundation"),
    ("cc0-1", "cc0", "cc0(?: 1 0)?"),
    ("cc-by", "cc by", "cc by(?: [1-4] [0-5])?"),
    ("cc-by-sa", "cc by sa", "cc by sa(?: [1-4] [0-5])?"),
    ("cc-by-nd", "cc by nd", "cc by nd(?: [1-4] [0-5])?"),
    ("cc-by-nc", "cc by nc", "cc by nc(?: [1-4] [0-5])?"),
    ("cc-by-nc-sa", "cc by nc sa", "cc by nc sa(?: [1-4] [0-5])?"),
    ("cc-by-nc-nd", "cc by nc nd", "cc by nc nd(?: [1-4] [0-5])?"),
    ("cc-by", "creative commons", "creative commons attribution(?: [1-4] [0-5])?"),
    ("cc-by-sa", "creative commons", "creative commons attribution share ?alike(?: [1-4] [0-5])?"),
    ("cc-by-nc", "creative commons", "creative commons attribution non ?commercial(?: [1-4] [0-5])?"),
]

# How texts refer to a licence by name, surest first: cue (part of a word that is always there),
# pattern, confidence.
STATEMENTS = [
    ("licen", "spdx licen[cs]e identifier (?:{})", 1.0),
    ("under", "(?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms of (?:the )?)?(?:{})(?: licen[cs]e)?", 0.95),
    ("under", "under (?:the )?(?:terms (?:and conditions )?of (?:the )?)?(?:{})(?: licen[cs]e)?", 0.9),
    ("subject", "subject to (?:the )?(?:terms of (?:the )?)?(?:{})(?: licen[cs]e)?", 0.85),
    ("licen", "licen[cs]e:? (?:{})", 0.8),
    ("licen", "(?:the )?(?:{}) licen[cs]e", 0.7),
]

# A licence's full name, or "gpl" with a version, says enough without such a sentence: pattern, confidence.
MENTION = ("(?:the )?(?:{})", 0.6)

# Passages of the licences themselves: label, keyword and cue, pattern, confidence.
PASSAGES = [
    ("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction", 0.95),
    ("boost-1", "permission", "permission is hereby granted free of charge to any person or organi[sz]ation obtaining a copy of the software", 0.95),
    ("isc", "permission", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice", 0.95),
    ("bsd-3", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted(?: [^ ]+){1,150}? neither the names?(?: [^ ]+){1,20}? may be used to endorse or promote products", 0.95),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted", 0.9),
    ("zlib", "altered source", "altered source versions must be plainly marked as such", 0.9),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain", 0.95),
]

# Statements that name no licence by a version: label, keyword and cue, pattern, confidence.
OTHER_RULES = [
    ("all-rights-reserved", "reserved", "all rights reserved", 0.9),
    ("public-domain", "domain", "(?:in|into|to) the public domain", 0.8),
    ("proprietary", "proprietary", "proprietary and confidential", 0.9),
    ("permissive-grant", "permission", "permission is hereby granted free of charge to any person obtaining a copy", 0.95),
    ("no-warranty", "warrant", "provided as is without warranty of any kind", 0.5),
    ("copyright", "copyright", "copyright (?:c )?(?:19|20)[0-9][0-9]", 0.4),
]

_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def signature_rules(phrases: dict[str, str]) -> list[dict]:
    """All rules in order of priority; ``phrases`` (words to label) come first, as exact words."""
    names, mentions = [*NAMES], []
    for family, keyword, name, versions in FAMILIES:
        for v in versions:
            number = v if " " in v else f"{v}(?: 0)?"
            label = f"{family}-{v.replace(' ', '.')}"
            notice = "(?: as published by the free software foundation)?(?: either)?"
            forms = "{0}%s(?: version| v|v)? ?%s(?: of the licen[cs]e)?|version %s of (?:the )?{0}" % (notice, number, number)
            names.append((label, keyword, forms.format(name)))
            full = name.replace("(?: licen[cs]e)?", " licen[cs]e")
            if "licen" in full or "gpl" in keyword:
                mentions.append((label, keyword, forms.format(full)))
    mentions += [n for n in UNVERSIONED if "licen" in n[2]]
    rules = [(max(words.split(), key=len), label, words, words, 0.9) for words, label in phrases.items()]
    rules += [(cue, label, keyword, pattern.replace("{lead}", LEAD), sure) for label, cue, keyword, pattern, sure in NOTICES]
    for cue, pattern, sure in STATEMENTS:
        rules += [(cue, label, keyword, pattern.format(name), sure) for label, keyword, name in names]
    rules += [(keyword, label, keyword, pattern, sure) for label, keyword, pattern, sure in PASSAGES + OTHER_RULES]
    for cue, pattern, sure in STATEMENTS:
        rules += [(cue, label, keyword, pattern.format(name), sure) for label, keyword, name in UNVERSIONED]
    rules += [("gpl" if "gpl" in keyword else "licen", label, keyword, MENTION[0].format(name), MENTION[1])
              for label, keyword, name in mentions]
    return [{"priority": i, "label": label, "cue": cue, "keyword": keyword, "pattern": f"(?<= )(?:{pattern})(?= )",
             "sure": sure, "phrase": i < len(phrases)}
            for i, (cue, label, keyword, pattern, sure) in enumerate(rules)]


def has_cue(lower_text: Column, rules: list[dict]) -> Column:
    """Whether a text in lower case has the cue of some rule."""
    cues = {r["cue"] for r in rules}
    fewest = sorted(c for c in cues if not any(o != c and o in c for o in cues))
    return reduce(Column.__or__, (F.contains(lower_text, F.lit(c)) for c in fewest))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def scan_licences(docs: DataFrame, phrases: dict[str, str], text: str = "text") -> DataFrame:
    """``docs`` with the licence statements of each text.

    ``n_words`` counts the words; ``phrase_hits`` lists every place of the given phrases and
    ``licences`` the detections that stay, both as (start, end, label, sure) with word
    positions from 0.  A null or empty text has none.  Repeated rows are judged alike, and
    an empty table gives an empty result.
    """
    listed = signature_rules(phrases)
    rules = F.from_json(F.lit(json.dumps(listed)), (
        "array<struct<priority:int,label:string,keyword:string,pattern:string,sure:double,phrase:boolean>>"))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    words = F.concat(F.lit(" "), F.btrim(F.regexp_replace(F.translate(F.col(text), upper, lower), _BREAKS, " ")), F.lit(" "))

    def places(rule: Column) -> Column:
        """Every match of a rule, its start found by counting the spaces before it."""
        gaps = F.split(F.col("__words"), rule["pattern"], -1)
        found = F.regexp_extract_all(F.col("__words"), rule["pattern"], F.lit(0))
        kind = "array<struct<start:int,end:int,priority:int,label:string,sure:double,phrase:boolean>>"

        def step(s: Column, pair: Column) -> Column:
            start = s["at"] + _spaces(pair["gap"])
            end = start + _spaces(pair["match"])
            hit = F.struct((start - 1).alias("start"), end.alias("end"), rule["priority"].alias("priority"),
                           rule["label"].alias("label"), rule["sure"].alias("sure"), rule["phrase"].alias("phrase"))
            return F.struct(end.alias("at"), F.concat(s["hits"], F.array(hit)).alias("hits"))

        pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found,
                           lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
        return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("hits")),
                           step, lambda s: s["hits"])

    present = F.filter(rules, lambda r: F.contains(F.col("__words"), r["keyword"]) & F.rlike(F.col("__words"), r["pattern"]))
    hits = F.when(F.col("__words").isNotNull(), F.flatten(F.transform(present, places)))

    # In order of start, longest first, a detection lies in an earlier one if it ends no later.
    outer_first = F.array_sort(F.transform("__hits", lambda h: F.struct(
        h["start"].alias("start"), (-h["end"]).alias("back"), h["priority"].alias("priority"),
        h["label"].alias("label"), h["sure"].alias("sure"))))
    kind = "array<struct<start:int,end:int,label:string,sure:double>>"

    def suppress(s: Column, h: Column) -> Column:
        kept = F.struct(h["start"].alias("start"), (-h["back"]).alias("end"), h["label"].alias("label"), h["sure"].alias("sure"))
        return F.when(-h["back"] <= s["reach"], s).otherwise(
            F.struct((-h["back"]).alias("reach"), F.concat(s["kept"], F.array(kept)).alias("kept")))

    start = F.struct(F.lit(0).alias("reach"), F.array().cast(kind).alias("kept"))
    return (
        docs.withColumn("n_words", count_matches(F.col(text), r"[0-9A-Za-z\x{80}-\x{10FFFF}]++"))
        .withColumn("__lower", F.lower(text))
        .withColumn("__words", F.when(has_cue(F.col("__lower"), listed), words))
        .withColumn("__hits", F.coalesce(hits, F.array()))
        .withColumn("licences", F.aggregate(outer_first, start, suppress, lambda s: s["kept"]))
        .withColumn("phrase_hits", F.transform(F.filter("__hits", lambda h: h["phrase"]), lambda h: F.struct(
            h["start"].alias("start"), h["end"].alias("end"), h["label"].alias("label"), h["sure"].alias("sure"))))
        .drop("__lower", "__words", "__hits")
    )
