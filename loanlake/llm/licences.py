"""Find licence notices in texts with SQL functions only.

Texts are read as runs of five words. Two neighbouring runs form a window, and windows overlap
by one run. For each of eight orders of all hashes, a window is known by its least run. A text
window that agrees with a window of a notice in any order retrieves that notice, which is then
compared run by run with the text around the window.

Notices of related licences have most of their runs in common. The phrases that tell them apart,
such as a version, are marked in the notice, and the text must hold a run with each of them.

Short forms, such as an SPDX tag or "under the MIT license", are found as a lead and a name.

A notice of a single run lies in two text windows and is the least of neither with probability
1/3, so that all eight orders miss it once in 6,500 cases; longer notices have more windows.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.llm.storage import small_table

#: Share of a notice's word runs that the text must hold.
CONTAINMENT = 0.8

GNU = [("GPL-2.0", "GNU General", "2", "June 1991"), ("GPL-3.0", "GNU General", "3", "29 June 2007"),
       ("LGPL-2.1", "GNU Lesser General", "2.1", "February 1999"), ("LGPL-3.0", "GNU Lesser General", "3", "29 June 2007"),
       ("AGPL-3.0", "GNU Affero General", "3", "19 November 2007")]
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

#: Notices by SPDX identifier: as their licences ask to have them written, and sentences that only
#: this licence has. Braces mark phrases of up to five words that the text must hold.
NOTICES = [
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/{licenses/LICENSE-2.0}"),
    ("Apache-2.0", "Apache License {Version 2.0}, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, "
                   "REPRODUCTION, AND DISTRIBUTION"),
    ("BSD-2-Clause", "in the documentation and/or other materials provided with the {distribution. THIS SOFTWARE IS} PROVIDED BY THE"),
    ("BSD-3-Clause", "nor the names of its contributors may be used to endorse or promote products derived from this software "
                     "without specific prior written permission"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any {person or organization} obtaining a copy of the software and "
                "accompanying documentation covered by this license"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "Creative Commons Legal Code {CC0 1.0} Universal"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the {Eclipse Public License 2.0}"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is {hereby granted, "
            "provided that} the above copyright notice and this permission notice appear in all copies"),
    ("MIT", "Permission is hereby granted, free of charge, to any {person obtaining} a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public {License, v. 2.0}"),
    ("MPL-2.0", "Mozilla Public License {Version 2.0} 1. Definitions"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable "
             "for any damages arising from the use of this software"),
    *[(licence, f"redistribute it and/or modify it under the terms {{of the {name}}} Public License as published by the Free "
                f"Software Foundation, {{either version {version} of}} the License") for licence, name, version, _ in GNU],
    *[(licence, f"redistribute it and/or modify it under the terms {{of the {name}}} Public License, {{version {version}, as}} "
                "published by the Free Software Foundation") for licence, name, version, _ in GNU],
    *[(licence, f"{{{name}}} Public License {{Version {version}, {date}}}") for licence, name, version, date in GNU],
    *[(f"CC-{short}-4.0", f"Creative Commons {{{name} 4.0}} International Public License") for short, name in CREATIVE_COMMONS.items()],
]


def versioned(name: str, version: str) -> str:
    """Pattern of a name with a version, such as "gplv3", "gpl 3 0" or "version 3 of the gpl"."""
    return rf"(?:(?:{name})(?: version| v)? ?v?{version}|version {version} of the (?:{name}))"


PUBLIC = "general public licen[sc]e"
#: How texts name the licences, in lower case and without punctuation.
NAMES = {
    "0BSD": "(?:0bsd|bsd zero clause)", "ISC": "isc", "MIT": "(?:mit|expat)", "Unlicense": "unlicense", "Zlib": "zlib",
    "Apache-2.0": versioned("apache(?: software)?(?: licen[sc]e)?|asl", "2(?: 0)?"),
    "BSD-2-Clause": "(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd|freebsd)",
    "BSD-3-Clause": "(?:bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd)",
    "BSL-1.0": "(?:bsl 1 0|boost software licen[sc]e(?: version)?(?: 1 0)?)",
    "CC0-1.0": "(?:creative commons )?(?:cc0|cc zero)(?: 1 0)?(?: universal)?",
    "EPL-2.0": versioned("epl|eclipse public licen[sc]e", "2(?: 0)?"),
    "MPL-2.0": versioned("mpl|mozilla public licen[sc]e(?: mpl)?", "2(?: 0)?"),
    "GPL-2.0": versioned(f"(?:gnu )?(?:gpl|{PUBLIC})(?: gpl)?", "2(?: 0)?"),
    "GPL-3.0": versioned(f"(?:gnu )?(?:gpl|{PUBLIC})(?: gpl)?", "3(?: 0)?"),
    "LGPL-2.1": versioned(f"(?:gnu )?(?:lgpl|lesser {PUBLIC})(?: lgpl)?", "2 1"),
    "LGPL-3.0": versioned(f"(?:gnu )?(?:lgpl|lesser {PUBLIC})(?: lgpl)?", "3(?: 0)?"),
    "AGPL-3.0": versioned(f"(?:gnu )?(?:agpl|affero {PUBLIC})(?: agpl)?", "3(?: 0)?"),
    **{f"CC-{short}-{version}": rf"(?:cc {short.lower().replace('-', ' ')}|creative commons {name.lower().replace('-', ' ')}) "
                                + version.replace(".", " ")
       for short, name in CREATIVE_COMMONS.items() for version in ("3.0", "4.0")},
}
#: A name ends with a whole word, and a version is not followed by another of its numbers.
NAME_END = r"(?![^ ]| \d(?: |$))"
ANY_NAME = f"(?:{'|'.join(NAMES.values())}){NAME_END}"
LEAD = (r"(?<![^ ])(?:(?:licen[sc]ed|released|distributed|available|published|provided|covered|shared|offered) under(?: an?| the)?"
        r"(?: terms of)?(?: the)?|spdx licen[sc]e identifier|licen[sc]e(?: is)?(?: the)?) ")
#: Names joined by "or" or "and" share a lead.
BEFORE = rf"{LEAD}(?:{ANY_NAME}(?: only| or later)?(?: licen[sc]es?)? (?:or|and) (?:the )?)*"
#: Each mask gives one order of the hashes: by their value after an exclusive or.
MASKS = [0x0F1E2D3C4B5A6978, 0x1B873593CC9E2D51, 0x2545F4914F6CDD1D, 0x369DEA0F31A53F85,
         -0x0F1E2D3C4B5A6978, -0x1B873593CC9E2D51, -0x2545F4914F6CDD1D, -0x369DEA0F31A53F85]


def words_of(text: str) -> Column:
    """The words in lower case and without punctuation, one space apart."""
    return F.trim(F.regexp_replace(F.lower(F.col(text).cast("string")), r"[^\p{L}\p{N}]+", " "))


def word_runs(words: Column) -> Column:
    """Hashes of all runs of five words."""
    return F.transform(F.regexp_extract_all(words, F.lit(r"(?=(\S+ \S+ \S+ \S+ \S+))\S+"), 1), lambda run: F.xxhash64(run))


def marked_runs(notice: str) -> list[list[str]]:
    """For each marked phrase of a notice, the runs of five words that hold all of it."""
    words, phrases = [], []
    for i, part in enumerate(re.split(r"[{}]", notice)):
        start = len(words)
        words += re.findall(r"[^\W_]+", part.lower())
        if i % 2:
            phrases.append((start, len(words)))
    return [[" ".join(words[at:at + 5]) for at in range(max(0, end - 5), min(start, len(words) - 5) + 1)] for start, end in phrases]


def named_licences(words: Column) -> Column:
    """Licence and first word's place of each short form."""
    places = [F.struct(F.lit(licence).alias("licence"), F.regexp_instr(words, F.lit(f"{BEFORE}{name}{NAME_END}")).alias("at"))
              for licence, name in NAMES.items()]
    found = F.transform(F.filter(F.array(*places), lambda x: x["at"] > 0), lambda x: F.struct(
        x["licence"].alias("licence"), F.array(F.lit(0).cast("long")).alias("values"),
        (F.size(F.split(F.substring(words, F.lit(1), x["at"]), " ")) - 1).alias("start"), F.array().cast("array<bigint>").alias("near")))
    return F.when(words.rlike(LEAD + ANY_NAME), found).otherwise(F.array().cast(
        "array<struct<licence:string,values:array<bigint>,start:int,near:array<bigint>>>"))


def windows(runs: Column) -> Column:
    """The place and the two runs of each window; the last run stands alone."""
    return F.transform(runs, lambda run, i: F.struct(
        i.alias("place"), run.alias("a"), F.coalesce(F.get(runs, i + 1), run).alias("b")))


def least(window: Column, mask: int) -> Column:
    return F.least(window["a"].bitwiseXOR(F.lit(mask)), window["b"].bitwiseXOR(F.lit(mask)))


def find_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """The licences that each text names: doc_id, licence, containment, and the first word's place.

    One row per row of ``docs`` (doc_id, text) and licence found. A null text names none. A
    notice must have five words or more. A name without the version that its licence needs is not reported.
    """
    spark = docs.sparkSession
    templates = small_table(spark, [{"notice": i, "licence": n, "text": t, "marked": marked_runs(t)} for i, (n, t) in enumerate(notices)],
                            "notice int, licence string, text string, marked array<array<string>>")
    templates = templates.withColumn("runs", word_runs(words_of("text"))).withColumn(
        "marked", F.transform("marked", lambda runs: F.transform(runs, lambda run: F.xxhash64(run))))
    known = templates.select("notice", F.explode(windows(F.col("runs"))).alias("w")).select(
        "notice", F.posexplode(F.array(*[least(F.col("w"), m) for m in MASKS])).alias("order", "value"))
    values = known.groupBy("order").agg(F.collect_set("value").alias("v")).collect()
    by_order = {r["order"]: r["v"] for r in values}
    longest = templates.agg(F.max(F.size("runs"))).first()[0]

    def agrees(window: Column) -> Column:
        return reduce(Column.__or__, [least(window, m).isin(by_order[i]) for i, m in enumerate(MASKS)])

    read = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words_of("text").alias("words")).select(
        "row", "doc_id", word_runs(F.col("words")).alias("runs"), named_licences(F.col("words")).alias("named"))
    hits = F.transform(F.filter(windows(F.col("runs")), agrees), lambda w: F.struct(
        F.lit(None).cast("string").alias("licence"), F.array(*[least(w, m) for m in MASKS]).alias("values"), F.greatest(w["place"] - longest, F.lit(0)).alias("start"),
        F.slice("runs", F.greatest(w["place"] - longest, F.lit(0)) + 1, 2 * longest + 1).alias("near")))
    found = read.select("row", "doc_id", F.explode(F.concat(F.coalesce(hits, F.array()), F.coalesce("named", F.array()))).alias("hit")).select(
        "row", "doc_id", F.col("hit.licence").alias("named"), "hit.start", "hit.near", F.posexplode("hit.values").alias("order", "value"))
    # The list of notices is part of the program, so both of its tables are small.
    retrieved = (found.join(F.broadcast(known.distinct()), ["order", "value"], "left")
                 .join(F.broadcast(templates.drop("text")), "notice", "left").where("named is not null or notice is not null"))
    shared = F.array_intersect("near", "runs")
    share = F.size(shared) / F.size(F.array_distinct("runs"))
    told_apart = F.forall("marked", lambda runs: F.arrays_overlap(runs, F.col("near")))
    is_name = F.col("named").isNotNull()
    return (retrieved.withColumn("containment", F.when(is_name, 1.0).when(told_apart, share)).where(F.col("containment") >= CONTAINMENT)
            .withColumn("first_word", F.when(is_name, F.col("start")).otherwise(
                F.col("start") + F.array_position("near", F.get(shared, F.lit(0))) - 1))
            .groupBy("row", "doc_id", F.coalesce("named", "licence").alias("licence")).agg(
                F.max("containment").alias("containment"), F.min("first_word").cast("long").alias("first_word")).drop("row"))
