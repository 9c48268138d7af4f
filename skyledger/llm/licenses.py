"""License notices found by comparing stretches of normalised text with templates.

The measure is the Dice coefficient over word bigrams. A stretch may begin and end
anywhere, inside a line or over many. To reach the threshold it must share a certain
number of bigrams with the template, so it has at least one of any selection that
leaves out fewer than that. Documents without such a telling bigram are passed over.
Bigrams of the others meet a broadcast table of template bigrams, whose size is fixed
by the list below, so only matching places are ever shuffled.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.frames import let, read_documents

PERCENT = 75

# The usual one-line statements by SPDX identifier.
NOTICES = {
    "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3.",
    "Apache-1.1": "Licensed under the Apache License, Version 1.1.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-2-Clause": "Licensed under the BSD 2-Clause License.",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License.",
    "CC-BY-3.0": "Licensed under CC BY 3.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": "Released under CC0 1.0, public domain dedication.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "ISC": "Released under the ISC License.",
    "LGPL-2.1": "Licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
_GNU_GRANT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published "
    "by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
_GNU_HEAD = (
    "GNU {} Version {} Copyright (C) {} Free Software Foundation, Inc. Everyone is permitted to copy and distribute "
    "verbatim copies of this license document, but changing it is not allowed."
)
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. "
)
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
# Pairs of words that tell a license from others with nearly the same text. A stretch must hold those that its template has.
OWN_PAIRS = {
    "AGPL-3.0": ["affero general", "version 3"],
    "Apache-1.1": ["apache license", "1 1"],
    "Apache-2.0": ["apache license", "2 0"],
    "BSD-2-Clause": ["bsd 2"],
    "BSD-3-Clause": ["bsd 3", "neither the"],
    "BSD-4-Clause": ["all advertising", "neither the"],
    "CC-BY-3.0": ["cc by", "by 3"],
    "CC-BY-4.0": ["cc by", "by 4"],
    "CC-BY-NC-4.0": ["by nc", "nc 4"],
    "CC-BY-SA-4.0": ["by sa", "sa 4"],
    "CC0-1.0": ["cc0 1"],
    "GPL-1.0": ["gnu general", "version 1"],
    "GPL-2.0": ["gnu general", "version 2"],
    "GPL-3.0": ["gnu general", "version 3"],
    "ISC": ["isc license"],
    "LGPL-2.1": ["lesser general", "2 1"],
    "LGPL-3.0": ["lesser general", "version 3"],
    "MIT": ["mit license"],
    "MPL-2.0": ["mozilla public", "2 0"],
}
# Paragraphs that grant a license, and for long licenses the beginning of the full text.
GRANTS = [
    ("AGPL-3.0", _GNU_GRANT.format("Affero General Public License", 3)),
    ("AGPL-3.0", _GNU_HEAD.format("Affero General Public License", "3, 19 November 2007", 2007)),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
    ),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("BSD-2-Clause", _BSD_TERMS + "This software is provided by the copyright holders and contributors as is"),
    ("BSD-3-Clause", _BSD_TERMS + "3. " + _BSD_NAMES),
    (
        "BSD-4-Clause",
        _BSD_TERMS + "3. All advertising materials mentioning features or use of this software must display the following "
        "acknowledgement: This product includes software developed by the organization. 4. " + _BSD_NAMES,
    ),
    ("GPL-1.0", _GNU_HEAD.format("General Public License", "1, February 1989", 1989)),
    ("GPL-2.0", _GNU_GRANT.format("General Public License", 2)),
    ("GPL-2.0", _GNU_HEAD.format("General Public License", "2, June 1991", "1989, 1991")),
    ("GPL-3.0", _GNU_GRANT.format("General Public License", 3)),
    ("GPL-3.0", _GNU_HEAD.format("General Public License", "3, 29 June 2007", 2007)),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("LGPL-2.1", _GNU_GRANT.format("Lesser General Public License", 2.1)),
    ("LGPL-2.1", _GNU_HEAD.format("Lesser General Public License", "2.1, February 1999", "1991, 1999")),
    ("LGPL-3.0", _GNU_GRANT.format("Lesser General Public License", 3)),
    ("LGPL-3.0", _GNU_HEAD.format("Lesser General Public License", "3, 29 June 2007", 2007)),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
        "and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. Contributor means each individual or legal entity that creates, contributes to the creation of, or owns Covered Software."),
]


def words_in(text: Column) -> Column:
    """The words of a text in lower case and without punctuation."""
    return F.array_remove(F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), " "), "")


def bigrams(text: Column) -> Column:
    """Hashes of the neighbouring word pairs of a text, in order."""
    return let(words_in(text), lambda w: F.transform(F.slice(w, 2, F.size(w)), lambda word, k: F.xxhash64(F.get(w, k), word)))


def template_table(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    """(template, license, template_size, own_size, bigram, own) for each template.

    own numbers the bigrams among OWN_PAIRS that the template has, from 1; it is null for all others.
    """
    listed = [(k, name, text, OWN_PAIRS.get(name, [])) for k, (name, text) in enumerate(templates)]
    rows = spark.createDataFrame(listed, "template int, license string, text string, pairs array<string>")
    pairs = F.transform("pairs", lambda pair: F.xxhash64(F.split_part(pair, F.lit(" "), F.lit(1)), F.split_part(pair, F.lit(" "), F.lit(2))))
    rows = rows.select("template", "license", F.array_distinct(bigrams(F.col("text"))).alias("bigrams"), pairs.alias("pairs"))
    rows = rows.withColumn("own_pairs", F.array_intersect("pairs", "bigrams"))
    rows = rows.select("template", "license", F.size("bigrams").alias("template_size"), F.size("own_pairs").alias("own_size"), "own_pairs", F.explode("bigrams").alias("bigram"))
    return rows.withColumn("own", F.nullif(F.array_position("own_pairs", F.col("bigram")), F.lit(0))).drop("own_pairs")


def telling_bigrams(table: DataFrame, percent: int) -> list[int]:
    """Bigrams of which every match has one: of each template those that the fewest other templates have."""
    by, uses = defaultdict(list), defaultdict(int)
    for row in table.select("template", "bigram").collect():
        by[row.template].append(row.bigram)
        uses[row.bigram] += 1
    # Dice is at least percent only if this many are shared, even by a stretch that has nothing else.
    needed = {k: -(-len(found) * percent // (200 - percent)) for k, found in by.items()}
    return sorted({x for k, found in by.items() for x in sorted(found, key=uses.get)[: len(found) - needed[k] + 1]})


def _has_own_pairs(hits: Column, own_size: Column, stretch: Column) -> Column:
    """Whether a stretch holds every pair of words that sets its template apart."""
    inside = F.filter(hits, lambda hit: (hit["place"] >= stretch["start"]) & (hit["place"] <= stretch["end"]) & hit["own"].isNotNull())
    return F.size(F.array_distinct(F.transform(inside, lambda hit: hit["own"]))) == own_size


def _best_stretches(hits: Column, size: Column, percent: int) -> Column:
    """For each place where a match can begin, (score, start, end, line) of the best stretch from there.

    `hits` are the places of the template's bigrams in order, each with the place
    before it that has the same one. Repeated bigrams of the template count once.
    """
    needed = F.ceil(size * percent / (200 - percent)).cast("int")
    longest = F.floor(size * (200 - percent) / percent).cast("int")
    none = F.struct(F.lit(0.0).alias("score"), F.lit(0).alias("end"))

    def best(start: Column, k: Column) -> Column:
        def longer(so_far: Column, hit: Column) -> Column:
            new = F.when(hit["before"] < start["place"], 1).otherwise(0)
            both, again = so_far["both"] + new, so_far["again"] + 1 - new
            score = 2.0 * both / (hit["place"] - start["place"] + 1 - again + size)
            found = F.struct(score.alias("score"), (-hit["place"]).alias("end"))
            return F.struct(both.alias("both"), again.alias("again"), F.greatest(so_far["best"], found).alias("best"))

        zero = F.struct(F.lit(0).alias("both"), F.lit(0).alias("again"), none.alias("best"))
        found = F.aggregate(F.slice(hits, k + 1, longest), zero, longer, lambda x: x["best"])
        close = F.get(hits, k + needed - 1)["place"] - start["place"] < longest
        return F.when(close, let(found, lambda x: F.struct(x["score"].alias("score"), start["place"].alias("start"), (-x["end"]).alias("end"), start["line"].alias("line"))))

    return F.filter(F.transform(hits, best), lambda x: x["score"] * 100 >= percent)


def _apart(matches: Column) -> Column:
    """Of matches that overlap only the best, `matches` being sorted from the best down.

    A match grows over others of its license, so that the rest of a longer notice is no match of its own.
    """
    crosses = lambda a, b: (a["start"] <= b["end"]) & (b["start"] <= a["end"])
    wider = lambda y, x: y.withField("start", F.least(x["start"], y["start"])).withField("end", F.greatest(x["end"], y["end"]))
    grow = lambda y, x: F.when(crosses(x, y) & (x["license"] == y["license"]), wider(y, x)).otherwise(y)
    add = lambda kept, x: F.when(F.exists(kept, lambda y: crosses(x, y)), F.transform(kept, lambda y: grow(y, x))).otherwise(F.concat(kept, F.array(x)))
    return F.aggregate(matches, F.slice(matches, 1, 0), add)


def scan_licenses(docs: DataFrame, percent: int = PERCENT, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """(doc_id, line, license, score) for each stretch of text that matches a template, with the best template only.

    line is the one in which the stretch begins and counts from 0. Of templates that
    match equally well, the first one named wins. Null and empty texts and rows
    without doc_id match nothing; repeated rows count once. Other columns of `docs`
    are ignored.
    """
    table = template_table(docs.sparkSession, templates or [*NOTICES.items(), *GRANTS]).cache()
    telling = F.lit(telling_bigrams(table, percent))
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # The explode keeps the bigrams from being computed again for the filter.
    texts = texts.select("doc_id", "text", F.explode(F.array(bigrams(F.col("text")))).alias("bigrams"))
    texts = texts.where(F.arrays_overlap("bigrams", telling)).dropDuplicates(["doc_id", "text"])

    lines = F.flatten(F.transform(F.split("text", "\n"), lambda line, k: F.array_repeat(k, F.size(words_in(line)))))
    places = let(lines, lambda line: F.transform("bigrams", lambda x, k: F.struct(x.alias("bigram"), k.alias("place"), F.get(line, k).alias("line"))))
    keys = ["doc_id", "version", "template", "license", "template_size", "own_size"]
    hits = texts.select("doc_id", F.xxhash64("text").alias("version"), F.inline(places)).join(F.broadcast(table), "bigram")
    before = F.lag("place", 1, -1).over(Window.partitionBy("doc_id", "version", "template", "bigram").orderBy("place"))
    hits = hits.withColumn("before", before).groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("place", "before", "line", "own"))).alias("hits"))

    stretches = _best_stretches(F.col("hits"), F.col("template_size"), percent)
    sure = F.filter(stretches, lambda stretch: _has_own_pairs(F.col("hits"), F.col("own_size"), stretch))
    found = hits.select("doc_id", "version", "template", "license", F.inline(sure))
    match = F.struct("score", (-F.col("template")).alias("rank"), "start", "end", "line", "license")
    best = found.groupBy("doc_id", "version").agg(F.sort_array(F.collect_list(match), asc=False).alias("matches"))
    best = best.select("doc_id", F.inline(_apart(F.col("matches"))))
    return best.select("doc_id", "line", "license", "score").distinct()


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """(doc_id, licenses, score) for every stored document: the licenses its text names, and the best match."""
    docs = read_documents(spark, base_dir)
    found = scan_licenses(docs).groupBy("doc_id").agg(F.sort_array(F.collect_set("license")).alias("licenses"), F.max("score").alias("score"))
    out = docs.select("doc_id").join(found, "doc_id", "left")
    return out.select("doc_id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"), F.coalesce("score", F.lit(0.0)).alias("score"))
