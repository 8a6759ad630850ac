"""Find licence notices in texts by MinHash bands over overlapping windows of words.

Every text is read as pairs of neighbouring words.  Windows of three pairs
start at every pair, so any three pairs in a row that an edit left alone fill a
window.  A notice of two or three words has one signature over all its pairs,
which is looked up at every pair too.  Only places with a pair that some
template has can match, so only they get signatures.  A window has one signature per band; a notice that is
there word for word meets its template in every band, and an edited one in
the windows that the edits left alone.  What a signature retrieves is checked
exactly: enough of the template's word pairs must stand where it would lie.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_GNU_HEADER = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as "
               "published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")

# Short notices and file headers of common licences.
NOTICES = {
    "AGPL-3.0": "This program is licensed under the GNU Affero General Public License, version 3.",
    "AGPL-3.0 (header)": _GNU_HEADER.format("program", "Affero General Public License", "3"),
    "All rights reserved": "All rights reserved.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-4.0 (sentence)": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0 (sentence)":
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "CC-BY-NC-ND-4.0 (sentence)":
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    "CC-BY-NC-SA-4.0 (sentence)":
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    "CC-BY-ND-4.0 (sentence)":
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    "CC-BY-SA-4.0 (sentence)":
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC0-1.0": "has waived all copyright and related or neighboring rights to",
    "CC0-1.0 (header)": "To the extent possible under law, the author(s) have dedicated all copyright and related and "
                        "neighboring rights to this software to the public domain worldwide.",
    "EPL-1.0": "This program and the accompanying materials are made available under the terms of the "
               "Eclipse Public License v1.0 which accompanies this distribution",
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the "
               "Eclipse Public License 2.0 which is available at",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-2.0 (header)": _GNU_HEADER.format("program", "General Public License", "2"),
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0 (header)": _GNU_HEADER.format("program", "General Public License", "3"),
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    "LGPL-2.1 (header)": _GNU_HEADER.format("library", "Lesser General Public License", "2.1"),
    "LGPL-3.0 (header)": _GNU_HEADER.format("library", "Lesser General Public License", "3"),
    "MIT": "Released under the MIT License.",
    "MIT (grant)": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "Zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
            "be held liable for any damages arising from the use of this software.",
}

WINDOW = 3
SLACK = 2  # words that may be added inside a notice
BANDS = ((0x1F83D9AB, 0x5BE0CD19), (0x3C6EF372, 0x510E527F), (0x6A09E667, 0x2B3E6C1F))
_SPREAD = 1 << 31


def words(text):
    """Words in lower case: runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def word_pairs(found):
    """A hash for every two neighbouring words."""
    last = F.size(found) - 2
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                                         lambda i: F.xxhash64(F.get(found, i), F.get(found, i + 1)))
                  ).otherwise(F.array().cast("array<bigint>"))


def signatures(pairs, at):
    """One signature per band for the window that starts at pair ``at``: two smallest hashes, under two orders."""
    def smallest(order):
        flips = F.lit(order * _SPREAD + order)
        return F.least(*(F.get(pairs, at + i).bitwiseXOR(flips) for i in range(WINDOW)))
    return F.array(*(F.xxhash64(F.lit(b), smallest(x), smallest(y)) for b, (x, y) in enumerate(BANDS)))


def whole_signature(pairs, at, size: int):
    """The signature of a notice of ``size`` pairs, too few for a choice among windows."""
    return F.xxhash64(F.lit(-size), *(F.get(pairs, at + i) for i in range(size)))


def template_windows(spark: SparkSession, notices: dict[str, str]) -> DataFrame:
    """Every window of every template: signature, license, offset and the template's word pairs."""
    given = spark.createDataFrame(sorted(notices.items()), "license string, notice string")
    pairs = given.select("license", word_pairs(words(F.col("notice"))).alias("template"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("template") - WINDOW, F.lit(0)))
    found = signatures(F.col("template"), F.col("offset"))
    for size in range(1, WINDOW):
        found = F.when(F.size("template") == size, F.array(whole_signature(F.col("template"), F.lit(0), size))).otherwise(found)
    return (pairs.select("license", "template", F.explode(starts).alias("offset"))
            .select("license", "template", "offset", F.explode(found).alias("signature")))


def license_notices(docs: DataFrame, notices: dict[str, str] | None = None, least: float = 0.75,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every notice found: doc_id, start_word, license and containment (share of the template's word pairs).

    ``notices`` maps names to template texts of at least two words; the list
    must be short enough to travel with every task.  Where several templates
    fit at one place, the best one is reported, the longer one on a tie.  Texts
    without a notice, missing and empty ones give no rows; repeated rows give
    their notices once per id.
    """
    spark = docs.sparkSession
    notices = NOTICES if notices is None else notices
    lengths = [len(re.findall(r"[^\W_]+", n)) for n in notices.values()]
    if min(lengths, default=2) < 2:
        raise ValueError("a template needs at least two words")
    longest = max(lengths, default=2)
    short = sorted({n - 1 for n in lengths if n <= WINDOW})
    templates = template_windows(spark, notices)
    listed = templates.select("signature", "template").collect()
    known = list({r["signature"] for r in listed})
    known_pairs = list({p for r in listed for p in r["template"]})

    pairs = docs.select(F.col(id_col).alias("doc_id"), words(F.col(text_col)).alias("found")).select(
        "doc_id", word_pairs(F.col("found")).alias("pairs"))
    numbered = F.transform("pairs", lambda p, i: F.when(p.isin(known_pairs), i))
    common = F.filter(numbered, lambda i: i.isNotNull())
    starts = F.array_distinct(F.flatten(F.transform(
        common, lambda i: F.sequence(F.greatest(i - (WINDOW - 1), F.lit(0)), i))))

    def looked_up(i):
        whole = [whole_signature(F.col("pairs"), i, size) for size in short]
        windows = signatures(F.col("pairs"), i)
        return F.filter(F.concat(windows, F.array(*whole)) if whole else windows, lambda s: s.isin(known))

    hits = F.filter(F.transform(starts, lambda i: F.struct(i.alias("at"), looked_up(i).alias("bands"))),
                    lambda w: F.size(w["bands"]) > 0)
    # the surroundings of a hit go along, so the text is not needed again
    near = F.transform(hits, lambda w: F.struct(
        w["at"].alias("at"), w["bands"].alias("bands"), F.greatest(w["at"] - longest, F.lit(0)).alias("first"),
        F.slice("pairs", F.greatest(w["at"] - longest, F.lit(0)) + 1, F.lit(3 * longest)).alias("around")))
    retrieved = (pairs.select("doc_id", F.explode(near).alias("w"))
                 .select("doc_id", "w.at", "w.first", "w.around", F.explode("w.bands").alias("signature"))
                 .join(F.broadcast(templates), "signature")
                 .withColumn("start_word", F.greatest(F.col("at") - F.col("offset"), F.lit(0))))
    there = F.slice("around", F.greatest(F.col("start_word") - F.col("first"), F.lit(0)) + 1, F.size("template") + SLACK)
    share = F.size(F.array_intersect("template", there)) / F.size(F.array_distinct("template"))
    # edits shift a window against its template: the first pair they share tells where the notice starts
    pair = F.get(F.array_intersect(there, "template"), 0)
    start = F.greatest(F.col("start_word") + F.array_position(there, pair) - F.array_position("template", pair), F.lit(0))
    # neighbouring windows place one notice a word or two apart: the best fit of each place stays
    in_order = Window.partitionBy("doc_id").orderBy("start_word", "license")
    # but another notice may follow a short one at once
    apart = (F.col("start_word") - F.lag("start_word").over(in_order)
             > F.least(F.lag("length").over(in_order), F.lit(WINDOW)))
    return (retrieved.withColumn("containment", share).filter(F.col("containment") >= least)
            .select("doc_id", start.cast("int").alias("start_word"), "license", "containment",
                    F.size("template").alias("length")).distinct()
            .withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
            .withColumn("place", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "place")
            .agg(F.max(F.struct("containment", "length", "start_word", "license")).alias("best"))
            .select("doc_id", "best.start_word", "best.license", "best.containment"))
