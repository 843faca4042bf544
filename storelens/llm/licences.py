"""Licence notices in documents, found by their likeness to known wordings.

A passage and a template are both normalised to lower-case words and compared
by the Dice coefficient of their sets of word pairs: twice the shared pairs
over the pairs of both.  Passages are lines, paragraphs, and all runs of words
that begin and end with a pair of the template, so a notice is found wherever
it stands: in a sentence, a comment block or a text without line breaks.  Since
a match shares most pairs of its template, it contains one of the few words
that take part in enough of them: texts without any are not even cut up.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Common wordings of notices, by SPDX licence identifier; a reservation of all rights has one of our own.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)


#: Words that any English text has; they tell a notice from other text only as a last resort.
COMMON_WORDS = frozenset("a all an and any as at be by can do either for has in is it may not of on or that the this to "
                         "under use with work you your".split())


#: A run of letters and digits; a version such as 2.0 gives two.
WORD = r"[\p{L}\p{N}]+"


def _words(text: Column) -> Column:
    """The words of a text in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


def _pairs(words: Column) -> Column:
    """Pairs of neighbouring words, in their order; fewer than two words have none."""
    following = F.slice(words, F.lit(2), F.size(words))
    return F.zip_with(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))), following,
                      lambda a, b: F.concat_ws(" ", a, b))


def _once(df: DataFrame, value: Column, name: str) -> DataFrame:
    """``df`` plus a costly column that is computed once a row, however often it is used.

    Spark may copy a plain column's expression into each use, but not that of an exploded array.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def telling_words(pairs: list[str], min_dice: float) -> set[str]:
    """Words of which every match of a template has one: enough uncommon ones, longest first, to leave too few other pairs."""
    needed = min_dice / (2 - min_dice) * len(pairs)
    chosen: set[str] = set()
    for word in sorted({word for pair in pairs for word in pair.split(" ")}, key=lambda w: (w in COMMON_WORDS, -len(w), w)):
        if sum(chosen.isdisjoint(pair.split(" ")) for pair in pairs) < needed:
            break
        chosen.add(word)
    return chosen


def _template(licence: str, pairs: list[str], min_dice: float) -> Column:
    """A notice's distinct pairs, and what a match needs.

    ``fewest`` pairs are shared by any match and ``needed`` ones by a run of
    words, which has at most ``longest`` pairs.
    """
    distinct = list(dict.fromkeys(pairs))
    # dice >= d needs sizes within a factor of (2 - d) / d of each other.
    slack = (2 - min_dice) / min_dice
    return F.struct(F.lit(licence).alias("licence"), F.array(*map(F.lit, distinct)).alias("pairs"),
                    F.lit(ceil(len(distinct) / slack - 1e-9)).alias("fewest"), F.lit(ceil(min_dice * len(distinct) - 1e-9)).alias("needed"),
                    F.lit(int(len(pairs) * slack + 1e-9)).alias("longest"))


def _likeness(template: Column, pairs: Column, first: Column, last: Column, least: Column | int) -> Column:
    """How the words from ``first`` to ``last`` compare with a template, as if they had ``least`` pairs or more."""
    own = F.array_distinct(F.slice(pairs, first + 1, last - first))
    dice = F.lit(2.0) * F.size(F.array_intersect(own, template["pairs"])) \
        / (F.greatest(F.size(own), F.lit(least) if isinstance(least, int) else least) + F.size(template["pairs"]))
    return F.struct(dice.alias("dice"), (last - first).alias("length"), template["licence"].alias("licence"),
                    first.alias("first"), last.alias("last"))


def _runs(template: Column, shared: Column, pairs: Column) -> Column:
    """For each shared pair, the run of words from there on that is most like the template.

    A run shorter than the template counts as long as the template, so a mere
    part of a notice gains nothing from leaving out the words around it.
    """
    def best(start: Column, place: Column) -> Column:
        ends = F.filter(F.slice(shared, place + template["needed"], template["longest"]),
                        lambda end: end["at"] - start["at"] < template["longest"])
        return F.array_max(F.transform(ends, lambda end: _likeness(template, pairs, start["at"], end["at"] + 1, F.size(template["pairs"]))))

    return F.transform(shared, lambda start, place: F.when(
        F.get(shared, place + template["needed"] - 1)["at"] - start["at"] < template["longest"], best(start, place)))


def _blocks(pieces: Column, ending: str) -> Column:
    """First and last word of each stretch that ends with a word followed by ``ending``."""
    ends = F.filter(F.transform(pieces, lambda piece, at: F.when(piece.rlike(ending) | (at == F.size(pieces) - 1), at)), lambda at: at.isNotNull())
    return F.zip_with(F.concat(F.array(F.lit(-1)), F.slice(ends, F.lit(1), F.size(ends) - 1)), ends,
                      lambda before, end: F.struct((before + 1).alias("first"), end.alias("last")))


def _apart(found: Column) -> Column:
    """The best of the passages that overlap, and all that overlap with no better one."""
    def add(kept: Column, new: Column) -> Column:
        taken = F.exists(kept, lambda old: (old["first"] <= new["last"]) & (new["first"] <= old["last"]))
        return F.when(taken, kept).otherwise(F.concat(kept, F.array(new)))

    return F.aggregate(F.sort_array(found, asc=False), F.filter(found, lambda _: F.lit(False)), add)


def find_licences(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES,
                  min_dice: float = 0.8) -> DataFrame:
    """``doc_id``, ``licence``, ``dice`` and ``passage`` for every passage that reads like a notice.

    A passage is a line, a paragraph or a run of words anywhere in the text,
    and is given from its first word on.  Of passages that overlap, the one
    most similar to a notice is reported (in a tie the longest, then the last
    licence by name).  Null, empty and one-word texts have no word pairs and
    match nothing.  Repeated rows repeat their matches.
    """
    spark = docs.sparkSession
    templates = spark.createDataFrame(list(notices), "licence string, notice string") \
        .select("licence", _pairs(_words(F.col("notice"))).alias("pairs")).collect()
    telling = sorted(set().union(*[telling_words(list(dict.fromkeys(t["pairs"])), min_dice) for t in templates]))
    known = sorted({pair for t in templates for pair in t["pairs"]})

    lowered = _once(docs.select("doc_id", "text"), F.lower("text"), "lowered")
    texts = lowered.where(reduce(Column.__or__, [F.contains(F.col("lowered"), F.lit(word)) for word in telling])).drop("lowered")
    paired = _once(texts, _pairs(_words(F.col("text"))), "pairs")
    places = F.transform("pairs", lambda pair, at: F.when(pair.isin(known), F.struct(at.alias("at"), pair.alias("pair"))))
    placed = _once(paired, F.filter(places, lambda place: place.isNotNull()), "places")
    compared = F.transform(F.array(*[_template(t["licence"], t["pairs"], min_dice) for t in templates]), lambda template: F.struct(
        template.alias("template"), F.filter("places", lambda place: F.array_contains(template["pairs"], place["pair"])).alias("shared")))
    likely = _once(placed, F.filter(compared, lambda c: F.size(c["shared"]) >= c["template"]["fewest"]), "likely").where(F.size("likely") > 0)
    # Each word with what follows it up to the next one.
    cut = _once(likely, F.regexp_extract_all("text", F.lit(WORD + r"[^\p{L}\p{N}]*"), F.lit(0)), "pieces")
    blocks = _once(cut, F.array_distinct(F.concat(_blocks(F.col("pieces"), r"\n"), _blocks(F.col("pieces"), r"\n[ \t\r]*\n"))), "blocks")

    def matches(c: Column) -> Column:
        template = c["template"]
        fitting = F.filter("blocks", lambda b: (b["last"] - b["first"]) >= template["fewest"])
        return F.concat(_runs(template, c["shared"], F.col("pairs")),
                        F.transform(fitting, lambda b: _likeness(template, F.col("pairs"), b["first"], b["last"], 0)))

    alike = _once(blocks, F.filter(F.flatten(F.transform("likely", matches)), lambda m: m["dice"] >= min_dice), "alike")
    passage = F.array_join(F.slice("pieces", F.col("best.first") + 1, F.col("best.length") + 1), "")
    return alike.where(F.size("alike") > 0).select("doc_id", "pieces", F.explode(_apart(F.col("alike"))).alias("best")) \
        .select("doc_id", "best.licence", "best.dice", F.regexp_replace(passage, r"\s[^\p{L}\p{N}]*\z", "").alias("passage"))
