"""Licence notices in texts, found through a positional index of rare words.

The index knows the wording of the standard notices. Of every template it
lists the words that are rarest in the corpus, with their places. A text is
looked up by these words only: where two of them stand at the distance that
the template has them, the notice may begin, and its mandatory key phrases
have to follow there. Short phrases are templates of their own, all of whose
words are mandatory. All of it is column expressions.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Short phrases that name a licence, by label, in lower case without punctuation.
NOTICES = {
    "apache-2.0": ["apache license version 2 0"],
    "cc-by-nc": ["cc by nc"],
    "cc-by-sa": ["cc by sa"],
    "cc0-1.0": ["cc0 1 0 universal"],
    "gpl-2.0": ["gnu general public license version 2"],
    "gpl-3.0": ["gnu general public license version 3"],
    "lgpl": ["gnu lesser general public license"],
    "mpl-2.0": ["mozilla public license v 2 0", "mozilla public license version 2 0"],
}
# Wording of the standard notices in the same form, with their key phrases.
_GNU = "is free software you can redistribute it and or modify it under the terms of the gnu {} as published by the free software foundation either version {} of the license or at your option any later version"
_CREATIVE = "this work is licensed under a creative commons {} 4 0 international license"
TEMPLATES = {
    "agpl-3.0": (_GNU.format("affero general public license", 3), ["gnu affero general public license", "version 3"]),
    "apache-2.0": (
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license you may obtain a copy of the license at",
        ["apache license", "in compliance with the license"],
    ),
    "bsd": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        ["source and binary forms", "with or without modification"],
    ),
    "cc-by-4.0": (_CREATIVE.format("attribution"), ["creative commons attribution 4 0"]),
    "cc-by-nc-4.0": (_CREATIVE.format("attribution noncommercial"), ["creative commons attribution noncommercial 4 0"]),
    "cc-by-sa-4.0": (_CREATIVE.format("attribution sharealike"), ["creative commons attribution sharealike 4 0"]),
    "gpl-2.0": (_GNU.format("general public license", 2), ["gnu general public license", "version 2"]),
    "gpl-3.0": (_GNU.format("general public license", 3), ["gnu general public license", "version 3"]),
    "isc": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
        ["for any purpose with or without fee is hereby granted"],
    ),
    "lgpl": (_GNU.format("lesser general public license", 3), ["gnu lesser general public license"]),
    "mit": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction",
        ["permission is hereby granted free of charge", "obtaining a copy"],
    ),
    "mpl-2.0": (
        "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed with this file you can obtain one at",
        ["mozilla public license"],
    ),
    "unlicense": ("this is free and unencumbered software released into the public domain", ["unencumbered software released into the public domain"]),
}
BASE_NOTICES = {"cc-by": ["cc by"], "gpl": ["general public license"], "reserved": ["all rights reserved"]}

# Rare words of a template in the index, and words by which a notice may be
# longer than its template.
RARE_WORDS, SLACK = 6, 12

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def license_words(text: Column) -> Column:
    """The words of a text: runs of ASCII letters and digits and all other
    characters beyond ASCII, with A-Z in lower case. Null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    plain = F.btrim(F.regexp_replace(lower, _SEPARATORS, " "))
    return F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, " "))


def word_rarity(words: DataFrame, known: list[str]) -> dict[str, float]:
    """Inverse document frequency of the given words over ``words``."""
    # the empty word stands for every text, so that one pass counts both
    found = F.explode(F.concat(F.array(F.lit("")), F.array_intersect("words", F.array(*map(F.lit, known)))))
    counts = dict(map(tuple, words.select(found.alias("word")).groupBy("word").count().collect()))
    return {word: math.log((counts.get("", 0) + 1) / (counts.get(word, 0) + 1)) for word in known}


def rare_places(wording: str, rarity: dict[str, float], number: int) -> list[int]:
    """Places of the rarest words of a template that ``rarity`` has."""
    split = wording.split()
    return sorted((i for i, word in enumerate(split) if word in rarity), key=lambda i: (-rarity[split[i]], i))[:number]


def license_notices(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: dict[str, list[str]] | None = None
) -> DataFrame:
    """Places of licence notices in every text.

    Returns ``id_col``, ``n_words`` and ``notices``, an array of ``label``,
    ``first`` (number of the phrase's first word, from 0) and ``size`` (its
    words). A notice found by a template stands where its first key phrase
    does. With ``notices`` only these phrases are looked for. Null and empty
    texts have no words and no notices; repeated rows each get their own result.
    """
    templates = TEMPLATES if notices is None else {}
    notices = notices or BASE_NOTICES | NOTICES
    words = docs.select(F.col(id_col), license_words(F.col(text_col)).alias("words"))
    phrases = [(label, phrase) for label, listed in notices.items() for phrase in listed]
    # short words are too common to find a template by
    known = {word for _, phrase in phrases for word in phrase.split()} | {word for wording, _ in templates.values() for word in wording.split() if len(word) > 5}
    rarity = word_rarity(words, sorted(known))
    anchors = {phrase: rare_places(phrase, rarity, 2) for _, phrase in phrases}
    anchors |= {wording: rare_places(wording, rarity, RARE_WORDS) for wording, _ in templates.values()}
    rare = sorted({wording.split()[i] for wording, places in anchors.items() for i in places})
    numbered = F.transform("words", lambda word, i: F.struct(i.alias("at"), word.alias("word")))
    index = F.array(*map(F.lit, rare))
    hits = F.when(
        F.arrays_overlap("words", index), F.filter(numbered, lambda hit: F.array_contains(index, hit["word"]))
    ).otherwise(F.array().cast("array<struct<at:int,word:string>>"))
    placed = words.select(id_col, "words", hits.alias("hits"))

    def starts(word: str, offset: int) -> Column:
        return F.transform(F.filter("hits", lambda hit: hit["word"] == word), lambda hit: hit["at"] - offset)

    def places(label: str, phrase: str) -> Column:
        split = phrase.split()
        both = [starts(split[i], i) for i in anchors[phrase]]
        begun = F.array_intersect(both[0], both[-1])
        whole = F.filter(begun, lambda at: (at >= 0) & (F.array_join(F.slice("words", F.greatest(at, F.lit(0)) + 1, len(split)), " ") == phrase))
        return F.transform(
            whole, lambda at: F.struct(F.lit(label).alias("label"), at.cast("long").alias("first"), F.lit(len(split)).alias("size"))
        )

    def noticed(label: str, wording: str, keys: list[str]) -> Column:
        split = wording.split()
        begun = [starts(split[i], i) for i in anchors[wording]]
        # beginnings that any two of the words agree on
        agreed, seen = F.array().cast("array<int>"), begun[0]
        for more in begun[1:]:
            agreed, seen = F.array_union(agreed, F.array_intersect(more, seen)), F.array_union(seen, more)

        def checked(start: Column) -> Column:
            low = F.greatest(start - SLACK, F.lit(0))
            near = F.concat(F.lit(" "), F.array_join(F.slice("words", low + 1, len(split) + 2 * SLACK), " "), F.lit(" "))
            first = low + F.regexp_count(F.substring_index(near, f" {keys[0]} ", 1), F.lit(" "))
            notice = F.struct(F.lit(label).alias("label"), first.cast("long").alias("first"), F.lit(len(keys[0].split())).alias("size"))
            return F.when(reduce(and_, [F.contains(near, F.lit(f" {key} ")) for key in keys]), notice)

        return F.array_distinct(F.array_compact(F.transform(agreed, checked)))

    listed = [places(*phrase) for phrase in phrases] + [noticed(label, *template) for label, template in templates.items()]
    found = F.when(F.size("hits") > 0, F.concat(*listed))
    none = F.array().cast("array<struct<label:string,first:long,size:int>>")
    return placed.select(id_col, F.size("words").cast("long").alias("n_words"), F.coalesce(found, none).alias("notices"))
