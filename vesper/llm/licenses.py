"""Licence statements in documents: a trained paragraph classifier, confirmed by templates.

A paragraph ends at a blank line, or at a line that ends a sentence; wrapped lines are joined. A
logistic regression over its words and word pairs gives the odds of each licence family and of
"unknown"; a cut on the probability, set on held-out sentences, sends unsure paragraphs to unknown.
A family counts only if a template of it shares enough words with the paragraph. The lines of a
paragraph are judged alone as well, as a list can name one licence a line.

Texts that share too few words with every template to be confirmed are not scored.

The model is fitted from the sentences below, a fixed set. Its weights are a table of a few
hundred n-grams, and scoring is a join with it.
"""

from __future__ import annotations

import math
import re
from functools import cache, reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vesper.llm.text import lower_ascii

#: Short statements by which public licences are commonly applied.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "SPDX-License-Identifier: MIT",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "SPDX-License-Identifier: LGPL-2.1-only",
    ),
    "BSD": (
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "CC": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ),
}
#: Sentences that use the same words without granting a known licence.
UNKNOWN = (
    "The driver's license was renewed last week.",
    "Permission to enter the building is granted at the desk.",
    "A version of this story was released under another title.",
    "The general public is free to use the park.",
    "All rights reserved.",
    "The terms of the contract are subject to modification.",
    "A fishing license costs more in this state.",
    "Redistribution of income was the subject of the debate.",
    "Please read the license agreement of your vendor.",
    "The commons were open to any person with creative work.",
    "Licensed premises must close at midnight.",
    "This file is a copy of the source, with version and date.",
)
#: Words that make a paragraph without a known licence count as unknown.
CUES = r"(?i)licen[cs]e|permission|redistribution|spdx"
#: Where a paragraph ends: before a line without letters and digits, and after the end of a sentence.
PARAGRAPH_END = r"""\n(?=[^\p{L}\p{N}\n]*+(?:\n|\z))|(?<=[.!?]["')\]]{0,2}[ \t\r]{0,2})\n"""
#: Share of a template's words that must occur in the paragraph.
OVERLAP = 0.6
#: Share of held-out unknown sentences that may pass as a licence.
FALSE_ALARMS = 0.02
WORD = re.compile(r"[a-z0-9]+")


def _ngrams(text: str) -> set[str]:
    w = WORD.findall(text.lower())
    return {*w, *map(" ".join, zip(w, w[1:], strict=False))}


def _examples() -> list[tuple[str, int]]:
    """Sentences and their parts, with the number of their family; unknown is 0."""
    out = []
    for label, sentences in enumerate((UNKNOWN, *TEMPLATES.values())):
        for s in sentences:
            w = s.split()
            out.append((s, label))
            out += [(" ".join(w[i:j]), label) for i, j in ((0, len(w) - 1), (1, len(w)), (0, len(w) * 3 // 4)) if len(w) > 6]
            out += [(f"{s} {t}", label) for t in ("Copyright the authors.", "See the file for details.")]
    return out


@cache
def classifier(seed: int = 3) -> tuple[dict[str, np.ndarray], np.ndarray, float]:
    """(weights by n-gram, intercepts, least probability) of the multinomial regression.

    One example in four is held out. The least probability lets ``FALSE_ALARMS`` of the held-out
    unknown sentences pass, and is a half at least.
    """
    examples = _examples()
    grams = {g: i for i, g in enumerate(sorted(set().union(*(_ngrams(t) for t, _ in examples))))}
    x, y = np.zeros((len(examples), len(grams))), np.array([label for _, label in examples])
    for i, (t, _) in enumerate(examples):
        x[i, [grams[g] for g in _ngrams(t)]] = 1
    held = np.random.default_rng(seed).random(len(y)) < 0.25
    w, b = np.zeros((len(grams), len(TEMPLATES) + 1)), np.zeros(len(TEMPLATES) + 1)
    b[0] = 1  # a paragraph of unseen words is unknown
    for _ in range(600):
        error = _softmax(x[~held] @ w + b) - np.eye(len(b))[y[~held]]
        w -= 0.5 * (x[~held].T @ error / (~held).sum() + 1e-3 * w)
    best = _softmax(x[held & (y == 0)] @ w + b)[:, 1:].max(axis=1)
    return {g: w[i] for g, i in grams.items()}, b, max(0.5, float(np.quantile(best, 1 - FALSE_ALARMS)) if len(best) else 0.5)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _tokens(text: Column) -> Column:
    return F.array_remove(F.split(lower_ascii(text), "[^a-z0-9]+"), "")


def needed_words() -> str:
    """Pattern of words of which every text that a template confirms holds at least one.

    Such a text lacks less than half of a template's words, so it cannot lack all of a larger set
    of them; the longest words are taken, as they are the rarest.
    """
    needed = set()
    for t in (t for ts in TEMPLATES.values() for t in ts):
        w = sorted(set(WORD.findall(t.lower())), key=lambda x: (len(x), x), reverse=True)
        needed.update(w[: len(w) - math.ceil(OVERLAP * len(w)) + 1])
    return rf"(?i)(?<![a-z0-9])(?:{'|'.join(sorted(needed))})(?![a-z0-9])"


def find_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, row, paragraph, families) of every paragraph of ``docs`` with a licence or a cue.

    ``paragraph`` counts the paragraphs of the whole text from 0. ``families`` has the family of each
    line that states one alone, and that of the joined lines if no single line states it; it is
    empty where the paragraph is unknown. ``row`` is a hash of the text.
    """
    spark: SparkSession = docs.sparkSession
    weights, intercept, least = classifier()
    names = list(TEMPLATES)
    columns = [f"w{i}" for i in range(len(intercept))]
    # made from the fixed sentences above, so its size is bounded
    table = spark.createDataFrame([(g, *map(float, w)) for g, w in weights.items()], ["gram", *columns])

    def confirmed(name: str, words: Column) -> Column:
        """Whether a template of the family shares enough words with the text."""
        sets = [sorted(set(WORD.findall(t.lower()))) for t in TEMPLATES[name]]
        return reduce(or_, (F.size(F.array_intersect(F.array(*map(F.lit, t)), words)) >= OVERLAP * len(t) for t in sets))

    needed = needed_words()
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("row"), F.col("text").cast("string"))
    texts = texts.filter(F.col("text").rlike(CUES) | F.col("text").rlike(needed))
    each = texts.select("doc_id", "row", F.posexplode(F.split("text", PARAGRAPH_END)).alias("paragraph", "text"))
    each = each.withColumn("cue", F.col("text").rlike(CUES)).filter(F.col("cue") | F.col("text").rlike(needed))
    # the joined lines are number -1
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(needed))
    parts = each.select("doc_id", "row", "paragraph", "cue", F.posexplode(F.when(F.instr("text", "\n") > 0, F.concat(F.array("text"), lines)).otherwise(F.array("text"))).alias("line", "text"))

    def split(words: Column) -> Column:
        return F.struct(words.alias("words"), F.array_compact(F.array(*(F.when(confirmed(n, words), F.lit(n)) for n in names))).alias("may"))

    # as a generator, so that the words are split once and not for every template
    parts = parts.select("doc_id", "row", "paragraph", "cue", (F.col("line") - 1).alias("line"), F.inline(F.transform(F.array(_tokens(F.col("text"))), split)))
    parts = parts.filter((F.size("may") > 0) | (F.col("cue") & (F.col("line") < 0))).distinct()
    pairs = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    grams = parts.select("doc_id", "row", "paragraph", "line", "cue", "may", F.explode_outer(F.when(F.size("may") > 0, F.array_distinct(F.concat("words", pairs)))).alias("gram"))
    scored = grams.join(F.broadcast(table), "gram", "left").groupBy("doc_id", "row", "paragraph", "line", "cue", "may").agg(
        *((F.coalesce(F.sum(c), F.lit(0.0)) + float(intercept[i])).alias(c) for i, c in enumerate(columns))
    )
    # shares of the highest odds, as those of a long text can exceed a double
    highest = F.greatest(*columns)
    total = sum((F.exp(F.col(c) - highest) for c in columns[1:]), F.exp(F.col(columns[0]) - highest))
    top = F.array_max(F.array(*(F.struct((F.exp(F.col(c) - highest) / total).alias("p"), F.lit(n).alias("name")) for c, n in zip(columns[1:], names, strict=True))))
    judged = scored.withColumn("top", top).withColumn("family", F.when((F.col("top.p") >= least) & F.array_contains("may", F.col("top.name")), F.col("top.name")))
    found = judged.groupBy("doc_id", "row", "paragraph", "cue").agg(
        F.collect_list(F.when(F.col("line") >= 0, F.col("family"))).alias("alone"), F.collect_list(F.when(F.col("line") < 0, F.col("family"))).alias("joined")
    )
    families = F.concat("alone", F.array_except("joined", "alone"))
    return found.select("doc_id", "row", F.col("paragraph").cast("long"), families.alias("families"), "cue").filter(F.col("cue") | (F.size("families") > 0)).drop("cue")


def license_summary(docs: DataFrame) -> DataFrame:
    """(doc_id, n_found, n_unknown, families) for every row of ``docs`` (doc_id, text).

    ``n_found`` counts the confirmed statements, ``n_unknown`` the paragraphs with a cue only;
    ``families`` is sorted and comma-joined. Null and empty texts have none.
    """
    found = find_licenses(docs).groupBy(F.col("doc_id").alias("_id"), F.col("row").alias("_row")).agg(
        F.sum(F.size("families")).alias("n_found"),
        F.sum((F.size("families") == 0).cast("long")).alias("n_unknown"),
        F.array_join(F.sort_array(F.array_distinct(F.flatten(F.collect_list("families")))), ",").alias("families"),
    )
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("row"))
    joined = rows.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("row") == F.col("_row")), "left")
    return joined.select("doc_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_found", "n_unknown")), F.coalesce("families", F.lit("")).alias("families"))
