"""Licence scan: a trained paragraph classifier confirmed by templates, in Spark SQL and ML.

Word pairs of common licence notices are the features of a sparse logistic
regression.  It is trained on notices and parts of them, against paragraphs that
only sound alike and paragraphs of the corpus, which form a class of their own.
Its probabilities are calibrated on held-out paragraphs.  What it takes for a
licence must also share most word pairs with one of that licence's notices.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slipwise.sources.storage import checkpoint_dir

UNKNOWN = "unknown"

# How texts and files name a licence, by SPDX identifier.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 license"],
    "MIT": ["MIT License", "MIT license (MIT)"],
    "ISC": ["ISC License", "ISC license (ISC)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License", "2-clause BSD license"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "3-clause BSD license"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL version 3", "GPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "GNU LGPL version 2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "GNU LGPL version 3", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "GNU AGPL version 3", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License", "CC BY 4.0"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0"],
    "CC0-1.0": ["Creative Commons Zero v1.0 Universal license", "CC0 1.0 Universal", "CC0 1.0"],
    "Unlicense": ["Unlicense"],
}

# Sentences that declare a licence by its name.
WAYS = [
    "Licensed under the {}.",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This work is licensed under a {}.",
    "This program is distributed under the terms of the {}.",
]

# What files under a GNU licence say, with its name and version.
GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)

# Other standard paragraphs, each of one licence.
PARAGRAPHS = [
    ("GPL-2.0", GNU.format("GNU General Public License", "2")),
    ("GPL-3.0", GNU.format("GNU General Public License", "3")),
    ("LGPL-2.1", GNU.format("GNU Lesser General Public License", "2.1")),
    ("LGPL-3.0", GNU.format("GNU Lesser General Public License", "3")),
    ("AGPL-3.0", GNU.format("GNU Affero General Public License", "3")),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ),
    (
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]

NOTICES = {
    family: [
        *(way.format(name) for name in names for way in WAYS),
        f"SPDX-License-Identifier: {family}",
        *(text for owner, text in PARAGRAPHS if owner == family),
    ]
    for family, names in NAMES.items()
}

# Paragraphs about licences, software and permission that declare none.
OTHERS = [
    "A driving license is required for this work.",
    "The restaurant was licensed to sell wine under the new law.",
    "This software is free of charge for any person with a library card.",
    "Please read the terms and conditions of the service before use.",
    "All rights reserved.",
    "The general public may use the source of the river.",
    "Permission to land was granted at noon.",
    "Version 3 of this file was released under pressure.",
    "The work is found in the public library.",
    "See the license file for the terms that apply.",
    "We talked about the Apache License over dinner.",
    "She asked why the MIT License is so short.",
    "The GNU General Public License was written in the eighties.",
    "Creative Commons is an organization with many members.",
    "His licence was withdrawn under the terms of the agreement.",
    "The program is distributed to schools in version 2.0.",
]


# A pair of these words says nothing about licences.
COMMON = set("a all any and are at be by can for found general in is it may not of or read that the this to use was with you".split())


def _list(values: list) -> Column:
    return F.array(*map(F.lit, values))


def pairs(text: Column) -> Column:
    """Distinct pairs of neighbouring words, in lower case, signs left out."""
    found = F.array_remove(F.split(F.lower(text), r"[^a-z0-9.+]+|\.(?=\W|$)"), "")
    return F.transform(F.array(found), lambda w: F.array_distinct(F.zip_with(F.slice(w, F.lit(1), F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, F.lit(2), F.greatest(F.size(w) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))))[0]


class Classifier:
    """Weights of each word pair for each family, learned once from small tables."""

    def __init__(self, docs: DataFrame, sample_rows: int = 500):
        spark = docs.sparkSession
        self.families = [UNKNOWN, *NOTICES]
        notices = [(family, text) for family, texts in NOTICES.items() for text in texts]
        known = spark.createDataFrame(notices, "family string, text string").coalesce(1)
        self.templates: dict[str, list[list[str]]] = {family: [] for family in NOTICES}
        for row in known.select("family", pairs(F.col("text")).alias("own")).collect():
            self.templates[row["family"]].append(row["own"])
        own = {pair for templates in self.templates.values() for template in templates for pair in template}
        self.features = sorted(pair for pair in own if set(pair.split()) - COMMON)
        # Beginnings and middles of notices teach that a part is enough.
        words = F.split("text", " ")
        parts = [F.array_join(F.slice(words, a, b), " ") for a, b in ((1, 8), (1, 14), (3, 30), (15, 20), (25, 20), (40, 20))]
        long_enough = F.filter(F.array(*parts), lambda part: F.size(F.split(part, " ")) > 2)
        taught = known.select("family", F.explode(F.array_append(long_enough, F.col("text"))).alias("text"))
        others = spark.createDataFrame([(UNKNOWN, text) for text in OTHERS for _ in range(4)], "family string, text string")
        # The corpus gives the different lines with the smallest hashes, whatever its layout.
        lines = docs.select(F.explode(F.split("text", "\n")).alias("text")).select("text", F.xxhash64("text").alias("drawn"))
        smallest = lines.select("drawn").distinct().orderBy("drawn").limit(sample_rows)
        drawn = lines.join(F.broadcast(smallest), "drawn").dropDuplicates(["drawn"])
        plain = drawn.where(~F.arrays_overlap(pairs(F.col("text")), _list(self.features))).select(F.lit(UNKNOWN).alias("family"), "text")
        rows = taught.unionByName(others).unionByName(plain)
        label = F.array_position(_list(self.families), F.col("family")) - 1
        table = rows.select(label.cast("double").alias("label"), pairs(F.col("text")).alias("own"), (F.pmod(F.xxhash64("text"), F.lit(5)) == 0).alias("apart"))
        vector = array_to_vector(F.transform(_list(self.features), lambda f: F.array_contains("own", f).cast("double")))
        table = table.coalesce(1).select("label", "apart", "own", vector.alias("features")).checkpoint()
        model = LogisticRegression(family="multinomial", regParam=0.001, elasticNetParam=0.5, maxIter=60, standardization=False).fit(table.where("NOT apart"))
        weights = model.coefficientMatrix.toArray()
        self.intercepts = model.interceptVector.toArray()
        used = [i for i in range(len(self.features)) if weights[:, i].any()]
        self.features, self.weights = [self.features[i] for i in used], weights[:, used]
        self.calibrate(table.where("apart"))

    def calibrate(self, apart: DataFrame) -> None:
        """Scales all weights so that held-out paragraphs are as likely as they should be."""
        rows = apart.select("label", self.logits(F.array_intersect("own", _list(self.features))).alias("logits")).collect()

        def loss(scale: float) -> float:
            total = 0.0
            for label, logits in rows:
                scaled = [scale * x for x in logits]
                top = max(scaled)
                total += top + math.log(sum(math.exp(x - top) for x in scaled)) - scaled[int(label)]
            return total

        scale = min((2.0 ** (step / 4) for step in range(-8, 13)), key=loss)
        self.weights, self.intercepts = self.weights * scale, self.intercepts * scale

    def signs(self) -> list[str]:
        """Words of which every text with a known pair has at least one."""
        return sorted({max(set(pair.split()) - COMMON, key=lambda word: (len(word), word)) for pair in self.features})

    def logits(self, known: Column) -> Column:
        """Each family's weight for a paragraph with these known pairs."""

        def numbers(values: list[float]) -> str:
            return "array(" + ",".join(f"{x:.6f}D" for x in values) + ")"

        # Features hold letters, digits, dots and plus signs only.  One text is read much faster than many literals.
        table = F.expr("map(" + ",".join(f"'{f}',{numbers(self.weights[:, i])}" for i, f in enumerate(self.features)) + ")")
        start = F.expr(numbers(self.intercepts))
        return F.aggregate(known, start, lambda total, pair: F.zip_with(total, table[pair], lambda a, b: a + b))

    def judge(self, known: Column) -> Column:
        """The likeliest family of a paragraph with these known pairs, and its probability."""

        def best(logits: Column) -> Column:
            top = F.array_max(logits)
            share = 1 / F.aggregate(logits, F.lit(0.0), lambda total, x: total + F.exp(x - top))
            return F.struct(_list(self.families)[F.array_position(logits, top).cast("int") - 1].alias("family"), share.alias("probability"))

        return F.transform(F.array(self.logits(known)), best)[0]

    def likeness(self, own: Column, family: Column) -> Column:
        """The largest share of word pairs that a paragraph and a notice of the family have in common.

        All pairs of the shorter of the two count, so a notice may stand within a longer
        paragraph, and a paragraph may be an excerpt.
        """
        texts = ",".join(
            f"'{name}',array(" + ",".join("array(" + ",".join(f"'{pair}'" for pair in template) + ")" for template in templates) + ")"
            for name, templates in self.templates.items()
        )
        shares = F.transform(F.expr(f"map({texts})")[family], lambda t: F.size(F.array_intersect(own, t)) / F.least(F.size(own), F.size(t)))
        return F.array_max(shares)


def find_licences(
    docs: DataFrame,
    least: float = 0.6,
    shared: float = 0.7,
    sample_rows: int = 500,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Paragraphs that declare a licence: doc_id, paragraph (from 0), family, probability and likeness.

    A paragraph is a line of the whole text.  It counts if the classifier gives the
    family a probability of ``least``, and if the paragraph and one of the family's
    notices share ``shared`` of the word pairs of the shorter one.  The classifier
    learns what other text looks like from at most ``sample_rows`` lines of ``docs``,
    drawn by hash.  A paragraph without any known pair is of the unknown class by
    construction.  Null and empty texts have none, and repeated rows are reported
    once for each.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    model = Classifier(rows, sample_rows)
    # Most texts have no word of any known pair, so their lines are unknown without looking further.
    possible = rows.where(F.arrays_overlap(F.split(F.lower("text"), r"[^a-z0-9.+]+|\.(?=\W|$)"), _list(model.signs())))
    lines = possible.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "line"))
    known = lines.select("doc_id", "paragraph", "line", F.array_intersect(pairs(F.col("line")), _list(model.features)).alias("known")).where(F.size("known") > 0)
    judged = known.withColumn("best", model.judge(F.col("known"))).where((F.col("best.family") != UNKNOWN) & (F.col("best.probability") >= least))
    likeness = model.likeness(pairs(F.col("line")), F.col("best.family"))
    return judged.select("doc_id", "paragraph", "best.family", "best.probability", likeness.alias("likeness")).where(F.col("likeness") >= shared)
