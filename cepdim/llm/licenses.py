"""Licence notices in text, by a trained paragraph classifier.

A logistic regression on word pairs, trained on fragments of well-known notices
and on all ordinary paragraphs, names the licence family of a paragraph. A
prediction stands when it is surer than the classifier ever is about ordinary
paragraphs it has not seen, and when the paragraph's words match the family's
notice. Everything runs on Spark's own functions and its DataFrame-based
learning library.
"""

from __future__ import annotations

import json
import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cepdim.llm.expressions import let
from cepdim.llm.storage import stored

# Customary notices of each licence family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "mit": [
        "Released under the MIT License.",
        "Publicado bajo licencia MIT.",
        "Publié sous licence MIT.",
        "Veröffentlicht unter der MIT-Lizenz.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
        "SPDX-License-Identifier: MIT",
    ],
    "bsd": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        "Released under GPLv3.",
        "Released under GPLv2.",
        "Distributed under the terms of the GPL, version 3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "creative-commons": [
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "Licensed under CC BY-NC 4.0.",
        "Text is available under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "public-domain": [
        "This work is dedicated to the public domain.",
        "This is free and unencumbered software released into the public domain.",
        "SPDX-License-Identifier: CC0-1.0",
    ],
    "proprietary": [
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "Copyright. All rights reserved. No part of this publication may be reproduced without "
        "the prior written permission of the publisher.",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
    ],
}

# Sentences that use licence words without stating a licence.
ORDINARY = [
    "He renewed his driving licence at the office in spring.",
    "The copyright office opens at nine.",
    "She asked for permission to leave the room early.",
    "Civil rights were the subject of the public debate.",
    "The museum has a free exhibition open to the public.",
    "A fishing license is required at the lake.",
]

# Paragraphs with one of these words are reported even when no family is sure.
MENTION = (
    r"(?i)licen[cs]e|copyright|rights\W+reserved|permission\W+is|spdx|public\W+domain"
    r"|redistribution|proprietary|creative\W+commons"
)

NONE = "none"


def _terms(paragraph: Column) -> Column:
    """Lower-case words and pairs of neighbouring words; other characters only separate."""
    spaced = F.regexp_replace(F.lower(paragraph), r"[^\p{L}0-9.]|\.(?![0-9])", " ")

    def with_pairs(words: Column) -> Column:
        pairs = F.transform(words, lambda w, i: F.concat_ws(" ", w, F.get(words, i + 1)))
        return F.array_union(words, pairs)

    return let(F.split(F.trim(spaced), " +"), with_pairs)


def _examples(spark: SparkSession) -> DataFrame:
    """``family, notice, terms, held``: every notice and its fragments; a fifth is held back."""
    rows = [(f, n) for f, notices in NOTICES.items() for n in notices]
    rows += [(NONE, n) for n in ORDINARY]
    notices = spark.createDataFrame(rows, "family string, notice string")
    words = F.split("notice", " ")
    fragments = notices.select(
        "family",
        "notice",
        F.explode(F.sequence(F.lit(1), F.greatest(F.size(words) - 11, F.lit(1)))).alias("at"),
    ).select("family", F.array_join(F.slice(words, F.col("at"), F.lit(12)), " ").alias("text"))
    texts = fragments.union(notices.select("family", "notice")).distinct()
    return texts.select("family", _terms(F.col("text")).alias("terms"))


def paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id, paragraph, text``: lines that hold a letter, numbered from 0."""
    lines = F.transform(
        F.split("text", "\n"), lambda line, i: F.struct(i.alias("paragraph"), line.alias("text"))
    )
    return (
        docs.select("doc_id", F.explode(lines).alias("line"))
        .select("doc_id", "line.*")
        .where(F.col("text").rlike(r"\p{L}"))
    )


def _read_paragraphs(docs: DataFrame, known: list, least_match: float) -> DataFrame:
    """``doc_id, paragraph, mention, n_terms, terms, ordinary`` of every paragraph.

    ``terms`` keeps only terms that an example in ``known`` has; ``n_terms`` counts all.
    """
    vocabulary = sorted({t for r in known for t in r.terms})
    stated = [r.terms for r in known if r.family != NONE]
    # A paragraph that holds most of a notice lacks few of its terms, so it has one of any few
    # and one more. Of a notice's terms the longest are the rarest.
    telling = set()
    for terms in stated:
        lacking = len(terms) - math.ceil(least_match * len(terms))
        telling.update(sorted(terms, key=len, reverse=True)[: lacking + 1])
    notices = F.from_json(F.lit(json.dumps(stated)), "array<array<string>>")
    holds = F.exists("terms", lambda t: t.isin(sorted(telling))) & F.exists(
        notices, lambda n: F.size(F.array_intersect(n, "terms")) >= least_match * F.size(n)
    )
    read = let(
        _terms(F.col("text")),
        lambda terms: F.struct(
            F.size(terms).alias("n_terms"),
            F.filter(terms, lambda t: t.isin(vocabulary)).alias("terms"),
        ),
    )
    return (
        paragraphs(docs)
        .select("doc_id", "paragraph", F.col("text").rlike(MENTION).alias("mention"), read.alias("read"))
        .select("doc_id", "paragraph", "mention", "read.*")
        # A paragraph that holds most of a notice is not ordinary, whatever its words.
        .withColumn("ordinary", ~F.col("mention") & ~holds)
    )


def scan_licenses(
    docs: DataFrame, ordinary_weight: float = 1500.0, least_match: float = 0.6
) -> DataFrame:
    """``doc_id, paragraph, family, probability, match`` of paragraphs that state or mention a licence.

    Every paragraph is classified. ``family`` of a mention is ``unknown`` when the classifier is no surer than about ordinary
    paragraphs, or when less than ``least_match`` of the notice's or the
    paragraph's terms agree. Every ordinary paragraph of ``docs`` is an example
    for the classifier and counts for how sure it must be. Each weighs as much as
    an example of a notice, but all together at most ``ordinary_weight`` times
    that, so that notices are not outweighed in large corpora. Null and empty
    texts have no paragraphs; repeated rows are scanned alike; other columns are
    ignored.
    """
    spark = docs.sparkSession
    known = stored(_examples(spark), "licence-examples")
    examples = known.collect()
    counter = CountVectorizerModel.from_vocabulary(
        sorted({t for r in examples for t in r.terms}), "terms", "features"
    )
    counter.setBinary(True)
    found = stored(
        counter.transform(_read_paragraphs(docs, examples, least_match)), "licence-paragraphs"
    )
    ordinary = found.where("ordinary")
    families = [NONE, *NOTICES]
    index = F.array_position(F.array(*map(F.lit, families)), F.col("family")).cast("double") - 1
    notices = counter.transform(known).select(index.alias("label"), "features", F.lit(1.0).alias("weight"))
    weight = min(1.0, ordinary_weight / max(ordinary.count(), 1))

    def trained(rows: DataFrame) -> LogisticRegressionModel:
        plain = rows.select(F.lit(0.0).alias("label"), "features", F.lit(weight).alias("weight"))
        regression = LogisticRegression(
            maxIter=25, regParam=0.01, family="multinomial", weightCol="weight"
        )
        return regression.fit(notices.union(plain))

    def classified(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
        chances = vector_to_array("probability")
        return (
            model.transform(rows)
            .withColumn("chances", F.slice(chances, 2, len(NOTICES)))
            .withColumn("chance", F.array_max("chances"))
            .withColumn(
                "family",
                F.element_at(
                    F.array(*map(F.lit, NOTICES)),
                    F.array_position("chances", F.col("chance")).cast("int"),
                ),
            )
        )

    # Each half of the documents is judged by a classifier that has only seen the other half.
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    unseen = classified(trained(ordinary.where(~half)), ordinary.where(half)).union(
        classified(trained(ordinary.where(half)), ordinary.where(~half))
    )
    # Rounded up, so that few different values are counted however many paragraphs there are.
    unsure = unseen.agg(F.percentile(F.ceil(F.col("chance") * 10_000), 0.99)).first()[0] or 0.0
    surer = F.col("chance") > max(unsure / 10_000, 0.3)
    by_family = known.where(F.col("family") != NONE).groupBy("family").agg(
        F.collect_list("terms").alias("notices")
    )
    common = F.transform(
        "notices",
        lambda n: F.size(F.array_intersect(n, "terms")) / F.least(F.size(n), F.col("n_terms")),
    )
    sure = surer & (F.col("match") >= least_match)
    return (
        classified(trained(ordinary), found)
        .where(F.col("mention") | surer)
        .join(F.broadcast(by_family), "family")
        .withColumn("match", F.array_max(common))
        .where(F.col("mention") | sure)
        .select(
            "doc_id",
            "paragraph",
            F.when(sure, F.col("family")).otherwise("unknown").alias("family"),
            F.col("chance").alias("probability"),
            "match",
        )
    )
