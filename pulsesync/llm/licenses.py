"""Licence notices inside documents.

Text is normalised to lower-case words.  A passage matches a licence template
when the Dice coefficient of their sets of word pairs is high enough.  Passages
are found, not given: a run of word pairs that a template has too, with few
others between them, is one.  Its size bounds the templates worth comparing,
because the coefficient can reach a threshold t only if neither side has more
than (2 - t) / t times the pairs of the other.

Defined cases: null and wordless texts match nothing.  Where passages of two
templates overlap, the higher coefficient stays, then the longer passage.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

LIKENESS = 0.8

# licence, its name in notices and its version: siblings differ in few words, so each has its own templates
GNU = (
    ("GPL-1.0", "General", "1"),
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)
GNU_NOTICES = (
    "This work is licensed under the GNU {name} Public License, version {version}.",
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published "
    "by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published "
    "by the Free Software Foundation, version {version} of the License.",
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License version {version} "
    "as published by the Free Software Foundation.",
)
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def _sibling_templates() -> Iterator[tuple[str, str]]:
    for licence, name, version in GNU:
        for text in dict.fromkeys(notice.format(work=work, name=name, version=version) for notice in GNU_NOTICES for work in ("program", "library")):
            yield licence, text
    for code, name in CREATIVE_COMMONS.items():
        for version, scope in CREATIVE_COMMONS_VERSIONS.items():
            # NoDerivatives was called NoDerivs up to 3.0
            title = name if version == "4.0" else name.replace("NoDerivatives", "NoDerivs")
            yield f"CC-{code}-{version}", f"Licensed under CC {code} {version}."
            yield f"CC-{code}-{version}", f"This work is licensed under a Creative Commons {title} {version} {scope} License."


# licence and a notice that names it, or its short text
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ),
    ("proprietary", "All rights reserved."),
    *_sibling_templates(),
)

WORD = re.compile(r"[^\W_]+")


def pairs(words: list[str]) -> list[tuple[str, str]]:
    return list(zip(words, words[1:], strict=False))


class Scanner:
    def __init__(self, templates: tuple[tuple[str, str], ...], likeness: float):
        self.names = [name for name, _ in templates]
        listed = [pairs(WORD.findall(text.lower())) for _, text in templates]
        self.sets = [set(x) for x in listed]
        self.first = [x[0] for x in listed]
        self.likeness = likeness
        self.owners = defaultdict(list)
        for k, own in enumerate(self.sets):
            for pair in own:
                self.owners[pair].append(k)

    def _runs(self, template: int, hits: list[tuple[int, tuple]]) -> Iterator[tuple[int, int]]:
        """Ranges of pairs, each dense in pairs of the template."""
        cost = self.likeness / (2 - self.likeness)
        least = self.likeness * len(self.sets[template])
        start = end = best_end = hits[0][0]
        score = best = 0.0
        for at, pair in hits:
            left = score - cost * max(0, at - end - 1)
            if left < 0 or pair == self.first[template] and best_end - start + 1 >= least:
                if best:
                    yield start, best_end + 1
                start, left, best = at, 0.0, 0.0
            score, end = left + 1, at
            if score >= best:
                best, best_end = score, at
        yield start, best_end + 1

    def find(self, text: str) -> list[tuple[int, int, str, float]]:
        """(first word, words, licence, Dice coefficient) of every passage."""
        listed = pairs(WORD.findall(text.lower()))
        ratio = (2 - self.likeness) / self.likeness
        # a passage can only match if the text has that part of the template's pairs
        shared = self.owners.keys() & set(listed)
        counts = Counter(k for pair in shared for k in self.owners[pair])
        possible = {k for k, n in counts.items() if len(self.sets[k]) <= ratio * n + 1e-9}
        if not possible:
            return []
        owners = {pair: own for pair in shared if (own := possible.intersection(self.owners[pair]))}
        hits = defaultdict(list)
        for at, pair in enumerate(listed):
            for k in owners.get(pair, ()):
                hits[k].append((at, pair))
        found = []
        for k, where in hits.items():
            own = self.sets[k]
            for a, b in self._runs(k, where):
                passage = set(listed[a:b])
                if len(own) <= ratio * len(passage) and len(passage) <= ratio * len(own):
                    dice = 2 * len(own & passage) / (len(own) + len(passage))
                    if dice >= self.likeness:
                        found.append((-dice, a - b, a, b, self.names[k]))
        kept = []
        for dice, _, a, b, name in sorted(found):
            if all(b < x or y < a for x, y, *_ in kept):
                kept.append((a, b, name, -dice))
        return [(a, b - a + 1, name, dice) for a, b, name, dice in sorted(kept)]


def license_passages(
    docs: DataFrame,
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
    likeness: float = LIKENESS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per licence passage: id, ``license``, ``first_word``,
    ``n_words`` and ``dice``.  Templates have two words or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates, likeness)
        for batch in batches:
            owner, rows = [], []
            for i, text in enumerate(batch.column(1)):
                for row in scanner.find(text.as_py() or ""):
                    owner.append(i)
                    rows.append(row)
            first, words, names, dice = zip(*rows, strict=True) if rows else ((),) * 4
            columns = [pa.array(names, pa.string()), pa.array(first, pa.int64()), pa.array(words, pa.int64()), pa.array(dice, pa.float64())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int64())), *columns], names=["id", "license", "first_word", "n_words", "dice"]
            )

    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = dict(texts.dtypes)["id"]
    return texts.mapInArrow(run, f"id {kind}, license string, first_word bigint, n_words bigint, dice double").withColumnRenamed("id", id_col)


def licensed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every licence notice in the corpus."""
    return license_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
