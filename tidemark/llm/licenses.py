"""Licence scan: normalised text against licence templates by Dice coefficient over word bigrams.

A template matches a passage when ``2 * shared / (bigrams of both)`` reaches
``threshold``. A template of m bigrams can only match a text that shares at
least ``threshold * m / (2 - threshold)`` of them, so size bounds discard a
template before any passage is compared. For the others, every shared bigram
votes for the place where the template would begin, and the template is
compared with the passage of its own length there. The passage must also hold most of the
words that set the template apart from those of related licences. Notices are thus found
anywhere in a text, whatever stands around them and however lines are broken.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import free_name, text_of

#: Public licence notices by SPDX identifier, several wordings each.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance"
        " with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation"
        " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and"
        " to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public"
        " License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any"
        " later version.",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public"
        " License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any"
        " later version.",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    ),
    "GPL-1.0": (
        "GNU GENERAL PUBLIC LICENSE Version 1, February 1989",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public"
        " License as published by the Free Software Foundation; either version 1, or (at your option) any later version.",
    ),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)"
        " any later version.",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ),
    "LGPL-2.0": (
        "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General"
        " Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option)"
        " any later version.",
    ),
    "LGPL-2.1": (
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General"
        " Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option)"
        " any later version.",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    ),
    "AGPL-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)"
        " any later version.",
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-ND-4.0": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "CC-BY-NC-SA-4.0": (
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC-ND-4.0": (
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
        " following conditions are met:",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
        " following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of"
        " conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,"
        " this list of conditions and the following disclaimer in the documentation and/or other materials provided with the"
        " distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse"
        " or promote products derived from this software without specific prior written permission."
        " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\"",
    ),
    "BSD-2-Clause": (
        "Licensed under the BSD 2-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
        " following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of"
        " conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,"
        " this list of conditions and the following disclaimer in the documentation and/or other materials provided with the"
        " distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\"",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"
        " distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "Mozilla Public License Version 2.0",
    ),
    "ISC": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,"
        " provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "CC0-1.0": (
        "Licensed under CC0 1.0.",
        "This work is licensed under a Creative Commons Zero 1.0 Universal License.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "Creative Commons Legal Code CC0 1.0 Universal",
    ),
    "EPL-2.0": (
        "Licensed under the Eclipse Public License, version 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which"
        " is available at https://www.eclipse.org/legal/epl-2.0/",
    ),
    "EPL-1.0": (
        "Licensed under the Eclipse Public License, version 1.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which"
        " accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
}

_WORD = re.compile(r"\w+")

#: Templates of different licences are related from this Dice coefficient on.
RELATED = 0.5

RESULT = "matches array<struct<license: string, dice: double, start: long, end: long>>"


def bigrams(words: list[str]) -> set[tuple[str, str]]:
    return set(zip(words, words[1:]))


def dice(a: set, b: set) -> float:
    """Twice the shared members over the members of both sets; 0 for two empty sets."""
    return 2 * len(a & b) / (len(a) + len(b)) if a or b else 0.0


class TemplateIndex:
    """The templates' bigrams: which templates hold a bigram, and where."""

    def __init__(self, templates: dict[str, tuple[str, ...]], threshold: float):
        self.threshold = threshold
        self.templates = [(name, _WORD.findall(t.lower())) for name, texts in templates.items() for t in texts]
        self.sets = [bigrams(words) for _, words in self.templates]
        self.places: dict[tuple[str, str], list[tuple[int, int]]] = defaultdict(list)
        for number, (_, words) in enumerate(self.templates):
            for at, pair in enumerate(zip(words, words[1:])):
                self.places[pair].append((number, at))
        bags = [set(words) for _, words in self.templates]
        related = lambda a, b: self.templates[a][0] != self.templates[b][0] and dice(self.sets[a], self.sets[b]) >= RELATED
        #: For each template, its words that a related one lacks.
        self.apart = [[bags[a] - bags[b] for b in range(len(bags)) if related(a, b) and bags[a] - bags[b]] for a in range(len(bags))]
        # The subtrahend absorbs rounding, which could raise an exact bound by one.
        self.least = [ceil(threshold * len(s) / (2 - threshold) - 1e-9) for s in self.sets]

    def set_apart(self, number: int, passage: set[str]) -> bool:
        """Whether a passage holds most of the words that tell a template from each related one."""
        return all(len(own & passage) >= self.threshold * len(own) for own in self.apart[number])

    def matches(self, text: str) -> list[tuple[str, float, int, int]]:
        """The best non-overlapping matches of a whole text: licence, Dice, first and last code point (exclusive)."""
        words = _WORD.findall(text.lower())
        shared = self.places.keys() & set(zip(words, words[1:]))
        held = Counter(number for pair in shared for number in {n for n, _ in self.places[pair]})
        open_to = {number for number, count in held.items() if count >= self.least[number]}
        if not open_to:
            return []
        # Lower case can change a text's length, so places come from the text as written.
        spans = [m.span() for m in _WORD.finditer(text)]
        words = [text[start:end].lower() for start, end in spans]
        votes: Counter = Counter()
        for at, pair in enumerate(zip(words, words[1:])):
            if pair in shared:
                votes.update((number, at - offset) for number, offset in self.places[pair] if number in open_to)
        found = []
        for (number, start), _ in votes.items():
            name, template = self.templates[number]
            first, last = max(0, start), min(len(words), start + len(template))
            passage = bigrams(words[first:last])
            score = dice(passage, self.sets[number])
            if score >= self.threshold and self.set_apart(number, set(words[first:last])):
                # What the passage has of the template, less what it lacks: tells a licence from one that shares a paragraph.
                surplus = 2 * len(passage & self.sets[number]) - len(self.sets[number])
                found.append((score, surplus, -first, name, last))
        # The match with the largest surplus comes first; ties go to the higher score, the earlier place, the name.
        found.sort(key=lambda f: (-f[1], -f[0], -f[2], f[3]))
        taken = bytearray(len(words))
        chosen = []
        for score, _, negative, name, last in found:
            if not any(taken[-negative:last]):
                taken[-negative:last] = b"\1" * (last + negative)
                chosen.append((-negative, last, name, score))
        return [(name, round(score, 4), spans[first][0], spans[last - 1][1]) for first, last, name, score in sorted(chosen)]


def with_licenses(
    df: DataFrame,
    text: str = "text",
    into: str = "licenses",
    threshold: float = 0.8,
    templates: dict[str, tuple[str, ...]] = TEMPLATES,
) -> DataFrame:
    """``df`` with one more, last column: the licence notices in each whole text, in order of place.

    All rows and columns stay. A null or empty text, and one without a notice,
    gets an empty array. Where a column named ``into`` exists, the new one gets
    underscores at its end.
    """

    @F.pandas_udf(RESULT.split(" ", 1)[1])
    def scanned(texts: pd.Series) -> pd.Series:
        index = TemplateIndex(templates, threshold)
        fields = ("license", "dice", "start", "end")
        return pd.Series([[dict(zip(fields, m)) for m in index.matches(t)] for t in texts], dtype=object)

    return df.withColumn(free_name(df, into), scanned.asNondeterministic()(text_of(df, text)))
