"""Find licence notices in documents.

Windows of words are compared with licence templates by the Dice coefficient of their word bigrams,
so a notice is found on lines of its own, inside a sentence and in front of other text. A window can
only reach the required score if it holds one of a few bigrams of the template; paragraphs without
any of these are passed over.
"""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Licence notices and short licence texts as their owners publish them.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the \"Software\"), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
        "to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of "
        "the GNU General Public License as published by the Free Software Foundation, either version "
        "3 of the License, or (at your option) any later version.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of "
        "the GNU General Public License as published by the Free Software Foundation; either version "
        "2 of the License, or (at your option) any later version.",
    ],
    "LGPL-2.0": [
        "This work is licensed under the GNU Library General Public License, version 2.",
        "This library is free software; you can redistribute it and/or modify it under the terms of "
        "the GNU Library General Public License as published by the Free Software Foundation; either "
        "version 2 of the License, or (at your option) any later version.",
    ],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of "
        "the GNU Lesser General Public License as published by the Free Software Foundation; either "
        "version 2.1 of the License, or (at your option) any later version.",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of "
        "the GNU Lesser General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version.",
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of "
        "the GNU Affero General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version.",
    ],
    "MPL-1.1": [
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the "
        "\"License\"); you may not use this file except in compliance with the License. You may obtain "
        "a copy of the License at http://www.mozilla.org/MPL/",
    ],
    "MPL-2.0": [
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/.",
    ],
    "BSD": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this permission "
        "notice appear in all copies.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International "
                  "License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 "
                     "International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                     "International License."],
}


def normalised(text: Column) -> Column:
    """Lower case; all but letters, digits and line ends is space."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")


def template_bigrams(templates: dict[str, list[str]]) -> list[tuple[str, Counter]]:
    """The licence and the counted word bigrams of every template."""
    words = [(name, re.sub(r"[\W_]+", " ", text.lower()).split())
             for name, texts in templates.items() for text in texts]
    return [(name, Counter(zip(w, w[1:]))) for name, w in words]


def telling_bigrams(forms: list[tuple[str, Counter]], ratio: float) -> str:
    """Pattern of bigrams of which every passage that is close enough to a template holds one.

    Such a passage shares at least ``ratio`` of the template's bigrams, so it cannot miss all of
    any larger rest. The longest ones are taken, as they are rare in other texts.
    """
    seconds: dict[str, set[str]] = {}
    for _, pairs in forms:
        rest = (1 - ratio) * pairs.total() + 1e-9
        for one, two in sorted(pairs, key=lambda pair: (-len(pair[0] + pair[1]), pair)):
            if rest < 0:
                break
            seconds.setdefault(one, set()).add(two)
            rest -= pairs[one, two]
    return r"(?<![^ \n])(?:" + "|".join(
        f"{one}[ \\n]+(?:{'|'.join(sorted(twos))})" for one, twos in sorted(seconds.items())) + r")(?![^ \n])"


def notice_finder(forms: list[tuple[str, Counter]], least: float, ratio: float):
    """A function from normalised passages to the ``(license, dice)`` of the notices in each."""
    where: dict[tuple[str, str], list[int]] = {}
    for form, (_, pairs) in enumerate(forms):
        for pair in pairs:
            where.setdefault(pair, []).append(form)

    def notices(body: str) -> list[dict]:
        words = body.split()
        hits: dict[int, list] = {}
        for at, pair in enumerate(zip(words, words[1:])):
            for form in where.get(pair, ()):
                hits.setdefault(form, []).append((at, pair))
        close = []
        for form, found in hits.items():
            name, pairs = forms[form]
            size = pairs.total()
            enough = ratio * size - 1e-9
            for i, (start, _) in enumerate(found):
                last = i + max(int(enough), 1) - 1  # too few hits near by: no window can do
                if last >= len(found) or found[last][0] - start + 1 > size / ratio:
                    continue
                left, common, best = dict(pairs), 0, None
                for at, pair in found[i:i + int(size / ratio) + 1]:
                    if at - start + 1 > size / ratio:
                        break
                    if left[pair]:
                        left[pair] -= 1
                        common += 1
                        dice = 2 * common / (at - start + 1 + size)
                        if dice >= least and (best is None or (dice, common) > best[:2]):
                            best = (dice, common, name, start, at + 1)
                if best:
                    close.append(best)
        # Each place counts for its closest template only.
        taken, out = bytearray(len(words)), []
        for dice, _, name, start, end in sorted(close, reverse=True):
            if not any(taken[start:end]):
                taken[start:end] = b"\1" * (end - start)
                out.append({"license": name, "dice": dice})
        return out

    def find(bodies: pd.Series) -> pd.Series:
        return pd.Series([notices(body) for body in bodies], dtype=object)

    return find


def find_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None,
                  key: str = "doc_id", text: str = "text", least: float = 0.8) -> DataFrame:
    """``(key, license, dice, paragraph)`` for each licence found in a document.

    ``paragraph`` counts blank-line separated paragraphs from 0 and names the best match, the
    earliest on equal scores. Null and empty texts hold no licence. Rows with equal keys are
    reported together.
    """
    forms = template_bigrams(templates or TEMPLATES)
    ratio = least / (2 - least)  # 2 |A and B| / (|A| + |B|) >= least needs |A| / |B| within this
    notices = F.pandas_udf(notice_finder(forms, least, ratio), "array<struct<license string, dice double>>")
    paragraphs = docs.select(F.col(key).alias("key"), F.posexplode_outer(
        F.split(normalised(F.col(text).cast("string")), r"\n\s*\n")).alias("paragraph", "body"))
    named = (paragraphs.where(F.col("body").rlike(telling_bigrams(forms, ratio)))
             .select("key", "paragraph", F.inline(notices("body"))))
    top = named.groupBy("key", "license").agg(
        F.max(F.struct("dice", (-F.col("paragraph")).alias("back"))).alias("best"))
    return top.select(F.col("key").alias(key), "license", F.col("best.dice").alias("dice"),
                      (-F.col("best.back")).alias("paragraph"))
