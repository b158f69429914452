"""License notices in documents.

Notices are short lines or long texts, often re-wrapped or slightly changed. MinHash values of overlapping
windows retrieve the templates that a document may hold; the share of a template's five-word shingles
that the document really has then decides. Notices of fewer than five words have to occur word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railcast.llm.tables import let, read_table

#: Published license and rights notices, as their authors ask for them to be stated, and SPDX lines.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("All-Rights-Reserved", "All rights reserved."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("BSD", "SPDX-License-Identifier: BSD-2-Clause"),
    ("BSD", "SPDX-License-Identifier: BSD-3-Clause"),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0"),
    ("MPL-2.0", "SPDX-License-Identifier: MPL-2.0"),
)
SHINGLE = 5
LEAST_SHARE = 0.8
#: Shingles in a block. A window is two blocks, and a template's band values come from parts of one block,
#: so every part of a template lies in one window and makes up at least half of it.
BLOCK = 8
#: One value each: a part of a template in a window is missed with probability 2**-BANDS at most.
BANDS = (0, 0x2545F4914F6CDD1D, -0x61C8864680B583EB, 0x5851F42D4C957F2D, -0x3B314601E57A13AD, 0x14057B7EF767814F, -0x7A1435883D4D519D, 0x369DEA0F31A53F85)


def plain_words(text: Column) -> Column:
    """The words in order; case and punctuation do not count."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def phrase(words: Column) -> Column:
    """The words with a blank around each, so that one phrase contains another only at whole words."""
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def shingle_hashes(words: Column) -> Column:
    """Hashes of the five-word shingles in order."""
    starts = lambda w: F.when(F.size(w) >= SHINGLE, F.sequence(F.lit(0), F.size(w) - SHINGLE)).otherwise(F.array().cast("array<int>"))
    return let(words, lambda w: F.transform(starts(w), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(SHINGLE)))))


def band_values(hashes: Column, blocks_per_window: int) -> Column:
    """The MinHash values of all windows. Each band orders the hashes anew by flipping bits of its own."""
    n_blocks = F.ceil(F.size(hashes) / BLOCK).cast("int")
    blocks = F.when(n_blocks > 0, F.sequence(F.lit(0), n_blocks - 1)).otherwise(F.array().cast("array<int>"))

    def of_band(band: int, flip: int) -> Column:
        flipped = hashes if flip == 0 else F.transform(hashes, lambda h: h.bitwiseXOR(F.lit(flip)))
        least = let(flipped, lambda x: F.transform(blocks, lambda b: F.array_min(F.slice(x, b * BLOCK + 1, BLOCK))))
        if blocks_per_window == 2:
            least = let(least, lambda m: F.transform(m, lambda v, b: F.least(v, F.get(m, b + 1))))
        return F.transform(least, lambda v: v.bitwiseXOR(F.lit(band)))  # equal values of different bands differ

    return F.flatten(F.array(*(of_band(band, flip) for band, flip in enumerate(BANDS))))


def template_table(spark: SparkSession, templates=TEMPLATES) -> list:
    """Per template its name, phrase, distinct shingles and band values; those of up to BLOCK/2 shingles have no bands."""
    rows = spark.createDataFrame(list(templates), "license string, notice string").select("license", plain_words(F.col("notice")).alias("w"))
    rows = rows.where(F.size("w") > 0).select("license", phrase(F.col("w")).alias("phrase"), shingle_hashes(F.col("w")).alias("s"))
    small = F.size("s") <= BLOCK // 2
    return rows.select("license", "phrase", F.array_distinct("s").alias("s"), F.when(~small, band_values(F.col("s"), 1)).alias("bands")).collect()


def license_matches(docs: DataFrame, templates=TEMPLATES) -> DataFrame:
    """``docs`` rows as ``doc`` with ``licenses``: the names found, sorted, each once; empty if none.

    A template shorter than half a block is looked up with windows of one shingle, whose MinHash value is
    the shingle itself. Null, empty and short texts hold nothing. Every row is judged on its own, whole.
    """
    known = template_table(docs.sparkSession, templates)
    longs = lambda values: F.array(*map(F.lit, values)).cast("array<bigint>")
    in_bands = longs(sorted({v for t in known for v in t.bands or ()}))
    single = longs(sorted({v for t in known if t.bands is None for v in t.s}))

    none = F.array().cast("array<string>")

    def found_short(text: Column) -> Column:
        return F.array_compact(F.array(*(F.when(text.contains(t.phrase), F.lit(t.license)) for t in known if not t.s)).cast("array<string>"))

    def found_long(hashes: Column) -> Column:
        share = lambda t: F.size(F.array_intersect(longs(t.s), hashes)) >= LEAST_SHARE * len(t.s)
        names = F.array(*(F.when(share(t), F.lit(t.license)) for t in known if t.s)).cast("array<string>")
        retrieved = F.arrays_overlap(hashes, single) | F.arrays_overlap(band_values(hashes, 2), in_bands)
        return F.when(retrieved, F.array_compact(names)).otherwise(none)

    found = lambda words: F.array_sort(F.array_distinct(F.concat(let(phrase(words), found_short), let(shingle_hashes(words), found_long))))
    return docs.select(F.struct("*").alias("doc"), let(plain_words(F.col("text")), found).alias("licenses"))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licenses that each document names."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return license_matches(docs).select("doc.doc_id", "licenses", (F.size("licenses") > 0).alias("has_license"))
