"""Find license notices in texts.

Texts are read in overlapping windows as long as a notice. Windows and notices
get MinHash signatures over word shingles; a shared band retrieves a notice, and
the exact share of its shingles around the window confirms it. Punctuation at the
edges of words doesn't count, so line ends and comment signs don't matter.

Some notices differ in a word or two, such as the version. Where a text holds what
only one of them says, the other license is not reported.

A window is at most an eighth of the notice off its true place. Where three
quarters of the shingles are there, the two sets then have a similarity of at
least 0.45, and 64 bands of two slots miss them with a probability under 1e-6.

How it scales
  * Notices are a fixed, small list that goes along with the tasks. Texts are read
    once, whole, without a shuffle.
  * Equal minima need a common shingle, so windows without any shingle of a
    notice are passed over at once. Nothing can be lost by that.

Defined cases
  * Null and empty texts have no notice. A notice that a text holds several
    times is reported once, with its best match, the first of equal ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmqc.llm.tables import read_table
from pmqc.llm.words import Words, hash_words, mix, row_chunks, shingle_runs, text_buffer

CHUNK = 1 << 20
BANDS = 64
SALTS = mix(np.arange(1, 2 * BANDS + 1, dtype=np.uint64))

CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution. "
)
GNU = (
    "This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} Public License as published "
    "by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
)

# Notices by SPDX id; several wordings of one license are numbered.
NOTICES = {
    "MIT/1": "Released under the MIT License.",
    "MIT/2": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "MIT/3": "Licensed under the MIT License.",
    "ISC/1": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "Apache-2.0/1": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0/2": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at"
    ),
    "GPL-3.0/1": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0/2": GNU.format("program", ":", "General", ",", "3"),
    "GPL-2.0/1": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-2.0/2": GNU.format("program", ";", "General", ";", "2"),
    "LGPL-2.1/1": GNU.format("library", ";", "Lesser General", ";", "2.1"),
    "LGPL-3.0/1": GNU.format("program", ":", "Lesser General", ",", "3"),
    "AGPL-3.0/1": GNU.format("program", ":", "Affero General", ",", "3"),
    "MPL-2.0/1": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at"
    ),
    "EPL-2.0/1": "made available under the terms of the Eclipse Public License 2.0",
    "BSD-2-Clause/1": CONDITIONS + "THIS SOFTWARE IS PROVIDED BY",
    "BSD-3-Clause/1": (
        CONDITIONS + "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission."
    ),
    "BSL-1.0/1": "Distributed under the Boost Software License, Version 1.0.",
    "Zlib/1": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
        "and redistribute it freely, subject to the following restrictions:"
    ),
    "Unlicense/1": "This is free and unencumbered software released into the public domain.",
    "CC-BY-NC-4.0/1": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0/1": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-4.0/2": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0/1": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-SA-4.0/2": "Licensed under CC BY-SA 4.0.",
    "LicenseRef-All-Rights-Reserved/1": "All rights reserved.",
}


def _words(texts: pa.Array) -> Words:
    return hash_words(*text_buffer(texts), bare=True)


def _bands(windows: np.ndarray) -> np.ndarray:
    """Band keys (windows x BANDS) of rows of shingles."""
    low = np.stack([mix(windows ^ s).min(axis=1) for s in SALTS], axis=1).reshape(len(windows), BANDS, 2)
    return mix(low[:, :, 0] + mix(low[:, :, 1]) + np.arange(BANDS, dtype=np.uint64))


@dataclass
class Scanner:
    names: list[str]
    sets: list[np.ndarray]
    bands: np.ndarray
    all_shingles: np.ndarray
    share: float
    rivals: list[list[int]]  # for each notice, those of other licenses that say nearly all it says

    @classmethod
    def of(cls, notices: Mapping[str, str], width: int, share: float) -> Scanner:
        runs = [shingle_runs(_words(pa.array([t])), width)[0] for t in notices.values()]
        named = [(n, r) for n, r in zip(notices, runs, strict=True) if len(r)]
        sets = [np.unique(r) for _, r in named]
        licenses = [n.split("/")[0] for n, _ in named]
        return cls(
            [n for n, _ in named],
            sets,
            np.concatenate([_bands(r[None, :]) for _, r in named]) if named else np.zeros((0, BANDS), np.uint64),
            np.unique(np.concatenate([r for _, r in named])) if named else np.zeros(0, np.uint64),
            share,
            [[m for m, t in enumerate(sets) if licenses[m] != licenses[n] and np.isin(s, t).mean() >= share] for n, s in enumerate(sets)],
        )

    def outdone(self, notice: int, near: np.ndarray) -> bool:
        """Whether the shingles ``near`` a match have what only a rival says, and nothing that only the notice says."""
        own = self.sets[notice]
        for rival in self.rivals[notice]:
            other = self.sets[rival]
            if np.isin(near, np.setdiff1d(other, own)).any() and not np.isin(near, np.setdiff1d(own, other)).any():
                return True
        return False

    def find(self, run: np.ndarray, rows: np.ndarray) -> dict[tuple[int, int], tuple[float, int]]:
        """{(row, notice): (share of its shingles, first word)} of shingles in text order."""
        best: dict[tuple[int, int], tuple[float, int]] = {}
        if not len(self.all_shingles):
            return best
        at = np.minimum(np.searchsorted(self.all_shingles, run), len(self.all_shingles) - 1)
        hits = np.flatnonzero(self.all_shingles[at] == run)
        firsts = np.searchsorted(rows, rows[hits])
        ends = np.searchsorted(rows, rows[hits], "right")
        for size in sorted({len(s) for s in self.sets}):
            step = max(1, size // 4)
            notices = [i for i, s in enumerate(self.sets) if len(s) == size]
            # Windows of ``size`` shingles on a grid from the row's start that hold a hit.
            place = (hits - firsts) // step
            back = -(-size // step)
            cells = np.unique(np.concatenate([np.stack([firsts + np.maximum(place - k, 0) * step, ends], axis=1) for k in range(back)]), axis=0) if len(hits) else np.zeros((0, 2), np.int64)
            for low in range(0, len(cells), 4096):
                begin, end = cells[low : low + 4096].T
                index = np.minimum(begin[:, None] + np.arange(size), end[:, None] - 1)
                keys = _bands(run[index])
                for n in notices:
                    for w in np.flatnonzero((keys == self.bands[n]).any(axis=1)).tolist():
                        row = int(rows[begin[w]])
                        first = max(int(begin[w]) - step, int(np.searchsorted(rows, row)))
                        around = run[first : min(int(begin[w]) + size + step, int(end[w]))]
                        held = np.isin(around, self.sets[n])
                        share = len(np.unique(around[held])) / size
                        reach = max((len(self.sets[m]) for m in self.rivals[n]), default=0)
                        near = run[max(first - reach, int(np.searchsorted(rows, row))) : min(int(begin[w]) + size + reach, int(end[w]))]
                        if share >= self.share and not self.outdone(n, near):
                            start = first + int(held.argmax()) - int(np.searchsorted(rows, row))
                            old = best.get((row, n), (0.0, 0))
                            best[row, n] = max(old, (share, start), key=lambda x: (x[0], -x[1]))
        return best


def find_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES, share: float = 0.75, width: int = 5) -> DataFrame:
    """(doc_id, notice, containment, first_word) for each notice that a text holds.

    ``containment`` is the share of the notice's shingles found together. A notice
    of fewer than ``width`` words is one shingle of its own length.
    """
    widths: dict[int, dict[str, str]] = {}
    for name, text in notices.items():
        widths.setdefault(min(width, len(_words(pa.array([text])).hashes)), {})[name] = text
    scanners = {w: Scanner.of(some, w, share) for w, some in widths.items() if w}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = text_buffer(batch.column(1))
            for low, high in row_chunks(offsets, CHUNK):
                words = _words(batch.column(1).slice(low, high - low))
                found = {(r, s.names[n]): x for w, s in scanners.items() for (r, n), x in s.find(*shingle_runs(words, w)).items()}
                rows = pa.array([low + r for r, _ in found], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(rows),
                        pa.array([n for _, n in found], pa.string()),
                        pa.array([s for s, _ in found.values()], pa.float64()),
                        pa.array([w for _, w in found.values()], pa.int64()),
                    ],
                    names=["doc_id", "notice", "containment", "first_word"],
                )

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(scan, "doc_id long, notice string, containment double, first_word long")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every whole text of ``documents``, with their SPDX ids."""
    found = find_licenses(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.split_part("notice", F.lit("/"), F.lit(1)).alias("license"), "notice", "containment", "first_word")
