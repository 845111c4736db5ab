"""License notices in texts, told apart by how well each known wording predicts them.

Every wording is compared word by word with the places that share a piece of it,
across line breaks and comment signs. Where few words differ, the passage is
compressed with zstandard, once alone and once with the wording as a raw
dictionary; of wordings for the same words, the one that saves most bytes is
reported, with its differences."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.tables import read

# Usual wordings of license notices, by SPDX identifier.
WORDINGS = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at',
    ],
    "MIT": [
        "Released under the MIT License.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
    ],
    "LGPL-2.0": [
        "This work is licensed under the GNU Library General Public License, version 2.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version.",
    ],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version.",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
}
# Names and versions that tell licenses apart. Where a wording has one, the text must have it word for word.
TELLING = re.compile(
    r"(?i)apache license|mit license|gnu (?:(?:lesser|library|affero) )?general public license|bsd \d-clause|cc by[a-z-]* [\d.]*\d"
    r"|creative commons attribution[a-z-]* [\d.]*\d|version [\d.]*\d")
SIGNS = re.compile(r"[^\w\s]*")
WORD = re.compile(r"[^\W_]+(?:[.+/'-][^\W_]+)*")
MOST_DIFFERENT = 0.15  # of a wording's words

NOTICE = "doc_id long, start int, end int, license string, reduction double, missing array<string>, added array<string>"
NOTICE_NAMES = ["doc_id", "start", "end", "license", "reduction", "missing", "added"]


def _shown(text: str, start: int, end: int) -> str:
    """A word with the signs around it, in lower case."""
    while start and not text[start - 1].isspace():
        start -= 1
    while end < len(text) and not text[end].isspace():
        end += 1
    return text[start:end].lower()


class Match(NamedTuple):
    """A wording in a text: places of the words they share, words of the wording that the text lacks, and words that stand among the rest of it."""
    at: list[int]
    missing: list[int]
    added: list[int]


def align(wording: list[str], words: list[str]) -> Match:
    """The place in ``words`` that differs least from the wording; what stands before or behind it is other text."""
    cost = [[0] * (len(words) + 1)]
    for i, word in enumerate(wording, 1):
        above, row = cost[-1], [i]
        for j, other in enumerate(words):
            row.append(above[j] if word == other else 1 + min(above[j + 1], row[j]))
        cost.append(row)
    i, j = len(wording), cost[-1].index(min(cost[-1]))
    at, missing, added = [], [], []
    while i:
        if j and wording[i - 1] == words[j - 1]:
            i, j = i - 1, j - 1
            at.append(j)
        elif j and cost[i][j] == cost[i][j - 1] + 1:
            j -= 1
            added.append(j)
        else:
            i -= 1
            missing.append(i)
    return Match(at[::-1], missing[::-1], added[::-1])


class Notice(NamedTuple):
    start: int
    end: int
    license: str
    reduction: float
    missing: list[str]
    added: list[str]


class Wording:
    def __init__(self, name: str, text: str):
        self.name = name
        spans = [m.span() for m in WORD.finditer(text)]
        self.words, self.shown = [text[a:b].lower() for a, b in spans], [_shown(text, a, b) for a, b in spans]
        self.telling = [[i for i, (a, b) in enumerate(spans) if m.start() <= a and b <= m.end()] for m in TELLING.finditer(text)]
        self.allowed = int(MOST_DIFFERENT * len(self.words))
        raw = zstandard.ZstdCompressionDict(" ".join(text.lower().split()).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=19, dict_data=raw, write_content_size=False)
        # Each difference spoils one piece at most, so a text with the wording has one of them word for word.
        edges = [len(self.words) * i // (self.allowed + 1) for i in range(self.allowed + 2)]
        self.pieces = [(a, self.words[a:b]) for a, b in zip(edges, edges[1:], strict=False)]


    def accepts(self, match: Match) -> bool:
        """Whether few words differ, and none of those that tell the license from others."""
        if len(match.missing) + len(match.added) > self.allowed:
            return False
        present = [i for i in range(len(self.words)) if i not in match.missing]
        place = dict(zip(present, match.at, strict=True))
        return all(name[0] in place and all(place.get(i) == place[name[0]] + i - name[0] for i in name) for name in self.telling)


class Matcher:
    def __init__(self, wordings: dict[str, list[str]]):
        self.plain = zstandard.ZstdCompressor(level=19, write_content_size=False)
        self.known = [Wording(name, text) for name, texts in wordings.items() for text in texts]
        self.pieces: dict[str, list[tuple[int, int, list[str]]]] = {}
        for i, wording in enumerate(self.known):
            for offset, piece in wording.pieces:
                self.pieces.setdefault(piece[0], []).append((i, offset, piece))
        # For a quick look at whole columns; other signs than ASCII letters and digits count as blanks here.
        pieces = {r"[^0-9A-Za-z]+".join(map(re.escape, piece)) for wording in self.known for _, piece in wording.pieces}
        self.hint = "|".join(sorted(pieces))
        self.sizes = lru_cache(10_000)(self._sizes)

    def _sizes(self, i: int, passage: str) -> tuple[int, int]:
        """Compressed bytes of a passage alone and with a wording."""
        return len(self.plain.compress(passage.encode())), len(self.known[i].compressor.compress(passage.encode()))

    def _matches(self, words: list[str]) -> Iterator[tuple[int, Match]]:
        """All wordings that differ little from some place in ``words``."""
        places = {(i, at - offset) for at, word in enumerate(words) for i, offset, piece in self.pieces.get(word, ()) if words[at: at + len(piece)] == piece}
        for i, at in sorted(places):
            wording = self.known[i]
            low = max(0, at - wording.allowed)
            found = align(wording.words, words[low: at + len(wording.words) + wording.allowed])
            if wording.accepts(found):
                yield i, Match([low + j for j in found.at], found.missing, [low + j for j in found.added])

    def notices(self, text: str) -> list[Notice]:
        """The notices in a text. Of wordings that share words of it, the one that saves most bytes is reported."""
        spans = [m.span() for m in WORD.finditer(text)]
        ranked = []
        for i, match in self._matches([text[a:b].lower() for a, b in spans]):
            start, end = spans[match.at[0]][0], spans[match.at[-1]][1]
            alone, known = self.sizes(i, " ".join(text[start:end].lower().split()))
            ranked.append((known - alone, len(match.missing) + len(match.added), i, start, end, 1 - known / alone, match))
        taken: set[int] = set()
        found = []
        for _, _, i, start, end, reduction, match in sorted(ranked):
            if taken.isdisjoint(match.at):
                taken.update(match.at)
                end = SIGNS.match(text, end).end()
                added = [_shown(text, *spans[j]) for j in match.added]
                found.append(Notice(start, end, self.known[i].name, reduction, [self.known[i].shown[j] for j in match.missing], added))
        return sorted(found)


def license_notices(documents: DataFrame, wordings: dict[str, list[str]] = WORDINGS) -> DataFrame:
    """One row for each notice in ``documents`` (doc_id, text, ...): its span in code points, license, the
    compression gained and the words that differ. Null and empty texts have none; repeated rows give repeated notices."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(wordings)
        for batch in batches:
            batch = batch.filter(pc.match_substring_regex(batch.column(1), matcher.hint, ignore_case=True))
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows += [(doc_id, *notice) for notice in matcher.notices(text.as_py())]
            if rows:
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), TYPES, strict=True)], NOTICE_NAMES)
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text is not null").mapInArrow(run, NOTICE)


TYPES = [pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.string())]


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the number of license notices, their licenses and the number of words that differ from the known wordings."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    found = license_notices(documents).groupBy("doc_id").agg(
        F.count("*").alias("n_notices"), F.array_join(F.array_sort(F.collect_set("license")), ",").alias("licenses"),
        F.sum(F.size("missing") + F.size("added")).alias("n_different"))
    return documents.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("n_notices", F.lit(0)).alias("n_notices"), F.coalesce("licenses", F.lit("")).alias("licenses"),
        F.coalesce("n_different", F.lit(0)).alias("n_different"))
