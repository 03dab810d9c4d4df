"""Find license notices and whole license texts in documents, also with small changes.

Winnowed fingerprints of the notices form an inverted index. A document that
shares fingerprints with a notice is aligned with it word by word within a band
around the shared place, which gives the part of the notice found and where it lies.
License texts are long, so they are aligned only with parts of a document that
share a good part of their fingerprints, within a wider band.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marklink.llm.arrays import Words, byte_class, chunks, windows, words

#: Customary notices by which a text states its license, by SPDX identifier.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version"],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation; either version 2 of the License, or (at your option) any later version"],
    "LGPL-2.1": [
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published "
        "by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version"],
    "LGPL-3.0": [
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published "
        "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"],
    "AGPL-3.0": [
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published "
        "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction"],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License",
                  "Licensed under CC BY 4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
    "CC0-1.0": ["dedicated to the public domain under CC0 1.0 Universal"],
}

GRAM, WINNOW = 3, 2
BAND = 6
LEAST_COVERAGE = 0.8
#: Share of a license text's fingerprints that is left where every fifth word has changed, with some room.
SHARED = 0.25
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def winnow(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and their first words: the least hash of every ``WINNOW`` neighbouring word n-grams."""
    found, first = windows(w, GRAM)
    if len(found) < WINNOW:
        return found, first
    least = np.lib.stride_tricks.sliding_window_view(found, WINNOW).argmin(axis=1) + np.arange(len(found) - WINNOW + 1)
    edges = np.flatnonzero(np.diff(first) > 1)  # a row's last and the next row's first n-gram stay in, too
    kept = np.unique(np.concatenate([least, edges, edges + 1, [0, len(found) - 1]]))
    return found[kept], first[kept]


def align(notice: np.ndarray, text: np.ndarray, shift: int, band: int = BAND) -> tuple[int, int, int]:
    """Best alignment of a notice with part of a text, with word ``i`` within ``band`` words of word ``i + shift``.

    A matching word counts 1, a skipped or changed one -1. Returns the matched words and the text range they span.
    """
    width = 2 * band + 1
    near = np.zeros(len(notice) + width, np.uint64)
    low = shift - band  # the text's word that ``near`` starts with
    own = text[max(low, 0):max(low + len(near), 0)]
    near[max(-low, 0):max(-low, 0) + len(own)] = own
    # One number holds an alignment's score, its matched words and its first word, so that the largest is the best.
    point, one = 1 << 42, 1 << 21
    across = np.arange(width) * point
    row = np.zeros(width + 1, np.int64)
    best, end = 0, low
    for i, word in enumerate(notice):
        go_on = np.where(row[:-1] > 0, row[:-1] + (point + one), point + one + i + np.arange(width))
        now = np.where(near[i:i + width] == word, go_on, row[:-1] - point)
        now = np.maximum(now, row[1:] - point)
        row[:-1] = np.maximum(np.maximum.accumulate(now + across) - across, 0)
        at = int(row.argmax())
        if row[at] // one > best // one:
            best, end = int(row[at]), low + i + at + 1
    return best // one % one, low + best % one, end


def license_texts() -> dict[str, str]:
    """The whole texts of common licenses, by SPDX identifier."""
    return {p.stem: p.read_text("utf-8") for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}


class TextIndex:
    """Words of whole license texts, and their fingerprints with the places where they first occur."""

    def __init__(self, texts: dict[str, str]):
        self.texts: list[tuple[str, np.ndarray, np.ndarray, np.ndarray]] = []
        for name, text in texts.items():
            data = np.frombuffer(text.encode(), np.uint8)
            w = words(data, np.array([0, len(data)]), ALPHANUMERIC, lower=True)
            prints, at = winnow(w)
            known, first = np.unique(prints, return_index=True)
            self.texts.append((name, w.hash, known, at[first]))
        self.known = np.unique(np.concatenate([np.empty(0, np.uint64), *(t[2] for t in self.texts)]))
        self.fewest = SHARED * min((len(t[2]) for t in self.texts), default=np.inf)

    def find(self, text: np.ndarray, prints: np.ndarray, at: np.ndarray, least: float) -> list[tuple[int, int, int, int, str]]:
        """Licenses in one text, given its known fingerprints: matched words, words of the license, start, end, name."""
        out = []
        if len(prints) < self.fewest:
            return out
        for name, own, known, first_at in self.texts:
            mine = np.isin(prints, known)
            places = at[mine]
            shifts = places - first_at[np.searchsorted(known, prints[mine])]
            room = int(len(own) / least) + 1
            while len(places) >= SHARED * len(known):
                inside = np.searchsorted(places, places + room) - np.arange(len(places))
                best = int(inside.argmax())
                if inside[best] < SHARED * len(known):
                    break
                first = int(places[best])
                # A copy may lack a fifth of the license or have as much in between, so the band is a quarter of it.
                shift = int(np.median(shifts[best:best + inside[best]]))
                n, start, end = align(own, text, shift, room - len(own) + BAND)
                if n >= least * len(own):
                    out.append((n, len(own), start, end, name))
                    left = (places < min(start, first)) | (places >= max(end, first + 1))
                else:
                    left = (places < first) | (places >= first + room // 2)
                places, shifts = places[left], shifts[left]
        return out


class NoticeIndex:
    """Fingerprints of notices, each with the notice and the place in it, and whole license texts beside them."""

    def __init__(self, notices: dict[str, list[str]], texts: dict[str, str] | None = None):
        self.texts = TextIndex(texts or {})
        self.notices: list[tuple[str, np.ndarray]] = []
        self.places: dict[int, list[tuple[int, int]]] = {}
        for name, texts in notices.items():
            for data, offsets in chunks(pa.array(texts, pa.string())):
                for a, b in zip(offsets[:-1], offsets[1:]):
                    w = words(data[a:b], np.array([0, b - a]), ALPHANUMERIC, lower=True)
                    self.notices.append((name, w.hash))
                    for h, at in zip(*winnow(w)):
                        self.places.setdefault(int(h), []).append((len(self.notices) - 1, int(at)))
        self.known = np.sort(np.array(list(self.places), np.uint64))
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.known >> np.uint64(48)] = True

    def scan(self, column: pa.Array, least: float) -> list[list[dict]]:
        """For each text, the notices and licenses found, with coverage and word range; of overlapping ones the best."""
        out = []
        for data, offsets in chunks(column):
            w = words(data, offsets, ALPHANUMERIC, lower=True)
            found, first = winnow(w)
            whole = np.flatnonzero(np.isin(found, self.texts.known))
            edges = np.searchsorted(first[whole], w.row)
            kept = np.flatnonzero(self.maybe[found >> np.uint64(48)])
            kept = kept[np.isin(found[kept], self.known)]
            near: dict[int, set[tuple[int, int]]] = {}
            for h, at, row in zip(found[kept], first[kept], np.searchsorted(w.row, first[kept], "right") - 1):
                for notice, place in self.places[int(h)]:
                    near.setdefault(int(row), set()).add((notice, int(at - w.row[row]) - place))
            for row in range(len(offsets) - 1):
                text = w.hash[w.row[row]:w.row[row + 1]]
                hits, done = [], {}
                for notice, shift in sorted(near.get(row, ())):
                    if notice in done and shift - done[notice] <= BAND // 2:
                        continue  # within the band that was just aligned
                    done[notice] = shift
                    name, own = self.notices[notice]
                    n, start, end = align(own, text, shift)
                    if n >= least * len(own):
                        hits.append((2 * n - len(own), n / len(own), -start, end, name))
                mine = whole[edges[row]:edges[row + 1]]
                for n, size, start, end, name in self.texts.find(text, found[mine], first[mine] - w.row[row], least):
                    hits.append((2 * n - size, n / size, -start, end, name))
                chosen: list[dict] = []
                for _, coverage, start, end, name in sorted(hits, reverse=True):
                    if all(end <= c["start"] or -start >= c["end"] for c in chosen):
                        chosen.append({"license": name, "coverage": coverage, "start": -start, "end": end})
                out.append(sorted(chosen, key=lambda c: c["start"]))
        return out


def find_licenses(documents: DataFrame, notices: dict[str, list[str]] | None = None,
                  least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """License notices and license texts in every document row.

    ``documents`` holds ``doc_id, text``; other columns are ignored. ``notices`` maps licenses to their customary
    texts; without it, those of ``NOTICES`` and the whole texts of common licenses are sought. Returns ``doc_id, licenses``: an array of ``license, coverage`` (share of the notice's words found) and
    ``start, end`` (words of the document, counted from 0, end exclusive), by place; it is empty for a null or
    empty text. Of overlapping ones that with the most words found, less those missing, stays.
    """
    index = NoticeIndex(notices) if notices else NoticeIndex(NOTICES, license_texts())

    @F.arrow_udf("array<struct<license:string,coverage:double,start:bigint,end:bigint>>")
    def scan(text: pa.Array) -> pa.Array:
        kind = pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())])
        return pa.array(index.scan(text, least_coverage), pa.list_(kind))

    return documents.select("doc_id", scan.asNondeterministic()("text").alias("licenses"))
