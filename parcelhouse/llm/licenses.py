"""Finding licence notices inside documents with MinHash over overlapping windows.

Words are runs of letters and digits in lower case, so punctuation and layout do not
matter. Word shingles of a document are cut into windows that overlap by half; MinHash
bands of each window retrieve the templates that share a band, and the exact share of the
template's shingles found in the window decides. The number of bands is set so that a
notice is missed with a probability below one in ten thousand.

A template shorter than the usual five words is one shingle of all its words. NULL and empty
texts hold no notice; repeated rows are scanned one by one.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from importlib import resources

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from parcelhouse.llm.shingles import LETTERS_AND_DIGITS, shingle_hashes, word_hashes
from parcelhouse.llm.tables import read_table, text_values

_GNU = ("is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
        "Free Software Foundation, either version {} of the License, or (at your option) any later version")
_GNU_LICENSES = (("GPL", "General Public License", ("2", "3")), ("LGPL", "Lesser General Public License", ("2.1", "3")),
                 ("AGPL", "Affero General Public License", ("3",)))
_CREATIVE_COMMONS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                     ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))


def gnu_notices() -> Iterator[tuple[str, str]]:
    """The notice for source files and the usual short forms of each GNU licence."""
    for short, name, versions in _GNU_LICENSES:
        for version in versions:
            label = f"{short}-{version if '.' in version else version + '.0'}"
            yield label, _GNU.format(name, version)
            yield label, f"under the terms of the GNU {name} version {version} as published by the Free Software Foundation"
            yield label, f"GNU {name} version {version}"
            yield label, f"GNU {name} v{version}"


def full_texts() -> Iterator[tuple[str, str]]:
    """The whole texts of common licences, from the files named after them."""
    for file in sorted((resources.files("parcelhouse.llm") / "license_texts").iterdir(), key=lambda f: f.name):
        if file.name.endswith(".txt"):
            yield file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")


#: Notices by licence identifier; several wordings of one licence are listed apart.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("all-rights-reserved", "All rights reserved"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("Apache-2.0", "Licensed under the Apache License 2.0"),
    *((name, f"{verb} under {words} {name} License") for name in ("MIT", "ISC", "BSD")
      for verb in ("Licensed", "Released", "Distributed", "Available") for words in ("the", "the terms of the")
      if (name, verb, words) != ("MIT", "Released", "the")),
    *gnu_notices(),
    *((f"CC-{short}-4.0", f"Creative Commons {name} 4.0 International") for short, name in _CREATIVE_COMMONS),
    *((f"CC-{short}-3.0", f"Creative Commons {name} 3.0 Unported") for short, name in _CREATIVE_COMMONS),
    *((f"CC-{short}-4.0", f"Licensed under CC {short} 4.0") for short in ("BY-ND", "BY-NC-SA", "BY-NC-ND")),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    *full_texts(),
)
WORDS_IN_SHINGLE = 5
#: Share of a template's shingles that a window must hold.
CONTAINMENT = 0.8
#: Highest probability of missing a notice that is there.
MISS = 1e-4
#: Stands for shingles that would run from one text into the next.
_BETWEEN = np.uint64(2**64 - 1)


def bands_needed(similarity: float, rows: int = 1, miss: float = MISS) -> int:
    """Bands of `rows` MinHash values that leave a pair of that similarity without a common band at most `miss` often."""
    return math.ceil(math.log(miss) / math.log(1 - similarity**rows))


@dataclass(frozen=True)
class Template:
    name: str
    shingles: np.ndarray
    half: int  # windows are two halves long and start at every half
    minima: np.ndarray  # one MinHash value for each band


def prepare(templates: tuple[tuple[str, str], ...], containment: float = CONTAINMENT) -> dict[int, list[Template]]:
    """Templates by the number of words in their shingles, with the MinHash bands that each needs."""
    prepared = defaultdict(list)
    for name, text in templates:
        words = word_hashes(text, LETTERS_AND_DIGITS)
        if not len(words):
            continue
        width = min(WORDS_IN_SHINGLE, len(words))
        shingles = np.unique(shingle_hashes(words, width))
        half = 1 << (len(shingles) - 1).bit_length()
        # The least similar window: the template only just contained, all other shingles different,
        # and one for the end of a text.
        shared = math.ceil(containment * len(shingles))
        bands = bands_needed(shared / (2 * half + 1 + len(shingles) - shared))
        prepared[width].append(Template(name, shingles, half, np.array([banded(shingles, i).min() for i in range(bands)])))
    return dict(prepared)


def banded(shingles: np.ndarray, band: int) -> np.ndarray:
    """The hash function of a band: the upper half of a product, mixed with the lower."""
    product = shingles * np.uint64((2 * band + 1) * 0x9E3779B97F4A7C15 % 2**64 | 1)
    return product ^ product >> np.uint64(32)


def candidates(shingles: np.ndarray, templates: list[Template]) -> Iterator[tuple[Template, np.ndarray]]:
    """For each template, the starts of the windows that share a band with it."""
    longest = max(t.half for t in templates)
    padded = np.append(shingles, np.full(-len(shingles) % longest + longest, _BETWEEN))
    alike = {id(t): np.zeros(len(padded) // t.half - 1, bool) for t in templates}
    for band in range(max(len(t.minima) for t in templates)):
        least, half = banded(padded, band), 1
        while True:
            wanted = [t for t in templates if t.half == half and band < len(t.minima)]
            if wanted:
                window = np.minimum(least[:-1], least[1:])
                for t in wanted:
                    alike[id(t)] |= window == t.minima[band]
            if half == longest:
                break
            least, half = np.minimum(least[::2], least[1::2]), 2 * half
    for t in templates:
        yield t, np.flatnonzero(alike[id(t)]) * t.half


def notices(texts: list[str], prepared: dict[int, list[Template]],
            containment: float = CONTAINMENT) -> list[tuple[int, str, float, int]]:
    """Text number, licence, containment and first word's number of each notice; of overlapping ones the best."""
    words = [word_hashes(text, LETTERS_AND_DIGITS) for text in texts]
    ends = np.cumsum([len(w) for w in words])
    joined = np.concatenate(words) if words else np.zeros(0, np.uint64)
    found = set()
    for width, templates in prepared.items():
        if len(joined) < width:
            continue
        shingles = shingle_hashes(joined, width)
        for end in ends[:-1]:
            shingles[max(0, end - width + 1):end] = _BETWEEN
        for template, starts in candidates(shingles, templates):
            for start in starts:
                window = shingles[start:start + 2 * template.half]
                hits = start + np.flatnonzero(np.isin(window, template.shingles))
                owners = np.searchsorted(ends, hits, "right")
                for owner in np.unique(owners):
                    own = hits[owners == owner]
                    share = len(np.unique(shingles[own])) / len(template.shingles)
                    if share >= containment:
                        first = int(own[0] - (ends[owner - 1] if owner else 0))
                        found.add((int(owner), -share, -len(template.shingles), first, template.name))
    kept: dict[int, list[tuple[int, int]]] = defaultdict(list)
    rows = []
    for owner, share, size, first, name in sorted(found):
        if all(first - size <= a or b <= first for a, b in kept[owner]):
            kept[owner].append((first, first - size))
            rows.append((owner, name, -share, first))
    return rows


def scan(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, id_column: str = "doc_id",
         text_column: str = "text") -> DataFrame:
    """One row per notice: document, licence, share of the template found, number of its first word."""
    shared = docs.sparkSession.sparkContext.broadcast(prepare(templates))
    schema = StructType([StructField(id_column, docs.schema[id_column].dataType), StructField("license", StringType()),
                         StructField("containment", DoubleType()), StructField("first_word", LongType())])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 50):
                part = batch.iloc[at:at + 50]
                found = notices(list(text_values(part.iloc[:, 1])), shared.value)
                yield pd.DataFrame([(part.iloc[row, 0], *rest) for row, *rest in found], columns=schema.names)

    return docs.select(id_column, text_column).mapInPandas(search, schema)


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return scan(read_table(spark, folder, "documents"))
