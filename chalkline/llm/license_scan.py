"""Fuzzy matching of short license notices, tolerant of typos and OCR errors.

A notice that allows k edits is split into k + 1 seeds, so any match must contain at least one seed
exactly. A single Aho-Corasick automaton finds all seeds, and a fuzzy regex with a bounded edit
distance verifies only the spans around them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import DataFrame

from chalkline.llm.batches import SharedBroadcast, text_or_empty, with_computed_columns
from chalkline.llm.words import PUNCTUATION_SPLIT_TABLE

_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SCAN_SCHEMA = """
    n_words long,
    notices array<struct<
        label string, phrase string, word long, start long, end long, edits int, similarity double
    >>
"""


class Notice(NamedTuple):
    """A ``phrase`` identifying the license ``label``, allowing up to ``edits`` character edits."""

    label: str
    phrase: str
    edits: int = 0


# Names of the most common licenses. These require an exact match.
LICENSE_NAMES = (
    Notice("mit", "mit license"),
    Notice("apache", "apache license"),
    Notice("gpl", "general public license"),
)
# Standard license wording. Edit limits are low enough that no phrase matches another license's.
LICENSE_WORDING = (
    Notice("mit", "under the MIT License", 1),
    Notice("mit", "Permission is hereby granted, free of charge", 4),
    Notice("apache", "under the Apache License", 2),
    Notice("apache", "Apache License, Version 2.0", 2),
    Notice("gpl", "GNU General Public License", 2),
    Notice("lgpl", "Lesser General Public License", 2),
    Notice("agpl", "Affero General Public License", 2),
    Notice("mpl", "Mozilla Public License", 2),
    Notice("bsd", "Redistribution and use in source and binary forms", 4),
    Notice("cc-by", "Creative Commons Attribution", 2),
    Notice("cc-by", "CC BY 4.0"),
    Notice("cc-by-nc", "Attribution-NonCommercial", 2),
    Notice("cc-by-nc", "CC BY-NC"),
    Notice("cc-by-nd", "Attribution-NoDerivatives", 2),
    Notice("cc-by-nd", "CC BY-ND"),
    Notice("cc-by-sa", "Attribution-ShareAlike", 2),
    Notice("cc-by-sa", "CC BY-SA"),
    Notice("public-domain", "released into the public domain", 2),
    Notice("all-rights-reserved", "All rights reserved", 1),
    # British spellings of names that are too short to allow an edit.
    Notice("mit", "MIT Licence"),
    Notice("apache", "Apache Licence"),
    Notice("gpl", "General Public Licence"),
    # SPDX identifiers require an exact match, as one edit would turn GPL into LGPL or MPL.
    Notice("mit", "SPDX-License-Identifier: MIT"),
    Notice("apache", "SPDX-License-Identifier: Apache"),
    Notice("gpl", "SPDX-License-Identifier: GPL"),
    Notice("lgpl", "SPDX-License-Identifier: LGPL"),
    Notice("agpl", "SPDX-License-Identifier: AGPL"),
    Notice("mpl", "SPDX-License-Identifier: MPL"),
    Notice("bsd", "SPDX-License-Identifier: BSD"),
)


def scan_licenses(
    docs_df: DataFrame,
    notices: Sequence[Notice] = (*LICENSE_NAMES, *LICENSE_WORDING),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add each text's word count, ``n_words``, and its matched ``notices``, ordered by position.

    Texts and phrases are normalized before matching: they are split on non-alphanumeric ASCII
    characters, joined with single spaces, and A-Z is lowercased. Matches span whole words. Each has
    a ``label`` and ``phrase``, the zero-based index of its first ``word``, ``start`` and ``end``
    character offsets in the original text, its edit distance (``edits``), and a ``similarity``
    from 0 to 1.

    A null or empty text has no words and no notices, and long texts are not truncated. Different
    notices may overlap, and those with the same start follow the order of ``notices``. Each row is
    scanned independently, so duplicate rows get the same result, and empty input returns no rows.
    Existing ``n_words`` and ``notices`` columns are replaced, and all other columns pass through.
    """
    scanner = SharedBroadcast(docs_df.sparkSession, LicenseScanner(notices))
    return with_computed_columns(
        docs_df,
        _SCAN_SCHEMA,
        lambda texts: map(scanner.value.scan, texts),
        text_or_empty(text_column),
    )


class LicenseScanner:
    """Match a list of notices using a seed automaton and fuzzy regex verification."""

    def __init__(self, notices: Sequence[Notice]) -> None:
        self._notices = list(dict.fromkeys(notices))
        self._phrases = [
            _normalize_spacing(notice.phrase.encode()).strip(" ")
            for notice in self._notices
        ]
        self._verifiers = []
        seeds = defaultdict(list)
        for notice_id, (notice, phrase) in enumerate(zip(self._notices, self._phrases)):
            if not 0 <= notice.edits < len(phrase):
                raise ValueError(
                    f"{notice.phrase!r} is too short for {notice.edits} edits"
                )
            offsets = [
                len(phrase) * i // (notice.edits + 1) for i in range(notice.edits + 2)
            ]
            for start, end in pairwise(offsets):
                seeds[phrase[start:end]].append((notice_id, end))
            self._verifiers.append(
                [
                    regex.compile(f"(?:{regex.escape(phrase)}){{e<={edits}}}")
                    for edits in range(notice.edits + 1)
                ]
            )
        self._seeds = ahocorasick.Automaton()
        for seed, postings in seeds.items():
            self._seeds.add_word(seed, postings)
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        normalized = _normalize_spacing(text)
        matches = sorted(self._matches(normalized))
        words = (
            list(_WORD_PATTERN.finditer(text.decode(errors="replace")))
            if matches
            else []
        )
        results, word_index, prev_start = [], -1, 0
        for start, notice_id, end, edits in matches:
            word_index = word_index + normalized.count(" ", prev_start, start)
            prev_start = start
            span = (
                words[word_index].start(),
                words[word_index + normalized.count(" ", start, end)].end(),
            )
            similarity = 1 - edits / len(self._phrases[notice_id])
            results.append(
                (*self._notices[notice_id][:2], word_index, *span, edits, similarity)
            )
        return normalized.count(" ") - 1, results

    def _matches(self, normalized: str) -> Iterator[tuple[int, int, int, int]]:
        """Yield verified matches, dropping fuzzy ones that overlap a better one for that notice."""
        verified = set()
        for notice_id, start, end in set(self._candidates(normalized)):
            for edits, verifier in enumerate(self._verifiers[notice_id]):
                if verifier.fullmatch(normalized[start:end]):
                    verified.add((edits, start, end, notice_id))
                    break
        covered_offsets = defaultdict(set)
        for edits, start, end, notice_id in sorted(verified):
            if not edits or covered_offsets[notice_id].isdisjoint(range(start, end)):
                covered_offsets[notice_id].update(range(start, end))
                yield start, notice_id, end, edits

    def _candidates(self, normalized: str) -> Iterator[tuple[int, int, int]]:
        """Yield word-aligned candidate spans near the notice boundaries implied by a seed match."""

        def find_nearby_spaces(offset: int, tolerance: int) -> list[int]:
            window = range(
                max(offset - tolerance, 0), min(offset + tolerance + 1, len(normalized))
            )
            return [i for i in window if normalized[i] == " "]

        for last_index, postings in (
            self._seeds.iter(normalized) if self._notices else ()
        ):
            for notice_id, seed_end in postings:
                boundary, tolerance = (
                    last_index - seed_end,
                    self._notices[notice_id].edits,
                )
                for start in find_nearby_spaces(boundary, tolerance):
                    for end in find_nearby_spaces(
                        boundary + 1 + len(self._phrases[notice_id]), tolerance
                    ):
                        if start < end:
                            yield notice_id, start + 1, end


def _normalize_spacing(text: bytes) -> str:
    """Join a text's words with single spaces, adding a leading and a trailing space."""
    return b" ".join(
        [b"", *text.translate(PUNCTUATION_SPLIT_TABLE).split(), b""]
    ).decode(errors="replace")
