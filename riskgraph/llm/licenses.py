"""License notice detection with a positional index of rare words, using only built-in expressions.

A template is the text of a notice, with its required key phrases in braces. Its anchors are the
words of its first key phrase with the lowest document frequency in the corpus. Each anchor found
in a text votes, through its postings, for a candidate start position. When all of a template's
anchors agree on a position, its key phrases are verified and the match is scored by the
IDF-weighted fraction of template words in the surrounding window.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgraph.functions.core import nested_literal, let
from riskgraph.llm.corpus import other_columns, sanitized_text

# Matches a word in lowercased text: a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

ANCHORS_PER_TEMPLATE = 2

# Number of extra words, such as a year or copyright holder, a notice may add to its template.
SLACK_WORDS = 8

_COMPILED_TEMPLATES_TYPE = """array<struct<
    name: string, label: string, anchors: int, phrase: array<string>, more_phrases: array<string>,
    before: int, length: int, weights: array<struct<word: string, share: double>>
>>"""


@dataclass(frozen=True)
class LicenseTemplate:
    name: str
    label: str
    text: str

    @property
    def words(self) -> list[str]:
        return _words(self.text)

    @property
    def key_phrases(self) -> list[list[str]]:
        return [_words(phrase) for phrase in re.findall(r"\{(.*?)\}", self.text)]


# Standard notices for common licenses, plus the opening words of some full license texts.
LICENSE_TEMPLATES = (
    LicenseTemplate("mit-notice", "mit", "Released {under the MIT License}"),
    LicenseTemplate("mit-tag", "mit", "{SPDX-License-Identifier: MIT}"),
    LicenseTemplate(
        "mit-grant",
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "{without restriction}",
    ),
    LicenseTemplate(
        "apache-2-notice",
        "apache-2",
        "Licensed under the {Apache License, Version 2}.0",
    ),
    LicenseTemplate(
        "apache-2-short", "apache-2", "Licensed {under the Apache 2.0} License"
    ),
    LicenseTemplate(
        "apache-2-tag", "apache-2", "{SPDX-License-Identifier: Apache-2.0}"
    ),
    LicenseTemplate(
        "gpl-2-notice",
        "gpl-2",
        "licensed under the {GNU General Public License, version 2}",
    ),
    LicenseTemplate(
        "gpl-3-notice",
        "gpl-3",
        "licensed under the {GNU General Public License, version 3}",
    ),
    LicenseTemplate(
        "gpl-2-header",
        "gpl-2",
        "under the terms of the {GNU General Public License as published} by the Free Software "
        "Foundation; either {version 2} of the License",
    ),
    LicenseTemplate(
        "gpl-3-header",
        "gpl-3",
        "under the terms of the {GNU General Public License as published} by the Free Software "
        "Foundation, either {version 3} of the License",
    ),
    LicenseTemplate("gpl-2-tag", "gpl-2", "{SPDX-License-Identifier: GPL-2.0}"),
    LicenseTemplate("gpl-3-tag", "gpl-3", "{SPDX-License-Identifier: GPL-3.0}"),
    LicenseTemplate(
        "lgpl-notice",
        "lgpl",
        "under the terms of the {GNU Lesser General Public License}",
    ),
    LicenseTemplate(
        "agpl-notice",
        "agpl",
        "under the terms of the {GNU Affero General Public License}",
    ),
    LicenseTemplate(
        "mpl-2-notice", "mpl-2", "the terms of the {Mozilla Public License}, v. {2.0}"
    ),
    LicenseTemplate(
        "bsd-grant",
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, "
        "{are permitted} provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc-grant",
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee} is hereby granted",
    ),
    LicenseTemplate(
        "unlicense-grant",
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    LicenseTemplate("cc0-notice", "cc0", "{CC0 1.0} Universal"),
    LicenseTemplate("cc-by-notice", "cc-by", "Licensed under {CC BY 4.0}"),
    LicenseTemplate("cc-by-sa-notice", "cc-by-sa", "Licensed under {CC BY-SA} 4.0"),
    LicenseTemplate("cc-by-nd-notice", "cc-by-nd", "Licensed under {CC BY-ND} 4.0"),
    LicenseTemplate("cc-by-nc-notice", "cc-by-nc", "Licensed under {CC BY-NC} 4.0"),
    LicenseTemplate(
        "cc-by-title", "cc-by", "{Creative Commons Attribution 4.0} International"
    ),
    LicenseTemplate(
        "cc-by-sa-title", "cc-by-sa", "{Creative Commons Attribution-ShareAlike} 4.0"
    ),
    LicenseTemplate(
        "cc-by-nc-title", "cc-by-nc", "{Creative Commons Attribution-NonCommercial} 4.0"
    ),
    LicenseTemplate("rights-reserved", "all-rights-reserved", "{All rights reserved}"),
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES
) -> DataFrame:
    """Add `n_words` and the `notices` found in each full text, sorted by start and template.

    Each notice has a `start` (the zero-based word offset of its first key phrase), a `template`
    name, a `label` and a `score` of at most 1. Matching ignores case and punctuation, and notices
    may overlap. A null or empty text has no words and no notices. Duplicate rows are each scanned,
    and each counts toward the document frequencies.
    """
    if not templates or not all(
        template.key_phrases and all(template.key_phrases) for template in templates
    ):
        raise ValueError("Give some templates, each with a key phrase in braces.")
    words = F.regexp_extract_all(F.lower(sanitized_text()), F.lit(WORD_PATTERN), 0)
    vocabulary = sorted({word for template in templates for word in template.words})
    postings, compiled = _build_anchor_index(
        templates, _inverse_frequencies(docs, words, vocabulary)
    )

    def scan(words: Column) -> Column:
        notices = F.transform(
            _aligned(words, postings, compiled),
            lambda candidate: _verify_match(words, candidate, compiled),
        )
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.sort_array(F.array_compact(notices)).alias("notices"),
        )

    result_cols = F.inline(F.transform(F.array(words), scan))
    return docs.select(*other_columns(docs, "n_words", "notices"), result_cols)


def _words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.lower())


def _inverse_frequencies(
    docs: DataFrame, words: Column, vocabulary: list[str]
) -> dict[str, float]:
    """Return the IDF of each vocabulary word. An empty-string sentinel counts the documents."""
    matched_words = F.array_distinct(
        F.filter(words, lambda word: word.isin(vocabulary))
    )
    words_df = docs.select(F.explode(F.array_append(matched_words, "")).alias("word"))
    doc_freqs = dict(words_df.groupBy("word").count().collect())
    num_docs = doc_freqs.get("", 0)
    return {
        word: math.log((num_docs + 2) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }


def _build_anchor_index(
    templates: Sequence[LicenseTemplate], idf: dict[str, float]
) -> tuple[dict, Column]:
    """Return the postings for each anchor word and the compiled templates used for verification."""
    postings, compiled = {}, []
    for template_id, template in enumerate(templates):
        first_phrase, *other_phrases = template.key_phrases
        offsets_by_idf = sorted(
            range(len(first_phrase)), key=lambda offset: -idf[first_phrase[offset]]
        )
        anchors = offsets_by_idf[:ANCHORS_PER_TEMPLATE]
        for offset in anchors:
            postings.setdefault(first_phrase[offset], []).append(
                {"template": template_id, "offset": offset}
            )
        total_idf = sum(idf[word] for word in template.words)
        compiled.append(
            {
                "name": template.name,
                "label": template.label,
                "anchors": len(anchors),
                "phrase": first_phrase,
                "more_phrases": [f" {' '.join(words)} " for words in other_phrases],
                "before": len(_words(template.text.partition("{")[0])),
                "length": len(template.words),
                "weights": [
                    {"word": word, "share": idf[word] / total_idf}
                    for word in template.words
                ],
            }
        )
    return postings, nested_literal(compiled, _COMPILED_TEMPLATES_TYPE)


def _aligned(words: Column, postings: dict, compiled: Column) -> Column:
    """Return the candidate (`template`, `start`) pairs on which all the template's anchors agree."""
    index = nested_literal(
        postings, "map<string, array<struct<template: int, offset: int>>>"
    )
    anchor_positions = F.array_compact(
        F.transform(
            words, lambda word, position: F.when(word.isin(list(postings)), position)
        )
    )

    def get_votes(position: Column) -> Column:
        return F.transform(
            F.element_at(index, F.get(words, position)),
            lambda posting: F.struct(
                posting["template"].alias("template"),
                (position - posting["offset"]).alias("start"),
            ),
        )

    def filter_candidates(votes: Column) -> Column:
        def matches_all_anchors(vote: Column, idx: Column) -> Column:
            last_idx = idx + F.get(compiled, vote["template"])["anchors"] - 1
            return (vote["start"] >= 0) & (vote == F.get(votes, last_idx))

        return F.filter(votes, matches_all_anchors)

    return let(
        F.sort_array(F.flatten(F.transform(anchor_positions, get_votes))),
        filter_candidates,
    )


def _verify_match(words: Column, candidate: Column, compiled: Column) -> Column:
    """Return the scored notice for a candidate match, or null if a key phrase is missing."""
    template = F.get(compiled, candidate["template"])
    start = candidate["start"]
    window_start = F.greatest(start - template["before"] - SLACK_WORDS, F.lit(0))
    window_end = start - template["before"] + template["length"] + SLACK_WORDS

    def build_notice(window_words: Column) -> Column:
        window_text = F.concat(F.lit(" "), F.array_join(window_words, " "), F.lit(" "))
        has_phrases = (
            F.slice(words, start + 1, F.size(template["phrase"])) == template["phrase"]
        ) & F.forall(
            template["more_phrases"], lambda phrase: window_text.contains(phrase)
        )
        missing = F.filter(
            template["weights"],
            lambda weight: ~F.array_contains(window_words, weight.word),
        )
        score = F.aggregate(missing, F.lit(1.0), lambda acc, weight: acc - weight.share)
        fields = {
            "start": start,
            "template": template["name"],
            "label": template["label"],
        }
        aliased_cols = (
            value.alias(name) for name, value in {**fields, "score": score}.items()
        )
        return F.when(has_phrases, F.struct(*aliased_cols))

    return let(
        F.slice(words, window_start + 1, window_end - window_start), build_notice
    )
