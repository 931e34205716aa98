"""License detection using exact phrase matching and an exact set-similarity join of text blocks with templates.

A block is a sentence. It matches a template if it contains a given fraction of the template's distinct words. The join
is PPJoin (Xiao, Wang, Lin and Yu, 2008), adapted to containment. Words are sorted by ascending corpus frequency. A
block and a template with enough overlap must then share a word in their prefixes, so only prefixes are joined. Length
and positional filters prune candidate pairs before the full sets are compared. There are no false negatives.

Only built-in Spark functions are used. The templates are size-limited and broadcast, so frequent words cause no skew.
"""

import math
import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    exists,
    explode,
    flatten,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from datalathe.functions.columns import (
    array_literal,
    require_columns,
    select_without_pushdown,
)
from datalathe.llm.frames import (
    PASSTHROUGH_COLUMN,
    optional_text,
    pack_passthrough,
    unpack_passthrough,
    valid_text,
)
from datalathe.runtime import collect_bounded, scratch_table

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A block ends at a sentence boundary or a blank line. A period before a digit, as in "v. 2.0", is not a boundary.
BLOCK_END_PATTERN = r"[.!?]\s++(?![0-9])|\n[ \t\r]*+\n"
MAX_TEMPLATES = 20_000
MAX_TEMPLATE_WORDS = 200_000


class Template(NamedTuple):
    """One sentence of a license notice.

    A matching block is assigned ``label`` only if it contains all ``key_words`` and the contiguous ``key_phrase``.
    """

    label: str
    text: str
    key_words: str = ""
    key_phrase: str = ""

    @property
    def required(self) -> set[str]:
        """The distinct words in ``key_words`` and ``key_phrase``."""
        return set(_words(f"{self.key_words} {self.key_phrase}"))


# Phrases that name a license explicitly, and the standard sentences of common notices.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
_GNU_GRANT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General"
    " Public License as published by the Free Software Foundation, either version {} of the License, or any later"
    " version"
)
# Labels for common SPDX identifiers, which source files use as one-line license declarations.
SPDX_LABELS = {
    "AGPL-3.0": "agpl-3",
    "Apache-2.0": "apache-2",
    "BSD-2-Clause": "bsd",
    "BSD-3-Clause": "bsd",
    "BSL-1.0": "boost",
    "CC-BY-4.0": "cc-by",
    "CC-BY-SA-4.0": "cc-by-sa",
    "CC0-1.0": "cc0",
    "EPL-2.0": "epl-2",
    "GPL-2.0": "gpl-2",
    "GPL-3.0": "gpl-3",
    "ISC": "isc",
    "LGPL-2.1": "lgpl-2",
    "LGPL-3.0": "lgpl-3",
    "MIT": "mit",
    "MPL-2.0": "mpl-2",
    "Unlicense": "unlicense",
}
# Full names of the Creative Commons licenses.
_CREATIVE_COMMONS_NAMES = {
    "cc-by": "Attribution",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-sa": "Attribution-ShareAlike",
}
TEMPLATES = [
    Template("agpl-3", _GNU_GRANT.format("Affero ", 3), "gnu affero 3"),
    Template(
        "agpl-3",
        "Licensed under the GNU Affero General Public License, version 3",
        "gnu affero 3",
    ),
    Template("all-rights-reserved", "All rights reserved", key_phrase="all rights"),
    Template("apache-2", "Licensed under the Apache License, Version 2.0", "apache 2"),
    Template(
        "boost", "Distributed under the Boost Software License, Version 1.0", "boost"
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ),
    Template("bsd", "Released under the BSD License", "bsd"),
    Template("cc-by", "Licensed under CC BY 4.0", key_phrase="cc by"),
    Template(
        "cc-by",
        "Licensed under a Creative Commons Attribution 4.0 International License",
        "attribution",
    ),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0", key_phrase="cc by nc"),
    Template(
        "cc-by-nc",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "attribution noncommercial",
    ),
    Template("cc-by-nc-nd", "Licensed under CC BY-NC-ND 4.0", key_phrase="cc by nc nd"),
    Template(
        "cc-by-nc-nd",
        "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
        "attribution noncommercial noderivatives",
    ),
    Template("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0", key_phrase="cc by nc sa"),
    Template(
        "cc-by-nc-sa",
        "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "attribution noncommercial sharealike",
    ),
    Template("cc-by-nd", "Licensed under CC BY-ND 4.0", key_phrase="cc by nd"),
    Template(
        "cc-by-nd",
        "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "attribution noderivatives",
    ),
    Template("cc-by-sa", "Licensed under CC BY-SA 4.0", key_phrase="cc by sa"),
    Template(
        "cc-by-sa",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "attribution sharealike",
    ),
    Template("cc0", "Dedicated to the public domain under CC0 1.0", "cc0"),
    Template("gpl-2", _GNU_GRANT.format("", 2), "gnu 2"),
    Template(
        "gpl-2", "Licensed under the GNU General Public License, version 2", "gnu 2"
    ),
    Template("gpl-2", "under the GPLv2", "gplv2"),
    Template("gpl-3", _GNU_GRANT.format("", 3), "gnu 3"),
    Template(
        "gpl-3", "Licensed under the GNU General Public License, version 3", "gnu 3"
    ),
    Template("gpl-3", "under the GPLv3", "gplv3"),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted",
        "fee",
    ),
    Template("lgpl-2", _GNU_GRANT.format("Lesser ", 2.1), "gnu lesser 2"),
    Template(
        "lgpl-2",
        "Licensed under the GNU Lesser General Public License, version 2.1",
        "gnu lesser 2",
    ),
    Template(
        "lgpl-2",
        "Licensed under the GNU Library General Public License, version 2",
        key_phrase="gnu library",
    ),
    Template("lgpl-3", _GNU_GRANT.format("Lesser ", 3), "gnu lesser 3"),
    Template(
        "lgpl-3",
        "Licensed under the GNU Lesser General Public License, version 3",
        "gnu lesser 3",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files, to deal in the Software without restriction",
    ),
    Template("mit", "Released under the MIT License", key_phrase="mit license"),
    Template("mit", "Released under the MIT Licence", key_phrase="mit licence"),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "mozilla 2",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        "unencumbered",
    ),
    *(
        Template(label, f"under the Creative Commons {name} License", name)
        for label, name in _CREATIVE_COMMONS_NAMES.items()
    ),
    *(
        Template(
            label,
            f"SPDX-License-Identifier: {name}",
            f"spdx {name}",
            key_phrase=name if "-" in name else "",
        )
        for name, label in SPDX_LABELS.items()
    ),
]


def collect_templates(df: DataFrame) -> list[Template]:
    """Collect templates from a small table with ``label``, ``text`` and optional ``key_words`` and ``key_phrase``.

    The result is deduplicated and sorted. Rows with a null label or text are dropped.
    """
    require_columns(df, ["label", "text"])
    templates_df = df.select(*(optional_text(df, name) for name in Template._fields))
    templates_df = templates_df.dropna(subset=["label", "text"]).fillna("").distinct()
    return sorted(
        Template(*row)
        for row in collect_bounded(templates_df, MAX_TEMPLATES, "license templates")
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Scan each document for licenses and return ``n_words``, ``places``, ``matches``, ``labels`` and ``score``.

    Words are lowercased runs of ASCII letters, digits and non-ASCII characters. ``places`` lists each phrase occurrence
    with its zero-based starting ``word`` index and its ``label``. ``matches`` lists the zero-based ``block`` and
    ``template`` pairs whose ``containment`` is at least ``threshold``. A match is accepted if the block contains its
    keywords and key phrase, unless another such match in the block has a strict superset of its keywords. ``labels``
    holds the sorted labels of all phrase occurrences and accepted matches. ``score`` is the highest containment among
    accepted matches, or 0 if there are none. Null text is treated as empty and yields no places, matches or labels.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must lie in (0, 1], got {threshold}")
    word_sets = [set(_words(template.text)) for template in templates]
    if sum(map(len, word_sets)) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_WORDS:,} words; scan for them in several runs"
        )
    if not all(
        words and words >= template.required
        for template, words in zip(templates, word_sets)
    ):
        raise ValueError("every template needs words, its key words among them")

    vocabulary = sorted(set().union(*word_sets))
    key_phrases = sorted(
        {
            _pad_words(template.key_phrase)
            for template in templates
            if _words(template.key_phrase)
        }
    )
    features_df = scratch_table(
        _extract_match_features(
            docs.select(pack_passthrough(keep), valid_text()),
            vocabulary,
            phrases,
            key_phrases,
        )
    )
    blocks_df = features_df.select(
        "row", posexplode("blocks").alias("block", "own")
    ).select("row", "block", "own.*")
    matches_df = _containment_join(blocks_df, templates, threshold)
    by_block_df = matches_df.groupBy("row", "block").agg(
        collect_list(struct(matches_df.drop("row").columns)).alias("matches")
    )
    by_block_df = by_block_df.withColumn("earned", _most_specific_matches())
    by_doc_df = by_block_df.groupBy("row").agg(
        *(flatten(collect_list(name)).alias(name) for name in ("matches", "earned"))
    )
    joined_df = features_df.drop("blocks").join(by_doc_df, "row", "left")
    labels = array_union(col("places.label"), coalesce(col("earned.label"), array()))
    matches = transform("matches", lambda match: match.dropFields("keys", "has_keys"))
    return unpack_passthrough(
        joined_df.select(
            PASSTHROUGH_COLUMN,
            "n_words",
            "places",
            sort_array(coalesce(matches, array())).alias("matches"),
            sort_array(labels).alias("labels"),
            coalesce(array_max("earned.containment"), lit(0.0)).alias("score"),
        )
    )


def _extract_match_features(
    df: DataFrame,
    vocabulary: list[str],
    phrases: Mapping[str, str],
    key_phrases: list[str],
) -> DataFrame:
    """Extract phrase positions and each block's vocabulary words and key phrases in a single pass over the text."""
    # The Kelvin sign is the only non-ASCII character that lower() maps to a plain ASCII letter.
    lowercased = lower(
        replace("text", lit("\N{KELVIN SIGN}"), lit("\N{REPLACEMENT CHARACTER}"))
    )
    sentences = transform(
        split(lowercased, BLOCK_END_PATTERN),
        lambda block: regexp_extract_all(block, lit(WORD_PATTERN), 0),
    )
    df = select_without_pushdown(df, PASSTHROUGH_COLUMN, sentences.alias("sentences"))
    blocks = transform(
        "sentences",
        lambda sentence: array_distinct(
            F.filter(sentence, lambda word: word.isin(vocabulary))
        ),
    )
    blocks = zip_with(
        "sentences",
        blocks,
        lambda sentence, vocab_words: _block_features(
            sentence, vocab_words, key_phrases
        ),
    )
    df = select_without_pushdown(
        df,
        PASSTHROUGH_COLUMN,
        flatten("sentences").alias("words"),
        blocks.alias("blocks"),
    )
    positions = [array().cast("ARRAY<STRUCT<word LONG, label STRING>>")]
    positions += [
        _phrase_positions(_words(phrase), label) for phrase, label in phrases.items()
    ]
    return df.select(
        PASSTHROUGH_COLUMN,
        monotonically_increasing_id().alias("row"),
        size("words").cast("long").alias("n_words"),
        sort_array(concat(*positions)).alias("places"),
        "blocks",
    )


def _block_features(
    sentence: Column, vocab_words: Column, key_phrases: list[str]
) -> Column:
    """Return a struct of a sentence's vocabulary words and the key phrases it contains.

    The phrase search is skipped unless the sentence contains the longest word of at least one key phrase.
    """
    prefilter_words = sorted({max(phrase.split(), key=len) for phrase in key_phrases})
    padded_sentence = concat(lit(" "), array_join(sentence, " "), lit(" "))
    phrase_search = F.filter(
        array_literal(key_phrases, "string"),
        lambda phrase: contains(padded_sentence, phrase),
    )
    matched_phrases = when(
        exists(vocab_words, lambda word: word.isin(prefilter_words)), phrase_search
    ).otherwise(array())
    return struct(vocab_words.alias("words"), matched_phrases.alias("key_phrases"))


def _phrase_positions(phrase: list[str], label: str) -> Column:
    """Return every position in ``words`` at which the phrase starts, tagged with ``label``."""

    def match_at(word: Column, position: Column) -> Column:
        is_match = (word == phrase[0]) & (
            F.slice("words", position + 1, len(phrase))
            == array_literal(phrase, "string")
        )
        return when(
            is_match,
            struct(position.cast("long").alias("word"), lit(label).alias("label")),
        )

    matches = when(array_contains("words", phrase[0]), transform("words", match_at))
    return array_compact(matches.otherwise(array()))


def _containment_join(
    blocks_df: DataFrame, templates: Sequence[Template], threshold: float
) -> DataFrame:
    """Join blocks (row, block, words, key_phrases) to templates, with one row per pair that meets the threshold."""
    word_sets = [set(_words(template.text)) for template in templates]
    word_counts = dict(
        blocks_df.select(explode("words").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    # Ranks are negated positions in descending frequency order, so rare words sort first and common ones look up fast.
    words_by_frequency = sorted(
        set().union(*word_sets), key=lambda word: (-word_counts.get(word, 0), word)
    )
    rank_by_word = {
        word: -position for position, word in enumerate(words_by_frequency, 1)
    }

    prefix_entries = []
    for template_id, (template, words) in enumerate(zip(templates, word_sets)):
        ranks, required_overlap = sorted(map(rank_by_word.get, words)), max(
            math.ceil(threshold * len(words) - 1e-9), 1
        )
        keyword_ranks = sorted(map(rank_by_word.get, template.required))
        entry = {
            "template": template_id,
            "label": template.label,
            "wanted": ranks,
            "needed": required_overlap,
            "keys": keyword_ranks,
        }
        entry["key_phrase"] = _pad_words(template.key_phrase)
        prefix_entries += [
            entry | {"token": token}
            for token in ranks[: len(ranks) - required_overlap + 1]
        ]
    entry_type = """struct<
        template int, label string, wanted array<long>, needed int, keys array<long>, key_phrase string, token long>"""
    index_df = blocks_df.sparkSession.range(1).select(
        inline(array_literal(prefix_entries, entry_type))
    )

    min_overlap = min((entry["needed"] for entry in prefix_entries), default=1)
    vocab_array = array_literal(words_by_frequency, "string")
    ranks = sort_array(
        transform("words", lambda word: -array_position(vocab_array, word))
    )
    ranked_df = select_without_pushdown(
        blocks_df.filter(size("words") >= min_overlap),
        "row",
        "block",
        "key_phrases",
        ranks.alias("ranks"),
    )
    prefix = F.slice("ranks", 1, size("ranks") - min_overlap + 1)
    probes_df = ranked_df.select("*", posexplode(prefix).alias("position", "token"))
    length_filter = size("ranks") >= col("needed")
    positional_filter = size("ranks") - col("position") >= col("needed")
    candidates_df = probes_df.join(broadcast(index_df), "token").filter(
        length_filter & positional_filter
    )
    overlap = array_intersect("ranks", "wanted")
    has_phrase = (trim("key_phrase") == "") | array_contains(
        "key_phrases", col("key_phrase")
    )
    return candidates_df.filter(
        (size(overlap) >= col("needed")) & (array_min(overlap) == col("token"))
    ).select(
        "row",
        "block",
        "template",
        "label",
        (size(overlap) / size("wanted")).alias("containment"),
        "keys",
        ((size(array_except("keys", "ranks")) == 0) & has_phrase).alias("has_keys"),
    )


def _most_specific_matches() -> Column:
    """Filter a block's ``matches`` to those that have all their keywords and are not superseded by another.

    A match that has keywords is superseded by one that satisfies a strict superset of them.
    """

    def supersedes(other: Column, match: Column) -> Column:
        has_more_keywords = size(other["keys"]) > size(match["keys"])
        is_superset = (size(match["keys"]) > 0) & (
            size(array_except(match["keys"], other["keys"])) == 0
        )
        return other.has_keys & is_superset & has_more_keywords

    return F.filter(
        "matches",
        lambda match: match.has_keys
        & ~exists("matches", lambda other: supersedes(other, match)),
    )


def _pad_words(phrase: str) -> str:
    """Join and pad the phrase's words with spaces so that a substring search matches only whole words."""
    return f" {' '.join(_words(phrase))} "


def _words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.lower())
