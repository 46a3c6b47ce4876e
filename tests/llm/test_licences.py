"""Test licence matching and inheritance from parent directories. Owners and projects are fictional."""

import math
import random
import textwrap
from collections import Counter

import pytest

from linktally.llm.licence_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from linktally.llm.licences import (
    INHERITED,
    OWN_TEXT,
    UNRECOGNISED,
    LicenceMatcher,
    scan_licences,
)
from tests.llm.support import (
    ZipfTextGenerator,
    create_df,
    plain_words,
    add_conflicting_columns,
)
from tests.support import rows

FILE_SCHEMA = "doc_id BIGINT, path STRING, text STRING"
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."
GPL_HEADER = """/* Copyright (C) 2020 Ada Example
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 */
int main(void) { return 0; }"""


def make_licence_text(licence):
    longest_template = max(
        (text for template_licence, text in TEMPLATES if template_licence == licence),
        key=len,
    )
    return f"Copyright 2020 Ada Example\nAll rights reserved.\n\n{longest_template}"


def test_cosine_similarity_matches_dense_reference():
    licence_word_pairs = {
        (licence, word) for licence, text in TEMPLATES for word in plain_words(text)
    }
    doc_freq = Counter(word for _, word in licence_word_pairs)
    n_licences = len(dict(TEMPLATES))

    def compute_tfidf(text):
        weights = {
            word: (1 + math.log(n))
            * (1 + math.log(n_licences / (doc_freq[word] or n_licences)))
            for word, n in Counter(plain_words(text)).items()
        }
        return {
            word: weight / math.hypot(*weights.values())
            for word, weight in weights.items()
        }

    templates = [(licence, compute_tfidf(text)) for licence, text in sorted(TEMPLATES)]
    text_gen = ZipfTextGenerator(20)
    texts = [
        text_gen.edited(text, edits) for _, text in TEMPLATES for edits in (0, 1, 2)
    ]
    for text, licence, similarity in zip(
        texts, *LicenceMatcher().match(texts), strict=True
    ):
        text_vector = compute_tfidf(text)
        similarities = [
            (
                name,
                round(
                    sum(text_vector[word] * template[word] for word in shared_words), 9
                ),
            )
            for name, template in templates
            if len(shared_words := text_vector.keys() & template.keys()) >= 3
        ]
        expected = max(
            (pair for pair in similarities if pair[1] >= 0.8),
            key=lambda pair: pair[1],
            default=(None, None),
        )
        assert (licence, similarity) == pytest.approx(expected)


def test_detects_notices_regardless_of_formatting_or_position():
    text_gen = ZipfTextGenerator(21)
    cases = {
        GPL_HEADER: "GPL-2.0",
        GPL_HEADER.replace("version 2", "version 3").replace(
            "GNU", "GNU Affero"
        ): "AGPL-3.0",
        make_licence_text("MIT"): "MIT",
        make_licence_text("BSD-2-Clause").replace("\n", "\r\n"): "BSD-2-Clause",
        f"{textwrap.indent(make_licence_text('BSD-3-Clause'), '# ', bool)}\n\n{text_gen.text(5_000)}": "BSD-3-Clause",
        f"// SPDX-License-Identifier: MPL-2.0\n{text_gen.text(50)}": "MPL-2.0",
        f"{text_gen.text(300_000)}\nLicensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        f"{text_gen.text(50)}\nAll rights reserved.\n{text_gen.text(50)}": ALL_RIGHTS_RESERVED,
        "Mit.\nMit mit mit.": None,
        text_gen.text(500): None,
        "": None,
    }
    assert list(LicenceMatcher().match(list(cases))[0]) == list(cases.values())


def test_files_inherit_from_nearest_ancestor_licence_file(spark):
    rng = random.Random(22)
    folders = sorted(
        {
            "".join(rng.choices(["a/", "ab/", "b/"], k=rng.randrange(6)))
            for _ in range(200)
        }
    )
    licence_texts = {
        folder: rng.choice([MIT, APACHE, "Ask us."])
        for folder in rng.sample(folders[1:], 25)
    }
    files = [(f"{folder}main.c", "code") for folder in folders]
    files += [(f"{folder}LICENSE.md", text) for folder, text in licence_texts.items()]

    def resolve_licence(folder):
        nearest = max(
            (ancestor for ancestor in licence_texts if folder.startswith(ancestor)),
            key=len,
            default=None,
        )
        licence = {MIT: "MIT", APACHE: "Apache-2.0", "Ask us.": UNRECOGNISED}.get(
            licence_texts.get(nearest)
        )
        return f"{folder}main.c", licence, nearest and f"{nearest}LICENSE.md"

    actual = scan_licences(
        create_df(spark, [(0, *file) for file in files], FILE_SCHEMA)
    ).filter("endswith(path, '.c')")
    assert rows(actual, "path", "licence", "licence_path") == sorted(
        map(resolve_licence, folders)
    )


def test_handles_edge_case_rows(spark):
    files = [
        (None, "x/empty", ""),
        (1, "COPYING", MIT),
        (2, "LICENSE", APACHE),
        (3, "x/own.py", f"# {APACHE}"),
        *[(4, "x/license.py", None)] * 2,
        (5, None, "no path"),
        (6, "y/Licence", None),
        (7, "/y//z", "code"),
    ]
    assert rows(
        scan_licences(
            add_conflicting_columns(create_df(spark, files, FILE_SCHEMA))
        ).drop("path")
    ) == [
        (None, "MIT", 1, INHERITED, "COPYING"),
        (1, "MIT", 1, OWN_TEXT, "COPYING"),
        (2, "Apache-2.0", 1, OWN_TEXT, "LICENSE"),
        (3, "Apache-2.0", 1, OWN_TEXT, "x/own.py"),
        *[(4, "MIT", 1, INHERITED, "COPYING")] * 2,
        (5, None, None, None, None),
        (6, UNRECOGNISED, None, OWN_TEXT, "y/Licence"),
        (7, "MIT", 1, INHERITED, "COPYING"),
    ]
    assert rows(scan_licences(create_df(spark, [], FILE_SCHEMA))) == []
    assert list(LicenceMatcher().match([""])) == [(None,), (None,)]
