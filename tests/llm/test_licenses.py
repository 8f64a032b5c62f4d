"""Test licence detection on a synthetic file tree, and cosine similarity against a brute-force reference."""

import math
import random
import re
import textwrap
from collections import Counter

import pytest

from tests.llm.samples import generate_text, with_conflicting_columns
from tramline.llm import licenses
from tramline.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tramline.llm.licenses import UNKNOWN, scan_licenses

FULL_TEXTS = dict(TEMPLATES)
# Synthetic notices and other sentences, mapped to the licence each one declares.
PARAPHRASED_NOTICES = {
    "This project is licensed under the MIT License.": "MIT",
    "Distributed under the MIT License.": "MIT",
    "This project is licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This project is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "This article is licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Copyright 2020 Acme, all rights reserved.": ALL_RIGHTS_RESERVED,
    "Copyright Acme, all rights reserved, but yours to use on the terms of the MIT licence": "MIT",
    "Frobnicator is MIT-licensed, see the file next to this one.": "MIT",
    '{"name": "frobnicator", "license": "ISC"}': "ISC",
    "# Frobnicator is made available by Acme under the Apache\n# License (v2.0) to everyone.": "Apache-2.0",
    "This work is licensed under the GNU General Public License v3.0.": "GPL-3.0",
    "You may pass it on under version 2 of the GNU General Public License.": "GPL-2.0",
    "Our firmware ships under GPLv2 or later.": "GPL-2.0",
    "The library falls under the GNU Lesser General Public License (LGPL) version 2.1.": "LGPL-2.1",
    "The bindings use the GNU Lesser General Public Licence v3.": "LGPL-3.0",
    "The server is offered under AGPL-3.0-only.": "AGPL-3.0",
    "Use is governed by the 3-clause BSD license.": "BSD-3-Clause",
    "Acme provides this tool under a BSD 2-Clause licence.": "BSD-2-Clause",
    "Everything here is covered by the Mozilla Public License, v. 2.0.": "MPL-2.0",
    "Photo by Nobody, CC BY-SA 4.0, cropped.": "CC-BY-SA-4.0",
    "Text is shared under Creative Commons Attribution-NonCommercial-ShareAlike 4.0 terms.": "CC-BY-NC-SA-4.0",
    "An open article under the terms of the Creative Commons Attribution License 4.0.": "CC-BY-4.0",
    "The tables are given away under CC0.": "CC0-1.0",
    "Reuse is permitted (the Affero GPL v3).": "AGPL-3.0",
    "The toolkit follows the GNU Lesser General Public License version 2.": "LGPL-2.0",
    "All of it comes under the MIT open source license.": "MIT",
    "We chose the Unlicense for these scripts.": "Unlicense",
    "This is not licensed under the GNU GPLv3 but under the ISC License.": "ISC",
}
NON_LICENSE_TEXTS = (
    "They studied at MIT and hold a driving license.",
    "Wir fahren mit der Bahn.",
    "The general public may attend on day 3.",
    "All seats are reserved, and rights of way apply.",
    "This work is licensed under the Frobnicator License.",
    "Our old parser came with Apache License 1.1 attached.",
    "This project is not licensed under the MIT License.",
    "Unlike the MIT License, our terms forbid resale.",
    "Our terms are incompatible with GPLv3.",
    "Install apache2 from build 17cc0e5.",
    "A fishing licence costs 4.0 crowns.",
)


def run_license_scan(spark, files: list[tuple], **options) -> list:
    files_df = spark.createDataFrame(files, "doc_id bigint, path string, text string")
    return scan_licenses(with_conflicting_columns(files_df), **options).collect()


def test_detects_declared_and_inherited_licenses(spark):
    header = textwrap.indent(
        f"Copyright 2020 Nobody. All rights reserved.\n\n{FULL_TEXTS['GPL-2.0']}",
        "# ",
        bool,
    )
    mit = ("MIT", "app/LICENSE")
    bsd = ("BSD-3-Clause", "app/lib/COPYING.txt")
    cases = [
        (
            "app/LICENSE",
            f"Copyright (c) 2020 Nobody\n\n{FULL_TEXTS['MIT']}\n\nNo warranty.",
            *mit,
        ),
        ("app/main.py", "print(1)", *mit),
        ("app/a/b/c/deep.py", None, *mit),
        ("/app//library/x.py", "", *mit),
        ("app/license.py", "Mit. Eine license für mich.", *mit),
        (
            "app/lib/COPYING.txt",
            f"All rights reserved.\n{FULL_TEXTS['BSD-3-Clause']}",
            *bsd,
        ),
        ("app/lib/LICENSE-other", "Ask first.", UNKNOWN, "app/lib/LICENSE-other"),
        ("app/lib/x/y.c", generate_text(1), *bsd),
        ("app/lib/own.py", f"{header}\n\nimport os\n", "GPL-2.0", "app/lib/own.py"),
        ("app/secret/LICENSE", None, UNKNOWN, "app/secret/LICENSE"),
        ("app/secret/z.py", "pass", UNKNOWN, "app/secret/LICENSE"),
        (
            "long.txt",
            f"{generate_text(2, 40_000)}\nLicensed under CC BY-NC 4.0.\n{generate_text(3)}",
            "CC-BY-NC-4.0",
            "long.txt",
        ),
        (
            "b.rs",
            "// SPDX-License-Identifier: Apache-2.0\nfn main() {}",
            "Apache-2.0",
            "b.rs",
        ),
        ("c.txt", "(c) Nobody. All rights reserved.", ALL_RIGHTS_RESERVED, "c.txt"),
        (
            "twice/LICENSE-B",
            "Released under the ISC License.",
            "ISC",
            "twice/LICENSE-B",
        ),
        (
            "twice/LICENSE-A",
            "Released under the MIT License.",
            "MIT",
            "twice/LICENSE-A",
        ),
        ("twice/tie.py", "pass", "MIT", "twice/LICENSE-A"),
        (
            "tie.txt",
            "Released under the MIT License.\nReleased under the ISC License.",
            "ISC",
            "tie.txt",
        ),
        ("apple/none.txt", generate_text(4), None, None),
        (None, "Licensed under CC BY 4.0.", "CC-BY-4.0", None),
        (None, None, None, None),
    ]
    cases_with_ids = [*enumerate(cases), (1, cases[1]), (0, cases[0]), (None, cases[1])]
    actual = run_license_scan(
        spark, [(doc_id, *case[:2]) for doc_id, case in cases_with_ids]
    )
    expected = Counter((doc_id, *case[2:]) for doc_id, case in cases_with_ids)
    assert (
        Counter((row.doc_id, row.license, row.license_path) for row in actual)
        == expected
    )
    assert all(
        row.inherited == (row.path != row.license_path) for row in actual if row.license
    )


def test_detects_license_in_paraphrased_notices(spark):
    cases = [*PARAPHRASED_NOTICES.items(), *dict.fromkeys(NON_LICENSE_TEXTS).items()]
    cases += [
        (f"{generate_text(n)} {text} {generate_text(-n)}", spdx)
        for n, (text, spdx) in enumerate(cases)
    ]
    actual = run_license_scan(
        spark, [(doc_id, "x.txt", text) for doc_id, (text, _) in enumerate(cases)]
    )
    assert {cases[row.doc_id][0]: row.license for row in actual} == dict(cases)


def test_name_match_overrides_inherited_license_but_not_full_notice(spark):
    files = [
        (
            0,
            "app/LICENSE",
            "Released under the ISC License.\n\nAn old fork of ours chose GPLv3 for its plugins.",
        ),
        (1, "app/own.py", "# Distributed under the MIT License."),
        (2, "app/other.py", "pass"),
    ]
    actual = sorted(
        (row.doc_id, row.license, row.inherited)
        for row in run_license_scan(spark, files)
    )
    assert actual == [(0, "ISC", False), (1, "MIT", False), (2, "ISC", True)]


def test_cosine_similarity_matches_brute_force_and_prefilter_keeps_all_matches(
    spark, monkeypatch
):
    # Use few common words to exercise the bound on a passage's cosine similarity.
    monkeypatch.setattr(licenses, "_COMMON_WORDS", 2)

    def tokenize(text: str) -> list[str]:
        return re.findall(r"[a-z]+|[0-9]+(?:\.[0-9]+)*", text.lower())

    rng = random.Random(1)
    texts = [
        " ".join(
            word.rstrip(".") if rng.random() > 0.12 else rng.choice(["", "zebra"])
            for word in text.split()
        )
        for _, text in TEMPLATES * 2
    ]
    corpus = [*TEMPLATES, *enumerate(texts)]
    doc_freq = Counter(
        word
        for _, word in {
            (doc_key, word) for doc_key, text in corpus for word in tokenize(text)
        }
    )

    def to_normalized_tfidf(text: str) -> dict:
        term_counts = Counter(
            [*zip(tokenize(text)), *zip(tokenize(text), tokenize(text)[1:])]
        )
        smoothed_n_docs = 1 + len(FULL_TEXTS) + len(texts)
        weights = {
            term: (1 + math.log(count))
            * (
                1
                + math.log(smoothed_n_docs / (1 + min(doc_freq[word] for word in term)))
            )
            for term, count in term_counts.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    template_vectors = [to_normalized_tfidf(text) for _, text in TEMPLATES]
    files = [(doc_id, "x.txt", text) for doc_id, text in enumerate(texts)]
    actual = sorted(run_license_scan(spark, files, names=()), key=lambda row: row[0])
    for row, text_vector in zip(actual, map(to_normalized_tfidf, texts), strict=True):
        max_similarity = max(
            sum(weight * vector.get(term, 0) for term, weight in text_vector.items())
            for vector in template_vectors
        )
        assert row.similarity == (
            pytest.approx(max_similarity) if max_similarity >= 0.8 else None
        )
    assert 30 < sum(row.license is None for row in actual) < len(actual) - 30


def test_empty_input_returns_no_rows(spark):
    assert run_license_scan(spark, []) == []
