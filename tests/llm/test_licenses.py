import math
import random
import re
import textwrap
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pytest

from caretally.llm.licenses.matching import LicenseMatcher
from caretally.llm.licenses.scanning import scan_licenses
from caretally.llm.licenses.templates import TEMPLATES, load_templates_with_full_texts

FILES_SCHEMA = "doc_id long, path string, text string"
MIT = TEMPLATES["MIT"][1]
GPL = TEMPLATES["GPL-3.0"][1]
BSD = TEMPLATES["BSD-3-Clause"][1]


def header(notice):
    lines = [
        "Copyright (c) 2019 Example Authors. All rights reserved.",
        "",
        *textwrap.wrap(notice, 60),
    ]
    return "".join(f"# {line}\n" for line in lines) + "\nimport os\n"


def collect_licenses(table, files):
    rows = [(n, path, text) for n, (path, text) in enumerate(files)]
    return [
        (row.license, row.inherited_from)
        for row in scan_licenses(table(rows, FILES_SCHEMA)).orderBy("doc_id").collect()
    ]


def test_detects_every_template_in_wrapped_copyright_header(table):
    cases = [
        (name, header(notice))
        for name, notices in TEMPLATES.items()
        for notice in notices
    ]
    assert collect_licenses(table, [("a.py", text) for _, text in cases]) == [
        (name, None) for name, _ in cases
    ]


def test_matches_reworded_notices_and_ignores_unrelated_prose(table):
    cases = {
        "Released under the MIT licence.": "MIT",
        "// SPDX-License-Identifier: MPL-2.0": "MPL-2.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "prose\n" * 100_000 + "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "They renewed the fishing license under the old bridge last week.": None,
        "Human rights are reserved for nobody in particular, all agree.": None,
    }
    assert [
        name for name, _ in collect_licenses(table, [("a", text) for text in cases])
    ] == list(cases.values())


def test_notice_without_legal_keywords_overrides_directory_license(table):
    files = [("repo/LICENSE", MIT), ("repo/a.py", "# CC BY-NC 4.0\nimport os\n")]
    assert collect_licenses(table, files) == [("MIT", None), ("CC-BY-NC-4.0", None)]


def test_custom_templates_match_without_legal_keywords(table):
    # Both licenses are fictional.
    templates = {
        "Easy": ("Do as you see fit",),
        "Frei": ("Darf überall weitergegeben werden",),
    }
    rows = [
        (1, "a", "code\n# Do as you see fit\ncode"),
        (2, "b", "DARF ÜBERALL WEITERGEGEBEN"),
        (3, "c", "do it"),
    ]
    actual = (
        scan_licenses(table(rows, FILES_SCHEMA), templates).orderBy("doc_id").collect()
    )
    assert [row.license for row in actual] == ["Easy", "Frei", None]


def brute_force_max_cosines(passages):
    """Yield each passage's maximum TF-IDF cosine similarity across all license templates."""

    def count_terms(text):
        words = re.findall(r"[^\W_]+(?:\.[0-9]+)?", text.lower())
        return Counter([*words, *pairwise(words)])

    def to_unit_vector(counts):
        weights = {
            term: (1 + math.log(count)) * idf.get(term, 2.0)
            for term, count in counts.items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    template_counts = [
        count_terms(text)
        for name, notices in TEMPLATES.items()
        for text in (*notices, f"SPDX-License-Identifier: {name}")
    ]
    doc_frequencies = Counter(term for counts in template_counts for term in counts)
    idf = {
        term: 1 + math.log(len(template_counts) / frequency)
        for term, frequency in doc_frequencies.items()
    }
    template_vectors = list(map(to_unit_vector, template_counts))
    for query in map(to_unit_vector, map(count_terms, passages)):
        yield max(
            sum(query[term] * vector[term] for term in query.keys() & vector.keys())
            for vector in template_vectors
        )


@pytest.mark.parametrize("min_cosine", [0.2, 0.55])
def test_matches_and_cosines_agree_with_brute_force_tf_idf(table, min_cosine):
    rng = random.Random(0)
    tokenized_notices = [
        notice.split() for notices in TEMPLATES.values() for notice in notices
    ]
    snippets = {
        " ".join(words[i : i + size])
        for words in tokenized_notices
        for size in (1, 2, 4)
        for i in range(len(words))
    }
    for words in tokenized_notices * 6:
        noise_words = (
            "".join(rng.choices("qxzjk", k=4))
            for _ in range(int(2 ** rng.uniform(0, 10)))
        )
        snippets.add(
            " ".join(
                [*words[rng.randrange(len(words)) :] * rng.choice([1, 3]), *noise_words]
            )
        )
    passages_df = table(
        [(text, text) for text in snippets], "name string, text string"
    ).select("name", "text")
    actual = dict(
        LicenseMatcher(TEMPLATES, min_cosine, passages_df)
        .matches(passages_df)
        .select("name", "cosine")
        .collect()
    )
    expected = {
        text: cosine
        for text, cosine in zip(snippets, brute_force_max_cosines(snippets))
        if cosine >= min_cosine
    }
    assert 0 < len(actual) < len(snippets) and actual == pytest.approx(
        expected, abs=1e-6
    )


def test_negation_other_version_or_unknown_terms_block_license_inheritance(table):
    # The restrictive terms are fictional.
    restrictive_terms = (
        "You may look at this code but not copy it.\n\n" * 6
        + "Licensed under the MIT License"
    )
    files = {
        "LICENSE": (MIT, "MIT", None),
        "a.py": (
            "# This file is not\n# licensed under the MIT License",
            "unknown",
            None,
        ),
        "b.py": ("# Licensed under CC BY-NC 3.0", "unknown", None),
        "c.py": (
            "# Licensed under the GNU Lesser General Public License, v2.1",
            "LGPL-2.1",
            None,
        ),
        "d.py": (
            "All rights reserved. Use is governed by the LICENSE file.",
            "MIT",
            "LICENSE",
        ),
        "e.py": ("All rights reserved.", "LicenseRef-Proprietary", None),
        "vendor/LICENSE": (restrictive_terms, "unknown", None),
        "vendor/lib/f.py": ("code", "unknown", "vendor/LICENSE"),
        "other/COPYING": (None, "unknown", None),
        "other/g.py": ("code", "unknown", "other/COPYING"),
    }
    actual = collect_licenses(table, [(path, case[0]) for path, case in files.items()])
    assert actual == [case[1:] for case in files.values()]


def test_license_file_uses_first_license_as_primary_and_lists_bundled_licenses(table):
    clauses = re.sub(" (Redistributions|Neither)", r"\n\n  * \1", BSD).replace(
        "copyright holder", "Example Team"
    )
    text = f"Copyright (c) Example Team.\nAll rights reserved.\n\n{clauses}\n\nNo warranty.\n\nBundled:\n\n{GPL}"
    actual = scan_licenses(
        table([(1, "LICENSE.txt", text), (2, "a.py", "")], FILES_SCHEMA)
    ).collect()
    assert [(row.license, row.licenses) for row in actual] == [
        ("BSD-3-Clause", ["BSD-3-Clause", "GPL-3.0"])
    ] * 2


SYSTEM_LICENSES = Path("/usr/share/common-licenses")


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="needs the licence texts of a Debian system"
)
def test_system_licenses_are_identified_or_unknown_until_full_text_template_is_added(
    table, tmp_path
):
    expected = {
        name: name
        for name in "Apache-2.0 CC0-1.0 GFDL-1.2 GFDL-1.3 LGPL-2.1 MPL-1.1 MPL-2.0".split()
    }
    expected |= {
        name: f"{name}.0" for name in "GPL-1 GPL-2 GPL-3 LGPL-2 LGPL-3".split()
    }
    expected |= {"BSD": "BSD-3-Clause", "Artistic": "unknown"}
    files = [
        (f"{name}/LICENSE", (SYSTEM_LICENSES / name).read_text()) for name in expected
    ]
    assert [license for license, _ in collect_licenses(table, files)] == list(
        expected.values()
    )

    (tmp_path / "Artistic-1.0-Perl.txt").write_text(files[-1][1])
    result_df = scan_licenses(
        table([(1, *files[-1])], FILES_SCHEMA),
        load_templates_with_full_texts(str(tmp_path)),
    )
    assert result_df.first().license == "Artistic-1.0-Perl"


def test_files_inherit_license_from_nearest_ancestor_directory(table, join_plan):
    files = {
        "repo/LICENSE": (MIT, "MIT", None),
        "repo/a/b/c.py": ("code", "MIT", "repo/LICENSE"),
        "/repo//d.py": (None, "MIT", "repo/LICENSE"),
        "repo/vendor/COPYING.txt": (GPL, "GPL-3.0", None),
        "repo/vendor/x/y.c": ("", "GPL-3.0", "repo/vendor/COPYING.txt"),
        "repo/vendor/x/own.c": (header(BSD), "BSD-3-Clause", None),
        "repo/a/license.py": (header(BSD), "BSD-3-Clause", None),
        "repo/a/c/LICENSE": ("see above", "unknown", None),
        "repo2/e.py": ("code", None, None),
        "dual/LICENSE-MIT": (MIT, "MIT", None),
        "dual/LICENSE-GPL": (GPL, "GPL-3.0", None),
        "dual/f.py": ("code", "GPL-3.0", "dual/LICENSE-GPL"),
    }
    actual = collect_licenses(table, [(path, case[0]) for path, case in files.items()])
    assert actual == [case[1:] for case in files.values()]


def test_handles_edge_case_rows_and_root_license(table):
    rows = [
        (None, "LICENSE", MIT),
        (1, "a/b", "x"),
        (1, "a/b", "x"),
        (2, None, "x"),
        (3, None, GPL),
        (4, "", None),
    ]
    actual = scan_licenses(table(rows, FILES_SCHEMA)).orderBy("doc_id").collect()
    assert [row.license for row in actual] == [
        "MIT",
        "MIT",
        "MIT",
        None,
        "GPL-3.0",
        "MIT",
    ]
    assert scan_licenses(table([], FILES_SCHEMA)).count() == 0
