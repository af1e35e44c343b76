import random
import re
import textwrap

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
)
from tests.support import assert_same_rows
from touchline.llm.license_templates import TEMPLATES
from touchline.llm.licenses import find_licenses, read_templates, scan_licenses

LONGEST_TEMPLATES = dict(sorted(TEMPLATES, key=lambda template: len(template[1])))


def bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))
    return set(zip(words, words[1:]))


def test_detects_notices_as_sentences_lines_paragraphs_and_files(spark):
    longest_templates = dict(sorted(TEMPLATES, key=lambda template: len(template[1])))
    comment = textwrap.indent(textwrap.fill(longest_templates["MPL-2.0"], 40), "# ")
    cases = [
        (f"{generate_text(1, 200_000)}\nReleased under the MIT licence", ["MIT"]),
        (
            f"{generate_text(2, 60)} LICENSED UNDER CC BY-NC 4.0. {generate_text(3, 60)}",
            ["CC-BY-NC-4.0"],
        ),
        (
            "Licensed under CC BY 4.0.\nCopyright Nobody. All rights reserved.",
            ["CC-BY-4.0", TEMPLATES[-1][0]],
        ),
        (
            "This work is licensed under the GNU General Public License, version 2.",
            ["GPL-2.0"],
        ),
        (f"{comment}\n#\n{generate_text(4, 300)}", ["MPL-2.0"]),
        (
            longest_templates["BSD-3-Clause"]
            .replace("\n", "\n\n")
            .replace("the copyright holder", "Nobody"),
            ["BSD-3-Clause"],
        ),
        (
            "They had no license to drive under the bridge, and reserved all their rights.",
            [],
        ),
        *((text, []) for text in EDGE_CASE_TEXTS),
    ]
    results = collect_by_doc_id(
        scan_licenses(create_documents_df(spark, [text for text, _ in cases]))
    )
    assert [results[doc_id].licenses for doc_id in range(len(cases))] == [
        licenses for _, licenses in cases
    ]
    assert [(results[doc_id].license, results[doc_id].dice) for doc_id in (2, 6)] == [
        ("CC-BY-4.0", 1),
        (None, 0),
    ]


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_pruned_search_matches_brute_force_over_all_templates(spark, min_dice):
    rng, texts = random.Random(1), []
    # Perturb the templates with random word deletions, insertions and substitutions.
    for _, template_text in TEMPLATES * 3:
        words = re.findall(r"\w+", template_text)
        texts.append(
            " ".join(
                rng.choices([word, "", f"{word} also", "thing"], [30, 1, 1, 1])[0]
                for word in words
            )
        )
    template_bigrams = [
        (name, bigrams(template_text)) for name, template_text in TEMPLATES
    ]
    expected = []
    for doc_id, doc_bigrams in enumerate(map(bigrams, texts)):
        neg_dice, name = min(
            (
                -2 * len(doc_bigrams & candidate) / (len(doc_bigrams) + len(candidate)),
                name,
            )
            for name, candidate in template_bigrams
        )
        expected += [(doc_id, name, -neg_dice)] * (-neg_dice >= min_dice)
    assert 100 < len(expected) < len(texts)
    assert_same_rows(
        find_licenses(create_documents_df(spark, texts), min_dice).collect(), expected
    )


def test_detects_multi_paragraph_licenses_in_long_documents(spark):
    bsd_2, bsd_3 = (
        re.sub(
            r"\n(?=\d\. |This software)", "\n\n", LONGEST_TEMPLATES[f"BSD-{n}-Clause"]
        )
        for n in (2, 3)
    )
    # A long synthetic license.
    custom_license = "\n\n".join(generate_text(seed, 100) for seed in range(10, 20))
    cases = [
        (f"{bsd_2}\n{generate_text(1, 3000)}", ["BSD-2-Clause"]),
        (f"{bsd_3}\n{generate_text(1, 3000)}", ["BSD-3-Clause"]),
        (
            f"{generate_text(1, 300)} {bsd_3} {generate_text(2, 300)}".replace(
                "\n", " "
            ),
            ["BSD-3-Clause"],
        ),
        (
            f"{generate_text(1, 300)}\n{bsd_2}{LONGEST_TEMPLATES['MIT']}{generate_text(2, 300)}",
            ["BSD-2-Clause", "MIT"],
        ),
        (
            "\n".join(
                [
                    generate_text(1, 300),
                    *LONGEST_TEMPLATES["GPL-3.0"].split(),
                    generate_text(2, 300),
                ]
            ),
            ["GPL-3.0"],
        ),
        (
            f"{generate_text(1, 2000)}\n\n{custom_license}\n\n{generate_text(2, 2000)}",
            ["Long-1.0"],
        ),
        ("same line\n" * 5000 + bsd_2, ["BSD-2-Clause"]),
    ]
    docs = create_documents_df(spark, [text for text, _ in cases])
    results = collect_by_doc_id(
        scan_licenses(docs, templates=[*TEMPLATES, ("Long-1.0", custom_license)])
    )
    assert [(results[n].licenses, results[n].dice) for n in range(len(cases))] == [
        (names, 1) for _, names in cases
    ]


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_closest_license_matches_brute_force_over_all_line_spans(spark, min_dice):
    rng, texts = random.Random(2), []
    # Perturb the templates with random word deletions, line breaks and filler lines.
    for _, template_text in TEMPLATES[::9] + TEMPLATES[-15:] * 2:
        word_variants = [
            [word, "", f"{word}\n", f"{word}\nso on\nso on\n"]
            for word in re.findall(r"\w+", template_text)
        ]
        perturbed_text = " ".join(
            rng.choices(variants, [50, 1, 8, 1])[0] for variants in word_variants
        )
        texts.append(
            f"{generate_text(len(texts), 60, 7)}\n{perturbed_text} {generate_text(99, 30, 3)}"
        )
    template_bigrams = [
        (name, bigrams(template_text)) for name, template_text in TEMPLATES
    ]
    expected = []
    for doc_id, lines in enumerate(text.split("\n") for text in texts):
        span_bigrams = [
            bigrams(" ".join(lines[start:end]))
            for end in range(len(lines) + 1)
            for start in range(end)
        ]
        neg_dice, name = min(
            (-2 * len(a & b) / (len(a) + len(b)), name)
            for a in span_bigrams
            for name, b in template_bigrams
        )
        expected.append(
            (doc_id, name, -neg_dice) if -neg_dice >= min_dice else (doc_id, None, 0.0)
        )
    assert sum(name is not None for _, name, _ in expected) > 20
    assert_same_rows(
        scan_licenses(create_documents_df(spark, texts), min_dice)
        .drop("licenses")
        .collect(),
        expected,
    )


def test_aggregates_licenses_by_doc_id(spark):
    templates = [
        ("first", "Free for all"),
        ("second", "Ask us first"),
        ("unusable", "word"),
    ]
    docs = create_documents_df(
        spark, ["Free for all", "Ask us first", "Ask us first", "word"], [1, 1, None, 2]
    )
    licenses_by_id = {
        doc_id: row.licenses
        for doc_id, row in collect_by_doc_id(
            scan_licenses(docs, templates=templates)
        ).items()
    }
    assert licenses_by_id == {1: ["first", "second"], None: ["second"], 2: []}


def test_reads_full_license_templates_from_directory(spark, tmp_path):
    with pytest.raises(ValueError, match="must hold"):
        read_templates(spark, str(tmp_path))
    # Two versions of a long synthetic license.
    license_v1, license_v2 = (
        f"{generate_text(1, 4000)}\n\n{generate_text(seed, 400)}" for seed in (2, 3)
    )
    for name, text in {
        "Long-1.0.txt": license_v1,
        "Long-2.0.txt": license_v2,
        "notes.md": "Not a licence",
    }.items():
        (tmp_path / name).write_text(text)
    docs = create_documents_df(
        spark,
        [
            license_v1,
            f"{generate_text(4, 40)}\n{textwrap.fill(license_v2, 60)}",
            generate_text(1, 1000),
            "Not a licence",
        ],
    )
    results = collect_by_doc_id(
        scan_licenses(docs, templates=read_templates(spark, str(tmp_path)))
    )
    assert [results[doc_id].license for doc_id in range(4)] == [
        "Long-1.0",
        "Long-2.0",
        None,
        None,
    ]
