import pytest

from tests.llm.samples import collect_sorted, prose, create_texts_df
from trunkwatch.llm import queries
from trunkwatch.llm.license_templates import TEMPLATES
from trunkwatch.llm.licenses import (
    LicenseClassifier,
    fit_license_classifier,
    scan_licenses,
)


@pytest.fixture(scope="module")
def classifier():
    return LicenseClassifier(
        [prose(seed, 60) for seed in range(200)]
        + ["Released under the MIT License."] * 20
    )


def families(classifier, text, **options):
    return [notice.family for notice in classifier.scan([text], **options)[0]]


def test_classifies_every_template_as_its_family(classifier):
    expected = {
        template: [family]
        for family, templates in TEMPLATES.items()
        for template in templates
    }
    assert {
        template: families(classifier, template) for template in expected
    } == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "Our parser is provided under the MIT license, see the file for details.",
            ["MIT"],
        ),
        (
            " * LICENSED UNDER THE APACHE\n * LICENSE, VERSION 2.0 (the 'License');",
            ["Apache"],
        ),
        (
            "The tool is distributed under the GNU Lesser General Public License v3 or later.",
            ["LGPL"],
        ),
        ("Photos: licensed under CC BY-NC-SA 4.0", ["CC-BY-NC"]),
        (
            "Text is available under the Creative Commons Attribution-ShareAlike License 4.0",
            ["CC-BY-SA"],
        ),
        ("© 2019 Example Ltd. - all rights reserved worldwide", ["proprietary"]),
        (
            "Licensed under the Apache License, Version 2.0, or released under the MIT License.",
            ["Apache", "MIT"],
        ),
        ("This library is licensed under the Frobnitz Public License.", ["unknown"]),
        ("He lost his driving license and was released under a general amnesty.", []),
        ("Seats are reserved for all who study human rights at MIT.", []),
    ],
)
def test_classifies_held_out_texts(classifier, text, expected):
    assert sorted(families(classifier, text)) == expected


def test_prediction_below_min_template_similarity_is_unknown(classifier):
    assert families(
        classifier, "provided under the MIT license", min_similarity=0.99
    ) == ["unknown"]


def test_locates_notices_in_edge_case_and_long_texts(spark, classifier):
    long_text = f"😀 {prose(1, 150_000)}.\nReleased under the\nMIT License.\n{prose(2)}\n\nAll rights reserved"
    rows = collect_sorted(
        scan_licenses(create_texts_df(spark, [None, "", "?!", long_text]), classifier)
    )
    assert [row.notices for row in rows[:3]] == [[], [], []]
    assert [
        (notice.family, long_text[notice.start : notice.end], notice.similarity)
        for notice in rows[3].notices
    ] == [
        ("MIT", "Released under the\nMIT License", 1),
        ("proprietary", "All rights reserved", 1),
    ]


def test_preserves_duplicate_rows_and_overwrites_colliding_column(spark, classifier):
    df = spark.createDataFrame(
        [(None, "All rights reserved.", 1)] * 2, "doc_id long, text string, notices int"
    )
    assert [
        row.notices[0].family for row in scan_licenses(df, classifier).collect()
    ] == ["proprietary"] * 2


def test_empty_input_fits_usable_classifier_and_returns_no_rows(spark):
    empty_df = create_texts_df(spark, [])
    classifier = fit_license_classifier(empty_df)
    assert families(classifier, "SPDX-License-Identifier: MIT") == ["MIT"]
    assert scan_licenses(empty_df, classifier).count() == 0


def test_finds_exactly_the_expected_notices_in_sample_documents(spark, sample_dir):
    keywords = {
        "Apache": "Apache L",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU G",
        "MIT": "MIT L",
        "proprietary": "All rights",
    }
    documents = collect_sorted(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    expected = [
        ",".join(family for family, keyword in keywords.items() if keyword in row.text)
        for row in documents
    ]
    assert any(expected)
    assert [
        row.families
        for row in collect_sorted(queries.document_licenses(spark, sample_dir))
    ] == expected
