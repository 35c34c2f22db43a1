"""Tests for license detection. All copyright holders are fictitious."""

import hashlib
import re
import textwrap

from millrace.llm.license_catalog import load_license_text
from millrace.llm.licenses import scan_licenses
from tests.llm.corpus import (
    documents,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal, make_dataframe

FULL_TEXT_LICENSE_IDS = "MIT ISC BSD-2-Clause BSD-3-Clause Apache-2.0 GPL-2.0 GPL-3.0 LGPL-3.0 MPL-2.0".split()


def scan(spark, texts, catalog_df=None):
    result_df = scan_licenses(documents(spark, enumerate(texts)), catalog_df).orderBy(
        "doc_id"
    )
    return [
        (row.is_license_text, row.license_ids, row.terms) for row in result_df.collect()
    ]


def test_full_text_match_ignores_case_spelling_variants_and_comment_markers(spark):
    def reformat(text):
        text = (
            text.replace("icense", "icence")
            .replace(" and ", " & ")
            .replace('"', "”")
            .upper()
        )
        lines = [
            "© 2031 Nobody Ltd.",
            "Copyright (c) 2020-2030 A. N. Other",
            *text.split("\n"),
        ]
        return "\r\n".join(f" * {line}" for line in lines)

    actual = scan(
        spark,
        [
            reformat(load_license_text(license_id))
            for license_id in FULL_TEXT_LICENSE_IDS
        ],
    )
    assert [row[:2] for row in actual] == [
        (True, [license_id]) for license_id in FULL_TEXT_LICENSE_IDS
    ]


def test_full_text_match_ignores_formatting_but_not_wording(spark):
    mit = load_license_text("MIT")
    bsd = load_license_text("BSD-3-Clause")
    texts = [
        f"MIT License\n\nCopyright 2030 Nobody\n\n{textwrap.fill(mit, 23)}",
        bsd.replace("1. ", "* ").replace("2. ", "(b) ").replace("holder", "owner"),
        mit.replace("without restriction", "with restrictions"),
        f"{mit} It shall be used for good.",
    ]
    expected = [(True, ["MIT"], "permissive"), (True, ["BSD-3-Clause"], "permissive")]
    assert scan(spark, texts) == [*expected, (False, [], None), (False, [], None)]


def test_full_text_match_allows_holder_name_and_all_rights_reserved(spark):
    text = re.sub(
        "(?i)the copyright holders?",
        "Nobody & Sons, Ltd.",
        load_license_text("BSD-3-Clause"),
    )
    text_with_header = f"BSD 3-Clause License\n\nCopyright (c) 2030, Nobody\nAll rights reserved.\n\n{text}"
    assert scan(spark, [text_with_header]) == [(True, ["BSD-3-Clause"], "permissive")]


def test_detects_single_line_and_multiline_notices(spark):
    body = generate_text(0, 40_000)
    texts = [
        f"{body}\nReleased under the MIT licence!\n{body}\nlicensed under CC BY-NC 4.0.",
        f"# This work is licensed under the GNU General\n# Public License, version 3.\n#\n{body}",
        f"// SPDX-License-Identifier: Apache-2.0\n{body}\nTous droits réservés.",
        "It was never released under the MIT License.",
    ]
    assert scan(spark, texts) == [
        (False, ["CC-BY-NC-4.0", "MIT"], "non-commercial"),
        (False, ["GPL-3.0"], "copyleft"),
        (False, ["Apache-2.0", "LicenseRef-All-Rights-Reserved"], "reserved"),
        (False, [], None),
    ]


def test_custom_catalog_handles_duplicates_and_nulls_without_broadcast_joins(
    spark, as_if_large
):
    rows = [("A", "copyleft", "Do it.")] * 2 + [
        ("B", None, "DO IT"),
        ("C", "reserved", None),
    ]
    catalog_df = make_dataframe(
        spark, "license_id string, terms string, text string", rows
    )
    assert scan(spark, ["do\nit", ""], catalog_df) == [
        (True, ["A", "B"], "copyleft"),
        (False, [], None),
    ]


def test_edge_case_rows_match_no_license(spark):
    rows = with_edge_case_rows([generate_text(1, 9), generate_text(2, 9)])
    result_df = scan_licenses(with_conflicting_columns(documents(spark, rows)))
    assert_rows_equal(
        result_df.drop("digest"), [(doc_id, False, (), None) for doc_id, _ in set(rows)]
    )
    assert_rows_equal(
        result_df.filter("doc_id = 0").select("digest"),
        [(hashlib.sha256().hexdigest(),)],
    )
    assert scan(spark, []) == []
