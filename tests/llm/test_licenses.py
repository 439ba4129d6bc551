import textwrap
from collections import Counter
from pathlib import Path

import pytest

from starforge.llm import queries
from starforge.llm.license_catalog import (
    APACHE_HEADER,
    APACHE_HEADER_END,
    ALL_RIGHTS_RESERVED_ID,
    LICENSE_TEXTS,
)
from starforge.llm.licenses import catalog_digests, read_catalog, scan_licenses
from starforge.sources.tables import create_small_df
from tests.llm.corpora import documents, read_stored_rows, with_clashing_columns

CATALOG_SCHEMA = "license_id string, text string"
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def collect_license_matches(df):
    return Counter(
        (row.doc_id, tuple(row.licenses), row.is_license) for row in df.collect()
    )


def test_matches_only_allowed_text_variations(spark):
    # The copyright holders are fictional.
    mit = LICENSE_TEXTS["MIT"]
    british_mit = mit.replace("sublicense", "sub-\nlicence").replace(
        " and this", " & this"
    )
    bulleted_bsd = (
        LICENSE_TEXTS["BSD-3-Clause"]
        .replace("1. ", "* ")
        .replace("2. ", "(b) ")
        .replace("3. ", "- ")
    )
    cases = [
        (f"MIT Licence\n\nCopyright (c) 2020 Pat Example\n\n{mit}", ("MIT",), True),
        (
            textwrap.indent(f"© Example Ltd\n{textwrap.fill(mit.upper(), 30)}", " * "),
            ("MIT",),
            True,
        ),
        (british_mit.replace('"', "”").replace("\n", "\r\n"), ("MIT",), True),
        (f"Copyright 1999 Example\n{bulleted_bsd}", ("BSD-3-Clause",), True),
        (mit.replace("free of charge", "for a fee"), (), False),
        (f"{mit} Except on Sundays.", (), False),
        (
            f"import os\n\n{textwrap.indent(LICENSE_TEXTS['MPL-2.0'], '# ')}\n#\nos.sep",
            ("MPL-2.0",),
            False,
        ),
        (
            "Words.\nreleased under the MIT licence!\nAll rights reserved",
            (ALL_RIGHTS_RESERVED_ID, "MIT"),
            False,
        ),
        ("Licensed under CC BY-NC 4.0.", ("CC-BY-NC-4.0",), True),
        ("This is not released under the MIT License.", (), False),
        ("filler line\n" * 50_000 + "// SPDX-License-Identifier: ISC", ("ISC",), False),
    ]
    docs = documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)])
    expected = Counter((doc_id, *case[1:]) for doc_id, case in enumerate(cases))
    assert collect_license_matches(scan_licenses(docs)) == expected


def test_allows_custom_copyright_holder_and_rights_reserved_notice(spark):
    # The copyright holder is fictional.
    customized_bsd = (
        LICENSE_TEXTS["BSD-3-Clause"]
        .replace("the copyright holder nor", "Example & Sons, Ltd. nor")
        .replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "EXAMPLE")
        .replace("THE COPYRIGHT HOLDER OR\nCONTRIBUTORS", "PAT EXAMPLE")
    )
    cases = [
        (
            f"Copyright 2001 Example\nAll rights reserved.\n\n{customized_bsd}",
            ("BSD-3-Clause",),
            True,
        ),
        (
            customized_bsd.replace(
                "PAT EXAMPLE", "a clause far too long for a name " * 2
            ),
            (),
            False,
        ),
        (customized_bsd.replace("may be used", "may be sold"), (), False),
        (
            f"Copyright 2014 Example\n{APACHE_HEADER}\n\n{APACHE_HEADER_END}",
            ("Apache-2.0",),
            True,
        ),
    ]
    docs = documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)])
    expected = Counter((doc_id, *case[1:]) for doc_id, case in enumerate(cases))
    assert collect_license_matches(scan_licenses(docs)) == expected


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="the system has no licence texts"
)
def test_long_licenses_are_matched_by_digest(spark):
    files = {"Apache-2.0": "Apache-2.0", "GPL-3.0-only": "GPL-3", "MPL-2.0": "MPL-2.0"}
    texts = {
        spdx: (SYSTEM_LICENSES_DIR / name).read_text() for spdx, name in files.items()
    }
    # The copyright holder is fictional.
    customized_apache = texts["Apache-2.0"].replace(
        "[yyyy] [name of copyright owner]", "2020 Example"
    )
    cases = [
        *texts.items(),
        ("Apache-2.0", customized_apache),
        ("Apache-2.0", customized_apache.split("APPENDIX")[0]),
    ]
    rows = [(doc_id, text.upper()) for doc_id, (_, text) in enumerate(cases)]
    rows.append(
        (-1, texts["GPL-3.0-only"].replace("You may convey", "You may not convey"))
    )
    full_matches = scan_licenses(documents(spark, rows)).filter("is_license")
    assert collect_license_matches(full_matches) == Counter(
        (doc_id, (spdx,), True) for doc_id, (spdx, _) in enumerate(cases)
    )


def test_digest_catalog_matches_same_documents_as_text_catalog(spark):
    digests = catalog_digests(
        create_small_df(spark, [("A", "Use it."), ("B", None)], CATALOG_SCHEMA)
    )
    result = scan_licenses(
        documents(spark, [(1, "USE IT"), (2, "use"), (3, None)]), digests
    )
    assert collect_license_matches(result) == Counter(
        [(1, ("A",), True), (2, (), False), (3, (), False)]
    )


def test_handles_nulls_ties_and_duplicates(spark):
    entries = [
        ("B", "Use it."),
        ("A", "USE IT"),
        ("A", "use it"),
        ("C", None),
        (None, "x"),
        ("D", ""),
    ]
    rows = [
        (1, "use it"),
        (1, "use it"),
        (1, "x"),
        (None, "Use, it"),
        (2, None),
        (3, "..."),
        (4, ""),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    assert collect_license_matches(
        scan_licenses(docs, create_small_df(spark, entries, CATALOG_SCHEMA))
    ) == Counter(
        [(doc_id, ("A", "B"), True) for doc_id in (1, 1, None)]
        + [(doc_id, (), False) for doc_id in (1, 2, 3, 4)]
    )


def test_handles_empty_tables(spark):
    empty_catalog = create_small_df(spark, [], CATALOG_SCHEMA)
    assert scan_licenses(documents(spark, []), empty_catalog).collect() == []
    assert (
        scan_licenses(documents(spark, [(1, "a")]), empty_catalog).first().n_matches
        == 0
    )


def test_reads_catalog_from_directory(spark, tmp_path):
    (tmp_path / "Own-1.0.txt").write_text("Do as you\nplease.\n")
    result = scan_licenses(
        documents(spark, [(1, "do as you please")]), read_catalog(spark, str(tmp_path))
    )
    assert result.first().licenses == ["Own-1.0"]


def test_query_finds_standalone_notice_lines(spark, medium_dir):
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": ALL_RIGHTS_RESERVED_ID,
    }
    expected = {
        doc_id: sorted({notices[line] for line in text.splitlines() if line in notices})
        for doc_id, text in read_stored_rows(medium_dir, "documents", "doc_id", "text")
    }
    assert any(expected.values())
    assert {
        r.doc_id: r.licenses for r in queries.license_scan(spark, medium_dir).collect()
    } == expected
