"""Test the license classifier on unseen paragraphs. All notices here are synthetic."""

import re
from random import Random

import pytest

from tallyweave.llm import queries
from tallyweave.llm.license_texts import UNKNOWN, generate_labelled_paragraphs
from tallyweave.llm.licenses import scan_licenses, train_license_model
from tests.compare import get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    prose,
    rows,
    read_sample_rows,
    with_conflicting_columns,
)

LICENSE_NOTICES = {
    "Widgets is open source, offered to you under the MIT license.": "MIT",
    "Copyright 2021 Acme Inc. All rights reserved. Licensed under the Apache\n"
    'License, Version 2.0 (the "License"); you may not use this file otherwise.': "Apache",
    "# under the terms of the GNU General Public\n# License, either version 2 or any later": "GPL",
    "This library is covered by the GNU Lesser General Public License v2.1.": "LGPL",
    "// SPDX-License-Identifier: AGPL-3.0-or-later": "AGPL",
    " * Redistribution and use in source and binary forms, with or without\n"
    " * modification, are permitted provided that these conditions are met:": "BSD",
    "Photo by Jo Doe, shared under CC BY-SA 2.0": "CC-BY-SA",
    "Content on this site is licensed under CC BY 4.0.": "CC-BY",
    "Licensed under a Creative Commons Attribution-NonCommercial 3.0 License": "CC-BY-NC",
    "© 2020 Acme Ltd. ALL RIGHTS RESERVED.": "proprietary",
}
SAMPLE_NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "proprietary",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(generate_labelled_paragraphs(spark))


def test_identifies_licenses_in_unseen_notices(spark, model):
    actual = collect_by_id(scan_licenses(make_documents(spark, LICENSE_NOTICES), model))
    assert {row["text"]: row["licenses"] for row in actual.values()} == {
        text: [family] for text, family in LICENSE_NOTICES.items()
    }


def test_reports_all_licenses_in_paragraph_without_false_positives(spark, model):
    expected = {
        "MIT License or Apache License, Version 2.0": ["Apache", "MIT"],
        "SPDX-License-Identifier: Apache-2.0 OR MIT": ["Apache", "MIT"],
        "Released under the MIT License\nLicensed under CC BY-NC 4.0": [
            "CC-BY-NC",
            "MIT",
        ],
        "Distributed under the terms of MPL 1.1, GPL-2.0 or LGPL-2.1.": [
            "GPL",
            "LGPL",
            "MPL",
        ],
        "All rights reserved. Licensed under the BSD License or the GNU GPL.": [
            "BSD",
            "GPL",
        ],
        "Licensed under the Mozilla Public License, Version 2.0 or the GNU GPL.": [
            "GPL",
            "MPL",
        ],
        "Licensed under Creative Commons Attribution-ShareAlike 4.0.": ["CC-BY-SA"],
    }
    actual = scan_licenses(make_documents(spark, expected), model).collect()
    assert {row.text: row.licenses for row in actual} == expected
    assert {
        row.text: sorted(notice.family for notice in row.notices) for row in actual
    } == expected


def test_unsupported_licenses_are_unknown_and_hard_negatives_have_no_license(
    spark, model
):
    unsupported = [
        "Licensed under the Zope Public License.",
        "Released under the ISC License.",
    ]
    hard_negatives = [
        "Er kam mit dem Zug, mit Koffer und mit Hut.",
        "The general told the public that the Apache helicopter had landed.",
        "Civil rights belong to all, and the best table is reserved.",
    ]
    for row in scan_licenses(
        make_documents(spark, unsupported + hard_negatives), model
    ).collect():
        assert row.licenses == []
        assert row.text in hard_negatives or [
            notice.family for notice in row.notices
        ] == [UNKNOWN]


def test_scan_handles_edge_cases_and_long_documents(spark, model):
    filler = prose(Random(1), 100_000)
    long_text = f"Released under the MIT License.\n{filler}\n\nAll rights reserved."
    records = [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    docs = with_conflicting_columns(rows(spark, records), "licenses")
    actual = scan_licenses(docs, model).collect()
    assert len(actual) == len(records)
    for row in actual:
        expected = [(0, "MIT"), (filler.count("\n") + 2, "proprietary")] * (
            row.doc_id is None
        )
        assert [(notice.paragraph, notice.family) for notice in row.notices] == expected
        assert row.licenses == [family for _, family in expected]
    assert scan_licenses(docs.limit(0), model).collect() == []
    untrained_model = train_license_model(generate_labelled_paragraphs(spark).limit(0))
    assert scan_licenses(docs, untrained_model).filter("size(notices) > 0").isEmpty()


def test_query_finds_sample_notices_without_shuffle_or_python_udfs(spark, odd_dir):
    result_df = queries.license_scan(spark, odd_dir)
    assert not re.search("Exchange|Python|Arrow", get_query_plan(result_df))
    actual = collect_by_id(result_df)
    for doc in read_sample_rows(odd_dir, "documents"):
        text = doc["text"] or ""
        expected = [
            family for notice, family in SAMPLE_NOTICES.items() if notice in text
        ]
        if expected or not re.search("Licens|reserved|rights|Released", text):
            row = actual[doc["doc_id"]]
            assert (row["licenses"], row["n_notices"] > 0) == (
                ",".join(expected),
                bool(expected),
            )
