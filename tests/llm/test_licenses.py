"""Tests for license detection, using notices and license texts with fictional copyright holders."""

import pytest

from ridgebeam.llm import jobs
from ridgebeam.llm.inputs import read
from ridgebeam.llm.license_rules import LicenseRule
from ridgebeam.llm.licenses import with_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    make_table,
    with_extra_columns,
)
from tests.support import assert_same_rows, get_final_plan, read_rows

ONE_LINE_NOTICES = {
    "Released under the MIT License.": ("MIT", "permissive"),
    "Licensed under the Apache License, Version 2.0.": ("Apache-2.0", "permissive"),
    "This work is licensed under the GNU General Public License, version 3.": (
        "GPL-3.0",
        "copyleft",
    ),
    "Licensed under CC BY-NC 4.0.": ("CC-BY-NC-4.0", "restricted"),
    "All rights reserved.": ("All-Rights-Reserved", "proprietary"),
}

BSD_HEADER = """/* Copyright (c) 1999 Example Corp. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice, this list of conditions and the following disclaimer in the documentation.
"""
BSD_ADVERTISING_CLAUSE = " * 3. All advertising materials mentioning features or use of this software\n * must display a notice.\n"
BSD_ENDORSEMENT_CLAUSE = """ * 4. Neither the name of Example nor the names of its contributors may be used to endorse or promote
 *    products derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = ' * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.\n'
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software:\n\n"
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all\ncopies of the Software.\n"
GNU_HEADER = """# This program is free software: you can redistribute it and/or modify it under the terms of the
# GNU {} Public License as published by the Free Software Foundation, either version {} of the
# License, or (at your option) any later version.
"""

CASES = {
    **{text: ([name], category) for text, (name, category) in ONE_LINE_NOTICES.items()},
    **dict.fromkeys(EDGE_CASE_TEXTS, ([], "none")),
    BSD_HEADER + BSD_DISCLAIMER: (["BSD-2-Clause"], "permissive"),
    BSD_HEADER
    + BSD_ENDORSEMENT_CLAUSE
    + BSD_DISCLAIMER: (["BSD-3-Clause"], "permissive"),
    BSD_HEADER
    + BSD_ADVERTISING_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE
    + BSD_DISCLAIMER: (["BSD-4-Clause"], "permissive"),
    BSD_HEADER
    + " * 3. This license ends if you sell it.\n"
    + BSD_DISCLAIMER: (["All-Rights-Reserved"], "proprietary"),
    MIT_GRANT + MIT_NOTICE + BSD_DISCLAIMER: (["MIT"], "permissive"),
    MIT_GRANT + BSD_DISCLAIMER: (["MIT-0"], "permissive"),
    MIT_NOTICE + MIT_GRANT: ([], "unknown"),
    GNU_HEADER.format("General", "2"): (["GPL-2.0-or-later"], "copyleft"),
    GNU_HEADER.format("Lesser General", "2.1"): (
        ["LGPL-2.1-or-later"],
        "weak_copyleft",
    ),
    GNU_HEADER.format("Affero General", "3"): (["AGPL-3.0-or-later"], "copyleft"),
    "// SPDX-License-Identifier: MIT OR Apache-2.0": (
        ["MIT", "Apache-2.0"],
        "permissive",
    ),
    "Licence: GPLv3+": (["GPL-3.0-or-later"], "copyleft"),
    "This Form is subject to the terms of the Mozilla Public\n * License, v. 2.0.": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "This file is subject to the Mozilla Public License Version 1.1.": (
        ["MPL-1.1"],
        "weak_copyleft",
    ),
    "Text is available under the Creative Commons Attribution-ShareAlike License.": (
        ["CC-BY-SA"],
        "copyleft",
    ),
    "This photograph is in the public domain.": (["Public-Domain"], "public_domain"),
    "This code is not licensed under the MIT License.": ([], "unknown"),
    "She wrote an essay on the MIT License and the GPL.": ([], "unknown"),
    "Er kam mit dem Zug, with permission.": ([], "none"),
    "Released under the MIT License. Licensed under GPL v2. Released under the MIT License.": (
        ["MIT", "GPL-2.0"],
        "copyleft",
    ),
    f"{generate_prose(1, 200_000)}\nLicensed under CC BY 4.0": (
        ["CC-BY-4.0"],
        "permissive",
    ),
}


@pytest.fixture(scope="module")
def scanned(spark):
    return {
        row.text: row
        for row in with_licenses(make_documents(spark, list(CASES))).collect()
    }


@pytest.mark.parametrize("text", CASES, ids=range(len(CASES)))
def test_detects_licenses_and_category(scanned, text):
    assert (scanned[text].licenses, scanned[text].license_category) == CASES[text]


def test_license_sentences_follow_text_order(scanned):
    expected = [
        "copyright",
        "rights-reserved",
        "bsd-grant",
        "bsd-source",
        "bsd-binary",
        "no-warranty",
    ]
    assert scanned[BSD_HEADER + BSD_DISCLAIMER].license_sentences == expected


def test_handles_custom_rules_duplicate_rows_and_column_name_collisions(spark):
    docs = make_table(spark, "documents", [(None, MIT_NOTICE + BSD_DISCLAIMER)] * 2)
    rules = [LicenseRule("House-Terms", "restricted", ("mit-notice", "no-warranty"))]
    result = with_licenses(
        with_extra_columns(docs, "licenses", "license_sentences", "other"), rules
    )
    expected = (["House-Terms"], "restricted", "extra")
    assert_same_rows(
        result.select("licenses", "license_category", "other"), [expected] * 2
    )


def test_job_detects_all_sample_license_notices_without_shuffle(spark, sample_dir):
    expected = [
        (
            row["doc_id"],
            *next(
                (
                    license_info
                    for notice, license_info in ONE_LINE_NOTICES.items()
                    if notice in row["text"]
                ),
                ("", "none"),
            ),
        )
        for row in read_rows(sample_dir, "documents")
    ]
    result = jobs.license_scan(spark, sample_dir)
    assert_same_rows(result.drop("license_sentences"), expected)
    assert "Exchange" not in get_final_plan(
        with_licenses(read(spark, sample_dir, "documents"))
    )
