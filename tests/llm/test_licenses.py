"""Test license detection on hand-written notices with fictional copyright holders."""

from collections import Counter

from roomtide.llm.licenses import scan_licenses
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BSD_HEADER = """# Copyright (c) 2020 Example Ltd. All rights reserved.
# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = "# 1. Redistributions of source code must retain the above\n#    copyright notice.\n"
BSD_BINARY_CLAUSE = (
    "# 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = """# 3. Neither the name of Example Ltd nor the names of its contributors may be used to
#    endorse or promote products derived from this software without prior written permission.
"""
MIT = "Permission is hereby granted, free of charge, to any\n * person obtaining a copy of this. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GNU_HEADER_TEMPLATE = (
    "This is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "{}General Public License as published by the Free Software Foundation, either version {} of "
    "the License, or (at your option) any later version."
)
CASES = {
    "Released under the MIT License.": (["MIT"], "permissive"),
    "Licensed under the Apache License, Version 2.0.": (["Apache-2.0"], "permissive"),
    "LICENCED UNDER CC BY-NC 4.0": (["CC-BY-NC-4.0"], "restricted"),
    "Available under a Creative Commons Attribution-ShareAlike 3.0 licence.": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "Licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    GNU_HEADER_TEMPLATE.format("", 2): (["GPL-2.0-or-later"], "copyleft"),
    GNU_HEADER_TEMPLATE.format("Lesser ", 2.1): (["LGPL-2.1-or-later"], "copyleft"),
    "License: AGPLv3+": (["AGPL-3.0-or-later"], "copyleft"),
    "Distributed under the GPL.": (["LicenseRef-GPL-Unversioned"], "copyleft"),
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: Apache-2.0 OR MIT": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "SPDX-License-Identifier: BSD-3-Clause": (["BSD-3-Clause"], "permissive"),
    "Apache Example 2 is licensed under the Apache License 2.0.": (
        ["Apache-2.0"],
        "permissive",
    ),
    "nd sa nc\nLicensed under CC BY-NC-ND 4.0.": (["CC-BY-NC-ND-4.0"], "restricted"),
    BSD_HEADER
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE: (["BSD-2-Clause"], "permissive"),
    BSD_HEADER
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    BSD_HEADER
    + BSD_BINARY_CLAUSE
    + BSD_SOURCE_CLAUSE: (["LicenseRef-Unknown"], "unknown"),
    MIT + MIT_NOTICE + WARRANTY_DISCLAIMER: (["MIT"], "permissive"),
    MIT + WARRANTY_DISCLAIMER: (["MIT-0"], "permissive"),
    "This is free and unencumbered software released into the public domain.": (
        ["Unlicense"],
        "public-domain",
    ),
    "© 2021 Example. All rights reserved.": (
        ["LicenseRef-All-Rights-Reserved"],
        "proprietary",
    ),
    "Licensed under the Example Community License.": (
        ["LicenseRef-Unknown"],
        "unknown",
    ),
    "Released under the MIT License. Images are licensed under CC BY-ND 2.0. Licensed under MIT.": (
        ["MIT", "CC-BY-ND-2.0"],
        "restricted",
    ),
    f"{generate_text(50_000, 1)}. Licensed under CC0.": (["CC0-1.0"], "public-domain"),
    "Released under the MIT License. " * 3000: (["MIT"], "permissive"),
    "license " + "gpl 3 " * 5000: (["GPL-3.0-only"], "copyleft"),
    "This is not licensed under the MIT License.": ([], "none"),
    "The MIT License is short. The GPL 3 licence is long.": ([], "none"),
    "Tickets are available under the counter. Apache 2.0 is a helicopter.": (
        [],
        "none",
    ),
    "Er kommt mit der Lizenz.": ([], "none"),
}


def test_detects_licenses_and_categories(spark):
    texts = list(CASES)
    results = scan_licenses(
        create_documents_df(spark, list(enumerate(texts)))
    ).collect()
    for row in results:
        assert (row.licenses, row.category) == CASES[texts[row.doc_id]], row.sentences[
            :5
        ]
    assert len(results) == len(CASES)


def test_detects_all_licenses_in_a_sentence_and_deduplicates_aliases(spark):
    cases = {
        "SPDX-License-Identifier: GPL-2.0 OR Apache-2.0": [
            "GPL-2.0-only",
            "Apache-2.0",
        ],
        "Licensed under CC BY 4.0, images under CC BY-NC 4.0": [
            "CC-BY-4.0",
            "CC-BY-NC-4.0",
        ],
        "License: GPLv2 or GPLv3": ["GPL-2.0-only", "GPL-3.0-only"],
        f"License: {'GPLv2+ or MIT or ' * 20}MPL 2.0": [
            "GPL-2.0-or-later",
            "MIT",
            "MPL-2.0",
        ],
        "Licensed under the General Public License (GPL), version 3": ["GPL-3.0-only"],
        "Licensed under the General Public License 2 (GPLv2) or later": [
            "GPL-2.0-or-later"
        ],
        "Licensed under the General Public License 2 (GPL) or later": [
            "GPL-2.0-or-later"
        ],
        "Licensed under Creative Commons Attribution 4.0 (CC BY)": ["CC-BY-4.0"],
    }
    results = sorted(
        scan_licenses(create_documents_df(spark, list(enumerate(cases)))).collect()
    )
    assert [row.licenses for row in results] == list(cases.values())
    assert results[1].category == "restricted"


def test_lists_matched_sentences_in_order_without_shuffle(spark):
    result_df = scan_licenses(
        create_documents_df(
            spark,
            [(1, f"Hello. {MIT}Not a legal word. {MIT_NOTICE}{WARRANTY_DISCLAIMER}")],
        )
    )
    assert result_df.first().sentences == ["mit-permission", "mit-notice", "as-is"]
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_handles_edge_case_rows_and_empty_table(spark):
    results = scan_licenses(
        with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    ).collect()
    assert Counter(row.doc_id for row in results) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert all(row[1:] == ([], "none", []) for row in results)
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
