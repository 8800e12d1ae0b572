"""Test licence detection on synthetic notices."""

import re

from tellerwatch.llm import jobs
from tellerwatch.llm.licences import scan_licences
from tests.comparing import get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text, table

GRANT = (
    "Redistribution and use in source and binary forms, with or without\n * modification, are "
    "permitted provided that the following conditions are met:\n"
)
SOURCE = (
    " * 1. Redistributions of source code must\n * retain the above copyright notice.\n"
)
BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
ENDORSE = (
    " * 3. The name of Nobody may not be used to endorse products derived from this software\n"
    " * without specific prior written permission.\n"
)
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of it. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included. "
RESERVED = "LicenseRef-All-Rights-Reserved"

NOTICES = {
    f"Copyright Nobody. All rights reserved.\n{GRANT}{SOURCE}{BINARY}{ENDORSE}": [
        "BSD-3-Clause"
    ],
    GRANT + SOURCE + BINARY: ["BSD-2-Clause"],
    BINARY + SOURCE + GRANT: [],
    MIT_GRANT + MIT_NOTICE: ["MIT"],
    f"{MIT_GRANT}IT IS PROVIDED WITHOUT WARRANTY OF ANY KIND.": ["MIT-0"],
    f"{MIT_GRANT}One. Two. Three. {MIT_NOTICE}": [],
    "# You can redistribute it and/or modify it under the terms of the GNU Lesser General\n"
    "# Public License as published by the Free Software Foundation; either version 2.1 of\n"
    "# the License.": ["LGPL-2.1"],
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": [
        "MPL-2.0"
    ],
    "int x;\n// SPDX-License-Identifier: MIT\nint y;": ["MIT"],
    "Name: thing\nLicense: GPLv2\nSize: 3": ["GPL-2.0"],
    "RELEASED under the MIT licence! Released under the MIT License.": ["MIT"],
    "Available under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.": [
        "CC-BY-NC-SA-4.0"
    ],
    "Licensed under CC BY 4.0. Pictures are licensed under CC BY-ND.": [
        "CC-BY-4.0",
        "CC-BY-ND",
    ],
    "Released under the MIT License. Photos: all rights reserved.": [RESERVED, "MIT"],
    "// SPDX-License-Identifier: (MIT OR Zlib) AND GPL-2.0-only": [
        "GPL-2.0",
        "MIT",
        "Zlib",
    ],
    "Dual licensed under the MIT and GPLv3 licenses.": ["GPL-3.0", "MIT"],
    "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": [
        "Apache-2.0",
        "MIT",
    ],
    "Covered by the Common Development and Distribution License 1.0 and no other.": [
        "CDDL-1.0"
    ],
    "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
    "Use of this file is governed by the Business Source License.": ["BUSL-1.1"],
    "Access was provided by MIT. Its successor was released by the Apache Software Foundation.": [],
    "Rooms are available under an accord between the town and MIT.": [],
    "This is not licensed under the MIT or GPL licenses.": ["LicenseRef-Unknown"],
    "This is not licensed under the MIT License.": ["LicenseRef-Unknown"],
    "Distributed under the Nobody Special License.": ["LicenseRef-Unknown"],
    "They lost their driving licence at MIT, right by the Apache helicopter.": [],
    f"{generate_text(0, 100_000)}. This work is in the public domain.": [
        "LicenseRef-Public-Domain"
    ],
}

SAMPLE_LINES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": RESERVED,
}


def test_scans_sample_without_python_udfs_or_shuffle(spark, sample_dir):
    result_df = jobs.document_licences(spark, sample_dir)
    expected = {
        row["doc_id"]: " ".join(
            name for line, name in SAMPLE_LINES.items() if line in row["text"]
        )
        for row in table(sample_dir)
    }
    assert {row.doc_id: row.licences for row in result_df.collect()} == expected
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))


def test_rules_match_sentences_in_order_and_strictest_licence_takes_precedence(spark):
    actual = sorted(scan_licences(make_documents(spark, list(NOTICES))).collect())
    assert [row.licences for row in actual] == list(NOTICES.values())
    assert (
        actual[0].sentence_ids
        == "AllRights BsdGrant BsdSource BsdBinary BsdEndorse".split()
    )
    multi_licensed = [
        (row.licence, row.freedom) for row in actual if len(row.licences) > 1
    ]
    assert multi_licensed == [
        ("CC-BY-ND", "restricted"),
        (RESERVED, "proprietary"),
        ("GPL-2.0", "copyleft"),
        ("GPL-3.0", "copyleft"),
        ("MIT", "permissive"),
    ]


def test_edge_case_texts_with_null_ids_have_no_licence(spark):
    actual = scan_licences(
        make_documents(spark, EDGE_CASE_TEXTS, doc_id=[None] * len(EDGE_CASE_TEXTS))
    ).collect()
    assert list(map(tuple, actual)) == [(None, None, None, [], [])] * len(
        EDGE_CASE_TEXTS
    )
    assert scan_licences(make_documents(spark, [])).count() == 0


def test_distinguishes_licences_with_shared_sentences(spark):
    # Opening passages of the standard licence texts. The copyright holder "Example" is fictitious.
    fsf_notice = (
        "\n\n Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>\n"
        " Everyone is permitted to copy and distribute verbatim copies\n of this license document."
    )
    grant_template = (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted{}.\n\nTHE AUTHOR DISCLAIMS ALL WARRANTIES."
    )
    texts = {
        "BSD-4-Clause": (
            "All rights reserved.\n\nRedistribution and use in source and binary forms are"
            " permitted provided that the following conditions are met:\n"
            "1. Redistributions of source code must retain the above copyright notice.\n"
            "2. Redistributions in binary form must reproduce the above copyright notice.\n"
            "3. All advertising materials mentioning features or use of this software must display"
            " the following acknowledgement:\n This product includes software by Example.\n"
            "4. The name of Example may not be used to endorse or promote products derived from"
            " this software without specific prior written permission."
        ),
        "0BSD": grant_template.format(""),
        "ISC": grant_template.format(
            ", provided that this permission notice appear in all copies"
        ),
        "Zlib": (
            "Permission is granted to anyone to use this software for any purpose, subject to the"
            " following restrictions:\n\n1. The origin of this software must not be misrepresented;"
            " you must not claim that you wrote the original software. If you use this software in"
            " a product, an acknowledgment would be appreciated.\n2. Altered source versions must"
            " be plainly marked as such, and must not be misrepresented as being the original."
        ),
        "BSL-1.0": (
            "Permission is hereby granted, free of charge, to any person or organization obtaining"
            " a copy of the software, all subject to the following:\n\nThe copyright notices in the"
            " Software and this entire statement must be included in all copies."
        ),
        "GPL-2.0": "GNU GENERAL PUBLIC LICENSE\n Version 2, June 1991" + fsf_notice,
        "GPL-3.0": "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007" + fsf_notice,
        "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE\n Version 2.1, February 1999"
        + fsf_notice,
        "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007"
        + fsf_notice,
        "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE\n Version 3, 19 November 2007"
        + fsf_notice,
        "Apache-2.0": (
            "Apache License\n Version 2.0, January 2004\n http://www.apache.org/licenses/\n\n"
            " TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION\n\n 1. Definitions."
        ),
    }
    mention = (
        "We discussed the GNU General Public License, Version 2, June 1991. It is long."
    )
    actual = sorted(
        scan_licences(make_documents(spark, [*texts.values(), mention])).collect()
    )
    assert [row.licences for row in actual] == [*([name] for name in texts), []]


def test_detects_grants_without_licence_keyword(spark):
    # The notices are synthetic test data.
    notices = {
        "Released under the GPLv3.": ("GPL-3.0", "copyleft"),
        "Distributed under the terms of the GNU AGPL v3.": ("AGPL-3.0", "copyleft"),
        "Available under Apache 2.0.": ("Apache-2.0", "permissive"),
        "Released under the MIT License. Data is covered by the ODbL.": (
            "ODbL-1.0",
            "copyleft",
        ),
    }
    actual = sorted(scan_licences(make_documents(spark, list(notices))).collect())
    assert [(row.licence, row.freedom) for row in actual] == list(notices.values())


def test_keyword_prefilter_does_not_drop_grants(spark):
    # The notices are synthetic test data.
    verbs = "Licenced Released Distributed Published Available Provided Offered Covered".split()
    grants = [
        *(f"{verb}\n * under" for verb in verbs),
        "Covered by",
        "Governed by",
        "You may modify it under the terms of",
        "You may modify this document under the terms of",
        "This file is subject to the terms of",
    ]
    names = "GPLv2 LGPL-2.1 AGPL GFDL MPL EPL EUPL CDDL ODbL SSPL BUSL BSL-1.0 zlib 0BSD".split()
    names += (
        "Apache-2.0 BSD-3-Clause BSD-2-Clause MIT ISC Unlicense CC0 CC-BY-SA".split()
    )
    documents_df = make_documents(
        spark, [f"{grant} the {name}." for grant in grants for name in names]
    )
    actual = sorted(scan_licences(documents_df).collect())
    assert sum(row.licence is None for row in actual) == 0
    # An empty keyword matches every sentence, which disables the prefilter.
    assert actual == sorted(scan_licences(documents_df, cues=[""]).collect())
