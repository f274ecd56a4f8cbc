"""Usual license statements and the labels that they must give, and texts that must give none."""

from shopgraph.llm.licenses import scan_licenses

STATED = {
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
    "Licensed under the BSD license": "bsd",
    "Released under the GNU GPL": "gpl",
    "This project is MIT licensed": "mit",
    "GNU General Public License v3.0": "gpl-3",
    "GNU General Public License, version 2": "gpl-2",
    "GNU Lesser General Public License v2.1": "lgpl-2.1",
    "GNU Affero General Public License v3.0": "agpl-3",
    "Released under the MIT License.": "mit",
    "This software is released under the terms of the MIT license": "mit",
    "MIT License": "mit",
    "License: MIT": "mit",
    "SPDX-License-Identifier: MIT": "mit",
    "SPDX-License-Identifier: Apache-2.0": "apache-2",
    "SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3",
    "Licensed under the Apache License, Version 2.0": "apache-2",
    "Apache License 2.0": "apache-2",
    "Apache License": "apache",
    "Available under the Apache 2.0 license.": "apache-2",
    "under version 2.0 of the Apache License": "apache-2",
    "Licensed under version 3 of the GNU General Public License": "gpl-3",
    "This program is distributed under the GPLv3.": "gpl-3",
    "Distributed under the GPLv2 license": "gpl-2",
    "GPL license version 2": "gpl-2",
    "It is covered by the GNU General Public License.": "gpl",
    "Released under the LGPL": "lgpl",
    "licensed under the GNU Lesser General Public License, version 3": "lgpl-3",
    "Licensed under the AGPL": "agpl",
    "BSD 3-Clause License": "bsd-3-clause",
    "BSD 2-Clause License": "bsd-2-clause",
    "Released under a BSD-style license": "bsd",
    "licensed under the 3-clause BSD license": "bsd-3-clause",
    "Released under BSD-2-Clause": "bsd-2-clause",
    "Mozilla Public License 2.0": "mpl-2",
    "Licensed under the Mozilla Public License": "mpl",
    "Eclipse Public License - v 2.0": "epl-2",
    "European Union Public Licence v1.2": "eupl-1.2",
    "Boost Software License - Version 1.0": "bsl-1",
    "ISC License": "isc",
    "Licensed under the ISC license.": "isc",
    "zlib License": "zlib",
    "Artistic License 2.0": "artistic-2",
    "SIL Open Font License, Version 1.1": "ofl-1.1",
    "Text is available under the Creative Commons Attribution-ShareAlike License": "cc-by-sa",
    "licensed under CC BY-SA 4.0": "cc-by-sa",
    "Published under CC BY-NC-ND 4.0": "cc-by-nc-nd",
    "Licensed under a Creative Commons Attribution-NonCommercial 3.0 Unported License": "cc-by-nc",
    "See https://creativecommons.org/licenses/by-nc-sa/4.0/": "cc-by-nc-sa",
    "Released under CC0": "cc0-1",
    "Licensed under a Creative Commons license": "cc",
    "Released into the public domain": "public-domain",
    "This file is in the public domain.": "public-domain",
    "Released under the Unlicense": "unlicense",
    "Distributed under a commercial license? No: under a proprietary license.": "proprietary",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "You should have received a copy of the GNU General Public License": "gpl",
    "You may not use this file except in compliance with the License.": "apache-2",
}
NOT_STATED = [
    "My driving licence has expired.", "The Apache helicopter was released in spring.", "She studied at MIT and published a book.",
    "Ruby was provided with a map.", "The license plate is blue.", "Version 3 of the plan was published.", "The public domain is a legal term",
    "Common ground was offered under the terms of peace.",
]


def test_usual_statements(spark):
    texts = [*STATED, *NOT_STATED]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {texts[r.doc_id]: {x.label for x in r.licenses} for r in scan_licenses(docs).collect()}
    wrong = {text: labels for text, labels in found.items() if labels != ({STATED[text]} if text in STATED else set())}
    assert not wrong
