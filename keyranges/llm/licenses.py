"""License notices within documents.

The templates' windows of words are winnowed: of every few in a row the one with
the lowest hash enters an inverted index. Texts look their own windows up in it,
and each template found is aligned with the text in a narrow band.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyranges.llm.alignment import MATCH, Passages, Seeds, character_span, find_passages
from keyranges.llm.tokens import chunks

#: Common license notices, as they stand in files and on pages.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    "MIT": "Released under the MIT License.",
    "MIT grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction"),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted"),
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "BSD-4-Clause advertising": (
        "All advertising materials mentioning features or use of this software must display the following "
        "acknowledgement"),
    "Unlicense grant": "This is free and unencumbered software released into the public domain.",
    "BSL-1.0 grant": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license"),
    "Zlib grant": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely"),
    "GPL header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation"),
    "LGPL header": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation"),
    "AGPL header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation"),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "All rights reserved": "All rights reserved.",
}
#: What notices call each license, by its SPDX identifier.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License", "GNU AGPL", "AGPL v3", "AGPLv3", "AGPL 3.0"],
    "Apache-2.0": ["Apache License", "Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0", "Apache-2.0 License"],
    "Artistic-2.0": ["Artistic License", "Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD License", "BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "BSL-1.0": ["Boost Software License", "Boost Software License, Version 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License", "Creative Commons Attribution 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-SA-3.0": ["CC BY-SA 3.0", "Creative Commons Attribution-ShareAlike 3.0 Unported License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License",
                     "Creative Commons Attribution-ShareAlike License"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal"],
    "EPL-2.0": ["Eclipse Public License", "Eclipse Public License 2.0", "Eclipse Public License v2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GPL v2", "GPLv2", "GPL 2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GPL v3", "GPLv3", "GPL 3.0"],
    "GPL": ["GNU General Public License", "GNU GPL", "GPL"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPL v2.1", "LGPLv2.1", "LGPL 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL v3", "LGPLv3", "LGPL 3.0"],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL", "LGPL"],
    "MIT": ["MIT License", "MIT"],
    "MIT-0": ["MIT No Attribution License"],
    "MPL-2.0": ["Mozilla Public License", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
}
#: How notices name a license.
PHRASES = ["under {}", "under the {}", "under a {}", "licensed under {}", "licensed under the {}", "released under {}",
           "released under the {}"]
SPDX_LINE = "SPDX-License-Identifier: {}"
WINDOW_WORDS = 3
WINNOW = 3
BAND = 4
#: Share of a template's words that a text must hold.
MIN_COVERAGE = 0.8
#: Templates of fewer words must be there word for word, as one word may name another license.
EDITABLE_WORDS = 14


def short_notices(names: Mapping[str, Sequence[str]] = NAMES) -> Iterator[tuple[str, str]]:
    """(license, notice) for every way to name a license in a sentence or an SPDX line."""
    for license_id, spoken in names.items():
        yield license_id, SPDX_LINE.format(license_id)
        # A lone word such as MIT is a license only where something is licensed or released under it.
        yield from ((license_id, phrase.format(name)) for name in spoken for phrase in PHRASES
                    if " " in name or phrase.startswith(("licensed", "released")))


def outermost(notices: list[dict]) -> list[dict]:
    """Notices in order of place, without those that lie within another one."""
    out, reached = [], -1
    for notice in sorted(notices, key=lambda x: (x["start_char"], -x["end_char"], -x["coverage"], x["license"])):
        if notice["end_char"] > reached:
            out.append(notice)
            reached = notice["end_char"]
    return out


def license_notices(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, min_coverage: float = MIN_COVERAGE,
                    names: Mapping[str, Sequence[str]] = NAMES) -> DataFrame:
    """License notices in each row of ``docs``: doc_id and ``notices``, in order of place.

    A notice has license, coverage (share of the template's words matched) and
    the code points start_char to end_char. Case and punctuation do not count.
    Besides the ``templates``, short notices that name one of the licenses in ``names``
    are found. A notice within a longer one is part of it. Texts without a notice, null and empty ones included, get an empty list;
    repeated rows are searched each; an empty table gives an empty result.
    """
    wanted = [*templates.items(), *short_notices(names)]
    licenses, passages = [name for name, _ in wanted], Passages.of([text for _, text in wanted])
    seeds, size = Seeds.of(passages, WINDOW_WORDS, span=WINNOW), np.diff(passages.first)
    kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()),
                               ("start_char", pa.int64()), ("end_char", pa.int64())]))

    def mapped(batches):
        for batch in batches:
            for at, texts in chunks(batch.column(1)):
                found = find_passages(texts, passages, seeds, WINDOW_WORDS, BAND)
                notices = [[] for _ in range(len(texts))]
                coverage = found["matched"] / size[found["passage"]]
                words = size[found["passage"]]
                whole = found["score"] == MATCH * words
                for k in np.flatnonzero(whole | (words >= EDITABLE_WORDS) & (coverage >= min_coverage)).tolist():
                    text = int(found["text"][k])
                    start, end = character_span(texts[text].as_py(), int(found["first"][k]), int(found["end"][k]))
                    notices[text].append({"license": licenses[found["passage"][k]], "coverage": float(coverage[k]),
                                          "start_char": start, "end_char": end})
                notices = [outermost(own) for own in notices]
                yield pa.record_batch([batch.column(0).slice(at, len(texts)), pa.array(notices, kind)],
                                      ["doc_id", "notices"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        mapped, "doc_id long, notices array<struct<license:string,coverage:double,start_char:long,end_char:long>>")
