"""Licence family templates and the synthetic training paragraphs generated from them."""

from random import Random

from pyspark.sql import DataFrame, SparkSession

from tallyweave.llm.expressions import create_local_df

UNKNOWN = "unknown"
NO_LICENSE = "none"

# Names that licence notices use for each family.
NAMES = {
    "MIT": [
        "MIT License",
        "MIT Licence",
        "Expat License",
        "License: MIT",
        "Identifier: MIT",
    ],
    "Apache": [
        "Apache License",
        "Apache License, Version 2.0",
        "Apache-2.0",
        "Apache Licence",
    ],
    "BSD": ["BSD License", "BSD 3-Clause License", "BSD-2-Clause", "BSD-style license"],
    "GPL": [
        "GNU General Public License",
        "GNU GPL",
        "GPL-3.0",
        "GPL-2.0",
        "GPLv3 license",
    ],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1", "LGPL-3.0"],
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPL-3.0"],
    "MPL": ["Mozilla Public License", "MPL-2.0", "MPL 1.1"],
    "CC-BY": [
        "CC BY 4.0",
        "CC BY 3.0",
        "CC BY license",
        "Creative Commons Attribution 4.0",
    ],
    "CC-BY-SA": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "CC-BY-NC": [
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
    ],
    "CC-BY-ND": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "public-domain": [
        "CC0 1.0",
        "CC0 license",
        "Creative Commons Zero",
        "The Unlicense",
    ],
}
# Excerpts from the licence texts and their standard notices.
PASSAGES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ],
    "Apache": [
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS',
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
    ],
    "MPL": [
        "If a copy of the MPL was not distributed with this file, You can obtain one at"
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "released into the public domain",
        "dedicated to the public domain",
        "This work is in the public domain.",
    ],
    "proprietary": [
        "All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ],
}
# Short forms used in dual licensing; they confirm a family but are not a notice on their own.
_DUAL_LICENSE_PHRASES = {"MIT": ["MIT or", "or MIT"]}
_TEXTS = {
    family: NAMES.get(family, []) + PASSAGES.get(family, [])
    for family in NAMES | PASSAGES
}
TEMPLATES = {
    family: texts + _DUAL_LICENSE_PHRASES.get(family, [])
    for family, texts in _TEXTS.items()
}
# Templates that appear in copyright lines under any licence, so they do not imply a second licence.
BOILERPLATE_PHRASES = frozenset({"All rights reserved."})

# Licence names outside the known families, notice formats, and hard negatives resembling notices.
_OTHER_NAMES = [
    "Eclipse Public License",
    "Artistic License",
    "Boost Software License",
    "Open Government Licence",
    "GNU Free Documentation License",
    "European Union Public Licence",
    "{} License",
    "{} Public License",
    "{} {} Licence",
]
_NOTICE_FORMATS = [
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "Text is available under {}; additional terms may apply.",
    "Use of this source code is governed by {} that can be found in the LICENSE file.",
    "This Source Code Form is subject to the terms of {}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of {} "
    "as published by the Free Software Foundation.",
    "You should have received a copy of {} along with this program.",
    "SPDX-License-Identifier: {}",
    "License: {}",
    "Image by the author, {}",
    "{}",
]
_VERSIONS = [
    "",
    "",
    "",
    ", version 2",
    ", version 3",
    " 4.0",
    " 3.0",
    " 2.0",
    " v2.0",
    " or later",
]
_HARD_NEGATIVES = [
    "She studied at MIT and then worked for the Mozilla foundation.",
    "The Apache server is distributed over several machines.",
    "His driving license was suspended under the new law.",
    "The general public has all the rights of access to this domain.",
    "All seats are reserved, and version 2.0 of the program was released.",
    "A licensed electrician must do this work under the terms of the contract.",
    "Send a copy by mail and cc the creative team.",
    "Permission to enter is granted free of charge to any person.",
    "Wir gehen mit den Kindern und mit dem Hund.",
    "The source code of this software is in the following files.",
]


def generate_labelled_paragraphs(
    spark: SparkSession, samples_per_family: int = 150
) -> DataFrame:
    """Generate (paragraph, family) rows: varied notices with added noise, and negative examples."""
    rng = Random(0)
    words = " ".join(
        text for texts in [*_TEXTS.values(), _NOTICE_FORMATS] for text in texts
    ).split()

    def make_random_words(count: int) -> str:
        return " ".join("".join(rng.choices("aeioulmnrstz", k=7)) for _ in range(count))

    def make_notice(family: str) -> str:
        names = _OTHER_NAMES if family == UNKNOWN else NAMES.get(family)
        if family in PASSAGES and (not names or rng.random() < 0.35):
            passage_words = rng.choice(PASSAGES[family]).split()
            text = " ".join(
                word
                for word in passage_words
                if len(passage_words) < 9 or rng.random() > 0.06
            )
        else:
            name = rng.choice(names).format(
                make_random_words(1), make_random_words(1)
            ) + rng.choice(_VERSIONS)
            text = rng.choice(_NOTICE_FORMATS).format(
                rng.choice(["the ", "the ", "a ", ""]) + name
            )
        copyright_line = (
            f"Copyright (c) {rng.randint(1990, 2030)} {make_random_words(2)}."
        )
        return f"{rng.choice(['', '', copyright_line, f'{copyright_line} All rights reserved.'])} {text}"

    def make_negative() -> str:
        sampled_words = rng.sample(words, rng.randint(0, 12))
        interleaved = (f"{word} {make_random_words(1)}" for word in sampled_words)
        return (
            rng.choice(_HARD_NEGATIVES) if rng.random() < 0.3 else " ".join(interleaved)
        )

    labelled = [
        (make_notice(f), f)
        for f in [*TEMPLATES, UNKNOWN, UNKNOWN]
        for _ in range(samples_per_family)
    ]
    labelled += [(make_negative(), NO_LICENSE) for _ in range(5 * samples_per_family)]
    rows = [
        {
            "paragraph": f"{text} {make_random_words(1)} {make_negative() * (rng.random() < 0.2)}",
            "family": family,
        }
        for text, family in labelled
    ]
    return create_local_df(spark, rows, "paragraph string, family string")
