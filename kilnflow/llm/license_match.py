"""Licence notices inside documents, by Dice similarity of word bigrams to licence templates.

Covered are Apache-2.0, MIT, ISC, BSD-2-Clause, BSD-3-Clause, GPL-2.0, GPL-3.0,
LGPL-2.1, LGPL-3.0, AGPL-3.0, MPL-2.0, the Unlicense, CC0-1.0 and the Creative
Commons 4.0 licences (BY, BY-SA, BY-NC, BY-ND, BY-NC-SA, BY-NC-ND).  Long
licences are known by their file header and the opening of their text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnflow.llm.words import alphanumeric_words, utf8



def _gnu_header(license_name: str, version: str, work: str = "program") -> str:
    """The customary file header of the GNU licences."""
    return (
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of the {license_name} "
        f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
        f"later version. This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
        "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the "
        f"{license_name} for more details."
    )


_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. "
)
_BSD_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE "
    "USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_CREATIVE_COMMONS = {
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: Public licence texts and customary notices, without copyright lines.
TEMPLATES = {
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "MIT notice": "Released under the MIT License.",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0 notice": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "Apache-2.0 header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License."
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY "
        "KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A "
        "PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR "
        "ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, "
        "OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies. "
        "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE "
        "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR "
        "ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF "
        "USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF "
        "OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
    ),
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": (
        _BSD_CONDITIONS + "3. Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission. " + _BSD_DISCLAIMER
    ),
    "GPL-2.0 notice": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-2.0 header": _gnu_header("GNU General Public License", "2"),
    "GPL-3.0 header": _gnu_header("GNU General Public License", "3"),
    "LGPL-2.1 header": _gnu_header("GNU Lesser General Public License", "2.1", "library"),
    "LGPL-3.0 header": _gnu_header("GNU Lesser General Public License", "3"),
    "AGPL-3.0 header": _gnu_header("GNU Affero General Public License", "3"),
    "MPL-2.0 header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
    "Apache-2.0": (
        "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION 1. Definitions. \"License\" shall mean the terms and "
        "conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document. "
        "\"Licensor\" shall mean the copyright owner or entity authorized by the copyright owner that is granting the License."
    ),
    "GPL-2.0": (
        "The licenses for most software are designed to take away your freedom to share and change it. By contrast, the "
        "GNU General Public License is intended to guarantee your freedom to share and change free software--to make sure "
        "the software is free for all its users. This General Public License applies to most of the Free Software "
        "Foundation's software and to any other program whose authors commit to using it."
    ),
    "GPL-3.0": (
        "The GNU General Public License is a free, copyleft license for software and other kinds of works. The licenses "
        "for most software and other practical works are designed to take away your freedom to share and change the works."
    ),
    "LGPL-2.1": (
        "This license, the Lesser General Public License, applies to some specially designated software "
        "packages--typically libraries--of the Free Software Foundation and other authors who decide to use it."
    ),
    "LGPL-3.0": (
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the "
        "GNU General Public License, supplemented by the additional permissions listed below."
    ),
    "AGPL-3.0": (
        "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, "
        "specifically designed to ensure cooperation with the community in the case of network server software."
    ),
    "MPL-2.0": (
        "1.1. \"Contributor\" means each individual or legal entity that creates, contributes to the creation of, or owns "
        "Covered Software. 1.2. \"Contributor Version\" means the combination of the Contributions of others (if any) used "
        "by a Contributor and that particular Contributor's Contribution."
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
        "purpose, commercial or non-commercial, and by any means."
    ),
    "CC0-1.0 notice": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."
    ),
}
for _code, _name in _CREATIVE_COMMONS.items():
    TEMPLATES[f"CC-{_code}-4.0 long notice"] = f"This work is licensed under a Creative Commons {_name} 4.0 International License."
    TEMPLATES.setdefault(f"CC-{_code}-4.0 notice", f"Licensed under CC {_code} 4.0.")

Bigram = tuple[bytes, bytes]


def _bigrams(words: list[bytes]) -> list[Bigram]:
    return list(zip(words, words[1:], strict=False))


def find_licenses(
    words: list[bytes], templates: Mapping[str, Counter[Bigram]], known: set[Bigram], least: float
) -> list[tuple[str, float, int, int]]:
    """(template, similarity, begin, end) of the passages of a text that match a template.

    A template is compared with the passages of its own length that start at
    one of its bigrams, or with the whole text if that is shorter.  It is
    skipped when the text is too short to reach ``least``, or holds too few of
    its bigrams.  Licences of one family resemble each other, so of matches
    that cover mostly the same words only the most similar is returned.
    """
    pairs = _bigrams(words)
    hits = [k for k, pair in enumerate(pairs) if pair in known]
    found = []
    for name, template in templates.items():
        size = template.total()
        width = min(size, len(pairs))
        needed = math.ceil(least * (width + size) / 2 - 1e-9)
        if needed > width or len(hits) < needed:
            continue
        own = [k for k in hits if pairs[k] in template]
        best: tuple[float, int] | None = None
        for k in range(len(own) - needed + 1):
            begin = min(own[k], len(pairs) - width)
            if best and begin >= best[1] + width:
                found.append((name, best[0], best[1], best[1] + width + 1))
                best = None
            if own[k + needed - 1] < begin + width:
                shared = (Counter(pairs[begin : begin + width]) & template).total()
                if shared >= needed and (best is None or 2 * shared / (width + size) > best[0]):
                    best = (2 * shared / (width + size), begin)
        if best:
            found.append((name, best[0], best[1], best[1] + width + 1))
    best_ones = [f for f in found if not any(g[1] > f[1] and _mostly_same(f, g) for g in found)]
    return sorted(best_ones, key=lambda f: (f[2], -f[1], f[0]))


def _mostly_same(f: tuple[str, float, int, int], g: tuple[str, float, int, int]) -> bool:
    """Whether two matches share more than half of the words of the longer one."""
    return 2 * (min(f[3], g[3]) - max(f[2], g[2])) > max(f[3] - f[2], g[3] - g[2])


def license_matches(
    docs: DataFrame,
    text_col: str = "text",
    templates: Mapping[str, str] = TEMPLATES,
    least_similarity: float = 0.8,
    out_col: str = "licenses",
) -> DataFrame:
    """Add an array of (license, similarity, begin, end): passages like a licence template, by word position.

    Texts are normalised to lower-case alphanumeric words.  The similarity is
    the Dice coefficient ``2 * shared / (a + b)`` over word bigrams, repeated
    bigrams counted as often as they occur.  Whole texts are scanned in
    place, without a shuffle.  NULL, empty and one-word texts match nothing;
    a column named ``out_col`` is replaced.
    """
    counted = {name: Counter(_bigrams(alphanumeric_words(text.encode()))) for name, text in templates.items()}
    known = set().union(*counted.values())

    @F.pandas_udf("array<struct<license:string,similarity:double,begin:int,end:int>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(
                lambda text: [
                    {"license": name, "similarity": dice, "begin": begin, "end": end}
                    for name, dice, begin, end in find_licenses(alphanumeric_words(text), counted, known, least_similarity)
                ]
            )

    return docs.withColumn(out_col, find.asNondeterministic()(utf8(text_col)))
