"""Find licence notices in documents.

Texts and templates are compared as word bigrams by the Dice coefficient. A
window as long as the template slides over the text; counts of the template's
bigrams bound its coefficient, texts too short to reach the limit are left out by
their size, and only windows that can reach it are compared exactly. Templates
are short notices, file headers and whole licences.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridemart.llm.rolling import Rolling, blocks
from ridemart.llm.spans import in_batches

_GPL_HEADER = (
    "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1}General Public "
    "License as published by the Free Software Foundation, either version {2} of the License, or (at your option) any later version."
)
_GPL_WARRANTY = (
    " This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1}General Public License for more details."
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
    "persons to whom the Software is furnished to do so, subject to the following conditions:"
)
_MIT_REST = (
    " The above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
    'Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED '
    "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS "
    "OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
    "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_BSD_TWO = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_THIRD = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_BSD_WARRANTY = (
    ' THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; "
    "LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN "
    "CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS "
    "SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies."
)
_ISC_WARRANTY = (
    ' THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL '
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
    "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN "
    "ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)
_APACHE_HEADER = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
    "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable "
    'law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT '
    "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
    "permissions and limitations under the License."
)


def _gnu(thing: str, kind: str, version: str) -> tuple[str, str]:
    words = thing, kind, version
    return _GPL_HEADER.format(*words), (_GPL_HEADER + _GPL_WARRANTY).format(*words)


def _full_text(name: str) -> str:
    return resources.files(__package__).joinpath("licence_texts", f"{name}.txt").read_text(encoding="utf-8")


#: Usual notices, file headers and whole licences by SPDX identifier. Parts that often stand alone are texts of their own.
TEMPLATES = {
    # The Affero licence is the GPL with another name and a changed section, near enough to tell the two apart.
    "AGPL-3.0": (
        *_gnu("program", "Affero ", "3"),
        re.sub(r"(?i)\bGNU(\s+General)", r"GNU Affero\1", _full_text("GPL-3.0")),
    ),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0", _APACHE_HEADER, _full_text("Apache-2.0")),
    "BSD-2-Clause": (_BSD_TWO, _BSD_TWO + _BSD_WARRANTY),
    "BSD-3-Clause": (
        "Use of this source code is governed by a BSD-style license",
        _BSD_TWO + _BSD_THIRD,
        _BSD_TWO + _BSD_THIRD + _BSD_WARRANTY,
    ),
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC0-1.0": _full_text("CC0-1.0"),
    "GPL-2.0": (*_gnu("program", "", "2"), _full_text("GPL-2.0")),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3",
        *_gnu("program", "", "3"),
        _full_text("GPL-3.0"),
    ),
    "ISC": (_ISC_GRANT, _ISC_GRANT + _ISC_WARRANTY),
    "LGPL-2.1": (*_gnu("library", "Lesser ", "2.1"), _full_text("LGPL-2.1")),
    "LGPL-3.0": (*_gnu("library", "Lesser ", "3"), _full_text("LGPL-3.0")),
    "MIT": ("Released under the MIT License", _MIT_GRANT, _MIT_GRANT + _MIT_REST),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        _full_text("MPL-2.0"),
    ),
}
WORDS = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
MATCH = {"doc_id": pa.int64(), "license": pa.string(), "dice": pa.float64(), "first_word": pa.int64(), "n_words": pa.int64()}


def bigrams(text: str) -> list[tuple[str, str]]:
    words = WORDS.findall(text.lower())
    return list(zip(words, words[1:], strict=False))


def notices(pairs: list[tuple[str, str]], template: list[tuple[str, str]], limit: float) -> Iterator[tuple[float, int, int]]:
    """(coefficient, first word, words) of the best window of each run of windows that reach `limit`."""
    size, wanted = len(template), Counter(template)
    width = min(size, len(pairs))
    sums = np.append(0, np.cumsum([p in wanted for p in pairs]))
    sums = sums[width:] - sums[: len(sums) - width]
    best, held, shared, start = None, Counter(), 0, -width
    for at in np.flatnonzero(2 * sums >= limit * (width + size)).tolist():
        if at - start >= width:
            held = Counter(p for p in pairs[at : at + width] if p in wanted)
            shared = (held & wanted).total()
        else:
            for old, new in zip(pairs[start:at], pairs[start + width : at + width], strict=True):
                if old in wanted:
                    shared -= held[old] <= wanted[old]
                    held[old] -= 1
                if new in wanted:
                    held[new] += 1
                    shared += held[new] <= wanted[new]
        start = at
        dice = 2 * shared / (width + size)
        if best and at >= best[1] + width:
            yield best
            best = None
        if dice >= limit and (not best or dice > best[0]):
            best = dice, at, width + 1
    if best:
        yield best


def clearest(found: list[tuple[str, float, int, int]]) -> list[tuple[str, float, int, int]]:
    """Of notices (name, coefficient, first word, words) that share most of their words, the one that explains most of them.

    Licences quote and resemble each other: a file header holds a short notice, and versions differ in a word.
    """
    kept: list[tuple[str, float, int, int]] = []
    for one in sorted(found, key=lambda f: (-f[1] * f[1] * f[3], f)):
        _, _, first, size = one
        if all(2 * (min(first + size, a + n) - max(first, a)) <= min(size, n) for _, _, a, n in kept):
            kept.append(one)
    return sorted(kept, key=lambda f: (f[2], f[0]))


def _hashed(pairs: list[str]) -> np.ndarray:
    """Hashes of pairs of words, as a text that holds them has them."""
    [block] = blocks(pa.array([" ".join(pairs)]), size=1 << 62)
    return np.unique(Rolling(block.words(plain=True).symbols(block)).grams(2))


def _candidates(hits: np.ndarray, bounds: np.ndarray, size: int, limit: float) -> np.ndarray:
    """Texts with a window of pairs that can reach `limit` for a template of `size` pairs.

    `hits` says which pairs of words the template has, `bounds` are the first word of each text and the total.
    """
    sums = np.append(0, np.cumsum(hits))
    pairs = np.maximum(np.diff(bounds) - 1, 0)
    short = 2 * (sums[bounds[:-1] + pairs] - sums[bounds[:-1]]) >= limit * (pairs + size)
    at = np.flatnonzero(sums[size:] - sums[: max(0, len(sums) - size)] >= limit * size)
    text = np.searchsorted(bounds, at, side="right") - 1
    long = text[at + size < bounds[text + 1]]
    return np.union1d(np.flatnonzero(short & (pairs < size) & (pairs > 0)), long)


def license_notices(
    docs: DataFrame, templates: dict[str, str | tuple[str, ...]] = TEMPLATES, limit: float = 0.8
) -> DataFrame:
    """(doc_id, license, dice, first_word, n_words): each notice found in `docs` (doc_id, text).

    `templates` has one or several texts for each licence. Words are runs of letters
    and digits, compared in lower case. Of notices found in the same place the
    clearest counts. Null and empty texts have no notices. A template of one word
    has no bigram and matches nothing.
    """
    texts = [(name, text) for name, own in templates.items() for text in ((own,) if isinstance(own, str) else own)]
    wanted = [(name, pairs) for name, text in texts if (pairs := bigrams(text))]
    hashes = [_hashed([" ".join(p) for p in pairs]) for _, pairs in wanted]
    known = np.unique(np.concatenate([np.zeros(1, dtype=np.uint64), *hashes]))
    has = [np.isin(known, own) for own in hashes]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                lowered = block.lower()
                words = lowered.words(plain=True)
                grams = Rolling(words.symbols(lowered)).grams(2)
                place = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                same = known[place] == grams
                found = defaultdict(list)
                for (name, template), own in zip(wanted, has, strict=True):
                    hits = np.append(own[place] & same, False)
                    for i in _candidates(hits, words.bounds, len(template), limit).tolist():
                        found[i].append((name, template))
                for i, likely in sorted(found.items()):
                    row = block.row + i
                    pairs = bigrams(batch.column("text")[row].as_py())
                    each = [(name, *n) for name, template in likely for n in notices(pairs, template, limit)]
                    for one in clearest(each):
                        yield batch.column("doc_id")[row].as_py(), *one

    kind = "doc_id long, license string, dice double, first_word long, n_words long"
    return docs.select("doc_id", "text").mapInArrow(in_batches(scan, MATCH), kind)
