"""Default catalog of license texts and notices, keyed by SPDX identifier."""

from collections.abc import Iterator
from itertools import product

# Phrases and license names that are combined to generate one-line notices.
NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This file is",
    "This project is",
    "This software is",
)
NOTICE_VERBS = ("licensed", "released", "distributed", "published", "available")
NOTICE_CONNECTORS = ("under", "under a", "under the", "under the terms of the")
LICENSE_NAMES = {
    "0BSD": ("Zero-Clause BSD",),
    "AGPL-3.0-only": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("3-Clause BSD", "New BSD"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International",),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International",),
    "CC-BY-ND-4.0": ("Creative Commons Attribution-NoDerivatives 4.0 International",),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International",),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GPLv3"),
    "ISC": (),
    "LGPL-2.1-only": ("GNU Lesser General Public License, version 2.1", "LGPLv2.1"),
    "LGPL-3.0-only": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "MIT": ("Expat",),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "Unlicense": (),
}
ALL_RIGHTS_RESERVED_ID = "LicenseRef-All-Rights-Reserved"
ALL_RIGHTS_RESERVED_TEXT = "All rights reserved."

# Published texts of the short licenses and standard file headers.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""

BSD_TEMPLATE = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""
APACHE_HEADER_END = """https://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""
MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""
GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation, either
version {version} of the License, or (at your option) any later version."""

LICENSE_TEXTS = {
    "0BSD": ISC.format(condition=""),
    "Apache-2.0": APACHE_HEADER,
    "BSD-2-Clause": BSD_TEMPLATE.format(clause=""),
    "BSD-3-Clause": BSD_TEMPLATE.format(clause=BSD_THIRD_CLAUSE),
    "GPL-2.0-or-later": GPL_HEADER.format(version=2),
    "GPL-3.0-or-later": GPL_HEADER.format(version=3),
    "ISC": ISC.format(condition=ISC_CONDITION),
    "MIT": MIT,
    "MPL-2.0": MPL_HEADER,
}

# Digests of the long licenses' published full texts, precomputed with `licenses.catalog_digests`.
# Apache-2.0 also has two variants without the appendix: with and without the end-of-terms line.
LICENSE_DIGESTS = {
    "24ba171ebbbd6eca7b8e3ff38b568cbcf55acee49ca31ff39168122f6ddc98fe": "Apache-2.0",
    "d4660dd61c430428a5a8a94b10068fbbbf015ab69577e38e518d54f2a6b291c6": "Apache-2.0",
    "f213b407df637bc294997de205aecfc82e06a5e4ef6d75893ec348ca26dd13c2": "Apache-2.0",
    "4834e699353522cfb463bd8b374752ecf02156bb3f5dfb53d0edb502a112a651": "Artistic-1.0-Perl",
    "888ab175b43ed137ae3c3f8f32a1f0e1677fe31f7a9f09890c39b11b1934ad6c": "CC0-1.0",
    "11b443626816c538e555b7fb60eaba9f2a83a9ecb67ad4a1663e07c118b8e550": "GFDL-1.2-only",
    "cc84a6c6a2b84e8cde0619ed37d987e1a9b39e53ddcaf34f4735e2138dfe6e4a": "GFDL-1.3-only",
    "c306b3615801c36b1db5bea9ea7a151745b51407263b2ad066cec7e2dcf13f6b": "GPL-1.0-only",
    "900758e41e829e2d70e5d6efd9883ea34bd2f990abef5f05b12ece4bafa17d2b": "GPL-2.0-only",
    "819b06c3996f37850917e7a4bd9811c4ff2e4e1b9fa0722a8cfb495eab6588cf": "GPL-3.0-only",
    "62c306bba7828a02209a0800a2da19ae063811f86f71a2638a0ef1d8b335004f": "LGPL-2.0-only",
    "b62d04c0ab535d82cb96aefa3f4237155d798a1f839aca5ae98ba49f03f3bc7b": "LGPL-2.1-only",
    "cb8c0f424bdd5c42a0b18285893829d988e9fb9a00d0cd604a59ebe8da7eeb45": "LGPL-3.0-only",
    "a1ea0c4b634aa7b4256d56525c941092a1facf7d3e96c4ecb68ba71bc6744f7d": "MPL-1.1",
    "2dca1486b3652fa5c4043c17f6755fcb372a3ea6a1721c5c6dcf83806278116b": "MPL-2.0",
}


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(license_id, text)`` for every known license text and notice variant."""
    yield ALL_RIGHTS_RESERVED_ID, ALL_RIGHTS_RESERVED_TEXT
    yield "Apache-2.0", f"{APACHE_HEADER} {APACHE_HEADER_END}"
    for spdx_id, text in LICENSE_TEXTS.items():
        titles = (
            "",
            f"{spdx_id} License",
            f"The {spdx_id} License",
            f"The {spdx_id} License ({spdx_id})",
        )
        for title, rights_notice in product(titles, ("", ALL_RIGHTS_RESERVED_TEXT)):
            yield spdx_id, f"{title}\n{rights_notice}\n{text}"
    for spdx_id, names in LICENSE_NAMES.items():
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
        parts = (
            NOTICE_SUBJECTS,
            NOTICE_VERBS,
            NOTICE_CONNECTORS,
            (spdx_id, *names),
            ("", "License"),
        )
        for words in product(*parts):
            yield spdx_id, " ".join(words)
