"""Default templates for licence scanning: licence names, common notices and short standard texts."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    category: str
    text: str
    # Notices differ by only a word or two, so a match is certain only if it contains this part of the text in full.
    name: str = ""


# Maps each SPDX identifier to the licence's category and aliases.
LICENSES = {
    "AGPL-3.0": (
        "copyleft",
        ["the GNU Affero General Public License", "the AGPLv3", "the AGPL 3.0"],
    ),
    "Apache-2.0": (
        "permissive",
        ["the Apache License, Version 2.0", "the Apache License 2.0", "Apache 2.0"],
    ),
    "BSD-2-Clause": (
        "permissive",
        ["the BSD 2-Clause License", "the Simplified BSD License"],
    ),
    "BSD-3-Clause": ("permissive", ["the BSD 3-Clause License", "the New BSD License"]),
    "CC0-1.0": ("public-domain", ["CC0 1.0", "Creative Commons Zero"]),
    "EPL-2.0": ("copyleft", ["the Eclipse Public License 2.0"]),
    "GFDL-1.3": ("copyleft", ["the GNU Free Documentation License, Version 1.3"]),
    "GPL-2.0": (
        "copyleft",
        ["the GNU General Public License, version 2", "the GPLv2", "the GPL 2.0"],
    ),
    "GPL-3.0": (
        "copyleft",
        ["the GNU General Public License, version 3", "the GPLv3", "the GPL 3.0"],
    ),
    "ISC": ("permissive", ["the ISC License"]),
    "LGPL-2.1": (
        "copyleft",
        ["the GNU Lesser General Public License, version 2.1", "the LGPL 2.1"],
    ),
    "LGPL-3.0": (
        "copyleft",
        ["the GNU Lesser General Public License, version 3", "the LGPLv3"],
    ),
    "MIT": ("permissive", ["the MIT License"]),
    "MPL-2.0": (
        "copyleft",
        ["the Mozilla Public License, v. 2.0", "the Mozilla Public License 2.0"],
    ),
    "Unlicense": ("public-domain", ["the Unlicense"]),
}
# Maps each Creative Commons abbreviation to its full name and category. Supported versions are listed below.
CREATIVE_COMMONS = {
    "BY": ("Attribution", "permissive"),
    "BY-NC": ("Attribution-NonCommercial", "noncommercial"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "noncommercial"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "noncommercial"),
    "BY-ND": ("Attribution-NoDerivatives", "no-derivatives"),
    "BY-SA": ("Attribution-ShareAlike", "copyleft"),
}
CREATIVE_COMMONS_VERSIONS = ["2.0", "3.0", "4.0"]
# Common notice phrasings, with a placeholder for the licence name.
NOTICE_TEMPLATES = [
    "Licensed under {}",
    "Released under {}",
    "This work is licensed under {}",
    "Under the terms of {}",
]

# Standard texts and file headers as officially published, without the copyright line.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{variant} General Public License as published by the Free Software Foundation, either version {version} of the License,
or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {variant} General Public License for more
details."""
MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
UNLICENSE_TEXT = """This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""
STANDARD_TEXTS = {
    "AGPL-3.0": GNU_HEADER.format(variant="Affero", version="3"),
    "Apache-2.0": APACHE_HEADER,
    "BSD-2-Clause": BSD_TEXT.format(third_clause=""),
    "BSD-3-Clause": BSD_TEXT.format(third_clause=BSD_THIRD_CLAUSE),
    "GPL-2.0": GNU_HEADER.format(variant="", version="2"),
    "GPL-3.0": GNU_HEADER.format(variant="", version="3"),
    "ISC": ISC,
    "LGPL-2.1": GNU_HEADER.format(variant="Lesser", version="2.1"),
    "LGPL-3.0": GNU_HEADER.format(variant="Lesser", version="3"),
    "MIT": MIT,
    "MPL-2.0": MOZILLA_HEADER,
    "Unlicense": UNLICENSE_TEXT,
}


def build_standard_templates() -> list[LicenseTemplate]:
    """Build templates for every combination of notice and name, each licence's SPDX tag, and the standard texts."""
    licenses = LICENSES | {
        f"CC-{abbreviation}-{version}": (
            category,
            [f"CC {abbreviation} {version}", f"Creative Commons {full_name} {version}"],
        )
        for abbreviation, (full_name, category) in CREATIVE_COMMONS.items()
        for version in CREATIVE_COMMONS_VERSIONS
    }
    templates = [
        LicenseTemplate("All-Rights-Reserved", "proprietary", "All rights reserved")
    ]
    for spdx_id, (category, names) in licenses.items():
        tag = f"SPDX-License-Identifier: {spdx_id}"
        templates.append(LicenseTemplate(spdx_id, category, tag, tag))
        templates += [
            LicenseTemplate(spdx_id, category, notice.format(name), name)
            for name in names
            for notice in NOTICE_TEMPLATES
        ]
        if spdx_id in STANDARD_TEXTS:
            templates.append(
                LicenseTemplate(spdx_id, category, STANDARD_TEXTS[spdx_id])
            )
    return templates
