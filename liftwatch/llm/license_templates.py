"""Built-in templates for the licence scan: standard wordings of widely used licences, keyed by SPDX identifier.

The full texts of the long licences are stored in the ``license_texts`` directory, as published upstream.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Template kinds. A tag requires an exact match with an SPDX tag. A title matches only the start of a licence file.
TAG, TITLE, WORDING = "tag", "title", "wording"

# The Creative Commons licence conditions and their valid combinations.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_KINDS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}

# The name and version of each GNU licence. Each also has -only and -or-later variants.
_GNU_LICENSES = {
    "AGPL-3.0": ("Affero General Public License", "3"),
    "GFDL-1.2": ("Free Documentation License", "1.2"),
    "GFDL-1.3": ("Free Documentation License", "1.3"),
    "GPL-1.0": ("General Public License", "1"),
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.0": ("Library General Public License", "2"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
}

# Common names and aliases of the remaining licences.
LICENSE_NAMES = {
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "Artistic-2.0": ("Artistic License 2.0",),
    "BSD-2-Clause": (
        "BSD 2-Clause License",
        "2-Clause BSD License",
        "Simplified BSD License",
    ),
    "BSD-3-Clause": (
        "BSD 3-Clause License",
        "3-Clause BSD License",
        "New BSD License",
        "Modified BSD License",
    ),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    "CC0-1.0": ("CC0 1.0 Universal Public Domain Dedication", "CC0 1.0"),
    "EPL-1.0": ("Eclipse Public License, version 1.0", "Eclipse Public License 1.0"),
    "EPL-2.0": ("Eclipse Public License, version 2.0", "Eclipse Public License 2.0"),
    "ISC": ("ISC License", "ISC"),
    "MIT": ("MIT License", "MIT"),
    "MPL-1.1": ("Mozilla Public License, Version 1.1", "MPL 1.1"),
    "MPL-2.0": (
        "Mozilla Public License, Version 2.0",
        "Mozilla Public License 2.0",
        "MPL 2.0",
    ),
    "SSPL-1.0": ("Server Side Public License, version 1",),
    "Unlicense": ("Unlicense",),
    "Zlib": ("zlib License",),
}

_GNU_GRANTS = {
    "only": "GNU {name} version {version} as published by the Free Software Foundation",
    "or-later": (
        "GNU {name} as published by the Free Software Foundation, either version {version} of the License, or (at "
        "your option) any later version"
    ),
}
_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {grant}. This "
    "program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. You should "
    "have received a copy of the GNU {name} along with this program."
)
_BSD_TEXT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    'with the distribution. {}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY '
    "EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND "
    "FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE "
    "FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED "
    "TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER "
    "CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
    "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

# The texts of the short licences, and the standard file header notices of the long ones.
NOTICES = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS '
        "OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License."
    ),
    "BSD-2-Clause": _BSD_TEXT.format(""),
    "BSD-3-Clause": _BSD_TEXT.format(
        "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission. "
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies. "
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE '
        "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR "
        "ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, "
        "DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN "
        "CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        'substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS '
        "OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE "
        "AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR "
        "OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION "
        "WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

# Titles of long licences with no bundled full text. They take precedence over the body, which may resemble another's.
TITLES = {
    "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "BSL-1.0": "Boost Software License - Version 1.0 - August 17th, 2003",
    "CDDL-1.0": "COMMON DEVELOPMENT AND DISTRIBUTION LICENSE (CDDL) Version 1.0",
    "CDDL-1.1": "COMMON DEVELOPMENT AND DISTRIBUTION LICENSE (CDDL) Version 1.1",
    "SSPL-1.0": "Server Side Public License VERSION 1, OCTOBER 16, 2018",
}


def load_full_texts() -> dict[str, str]:
    paths = sorted((files(__package__) / "license_texts").iterdir(), key=str)
    return {
        path.name.removesuffix(".txt"): path.read_text(encoding="utf-8")
        for path in paths
    }


def build_standard_templates(spark: SparkSession) -> DataFrame:
    """Return one row per template: its ``license``, ``kind``, ``text`` and ``needs`` (words required to match)."""
    texts = load_full_texts()
    names = list(_generate_license_names())
    rows = [
        *(
            (spdx_id, TAG, spdx_id, spdx_id)
            for spdx_id in sorted({*texts, *TITLES, *dict(names)})
        ),
        *((spdx_id, TITLE, title, title) for spdx_id, title in TITLES.items()),
        *((spdx_id, WORDING, name, name) for spdx_id, name in names),
        *(
            (spdx_id, WORDING, text, "")
            for spdx_id, text in [*NOTICES.items(), *texts.items()]
        ),
        *_generate_gnu_notices(),
    ]
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), names=["license", "kind", "text", "needs"])
    )


def _generate_license_names() -> Iterator[tuple[str, str]]:
    yield from (
        (spdx_id, name) for spdx_id, names in LICENSE_NAMES.items() for name in names
    )
    for kind in _CC_KINDS:
        full_name = "-".join(map(_CC_TERMS.get, kind.split("-")))
        for version, jurisdiction in _CC_VERSIONS.items():
            yield f"CC-{kind}-{version}", f"CC {kind} {version}"
            yield f"CC-{kind}-{version}", f"{full_name} {version} {jurisdiction}"
            yield f"CC-{kind}-{version}", f"Creative Commons {full_name} {version} {jurisdiction} License"
    for spdx_id, (name, version) in _GNU_LICENSES.items():
        for suffix, name_suffix in (
            ("", ""),
            ("-only", " only"),
            ("-or-later", " or later"),
        ):
            yield spdx_id + suffix, f"GNU {name}, version {version}{name_suffix}"
            yield spdx_id + suffix, f"GNU {spdx_id.partition('-')[0]} version {version}{name_suffix}"
            yield spdx_id + suffix, spdx_id + suffix


def _generate_gnu_notices() -> Iterator[tuple[str, str, str, str]]:
    for spdx_id, (name, version) in _GNU_LICENSES.items():
        for suffix, grant_template in _GNU_GRANTS.items():
            grant = grant_template.format(name=name, version=version)
            for text in (grant, _GNU_NOTICE.format(name=name, grant=grant)):
                yield f"{spdx_id}-{suffix}", WORDING, text, f"{name} {version} {suffix.removeprefix('only')}"
