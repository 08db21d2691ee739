"""Text templates for common licenses and their standard notices."""

from __future__ import annotations

from itertools import product
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a ``license``, with its category in ``terms``. A match must include all ``key_words``."""

    license: str
    terms: str
    text: str
    key_words: str = ""


PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_UNLICENSE = """This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}
Public License as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version."""

_GNU_DOCUMENTATION = """Permission is granted to copy, distribute and/or modify this document under the terms of the GNU
Free Documentation License, Version {version} or any later version published by the Free Software Foundation"""

_ARTISTIC = """The intent of this document is to state the conditions under which a Package may be copied, such that the
Copyright Holder maintains some semblance of artistic control over the development of the package, while giving the
users of the package the right to use and distribute the Package in a more-or-less customary fashion, plus the right to
make reasonable modifications."""

# GNU license id -> (kind, version, date), as they appear in the license title.
_GNU_FAMILY = {
    "GPL-2.0": ("General", "2", "June 1991"),
    "GPL-3.0": ("General", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General", "2", "June 1991"),
    "LGPL-2.1": ("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General", "3", "19 November 2007"),
}
_GNU_NOTICE_VARIANTS = (
    _GNU,
    "Licensed under the GNU {kind} Public License, version {version}",
    "GNU {kind} Public License, Version {version}, {date}",
)

# The category of each Creative Commons license, and the spelling variants of each license element.
_CREATIVE_COMMONS = {
    "BY": PERMISSIVE,
    "BY-SA": COPYLEFT,
    "BY-ND": RESTRICTED,
    "BY-NC": RESTRICTED,
    "BY-NC-SA": RESTRICTED,
    "BY-NC-ND": RESTRICTED,
}
_CC_ELEMENT_NAMES = {
    "BY": ["Attribution"],
    "NC": ["NonCommercial", "Non-Commercial"],
    "ND": ["NoDerivatives", "No-Derivatives", "NoDerivs"],
    "SA": ["ShareAlike", "Share-Alike"],
}


def _build_cc_titles(code: str) -> list[str]:
    variants = product(*map(_CC_ELEMENT_NAMES.get, code.split("-")))
    return [
        f"CC {code}",
        *(f"Creative Commons {'-'.join(variant)}" for variant in variants),
    ]


_TEXT_TEMPLATES = (
    LicenseTemplate("MIT", PERMISSIVE, _MIT),
    LicenseTemplate("MIT", PERMISSIVE, "Licensed under the MIT License", "MIT License"),
    LicenseTemplate("ISC", PERMISSIVE, _ISC),
    LicenseTemplate("ISC", PERMISSIVE, "Licensed under the ISC License", "ISC License"),
    LicenseTemplate("BSD-2-Clause", PERMISSIVE, _BSD.format(third_clause="")),
    LicenseTemplate(
        "BSD-2-Clause", PERMISSIVE, "Licensed under the BSD 2-Clause License", "BSD 2"
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        PERMISSIVE,
        _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
        "endorse promote",
    ),
    LicenseTemplate(
        "BSD-3-Clause", PERMISSIVE, "Licensed under the BSD 3-Clause License", "BSD 3"
    ),
    LicenseTemplate("Apache-2.0", PERMISSIVE, _APACHE, "Apache"),
    LicenseTemplate(
        "Apache-2.0",
        PERMISSIVE,
        "Licensed under the Apache License, Version 2.0",
        "Apache 2",
    ),
    LicenseTemplate("Unlicense", PERMISSIVE, _UNLICENSE, "unencumbered"),
    LicenseTemplate("CC0-1.0", PERMISSIVE, "CC0 1.0 Universal", "CC0"),
    LicenseTemplate("MPL-2.0", COPYLEFT, _MOZILLA, "Mozilla"),
    LicenseTemplate(
        "MPL-2.0",
        COPYLEFT,
        "Licensed under the Mozilla Public License, Version 2.0",
        "Mozilla 2",
    ),
    LicenseTemplate("Artistic-1.0", COPYLEFT, _ARTISTIC, "artistic"),
    *(
        LicenseTemplate(
            name,
            COPYLEFT,
            notice.format(kind=kind, version=version, date=date),
            f"GNU {kind} {version}",
        )
        for name, (kind, version, date) in _GNU_FAMILY.items()
        for notice in _GNU_NOTICE_VARIANTS
    ),
    *(
        LicenseTemplate(
            f"GFDL-{version}",
            COPYLEFT,
            _GNU_DOCUMENTATION.format(version=version),
            f"Documentation {version}",
        )
        for version in ("1.2", "1.3")
    ),
    *(
        LicenseTemplate(
            f"CC-{code}-4.0", terms, f"Licensed under {title} 4.0", f"{title} 4"
        )
        for code, terms in _CREATIVE_COMMONS.items()
        for title in _build_cc_titles(code)
    ),
)
_SPDX_TAGS = {
    template.license: (template.terms, f"SPDX-License-Identifier: {template.license}")
    for template in _TEXT_TEMPLATES
}

TEMPLATES = (
    *_TEXT_TEMPLATES,
    *(
        LicenseTemplate(name, terms, tag, key_words=tag)
        for name, (terms, tag) in _SPDX_TAGS.items()
    ),
    LicenseTemplate("All-Rights-Reserved", RESTRICTED, "All rights reserved"),
)
