"""Text templates for common licenses and their notices, labelled with SPDX identifiers."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text variant. All ``key_words`` must match; they distinguish similar licenses.

    The optional ``opening`` is a prefix of ``text`` that is sufficient to identify the license.
    """

    license_id: str
    kind: str
    text: str
    key_words: str = ""
    opening: str = ""


PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
PUBLIC_DOMAIN = "public_domain"
RESTRICTED = "restricted"

# Standard texts of the short licenses, and standard notices for the long ones.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE
SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."""

ISC_LIABILITY = """IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event
will the authors be held liable for any damages arising from the use of this software. Permission is
granted to anyone to use this software for any purpose, including commercial applications, and to
alter it and redistribute it freely, subject to the following restrictions:"""

ZLIB_RESTRICTIONS = """The origin of this software must not be misrepresented; you must not claim
that you wrote the original software. If you use this software in a product, an acknowledgment in
the product documentation would be appreciated but is not required. Altered source versions must be
plainly marked as such, and must not be misrepresented as being the original software. This notice
may not be removed or altered from any source distribution."""

APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

GNU = """is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version."""

MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If
a copy of the MPL was not distributed with this file, You can obtain one at"""

UNLICENSE = "This is free and unencumbered software released into the public domain."

UNLICENSE_TERMS = """Anyone is free to copy, modify, publish, use, compile, sell, or distribute this
software, either in source code form or as a compiled binary, for any purpose, commercial or
non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author or
authors of this software dedicate any and all copyright interest in the software to the public
domain. We make this dedication for the benefit of the public at large and to the detriment of our
heirs and successors. We intend this dedication to be an overt act of relinquishment in perpetuity
of all present and future rights to this software under copyright law. THE SOFTWARE IS PROVIDED "AS
IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES
OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT
OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE. For more information, please refer to https://unlicense.org"""

# Identifier, name, version and keyword of each GNU license.
GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2", "GNU"),
    ("GPL-3.0", "GNU General Public License", "3", "GNU"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "Lesser"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "Lesser"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "Affero"),
)

# Creative Commons license elements, their combinations, and the versions in use.
CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
CC_LICENSES = {
    "BY": PERMISSIVE,
    "BY-SA": COPYLEFT,
    "BY-ND": RESTRICTED,
    "BY-NC": RESTRICTED,
    "BY-NC-SA": RESTRICTED,
    "BY-NC-ND": RESTRICTED,
}
CC_VERSIONS = ("2.0", "3.0", "4.0")


def standard_templates() -> list[Template]:
    """Return templates for full texts, one-line notices, SPDX tags and all-rights-reserved notices."""
    templates = [
        Template("MIT", PERMISSIVE, MIT),
        _build_full_text_template("ISC", PERMISSIVE, ISC, ISC_LIABILITY),
        _build_full_text_template("Zlib", PERMISSIVE, ZLIB, ZLIB_RESTRICTIONS),
        _build_full_text_template("BSD-2-Clause", PERMISSIVE, BSD, BSD_DISCLAIMER),
        _build_full_text_template(
            "BSD-3-Clause",
            PERMISSIVE,
            f"{BSD} {BSD_THIRD_CLAUSE}",
            BSD_DISCLAIMER,
            "endorse",
        ),
        Template("Apache-2.0", PERMISSIVE, APACHE, "Apache"),
        Template("MPL-2.0", COPYLEFT, MOZILLA, "Mozilla"),
        _build_full_text_template(
            "Unlicense", PUBLIC_DOMAIN, UNLICENSE, UNLICENSE_TERMS, "public domain"
        ),
        _build_notice_template("MIT", PERMISSIVE, "the MIT License"),
        _build_notice_template("ISC", PERMISSIVE, "the ISC License"),
        _build_notice_template("BSD-2-Clause", PERMISSIVE, "the BSD 2-Clause License"),
        _build_notice_template("BSD-3-Clause", PERMISSIVE, "the BSD 3-Clause License"),
        _build_notice_template(
            "Apache-2.0", PERMISSIVE, "the Apache License, Version 2.0", "Apache 2.0"
        ),
        _build_notice_template(
            "MPL-2.0",
            COPYLEFT,
            "the Mozilla Public License, Version 2.0",
            "Mozilla 2.0",
        ),
        _build_notice_template("CC0-1.0", PUBLIC_DOMAIN, "CC0 1.0"),
    ]
    for license_id, name, version, key_word in GNU_LICENSES:
        key_words = f"{key_word} {version}"
        templates += [
            Template(
                license_id, COPYLEFT, GNU.format(name=name, version=version), key_words
            ),
            _build_notice_template(
                license_id, COPYLEFT, f"the {name}, version {version}", key_words
            ),
        ]
    for elements, kind in CC_LICENSES.items():
        full_name = "-".join(CC_ELEMENTS[element] for element in elements.split("-"))
        for version in CC_VERSIONS:
            for name in (
                f"CC {elements} {version}",
                f"Creative Commons {full_name} {version}",
            ):
                templates.append(Template(f"CC-{elements}-{version}", kind, name, name))
    kinds = {template.license_id: template.kind for template in templates}
    tags = [
        Template(name, kinds[name], f"SPDX-License-Identifier: {name}", name)
        for name in kinds
    ]
    reserved = "All rights reserved"
    return [
        *templates,
        *tags,
        Template("All-Rights-Reserved", RESTRICTED, reserved, reserved),
    ]


def _build_full_text_template(
    license_id: str, kind: str, opening: str, remainder: str, key_words: str = ""
) -> Template:
    """Build a full-text template for a license that is often quoted by its opening alone."""
    return Template(license_id, kind, f"{opening} {remainder}", key_words, opening)


def _build_notice_template(
    license_id: str, kind: str, name: str, key_words: str = ""
) -> Template:
    """Build a one-line notice template: the text after "licensed", "released" or "distributed"."""
    return Template(
        license_id, kind, f"under {name}", key_words or name.removeprefix("the ")
    )
