"""Templates for common license texts and notices, labelled by SPDX identifier."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text or notice to match against documents.

    ``marks`` holds the keywords that distinguish this template from others; all of them must match.
    The first is the search seed and should be a rare word. ``is_exact`` disallows extra words
    between the template's words. ``is_rider`` flags a condition added to another license, which may
    appear inside that license's text. A template whose ``license`` is None is not reported; it only
    prevents the license names it contains from being matched as notices.
    """

    license: str | None
    marks: str
    text: str
    is_exact: bool = False
    is_rider: bool = False


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_ADVERTISING_CLAUSE = """All advertising materials mentioning features or use of this software
must display the following acknowledgement: This product includes software developed by"""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at"""

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the GNU {}
General Public License as published by the Free Software Foundation, either version {} of the
License"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

# Passages where a license mentions other licenses without granting them. A passage shared by
# several licenses has None as its identifier.
_MENTIONS = [
    (
        "MPL-2.0",
        "Secondary",
        """"Secondary License" means either the GNU General Public License, Version 2.0, the GNU
        Lesser General Public License, Version 2.1, the GNU Affero General Public License, Version
        3.0, or any later versions of those licenses.""",
    ),
    (
        "GPL-3.0",
        "Affero combine",
        """Use with the GNU Affero General Public License. Notwithstanding any other provision of
        this License, you have permission to link or combine any covered work with a work licensed
        under version 3 of the GNU Affero General Public License into a single combined work""",
    ),
    (
        "LGPL-2.1",
        "successor Library",
        "It also counts as the successor of the GNU Library Public License, version 2, hence",
    ),
    (
        "LGPL-3.0",
        "herein Lesser",
        """As used herein, "this License" refers to version 3 of the GNU Lesser General Public
        License, and the "GNU GPL" refers to version 3 of the GNU General Public License.""",
    ),
    (
        None,
        "ordinary instead",
        """alter all the notices that refer to this License, so that they refer to the ordinary GNU
        General Public License, version 2, instead of to this License.""",
    ),
]
# Conditions that are often added to a permissive license.
_RIDERS = [
    ("Non-Commercial", "not be used for any commercial purpose"),
    ("Non-Commercial", "not be used for any commercial purposes"),
    ("Non-Commercial", "not be used for commercial purposes"),
    ("Non-Commercial", "not for commercial use"),
    ("Non-Commercial", "for non-commercial use only"),
    ("Non-Commercial", "for non-commercial purposes only"),
    ("Commons-Clause", "the License does not grant to you, the right to Sell"),
    ("Not-For-Evil", "shall be used for Good, not Evil"),
    ("No-Nuclear", "operation or maintenance of any nuclear facility"),
]

# GNU licenses as (SPDX identifier, qualifier before "General", version).
_GNU_LICENSES = [
    ("GPL-1.0", "", "1"),
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.0", "Library", "2"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
]
# Licenses matched by title, as (SPDX identifier prefix, title, versions).
_TITLED_LICENSES = [
    ("GFDL", "GNU Free Documentation License", ("1.1", "1.2", "1.3")),
    ("MPL", "Mozilla Public License", ("1.0", "1.1")),
    ("EPL", "Eclipse Public License", ("1.0", "2.0")),
    ("EUPL", "European Union Public License", ("1.1", "1.2")),
    ("CDDL", "Common Development and Distribution License", ("1.0", "1.1")),
    ("Artistic", "Artistic License", ("1.0", "2.0")),
    ("BUSL", "Business Source License", ("1.1",)),
    ("SSPL", "Server Side Public License", ("1.0",)),
]
# Creative Commons license abbreviations mapped to their full names.
_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _name_templates(spdx_id: str, *aliases: str) -> list[Template]:
    """Build exact-match templates for license names, where one word can change the meaning."""
    return [Template(spdx_id, alias, alias, is_exact=True) for alias in aliases]


def _rider_template(name: str, text: str) -> Template:
    keywords = " ".join(sorted(text.replace("-", " ").split(), key=len, reverse=True))
    return Template(f"LicenseRef-{name}", keywords, text, is_exact=True, is_rider=True)


def _templates_with_disclaimer(
    spdx_id: str, keywords: str, terms: str, disclaimer: str
) -> list[Template]:
    """Build templates with and without the disclaimer, since the terms are often quoted alone."""
    return [
        Template(spdx_id, keywords, f"{terms}\n{disclaimer}"),
        Template(spdx_id, keywords, terms),
    ]


def _gnu_templates(spdx_id: str, qualifier: str, version: str) -> list[Template]:
    keywords = f"GNU {qualifier} {version}"
    short_name = spdx_id.partition("-")[0]
    return [
        Template(spdx_id, keywords, _GNU.format(qualifier, version)),
        Template(
            spdx_id,
            keywords,
            f"under the GNU {qualifier} General Public License, version {version}",
        ),
        Template(
            spdx_id,
            f"{short_name} {version}",
            f"under the {short_name} version {version}",
        ),
        *_name_templates(
            spdx_id,
            spdx_id,
            f"{short_name} v{version}",
            f"GNU {qualifier} General Public License {version}",
        ),
    ]


def _title_templates(
    id_prefix: str, title: str, versions: tuple[str, ...]
) -> list[Template]:
    """Build title templates, all seeded on "License" because their other words are common."""
    return [
        Template(f"{id_prefix}-{version}", f"License {text}", text, is_exact=True)
        for version in versions
        for text in (f"{title} {version}", f"{title}, version {version}")
    ]


def _creative_commons_templates(
    short_name: str, full_name: str, version: str
) -> list[Template]:
    spdx_id = f"CC-{short_name}-{version}"
    return [
        Template(spdx_id, spdx_id, f"under {spdx_id}"),
        Template(
            spdx_id,
            f"Commons {full_name} {version}",
            f"under a Creative Commons {full_name} {version}",
        ),
        *_name_templates(spdx_id, spdx_id, f"Creative Commons {full_name} {version}"),
        *_name_templates(
            spdx_id, f"creativecommons.org/licenses/{short_name}/{version}"
        ),
    ]


TEMPLATES = (
    *_templates_with_disclaimer("MIT", "sublicense furnished", _MIT, _MIT_DISCLAIMER),
    Template("MIT", "MIT License", "under the MIT License"),
    *_name_templates(
        "MIT", "MIT License", "MIT-licensed", "License: MIT", "Licensed under MIT"
    ),
    *_templates_with_disclaimer("ISC", "hereby fee", _ISC, _ISC_DISCLAIMER),
    Template("ISC", "ISC License", "under the ISC License"),
    *_name_templates(
        "ISC", "ISC License", "ISC-licensed", "License: ISC", "Licensed under ISC"
    ),
    *_templates_with_disclaimer(
        "BSD-2-Clause", "Redistributions", _BSD, _BSD_DISCLAIMER
    ),
    Template("BSD-2-Clause", "BSD 2 Clause", "under the BSD 2-Clause License"),
    *_name_templates("BSD-2-Clause", "BSD 2-Clause"),
    *_templates_with_disclaimer(
        "BSD-3-Clause", "endorse", f"{_BSD} {_BSD_THIRD_CLAUSE}", _BSD_DISCLAIMER
    ),
    Template("BSD-3-Clause", "BSD 3 Clause", "under the BSD 3-Clause License"),
    *_name_templates("BSD-3-Clause", "BSD 3-Clause"),
    *_templates_with_disclaimer(
        "BSD-4-Clause",
        "advertising endorse",
        f"{_BSD} {_BSD_ADVERTISING_CLAUSE} {_BSD_THIRD_CLAUSE}",
        _BSD_DISCLAIMER,
    ),
    *_name_templates("BSD-4-Clause", "BSD 4-Clause"),
    Template("Apache-2.0", "Apache 2.0", _APACHE),
    Template("Apache-2.0", "Apache 2.0", "under the Apache License, Version 2.0"),
    # "Apache 2.0" alone is ambiguous: it could also refer to the web server.
    *_name_templates("Apache-2.0", "Apache License 2.0", "Apache License, Version 2.0"),
    *_name_templates("Apache-2.0", "Apache 2.0 License", "License: Apache-2.0"),
    *_name_templates(
        "Apache-2.0", "Licensed under Apache 2.0", "Released under Apache 2.0"
    ),
    *_name_templates(
        "Apache-2.0", "Licensed under the Apache 2.0", "Released under the Apache 2.0"
    ),
    Template("MPL-2.0", "Mozilla 2.0", _MPL),
    Template("MPL-2.0", "Mozilla 2.0", "under the Mozilla Public License, version 2.0"),
    *_name_templates(
        "MPL-2.0",
        "MPL-2.0",
        "Mozilla Public License 2.0",
        "Mozilla Public License v2.0",
    ),
    Template("Unlicense", "unencumbered", _UNLICENSE),
    *_name_templates("Unlicense", "Unlicense"),
    Template("CC0-1.0", "CC0", "under CC0 1.0"),
    *_name_templates("CC0-1.0", "CC0 1.0"),
    Template("LicenseRef-All-Rights-Reserved", "reserved", "All rights reserved"),
    *(template for row in _GNU_LICENSES for template in _gnu_templates(*row)),
    *(template for row in _TITLED_LICENSES for template in _title_templates(*row)),
    *(
        template
        for names in _COMMONS_LICENSES.items()
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
        for template in _creative_commons_templates(*names, version)
    ),
    *(Template(*row) for row in _MENTIONS),
    *(_rider_template(*row) for row in _RIDERS),
)
