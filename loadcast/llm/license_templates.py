"""Default licence texts and notice templates for licence detection."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from importlib import resources

# Common formats for one-sentence licence notices.
_NOTICE_FORMATS = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "This project is licensed under {}.",
    "Text is available under {}.",
)

# SPDX identifier -> licence names used in notices.
_LICENSE_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "the AGPLv3"),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
    "GFDL-1.2": ("the GNU Free Documentation License, version 1.2",),
    "GFDL-1.3": ("the GNU Free Documentation License, version 1.3",),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GPLv2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GPLv3"),
    "ISC": ("the ISC License",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "the LGPLv3"),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
}

# Creative Commons licence terms: abbreviation -> full name.
_CC_TERMS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CC_EDITIONS = {"3.0": "Unported", "4.0": "International"}
_CC_NAMES = {
    f"CC-{terms}-{version}": (
        f"CC {terms} {version}",
        f"a Creative Commons {full_name} {version} {edition} License",
    )
    for terms, full_name in _CC_TERMS.items()
    for version, edition in _CC_EDITIONS.items()
}

# Full MIT and BSD texts, and identifying excerpts of others (full texts are in ``license_texts``).
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""
_MIT_CONDITIONS = """The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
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
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""
_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the
terms of the GNU {kind} Public License as published by the Free Software Foundation, either version
{version} of the License, or (at your option) any later version."""
_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""
_AFFERO_CLAUSE = """13. Remote Network Interaction; Use with the GNU General Public License.

Notwithstanding any other provision of this License, if you modify the Program, your modified
version must prominently offer all users interacting with it remotely through a computer network (if
your version supports such interaction) an opportunity to receive the Corresponding Source of your
version by providing access to the Corresponding Source from a network server at no charge, through
some standard or customary means of facilitating copying of software."""

_TEXTS = (
    (
        "AGPL-3.0",
        _GNU_HEADER.format(work="program", kind="Affero General", version="3"),
    ),
    ("Apache-2.0", _APACHE_HEADER),
    ("BSD-2-Clause", f"{_BSD_GRANT}\n\n{_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_GRANT}\n\n{_BSD_ENDORSEMENT}\n\n{_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", _BSD_ENDORSEMENT),
    ("GPL-2.0", _GNU_HEADER.format(work="program", kind="General", version="2")),
    ("GPL-3.0", _GNU_HEADER.format(work="program", kind="General", version="3")),
    ("ISC", _ISC_GRANT),
    (
        "LGPL-2.1",
        _GNU_HEADER.format(work="library", kind="Lesser General", version="2.1"),
    ),
    (
        "LGPL-3.0",
        _GNU_HEADER.format(work="program", kind="Lesser General", version="3"),
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("MIT", f"{_MIT_GRANT}\n\n{_MIT_CONDITIONS}"),
    ("MIT", _MIT_GRANT),
    ("MPL-2.0", _MOZILLA_HEADER),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)


def _load_full_texts() -> dict[str, str]:
    """Load the packaged licence texts, keyed by the SPDX identifier in each file name."""
    files = resources.files(__package__).joinpath("license_texts").iterdir()
    return {
        file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
        for file in sorted(files, key=lambda file: file.name)
        if file.name.endswith(".txt")
    }


def _build_fallback_templates(texts: Mapping[str, str]) -> Iterator[tuple[str, str]]:
    """Yield approximate templates for licences that have no packaged text.

    Each adds distinguishing wording to a closely related licence, so it is not the legal text.
    Without these templates, such a licence would be misidentified as the related one.
    """
    affero_text = re.sub(r"(?i)GNU(?=\s+General)", "GNU Affero", texts["GPL-3.0"])
    yield "AGPL-3.0", f"{affero_text}\n{_AFFERO_CLAUSE}"
    for version, edition in _CC_EDITIONS.items():
        names_by_id = {
            f"CC-{terms}-{version}": full_name for terms, full_name in _CC_TERMS.items()
        }
        related_texts = [
            texts[license_id] for license_id in names_by_id if license_id in texts
        ]
        for license_id in sorted(names_by_id.keys() - texts.keys()):
            title = f"{names_by_id[license_id]} {version} {edition}"
            title = title.replace("NoDerivatives 3.0", "NoDerivs 3.0")
            for text in related_texts:
                yield license_id, re.sub(
                    rf"(?=Attribution\S* {version})", f"{title} ", text
                )


def standard_templates() -> list[tuple[str, str]]:
    """Return the default templates as (SPDX identifier, licence text or notice) pairs."""
    texts = _load_full_texts()
    templates = [*_TEXTS, *texts.items(), *_build_fallback_templates(texts)]
    for license_id, names in (_LICENSE_NAMES | _CC_NAMES).items():
        templates.append((license_id, f"SPDX-License-Identifier: {license_id}"))
        templates += [
            (license_id, fmt.format(name)) for name in names for fmt in _NOTICE_FORMATS
        ]
    return templates
