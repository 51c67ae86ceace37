"""Default licence templates for scanning: licence names and standard licence texts."""

from __future__ import annotations

from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    """A template that matches when at least ``min_coverage`` of its words appear in order."""

    label: str
    name: str
    text: str
    min_coverage: float = 0.6


def make_phrase_template(label: str, phrase: str) -> LicenceTemplate:
    """Create a template that matches only the complete, contiguous phrase."""
    return LicenceTemplate(label, phrase, phrase, min_coverage=1.0)


# Names of the three most common licences.
BASE_PHRASES = (
    make_phrase_template("mit", "mit license"),
    make_phrase_template("apache", "apache license"),
    make_phrase_template("gpl", "general public license"),
)

# SPDX identifiers and other short phrases that state terms of use.
OTHER_PHRASES = (
    make_phrase_template("mit", "spdx license identifier mit"),
    make_phrase_template("apache", "spdx license identifier apache"),
    make_phrase_template("gpl", "spdx license identifier gpl"),
    make_phrase_template("bsd", "spdx license identifier bsd"),
    make_phrase_template("bsd", "bsd license"),
    make_phrase_template("lgpl", "lesser general public license"),
    make_phrase_template("agpl", "affero general public license"),
    make_phrase_template("mpl", "mozilla public license"),
    make_phrase_template("cc-by", "cc by 4 0"),
    make_phrase_template("cc-by-sa", "cc by sa"),
    make_phrase_template("cc-by-nc", "cc by nc"),
    make_phrase_template("cc-by-nc", "creative commons attribution noncommercial"),
    make_phrase_template("rights-reserved", "all rights reserved"),
)

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
    software and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software."""
_MIT_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
    IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
    PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE
    LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
    OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
    IN THE SOFTWARE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
    with or without fee is hereby granted, provided that the above copyright notice and this
    permission notice appear in all copies."""
_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
    REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO
    EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR
    ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
    CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
    PERFORMANCE OF THIS SOFTWARE."""
_UNLICENSE_GRANT = """This is free and unencumbered software released into the public domain. Anyone
    is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
    source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by
    any means."""
_UNLICENSE_DEDICATION = """In jurisdictions that recognize copyright laws, the author or authors of
    this software dedicate any and all copyright interest in the software to the public domain. We
    make this dedication for the benefit of the public at large and to the detriment of our heirs
    and successors. We intend this dedication to be an overt act of relinquishment in perpetuity of
    all present and future rights to this software under copyright law."""
_UNLICENSE_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
    IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
    PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

# Full texts of short licences, and the file notices or conditions that identify the others,
# with URLs and placeholders removed.
FULL_TEXTS = (
    LicenceTemplate("mit", "MIT text", f"{_MIT_GRANT} {_MIT_WARRANTY}"),
    LicenceTemplate(
        "apache",
        "Apache 2.0 notice",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at. Unless
        required by applicable law or agreed to in writing, software distributed under the License
        is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
        express or implied. See the License for the specific language governing permissions and
        limitations under the License.""",
    ),
    LicenceTemplate(
        "gpl",
        "GPL notice",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version. This program is
        distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General
        Public License for more details.""",
    ),
    LicenceTemplate(
        "lgpl",
        "LGPL notice",
        """This library is free software; you can redistribute it and/or modify it under the terms
        of the GNU Lesser General Public License as published by the Free Software Foundation;
        either version 2.1 of the License, or (at your option) any later version. This library is
        distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser
        General Public License for more details.""",
    ),
    LicenceTemplate(
        "bsd",
        "BSD conditions",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials
        provided with the distribution.""",
    ),
    LicenceTemplate("isc", "ISC text", f"{_ISC_GRANT} {_ISC_WARRANTY}"),
    LicenceTemplate(
        "mpl",
        "MPL 2.0 notice",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    LicenceTemplate(
        "unlicense",
        "Unlicense text",
        f"{_UNLICENSE_GRANT} {_UNLICENSE_DEDICATION} {_UNLICENSE_WARRANTY}"
        " For more information, please refer to",
    ),
)

# Paragraphs of the short licences that also match on their own. The MIT and Unlicense warranties
# differ by only three words, so an exact match is required to distinguish them.
PARAGRAPHS = (
    LicenceTemplate("mit", "MIT grant", _MIT_GRANT),
    LicenceTemplate("mit", "MIT warranty", _MIT_WARRANTY, min_coverage=1.0),
    LicenceTemplate("isc", "ISC grant", _ISC_GRANT),
    LicenceTemplate("isc", "ISC warranty", _ISC_WARRANTY),
    LicenceTemplate("unlicense", "Unlicense grant", _UNLICENSE_GRANT),
    LicenceTemplate("unlicense", "Unlicense dedication", _UNLICENSE_DEDICATION),
    LicenceTemplate(
        "unlicense", "Unlicense warranty", _UNLICENSE_WARRANTY, min_coverage=1.0
    ),
)

KNOWN_LICENCES = (*BASE_PHRASES, *OTHER_PHRASES, *FULL_TEXTS, *PARAGRAPHS)
