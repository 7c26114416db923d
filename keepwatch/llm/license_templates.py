"""Default templates for the licence scanner: licence names, standard notices and the full text of short licences."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A reference text for a licence. ``license`` is the SPDX identifier, where one exists."""

    license: str
    text: str


# Common names for each licence.
_LICENSE_ALIASES = {
    "MIT": ("the MIT License", "License: MIT"),
    "ISC": ("the ISC License",),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "All-Rights-Reserved": ("All rights reserved",),
}
_GNU_LICENSES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Notices and licence texts as officially published, without the copyright line.
_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""
_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
_MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_TEXT_TEMPLATES = (
    *(
        LicenseTemplate(license_id, alias)
        for license_id, aliases in _LICENSE_ALIASES.items()
        for alias in aliases
    ),
    *(
        LicenseTemplate(license_id, text.format(name=name, version=version))
        for license_id, (name, version) in _GNU_LICENSES.items()
        for text in (
            "GNU {name}, version {version}",
            "GNU {name} v{version}",
            _GNU_NOTICE,
        )
    ),
    *(
        LicenseTemplate(f"CC-{code}-{version}", text)
        for code, name in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
        for text in (f"CC {code} {version}", f"Creative Commons {name} {version}")
    ),
    LicenseTemplate("Apache-2.0", _APACHE_NOTICE),
    LicenseTemplate("MIT", _MIT_TEXT),
    LicenseTemplate("ISC", _ISC_GRANT),
    LicenseTemplate("BSD-2-Clause", _BSD_TWO_CLAUSES),
    LicenseTemplate("BSD-3-Clause", f"{_BSD_TWO_CLAUSES}\n{_BSD_THIRD_CLAUSE}"),
)
_SPDX_IDS = sorted(
    {template.license for template in _TEXT_TEMPLATES} - {"All-Rights-Reserved"}
)
TEMPLATES = (
    *_TEXT_TEMPLATES,
    *(
        LicenseTemplate(license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in _SPDX_IDS
    ),
)

# Every template matches this pattern, so the scanner skips texts that do not.
PREFILTER_PATTERN = (
    r"licen[sc]|copyright|rights\W+reserved|redistribut|creative\W+commons|cc\W+by|cc0"
)
