"""Reference notices and phrases for license detection."""

from collections.abc import Sequence
from typing import NamedTuple


class LicenseNotice(NamedTuple):
    """A common wording of a license notice.

    `naming` holds the key phrases that identify the license or distinguish it from a similar notice.
    It is empty if the text as a whole is unambiguous.
    """

    label: str
    naming: Sequence[str]
    text: str


# Phrases mapped to the label assigned wherever their words appear consecutively.
LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

_GNU_NOTICE_TEMPLATE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
    "as published by the Free Software Foundation"
)

# Creative Commons license names by code, and edition names by version.
_CC_LICENSE_NAMES = {
    "BY": ["Attribution"],
    "BY-SA": ["Attribution-ShareAlike"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs"],
    "BY-NC": ["Attribution-NonCommercial"],
    "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike"],
    "BY-NC-ND": [
        "Attribution-NonCommercial-NoDerivatives",
        "Attribution-NonCommercial-NoDerivs",
    ],
}
_CC_EDITIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

# Short licenses that are quoted in full, split into paragraphs.
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction,',
    "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or "
    "sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
    "following conditions:",
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
    "of the Software.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED '
    "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
    "THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
    "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
    "DEALINGS IN THE SOFTWARE.",
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted,",
    "provided that the above copyright notice and this permission notice appear in all copies.",
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE '
    "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY "
    "SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA "
    "OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN "
    "CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met:",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.",
)


def _build_cc_notices(code: str) -> list[LicenseNotice]:
    """Build the notices for a CC license. The version follows the name so it cannot match a prefix of a longer name."""
    label = f"cc-{code.lower()}"
    template = "This work is licensed under a Creative Commons {} {} {} License."
    return [LicenseNotice(label, [f"CC {code}"], f"Licensed under CC {code}")] + [
        LicenseNotice(
            label,
            [f"Commons {name} {version}"],
            template.format(name, version, edition),
        )
        for name in _CC_LICENSE_NAMES[code]
        for version, edition in _CC_EDITIONS.items()
    ]


# Each license's recommended notice, common short forms, and full text.
NOTICES = (
    LicenseNotice(
        "apache-2.0",
        ["Apache License", "2.0"],
        "Licensed under the Apache License, Version 2.0.",
    ),
    LicenseNotice("apache-2.0", ["Apache-2.0"], "SPDX-License-Identifier: Apache-2.0"),
    LicenseNotice("mit", ["MIT License"], "Released under the MIT License."),
    LicenseNotice("mit", ["MIT License"], "Licensed under the MIT License."),
    LicenseNotice("mit", ["Identifier: MIT"], "SPDX-License-Identifier: MIT"),
    LicenseNotice("mit", [], _MIT[0]),
    LicenseNotice("mit", ["free of charge"], " ".join(_MIT)),
    LicenseNotice("bsd", [], _BSD[0]),
    LicenseNotice("bsd-2-clause", [], " ".join(_BSD[:3])),
    LicenseNotice("bsd-3-clause", ["endorse or promote"], " ".join(_BSD)),
    LicenseNotice("isc", ["or without fee"], _ISC[0]),
    LicenseNotice("isc", ["or without fee"], " ".join(_ISC)),
    LicenseNotice(
        "mpl-2.0",
        ["Mozilla Public", "2.0"],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseNotice(
        "gpl",
        ["GNU General"],
        "This work is licensed under the GNU General Public License.",
    ),
    LicenseNotice("gpl", ["GNU General"], _GNU_NOTICE_TEMPLATE.format("General")),
    LicenseNotice(
        "lgpl", ["GNU Lesser"], _GNU_NOTICE_TEMPLATE.format("Lesser General")
    ),
    LicenseNotice(
        "agpl", ["GNU Affero"], _GNU_NOTICE_TEMPLATE.format("Affero General")
    ),
    *(notice for code in _CC_LICENSE_NAMES for notice in _build_cc_notices(code)),
    LicenseNotice("cc0", ["CC0 1.0"], "CC0 1.0 Universal Public Domain Dedication"),
    # Without "unencumbered", this would match any public domain dedication.
    LicenseNotice(
        "unlicense",
        ["unencumbered software"],
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseNotice("reserved", ["rights reserved"], "All rights reserved."),
)
