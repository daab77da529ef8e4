"""Default templates for license scanning."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text or notice. A match must contain all ``phrases``, since related licenses are nearly identical."""

    license_id: str
    text: str
    phrases: tuple[str, ...] = ()


# License names used in one-line notices, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "Apache-2.0": (
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "CC0-1.0": ("CC0 1.0",),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GNU GPL v2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GNU GPL v3"),
    "ISC": ("the ISC License",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "MIT": ("the MIT License",),
    "MPL-2.0": (
        "the Mozilla Public License 2.0",
        "the Mozilla Public License, version 2.0",
    ),
}
_NOTICE_FORMATS = (
    "Licensed under {}",
    "Released under {}",
    "This work is licensed under {}",
    "Under the terms of {}",
)

# Published license texts and standard headers.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {title}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""
_GNU_ONLY = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
{title} version {version} as published by the Free Software Foundation."""
_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at"""
_UNLICENSE = "This is free and unencumbered software released into the public domain."
_ZERO_BSD = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"""
_ZLIB = """Permission is granted to anyone to use this software for any purpose, including commercial applications, and
to alter it and redistribute it freely, subject to the following restrictions:"""

# Title, version and date of each GNU license. Their headers are otherwise identical.
_GNU_EDITIONS = {
    "AGPL-3.0": ("Affero General Public License", "3", "19 November 2007"),
    "GPL-1.0": ("General Public License", "1", "February 1989"),
    "GPL-2.0": ("General Public License", "2", "June 1991"),
    "GPL-3.0": ("General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General Public License", "3", "29 June 2007"),
}
# Opening lines of the full text of long licenses.
_LICENSE_HEADERS = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "BSL-1.0": "Boost Software License - Version 1.0 - August 17th, 2003",
    "CC0-1.0": "Creative Commons Legal Code CC0 1.0 Universal",
    "EPL-1.0": "Eclipse Public License - v 1.0",
    "EPL-2.0": "Eclipse Public License - v 2.0",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "PSF-2.0": "Python Software Foundation License Version 2",
    **{
        spdx: "GNU {} Version {}, {}".format(*edition)
        for spdx, edition in _GNU_EDITIONS.items()
    },
}

TEMPLATES = (
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("BSD-2-Clause", _BSD),
    LicenseTemplate(
        "BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}", ("endorse or promote",)
    ),
    LicenseTemplate("0BSD", _ZERO_BSD, ("hereby granted. The software",)),
    LicenseTemplate("Zlib", _ZLIB),
    LicenseTemplate("Apache-2.0", _APACHE, ("Apache License, Version 2.0",)),
    LicenseTemplate("MPL-2.0", _MPL),
    LicenseTemplate("Unlicense", _UNLICENSE),
    LicenseTemplate("All-Rights-Reserved", "All rights reserved"),
    *(
        LicenseTemplate(spdx, header, (header,))
        for spdx, header in _LICENSE_HEADERS.items()
    ),
    *(
        LicenseTemplate(
            spdx,
            header.format(title=title, version=version),
            (f"GNU {title}", f"version {version}"),
        )
        for spdx, (title, version, _) in _GNU_EDITIONS.items()
        for header in (_GNU, _GNU_ONLY)
    ),
    *(
        LicenseTemplate(
            spdx, f"SPDX-License-Identifier: {spdx}", (f"Identifier: {spdx}",)
        )
        for spdx in sorted(
            {*_LICENSE_NAMES, *_LICENSE_HEADERS, "0BSD", "Unlicense", "Zlib"}
        )
    ),
    *(
        LicenseTemplate(spdx, notice.format(name), (name,))
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
        for notice in _NOTICE_FORMATS
    ),
)
