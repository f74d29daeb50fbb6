"""Notices of common licences, by SPDX identifier: short statements, file
headers, and the whole text or the opening of the licence itself.

Licences whose notices differ in a few words stand in one family. Where
several of a family match one place, only the closest counts.
"""

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software "
    "Foundation, either version {version} of the License, or (at your option) any later version. This program is distributed in the hope that it will "
    "be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."
)
_GNU_OPENING = (
    "{name} Version {version} Copyright (C) {years} Free Software Foundation, Inc. {address} Everyone is permitted to copy and "
    "distribute verbatim copies of this license document, but changing it is not allowed."
)
_WEB, _STREET = "<https://fsf.org/>", "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA"
_GPL, _LGPL, _AGPL = "GNU General Public License", "GNU Lesser General Public License", "GNU Affero General Public License"
_LIBRARY_GPL = "GNU Library General Public License"

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution. "
)
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission. "
)
_BSD_DISCLAIMER = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES"

FAMILIES = {
    "Apache": (
        ("Apache-2.0", "under the Apache License, Version 2.0"),
        ("Apache-2.0", "under the Apache 2.0 License"),
        ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ),
    "BSD": (
        ("BSD-2-Clause", "under the 2-Clause BSD License"),
        ("BSD-2-Clause", "under the BSD 2-Clause License"),
        ("BSD-3-Clause", "under the 3-Clause BSD License"),
        ("BSD-3-Clause", "under the BSD 3-Clause License"),
        ("BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
        ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_NAMES + _BSD_DISCLAIMER),
    ),
    "CC": (
        ("CC-BY-4.0", "licensed under CC BY 4.0"),
        ("CC-BY-NC-4.0", "licensed under CC BY-NC 4.0"),
        ("CC-BY-SA-4.0", "licensed under CC BY-SA 4.0"),
        ("CC-BY-4.0", "under a Creative Commons Attribution 4.0 International License"),
        ("CC-BY-NC-4.0", "under a Creative Commons Attribution-NonCommercial 4.0 International License"),
        ("CC-BY-SA-4.0", "under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ),
    "GNU": (
        ("GPL-2.0-only", "licensed under the GNU General Public License, version 2"),
        ("GPL-3.0-only", "licensed under the GNU General Public License, version 3"),
        ("GPL-1.0-or-later", _GNU_HEADER.format(name=_GPL, version="1")),
        ("GPL-2.0-or-later", _GNU_HEADER.format(name=_GPL, version="2")),
        ("GPL-3.0-or-later", _GNU_HEADER.format(name=_GPL, version="3")),
        ("LGPL-2.0-or-later", _GNU_HEADER.format(name=_LIBRARY_GPL, version="2")),
        ("LGPL-2.1-or-later", _GNU_HEADER.format(name=_LGPL, version="2.1")),
        ("LGPL-3.0-or-later", _GNU_HEADER.format(name=_LGPL, version="3")),
        ("AGPL-3.0-or-later", _GNU_HEADER.format(name=_AGPL, version="3")),
        ("GPL-1.0-only", _GNU_OPENING.format(name=_GPL, version="1, February 1989", years="1989", address=_STREET)),
        ("GPL-2.0-only", _GNU_OPENING.format(name=_GPL, version="2, June 1991", years="1989, 1991", address=_STREET)),
        ("GPL-3.0-only", _GNU_OPENING.format(name=_GPL, version="3, 29 June 2007", years="2007", address=_WEB)),
        ("LGPL-2.0-only", _GNU_OPENING.format(name=_LIBRARY_GPL, version="2, June 1991", years="1991", address=_STREET)),
        ("LGPL-2.1-only", _GNU_OPENING.format(name=_LGPL, version="2.1, February 1999", years="1991, 1999", address=_STREET)),
        ("LGPL-3.0-only", _GNU_OPENING.format(name=_LGPL, version="3, 29 June 2007", years="2007", address=_WEB)),
        ("AGPL-3.0-only", _GNU_OPENING.format(name=_AGPL, version="3, 19 November 2007", years="2007", address=_WEB)),
    ),
    "ISC": (
        ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
                "above copyright notice and this permission notice appear in all copies."),
    ),
    "MIT": (
        ("MIT", "under the MIT License"),
        ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
                "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
                "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
                "subject to the following conditions:"),
    ),
    "MPL": (
        ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
        ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity that creates, "
                    "contributes to the creation of, or owns Covered Software."),
    ),
}
