"""Text templates and name variants for common licences, keyed by SPDX identifier."""

from itertools import product

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Licence names as they appear in short notices.
_NOTICE_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "the GNU AGPLv3"),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GNU GPLv2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GNU GPLv3"),
    "ISC": ("the ISC License",),
    "LGPL-2.0": ("the GNU Library General Public License, version 2",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "the GNU LGPLv3"),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
}
_NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
)

# The title and date at the start of each long licence's full text.
_TITLES = {
    "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}

# Standard file headers for long licences, and grant clauses for short ones.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
    {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
    version."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
    EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS
    FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
    DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
    PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
    CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
    OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
    DAMAGE."""
_TEXTS = {
    "AGPL-3.0": _GNU_HEADER.format("Affero General Public License", "3"),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD.format(""),
    "BSD-3-Clause": _BSD.format(
        """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission."""
    ),
    "GPL-2.0": _GNU_HEADER.format("General Public License", "2"),
    "GPL-3.0": _GNU_HEADER.format("General Public License", "3"),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "LGPL-2.1": _GNU_HEADER.format("Lesser General Public License", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General Public License", "3"),
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions:""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}

# (SPDX identifier, template text) pairs. A licence can have several templates.
TEMPLATES = (
    *(
        (spdx, notice.format(name))
        for spdx, names in _NOTICE_NAMES.items()
        for name in names
        for notice in _NOTICE_TEMPLATES
    ),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _NOTICE_NAMES),
    *_TITLES.items(),
    *_TEXTS.items(),
)

# Names of versioned licence families.
_VERSIONED_FAMILY_NAMES = {
    "AGPL": ("AGPL", "Affero GPL", "Affero General Public License"),
    "Apache": ("Apache License", "Apache Public License"),
    "GPL": ("GPL", "General Public License"),
    "LGPL": (
        "LGPL",
        "Lesser GPL",
        "Library GPL",
        "Lesser General Public License",
        "Library General Public License",
    ),
    "MPL": ("MPL", "Mozilla Public License"),
}
_ALIASES = {
    "Apache-2.0": ("Apache 2 License",),
    "BSD-2-Clause": ("Simplified BSD License", "FreeBSD License", "two-clause BSD"),
    "BSD-3-Clause": (
        "New BSD License",
        "Modified BSD License",
        "Revised BSD License",
        "three-clause BSD",
    ),
    "CC0-1.0": ("under CC0", "Creative Commons Zero"),
    "MIT": ("Expat License",),
}
# These abbreviations have other meanings, so they only match next to a licensing keyword.
_AMBIGUOUS_NAMES = {"CC0-1.0": "CC0", "ISC": "ISC", "MIT": "MIT"}
_GRANT_VERBS = ("available", "distributed", "licensed", "published", "released")
_LICENSE_CONTEXT_TEMPLATES = (
    *("{} License", "{} licensed", "License: {}", "License-Identifier: {}"),
    *(verb + " under {}" for verb in _GRANT_VERBS),
)
_SPELLING_VARIANTS = {
    "License": "Licence",
    "CC-BY": "Creative Commons BY",
    "Creative Commons Attribution": "CC Attribution",
    "NonCommercial": "Non-Commercial",
    "NoDerivatives": "No-Derivatives",
    "ShareAlike": "Share-Alike",
}


def _build_name_variants(spdx: str) -> list[str]:
    family, _, version = spdx.partition("-")
    names = {spdx, *_ALIASES.get(spdx, ())} - set(_AMBIGUOUS_NAMES.values())
    if spdx in _AMBIGUOUS_NAMES:
        names |= {
            template.format(_AMBIGUOUS_NAMES[spdx])
            for template in _LICENSE_CONTEXT_TEMPLATES
        }
    elif family in _VERSIONED_FAMILY_NAMES:
        for name, number in product(
            _VERSIONED_FAMILY_NAMES[family], (version, version.removesuffix(".0"))
        ):
            names |= {f"{name} {number}", f"{number} of the {name}"}
            is_acronym = name.endswith(family)
            names |= (
                {f"{name}v{number}", f"{name} License {number}"}
                if is_acronym
                else {f"{name} ({family}) {number}"}
            )
    elif family == "BSD":
        names |= {f"{version} BSD", f"BSD License {version}"}
    else:
        title = (
            _NOTICE_NAMES[spdx][-1]
            .removeprefix("a ")
            .removesuffix(" 4.0 International License")
        )
        names |= {f"{title} 4.0", f"{title} License 4.0"}
    for canonical, variant in _SPELLING_VARIANTS.items():
        names |= {name.replace(canonical, variant) for name in names}
    return sorted(names)


# (SPDX identifier, name variant) pairs, matched anywhere within a sentence.
LICENSE_NAMES = (
    *((spdx, name) for spdx in _NOTICE_NAMES for name in _build_name_variants(spdx)),
    ("Unlicense", "Unlicense"),
    (ALL_RIGHTS_RESERVED, "all rights reserved"),
)
# Optional words that can appear anywhere in a licence name without changing its meaning.
PADDING_WORDS = ("international", "open", "software", "source", "v", "ver", "version")
# Words in licence names that do not distinguish one licence from another.
FILLER_WORDS = (*_GRANT_VERBS, "identifier", "licence", "license", "of", "the", "under")
