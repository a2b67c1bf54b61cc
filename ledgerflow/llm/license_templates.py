"""Built-in license templates as (SPDX identifier, text) pairs."""

from __future__ import annotations

from ledgerflow.llm.license_texts import FULL_LICENSE_TEXTS

# A one-line notice is one of these prefixes followed by a name from LICENSE_NAMES.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "This work is licensed under",
    "This project is licensed under",
    "This software is released under",
    "Licensed under the terms of",
)

LICENSE_NAMES = {
    "MIT": ("the MIT License",),
    "Apache-2.0": (
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "ISC": ("the ISC License",),
    "MPL-2.0": (
        "the Mozilla Public License 2.0",
        "the Mozilla Public License, version 2.0",
    ),
    "GPL-2.0": (
        "the GNU General Public License, version 2",
        "the GNU General Public License v2.0",
    ),
    "GPL-3.0": (
        "the GNU General Public License, version 3",
        "the GNU General Public License v3.0",
    ),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
}

_GNU_GRANT = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{} Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

# Each license's grant clause or standard file header. Disclaimers are too similar to distinguish licenses.
LICENSE_TEXTS = {
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": f"""{_BSD_GRANT} 3. Neither the name of the copyright holder nor the names of its contributors
        may be used to endorse or promote products derived from this software without specific prior written
        permission.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "GPL-2.0": _GNU_GRANT.format("General", "2"),
    "GPL-3.0": _GNU_GRANT.format("General", "3"),
    "LGPL-2.1": _GNU_GRANT.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_GRANT.format("Lesser General", "3"),
    "AGPL-3.0": _GNU_GRANT.format("Affero General", "3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

# Suffixes that GNU license identifiers can have in a source file's SPDX tag.
GNU_TAG_SUFFIXES = ("", "-only", "-or-later")

TEMPLATES = (
    *LICENSE_TEXTS.items(),
    *FULL_LICENSE_TEXTS.items(),
    *(
        (license_id, f"{prefix} {name}")
        for license_id, names in LICENSE_NAMES.items()
        for name in names
        for prefix in NOTICE_PREFIXES
    ),
    *(
        (license_id, f"SPDX-License-Identifier: {license_id}{suffix}")
        for license_id in (*LICENSE_NAMES, "Unlicense")
        for suffix in (GNU_TAG_SUFFIXES if "GPL" in license_id else ("",))
    ),
)
