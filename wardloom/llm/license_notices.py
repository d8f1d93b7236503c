"""Notice templates for common licenses, labelled with their SPDX identifiers."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A license notice template. Matching ignores case and punctuation."""

    license: str
    text: str


_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)

# The opening text of each license, or of its recommended file header.
_GRANTS = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": _BSD_CLAUSES,
    "BSD-3-Clause": (
        f"{_BSD_CLAUSES} 3. Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at"
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software"
    ),
}

# One-line license statements.
_STATEMENTS = (
    Notice("Apache-2.0", "Apache License, Version 2.0"),
    Notice("CC0-1.0", "CC0 1.0 Universal"),
    Notice("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    Notice("MIT", "under the MIT License"),
    Notice("MPL-2.0", "Mozilla Public License, Version 2.0"),
)

# The names and versions of the GNU licenses.
_GNU = {
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
}

# The short and long names of the Creative Commons licenses.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}


def _build_catalogue() -> tuple[Notice, ...]:
    notices = [*_STATEMENTS, *(Notice(*grant) for grant in _GRANTS.items())]
    for spdx_id, (name, version) in _GNU.items():
        header = (
            f"you can redistribute it and/or modify it under the terms of the {name} as published by the "
            f"Free Software Foundation, either version {version} of the License"
        )
        notices += [
            Notice(spdx_id, f"{name}, version {version}"),
            Notice(spdx_id, header),
        ]
    for code, name in _CREATIVE_COMMONS.items():
        notices += [
            Notice(f"CC-{code}-4.0", text)
            for text in (f"CC {code} 4.0", f"Creative Commons {name} 4.0")
        ]
    spdx_ids = sorted({notice.license for notice in notices})
    return (
        *notices,
        *(
            Notice(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
            for spdx_id in spdx_ids
        ),
    )


NOTICES = _build_catalogue()
