"""Templates for the standard notices of well-known licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    text: str


def _gnu_notice(name: str, version: str) -> str:
    return (
        "is free software: you can redistribute it and/or modify it under the terms of the "
        f"{name} as published by the Free Software Foundation, either version {version} of the "
        "License, or (at your option) any later version."
    )


# SPDX identifier, name and version of the GNU licenses.
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
# Short and long names of the Creative Commons licenses.
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_THIRD_CONDITION = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission."
)
# One-line notices and grant clauses of other licenses, keyed by SPDX identifier.
_OTHER_LICENSES = {
    "MIT": (
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    "Apache-2.0": (
        "the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at",
    ),
    "BSD-2-Clause": ("the BSD 2-Clause License", _BSD_CONDITIONS),
    "BSD-3-Clause": (
        "the BSD 3-Clause License",
        f"{_BSD_CONDITIONS} {_BSD_THIRD_CONDITION}",
    ),
    "ISC": (
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    "MPL-2.0": (
        "the Mozilla Public License, version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "CC0-1.0": ("CC0 1.0 Universal", "under CC0 1.0"),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved",),
}

TEMPLATES = (
    *(
        LicenseTemplate(name, text)
        for name, texts in _OTHER_LICENSES.items()
        for text in texts
    ),
    *(
        LicenseTemplate(spdx_id, text)
        for spdx_id, name, version in _GNU_LICENSES
        for text in (f"{name}, version {version}", _gnu_notice(name, version))
    ),
    *(
        LicenseTemplate(f"CC-{short_name}-{version}", text)
        for short_name, long_name in _CREATIVE_COMMONS
        for version in ("3.0", "4.0")
        for text in (
            f"CC {short_name} {version}",
            f"Creative Commons {long_name} {version}",
        )
    ),
)
