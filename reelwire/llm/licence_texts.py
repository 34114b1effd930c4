"""Licence notice templates for licence detection. The template text comes from the public licences themselves."""

from __future__ import annotations

from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    """A text matches if it contains every key phrase verbatim and `min_coverage` of the template's words in order."""

    label: str
    text: str
    key_phrases: tuple[str, ...]
    min_coverage: float = 0.8


def phrase(label: str, text: str) -> LicenceTemplate:
    """Build a template that requires an exact phrase match."""
    return LicenceTemplate(label, text, (text,), 1.0)


# Phrases that identify a licence family regardless of context.
FAMILY_PHRASES = (
    phrase("cc-by", "cc by"),
    phrase("gpl", "general public license"),
    phrase("reserved", "all rights reserved"),
)

# Label -> licence name variants used in one-line notices.
_LICENCE_NAMES = {
    "agpl-3.0": ("GNU Affero General Public License version 3", "GNU AGPLv3"),
    "apache-2.0": (
        "Apache License Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "bsd-2-clause": ("BSD 2-Clause License",),
    "bsd-3-clause": ("BSD 3-Clause License",),
    "bsl-1.0": ("Boost Software License Version 1.0",),
    "epl-2.0": ("Eclipse Public License 2.0",),
    "gpl-2.0": ("GNU General Public License version 2", "GNU GPLv2"),
    "gpl-3.0": ("GNU General Public License version 3", "GNU GPLv3"),
    "isc": ("ISC License",),
    "lgpl-2.1": ("GNU Lesser General Public License version 2.1",),
    "lgpl-3.0": ("GNU Lesser General Public License version 3",),
    "mit": ("MIT License", "MIT Licence"),
    "mpl-2.0": ("Mozilla Public License 2.0", "Mozilla Public License Version 2.0"),
}

# Label -> (name, version) as they appear in the GNU licence file header.
_GNU_LICENCES = {
    "agpl-3.0": ("GNU Affero General Public License", "3"),
    "gpl-2.0": ("GNU General Public License", "2"),
    "gpl-3.0": ("GNU General Public License", "3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "3"),
}
_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the {} as published by the Free "
    "Software Foundation, either version {} of the License"
)

# Creative Commons licence codes, full names and versions.
_CREATIVE_COMMONS_LICENCES = {
    "by": "Attribution",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-sa": "Attribution-ShareAlike",
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "3.0", "4.0")

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

# Grant clauses of licences that are usually quoted without the licence name.
_GRANT_TEMPLATES = (
    LicenceTemplate(
        "bsd-2-clause",
        f"{_BSD_CONDITIONS} This software is provided by the copyright holders and contributors",
        (
            "redistribution and use in source and binary forms",
            "with the distribution. This software is provided",
        ),
    ),
    LicenceTemplate(
        "bsd-3-clause",
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
        (
            "redistribution and use in source and binary forms",
            "endorse or promote products",
        ),
    ),
    LicenceTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        (
            "for any purpose with or without fee is hereby granted",
            "appear in all copies",
        ),
    ),
    LicenceTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software",
        ("is hereby granted, free of charge", "without restriction"),
    ),
    LicenceTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("Mozilla Public License, v. 2.0",),
    ),
    LicenceTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered software", "public domain"),
    ),
)

TEMPLATES = (
    *FAMILY_PHRASES,
    *_GRANT_TEMPLATES,
    *(
        LicenceTemplate(label, f"licensed under the {name}", (name, "under"))
        for label, names in _LICENCE_NAMES.items()
        for name in names
    ),
    *(
        phrase(label, f"SPDX-License-Identifier: {label}")
        for label in (*_LICENCE_NAMES, "unlicense")
    ),
    *(
        LicenceTemplate(
            label, _GNU_HEADER.format(name, version), (name, f"version {version} of")
        )
        for label, (name, version) in _GNU_LICENCES.items()
    ),
    *(
        phrase(f"cc-{code}-{version}", f"{name} {version}")
        for code, terms in _CREATIVE_COMMONS_LICENCES.items()
        for name in (f"CC {code}", f"Creative Commons {terms}")
        for version in _CREATIVE_COMMONS_VERSIONS
    ),
    phrase("cc0-1.0", "CC0 1.0"),
)
