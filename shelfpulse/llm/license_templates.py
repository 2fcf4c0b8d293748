"""Notice templates for detecting common licenses. Braces mark the key phrases required for a match."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license label and its notice text. Matching ignores case and ASCII punctuation."""

    label: str
    text: str


# The shortest unambiguous mentions of three licenses. Each is a single key phrase, so it matches in any context.
CORE_MENTIONS = (
    LicenseTemplate("mit", "{under the MIT License}"),
    LicenseTemplate("apache-2", "{Apache License, Version 2}"),
    LicenseTemplate("cc-by-nc", "{CC BY-NC}"),
)

_SPDX_IDENTIFIERS = {
    "mit": "MIT",
    "apache-2": "Apache-2.0",
    "bsd-2-clause": "BSD-2-Clause",
    "bsd-3-clause": "BSD-3-Clause",
    "isc": "ISC",
    "mpl-2": "MPL-2.0",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "lgpl-2.1": "LGPL-2.1",
    "lgpl-3": "LGPL-3.0",
    "agpl-3": "AGPL-3.0",
    "cc0": "CC0-1.0",
    "unlicense": "Unlicense",
}

_GNU_NAMES_AND_VERSIONS = {
    "gpl-2": ("GNU General Public License", "2"),
    "gpl-3": ("GNU General Public License", "3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "lgpl-3": ("GNU Lesser General Public License", "3"),
    "agpl-3": ("GNU Affero General Public License", "3"),
}

_GNU_NOTICES = (
    "{%s, version %s}",
    "{%s v%s}",
    "you can redistribute it and/or modify it under the terms of the {%s} as published by the Free Software Foundation,"
    " either {version %s} of the License",
)

# Opening words of the license texts and their standard notices.
_NOTICES = (
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software {without restriction}',
    ),
    LicenseTemplate("apache-2", "{apache.org/licenses/LICENSE-2.0}"),
    LicenseTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted} provided"
        " that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose {with or without fee} is"
        " hereby granted",
    ),
    LicenseTemplate(
        "mpl-2", "subject to the terms of the {Mozilla Public License}, v. {2.0}"
    ),
    LicenseTemplate(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    LicenseTemplate("cc0", "{CC0 1.0 Universal}"),
    LicenseTemplate("cc-by", "{CC BY 4.0}"),
    LicenseTemplate("cc-by", "{Creative Commons Attribution 4.0}"),
    LicenseTemplate("cc-by-sa", "{CC BY-SA}"),
    LicenseTemplate("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    LicenseTemplate("cc-by-nd", "{CC BY-ND}"),
    LicenseTemplate("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    LicenseTemplate("all-rights-reserved", "{All rights reserved}"),
)

TEMPLATES = (
    *CORE_MENTIONS,
    *_NOTICES,
    *(
        LicenseTemplate(label, f"{{SPDX-License-Identifier: {name}}}")
        for label, name in _SPDX_IDENTIFIERS.items()
    ),
    *(
        LicenseTemplate(label, text % name_and_version)
        for label, name_and_version in _GNU_NAMES_AND_VERSIONS.items()
        for text in _GNU_NOTICES
    ),
)
