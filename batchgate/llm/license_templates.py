"""Default notice templates for license scanning."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """The text of a license notice, with its SPDX identifier and usage category.

    ``whole`` requires a full match, for text that differs from another license's by only a word or two.
    """

    license: str
    category: str
    text: str
    whole: bool = False


# Notices and key sentences taken from the license texts and their common short forms.
_NOTICES = [
    LicenseTemplate("MIT", "permissive", "under the MIT License"),
    LicenseTemplate(
        "MIT",
        "permissive",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
        ' and associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate("Apache-2.0", "permissive", "Apache License, Version 2.0"),
    LicenseTemplate("Apache-2.0", "permissive", "www.apache.org/licenses/LICENSE-2.0"),
    LicenseTemplate(
        "BSD-2-Clause",
        "permissive",
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
        " provided that the following conditions are met",
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        "permissive",
        "nor the names of its contributors may be used to endorse or promote products derived from this"
        " software without specific prior written permission",
    ),
    LicenseTemplate(
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without"
        " fee is hereby granted",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "copyleft",
        "subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate("MPL-2.0", "copyleft", "Mozilla Public License Version 2.0"),
    LicenseTemplate(
        "Unlicense",
        "public_domain",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("CC0-1.0", "public_domain", "CC0 1.0 Universal"),
    LicenseTemplate(
        "CC0-1.0", "public_domain", "creativecommons.org/publicdomain/zero/1.0"
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "proprietary", "All rights reserved"
    ),
]

# GNU licenses as (identifier, title, version).
_GNU_LICENSES = [
    ("GPL", "GNU General Public License", "2"),
    ("GPL", "GNU General Public License", "3"),
    ("LGPL", "GNU Library General Public License", "2"),
    ("LGPL", "GNU Lesser General Public License", "2.1"),
    ("LGPL", "GNU Lesser General Public License", "3"),
    ("AGPL", "GNU Affero General Public License", "3"),
]

# Creative Commons term names, the category of each combination of terms, and license versions.
_CC_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
}
_CC_CATEGORIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _gnu_templates() -> Iterator[LicenseTemplate]:
    """Yield templates for the versioned title and standard file header of each GNU license."""
    for name, title, version in _GNU_LICENSES:
        spdx_id = f"{name}-{float(version)}"
        publisher = f"as published by the Free Software Foundation, either version {version} of the License"
        yield LicenseTemplate(spdx_id, "copyleft", f"{title}, version {version}")
        yield LicenseTemplate(spdx_id, "copyleft", f"{title} {publisher}", whole=True)


def _creative_commons_templates() -> Iterator[LicenseTemplate]:
    """Yield templates for the short name, full name and URL of each Creative Commons license."""
    for (terms, category), version in product(_CC_CATEGORIES.items(), _CC_VERSIONS):
        full_name = "-".join(_CC_TERMS[term] for term in terms.split("-"))
        if version != "4.0":
            full_name = full_name.replace("NoDerivatives", "NoDerivs")
        for text in (
            f"CC {terms} {version}",
            f"Creative Commons {full_name} {version}",
            f"creativecommons.org/licenses/{terms.lower()}/{version}",
        ):
            yield LicenseTemplate(f"CC-{terms}-{version}", category, text)


def default_templates() -> list[LicenseTemplate]:
    """Return all built-in notice templates, plus an SPDX tag template for each license."""
    templates = [*_NOTICES, *_gnu_templates(), *_creative_commons_templates()]
    categories = {template.license: template.category for template in templates}
    spdx_tags = [
        LicenseTemplate(
            spdx_id, category, f"SPDX-License-Identifier: {spdx_id}", whole=True
        )
        for spdx_id, category in categories.items()
    ]
    return templates + spdx_tags
