"""The default catalog for license scans, with the common text variants of each license."""

from collections.abc import Iterator
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Ordered from least to most restrictive.
TERMS = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "reserved",
)


def _expand_version_aliases(version: str, *names: str) -> list[str]:
    numbers = {version, version.removesuffix(".0")}
    return [
        f"{name} {v}{n}"
        for name in names
        for v in ("", "v", "version ")
        for n in numbers
    ]


def _build_gnu_aliases(version: str, short_name: str, full_name: str) -> list[str]:
    return _expand_version_aliases(
        version, short_name, f"GNU {short_name}", f"GNU {full_name} License"
    )


def _build_cc_aliases(short_name: str, full_name: str) -> list[str]:
    title = f"Creative Commons {full_name} 4.0"
    return [f"CC {short_name} 4.0", title, f"{title} International"]


# Maps each SPDX id to its terms and the aliases used in license notices.
_LICENSES = {
    "CC0-1.0": ("public-domain", ["CC0", "CC0 1.0", "CC0 1.0 Universal"]),
    "Unlicense": ("public-domain", ["Unlicense"]),
    "MIT": ("permissive", ["MIT"]),
    "ISC": ("permissive", ["ISC"]),
    "Zlib": ("permissive", ["zlib"]),
    "0BSD": ("permissive", ["BSD Zero Clause", "0BSD"]),
    "BSD-2-Clause": ("permissive", ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD"]),
    "BSD-3-Clause": ("permissive", ["BSD 3-Clause", "3-Clause BSD", "New BSD"]),
    "Apache-2.0": (
        "permissive",
        _expand_version_aliases("2.0", "Apache", "Apache License"),
    ),
    "CC-BY-4.0": ("permissive", _build_cc_aliases("BY", "Attribution")),
    "MPL-2.0": (
        "copyleft",
        _expand_version_aliases("2.0", "MPL", "Mozilla Public License"),
    ),
    "LGPL-2.1": (
        "copyleft",
        _build_gnu_aliases("2.1", "LGPL", "Lesser General Public"),
    ),
    "LGPL-3.0": (
        "copyleft",
        _build_gnu_aliases("3.0", "LGPL", "Lesser General Public"),
    ),
    "GPL-2.0": ("copyleft", _build_gnu_aliases("2.0", "GPL", "General Public")),
    "GPL-3.0": ("copyleft", _build_gnu_aliases("3.0", "GPL", "General Public")),
    "AGPL-3.0": (
        "copyleft",
        _build_gnu_aliases("3.0", "AGPL", "Affero General Public"),
    ),
    "GFDL-1.3": ("copyleft", _build_gnu_aliases("1.3", "FDL", "Free Documentation")),
    "CC-BY-SA-4.0": ("copyleft", _build_cc_aliases("BY-SA", "Attribution-ShareAlike")),
    "CC-BY-ND-4.0": (
        "no-derivatives",
        _build_cc_aliases("BY-ND", "Attribution-NoDerivatives"),
    ),
    "CC-BY-NC-4.0": (
        "non-commercial",
        _build_cc_aliases("BY-NC", "Attribution-NonCommercial"),
    ),
    "CC-BY-NC-SA-4.0": (
        "non-commercial",
        _build_cc_aliases("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ),
    "CC-BY-NC-ND-4.0": (
        "non-commercial",
        _build_cc_aliases("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    "LicenseRef-All-Rights-Reserved": ("reserved", []),
}
# Common opening phrases of license notices.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "This work is licensed under",
    "This project is licensed under",
    "This file is licensed under",
    "License:",
)
# Standard license headers and other fixed notices.
_STANDARD_NOTICES = {
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at"
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "http://mozilla.org/MPL/2.0/."
    ],
    **{
        f"GPL-{version}.0": [
            "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License as published by the Free Software Foundation, "
            f"either version {version} of the License, or (at your option) any later version."
        ]
        for version in (2, 3)
    },
    "LicenseRef-All-Rights-Reserved": [
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
    ],
}
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def load_known_licenses(spark: SparkSession) -> DataFrame:
    """Return one row of ``license_id``, ``terms`` and ``text`` per known license text variant."""
    rows = [
        {"license_id": license_id, "terms": terms, "text": text}
        for license_id, (terms, aliases) in _LICENSES.items()
        for text in _iter_text_variants(license_id, aliases)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def load_license_text(license_id: str) -> str | None:
    """Return a license's published text, or None if the catalog only has its notices."""
    path = resources.files(__package__) / "license_texts" / f"{license_id}.txt"
    return path.read_text(encoding="utf-8") if path.is_file() else None


def _iter_text_variants(license_id: str, aliases: list[str]) -> Iterator[str]:
    yield f"SPDX-License-Identifier: {license_id}"
    yield from _STANDARD_NOTICES.get(license_id, [])
    for name in aliases:
        for phrase in (name, f"the {name}", f"the {name} License", f"a {name} License"):
            yield from (f"{prefix} {phrase}" for prefix in _NOTICE_PREFIXES)
    if text := load_license_text(license_id):
        # Copies often add a title or omit the appendix on how to apply the license.
        name = f"{aliases[0]} License"
        titles = "", name, f"The {name}", f"The {name} ({license_id})"
        yield from (f"{title}\n{text}" for title in titles)
        terms, end_marker, _ = text.partition(_END_OF_TERMS)
        yield from (terms, terms + end_marker)
