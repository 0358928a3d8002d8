"""Text templates for license detection, labeled with SPDX identifiers where available."""

from typing import NamedTuple


class Template(NamedTuple):
    license: str
    terms: str
    text: str


# License categories, ordered from least to most restrictive.
TERMS = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)

# License names as they appear in one-line notices.
_LICENSE_NAMES = (
    ("MIT", "permissive", "the MIT License"),
    ("ISC", "permissive", "the ISC License"),
    ("BSD-2-Clause", "permissive", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "permissive", "the BSD 3-Clause License"),
    ("Apache-2.0", "permissive", "the Apache License, Version 2.0"),
    ("BSL-1.0", "permissive", "the Boost Software License, Version 1.0"),
    ("MPL-2.0", "copyleft", "the Mozilla Public License, version 2.0"),
    ("EPL-2.0", "copyleft", "the Eclipse Public License, version 2.0"),
    ("GPL-2.0", "copyleft", "the GNU General Public License, version 2"),
    ("GPL-3.0", "copyleft", "the GNU General Public License, version 3"),
    ("LGPL-2.1", "copyleft", "the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "copyleft", "the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "copyleft", "the GNU Affero General Public License, version 3"),
    ("GFDL-1.3", "copyleft", "the GNU Free Documentation License, version 1.3"),
    ("CC0-1.0", "public_domain", "CC0 1.0"),
    ("Unlicense", "public_domain", "the Unlicense"),
)

# Creative Commons licenses as (abbreviation, terms, full name), followed by the versions in use.
_CC_LICENSES = (
    ("BY", "permissive", "Attribution"),
    ("BY-SA", "copyleft", "Attribution-ShareAlike"),
    ("BY-ND", "no_derivatives", "Attribution-NoDerivatives"),
    ("BY-NC", "non_commercial", "Attribution-NonCommercial"),
    ("BY-NC-SA", "non_commercial", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "non_commercial", "Attribution-NonCommercial-NoDerivatives"),
)
_CC_VERSIONS = ("3.0", "4.0")

# Grant clauses and standard file headers, as published by the license stewards.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions: The above copyright notice and this permission notice shall be included in all copies
or substantial portions of the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must
reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written permission."""
_MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_UNLICENSE = "This is free and unencumbered software released into the public domain."
_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of {} as published
by the Free Software Foundation, either {} of the License, or (at your option) any later version."""


def _build_standard_templates() -> tuple[Template, ...]:
    names = list(_LICENSE_NAMES)
    for code, terms, title in _CC_LICENSES:
        for version in _CC_VERSIONS:
            aliases = (f"CC {code} {version}", f"a Creative Commons {title} {version}")
            names += [(f"CC-{code}-{version}", terms, name) for name in aliases]

    templates = [
        Template("MIT", "permissive", _MIT),
        Template("ISC", "permissive", _ISC),
        Template("BSD-2-Clause", "permissive", _BSD),
        Template("BSD-3-Clause", "permissive", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
        Template("MPL-2.0", "copyleft", _MOZILLA),
        Template("Unlicense", "public_domain", _UNLICENSE),
        Template("All-Rights-Reserved", "reserved", "All rights reserved."),
    ]
    for identifier, terms, name in names:
        notices = [f"under {name}", f"SPDX-License-Identifier: {identifier}"]
        if "GPL" in identifier:
            notices.append(_GNU_HEADER.format(*name.split(", ")))
        templates += [Template(identifier, terms, notice) for notice in notices]
    return tuple(dict.fromkeys(templates))


STANDARD_TEMPLATES = _build_standard_templates()
