"""Names and standard notices of common licenses, in their official wording."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text that identifies a license.

    Notices are fuzzy-matched. Phrases and names must match exactly, since a single edit can turn them into those
    of another license. A phrase is reported wherever it occurs, and a name only outside a notice.
    """

    label: str
    text: str
    is_phrase: bool = False
    is_name: bool = False


PHRASES = (
    LicenseTemplate("gpl", "GNU General Public License", is_phrase=True),
    LicenseTemplate("apache", "Apache License", is_phrase=True),
    LicenseTemplate("cc-by", "CC BY", is_phrase=True),
    LicenseTemplate("mit", "MIT License", is_phrase=True),
)

NAMES = (
    LicenseTemplate("lgpl", "GNU Lesser General Public License", is_name=True),
    LicenseTemplate("agpl", "GNU Affero General Public License", is_name=True),
    LicenseTemplate("mpl", "Mozilla Public License", is_name=True),
    LicenseTemplate("cc-by-sa", "CC BY-SA", is_name=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", is_name=True),
    LicenseTemplate("cc-by-nd", "CC BY-ND", is_name=True),
    LicenseTemplate("cc0", "CC0 1.0 Universal", is_name=True),
    LicenseTemplate("all-rights-reserved", "All rights reserved", is_name=True),
)

_GNU_GRANT = """is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License
    as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
    version."""
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written permission."""
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"""
_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
    compliance with the License. You may obtain a copy of the License at"""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
    the MPL was not distributed with this file, You can obtain one at"""
_UNLICENSE_GRANT = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
    modify, publish, use, compile, sell, or distribute this software"""
_CREATIVE_COMMONS_NOTICE = (
    "is licensed under a Creative Commons {} 4.0 International License"
)

NOTICES = (
    LicenseTemplate("gpl", _GNU_GRANT.format("General")),
    LicenseTemplate("lgpl", _GNU_GRANT.format("Lesser General")),
    LicenseTemplate("agpl", _GNU_GRANT.format("Affero General")),
    LicenseTemplate("apache", _APACHE_NOTICE),
    LicenseTemplate("mit", _MIT_GRANT),
    LicenseTemplate("bsd-2-clause", _BSD_CONDITIONS),
    LicenseTemplate("bsd-3-clause", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}"),
    LicenseTemplate("isc", _ISC_GRANT),
    LicenseTemplate("mpl", _MOZILLA_NOTICE),
    LicenseTemplate("unlicense", _UNLICENSE_GRANT),
    LicenseTemplate("cc-by", _CREATIVE_COMMONS_NOTICE.format("Attribution")),
    LicenseTemplate(
        "cc-by-sa", _CREATIVE_COMMONS_NOTICE.format("Attribution-ShareAlike")
    ),
    LicenseTemplate(
        "cc-by-nc", _CREATIVE_COMMONS_NOTICE.format("Attribution-NonCommercial")
    ),
    LicenseTemplate(
        "cc-by-nd", _CREATIVE_COMMONS_NOTICE.format("Attribution-NoDerivatives")
    ),
)

TEMPLATES = PHRASES + NAMES + NOTICES
