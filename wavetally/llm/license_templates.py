"""License phrase and notice templates used by the license scan."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Text that identifies a license. An ``exact`` template must match word for word."""

    label: str
    text: str
    exact: bool = False


# The three phrases whose positions a scan reports separately.
CORE_PHRASES = (
    LicenseTemplate("mit", "under the MIT license", exact=True),
    LicenseTemplate("apache-2", "Apache License, Version 2", exact=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", exact=True),
)

# License names also require an exact match, since changing one word can name a different license.
NAME_TEMPLATES = (
    LicenseTemplate("gpl-2", "GNU General Public License, version 2", exact=True),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3", exact=True),
    LicenseTemplate("lgpl", "GNU Lesser General Public License", exact=True),
    LicenseTemplate("agpl", "GNU Affero General Public License", exact=True),
    LicenseTemplate("gfdl", "GNU Free Documentation License", exact=True),
    LicenseTemplate("mpl-2", "Mozilla Public License, version 2", exact=True),
    LicenseTemplate("cc-by", "CC BY 4.0", exact=True),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0", exact=True),
    LicenseTemplate("cc-by-sa", "CC BY-SA", exact=True),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike", exact=True),
    LicenseTemplate(
        "cc-by-nc", "Creative Commons Attribution-NonCommercial", exact=True
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal", exact=True),
    LicenseTemplate("all-rights-reserved", "All rights reserved", exact=True),
)

# Opening text of the standard license notices, as published by the license stewards.
_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} as published by the Free Software Foundation, either version {} of the License, "
    "or (at your option) any later version."
)
_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate("gpl-2", _GNU_NOTICE.format("General Public License", 2)),
    LicenseTemplate("gpl-3", _GNU_NOTICE.format("General Public License", 3)),
    LicenseTemplate("lgpl", _GNU_NOTICE.format("Lesser General Public License", 2.1)),
    LicenseTemplate("lgpl", _GNU_NOTICE.format("Lesser General Public License", 3)),
    LicenseTemplate("agpl", _GNU_NOTICE.format("Affero General Public License", 3)),
    LicenseTemplate("bsd-2", _BSD_CLAUSES),
    LicenseTemplate(
        "bsd-3",
        _BSD_CLAUSES + " Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If "
        "a copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free "
        "to copy, modify, publish, use, compile, sell, or distribute this software",
    ),
)

TEMPLATES = (*CORE_PHRASES, *NAME_TEMPLATES, *NOTICE_TEMPLATES)
