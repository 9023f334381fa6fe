"""Text templates for identifying license families: license names and excerpts from their standard notices."""

UNKNOWN = "unknown"

# License grant statements, with a placeholder for the license name.
_GRANTS = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "This software is distributed under the terms of {}.",
    "The text is available under {}.",
    "License: {}",
)

# License names by family. The unknown class covers licenses outside these families and generic references.
_NAMES = {
    "AGPL": (
        "the GNU Affero General Public License, version 3",
        "the GNU AGPL",
        "AGPLv3",
    ),
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache 2.0 license",
        "the Apache Software License",
    ),
    "BSD": (
        "the BSD 2-Clause License",
        "the BSD 3-Clause License",
        "a BSD-style license",
        "the BSD License",
    ),
    "CC-BY": (
        "CC BY 3.0",
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-ND 4.0",
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA",
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "GPL": (
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
        "the GNU GPL",
        "GPLv2",
        "GPLv3",
    ),
    "ISC": ("the ISC License",),
    "LGPL": ("the GNU Lesser General Public License", "the GNU LGPL", "LGPLv3"),
    "MIT": ("the MIT License", "an MIT-style license"),
    "MPL": ("the Mozilla Public License, version 2.0", "MPL 2.0"),
    "proprietary": ("a proprietary license",),
    "public-domain": (
        "CC0",
        "the CC0 1.0 Universal Public Domain Dedication",
        "the Unlicense",
    ),
    UNKNOWN: (
        "the Artistic License 2.0",
        "the Boost Software License, Version 1.0",
        "the Eclipse Public License, version 2.0",
        "the GNU Free Documentation License",
        "the Open Government License, version 3.0",
        "the zlib License",
        "a separate license",
        "the same license",
        "state law",
        "an agreement",
    ),
}

# SPDX identifiers by family.
_IDENTIFIERS = {
    "AGPL": ("AGPL-3.0",),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "CC-BY": ("CC-BY-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0",),
    "CC-BY-ND": ("CC-BY-ND-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "GPL": ("GPL-2.0", "GPL-3.0"),
    "ISC": ("ISC",),
    "LGPL": ("LGPL-2.1", "LGPL-3.0"),
    "MIT": ("MIT",),
    "MPL": ("MPL-2.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
    UNKNOWN: ("BSL-1.0", "EPL-2.0", "Zlib"),
}

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published"
    " by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
)

# Standard notice excerpts by family. The unknown class holds hard negatives: unrelated text with similar wording.
_NOTICES = {
    "AGPL": (_GNU_NOTICE.format("Affero General Public License"),),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance'
        " with the License.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met:",
    ),
    "GPL": (_GNU_NOTICE.format("General Public License"),),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LGPL": (_GNU_NOTICE.format("Lesser General Public License"),),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright (c) the authors. All rights reserved.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited. Proprietary and confidential.",
        "No part of this publication may be reproduced in any form without the prior written permission of the"
        " publisher.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ),
    UNKNOWN: (
        "You may not drive without a license.",
        "All seats are reserved, and the rights of the general public are not affected.",
        "Version 2.0 of the software was released under a new name.",
        "The work was done at MIT and published by the university.",
        "The site runs on the Apache web server under BSD.",
        "This program is free of charge and open to the public.",
    ),
}


def templates() -> dict[str, list[str]]:
    """Return all templates by license family, with the unknown class first."""
    return {
        family: [
            *(grant.format(name) for name in _NAMES[family] for grant in _GRANTS),
            *(
                f"SPDX-License-Identifier: {identifier}"
                for identifier in _IDENTIFIERS.get(family, ())
            ),
            *_NOTICES.get(family, ()),
        ]
        for family in sorted(_NAMES, key=lambda family: family != UNKNOWN)
    }
