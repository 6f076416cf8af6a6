"""Text templates for common license notices, keyed by SPDX identifier."""

from itertools import product

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Every notice contains one of these keywords, so text that is not near one can be skipped.
LICENSE_KEYWORDS = frozenset(
    "copyright domain licence licenced license licensed permission reserved"
    " agplv cc commons gplv lgplv unlicense".split()
)

# Words that negate a notice when they appear within it or immediately before it.
NEGATIONS = frozenset({"neither", "never", "no", "nor", "not"})

# Words that identify a license or distinguish its variants. Like numbers, they must match exactly.
LICENSE_NAME_WORDS = frozenset(
    "affero apache artistic attribution boost bsd cc commons eclipse gnu isc lesser library mit"
    " mozilla nc nd noderivatives noncommercial sa sharealike unlicense zlib"
    " agpl agplv bsl epl gfdl gpl gplv lgpl lgplv mpl".split()
)

# License titles as they appear in one-line notices.
TITLES = {
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "Apache-2.0": "the Apache License, Version 2.0",
    "Artistic-2.0": "the Artistic License 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "BSL-1.0": "the Boost Software License, Version 1.0",
    "CC0-1.0": "CC0 1.0",
    "EPL-2.0": "the Eclipse Public License, version 2.0",
    "GFDL-1.3": "the GNU Free Documentation License, version 1.3",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "ISC": "the ISC License",
    "LGPL-2.1": "the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "MIT": "the MIT License",
    "MPL-2.0": "the Mozilla Public License, version 2.0",
    "Unlicense": "the Unlicense",
    "Zlib": "the zlib License",
}

# Common abbreviations of the GNU licenses.
ABBREVIATIONS = {
    "AGPL-3.0": "AGPLv3",
    "GPL-2.0": "GPLv2",
    "GPL-3.0": "GPLv3",
    "LGPL-2.1": "LGPLv2.1",
    "LGPL-3.0": "LGPLv3",
}

# Creative Commons license codes mapped to their full names.
COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

# Widely used Creative Commons versions mapped to the names of their worldwide editions.
COMMONS_EDITIONS = {"3.0": "Unported", "4.0": "International"}

# Text preceding the title in a one-line notice. Other verbs match within the edit distance limit.
NOTICE_PREFIXES = ("Licensed under", "Licensed under the terms of")

# Labels that precede a bare identifier in file headers and package metadata.
LABELS = ("SPDX-License-Identifier:", "License:")

GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of"
    " the GNU {} Public License as published by the Free Software Foundation, either version {} of"
    " the License, or (at your option) any later version."
)
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met: Redistributions of source code"
    " must retain the above copyright notice, this list of conditions and the following"
    " disclaimer. Redistributions in binary form must reproduce the above copyright notice, this"
    " list of conditions and the following disclaimer in the documentation and/or other materials"
    " provided with the distribution."
)
BSD_ENDORSEMENT = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to"
    " endorse or promote products derived from this software without specific prior written"
    " permission."
)

# Grant clauses and standard headers specified by the licenses themselves.
GRANTS = {
    "AGPL-3.0": GNU_HEADER.format("Affero General", "3"),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License."
    ),
    "BSD-2-Clause": BSD_CONDITIONS,
    "BSD-3-Clause": BSD_CONDITIONS + BSD_ENDORSEMENT,
    "GPL-2.0": GNU_HEADER.format("General", "2"),
    "GPL-3.0": GNU_HEADER.format("General", "3"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies."
    ),
    "LGPL-2.1": GNU_HEADER.format("Lesser General", "2.1"),
    "LGPL-3.0": GNU_HEADER.format("Lesser General", "3"),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}


def standard_templates() -> list[tuple[str, str]]:
    """Return (SPDX id, text) pairs for the grants, one-line notices and labelled identifiers."""
    titles = [*TITLES.items(), *ABBREVIATIONS.items()]
    titles += [
        (spdx_id, f"the {short_name}") for spdx_id, short_name in ABBREVIATIONS.items()
    ]
    for (short_name, full_name), version in product(
        COMMONS_TERMS.items(), COMMONS_EDITIONS
    ):
        spdx_id, edition = f"CC-{short_name}-{version}", COMMONS_EDITIONS[version]
        titles.append((spdx_id, f"CC {short_name} {version}"))
        titles.append(
            (spdx_id, f"a Creative Commons {full_name} {version} {edition} License")
        )
    return [
        *GRANTS.items(),
        *(
            (spdx_id, f"{prefix} {title}.")
            for prefix, (spdx_id, title) in product(NOTICE_PREFIXES, titles)
        ),
        *(
            (spdx_id, f"{label} {spdx_id}")
            for label, spdx_id in product(LABELS, dict(titles))
        ),
        *(
            (spdx_id, f"License: {short_name}")
            for spdx_id, short_name in ABBREVIATIONS.items()
        ),
    ]
