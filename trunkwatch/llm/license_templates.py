"""Text templates for license detection: standard notices and well-known phrases from each license."""


def _make_notices(*names: str) -> list[str]:
    return [
        f"{verb} under {name}"
        for name in names
        for verb in ("licensed", "released", "distributed", "available")
    ]


def _tags(*identifiers: str) -> list[str]:
    return [f"SPDX-License-Identifier: {identifier}" for identifier in identifiers]


def _make_gnu_templates(name: str, short_name: str, *versions: str) -> list[str]:
    return [
        *_make_notices(
            f"the GNU {name} License",
            f"the GNU {short_name}",
            f"the {short_name}",
            f"the {short_name}v{versions[-1][0]}",
        ),
        *_tags(*(f"{short_name}-{version}" for version in versions)),
        f"you can redistribute it and/or modify it under the terms of the GNU {name} License as published by "
        "the Free Software Foundation",
        f"You should have received a copy of the GNU {name} License along with this program",
    ]


def _make_creative_commons_templates(name: str, short_name: str) -> list[str]:
    return [
        *_make_notices(
            f"CC {short_name} 4.0",
            f"CC {short_name} 3.0",
            f"a Creative Commons {name} 4.0 International License",
        ),
        *_make_notices(f"the Creative Commons {name} License"),
        *_tags(f"CC-{short_name}-4.0"),
        f"creativecommons.org/licenses/{short_name.lower()}/4.0",
    ]


TEMPLATES = {
    "MIT": [
        *_make_notices("the MIT License"),
        *_tags("MIT"),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software",
    ],
    "Apache": [
        *_make_notices(
            "the Apache License, Version 2.0", "the Apache License", "Apache 2.0"
        ),
        *_tags("Apache-2.0"),
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [
        *_make_notices(
            "the BSD License", "the BSD 3-Clause License", "the BSD 2-Clause License"
        ),
        *_tags("BSD-2-Clause", "BSD-3-Clause"),
        "Use of this source code is governed by a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ],
    "ISC": [
        *_make_notices("the ISC License"),
        *_tags("ISC"),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ],
    "MPL": [
        *_make_notices("the Mozilla Public License"),
        *_tags("MPL-2.0"),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
    "GPL": _make_gnu_templates("General Public", "GPL", "2.0", "3.0"),
    "LGPL": _make_gnu_templates("Lesser General Public", "LGPL", "2.1", "3.0"),
    "AGPL": _make_gnu_templates("Affero General Public", "AGPL", "3.0"),
    "CC-BY": _make_creative_commons_templates("Attribution", "BY"),
    "CC-BY-SA": _make_creative_commons_templates("Attribution-ShareAlike", "BY-SA"),
    "CC-BY-ND": _make_creative_commons_templates("Attribution-NoDerivatives", "BY-ND"),
    "CC-BY-NC": [
        *_make_creative_commons_templates("Attribution-NonCommercial", "BY-NC"),
        *_make_creative_commons_templates(
            "Attribution-NonCommercial-ShareAlike", "BY-NC-SA"
        ),
        *_make_creative_commons_templates(
            "Attribution-NonCommercial-NoDerivatives", "BY-NC-ND"
        ),
    ],
    "public-domain": [
        *_make_notices("CC0 1.0", "the Unlicense"),
        *_tags("CC0-1.0", "Unlicense"),
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
    ],
    "proprietary": [
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "No part of this publication may be reproduced without the prior written permission of the publisher",
    ],
}

# Notice templates for licenses not listed above; {} is a placeholder for the license name.
UNKNOWN_NOTICES = [
    *_make_notices(
        "the {} License",
        "the {} Public License",
        "the {} License, Version 2.0",
        "the terms of the {} License",
    ),
    *_tags("{}", "{}-1.0", "{}-2.0"),
    "Use of this source code is governed by the {} license",
    "subject to the terms of the {} License Agreement",
]
# Optional prefixes that can precede any notice.
NOTICE_PREFIXES = [
    "",
    "",
    "This work is",
    "This software is",
    "This project is",
    "The code is",
    "Copyright 2020 {}.",
]
# Phrases that share vocabulary with license notices but are unrelated to software or content licensing.
HARD_NEGATIVES = [
    "she showed her driving license",
    "a licensed electrician",
    "he was released under supervision",
    "the film was released in 2020",
    "distributed under the trees",
    "available under the counter",
    "all seats are reserved",
    "human rights for all",
    "open to the general public",
    "a professor at MIT",
    "the Apache web server, version 2.0",
    "this work is hard",
    "free of charge",
    "a copy of the report",
    "under the terms of the treaty",
    "permission to use the room",
    "the source code of this program",
]
