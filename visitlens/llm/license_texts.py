"""Texts by which licenses are recognised: one-line statements, notices and the whole texts in ``license_files``."""

from __future__ import annotations

from importlib import resources

#: Names by which statements call each license.
NAMES = {
    "MIT": ["MIT License"],
    "MIT-0": ["MIT No Attribution License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL version 3", "GPLv3"],
    "LGPL-2.0": ["GNU Library General Public License, version 2"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL version 3", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL version 3", "AGPLv3"],
    "GFDL-1.2": ["GNU Free Documentation License, version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, version 1.3"],
    "MPL-1.1": ["Mozilla Public License, version 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "EPL-1.0": ["Eclipse Public License, version 1.0", "Eclipse Public License 1.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "Eclipse Public License 2.0"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0 Universal", "Creative Commons Zero 1.0 Universal License"],
}
#: Creative Commons licenses by their short and their long conditions.
CONDITIONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: GNU licenses by the words and the version in their notices.
GNU = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}
NOTICES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}
#: Words that tell licenses, their versions and their variants apart in statements and notices.
TELLING = (
    "0 1 2 3 4 5 mit apache gnu gpl gplv2 gplv3 lgpl lgplv3 agpl agplv3 lesser library affero documentation mozilla eclipse bsd isc "
    "zlib boost unlicense cc cc0 zero creative commons attribution sharealike noderivatives noncommercial sa nd nc"
)
#: Words that whole texts of a variant have more often than the text they were made from.
VARIANTS = "affero lesser noncommercial noderivatives sharealike"


def templates() -> dict[str, list[str]]:
    """All texts of every license."""
    found: dict[str, list[str]] = {}
    for license, names in NAMES.items():
        found[license] = [f"{start} the {name}." for name in names for start in (
            "Released under", "Licensed under", "This work is licensed under", "This project is licensed under")]
    for short, long in CONDITIONS.items():
        for version in ("3.0", "4.0"):
            found[f"CC-{short}-{version}"] = [
                f"Licensed under CC {short} {version}.",
                f"This work is licensed under CC {short} {version}.",
                f"Licensed under a Creative Commons {long} {version} License.",
                f"This work is licensed under a Creative Commons {long} {version} "
                f"{'International' if version == '4.0' else 'Unported'} License.",
            ]
    for license, (words, version) in GNU.items():
        found[license] += [
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {words} Public "
            f"License as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
            "any later version.",
            f"This program is free software; you can redistribute it and/or modify it under the terms of the GNU {words} Public "
            f"License version {version} as published by the Free Software Foundation.",
        ]
    for license, texts in NOTICES.items():
        found[license] += texts
    for file in sorted(resources.files(__package__).joinpath("license_files").iterdir(), key=lambda f: f.name):
        found.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text(encoding="utf-8"))
    return found
