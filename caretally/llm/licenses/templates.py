"""Text templates for common licenses: their notices, their titles and, for short licenses, their terms."""

from pathlib import Path

_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
    "other materials provided with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)


def _build_gnu_templates(
    name: str, version: str, release_date: str, work_type: str = "program"
) -> tuple[str, ...]:
    return (
        f"Licensed under the GNU {name}, version {version}",
        f"This {work_type} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
        f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
        "any later version.",
        f"GNU {name.upper()} Version {version}, {release_date}",
    )


# Keyed by SPDX identifier.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "AGPL-3.0": _build_gnu_templates(
        "Affero General Public License", "3", "19 November 2007"
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License", _BSD_CLAUSES),
    "BSD-3-Clause": ("BSD 3-Clause License", f"{_BSD_CLAUSES} {_BSD_THIRD_CLAUSE}"),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("Dedicated to the public domain under CC0 1.0 Universal",),
    "GFDL-1.2": ("GNU Free Documentation License Version 1.2, November 2002",),
    "GFDL-1.3": ("GNU Free Documentation License Version 1.3, 3 November 2008",),
    "GPL-1.0": _build_gnu_templates("General Public License", "1", "February 1989"),
    "GPL-2.0": _build_gnu_templates("General Public License", "2", "June 1991"),
    "GPL-3.0": _build_gnu_templates("General Public License", "3", "29 June 2007"),
    "ISC": (
        "Licensed under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LGPL-2.0": _build_gnu_templates(
        "Library General Public License", "2", "June 1991", "library"
    ),
    "LGPL-2.1": _build_gnu_templates(
        "Lesser General Public License", "2.1", "February 1999", "library"
    ),
    "LGPL-3.0": _build_gnu_templates(
        "Lesser General Public License", "3", "29 June 2007", "library"
    ),
    "LicenseRef-Proprietary": (
        "All rights reserved",
        "Copyright (c) All rights reserved",
    ),
    "MIT": (
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    "MPL-1.1": ("Mozilla Public License Version 1.1",),
    "MPL-2.0": (
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}

# "All rights reserved" often precedes an open license, so it applies only when no license is granted.
PROPRIETARY = "LicenseRef-Proprietary"
# License terms are present but unidentified. Distinct from having no license, where the file would inherit a grant.
UNKNOWN = "unknown"


def load_templates_with_full_texts(folder: str) -> dict[str, tuple[str, ...]]:
    """Return ``TEMPLATES`` extended with full license texts from ``<SPDX identifier>.txt`` files in a local folder."""
    texts = {
        file.stem: file.read_text(encoding="utf-8")
        for file in sorted(Path(folder).glob("*.txt"))
    }
    return TEMPLATES | {
        name: (*TEMPLATES.get(name, ()), text) for name, text in texts.items()
    }
