"""Standard notice templates for common licenses, with their SPDX identifiers."""

_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)

_NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    ("BSD-2-Clause", _BSD_CONDITIONS),
    (
        "BSD-3-Clause",
        f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be "
        "used to endorse or promote products derived from this software without specific prior written permission.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *(
        (identifier, notice)
        for identifier, (name, version) in _GNU_LICENSES.items()
        for notice in (
            f"Licensed under the {name}, version {version}.",
            f"is free software: you can redistribute it and/or modify it under the terms of the {name} as published "
            f"by the Free Software Foundation, either version {version} of the License",
        )
    ),
    *(
        (f"CC-{terms}-4.0", notice)
        for terms, name in _CREATIVE_COMMONS_LICENSES.items()
        for notice in (
            f"Licensed under CC {terms} 4.0.",
            f"Licensed under a Creative Commons {name} 4.0 International License.",
        )
    ),
)

# Short notices require a near-exact match, so these fragments omit the leading verb.
_NOTICE_FRAGMENTS = (
    ("MIT", "under the MIT License"),
    ("MIT", "terms of the MIT License"),
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    *(
        (identifier, f"under the {name}, version {version}")
        for identifier, (name, version) in _GNU_LICENSES.items()
    ),
    *(
        (f"CC-{terms}-4.0", notice)
        for terms, name in _CREATIVE_COMMONS_LICENSES.items()
        for notice in (
            f"CC {terms} 4.0",
            f"Creative Commons {name} 4.0 International License",
        )
    ),
)

# Include MIT-0 and LGPL-2.0 so they aren't misclassified as MIT and LGPL-2.1.
_SPDX_IDENTIFIERS = sorted(
    {name for name, _ in _NOTICES if not name.startswith("LicenseRef")}
    | {"MIT-0", "LGPL-2.0"}
)

# (license identifier, notice text) pairs.
TEMPLATES = (
    *_NOTICES,
    *_NOTICE_FRAGMENTS,
    *(
        (name, f"{label}: {name}")
        for name in _SPDX_IDENTIFIERS
        for label in ("SPDX-License-Identifier", "License")
    ),
)
