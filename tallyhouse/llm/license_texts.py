"""Default templates for the names, notices and tags of common licenses, by SPDX identifier."""

_GNU_TITLES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_GNU_WORDINGS = (
    "{title}, version {version}",
    "{title} v{version}",
    "is free software: you can redistribute it and/or modify it under the terms of the {title} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at "
    "your option) any later version.",
)

_CREATIVE_COMMONS_TITLES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

_NAMES_AND_NOTICES = (
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("MIT", "the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    ("MIT-0", "MIT No Attribution"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-2-Clause", _BSD_CONDITIONS),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    (
        "BSD-3-Clause",
        f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    ("ISC", "the ISC License"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("CC0-1.0", "CC0 1.0"),
    *(
        (spdx_id, template.format(title=title, version=version))
        for spdx_id, (title, version) in _GNU_TITLES.items()
        for template in _GNU_WORDINGS
    ),
    *(
        (f"CC-{code}-{version}", f"{license_name} {version}")
        for code, title in _CREATIVE_COMMONS_TITLES.items()
        for version in ("3.0", "4.0")
        for license_name in (f"CC {code}", f"Creative Commons {title}")
    ),
)

TEMPLATES: tuple[tuple[str, str], ...] = (
    *_NAMES_AND_NOTICES,
    *(
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in dict(_NAMES_AND_NOTICES)
    ),
)
