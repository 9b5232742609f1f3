"""Usual wordings of license notices, by SPDX identifier.

Short licenses are given by their own text as far as it tells them apart. Long ones are
given by the notices that refer to them and by their title, which also opens their full text.
"""

from __future__ import annotations

from itertools import product

#: Names in "Released under the ... License" and titles, by identifier.
NAMES = [
    ("MIT", "MIT"),
    ("ISC", "ISC"),
    ("Apache-2.0", "Apache 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause"),
    ("BSD-2-Clause", "Simplified BSD"),
    ("BSD-3-Clause", "BSD 3-Clause"),
    ("BSD-3-Clause", "New BSD"),
    ("BSL-1.0", "Boost Software"),
    ("Zlib", "zlib"),
]
#: The GNU family: identifier, name, abbreviation and version.
GNU = [
    ("GPL-2.0", "General", "GPL", "2"),
    ("GPL-3.0", "General", "GPL", "3"),
    ("LGPL-2.0", "Library General", "LGPL", "2"),
    ("LGPL-2.1", "Lesser General", "LGPL", "2.1"),
    ("LGPL-3.0", "Lesser General", "LGPL", "3"),
    ("AGPL-3.0", "Affero General", "AGPL", "3"),
]
CREATIVE_COMMONS = [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-SA", "Attribution-Share Alike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC", "Attribution-Non-Commercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-ND", "Attribution-NoDerivs"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-SA", "Attribution-Non-Commercial-Share Alike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivs"),
]
CREATIVE_COMMONS_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]

MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
    '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"
)
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
    "are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    # Other licenses share this sentence, so the address that names the license belongs to it.
    (
        "Apache-2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("ECL-2.0", "Licensed under the Educational Community License, Version 2.0"),
    ("MIT OR Apache-2.0", "licensed under MIT or Apache 2.0"),
    ("MIT OR Apache-2.0", "licensed under Apache 2.0 or MIT"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-1.1", "Licensed under the Apache Software License, Version 1.1"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", f"{MIT_GRANT}, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies"),
    ("MIT-0", f'{MIT_GRANT}. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED'),
    ("ISC", f"{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", f'{ISC_GRANT}. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES'),
    # The first sentence alone opens every BSD license; the one with three clauses is the usual one.
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-2-Clause", f'{BSD_CONDITIONS} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"'),
    (
        "BSD-3-Clause",
        f"{BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"),
]
for license_id, name in NAMES:
    NOTICES += [(license_id, f"Released under the {name} License"), (license_id, f"License: {name}")]
for license_id, version in (("MPL-1.1", "1.1"), ("MPL-2.0", "2.0")):
    NOTICES += [(license_id, f"Licensed under the Mozilla Public License {version}"), (license_id, f"Mozilla Public License Version {version}")]
for license_id, name, short, version in GNU:
    NOTICES += [
        (license_id, f"This work is licensed under the GNU {name} Public License, version {version}"),
        (license_id, f"under the terms of the GNU {name} Public License as published by the Free Software Foundation, either version {version}"),
        (license_id, f"GNU {name} Public License Version {version}"),
        (license_id, f"GNU {name} Public License v{version}"),
        (license_id, f"Licensed under the {short} version {version}"),
        (license_id, f"Licensed under the {short} v{version}"),
        (license_id, f"Licensed under the {short}v{version}"),
    ]
for (short, name), version in product(CREATIVE_COMMONS, CREATIVE_COMMONS_VERSIONS):
    license_id = f"CC-{short}-{version}"
    NOTICES += [
        (license_id, f"This work is licensed under a Creative Commons {name} {version} International License"),
        (license_id, f"Creative Commons {name} {version}"),
        (license_id, f"Licensed under CC {short} {version}"),
    ]
NOTICES = list(dict.fromkeys(NOTICES))
NOTICES += [(license_id, f"SPDX-License-Identifier: {license_id}") for license_id in dict.fromkeys(n[0] for n in NOTICES) if " " not in license_id]
