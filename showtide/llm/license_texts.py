"""Text templates for common public licenses and notices, named by SPDX identifier where one exists.

Licenses in the same family are so similar that a text can match several, so only the best matches are kept.
"""

from typing import NamedTuple


class Template(NamedTuple):
    license: str
    family: str
    text: str


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. Unless required by applicable law or agreed to in writing, software distributed under the
License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at"""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

_GNU_NOTICES = (
    "GNU {title} Public License, version {version}",
    """is free software: you can redistribute it and/or modify it under the terms of the GNU {title} Public License as
    published by the Free Software Foundation, either version {version} of the License""",
)
_GNU_LICENSES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = (
    Template("All-Rights-Reserved", "reserved", "All rights reserved"),
    Template("MIT", "MIT", "under the MIT License"),
    Template("MIT", "MIT", _MIT),
    Template("Apache-2.0", "Apache", "Apache License, Version 2.0"),
    Template("Apache-2.0", "Apache", _APACHE),
    Template("BSD-2-Clause", "BSD", _BSD),
    Template("BSD-3-Clause", "BSD", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    Template("ISC", "ISC", _ISC),
    Template("MPL-2.0", "MPL", _MOZILLA),
    Template("Unlicense", "Unlicense", _UNLICENSE),
    Template("CC0-1.0", "CC0", "CC0 1.0 Universal"),
    *(
        Template(name, "GNU", notice.format(title=title, version=version))
        for name, (title, version) in _GNU_LICENSES.items()
        for notice in _GNU_NOTICES
    ),
    *(
        Template(f"CC-{terms}-{version}", "CC", f"{wording} {version}")
        for terms, title in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
        for wording in (f"CC {terms}", f"Creative Commons {title}")
    ),
)
