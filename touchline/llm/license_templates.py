"""Standard license texts and notices, by SPDX identifier."""

_GNU_HEADER_TEMPLATE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {name} as"
    " published by the Free Software Foundation, either version {version} of the License, or (at your option) any"
    " later version."
)

_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# License names as they appear in one-line notices, followed by the common phrasings of those notices.
_LICENSE_NAMES = [
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *(
        (spdx_id, f"the {name}, version {version}")
        for spdx_id, (name, version) in _GNU_LICENSES.items()
    ),
    *((f"CC-{code}-4.0", f"CC {code} 4.0") for code in _CREATIVE_COMMONS),
    *(
        (f"CC-{code}-4.0", f"a Creative Commons {name} 4.0 International License")
        for code, name in _CREATIVE_COMMONS.items()
    ),
]
_NOTICE_TEMPLATES = [
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "This work is licensed under {}.",
]

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
"""
_MIT_TERMS = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software. The Software is provided "as is", without warranty of any kind, express or implied, including
but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event
shall the authors or copyright holders be liable for any claim, damages or other liability, whether in an action of
contract, tort or otherwise, arising from, out of or in connection with the Software or the use or other dealings in
the Software.
"""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
"""

_APACHE_GRANT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""
_APACHE_TERMS = """http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"as is" basis, without warranties or conditions of any kind, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any theory
of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out
of the use of this software, even if advised of the possibility of such damage.
"""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

TEMPLATES: tuple[tuple[str, str], ...] = (
    *(
        (spdx_id, notice.format(name))
        for spdx_id, name in _LICENSE_NAMES
        for notice in _NOTICE_TEMPLATES
    ),
    *(
        (spdx_id, _GNU_HEADER_TEMPLATE.format(name=name, version=version))
        for spdx_id, (name, version) in _GNU_LICENSES.items()
    ),
    ("MIT", _MIT_GRANT),
    ("MIT", _MIT_GRANT + _MIT_TERMS),
    ("ISC", _ISC_GRANT),
    ("Apache-2.0", _APACHE_GRANT),
    ("Apache-2.0", _APACHE_GRANT + _APACHE_TERMS),
    ("BSD-2-Clause", _BSD_TWO_CLAUSES + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER),
    ("MPL-2.0", _MPL_HEADER),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)
