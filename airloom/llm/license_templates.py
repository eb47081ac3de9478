"""Wording of common licences, as templates for :mod:`airloom.llm.license_scan`.

Names are the licences' usual short identifiers in lower case; what follows a blank in a
name tells several wordings of one licence apart. The markup is explained in that module.
"""

from __future__ import annotations

#: The bare names of the three most frequent licences.
PHRASES = {
    "mit": "MIT License",
    "apache": "Apache License",
    "gpl": "General Public License",
}

_COPYRIGHT = '<<beginOptional>>Copyright <<var;name="holders";words="1-40">><<endOptional>>'

#: The closing disclaimer that both BSD licences share.
_BSD_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY <<var;name="holder";words="1-12">> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL <<var;name="holder";words="1-12">> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
<<beginOptional>>1.<<endOptional>> Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer.
<<beginOptional>>2.<<endOptional>> Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: Whole licence texts and the notices by which a work is put under a licence.
TEXTS = {
    "mit": f"""
<<beginOptional>><<beginOptional>>The<<endOptional>> MIT License <<beginOptional>>(MIT)<<endOptional>><<endOptional>>
{_COPYRIGHT}
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>>
shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
<<var;name="holder";words="1-12">> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE.""",
    "isc": f"""
<<beginOptional>>ISC License<<endOptional>> {_COPYRIGHT}
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND <<var;name="holder";words="1-12">> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
<<var;name="holder";words="1-12">> BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS
ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "bsd-2-clause": _BSD_CONDITIONS + _BSD_WARRANTY,
    "bsd-3-clause": f"""{_BSD_CONDITIONS}
<<beginOptional>>3.<<endOptional>> Neither the name of <<var;name="holder";words="1-12">> nor the names of its
contributors may be used to endorse or promote products derived from this software without specific prior written
permission.{_BSD_WARRANTY}""",
    "zlib": """
This software is provided "as-is", without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
it and redistribute it freely, subject to the following restrictions:""",
    "unlicense": """
This is free and unencumbered software released into the public domain.
<<beginOptional>>Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means.<<endOptional>>""",
    "mpl-2.0": """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. <<beginOptional>>If a copy of the
MPL was not distributed with this file, You can obtain one at
<<var;name="address";words="1-8">>.<<endOptional>>""",
    "apache-2.0": """
Licensed under the Apache License, Version 2.0 <<beginOptional>>(the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at <<var;name="address";words="1-10">>
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.<<endOptional>>""",
    "gpl-2.0-or-later": """
This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later
version.""",
    "gpl-3.0-or-later": """
is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
option) any later version.""",
    **{
        f"gpl-{version}.0": f"""
licensed under <<beginOptional>>the terms of<<endOptional>> the GNU General Public License <<beginOptional>>as published
by the Free Software Foundation<<endOptional>>, version {version}"""
        for version in (2, 3)
    },
    **{
        f"cc-{code.lower()}-{version}": f"""
licensed under <<beginOptional>>a<<endOptional>> <<beginOptional>>the<<endOptional>> CC {code} {version}"""
        for code in _CREATIVE_COMMONS
        for version in ("3.0", "4.0")
    },
    **{
        f"cc-{code.lower()}-{version} in full": f"""
licensed under <<beginOptional>>a<<endOptional>> <<beginOptional>>the<<endOptional>> Creative Commons {name} {version}"""
        for code, name in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
    },
}
