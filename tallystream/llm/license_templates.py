"""Templates of public licences: notices, standard headers and whole texts.

Each label has one template a line. See ``licenses`` for the markup. Labels that
end in ``-text`` stand for the whole wording of a licence; whole texts that are
longer than a page are in the folder ``license_texts``.
"""

from __future__ import annotations

import pkgutil

_UNDER = "<<licensed|released|distributed|available|published|provided|licenses this file to you>> under"
_LONG_TEXTS = ("apache-2.0", "gpl-2.0", "gpl-3.0", "lgpl-2.1", "lgpl-3.0", "mpl-2.0", "cc0-1.0")

_APACHE = f"""{_UNDER} the apache license [[version]] 2 0
 [[the license you may not use this file except in compliance with the license you may obtain a copy of the license at]]
 <<|http|https>> [[www apache org licenses license 2 0]]
 [[unless required by applicable law or agreed to in writing software distributed under the license is distributed on an
 as is basis without warranties or conditions of any kind either express or implied see the license for the specific
 language governing permissions and limitations under the license]]"""

_MIT = """permission is hereby granted free of charge to any person obtaining a copy of this software and associated
 documentation files {{2}} to deal in the software without restriction including without limitation the rights to use copy
 modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is
 furnished to do so subject to the following conditions the above copyright notice and this permission notice
 [[including the next paragraph]] shall be included in all copies or substantial portions of the software
 the software is provided as is without warranty of any kind express or implied including but not limited to the warranties
 of merchantability fitness for a particular purpose and noninfringement in no event shall {{12}} be liable for any claim
 damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the
 software or the use or other dealings in the software"""

_BSD_START = """redistribution and use in source and binary forms with or without modification are permitted provided that the
 following conditions are met <<|1|a>> redistributions of source code must retain the above copyright notice this list of
 conditions and the following disclaimer <<|2|b>> redistributions in binary form must reproduce the above copyright notice
 this list of conditions and the following disclaimer in the documentation and or other materials provided with the
 distribution"""
_BSD_NAMES = """ <<|3|4|c|d>> neither the name of {{12}} nor the names of <<its|their|the>> contributors may be used to endorse or
 promote products derived from this software without specific prior written permission"""
_BSD_END = """ this software is provided by {{12}} as is and any express or implied warranties including but not limited to the
 implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {{12}} be liable
 for any direct indirect incidental special exemplary or consequential damages including but not limited to procurement of
 substitute goods or services loss of use data or profits or business interruption however caused and on any theory of
 liability whether in contract strict liability or tort including negligence or otherwise arising in any way out of the use
 of this software even if advised of the possibility of such damage"""


def _gnu(name: str, version: str) -> str:
    """Notices, and the header for source files, of a GNU licence."""
    number = f"<<{version}|version {version}|v{version}>>"
    free = "[[this program is]] [[this library is]] free software you can redistribute it and or modify it under the terms of"
    rest = (
        " [[of the license]] [[or at your option any later version]]"
        " <<|this program is|this library is>> [[distributed in the hope that it will be useful but without any warranty"
        " without even the implied warranty of merchantability or fitness for a particular purpose]]"
        f" [[see the gnu {name} for more details]]"
    )
    return "\n".join((
        f"{_UNDER} [[the terms of]] the gnu {name} {number}",
        f"{free} the gnu {name} as published by the free software foundation [[either]] version {version}{rest}",
        f"{free} version {version} of the gnu {name} as published by the free software foundation",
    ))


def _creative_commons() -> dict[str, str]:
    parts = {"nc": "<<noncommercial|non commercial>>", "sa": "<<sharealike|share alike>>",
             "nd": "<<noderivatives|noderivs|no derivatives|no derivs|no derivative works>>"}
    found = {}
    for code in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd"):
        name = " ".join(["creative commons attribution", *(parts[p] for p in code.split("-")[1:])])
        short = code.replace("-", " ")
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            found[f"cc-{code}-{version}"] = "\n".join((
                f"{_UNDER} <<|a|the>> [[{'creative commons attribution' + ' noncommercial' * (code == 'by-nc')}]] cc {short} {version}",
                f"{_UNDER} <<|a|the>> {name} [[license]] [[version]] {version} <<|international|unported|generic>> [[license]]",
                f"creativecommons org licenses {short} {version}",
            ))
    return found


def _one_line(text: str) -> str:
    return " ".join(text.split())


TEMPLATES = {
    "apache-2.0": _one_line(_APACHE),
    "gpl-2.0": _gnu("general public license", "2"),
    "gpl-3.0": _gnu("general public license", "3"),
    "lgpl-2.0": _gnu("library general public license", "2"),
    "lgpl-2.1": _gnu("lesser general public license", "2.1"),
    "lgpl-3.0": _gnu("lesser general public license", "3"),
    "agpl-3.0": _gnu("affero general public license", "3"),
    "mpl-1.1": "the contents of this file are subject to the mozilla public license version 1.1\n"
    f"{_UNDER} [[the terms of]] the mozilla public license <<|version|v>> 1.1",
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license <<v|version>> 2.0"
    " [[if a copy of the mpl was not distributed with this file you can obtain one at]] <<|http|https>> [[mozilla org mpl 2 0]]\n"
    f"{_UNDER} [[the terms of]] the mozilla public license <<|version|v>> 2.0",
    "bsd-notice": "<<licensed under|released under|distributed under|available under|published under|provided under>> <<|a|the>>"
    " [[terms of the]] <<|2 clause|3 clause|new|modified|simplified|revised>> bsd <<|2 clause|3 clause|style>> license",
    "bsd-2-clause-text": _one_line(_BSD_START + _BSD_END),
    "bsd-3-clause-text": _one_line(_BSD_START + _BSD_NAMES + _BSD_END),
    "mit-notice": "{{1}} under the [[terms of the]] mit license",
    "mit-text": _one_line(_MIT),
    **_creative_commons(),
    **{f"{name}-text": _one_line(pkgutil.get_data(__package__, f"license_texts/{name}.txt").decode()) for name in _LONG_TEXTS},
}
