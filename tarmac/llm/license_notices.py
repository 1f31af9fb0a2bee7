"""Wordings by which texts declare common public licences: SPDX identifier and notice.

A short licence is given by the wording that all its copies share, a long one by its title and first
sentences. Where one wording is part of another, as with the BSD and GNU licences, both are listed.
"""

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution."""
BSD_ADVERTISING = """All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the organization."""
BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""
GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation, either version {} of the License, or (at your option)
any later version."""
GPL_ONLY = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
Public License version {} as published by the Free Software Foundation."""
GPL_SHORT = "This work is licensed under the GNU General Public License, version {}."
MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""
MPL_TEXT = """Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal entity
that creates, contributes to the creation of, or owns Covered Software."""
MPL_1 = """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not
use this file except in compliance with the License. You may obtain a copy of the License at
http://www.mozilla.org/MPL/"""
GFDL = """Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free
Documentation License, Version {} or any later version published by the Free Software Foundation"""
ARTISTIC = """The intent of this document is to state the conditions under which a Package may be copied, such that the
Copyright Holder maintains some semblance of artistic control over the development of the package"""
EPL = """This program and the accompanying materials are made available under the terms of the Eclipse Public License
v{0} which accompanies this distribution"""
EPL_TEXT = """Eclipse Public License - v {} The accompanying program is provided under the terms of this Eclipse Public
License ("Agreement"). Any use, reproduction or distribution of the program constitutes recipient's acceptance of this
Agreement."""
BOOST = """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software
and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute,
and transmit the Software, and to prepare derivative works of the Software"""
ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for
any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
restrictions"""
CC0 = """To the extent possible under law, the author has waived all copyright and related or neighboring rights to this
work."""
CC_TEXT = """Creative Commons {0} 4.0 International Public License By exercising the Licensed Rights (defined below), You
accept and agree to be bound by the terms and conditions of this Creative Commons {0} 4.0 International Public License"""
UNLICENSE = "This is free and unencumbered software released into the public domain."

#: Short and long names of the Creative Commons licences.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Licences of the GNU family: identifier, the word before "General Public License", version, and the date and
#: copyright years in the title of the full text.
GNU = [
    ("GPL-1.0", "", "1", "February 1989", "1989"),
    ("GPL-2.0", "", "2", "June 1991", "1989, 1991"),
    ("GPL-3.0", "", "3", "29 June 2007", "2007"),
    ("LGPL-2.0", "Library ", "2", "June 1991", "1991"),
    ("LGPL-2.1", "Lesser ", "2.1", "February 1999", "1991, 1999"),
    ("LGPL-3.0", "Lesser ", "3", "29 June 2007", "2007"),
    ("AGPL-3.0", "Affero ", "3", "19 November 2007", "2007"),
]

#: What may follow the identifier of a GNU licence in an SPDX line.
GNU_ENDINGS = ("", "-only", "-or-later")

WORDINGS = [
    ("MIT", MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "MIT License Copyright (c)"),
    ("ISC", ISC),
    ("BSD-2-Clause", BSD),
    ("BSD-3-Clause", f"{BSD} {BSD_ENDORSEMENT}"),
    ("BSD-4-Clause", f"{BSD} {BSD_ADVERTISING} {BSD_ENDORSEMENT}"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("Apache-2.0", APACHE),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ Terms and conditions for
use, reproduction, and distribution"""),
    *((name, wording.replace("GNU ", f"GNU {word}").format(version))
      for name, word, version, *_ in GNU for wording in (GPL, GPL_ONLY, GPL_SHORT)),
    *((name, f"GNU {word}General Public License Version {version}, {date} Copyright (C) {years} Free Software Foundation")
      for name, word, version, date, years in GNU),
    ("MPL-2.0", MPL),
    ("MPL-2.0", MPL_TEXT),
    ("MPL-1.1", MPL_1),
    ("MPL-1.1", """Mozilla Public License Version 1.1 1. Definitions. 1.0.1. "Commercial Use" means distribution or
otherwise making the Covered Code available to a third party."""),
    *((f"GFDL-{version}", wording) for version, date in (("1.2", "November 2002"), ("1.3", "3 November 2008"))
      for wording in (GFDL.format(version), f"GNU Free Documentation License Version {version}, {date}")),
    ("Artistic-1.0", ARTISTIC),
    *((f"EPL-{version}", wording.format(version)) for version in ("1.0", "2.0") for wording in (EPL, EPL_TEXT)),
    ("EPL-2.0", EPL.format("2.0").replace("v2.0 which accompanies this distribution", "2.0 which is available at")),
    ("BSL-1.0", BOOST),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Zlib", ZLIB),
    ("Unlicense", UNLICENSE),
    ("CC0-1.0", CC0),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    *((f"CC-{short}-4.0", wording) for short, long in CREATIVE_COMMONS.items() for wording in (
        f"Licensed under CC {short} 4.0.",
        f"This work is licensed under a Creative Commons {long} 4.0 International License.",
        CC_TEXT.format(long))),
    *((f"CC-{short}-3.0", wording) for short, long in CREATIVE_COMMONS.items() for wording in (
        f"Licensed under CC {short} 3.0.",
        f"This work is licensed under a Creative Commons {long.replace('Derivatives', 'Derivs')} 3.0 Unported License.",
        f"Creative Commons Legal Code {long.replace('Derivatives', 'Derivs')} 3.0 Unported")),
]

#: All wordings, and the line by which source files name each of these licences.
NOTICES = WORDINGS + [(name, f"SPDX-License-Identifier: {name}{ending}") for name in dict.fromkeys(name for name, _ in WORDINGS)
                      for ending in (GNU_ENDINGS if "GPL" in name or "GFDL" in name else ("",))]
