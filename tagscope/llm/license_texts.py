"""Wordings that grant a licence: short notices and common full texts."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} License as
published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""

_LGPL = _GPL.replace("This program", "This library")

_CC0 = """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to
this software to the public domain worldwide. This software is distributed without any warranty."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

_BOOST = """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and
transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is
furnished to do so"""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for any
purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
restrictions"""

_EPL = "This program and the accompanying materials are made available under the terms of the Eclipse Public License {}"

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

#: Licence identifiers and their wordings, each of five words at least.
LICENSE_TEXTS = {
    "AGPL-3.0": [
        _GPL.format("Affero General Public", 3),
        "GNU Affero General Public License Version 3, 19 November 2007",
        "licensed under the GNU Affero General Public License, version 3.",
    ],
    "Apache-2.0": [
        _APACHE,
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache License, Version 2.0.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ],
    "BSD": [_BSD, "Licensed under the BSD License.", "Released under the BSD License."],
    "BSL-1.0": [_BOOST, "Distributed under the Boost Software License, Version 1.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-ND-4.0": [
        "Licensed under CC BY-NC-ND 4.0.",
        "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ],
    "CC-BY-NC-SA-4.0": [
        "Licensed under CC BY-NC-SA 4.0.",
        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "Licensed under CC BY-ND 4.0.",
        "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-SA-3.0": [
        "Licensed under CC BY-SA 3.0.",
        "licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": [
        _CC0,
        "has waived all copyright and related or neighboring rights to",
        "Licensed under CC0 1.0 Universal.",
        "Released under CC0 1.0 Universal.",
    ],
    "EPL-1.0": [_EPL.format("v1.0")],
    "EPL-2.0": [_EPL.format("2.0"), _EPL.format("v2.0")],
    "GPL-2.0": [
        _GPL.format("General Public", 2),
        "GNU General Public License Version 2, June 1991",
        "licensed under the GNU General Public License, version 2.",
    ],
    "GPL-3.0": [
        _GPL.format("General Public", 3),
        "GNU General Public License Version 3, 29 June 2007",
        "licensed under the GNU General Public License, version 3.",
    ],
    "ISC": [_ISC],
    "LGPL-2.1": [
        _LGPL.format("Lesser General Public", 2.1),
        _GPL.format("Lesser General Public", 2.1),
        "GNU Lesser General Public License Version 2.1, February 1999",
        "licensed under the GNU Lesser General Public License, version 2.1.",
    ],
    "LGPL-3.0": [
        _LGPL.format("Lesser General Public", 3),
        _GPL.format("Lesser General Public", 3),
        "GNU Lesser General Public License Version 3, 29 June 2007",
        "licensed under the GNU Lesser General Public License, version 3.",
    ],
    "MIT": [_MIT, "Licensed under the MIT License.", "Released under the MIT License."],
    "MPL-2.0": [_MPL, "Licensed under the Mozilla Public License, version 2.0."],
    "Unlicense": [_UNLICENSE, "Released into the public domain under the Unlicense."],
    "Zlib": [_ZLIB, "Licensed under the zlib License."],
}
