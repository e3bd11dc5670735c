"""Short notices by which texts state their licence, by licence family."""

NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU General Public License along with this program. If not, see https://www.gnu.org/licenses/",
        "Released under the GNU GPL version 2 or later."],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation."],
    "AGPL": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation."],
    "BSD": [
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/"],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC0": [
        "Released under CC0 1.0 Universal.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
    "proprietary": [
        "All rights reserved. No part of this publication may be reproduced, distributed, or transmitted in any form or by any means without the prior written permission of the publisher.",
        "This software is proprietary and confidential. Unauthorized copying of this file, via any medium, is strictly prohibited."],
}

# The words by which short statements name a licence, and the licence's family. The longest name counts. Licences
# that only share the beginning of their name with a family have no family (None).
NAMES = {
    "mit": "MIT", "expat": "MIT", "apache": "Apache-2.0",
    "gpl": "GPL", "general public license": "GPL", "lgpl": "LGPL", "lesser general public license": "LGPL",
    "library general public license": "LGPL", "lesser gpl": "LGPL", "agpl": "AGPL", "affero general public license": "AGPL", "affero gpl": "AGPL",
    "bsd": "BSD", "mpl": "MPL-2.0", "mozilla public license": "MPL-2.0", "isc": "ISC", "unlicense": "Unlicense",
    "cc by": "CC-BY", "creative commons attribution": "CC-BY",
    "cc by sa": "CC-BY-SA", "creative commons attribution sharealike": "CC-BY-SA", "creative commons attribution share alike": "CC-BY-SA",
    "cc by nc": "CC-BY-NC", "creative commons attribution noncommercial": "CC-BY-NC", "creative commons attribution non commercial": "CC-BY-NC",
    "cc by nd": None, "cc by nc sa": None, "cc by nc nd": None, "creative commons attribution noderivatives": None,
    "creative commons attribution noderivs": None, "creative commons attribution no derivatives": None,
    **{f"creative commons attribution {nc} {more}": None for nc in ("noncommercial", "non commercial")
       for more in ("sharealike", "share alike", "noderivatives", "noderivs", "no derivatives")},
    "cc0": "CC0", "creative commons zero": "CC0", "proprietary": "proprietary"}

# Short statements, completed by each name: titles, labels and grants.
FORMS = ["{} license", "the {} license", "SPDX-License-Identifier: {}", "License: {}", "Licensed under {}", "Licensed under the {} license",
         "Released under the {} license", "Distributed under the terms of the {} license", "Available under the {} license", "{} licensed"]

# Sentences that talk about licences without granting one.
MENTIONS = [
    "The driver was asked to show a valid license and the papers of the car.",
    "The restaurant lost its license to sell wine after the inspection.",
    "You should read the license before you install the software.",
    "The company sold a license for its patents to a competitor.",
    "Copyright law protects the author of a work for many years.",
    "The general public was invited to the free concert in the park.",
    "A new version of the program is distributed to all users this week.",
    "Permission to film in the library was granted by the mayor.",
    "The court said that the warranty covers the parts of this machine.",
    "All conditions of the agreement were met by both parties.",
    "Students of the technical school use the source code in class.",
    "Which license is right for my project, and how do I apply it?",
]
