"""Training data for licence detection: standard notice templates and hard negatives."""

# Standard notices and distinctive sentences from the licence text, keyed by licence family.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction.",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Distributed under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
    ),
    "GPL": (
        "Licensed under the GNU General Public License, version 3.",
        "Released under the GNU GPL.",
        "SPDX-License-Identifier: GPL-2.0",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation.",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        "Released under the GNU LGPL.",
        "SPDX-License-Identifier: LGPL-2.1",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation.",
    ),
    "AGPL": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "Released under the GNU AGPL.",
        "SPDX-License-Identifier: AGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation.",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
        "License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
        "International License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 "
        "International License.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "Dedicated to the public domain under CC0 1.0 Universal.",
        "SPDX-License-Identifier: CC0-1.0",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
    ),
}

# Synthetic sentences that share vocabulary with the templates but grant none of these licences.
HARD_NEGATIVES = (
    "You need a valid license to drive in this country.",
    "The restaurant is licensed to sell wine until midnight.",
    "Only a licensed engineer may carry out this work.",
    "The prisoner was released under the terms of the treaty.",
    "The report was released into the public record last year.",
    "Version 2.0 of the program was released in March.",
    "Version 3 of this software is distributed as a binary file.",
    "The museum is open to the general public free of charge.",
    "They studied at MIT and published the project there.",
    "The Apache server writes its documentation files to this folder.",
    "The Mozilla Foundation published a report on free software.",
    "A gnu is a large antelope, and the lesser kudu a smaller one.",
    "All seats are reserved for members of the library.",
    "Human rights belong to all, without restriction.",
    "The House of Commons debated creative work and its attribution.",
    "The engine has 4.0 litres, or 4000 cc.",
    "Permission to land was granted at the international airport.",
    "Parking is strictly prohibited, subject to the following conditions.",
    "This domain is available to any person who asks for it.",
    "You can obtain a copy of the source code at the front desk.",
    "Licensed under the Example Community License, Version 1.1.",
    "Released under the Harbour Research License.",
    "This work is licensed under the terms of a separate agreement.",
    "SPDX-License-Identifier: Zlib",
)

# Common words that do not indicate a licence on their own.
STOP_WORDS = (
    "a all and any are as at be by can in into is it may no of or that the this to with you"
).split()
