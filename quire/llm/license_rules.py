"""Signatures of licenses, in order: of two that match at one place, the earlier one counts.

A signature is a regular expression over lower-case words joined by single
spaces and starts with its keyword, a plain word.  Groups are sorted from sure
to vague; inside a group the more precise signature comes first.
"""

from __future__ import annotations

_LATER = "(?: of the license)? or(?: at your option)? any later(?: version)?"
_FSF = "(?: license)?(?: as published by the free software foundation)?(?: either)?"

#: ``(confidence, {label: signatures})``, the surest group first.
GROUPS = (
    # Identifiers meant for machines, and addresses of license texts.
    (1.0, {
        "agpl-3.0-or-later": ["spdx license identifier agpl 3 0 or later"],
        "agpl-3.0": ["spdx license identifier agpl 3 0(?: only)?", "gnu org licenses agpl(?: 3 0)?"],
        "lgpl-2.1-or-later": ["spdx license identifier lgpl 2 1 or later"],
        "lgpl-2.1": ["spdx license identifier lgpl 2 1(?: only)?", "gnu org licenses old licenses lgpl 2 1"],
        "lgpl-3.0-or-later": ["spdx license identifier lgpl 3 0 or later"],
        "lgpl-3.0": ["spdx license identifier lgpl 3 0(?: only)?", "gnu org licenses lgpl(?: 3 0)?"],
        "gpl-2.0-or-later": ["spdx license identifier gpl 2 0 or later"],
        "gpl-2.0": ["spdx license identifier gpl 2 0(?: only)?", "gnu org licenses (?:old licenses )?gpl 2 0"],
        "gpl-3.0-or-later": ["spdx license identifier gpl 3 0 or later"],
        "gpl-3.0": ["spdx license identifier gpl 3 0(?: only)?", "gnu org licenses gpl(?: 3 0)?"],
        "gfdl-1.3": ["spdx license identifier gfdl 1 3(?: only| or later)?", "gnu org licenses fdl(?: 1 3)?"],
        "apache-2.0": ["spdx license identifier apache 2 0", "apache org licenses license 2 0", "opensource org licenses? apache 2 0"],
        "apache-1.1": ["spdx license identifier apache 1 1", "apache org licenses license 1 1"],
        "mit-0": ["spdx license identifier mit 0"],
        "mit": ["spdx license identifier mit", "opensource org licenses? mit"],
        "bsd-2-clause": ["spdx license identifier bsd 2 clause", "opensource org licenses? bsd 2 clause"],
        "bsd-3-clause": ["spdx license identifier bsd 3 clause", "opensource org licenses? bsd 3 clause"],
        "bsd-4-clause": ["spdx license identifier bsd 4 clause"],
        "0bsd": ["spdx license identifier 0bsd", "opensource org licenses? 0bsd"],
        "isc": ["spdx license identifier isc", "opensource org licenses? isc"],
        "mpl-1.1": ["spdx license identifier mpl 1 1", "mozilla org mpl 1 1"],
        "mpl-2.0": ["spdx license identifier mpl 2 0", "mozilla org (?:en us )?mpl 2 0", "opensource org licenses? mpl 2 0"],
        "epl-1.0": ["spdx license identifier epl 1 0", "eclipse org legal epl v10(?: html)?"],
        "epl-2.0": ["spdx license identifier epl 2 0", "eclipse org legal epl (?:2 0|v20)"],
        "cddl-1.0": ["spdx license identifier cddl 1 0", "opensource org licenses? cddl(?:1 php| 1 0)?"],
        "bsl-1.0": ["spdx license identifier bsl 1 0", "boost org license 1 0 txt"],
        "zlib": ["spdx license identifier zlib", "opensource org licenses? zlib"],
        "unlicense": ["spdx license identifier unlicense", "unlicense org"],
        "wtfpl": ["spdx license identifier wtfpl", "wtfpl net"],
        "artistic-2.0": ["spdx license identifier artistic 2 0", "opensource org licenses? artistic(?: license)? 2 0"],
        "eupl-1.2": ["spdx license identifier eupl 1 2"],
        "ofl-1.1": ["spdx license identifier ofl 1 1", "scripts sil org ofl"],
        "postgresql": ["spdx license identifier postgresql", "opensource org licenses? postgresql"],
        "ncsa": ["spdx license identifier ncsa", "opensource org licenses? ncsa"],
        "python-2.0": ["spdx license identifier (?:python|psf) 2 0", "docs python org 3 license html"],
        "busl-1.1": ["spdx license identifier busl 1 1", "mariadb com bsl11"],
        "sspl-1.0": ["spdx license identifier sspl 1 0", "mongodb com licensing server side public license"],
        "cc0-1.0": ["spdx license identifier cc0 1 0", "creativecommons org publicdomain zero 1 0"],
        "public-domain": ["creativecommons org publicdomain mark 1 0"],
        "cc-by-nc-nd-4.0": ["creativecommons org licenses by nc nd 4 0", "spdx license identifier cc by nc nd 4 0"],
        "cc-by-nc-nd-3.0": ["creativecommons org licenses by nc nd 3 0", "spdx license identifier cc by nc nd 3 0"],
        "cc-by-nc-sa-4.0": ["creativecommons org licenses by nc sa 4 0", "spdx license identifier cc by nc sa 4 0"],
        "cc-by-nc-sa-3.0": ["creativecommons org licenses by nc sa 3 0", "spdx license identifier cc by nc sa 3 0"],
        "cc-by-nc-4.0": ["creativecommons org licenses by nc 4 0", "spdx license identifier cc by nc 4 0"],
        "cc-by-nc-3.0": ["creativecommons org licenses by nc 3 0", "spdx license identifier cc by nc 3 0"],
        "cc-by-nd-4.0": ["creativecommons org licenses by nd 4 0", "spdx license identifier cc by nd 4 0"],
        "cc-by-sa-4.0": ["creativecommons org licenses by sa 4 0", "spdx license identifier cc by sa 4 0"],
        "cc-by-sa-3.0": ["creativecommons org licenses by sa 3 0", "spdx license identifier cc by sa 3 0"],
        "cc-by-4.0": ["creativecommons org licenses by 4 0", "spdx license identifier cc by 4 0"],
        "cc-by-3.0": ["creativecommons org licenses by 3 0", "spdx license identifier cc by 3 0"],
        "odbl-1.0": ["spdx license identifier odbl 1 0", "opendatacommons org licenses odbl(?: 1 0)?"],
        "odc-by-1.0": ["spdx license identifier odc by 1 0", "opendatacommons org licenses by(?: 1 0)?"],
        "pddl-1.0": ["spdx license identifier pddl 1 0", "opendatacommons org licenses pddl(?: 1 0)?"],
    }),
    # Sentences that only stand in the texts of licenses and in the notices they prescribe.
    (0.95, {
        "mit": ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
                "permission notice shall be included in all copies or substantial portions of the software"],
        "isc": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that"],
        "0bsd": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"],
        "hpnd": ["permission to use copy modify and distribute this software and its documentation for any purpose(?: and without fee)? is hereby granted"],
        "bsl-1.0": ["permission is hereby granted free of charge to any person or organization obtaining a copy of the software"],
        "ofl-1.1": ["permission is hereby granted free of charge to any person obtaining a copy of the font software"],
        "bsd-4-clause": ["advertising materials mentioning features or use of this software must display the following acknowledge?ment"],
        "bsd-3-clause": ["neither the names? of .{1,120}? may be used to endorse or promote products derived from this software"],
        "bsd": ["redistribution and use in source and binary forms with or without modification are permitted(?: provided that the following conditions are met)?",
                "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
                "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer"],
        "zlib": ["altered source versions must be plainly marked as such and must not be misrepresented as being the original software"],
        "unlicense": ["unencumbered software released into the public domain"],
        "apache-2.0": ["licensed under the apache license version 2 0(?: the license)?(?: you may not use this file except in compliance with the license)?"],
        "mpl-2.0": ["subject to the terms of the mozilla public license v(?:ersion)? ?2 0"],
        "epl-2.0": ["accompanying materials are made available under the terms of the eclipse public license (?:v|version )?2 0"],
        "epl-1.0": ["accompanying materials are made available under the terms of the eclipse public license (?:v|version )?1 0"],
        "gpl-3.0-or-later": ["redistribute it and or modify it under the terms of the gnu general public license as published by the free software"
                             " foundation either version 3" + _LATER],
        "gpl-2.0-or-later": ["redistribute it and or modify it under the terms of the gnu general public license as published by the free software"
                             " foundation either version 2" + _LATER],
        "lgpl": ["redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license"],
        "agpl": ["redistribute it and or modify it under the terms of the gnu affero general public license"],
        "gfdl": ["permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"],
    }),
    # Names of licenses with a version.
    (0.8, {
        "agpl-3.0-or-later": ["gnu affero general public" + _FSF + " v(?:ersion)? ?3(?: 0)?" + _LATER, "agpl ?v?3(?: 0)? or later", "agplv3 or later"],
        "agpl-3.0": ["gnu affero general public" + _FSF + " v(?:ersion)? ?3(?: 0)?", "agpl v?3(?: 0)?(?: only)?", "agplv3"],
        "lgpl-3.0-or-later": ["gnu lesser general public" + _FSF + " v(?:ersion)? ?3(?: 0)?" + _LATER, "lgpl v?3(?: 0)? or later", "lgplv3 or later"],
        "lgpl-3.0": ["gnu lesser general public" + _FSF + " v(?:ersion)? ?3(?: 0)?", "lgpl v?3(?: 0)?(?: only)?", "lgplv3"],
        "lgpl-2.1-or-later": ["gnu lesser general public" + _FSF + " v(?:ersion)? ?2 1" + _LATER, "lgpl v?2 1 or later", "lgplv2 1 or later"],
        "lgpl-2.1": ["gnu lesser general public" + _FSF + " v(?:ersion)? ?2 1", "lgpl v?2 1(?: only)?", "lgplv2 1"],
        "lgpl-2.0": ["gnu library general public" + _FSF + " v(?:ersion)? ?2(?: 0)?", "lgpl v?2(?: 0)?(?: only)?", "lgplv2"],
        "gpl-3.0-or-later": ["gnu general public" + _FSF + " v(?:ersion)? ?3(?: 0)?" + _LATER, "gnu gpl v(?:ersion)? ?3(?: 0)?" + _LATER,
                             "gpl v?3(?: 0)? or later", "gplv3 or later"],
        "gpl-3.0": ["gnu general public" + _FSF + " v(?:ersion)? ?3(?: 0)?", "gnu gpl v(?:ersion)? ?3(?: 0)?", "gnu gplv3", "gpl v(?:ersion)? ?3(?: 0)?",
                    "gpl 3(?: 0)?(?: only)?", "gplv3"],
        "gpl-2.0-or-later": ["gnu general public" + _FSF + " v(?:ersion)? ?2(?: 0)?" + _LATER, "gnu gpl v(?:ersion)? ?2(?: 0)?" + _LATER,
                             "gpl v?2(?: 0)? or later", "gplv2 or later"],
        "gpl-2.0": ["gnu general public" + _FSF + " v(?:ersion)? ?2(?: 0)?", "gnu gpl v(?:ersion)? ?2(?: 0)?", "gnu gplv2", "gpl v(?:ersion)? ?2(?: 0)?",
                    "gpl 2(?: 0)?(?: only)?", "gplv2"],
        "gpl-1.0": ["gnu general public" + _FSF + " v(?:ersion)? ?1(?: 0)?", "gpl v?1 0"],
        "gfdl-1.3": ["gnu free documentation license v(?:ersion)? ?1 3", "gfdl 1 3"],
        "gfdl-1.2": ["gnu free documentation license v(?:ersion)? ?1 2", "gfdl 1 2"],
        "apache-2.0": ["apache(?: software)? licen[cs]e v(?:ersion)? ?2(?: 0)?", "apache(?: licen[cs]e)? 2 0(?: licen[cs]e)?", "apache 2 licen[cs]e"],
        "apache-1.1": ["apache(?: software)? licen[cs]e(?: v(?:ersion)?)? ?1 1"],
        "apache-1.0": ["apache(?: software)? licen[cs]e(?: v(?:ersion)?)? ?1 0"],
        "mit-0": ["mit no attribution(?: licen[cs]e)?", "mit 0 licen[cs]e"],
        "bsd-4-clause": ["bsd (?:4|four) clause(?: licen[cs]e)?", "original bsd licen[cs]e"],
        "bsd-3-clause": ["bsd (?:3|three) clause(?: licen[cs]e)?", "new bsd licen[cs]e", "modified bsd licen[cs]e"],
        "bsd-2-clause": ["bsd (?:2|two) clause(?: licen[cs]e)?", "simplified bsd licen[cs]e", "freebsd licen[cs]e"],
        "0bsd": ["bsd (?:0|zero) clause(?: licen[cs]e)?", "0bsd(?: licen[cs]e)?"],
        "mpl-2.0": ["mozilla public licen[cs]e(?: v(?:ersion)?)? ?2(?: 0)?", "mpl v?2 0"],
        "mpl-1.1": ["mozilla public licen[cs]e(?: v(?:ersion)?)? ?1 1", "mpl v?1 1"],
        "mpl-1.0": ["mozilla public licen[cs]e(?: v(?:ersion)?)? ?1 0"],
        "epl-2.0": ["eclipse public licen[cs]e(?: v(?:ersion)?)? ?2(?: 0)?", "epl v?2 0"],
        "epl-1.0": ["eclipse public licen[cs]e(?: v(?:ersion)?)? ?1(?: 0)?", "epl v?1 0"],
        "cddl-1.1": ["common development and distribution licen[cs]e(?: cddl)?(?: v(?:ersion)?)? ?1 1", "cddl v?1 1"],
        "cddl-1.0": ["common development and distribution licen[cs]e(?: cddl)?(?: v(?:ersion)?)? ?1 0", "cddl v?1 0"],
        "cpl-1.0": ["common public licen[cs]e(?: v(?:ersion)?)? ?1 0"],
        "bsl-1.0": ["boost software licen[cs]e(?: v(?:ersion)?)? ?1 0"],
        "artistic-2.0": ["artistic licen[cs]e(?: v(?:ersion)?)? ?2(?: 0)?"],
        "artistic-1.0": ["artistic licen[cs]e(?: v(?:ersion)?)? ?1(?: 0)?"],
        "eupl-1.2": ["european union public licen[cs]e(?: eupl)?(?: v(?:ersion)?)? ?1 2", "eupl v?1 2"],
        "eupl-1.1": ["european union public licen[cs]e(?: eupl)?(?: v(?:ersion)?)? ?1 1", "eupl v?1 1"],
        "ofl-1.1": ["sil open font licen[cs]e(?: v(?:ersion)?)? ?1 1", "ofl 1 1"],
        "busl-1.1": ["business source licen[cs]e(?: v(?:ersion)?)? ?1 1"],
        "python-2.0": ["python software foundation licen[cs]e(?: v(?:ersion)?)? ?2"],
        "cc0-1.0": ["cc0 1 0(?: universal)?", "creative commons zero v?1 0"],
        "cc-by-nc-nd-4.0": ["cc by nc nd 4 0", "creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: works)? 4 0"],
        "cc-by-nc-nd-3.0": ["cc by nc nd 3 0", "creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: works)? 3 0"],
        "cc-by-nc-sa-4.0": ["cc by nc sa 4 0", "creative commons attribution non ?commercial share ?alike 4 0"],
        "cc-by-nc-sa-3.0": ["cc by nc sa 3 0", "creative commons attribution non ?commercial share ?alike 3 0"],
        "cc-by-nc-4.0": ["cc by nc 4 0", "creative commons attribution non ?commercial 4 0"],
        "cc-by-nc-3.0": ["cc by nc 3 0", "creative commons attribution non ?commercial 3 0"],
        "cc-by-nd-4.0": ["cc by nd 4 0", "creative commons attribution no ?deriv(?:ative)?s(?: works)? 4 0"],
        "cc-by-sa-4.0": ["cc by sa 4 0", "creative commons attribution share ?alike 4 0"],
        "cc-by-sa-3.0": ["cc by sa 3 0", "creative commons attribution share ?alike 3 0"],
        "cc-by-4.0": ["cc by 4 0", "creative commons attribution 4 0"],
        "cc-by-3.0": ["cc by 3 0", "creative commons attribution 3 0"],
        "cc-by-2.0": ["cc by 2 0", "creative commons attribution 2 0"],
    }),
    # Bare names, and statements on rights that name no license.
    (0.6, {
        "agpl": ["gnu affero general public licen[cs]e", "gnu agpl", "affero general public licen[cs]e", "agpl licen[cs]ed?"],
        "lgpl": ["gnu (?:lesser|library) general public licen[cs]e", "gnu lgpl", "lesser general public licen[cs]e", "lgpl licen[cs]ed?"],
        "gfdl": ["gnu free documentation licen[cs]e", "gfdl"],
        "gpl": ["gnu general public licen[cs]e", "gnu gpl", "general public licen[cs]e", "gpl licen[cs]ed?", "gpl compatible"],
        "apache": ["apache(?: software)? licen[cs]e", "apache licen[cs]ed"],
        "mit": ["mit licen[cs]ed?", "mit style licen[cs]e", "mit x11 licen[cs]e", "expat licen[cs]e", "x11 licen[cs]e"],
        "bsd": ["bsd(?: style)? licen[cs]ed?"],
        "isc": ["isc licen[cs]e"],
        "mpl": ["mozilla public licen[cs]e"],
        "epl": ["eclipse public licen[cs]e"],
        "cddl": ["common development and distribution licen[cs]e", "cddl"],
        "bsl": ["boost(?: software)? licen[cs]e"],
        "zlib": ["zlib(?: libpng)? licen[cs]e"],
        "artistic": ["artistic licen[cs]e"],
        "eupl": ["european union public licen[cs]e", "eupl"],
        "ofl": ["sil open font licen[cs]e", "open font licen[cs]e"],
        "ncsa": ["university of illinois ncsa open source licen[cs]e", "ncsa open source licen[cs]e"],
        "postgresql": ["postgresql licen[cs]e"],
        "python": ["python software foundation licen[cs]e", "psf licen[cs]e"],
        "php": ["php licen[cs]e"],
        "ruby": ["ruby licen[cs]e"],
        "wtfpl": ["wtfpl"],
        "unlicense": ["unlicense"],
        "sspl": ["server side public licen[cs]e", "sspl"],
        "busl": ["business source licen[cs]e"],
        "elastic": ["elastic licen[cs]e"],
        "cc0": ["cc0", "creative commons zero"],
        "cc-by-nc-nd": ["cc by nc nd", "creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: works)?"],
        "cc-by-nc-sa": ["cc by nc sa", "creative commons attribution non ?commercial share ?alike"],
        "cc-by-nc": ["cc by nc", "creative commons attribution non ?commercial"],
        "cc-by-nd": ["cc by nd", "creative commons attribution no ?deriv(?:ative)?s(?: works)?"],
        "cc-by-sa": ["cc by sa", "creative commons attribution share ?alike"],
        "cc-by": ["cc by", "creative commons attribution"],
        "cc": ["creative commons licen[cs]e"],
        "odbl": ["open database licen[cs]e", "odbl"],
        "public-domain": ["public domain dedication", "dedicated to the public domain", "released into the public domain", "placed in the public domain"],
    }),
    (0.3, {
        "proprietary": ["rights reserved", "proprietary and confidential", "unauthorized copying of this (?:file|software)", "unauthorised copying of this (?:file|software)"],
    }),
)
