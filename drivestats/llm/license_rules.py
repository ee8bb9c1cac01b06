"""The signature table of the license scan.

Patterns are matched against the words of a text in lower case, parted by
single spaces, so "Apache-2.0" reads "apache 2 0".
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Rule(NamedTuple):
    """``pattern`` names the license ``label``.

    Every match holds all of ``words``, which lets most rules be skipped.
    ``sure`` is how far a match can be trusted.  ``always`` keeps the
    label even where a more telling match covers this one.
    """

    label: str
    words: tuple[str, ...]
    pattern: str
    sure: float
    always: bool = False


#: label; words that the name always holds; name; address of the text, if any.  "~" stands for an optional "version" or "v".
NAMED = """
apache-1.1; apache; apache (?:software )?license ~1 1; apache org licenses license 1 1
apache-2.0; apache; apache (?:software )?license ~2(?: 0)?; apache org licenses license 2 0
mit; mit license; (?:the )?mit license; opensource org licenses? mit
mit-0; mit 0; mit (?:no attribution|0)(?: license)?; opensource org licenses? mit 0
x11; x11 license; x11 license;
isc; isc license; isc license; opensource org licenses? isc
bsd-2-clause; bsd; (?:simplified bsd license|bsd 2 clause(?: license)?|2 clause bsd(?: license)?); opensource org licenses? bsd 2 clause
bsd-3-clause; bsd; (?:new bsd license|modified bsd license|bsd 3 clause(?: license)?|3 clause bsd(?: license)?); opensource org licenses? bsd 3 clause
bsd-4-clause; bsd; (?:original bsd license|bsd 4 clause(?: license)?|4 clause bsd(?: license)?);
0bsd; bsd; (?:zero clause bsd(?: license)?|0 clause bsd(?: license)?); opensource org licenses? 0bsd
gpl-1.0; gnu; gnu (?:general public license|gpl) ~1(?: 0)?; gnu org licenses (?:old licenses )?gpl 1 0
gpl-2.0; gnu; gnu (?:general public license|gpl) ~2(?: 0)?; gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0; gnu; gnu (?:general public license|gpl) ~3(?: 0)?; gnu org licenses gpl 3 0
lgpl-2.0; gnu; gnu (?:library general public license|lgpl) ~2(?: 0)?; gnu org licenses (?:old licenses )?lgpl 2 0
lgpl-2.1; gnu; gnu (?:lesser general public license|lgpl) ~2 1; gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3.0; gnu; gnu (?:lesser general public license|lgpl) ~3(?: 0)?; gnu org licenses lgpl 3 0
agpl-3.0; gnu affero; gnu affero general public license ~3(?: 0)?; gnu org licenses agpl 3 0
gfdl-1.2; gnu documentation; gnu free documentation license ~1 2; gnu org licenses (?:old licenses )?fdl 1 2
gfdl-1.3; gnu documentation; gnu free documentation license ~1 3; gnu org licenses fdl 1 3
mpl-1.1; mozilla; mozilla public license ~1 1; mozilla org mpl 1 1
mpl-2.0; mozilla; mozilla public license ~2(?: 0)?; mozilla org (?:en us )?mpl 2 0
epl-1.0; eclipse; eclipse public license ~1(?: 0)?; eclipse org legal epl v10
epl-2.0; eclipse; eclipse public license ~2(?: 0)?; eclipse org legal epl (?:2 0|v20)
edl-1.0; eclipse; eclipse distribution license ~1(?: 0)?; eclipse org org documents edl v10
cpl-1.0; common public; common public license ~1(?: 0)?;
cddl-1.0; distribution; common development and distribution license ~1(?: 0)?; opensource org licenses? cddl 1 0
cddl-1.1; distribution; common development and distribution license ~1 1;
eupl-1.1; european; european union public licen[cs]e ~1 1;
eupl-1.2; european; european union public licen[cs]e ~1 2; eupl eu 1 2
artistic-1.0; artistic; artistic license ~1(?: 0)?; opensource org licenses? artistic 1 0
artistic-2.0; artistic; artistic license ~2(?: 0)?; opensource org licenses? artistic 2 0
bsl-1.0; boost; boost software license(?: ~1(?: 0)?)?; boost org license 1 0
busl-1.1; business; business source license(?: ~1 1)?; mariadb com bsl11
sspl-1.0; server; server side public license(?: ~1)?; mongodb com licensing server side public license
elastic-2.0; elastic; elastic license ~2(?: 0)?; elastic co licensing elastic license
zlib; zlib license; zlib (?:libpng )?license; zlib net zlib license
libpng-2.0; libpng; (?:png reference library|libpng) license ~2;
unlicense; unlicense; (?:the )?unlicense; unlicense org
wtfpl; want to; do what the f[a-z]* you want to public license; wtfpl net
postgresql; postgresql; postgresql licen[cs]e; postgresql org about licence
python-2.0; python; python (?:software foundation )?license ~2(?: 0)?; docs python org license
php-3.01; php; php license ~3 01; php net license 3 01
ruby; ruby license; ruby license; ruby lang org en about license
openssl; openssl; openssl license; openssl org source license
ofl-1.1; font; sil open font license(?: ~1 1)?; scripts sil org ofl
odbl-1.0; database; open (?:data commons )?(?:open )?database license(?: ~1(?: 0)?)?; opendatacommons org licenses odbl
odc-by-1.0; attribution; open data commons attribution license(?: ~1(?: 0)?)?; opendatacommons org licenses by
pddl-1.0; dedication; public domain dedication and license; opendatacommons org licenses pddl
cecill-2.1; cecill; cecill (?:free software license )?~2 1; cecill info licences
ms-pl; microsoft; microsoft public license; opensource org licenses? ms pl
ms-rl; microsoft; microsoft reciprocal license; opensource org licenses? ms rl
afl-3.0; academic; academic free license ~3(?: 0)?; opensource org licenses? afl 3 0
osl-3.0; open software; open software license ~3(?: 0)?; opensource org licenses? osl 3 0
ecl-2.0; educational; educational community license ~2(?: 0)?; opensource org licenses? ecl 2 0
ncsa; illinois; university of illinois(?: ncsa)? open source license; opensource org licenses? ncsa
upl-1.0; universal; universal permissive license(?: ~1(?: 0)?)?; oss oracle com licenses upl
mulan-psl-2.0; mulan; mulan (?:permissive software license|psl) ~2; license coscl org cn mulanpsl2
apsl-2.0; apple; apple public source license ~2(?: 0)?; opensource apple com apsl
ipl-1.0; ibm; ibm public license ~1(?: 0)?;
vim; vim license; vim license;
llama-2; llama; llama 2 community license; ai meta com llama license
openrail; rail; (?:open rail|openrail|responsible ai)(?: m)? license; huggingface co spaces bigscience license
cc0-1.0; cc0; cc0(?: ~?1 0)?; creativecommons org publicdomain zero 1 0
cc-by-3.0; by; (?:cc by|creative commons attribution) 3 0; creativecommons org licenses by 3 0
cc-by-4.0; by; cc by 4 0; creativecommons org licenses by 4 0
cc-by-sa-3.0; by sa; cc by sa 3 0; creativecommons org licenses by sa 3 0
cc-by-sa-4.0; by sa; cc by sa 4 0; creativecommons org licenses by sa 4 0
cc-by-nc-3.0; by nc; cc by nc 3 0; creativecommons org licenses by nc 3 0
cc-by-nc-4.0; by nc; cc by nc 4 0; creativecommons org licenses by nc 4 0
cc-by-nd-4.0; by nd; cc by nd 4 0; creativecommons org licenses by nd 4 0
cc-by-nc-sa-4.0; by nc sa; cc by nc sa 4 0; creativecommons org licenses by nc sa 4 0
cc-by-nc-nd-4.0; by nc nd; cc by nc nd 4 0; creativecommons org licenses by nc nd 4 0
"""

#: label; words that the sentence always holds; a telling sentence of the license or notice.
WORDED = """
mit; hereby granted charge; permission is hereby granted free of charge to any person obtaining a copy of this software
isc; hereby granted fee; permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted
bsd; redistribution binary; redistribution and use in source and binary forms with or without modification are permitted
zlib; altered misrepresented; altered source versions must be plainly marked as such and must not be misrepresented
apache-2.0; apache compliance; you may not use this file except in compliance with the license you may obtain a copy of the license at (?:https? )?www apache org
gpl-2.0-or-later; gnu option; gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version
gpl-3.0-or-later; gnu option; gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version
lgpl-2.1-or-later; gnu option; gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version
agpl-3.0-or-later; affero option; gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version
gpl-3.0; gnu; gnu general public license version 3
gpl-2.0; gnu; gnu general public license version 2
mpl-2.0; mozilla subject; subject to the terms of the mozilla public license v 2 0
bsl-1.0; boost accompanying; distributed under the boost software license version 1 0 see accompanying file
unlicense; unencumbered domain; free and unencumbered software released into the public domain
public-domain; dedicated domain; dedicated to the public domain
public-domain; public domain; (?:released|placed) (?:in|into) the public domain
proprietary; confidential proprietary; (?:confidential and proprietary|proprietary and confidential)
proprietary; rights reserved; all rights reserved
proprietary; unauthorized copying; unauthorized copying of this file via any medium is strictly prohibited
"""

#: Names without a version; their labels always count.
GENERAL = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

TAGGED = "spdx license identifier (?:[a-z0-9 ]+ (?:or|and) )?"
GRANTED = "(?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms (?:and conditions )?of )?(?:the )?"


def _rows(table: str) -> list[list[str]]:
    return [[cell.strip() for cell in line.split(";")] for line in table.strip().splitlines()]


def signature_rules() -> list[Rule]:
    """All rules, the most telling first: tags, grants, sentences, addresses, names, general names."""
    named = [(label, tuple(words.split()), name.replace("~", "(?:version |v ?)?"), address)
             for label, words, name, address in _rows(NAMED)]
    tag = [(label, re.sub("[^a-z0-9]+", " ", label)) for label, *_ in named]
    return [
        *[Rule(label, ("spdx", *spelled.split()), f"{TAGGED}{spelled}(?: only| or later)?", 1.0) for label, spelled in tag],
        *[Rule(label, ("under", *words), GRANTED + name, 0.9) for label, words, name, _ in named],
        *[Rule(label, tuple(words.split()), sentence, 0.9) for label, words, sentence in _rows(WORDED)],
        *[Rule(label, (), address, 0.8) for label, _, _, address in named if address],
        *[Rule(label, words, name, 0.6) for label, words, name, _ in named],
        *[Rule(label, tuple(name.split()), name, 0.5, True) for name, label in GENERAL.items()],
    ]
