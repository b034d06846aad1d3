"""Signatures of licenses, in order of priority.

Each line holds a label, a keyword without which the rule is not tried, and a regular expression. They
are matched against lower-case words between single spaces: "GPL-2.0-or-later" reads
``gpl 2 0 or later``. ``{under}`` stands for what announces a license whose name alone says little.
"""

from __future__ import annotations

UNDER = "(?:license|licence|licensed|spdx license identifier|under|terms of|conditions of)(?: is| are| the| a| an| as)*"

#: One of these words stands in or near every signature; texts without any are not searched.
HINTS = (
    "licens", "licenc", "spdx", "gpl", "cc0", "cc by", "cc-by", "creative", "hereby", "redistribution", "software", "domain",
    "wtfpl", "reserved", "proprietary", "verbatim", "beer", "as perl", "materials",
)

#: Identifiers as package files and source headers carry them.
IDENTIFIERS = """
agpl | agpl | agpl ?v?[13](?: 0)?(?: only| or later)?
agpl | agpl | {under} agpl
lgpl | lgpl | lgpl ?v?[23](?: [01])?(?: only| or later)?
lgpl | lgpl | {under} lgpl
gpl | gpl | gpl ?v?[123](?: 0)?(?: only| or later)?
gpl | gpl | {under} (?:gnu )?gpl
gfdl | gfdl | gfdl ?v?1 [123](?: only| or later)?
apache | apache | apache ?v?2(?: 0)?
apache | apache | {under} apache
apache | asl | {under} asl 2 0
mit | mit | {under} mit(?! licensed)
mit | x11 | {under} x11
mit-0 | mit 0 | {under} mit 0
bsd-2-clause | bsd | bsd 2 clause(?: license)?
bsd-2-clause | bsd | 2 clause bsd(?: license)?
bsd-3-clause | bsd | bsd 3 clause(?: license)?
bsd-3-clause | bsd | 3 clause bsd(?: license)?
bsd-4-clause | bsd | bsd 4 clause(?: license)?
bsd-4-clause | bsd | 4 clause bsd(?: license)?
0bsd | 0bsd | {under} 0bsd
bsd | bsd | {under} bsd
isc | isc | {under} isc
mpl | mpl | mpl ?v?[12](?: [01])?
mpl | mpl | {under} mpl
epl | epl | epl ?v?[12] 0
cddl | cddl | cddl ?v?1 [01]
eupl | eupl | eupl ?v?1 [012]
ms-pl | ms pl | {under} ms pl
ms-rl | ms rl | {under} ms rl
osl | osl | osl ?v?3 0
afl | afl | afl ?v?(?:2 1|3 0)
artistic | artistic | artistic [12] 0
boost | bsl | bsl 1 0
zlib | zlib | {under} zlib
python | psf | psf 2 0
python | python | python 2 0 [0-9]
postgresql | postgresql | {under} postgresql
ofl | ofl | ofl ?v?1 [01]
odbl | odbl | odbl ?v?1 0
unlicense | unlicense | {under} unlicense
wtfpl | wtfpl | wtfpl
cecill | cecill | cecill (?:b|c|1 [01]|2 [01])
mulan | mulan | mulanpsl ?v?[12](?: 0)?
busl | busl | busl 1 1
sspl | sspl | sspl ?v?1(?: 0)?
elastic | elastic | elastic 2 0
blueoak | blueoak | blueoak 1 0 0
openssl | openssl | {under} openssl
ncsa | ncsa | {under} ncsa
cc0 | cc0 | cc0(?: 1 0)?(?: universal)?
cc-by-nc-sa | by nc sa | (?:cc|creative commons) by nc sa(?: [1-4] [05])?
cc-by-nc-nd | by nc nd | (?:cc|creative commons) by nc nd(?: [1-4] [05])?
cc-by-nc | by nc | (?:cc|creative commons) by nc(?: [1-4] [05])?
cc-by-sa | by sa | (?:cc|creative commons) by sa(?: [1-4] [05])?
cc-by-nd | by nd | (?:cc|creative commons) by nd(?: [1-4] [05])?
cc-by | by | (?:cc|creative commons) by(?: [1-4] [05])?
"""

#: Full names, in the orders people write them.
NAMES = """
mit | hereby granted | permission is hereby granted free of charge(?: to any person obtaining a copy of this software)?
agpl | affero | (?:gnu )?affero (?:general public license|gpl)
lgpl | lesser | (?:gnu )?lesser (?:general public license|gpl)
lgpl | library | (?:gnu )?library (?:general public license|gpl)
gfdl | documentation | (?:gnu )?free documentation license
gpl | general public | (?:gnu )?general public licen[cs]e
gpl | gnu gpl | gnu gpl
apache | apache | apache(?: software| public)? licen[cs]e
apache | apache | apache(?: software)? licen[cs]e (?:version |v)?(?:1 1|2(?: 0)?)
mit | mit | (?:the )?(?:mit|expat) licen[cs]e
mit | x11 | (?:mit x11|x11 mit|x11) licen[cs]e
bsd-2-clause | simplified | simplified bsd licen[cs]e
bsd-2-clause | freebsd | freebsd licen[cs]e
bsd-2-clause | two clause | (?:two clause bsd|bsd two clause)(?: licen[cs]e)?
bsd-3-clause | new | new bsd licen[cs]e
bsd-3-clause | revised | (?:revised|modified) bsd licen[cs]e
bsd-3-clause | modified | modified bsd licen[cs]e
bsd-3-clause | three clause | (?:three clause bsd|bsd three clause)(?: licen[cs]e)?
bsd-4-clause | original | original bsd licen[cs]e
bsd | bsd | bsd(?: style| type)? licen[cs]e
isc | isc | isc licen[cs]e
isc | internet systems | internet systems consortium licen[cs]e
mpl | mozilla | mozilla public licen[cs]e
epl | eclipse | eclipse public licen[cs]e
cddl | development and distribution | common development and distribution licen[cs]e
cpl | common public | common public licen[cs]e
ipl | ibm | ibm public licen[cs]e
eupl | european union | european union public licen[cs]e
ms-pl | microsoft | microsoft public licen[cs]e
ms-rl | reciprocal | microsoft reciprocal licen[cs]e
osl | open software | open software licen[cs]e
afl | academic free | academic free licen[cs]e
artistic | artistic | artistic licen[cs]e(?: [12] 0)?
artistic | clarified | clarified artistic licen[cs]e
boost | boost | boost software licen[cs]e
zlib | zlib | zlib(?: libpng)? licen[cs]e
libpng | libpng | libpng licen[cs]e
python | python | python(?: software foundation)? licen[cs]e
ruby | ruby | ruby licen[cs]e
php | php | php licen[cs]e
perl | perl | same terms as perl(?: itself)?
postgresql | postgresql | postgresql licen[cs]e
openssl | openssl | openssl licen[cs]e
curl | curl | curl licen[cs]e
ncsa | illinois | university of illinois(?: ncsa)? open source licen[cs]e
ofl | font | (?:sil )?open font licen[cs]e
odbl | database | open (?:data commons open )?database licen[cs]e
odc-by | attribution | open data commons attribution licen[cs]e
pddl | domain dedication | public domain dedication and licen[cs]e
unlicense | unlicense | the unlicense
wtfpl | what the | do what the fuck you want to public licen[cs]e
cecill | cecill | cecill(?: [bc])? licen[cs]e
mulan | mulan | mulan permissive software licen[cs]e
busl | business source | business source licen[cs]e
sspl | server side | server side public licen[cs]e
elastic | elastic | elastic licen[cs]e
openrail | rail | (?:open ?rail|responsible ai)(?: [ms])? licen[cs]e
blueoak | blue oak | blue oak model licen[cs]e
beerware | beer | beer ?ware licen[cs]e
json | json | json licen[cs]e
vim | vim | vim licen[cs]e
cc0 | commons | creative commons (?:zero|cc0|public domain dedication)
cc-by-nc-sa | noncommercial | (?:creative commons )?attribution noncommercial share ?alike(?: [1-4] [05])?
cc-by-nc-nd | noncommercial | (?:creative commons )?attribution noncommercial no ?deriv(?:ative)?s?(?: works)?(?: [1-4] [05])?
cc-by-nc-sa | non commercial | (?:creative commons )?attribution non commercial share ?alike(?: [1-4] [05])?
cc-by-nc-nd | non commercial | (?:creative commons )?attribution non commercial no ?deriv(?:ative)?s?(?: works)?(?: [1-4] [05])?
cc-by-nc | noncommercial | creative commons attribution noncommercial(?: [1-4] [05])?
cc-by-nc | non commercial | creative commons attribution non commercial(?: [1-4] [05])?
cc-by-sa | sharealike | creative commons attribution sharealike(?: [1-4] [05])?
cc-by-sa | share alike | creative commons attribution share alike(?: [1-4] [05])?
cc-by-nd | attribution no | creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: [1-4] [05])?
cc-by | commons attribution | creative commons attribution(?: [1-4] [05])?(?: international| unported| generic)?
zope | zope | zope public licen[cs]e
latex | latex | latex project public licen[cs]e
w3c | w3c | w3c(?: software)?(?: notice and)? licen[cs]e
unicode | unicode | unicode(?: inc)? licen[cs]e
unicode | unicode | unicode licen[cs]e agreement data files and software
freetype | freetype | freetype(?: project)? licen[cs]e
imagemagick | imagemagick | imagemagick licen[cs]e
sleepycat | sleepycat | sleepycat licen[cs]e
qpl | q public | q public licen[cs]e
apsl | apple | apple public source licen[cs]e
upl | universal permissive | universal permissive licen[cs]e
ecl | educational community | educational community licen[cs]e
cpal | common public attribution | common public attribution licen[cs]e
rpl | reciprocal public | reciprocal public licen[cs]e
sissl | sun industry | sun industry standards source licen[cs]e
nasa | nasa | nasa open source agreement
tcl | tcl | tcl tk licen[cs]e
hpnd | historical permission | historical permission notice and disclaimer
bitstream-vera | vera | bitstream vera(?: fonts?)? licen[cs]e
ogl | open government | open government licen[cs]e
llama | llama | llama(?: [23](?: [123])?)? community licen[cs]e
gemma | gemma | gemma terms of use
cdla | community data | community data licen[cs]e agreement
polyform | polyform | polyform(?: noncommercial| small business| shield| strict)? licen[cs]e
parity | parity | parity public licen[cs]e
free-art | free art | free art licen[cs]e
proprietary | all rights reserved | all rights reserved (?:unauthorized|do not) (?:copying|copy|distribute|use)
proprietary | proprietary | proprietary and confidential
"""

#: Sentences that only the license texts and their notices hold.
SENTENCES = """
mit | hereby granted | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software
mit | substantial portions | shall be included in all copies or substantial portions of the software
isc | any purpose | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
postgresql | any purpose | permission to use copy modify and distribute this software and its documentation for any purpose without fee
ncsa | hereby granted | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with the software
boost | hereby granted | permission is hereby granted free of charge to any person or organization obtaining a copy of the software
ofl | hereby granted | permission is hereby granted free of charge to any person obtaining a copy of the font software
bsd | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | endorse or promote | may be used to endorse or promote products derived from this software without specific prior written permission
bsd-4-clause | advertising materials | all advertising materials mentioning features or use of this software must display
zlib | express or implied | this software is provided as is without any express or implied warranty in no event will the authors
zlib | misrepresented | the origin of this software must not be misrepresented
apache | apache org | (?:http|https) www apache org licenses license 2 0
apache | in compliance | you may not use this file except in compliance with the license
gpl | free software | this program is free software you can redistribute it and or modify it under the terms of the gnu general public
lgpl | free software | this library is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library)
gpl | gnu org | (?:http|https) www gnu org licenses(?: old licenses)? gpl
lgpl | gnu org | (?:http|https) www gnu org licenses(?: old licenses)? lgpl
agpl | gnu org | (?:http|https) www gnu org licenses agpl
gfdl | gnu org | (?:http|https) www gnu org licenses fdl
mpl | source code form | this source code form is subject to the terms of the mozilla public
mpl | mozilla org | (?:http|https)(?: www)? mozilla org mpl
epl | eclipse org | (?:http|https) www eclipse org legal epl
epl | accompanying materials | this program and the accompanying materials are made available under the terms of the eclipse
mit | opensource org | (?:http|https)(?: www)? opensource org licenses mit
bsd | opensource org | (?:http|https)(?: www)? opensource org licenses bsd
unlicense | public domain | this is free and unencumbered software released into the public domain
unlicense | unlicense org | (?:http|https) unlicense org
wtfpl | verbatim | everyone is permitted to copy and distribute verbatim or modified copies
beerware | beer | you can buy me a beer in return
cc0 | publicdomain | creativecommons org publicdomain zero
cc-by-nc-sa | creativecommons org | creativecommons org licenses by nc sa
cc-by-nc-nd | creativecommons org | creativecommons org licenses by nc nd
cc-by-nc | creativecommons org | creativecommons org licenses by nc
cc-by-sa | creativecommons org | creativecommons org licenses by sa
cc-by-nd | creativecommons org | creativecommons org licenses by nd
cc-by | creativecommons org | creativecommons org licenses by
artistic | intent | the intent of this document is to state the conditions under which a package may be copied
cddl | distribution license | subject to the terms of the common development and distribution license
boost | boost org | (?:http|https) www boost org license 1 0
isc | any purpose | permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted
lgpl | lesser | the gnu lesser general public license as published by the free software foundation
agpl | affero | the gnu affero general public license as published by the free software foundation
gpl | general public | the gnu general public license as published by the free software foundation
ofl | scripts sil | scripts sil org ofl
odbl | opendatacommons | opendatacommons org licenses odbl
odc-by | opendatacommons | opendatacommons org licenses by
pddl | opendatacommons | opendatacommons org licenses pddl
public-domain | public domain | (?:is|are|placed|released|dedicated)(?: in| into| to)? the public domain
"""

#: Sections in order of priority, with the confidence of what they find.
SECTIONS = ((SENTENCES, 0.95), (IDENTIFIERS, 0.9), (NAMES, 0.8))


def signature_rules() -> list[tuple[int, str, str, str, float]]:
    """(rank, label, keyword, pattern, confidence) of every signature."""
    lines = [(rank, line, confidence) for rank, (text, confidence) in enumerate(SECTIONS) for line in text.strip().split("\n")]
    split = [(rank, *line.split(" | ", 2), confidence) for rank, line, confidence in lines]
    return [(rank, label, key, f"(?<= )(?:{rule.replace('{under}', UNDER)})(?= )", c) for rank, label, key, rule, c in split]
