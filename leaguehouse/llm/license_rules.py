"""Signature rules of the license scan, one a line: class, label, pattern.

Patterns are regular expressions over a text's words, written in lower case with one space between them
("2.0" is "2 0"). Each begins with a plain word, its keyword: a pattern is tried only where that word stands.
Classes, strongest first: ``text`` (wording of the license itself), ``notice`` (a grant or a versioned name),
``name`` (the license's name or short form), ``hint`` (terms apply, but not which).
Within a class the longest match wins, then the rule listed first.
"""

RULES = r"""
text mit: permission is hereby granted free of charge to any person obtaining a copy of this software
text mit: software is provided as is without warranty of any kind express or implied including but not limited to
notice mit: licensed under (the )?(terms of )?(the )?mit( x11)? license
notice mit: released under (the )?(terms of )?(the )?mit( x11)? license
notice mit: distributed under (the )?(terms of )?(the )?mit( x11)? license
notice mit: spdx license identifier mit
notice mit: opensource org licenses mit
notice mit-0: mit no attribution( license)?
notice mit-0: spdx license identifier mit 0
name mit: mit( x11| expat)? licen[cs]ed?
name mit: expat license
name x11: x11 license

text apache-2.0: licensed under the apache license version 2 0 the license you may not use this file except in compliance
text apache-2.0: unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis
notice apache-2.0: apache( software)? license (version |v )?2( 0)?
notice apache-2.0: apache 2( 0)?( license)?
notice apache-2.0: asl 2 0
notice apache-2.0: spdx license identifier apache 2 0
notice apache-2.0: apache org licenses license 2 0
notice apache-1.1: apache( software)? license (version |v )?1 1
notice apache-1.0: apache( software)? license (version |v )?1 0
notice apache: licensed under (the )?(terms of )?(the )?apache( software)? license
notice apache: released under (the )?(terms of )?(the )?apache( software)? license
name apache: apache( software)? licen[cs]ed?

text gpl: program is free software you can redistribute it and or modify it under the terms of the gnu general public license
text gpl: program is distributed in the hope that it will be useful but without any warranty
text gpl: received a copy of the gnu general public license
notice gpl-3.0: gnu general public license (as published by the free software foundation either )?(version |v )3
notice gpl-2.0: gnu general public license (as published by the free software foundation either )?(version |v )2
notice gpl-1.0: gnu general public license (as published by the free software foundation either )?(version |v )1
notice gpl-3.0: general public license (version |v )3
notice gpl-2.0: general public license (version |v )2
notice gpl-3.0: gpl (version |v )?3( 0)?( only| or later)?
notice gpl-2.0: gpl (version |v )?2( 0)?( only| or later)?
notice gpl-3.0: gplv3
notice gpl-3.0: gpl3
notice gpl-2.0: gplv2
notice gpl-2.0: gpl2
notice gpl-3.0: spdx license identifier gpl 3 0( only| or later)?
notice gpl-2.0: spdx license identifier gpl 2 0( only| or later)?
notice gpl: gnu org licenses gpl
notice gpl: licensed under (the )?(terms of )?(the )?(gnu )?(gpl|general public license)
notice gpl: released under (the )?(terms of )?(the )?(gnu )?(gpl|general public license)
notice gpl-exception: classpath exception
notice gpl-exception: gcc runtime library exception
name gpl: gnu (gpl|general public license)
name gpl: general public license
name gpl: gpl( licen[cs]ed?)?

text lgpl: library is free software you can redistribute it and or modify it under the terms of the gnu (lesser|library) general public license
text lgpl: received a copy of the gnu (lesser|library) general public license
notice lgpl-3.0: gnu lesser general public license (as published by the free software foundation either )?(version |v )3
notice lgpl-2.1: gnu lesser general public license (as published by the free software foundation either )?(version |v )2 1
notice lgpl-2.0: gnu library general public license (as published by the free software foundation either )?(version |v )2
notice lgpl-3.0: lgpl (version |v )?3( 0)?( only| or later)?
notice lgpl-2.1: lgpl (version |v )?2 1( only| or later)?
notice lgpl-3.0: lgplv3
notice lgpl-3.0: lgpl3
notice lgpl-2.1: lgplv2( 1)?
notice lgpl-3.0: spdx license identifier lgpl 3 0( only| or later)?
notice lgpl-2.1: spdx license identifier lgpl 2 1( only| or later)?
notice lgpl: gnu org licenses lgpl
notice lgpl: gnu (lgpl|(lesser|library) general public license)
notice lgpl: lesser general public license
name lgpl: lgpl( licen[cs]ed?)?

text agpl-3.0: received a copy of the gnu affero general public license
notice agpl-3.0: gnu affero general public license( (version |v )3)?
notice agpl-3.0: affero general public license( (version |v )3)?
notice agpl-1.0: affero general public license (version |v )1
notice agpl-3.0: agpl (version |v )?3( 0)?( only| or later)?
notice agpl-3.0: agplv3
notice agpl-3.0: agpl3
notice agpl-3.0: spdx license identifier agpl 3 0( only| or later)?
name agpl: agpl( licen[cs]ed?)?
notice gfdl: gnu free documentation license( (version |v )1 [123])?
notice gfdl: spdx license identifier gfdl 1 [123]
name gfdl: gfdl

text bsd: redistribution and use in source and binary forms with or without modification are permitted
text bsd: redistributions of source code must retain the above copyright notice
text bsd: redistributions in binary form must reproduce the above copyright notice
text bsd-3-clause: neither the name of( the)? [^ ]+( [^ ]+){0,8} nor the names of its contributors may be used to endorse
text bsd-4-clause: advertising materials mentioning features or use of this software must display
notice bsd-2-clause: bsd 2 clause( simplified)?( license)?
notice bsd-3-clause: bsd 3 clause( new| revised)?( license)?
notice bsd-4-clause: bsd 4 clause( original)?( license)?
notice bsd-2-clause: simplified bsd license
notice bsd-3-clause: revised bsd license
notice bsd-3-clause: modified bsd license
notice bsd-2-clause: spdx license identifier bsd 2 clause
notice bsd-3-clause: spdx license identifier bsd 3 clause
notice 0bsd: zero clause bsd( license)?
notice 0bsd: 0bsd
notice bsd: licensed under (the )?(terms of )?(the |a )?bsd( style)? license
name bsd: bsd( style| type)? licen[cs]ed?

text isc: permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
text isc: permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted
notice isc: spdx license identifier isc
name isc: isc licen[cs]ed?
text zlib: software is provided as is without any express or implied warranty in no event will the authors be held liable
text zlib: altered source versions must be plainly marked as such
notice zlib: zlib libpng license
notice zlib: spdx license identifier zlib
name zlib: zlib licen[cs]ed?
name libpng: libpng license
text boost: permission is hereby granted free of charge to any person or organization obtaining a copy of the software
notice boost-1.0: boost software license( (version |v )?1 0)?
notice boost-1.0: spdx license identifier bsl 1 0
notice boost-1.0: bsl 1 0
text unlicense: unencumbered software released into the public domain
notice unlicense: spdx license identifier unlicense
name unlicense: unlicense
name wtfpl: wtfpl

text mpl-2.0: source code form is subject to the terms of the mozilla public license v 2 0
text mpl-1.1: contents of this file are subject to the mozilla public license version 1 1
notice mpl-2.0: mozilla public license (version |v )?2( 0)?
notice mpl-1.1: mozilla public license (version |v )?1 1
notice mpl-2.0: mpl (version |v )?2( 0)?
notice mpl-1.1: mpl (version |v )?1 1
notice mpl-2.0: spdx license identifier mpl 2 0
notice mpl-2.0: mozilla org mpl 2 0
name mpl: mozilla public license
name mpl: mpl licen[cs]ed?
notice epl-2.0: eclipse public license (version |v )?2( 0)?
notice epl-1.0: eclipse public license (version |v )?1( 0)?
notice epl-2.0: epl (version |v )?2 0
notice epl-1.0: epl (version |v )?1 0
notice epl-2.0: spdx license identifier epl 2 0
name epl: eclipse public license
notice edl-1.0: eclipse distribution license( (version |v )?1 0)?
notice cddl-1.1: common development and distribution license (version |v )?1 1
notice cddl-1.0: common development and distribution license( (version |v )?1 0)?
notice cddl-1.0: cddl (version |v )?1 0
notice cddl-1.1: cddl (version |v )?1 1
name cddl: cddl
notice cpl-1.0: common public license( (version |v )?1 0)?
notice cpal-1.0: common public attribution license( (version |v )?1 0)?
notice ipl-1.0: ibm public license( (version |v )?1 0)?
notice eupl-1.2: european union public licen[cs]e( (version |v )?1 2)?
notice eupl-1.1: european union public licen[cs]e (version |v )?1 1
notice eupl-1.2: eupl( (version |v )?1 2)?
notice cecill: cecill( [abc])?( free software)?( license)?
notice osl-3.0: open software license( (version |v )?3 0)?
notice afl-3.0: academic free license( (version |v )?3 0)?
notice ms-pl: microsoft public license
notice ms-rl: microsoft reciprocal license
notice ms-pl: ms pl
notice apsl-2.0: apple public source license( (version |v )?2 0)?
notice artistic-2.0: artistic license (version |v )?2( 0)?
notice artistic-1.0: artistic license (version |v )?1( 0)?
notice artistic-2.0: spdx license identifier artistic 2 0
name artistic: artistic license
notice php-3.01: php license( (version |v )?3 0 ?1)?
notice python-2.0: python software foundation license( (version |v )?2)?
notice python-2.0: psf license( agreement)?
notice ruby: ruby license
notice openssl: openssl license
notice ssleay: ssleay license
notice postgresql: postgresql license
notice ncsa: university of illinois( ncsa)? open source license
notice ncsa: ncsa( open source)? license
notice w3c: w3c software( notice and)? license
notice unicode: unicode license( agreement)?
notice icu: icu license
notice curl: curl license
notice vim: vim license
notice beerware: beerware( license)?
notice beerware: beer ware license
notice json: json license
text json: software shall be used for good not evil
notice ofl-1.1: sil open font license( (version |v )?1 1)?
notice ofl-1.1: open font license( (version |v )?1 1)?
notice ofl-1.1: spdx license identifier ofl 1 1
notice lppl: latex project public license( (version |v )?1 [0-3]c?)?
name lppl: lppl
notice ecl-2.0: educational community license( (version |v )?2 0)?
notice upl-1.0: universal permissive license( (version |v )?1 0)?
notice blueoak-1.0.0: blue oak model license
notice mulan-2.0: mulan permissive software license( (version |v )?2)?
notice hpnd: historical permission notice and disclaimer

notice cc0-1.0: creative commons (zero|cc0)( v?1 0)?( universal)?
notice cc0-1.0: cc0( 1 0)?( universal)?
notice cc0-1.0: creativecommons org publicdomain zero 1 0
notice cc-by-nc-nd: creative commons attribution non ?commercial no ?deriv(s|atives)( works)?( [1-4] 0)?
notice cc-by-nc-sa: creative commons attribution non ?commercial share ?alike( [1-4] 0)?
notice cc-by-nc: creative commons attribution non ?commercial( [1-4] 0)?
notice cc-by-nd: creative commons attribution no ?deriv(s|atives)( works)?( [1-4] 0)?
notice cc-by-sa: creative commons attribution share ?alike( [1-4] 0)?
notice cc-by: creative commons attribution( [1-4] 0)?
notice cc-by-nc-nd: cc by nc nd( [1-4] 0)?
notice cc-by-nc-sa: cc by nc sa( [1-4] 0)?
notice cc-by-nc: cc by nc( [1-4] 0)?
notice cc-by-nd: cc by nd( [1-4] 0)?
notice cc-by-sa: cc by sa( [1-4] 0)?
notice cc-by: cc by( [1-4] 0)?
notice cc-by-nc-nd: creativecommons org licenses by nc nd
notice cc-by-nc-sa: creativecommons org licenses by nc sa
notice cc-by-nc: creativecommons org licenses by nc
notice cc-by-sa: creativecommons org licenses by sa
notice cc-by: creativecommons org licenses by
name creative-commons: creative commons( licen[cs]ed?)?
notice odbl-1.0: open database license( (version |v )?1 0)?
notice odbl-1.0: odbl( 1 0)?
notice odc-by-1.0: open data commons attribution license
notice pddl-1.0: open data commons public domain dedication( and)? license
notice cdla: community data license agreement( permissive| sharing)?
notice ogl: open government licen[cs]e( v?[1-3] 0)?
notice etalab: licence ouverte( etalab)?
notice openrail: openrail( m)?( license)?
notice openrail: responsible ai license

notice sspl-1.0: server side public license( (version |v )?1)?
notice sspl-1.0: sspl( 1 0)?
notice busl-1.1: business source license( (version |v )?1 1)?
notice elastic-2.0: elastic license( (version |v )?2 0)?
notice commons-clause: commons clause( license condition)?
notice polyform: polyform (noncommercial|small business|shield|strict|perimeter)( license)?
notice public-domain: dedicated to the public domain
notice public-domain: released (in)?to the public domain
name public-domain: public domain
notice proprietary: proprietary and confidential
notice proprietary: unauthorized copying of this file via any medium is strictly prohibited
notice proprietary: end user license agreement
name proprietary: eula
hint all-rights-reserved: rights reserved
hint other: licensed under (the )?(terms of )?(the )?[^ ]+( [^ ]+){0,3} license
hint other: spdx license identifier [^ ]+
hint other: permissive license
hint other: copyleft license
"""
