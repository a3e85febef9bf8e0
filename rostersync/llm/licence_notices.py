"""Wordings of licence notices, headers, exceptions, dual licences and restrictions.

Each entry is a label, a cue (part of a word that is always there), a keyword, a pattern over
lower-case words with single spaces, and a confidence.  ``{lead}`` stands for an optional
"licensed under the terms of the" and the like.  An exception or "or later" form spans the
plain licence name, which it thereby replaces.
"""

LEAD = (r"(?:spdx licen[cs]e identifier |(?:(?:dual |double )?(?:licensed|released|distributed|available|published|provided) )?"
        r"(?:under|subject to) (?:the |an? )?(?:terms (?:and conditions )?of (?:the |an? )?)?|licen[cs]e |the )?")

NOTICES = [
    # "Or later" and "only" forms of the GNU licences.
    ("gpl-2-or-later", "licen", "any later version", "{lead}gnu general public licen[cs]e(?: gpl)?(?: as published by the free software foundation)?(?: either)? version 2(?: of the licen[cs]e)? or(?: at your option)? any later version", 0.97),
    ("gpl-3-or-later", "licen", "any later version", "{lead}gnu general public licen[cs]e(?: gpl)?(?: as published by the free software foundation)?(?: either)? version 3(?: of the licen[cs]e)? or(?: at your option)? any later version", 0.97),
    ("lgpl-2.1-or-later", "licen", "any later version", "{lead}gnu lesser general public licen[cs]e(?: as published by the free software foundation)?(?: either)? version 2 1(?: of the licen[cs]e)? or(?: at your option)? any later version", 0.97),
    ("lgpl-3-or-later", "licen", "any later version", "{lead}gnu lesser general public licen[cs]e(?: as published by the free software foundation)?(?: either)? version 3(?: of the licen[cs]e)? or(?: at your option)? any later version", 0.97),
    ("agpl-3-or-later", "licen", "any later version", "{lead}gnu affero general public licen[cs]e(?: as published by the free software foundation)?(?: either)? version 3(?: of the licen[cs]e)? or(?: at your option)? any later version", 0.97),
    ("gpl-2-or-later", "gpl", "or later", "{lead}(?:gnu )?gpl ?v?2(?: 0)? or later", 0.95),
    ("gpl-3-or-later", "gpl", "or later", "{lead}(?:gnu )?gpl ?v?3(?: 0)? or later", 0.95),
    ("lgpl-2.1-or-later", "gpl", "or later", "{lead}(?:gnu )?lgpl ?v?2 1 or later", 0.95),
    ("lgpl-3-or-later", "gpl", "or later", "{lead}(?:gnu )?lgpl ?v?3(?: 0)? or later", 0.95),
    ("agpl-3-or-later", "gpl", "or later", "{lead}(?:gnu )?agpl ?v?3(?: 0)? or later", 0.95),
    ("gpl-2-only", "gpl", "only", "{lead}(?:gnu )?gpl ?v?2(?: 0)? only", 0.95),
    ("gpl-3-only", "gpl", "only", "{lead}(?:gnu )?gpl ?v?3(?: 0)? only", 0.95),
    ("agpl-3-only", "gpl", "only", "{lead}(?:gnu )?agpl ?v?3(?: 0)? only", 0.95),
    # Exceptions.
    ("gpl-2-with-classpath-exception", "licen", "classpath exception", "{lead}(?:gnu )?general public licen[cs]e ?(?:version |v ?)?2(?: 0)?(?: only)? with (?:the )?classpath exception", 0.97),
    ("gpl-2-with-classpath-exception", "gpl", "classpath exception", "{lead}(?:gnu )?gpl ?v?2(?: 0)?(?: only)? with (?:the )?classpath exception", 0.97),
    ("gpl-2-with-linux-syscall-note", "gpl", "linux syscall note", "{lead}gpl 2 0(?: only| or later)? with linux syscall note", 0.97),
    ("gpl-3-with-gcc-exception", "gpl", "gcc exception", "{lead}gpl 3 0(?: only| or later)? with gcc exception 3 1", 0.97),
    ("apache-2-with-llvm-exception", "apache", "llvm exception", "{lead}apache(?: licen[cs]e)? ?(?:version |v ?)?2 0 with llvm exceptions?", 0.97),
    ("classpath-exception", "permission", "special exception", "as a special exception the copyright holders of this (?:library|program) give you permission to link this (?:library|program) with independent modules", 0.95),
    ("autoconf-exception", "licen", "generated by autoconf", "as a special exception to the gnu general public licen[cs]e if you distribute this file as part of a program that contains a configuration script generated by autoconf", 0.95),
    ("gpl-2-with-font-exception", "gpl", "font exception", "{lead}gpl 2 0(?: only| or later)? with font exception 2 0", 0.97),
    ("openssl-exception", "permission", "openssl", "permission to link the code of (?:portions of )?this program with the openssl library", 0.95),
    # Dual and triple licences.
    ("mit-or-apache-2", "licen", "apache", "{lead}either of (?:the )?apache licen[cs]e version 2 0(?: [^ ]+){0,12}? or (?:the )?mit licen[cs]e(?: [^ ]+){0,12}? at your option", 0.97),
    ("mit-or-apache-2", "apache", "mit or apache", "{lead}mit or apache(?: licen[cs]e)?(?: version)? 2 0", 0.95),
    ("mit-or-apache-2", "apache", "or mit", "{lead}apache(?: licen[cs]e)?(?: version)? 2 0 or mit", 0.95),
    ("mit-or-gpl", "licen", "gpl", "dual licensed under (?:the )?mit(?: licen[cs]e)? (?:and|or) (?:the )?gpl(?: licen[cs]es?)?", 0.95),
    ("bsd-or-gpl", "licen", "gpl", "dual licensed under (?:the )?bsd(?: licen[cs]e)? (?:and|or) (?:the )?gpl(?: licen[cs]es?)?", 0.95),
    ("mpl-or-gpl-or-lgpl", "licen", "alternatively the contents", "alternatively the contents of this file may be used under the terms of either the gnu general public licen[cs]e", 0.95),
    # File headers and passages of permissive licences.
    ("apache-2", "licen", "except in compliance", "{lead}apache licen[cs]e version 2 0 the licen[cs]e you may not use this file except in compliance with the licen[cs]e", 0.99),
    ("apache-2", "licen", "apache org", "(?:https? )?(?:www )?apache org licenses license 2 0", 0.95),
    ("apache-2", "licen", "each contributor hereby grants", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright licen[cs]e", 0.95),
    ("apache-1.1", "apache", "may not be called apache", "products derived from this software may not be called apache nor may apache appear in their name", 0.95),
    ("x11", "advertising", "except as contained in this notice", "except as contained in this notice the names? of(?: [^ ]+){1,12}? shall not be used in advertising", 0.95),
    ("mit-0", "licen", "mit no attribution", "{lead}mit no attribution(?: licen[cs]e)?", 0.95),
    ("bsd-4", "advertising", "all advertising materials", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment", 0.95),
    ("bsd-3-clear", "licen", "patent rights are granted", "no express or implied licen[cs]es to any party s patent rights are granted by this licen[cs]e", 0.95),
    ("zlib", "warrant", "authors be held liable", "provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software", 0.95),
    ("openssl", "openssl", "openssl toolkit", "this product includes software developed by the openssl project for use in the openssl toolkit", 0.9),
    ("ncsa", "licen", "ncsa", "{lead}(?:university of illinois )?ncsa open source licen[cs]e", 0.95),
    ("postgresql", "permission", "without a written agreement", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted", 0.97),
    ("hpnd", "permission", "and without fee", "permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted", 0.9),
    ("bsd-0", "permission", "is hereby granted the software", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided as is", 0.97),
    ("beerware", "licen", "beer ware", "the beer ware licen[cs]e", 0.95),
    ("json", "evil", "for good not evil", "the software shall be used for good not evil", 0.95),
    ("perl", "under", "terms as perl", "(?:(?:licensed|released|distributed|available) )?under the same terms as perl(?: itself)?", 0.9),
    # File headers and passages of copyleft licences.
    ("mpl-2", "subject", "source code form", "this source code form is subject to the terms of the mozilla public licen[cs]e v 2 0", 0.99),
    ("mpl-2-no-secondary", "licen", "incompatible with secondary", "this source code form is incompatible with secondary licen[cs]es", 0.95),
    ("mpl-1.1", "subject", "contents of this file", "the contents of this file are subject to the mozilla public licen[cs]e version 1 1", 0.99),
    ("cddl", "subject", "common development", "(?:the contents of this file are subject to the terms of )?the common development and distribution licen[cs]e", 0.95),
    ("epl-2", "under", "accompanying materials", "this program and the accompanying materials are made available under the terms of the eclipse public licen[cs]e (?:v ?)?2 0", 0.99),
    ("epl-1", "under", "accompanying materials", "this program and the accompanying materials are made available under the terms of the eclipse public licen[cs]e v ?1 0", 0.99),
    ("gpl-2", "licen", "take away your freedom", "the licen[cs]es for most software are designed to take away your freedom to share and change it", 0.9),
    ("gpl-3", "licen", "free copyleft", "the gnu general public licen[cs]e is a free copyleft licen[cs]e for software and other kinds of works", 0.95),
    ("agpl-3", "licen", "free copyleft", "the gnu affero general public licen[cs]e is a free copyleft licen[cs]e for software and other kinds of works", 0.95),
    ("gfdl", "licen", "free documentation", "{lead}gnu free documentation licen[cs]e", 0.95),
    # Licences known by one full name.
    ("eupl", "licen", "european union public", "{lead}european union public licen[cs]e", 0.9),
    ("ecl", "licen", "educational community", "{lead}educational community licen[cs]e", 0.9),
    ("osl", "licen", "open software", "{lead}open software licen[cs]e", 0.85),
    ("afl", "licen", "academic free", "{lead}academic free licen[cs]e", 0.9),
    ("ms-pl", "licen", "microsoft public", "{lead}microsoft public licen[cs]e", 0.9),
    ("ms-rl", "licen", "microsoft reciprocal", "{lead}microsoft reciprocal licen[cs]e", 0.9),
    ("sspl", "licen", "server side public", "{lead}server side public licen[cs]e", 0.9),
    ("busl", "licen", "business source", "{lead}business source licen[cs]e", 0.9),
    ("elastic", "licen", "elastic licen", "{lead}elastic licen[cs]e", 0.85),
    ("commons-clause", "licen", "commons clause", "commons clause licen[cs]e condition", 0.95),
    ("cpl", "licen", "common public", "{lead}common public licen[cs]e", 0.9),
    ("upl", "licen", "universal permissive", "{lead}universal permissive licen[cs]e", 0.9),
    ("cecill", "licen", "cecill", "{lead}cecill(?: [bc])?(?: free software)? licen[cs]e", 0.9),
    ("mulan", "licen", "mulan", "{lead}mulan (?:permissive software|psl|public) licen[cs]e", 0.9),
    ("blue-oak", "licen", "blue oak", "{lead}blue oak model licen[cs]e", 0.9),
    ("polyform-nc", "licen", "polyform", "{lead}polyform non ?commercial licen[cs]e", 0.95),
    # Data and content.
    ("odc-by", "licen", "open data commons", "{lead}open data commons attribution licen[cs]e", 0.95),
    ("pddl", "domain", "open data commons", "open data commons public domain dedication", 0.95),
    ("ogl", "licen", "open government", "{lead}open government licen[cs]e", 0.9),
    ("cc-by-nd", "licen", "creative commons", "{lead}creative commons attribution no ?deriv(?:ative)?s?(?: [1-4] [0-5])?(?: international| generic| unported)? licen[cs]e", 0.95),
    ("cc-by-nc-sa", "licen", "creative commons", "{lead}creative commons attribution non ?commercial share ?alike(?: [1-4] [0-5])?(?: international| generic| unported)? licen[cs]e", 0.95),
    ("cc-by-nc-nd", "licen", "creative commons", "{lead}creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: [1-4] [0-5])?(?: international| generic| unported)? licen[cs]e", 0.95),
    ("cc-by", "licen", "creativecommons", "creativecommons org licenses by(?= [1-4])", 0.95),
    ("cc-by-sa", "licen", "creativecommons", "creativecommons org licenses by sa", 0.95),
    ("cc-by-nd", "licen", "creativecommons", "creativecommons org licenses by nd", 0.95),
    ("cc-by-nc", "licen", "creativecommons", "creativecommons org licenses by nc(?= [1-4])", 0.95),
    ("cc-by-nc-sa", "licen", "creativecommons", "creativecommons org licenses by nc sa", 0.95),
    ("cc-by-nc-nd", "licen", "creativecommons", "creativecommons org licenses by nc nd", 0.95),
    ("cc0-1", "domain", "creativecommons", "creativecommons org publicdomain zero 1 0", 0.95),
    ("cc0-1", "copyright", "neighbo", "waived all copyright and related or neighbou?ring rights", 0.95),
    # Restrictions.
    ("proprietary", "proprietary", "confidential and proprietary", "confidential and proprietary information of", 0.9),
    ("proprietary", "unauthori", "unauthori", "unauthori[sz]ed copying of this file via any medium is strictly prohibited", 0.95),
    ("proprietary", "licen", "not sold", "(?:this|the) software is licensed not sold", 0.9),
    ("no-reproduction", "reproduced", "may be reproduced", "no part of this (?:publication|book|document|work) may be reproduced", 0.9),
    ("non-commercial", "licen", "commercial use", "licensed for non ?commercial use(?: only)?", 0.85),
]
