"""Licence statements in common wordings."""

from rostersync.llm import licences
from rostersync.llm.licence_notices import NOTICES

# Made-up sentences around real licence names and passages, with the labels they must get.
WORDINGS = {
    "Licensed under the GPL.": ["gpl"],
    "Released under GPLv3": ["gpl-3"],
    "It is GPLv3 code": ["gpl-3"],
    "uses LGPLv2.1 parts": ["lgpl-2.1"],
    "distributed under the LGPL": ["lgpl"],
    "available under the terms of the AGPL": ["agpl"],
    "AGPLv3 only": ["agpl-3-only"],
    "See the BSD license.": ["bsd"],
    "a BSD-style license": ["bsd"],
    "Apache License": ["apache"],
    "under the Apache License": ["apache"],
    "Apache License, Version 2.0, January 2004": ["apache-2"],
    "Licensed under the Apache License, Version 2.0 (the License)": ["apache-2"],
    "under the MPL": ["mpl"],
    "the Mozilla Public License": ["mpl"],
    "under the Eclipse Public License": ["epl"],
    "under the EPL": ["epl"],
    "under the terms of the Eclipse Public License v1.0": ["epl-1"],
    "under version 2 of the GNU General Public License": ["gpl-2"],
    "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of "
    "the License, or (at your option) any later version": ["gpl-2-or-later"],
    "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007": ["lgpl-3"],
    "the GNU Lesser General Public License": ["lgpl"],
    "the GNU Affero General Public License": ["agpl"],
    "under the Artistic License": ["artistic"],
    "under the Boost Software License": ["boost"],
    "under the CDDL": ["cddl"],
    "the SIL Open Font License": ["ofl"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction": ["mit"],
    "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software": ["boost-1"],
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice": ["isc"],
    "Redistribution and use in source and binary forms, with or without modification, are permitted": ["bsd"],
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that this "
    "holds: Neither the name of the firm nor the names of its contributors may be used to endorse or promote products": ["bsd-3"],
    "Altered source versions must be plainly marked as such": ["zlib"],
    "This is free and unencumbered software released into the public domain.": ["unlicense"],
    "They lived under Apache rule and boost 1 artistic 2 plan": [],
}


# For each notice rule, in order: a made-up sentence with its wording, and a near miss that must not get its label.
NOTICE_EXAMPLES = [
    ("the GNU General Public License, version 2 or any later version", "the GNU General Public License, version 2"),
    ("the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version", "the GNU General Public License, version 3"),
    ("the GNU Lesser General Public License, version 2.1 or any later version", "the GNU Lesser General Public License, version 2.1"),
    ("the GNU Lesser General Public License, version 3 or any later version", "the GNU Lesser General Public License, version 3"),
    ("under the GNU Affero General Public License, version 3 or any later version", "the GNU Affero General Public License, version 3"),
    ("SPDX-License-Identifier: GPL-2.0-or-later", "SPDX-License-Identifier: GPL-2.0"),
    ("GPLv3 or later", "GPLv3, or so"),
    ("LGPL-2.1-or-later", "LGPL-2.1"),
    ("LGPL-3.0-or-later", "LGPL-3.0"),
    ("AGPL-3.0-or-later", "AGPL-3.0"),
    ("SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0, not only this"),
    ("GPL-3.0-only", "GPL-3.0"),
    ("AGPL-3.0-only", "AGPL-3.0"),
    ("the GNU General Public License version 2 only, with the Classpath exception", "the GNU General Public License version 2 without a classpath exception"),
    ("GPLv2 with Classpath exception", "GPLv2, no Classpath exception"),
    ("GPL-2.0 WITH Linux-syscall-note", "GPL-2.0, see the Linux syscall note"),
    ("GPL-3.0-or-later WITH GCC-exception-3.1", "GPL-3.0 and a GCC exception 3.1"),
    ("Apache-2.0 WITH LLVM-exception", "Apache-2.0, and an LLVM exception"),
    ("As a special exception, the copyright holders of this library give you permission to link this library with independent modules", "As a special exception, you have permission to enter"),
    ("As a special exception to the GNU General Public License, if you distribute this file as part of a program that contains a configuration script generated by Autoconf", "this licensed script was generated by Autoconf"),
    ("GPL-2.0-only with font-exception-2.0", "GPL-2.0, font exception"),
    ("permission to link the code of portions of this program with the OpenSSL library", "permission to use the OpenSSL library"),
    ("Licensed under either of Apache License, Version 2.0 or MIT license at your option", "Licensed under the Apache License, Version 2.0, at your option"),
    ("MIT OR Apache-2.0", "MIT or Apache"),
    ("Apache-2.0 OR MIT", "Apache or MIT"),
    ("Dual licensed under the MIT and GPL licenses", "the MIT and GPL people"),
    ("Dual licensed under the BSD and GPL licenses", "the BSD and GPL people"),
    ("Alternatively, the contents of this file may be used under the terms of either the GNU General Public License", "Alternatively, the contents are licensed"),
    ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License", "except in compliance with the license of the town"),
    ("http://www.apache.org/licenses/LICENSE-2.0", "http://www.apache.org/licenses"),
    ("each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license", "each contributor hereby grants a license"),
    ("products derived from this software may not be called \"Apache\", nor may \"Apache\" appear in their name", "it may not be called apache"),
    ("Except as contained in this notice, the name of the X Consortium shall not be used in advertising", "the name shall not be used in advertising"),
    ("the MIT No Attribution License", "MIT, no attribution needed"),
    ("All advertising materials mentioning features or use of this software must display the following acknowledgement", "All advertising materials are old"),
    ("No express or implied licenses to any party's patent rights are granted by this license", "No patent rights are granted by this license"),
    ("provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software", "the authors be held liable for the warranty"),
    ("This product includes software developed by the OpenSSL Project for use in the OpenSSL Toolkit", "the OpenSSL toolkit"),
    ("University of Illinois/NCSA Open Source License", "licensed by the NCSA"),
    ("Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, and without a written agreement is hereby granted", "no permission without a written agreement"),
    ("Permission to use, copy, modify, and distribute this software and its documentation for any purpose and without fee is hereby granted", "entry with permission and without fee"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED \"AS IS\"", "permission is hereby granted. The software is old"),
    ("THE BEER-WARE LICENSE", "a beer ware shop with a license"),
    ("The Software shall be used for Good, not Evil", "a tale for good, not evil"),
    ("distributed under the same terms as Perl itself", "under the terms as Perl has them"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "the source code form is subject to change"),
    ("This Source Code Form is \"Incompatible With Secondary Licenses\"", "incompatible with secondary schools, as licensed"),
    ("The contents of this file are subject to the Mozilla Public License Version 1.1", "The contents of this file are subject to change"),
    ("The contents of this file are subject to the terms of the Common Development and Distribution License", "subject to common development"),
    ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0", "the accompanying materials are under the table"),
    ("This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0", "the accompanying materials are under the bed"),
    ("The licenses for most software are designed to take away your freedom to share and change it", "they take away your freedom and license"),
    ("The GNU General Public License is a free, copyleft license for software and other kinds of works", "a free copyleft license"),
    ("The GNU Affero General Public License is a free, copyleft license for software and other kinds of works", "one free copyleft license"),
    ("under the terms of the GNU Free Documentation License", "free documentation, licensed"),
    ("the European Union Public Licence", "European Union public licensing office"),
    ("the Educational Community License", "an educational community with a license"),
    ("the Open Software License", "open software, licensed"),
    ("the Academic Free License", "academic free time and license"),
    ("the Microsoft Public License", "Microsoft public licensing"),
    ("the Microsoft Reciprocal License", "Microsoft reciprocal licensing"),
    ("the Server Side Public License", "server side public key, licensed"),
    ("the Business Source License", "a business source of licenses"),
    ("the Elastic License", "elastic licensing"),
    ("\"Commons Clause\" License Condition v1.0", "a commons clause in the license"),
    ("the Common Public License", "common public licensing"),
    ("the Universal Permissive License", "a universal permissive mood and license"),
    ("the CeCILL-B Free Software License", "CeCILL people have a license"),
    ("the Mulan Permissive Software License", "Mulan had no license"),
    ("the Blue Oak Model License", "a blue oak and a license"),
    ("the PolyForm Noncommercial License", "polyform shapes under license"),
    ("the Open Data Commons Attribution License", "open data commons have a license"),
    ("Open Data Commons Public Domain Dedication", "open data commons in a domain"),
    ("the Open Government Licence", "an open government with a licence"),
    ("under a Creative Commons Attribution-NoDerivatives 4.0 International License", "a Creative Commons Attribution licence"),
    ("under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", "a Creative Commons share alike license"),
    ("under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License", "a Creative Commons no derivs license"),
    ("https://creativecommons.org/licenses/by/4.0/", "https://creativecommons.org/licenses"),
    ("https://creativecommons.org/licenses/by-sa/4.0/", "https://creativecommons.org/licenses/by/3.0"),
    ("https://creativecommons.org/licenses/by-nd/4.0/", "https://creativecommons.org/licenses/by/2.0"),
    ("https://creativecommons.org/licenses/by-nc/4.0/", "https://creativecommons.org/licenses/by-nc-sa/2.0"),
    ("https://creativecommons.org/licenses/by-nc-sa/4.0/", "https://creativecommons.org/licenses/by-nc/2.0"),
    ("https://creativecommons.org/licenses/by-nc-nd/4.0/", "https://creativecommons.org/licenses/by-nc/3.0"),
    ("https://creativecommons.org/publicdomain/zero/1.0/", "https://creativecommons.org/publicdomain/mark/1.0/"),
    ("has waived all copyright and related or neighboring rights", "all copyright and neighboring rights stay"),
    ("This is the confidential and proprietary information of the firm", "confidential and proprietary in tone"),
    ("Unauthorized copying of this file, via any medium, is strictly prohibited", "unauthorized entry is prohibited"),
    ("This software is licensed, not sold", "the licensed car was not sold"),
    ("No part of this book may be reproduced", "the effect may be reproduced"),
    ("licensed for non-commercial use only", "a license for commercial use"),
]


def test_each_notice_rule_finds_its_wording_and_no_near_miss(spark):
    rows = [(label, *pair) for (label, *_), pair in zip(NOTICES, NOTICE_EXAMPLES, strict=True)]
    docs = spark.createDataFrame([(i, kind, t) for i, (_, *pair) in enumerate(rows) for kind, t in enumerate(pair)], "i int, kind int, text string")
    got = {(r.i, r.kind): [h.label for h in r.licences] for r in licences.scan_licences(docs, {}).collect()}
    wrong = [(label, t, got[i, 0]) for i, (label, t, _) in enumerate(rows) if got[i, 0] != [label]]
    wrong += [(f"not {label}", t, got[i, 1]) for i, (label, _, t) in enumerate(rows) if label in got[i, 1]]
    assert wrong == []


def test_common_wordings_get_their_labels(spark):
    docs = spark.createDataFrame([(t,) for t in WORDINGS], "text string")
    got = {r.text: [h.label for h in r.licences] for r in licences.scan_licences(docs, {}).collect()}
    assert {t: (got[t], w) for t, w in WORDINGS.items() if got[t] != w} == {}
