from allocstar.llm.licenses import SENTENCES, licences_of, scan_licences

MIT = [s for s, name in SENTENCES.items() if name in ("mit-grant", "mit-condition")]


def names(text):
    return [licence for licence, _, _ in licences_of(text)]


def test_notices_inside_prose():
    text = "Some prose here.\nReleased under the MIT License. More prose\nLicensed under the Apache License, Version 2.0.\nend"
    found = licences_of(text)
    assert [(n, text[a:b]) for n, a, b in found] == [
        ("MIT", "Released under the MIT License."), ("Apache-2.0", "Licensed under the Apache License, Version 2.0.")]
    assert names("LICENSED UNDER CC BY-NC 4.0") == ["CC-BY-NC-4.0"]
    assert names("The license of this work is unclear. Licensed under no terms.") == []


def test_wrapped_sentences_and_the_longest_rule():
    wrapped = "\n".join(" ".join(w) for w in zip(*[iter((MIT[0] + ":\n\n" + MIT[1] + ". x y z w v u t s").split())] * 9))
    assert names(wrapped) == ["MIT"]
    bsd = [s for s, name in SENTENCES.items() if name.startswith("bsd")]
    assert names(". ".join(bsd) + ".") == ["BSD-3-Clause"]
    assert names(". ".join(bsd[:3]) + ".") == ["BSD-2-Clause"]
    assert names(bsd[1] + ".") == []


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "word " * 50000 + "\nReleased under the MIT License.", "x"), (None, "Released under the MIT License.", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, licences string")
    got = [[x["licence"] for x in r["licences"]] for r in scan_licences(df).collect()]
    assert got == [[], [], ["MIT"], ["MIT"]]
    assert scan_licences(df.limit(0)).count() == 0


def test_reserved_rights_stand_alone_or_belong_to_the_notice_behind_them():
    reserved = ["LicenseRef-All-Rights-Reserved"]
    for text in ("All rights reserved.", "Some prose.\nCopyright 2020 A. Writer. All rights\nreserved.", "© 2020 A. Writer, All Rights Reserved"):
        assert names(text) == reserved
    assert names("Copyright 2020 A. Writer. All rights reserved.\nLicensed under the MIT License.") == ["MIT"]
    assert names("All rights reserved.\nMore prose.\nLicensed under the MIT License.") == [*reserved, "MIT"]
    assert names("They said all rights reserved seats were sold.") == []


def test_other_openings_and_licences():
    lesser = ("This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\nLicense as "
              "published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.")
    notices = {"This software is released under the MIT License": "MIT", "Node.js is available under the\nMIT license.": "MIT", lesser: "LGPL-2.1-or-later",
               "This project is licensed under the MIT License - see the LICENSE file for details.": "MIT",
               "Licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0-only", "SPDX-License-Identifier: LGPL-3.0-or-later": "LGPL-3.0-or-later",
               lesser.replace("Lesser", "Affero").replace("2.1", "3"): "AGPL-3.0-or-later", "Distributed under the Boost Software License, Version 1.0.": "BSL-1.0",
               "Except where otherwise noted, content on this site is licensed under a Creative Commons Attribution 4.0 International license.": "CC-BY-4.0"}
    assert {text: names(text) for text in notices} == {text: [licence] for text, licence in notices.items()}
    assert names("This is not licensed under the MIT License.") == []
    assert names("---\n" * 100000) == []
