"""Licence digests of changed copies, notices in documents, and odd texts."""

import textwrap

from campusflow.llm.licence_texts import BSD_2, BSD_3, ISC, MIT, ZLIB, long_texts
from campusflow.llm.licences import document_licences, known_digests, scan_licences


def test_changed_copies_and_odd_rows(spark):
    changed = "Copyright (c) 2020 A. Person\n\n" + MIT.upper().replace(",", "").replace("SUBLICENSE", "sub-licence").replace("  ", "\n")
    rows = [(1, changed), (2, MIT + " More."), (3, None), (4, ""), (5, "..."), (6, "Some prose.\nReleased under the MIT Licence\nMore.\nLicensed under CC BY-NC 4.0."), (6, "twice"), (8, "x " * 50000)]
    docs = spark.createDataFrame([(d, t, "z") for d, t in rows], "doc_id long, text string, license_id string")
    got = sorted((r.doc_id, r.license_id or "", r.notices) for r in scan_licences(docs, known_digests(spark)).collect())
    assert got[0][:2] == (1, "MIT") and [g[1] for g in got[1:]] == [""] * 7
    assert (6, "", ["CC-BY-NC-4.0", "MIT"]) in got and (6, "", []) in got
    assert scan_licences(docs.limit(0), known_digests(spark)).count() == 0


def test_every_document(spark, sf001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    notices = {"Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Released under the MIT License.": "MIT", "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
               "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only"}
    got = {r.doc_id: r.notices for r in document_licences(spark, sf001).collect()}
    assert got == {d: sorted({notices[line] for line in t.split("\n") if line in notices}) for d, t in docs.items()} and any(got.values())


def test_line_width_does_not_matter(spark):
    holder = "Copyright (c) 2021, A. Author\nAll rights reserved.\n\n"  # made up
    wrapped = [(k, name, holder + "\n".join(textwrap.wrap(text, width))) for k, (name, text, width) in enumerate(
        (name, text, width) for name, text in (("BSD-3-Clause", BSD_3), ("BSD-2-Clause", BSD_2), ("MIT", MIT)) for width in range(40, 100, 3))]
    docs = spark.createDataFrame([(k, text) for k, _, text in wrapped], "doc_id long, text string")
    found = {r.doc_id: r.license_id for r in scan_licences(docs, known_digests(spark)).collect()}
    assert found == {k: name for k, name, _ in wrapped}


def test_long_licences_in_any_line_width(spark):
    holder = lambda part: any(x in part.lower() for x in ("(c)", "all rights reserved", "copyright [yyyy]"))
    wrap = lambda text, width: "\n\n".join(x if holder(x) else textwrap.fill(x, width) for x in text.split("\n\n"))
    rows = [(name, wrap(text, width) if width else text) for name, text in long_texts() for width in (0, *range(50, 100, 7))]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    got = scan_licences(docs, known_digests(spark)).where("license_id IS NULL OR license_id != doc_id").select("doc_id", "license_id").distinct().collect()
    assert not got and {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"} <= {name for name, _ in rows}


def test_whole_licences_on_one_line_among_other_text(spark):
    texts = {"MIT": MIT, "ISC": ISC, "Zlib": ZLIB, "BSD-2-Clause": BSD_2, "BSD-3-Clause": BSD_3, "GPL-3.0-only": dict(long_texts()[::-1])["GPL-3.0-only"]}
    docs = spark.createDataFrame([(k, f"Some prose.\n  {' '.join(v.split())} \r\n\nMore.") for k, v in texts.items()], "doc_id string, text string")
    assert {r.doc_id: r.notices for r in scan_licences(docs, known_digests(spark)).collect()} == {k: [k] for k in texts}
    own = known_digests(spark, [("Own", "Do as you like.")])
    assert scan_licences(spark.createDataFrame([(1, "A\ndo as you like\nB")], "doc_id long, text string"), own).first().notices == ["Own"]


def test_headings_names_and_stated_identifiers(spark):
    # Made-up holders and projects.
    named = BSD_3.replace("the copyright holder nor", "Some Project, Inc. nor").replace("BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "BY A. PERSON")
    whole = [("MIT", f"{heading}\n\nCopyright (c) 2020 A. Person\n\n{MIT}") for heading in ("The MIT License (MIT)", "The MIT License", "(The MIT License)")]
    whole += [("BSD-3-Clause", "Copyright (c) 2020, A. Person\n\n" + textwrap.fill(named, 70)), ("BSD-3-Clause", "New BSD License\n\n" + named),
              (None, named.replace("endorse or promote", "endorse")), (None, "The XYZ License\n\n" + MIT)]
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(whole)], "doc_id long, text string")
    assert {r.doc_id: r.license_id for r in scan_licences(docs, known_digests(spark)).collect()} == {k: name for k, (name, _) in enumerate(whole)}
    code = "// SPDX-License-Identifier: Apache-2.0\nint x;\n/* SPDX-License-Identifier: GPL-2.0-or-later */\n# SPDX-License-Identifier: GPL-2.0+\n# SPDX-License-Identifier: None-1.0"
    assert scan_licences(spark.createDataFrame([(1, code)], "doc_id long, text string"), known_digests(spark)).first().notices == ["Apache-2.0", "GPL-2.0", "GPL-2.0-or-later"]
