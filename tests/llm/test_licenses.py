"""Licence lookup with texts that differ only in what does not change a licence."""

from __future__ import annotations

import re

from tripledger.llm.licenses import TEXTS, find_licenses

SCHEMA = "doc_id long, text string, digest string, license string"


def test_known_texts_and_notices(spark):
    mit, zlib = ((TEXTS / f"{name}.txt").read_text() for name in ("MIT", "Zlib"))
    spelled = re.sub("license", "licence", mit.upper(), flags=re.I).replace(" ", "\n ")
    spelled = re.sub(r"(?s)COPYRIGHT\s+\(C\).*?HOLDERS>", "Copyright (c) 2020-2024 Jo Doe\n(c) 2019 A. Other\n"
                     "All rights reserved.", spelled, count=1)
    texts = [mit, spelled, zlib.replace("acknowledgment", "acknowledgement"), mit + " And more.", None, "", "...",
             "Some words.\n * Licensed under the Apache Licence, version 2.0\nReleased under the MIT License.\n",
             "This work is licensed under the GNU General Public License, version 3."]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)] + [(4, None, "x", "y")], SCHEMA)
    got = {r.doc_id: (r.text_license, r.line_licenses) for r in find_licenses(docs).collect()}
    assert [got[i][0] for i in range(9)] == ["MIT", "MIT", "Zlib", None, None, None, None, None, "GPL-3.0-only"]
    assert got[7][1] == ["Apache-2.0", "MIT"] and got[8][1] == ["GPL-3.0-only"] and got[4][1] == []
    assert find_licenses(docs.limit(0)).count() == 0


def test_long_licences_and_identifiers(spark):
    gpl, apache = ((TEXTS / f"{name}.txt").read_text() for name in ("GPL-2.0-only", "Apache-2.0"))
    moved = gpl.replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
                        "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA")
    terms = apache[:apache.index("APPENDIX")]
    assert moved != gpl
    whole = [(apache, "Apache-2.0"), (terms, "Apache-2.0"), (gpl, "GPL-2.0-only"), (moved, "GPL-2.0-only"),
             (gpl[:9000], None)]
    lines = [("MPL-2.0", "MPL-2.0"), ("GPL-2.0", "GPL-2.0-only"), ("GPL-2.0+", "GPL-2.0-or-later"),
             ("LGPL-2.1-or-later", "LGPL-2.1-or-later"), ("None-1.0", None)]
    texts = [text for text, _ in whole] + [f"# SPDX-License-Identifier: {name}\nimport os" for name, _ in lines]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in find_licenses(docs).collect()}
    assert [got[i].text_license for i in range(5)] == [name for _, name in whole]
    assert [got[i + 5].line_licenses for i in range(5)] == [[name] if name else [] for _, name in lines]
