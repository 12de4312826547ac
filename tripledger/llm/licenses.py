"""Known licence texts in documents, by the digest of their normalised form.

Letter case, punctuation, copyright lines and spelling variants do not change a licence. With these
removed, a text is a known licence exactly when its digest is in the table of known ones, so a
lookup replaces any comparison of texts.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TEXTS = Path(__file__).parent / "license_texts"
# The identifiers of the SPDX licence list 3.27.0. GPL-2.0 and GPL-2.0+ are older forms of GPL-2.0-only and
# GPL-2.0-or-later; the other GNU licences have them too.
IDENTIFIERS = Path(__file__).parent / "spdx_identifiers.txt"
# What follows this line in a licence tells how to apply it and is often left out.
LAST_TERMS = "END OF TERMS AND CONDITIONS"

# Short notices that stand for a licence, by its SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
]

# Spellings that mean the same in a licence: pattern and what it becomes.
SPELLINGS = [
    (r"licence", "license"),
    (r"\bsub licen", "sublicen"),
    (r"\bnon commercial", "noncommercial"),
    (r"\backnowledgement", "acknowledgment"),
    (r"\bauthoris", "authoriz"),
    (r"\bfavour", "favor"),
    (r"\bfulfil\b", "fulfill"),
    (r"\bcopyright owner", "copyright holder"),
    (r"\bhttps\b", "http"),
    # The publisher of the GNU licences has moved.
    (r" (?:51 franklin st(?:reet)? fifth floor boston ma 02110 1301|59 temple place suite 330 boston ma 02111 1307"
     r"|675 mass ave cambridge ma 02139) usa\b", ""),
]

_COPYRIGHT_LINE = (r"(?im)^[^\p{L}\p{N}\n]*(?:copyright[ \t]*(?:\(c\)|©|[0-9<\[{])|\(c\)[ \t]*[0-9]|©|all rights reserved)"
                   r"[^\n]*$")


def normalised(text: F.Column) -> F.Column:
    """Lower-case words with single spaces, without copyright lines, in one spelling."""
    text = F.regexp_replace(text, F.lit(_COPYRIGHT_LINE), F.lit(""))
    text = F.regexp_replace(F.lower(text), F.lit(r"((?:gpl|gfdl)-[0-9.]++)\+"), F.lit("$1-or-later"))
    text = F.trim(F.regexp_replace(text, F.lit(r"[^\p{L}\p{N}]++"), F.lit(" ")))
    for pattern, spelling in SPELLINGS:
        text = F.regexp_replace(text, F.lit(pattern), F.lit(spelling))
    return text


def known_digests(spark: SparkSession) -> DataFrame:
    """(digest, license): the table of known licences; one row per digest."""
    known = NOTICES + [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    known += [(name, text.partition(LAST_TERMS)[0] + LAST_TERMS) for name, text in known if LAST_TERMS in text]
    rows = F.array(*(F.struct(F.lit(name).alias("license"), F.lit(text).alias("text")) for name, text in known))
    names = IDENTIFIERS.read_text(encoding="utf-8").split()
    forms = " ".join(f"{name}:{form}" for name in names for form in sorted({name, name.removesuffix("-only")}))
    notices = F.transform(F.split(F.lit(forms), " "), lambda form: F.struct(
        F.substring_index(form, ":", 1).alias("license"),
        F.concat(F.lit("SPDX-License-Identifier: "), F.substring_index(form, ":", -1)).alias("text")))
    return (spark.range(1).select(F.inline(F.concat(rows, notices)))
            .groupBy(F.sha2(normalised(F.col("text")), 256).alias("digest")).agg(F.min("license").alias("license")))


def find_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, text_license, line_licenses) of each document.

    ``text_license`` names the licence that the whole text is, or is null. ``line_licenses`` lists
    the distinct licences that single lines of the text give notice of. Missing and empty texts
    have none. Rows that repeat both id and text give one result; other columns play no part.
    """
    unit = lambda text, whole: F.struct(text.alias("text"), F.lit(whole).alias("whole"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("(?i)licen[cs]e"))
    units = F.concat(F.array(unit(F.col("text"), True)),
                     F.coalesce(F.transform(lines, lambda line: unit(line, False)), F.array()))
    rows = (docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.inline(units))
            .select("doc_id", "text_key", "whole", F.sha2(normalised(F.col("text")), 256).alias("digest")))
    # The table of known licences is part of this module, so its size is fixed.
    named = rows.join(F.broadcast(known_digests(docs.sparkSession)), "digest", "left")
    return named.groupBy("doc_id", "text_key").agg(
        F.min(F.when(F.col("whole"), F.col("license"))).alias("text_license"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("line_licenses")
    ).drop("text_key")
