"""Find known licences by the digest of a whole text in canonical form.

Copies of one licence differ in case, punctuation, line breaks, the copyright holder and
British or American spelling.  All this is levelled out before hashing, so that every copy
has the digest of the known text, and an equality join finds it.  A document may be a licence
as a whole, or hold notices; so each of its lines is looked up as a text of its own as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that count as the same word, American form second.
SPELLINGS = (("licence", "license"), ("licences", "licenses"), ("licenced", "licensed"),
             ("sublicence", "sublicense"), ("merchantibility", "merchantability"),
             ("acknowledgement", "acknowledgment"), ("favour", "favor"), ("whilst", "while"), ("https", "http"))

# One-line notices by SPDX identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Released under the MIT License."),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("GPL-3.0-or-later", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 "
                     "International License."),
)
TEXTS = Path(__file__).parent / "licence_texts"     # whole licences, a file for each SPDX identifier
MORE_TITLES = {"MIT": ("The MIT License", "The MIT License (MIT)"), "ISC": ("The ISC License",),
               "BSD-2-Clause": ("The BSD License", "Simplified BSD License", "The 2-Clause BSD License"),
               "BSD-3-Clause": ("BSD License", "New BSD License", "The 3-Clause BSD License")}

# A copyright line names a year or a holder; the licence's own sentences about copyright stay.
COPYRIGHT_LINE = (r"(?m)^[^\w\n]*(?:(?i:copyright|\(c\)|©)[ \t]*(?:(?i:\(c\)|by\b|holder:)|[©0-9\[<{])"
                  r"|(?i:copyright|©)[ \t]+(?!(?i:licen[cs]e|notice|holder|owner|law|act|statement|and|or)s?\b)\p{Lu}"
                  r"|(?i:all rights reserved)[^\w\n]*$).*$")
# Places where a licence names its holder, as they stand in canonical form.
HOLDERS = ((r"neither the name of .{1,100}? nor the names of its contributors",
            "neither the name of the copyright holder nor the names of its contributors"),
           (r"this software is provided by .{1,100}? as is", "this software is provided by the copyright holders as is"),
           (r"in no event shall .{1,100}? be liable", "in no event shall the copyright holder be liable"))


def canonical_lines(text: Column) -> Column:
    """Lines in lower case with single spaces, without copyright lines and in American spelling."""
    plain = F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT_LINE, "")), r"[^\p{L}\p{N}\n]+", " ")
    american = plain
    for british, new in SPELLINGS:
        american = F.regexp_replace(american, rf"\b{british}\b", new)
    plain = F.when(plain.rlike("|".join(british for british, _ in SPELLINGS)), american).otherwise(plain)
    return F.filter(F.transform(F.split(plain, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def canonical(text: Column) -> Column:
    """The whole text in canonical form; see `canonical_lines`.  Holders within it are levelled out too."""
    plain = F.array_join(canonical_lines(text), " ")
    levelled = plain
    for named, neutral in HOLDERS:
        levelled = F.regexp_replace(levelled, named, neutral)
    return F.when(plain.contains("redistributions of source code"), levelled).otherwise(plain)


def licence_texts() -> list[tuple[str, str]]:
    """(licence, text) of every whole licence, in the layouts that are in use.

    These are: with its title, another title or none; with and without the instructions after
    its terms; and with conditions that are numbered or not.
    """
    found = []
    for path in sorted(TEXTS.glob("*.txt")):
        text = path.read_text().strip()
        terms = re.split(r"(?m)^\s*END OF TERMS AND CONDITIONS\s*$", text)[0]
        for body in dict.fromkeys((text, terms, f"{terms}\nEND OF TERMS AND CONDITIONS")
                                  if terms != text else (text,)):
            untitled = re.split(r"\n\s*\n", body, maxsplit=1)[1]
            titled = [body, untitled, *(f"{title}\n\n{untitled}" for title in MORE_TITLES.get(path.stem, ()))]
            found += [(path.stem, layout) for whole in titled
                      for layout in (whole, re.sub(r"(?m)^\s*\d\.\s", "", whole))]
    return found


def known_licences(spark: SparkSession, texts: Iterable[tuple[str, str]] | None = None) -> DataFrame:
    """(digest, licence) of known texts, given as pairs of identifier and text; by default all of the library's."""
    return (spark.createDataFrame(list(texts or [*NOTICES, *licence_texts()]), "licence string, text string")
            .select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "licence").distinct())


def licence_matches(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, digest, licence, notices) of every row of `docs`.

    `licence` is the known licence that the whole text is, null if none; `notices` lists the
    licences whose text is one of its lines.  Null texts count as empty and match nothing.
    Rows that repeat a doc_id have their notices together.
    """
    whole = F.sha2(canonical(F.coalesce("text", F.lit(""))), 256)
    rows = docs.select("doc_id", whole.alias("digest"))
    lines = (docs.select("doc_id", F.explode(canonical_lines(F.col("text"))).alias("line"))
             .select("doc_id", F.sha2("line", 256).alias("digest")))
    notices = (lines.join(known, "digest").groupBy("doc_id")
               .agg(F.array_sort(F.collect_set("licence")).alias("notices")))
    texts = known.groupBy("digest").agg(F.min("licence").alias("licence"))
    return (rows.join(texts, "digest", "left").join(notices, "doc_id", "left")
            .select("doc_id", "digest", "licence",
                    F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))
