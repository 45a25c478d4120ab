"""Licences of files, from their own words or from the nearest licensed folder above.

The whole text of a licence file, every passage on licensing (such as a header,
however its lines wrap) and every single line that speaks of a licence are
compared with licence texts, standard headers and short notices by the cosine
of their TF-IDF weights. Word frequencies are counted over these templates, so
a file's licence does not depend on the other files. An SPDX tag states the
licence outright. A file without a licence of its own takes that of the nearest
folder above it that holds a licence file. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from math import log
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.rows import column, packed, stored, unpacked

#: Short notices as files carry them, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted under the 3-Clause BSD License."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License, CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]
_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name}
as published by the Free Software Foundation, {version}.
This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details.
You should have received a copy of the GNU {name} along with this {work}. If not, see <https://www.gnu.org/licenses/>."""
_GNU = [
    ("GPL-2.0", "program", "General Public License", "2"), ("GPL-3.0", "program", "General Public License", "3"),
    ("LGPL-2.1", "library", "Lesser General Public License", "2.1"), ("LGPL-3.0", "library", "Lesser General Public License", "3"),
    ("AGPL-3.0", "program", "Affero General Public License", "3"),
]
#: Standard headers of source files, by SPDX identifier.
HEADERS = [
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    *[(f"{spdx}-only", _GNU_HEADER.format(work=work, name=name, version=f"version {n} of the License")) for spdx, work, name, n in _GNU],
    *[
        (f"{spdx}-or-later", _GNU_HEADER.format(work=work, name=name, version=f"either version {n} of the License, or (at your option) any later version"))
        for spdx, work, name, n in _GNU
    ],
]
MENTIONS = r"(?i)licen[cs]|copyright|redistribut|warrant|permission|public domain|this software|\bnotice\b|misrepresent"
#: Licence files by name, such as LICENSE, LICENCE.md, COPYING.LESSER, LICENSE-MIT or UNLICENSE; no source files.
LICENSE_FILE = r"(?i)(^|/)(?:(?:un)?licen[cs]es?|copying)(?:\.(?:lesser|lib|mit|apache|bsd|gpl|mpl))?(?:[-_][\w-]*(?:\.\d+)*)?(?:\.(?:txt|md|rst|html?))?$"
#: The licence of files below a licence file that resembles no template.
UNKNOWN = "unknown"
#: What follows in a sentence that denies a licence.
DENIED = r"(?i)\bnot\s+(?:\w+\s+)?(?:licen[cs]ed|released|published|available|distributed)\s+under\b[^.\n]*"
#: Words around a licence's name in files that only name it.
_AROUND_NAMES = r"(?i)\b(?:the|this|project|is|licen[cs]ed?|under|version)\b|[^\p{L}\p{N}.]+"
_LONGEST_NAME = 200
#: The identifier or expression of an SPDX tag that stands at the start of a line or comment.
TAG = r"(?im)^[^\p{L}\p{N}\n]*(?:(?:dnl|rem)\b\W*)?SPDX-License-Identifier:[ \t]*([\w(][\w.+:() \t-]*[\w.+)])"
#: Lines that only name the owner say nothing about the licence.
OWNERS = r"(?im)^\W*(?:copyright\s*(?:\(c\)|©|[\[<{(]?(?:\d{4}|year|yyyy))|\(c\)\s*\d{4}|©|all rights reserved)(?!.*licen[cs]e).*$"
#: The last line of a comment, where other text follows at once.
COMMENT_END = r"(?m)^(?:[ \t]*(?:#|//|--|;|%)[^\n]*|[^\n]*(?:\*/|-->)[ \t\r]*)\n(?![ \t]*(?:#|//|--|;|%))"
BLANK_LINES = r"\n[^\p{L}\p{N}]*\n"
#: Templates are few by nature; more than this many words of them are not broadcast.
BROADCAST_UP_TO = 100_000


def standard_templates() -> list[tuple[str, str]]:
    """``license, text`` of common licences: full texts, headers and short notices."""
    texts = [(file.stem, file.read_text("utf-8")) for file in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]
    # The Affero licence shares nearly all of its wording with the GPL, but for its name.
    affero = dict(texts)["GPL-3.0-only"].replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    return [*texts, ("AGPL-3.0-only", affero), *HEADERS, *NOTICES]


def _terms(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _speaks(text: Column) -> Column:
    return text.rlike(MENTIONS)


def parts(path: Column, text: Column) -> Column:
    """What to compare of a file, as ``width, text``: 2 for a whole licence file, 1 for passages, 0 for lines."""
    sized = lambda width, texts: F.transform(texts, lambda part: F.struct(F.lit(width).alias("width"), part.alias("text")))
    blocks = F.split(F.regexp_replace(text, COMMENT_END, "$0\n"), BLANK_LINES)
    # Neighbouring blocks on licensing form one passage; a separator takes the place of all others.
    joined = F.array_join(F.transform(blocks, lambda block: F.when(_speaks(block), block).otherwise("\x1e")), "\n")
    whole = F.when(path.rlike(LICENSE_FILE), F.array(text)).otherwise(F.array().cast("array<string>"))
    none = F.array().cast("array<struct<width:int,text:string>>")
    inner = F.when(_speaks(text), F.concat(sized(1, F.filter(F.split(joined, "\x1e"), _speaks)), sized(0, F.filter(F.split(text, "\n"), _speaks)))).otherwise(none)
    return F.array_distinct(F.concat(sized(2, whole), inner))


def resembling(texts: DataFrame, templates: DataFrame, least: float) -> DataFrame:
    """``key, license, cosine`` for each distinct one of ``texts(key, text)`` that resembles a template."""
    models = templates.select("license", F.regexp_replace("text", OWNERS, "").alias("text")).distinct()
    rare = log(models.count() + 1) + 1
    known = models.select(F.struct("license", F.xxhash64("text").alias("hash")).alias("template"), F.explode(_terms(F.col("text"))).alias("term"))
    known = known.groupBy("template", "term").agg(F.count(F.lit(1)).alias("tf"))
    known = known.join(known.groupBy("term").agg((F.lit(rare) - F.log(F.count(F.lit(1)) + 1)).alias("idf")), "term").withColumn("weight", F.col("tf") * F.col("idf"))
    length = known.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    share = F.struct("template", (F.col("weight") / F.col("length")).alias("share"))
    words = stored(known.join(length, "template").groupBy("term").agg(F.first("idf").alias("idf"), F.collect_list(share).alias("shares")), "license-words")
    if words.limit(BROADCAST_UP_TO + 1).count() <= BROADCAST_UP_TO:
        words = F.broadcast(words)
    # Grouped by key first, so that all later steps find a text's words together.
    ours = texts.groupBy("key").agg(F.first("text").alias("text")).select("key", F.explode(_terms(F.col("text"))).alias("term"))
    ours = ours.groupBy("key", "term").agg(F.count(F.lit(1)).alias("tf")).join(words, "term", "left").withColumn("weight", F.col("tf") * F.coalesce("idf", F.lit(rare)))
    # Without a template: the text with itself, which gives its squared length.
    itself = F.array(F.struct(F.lit(None).cast(words.schema["shares"].dataType.elementType["template"].dataType).alias("template"), F.col("weight").alias("share")))
    pairs = ours.select("key", "weight", F.explode(F.when(F.col("shares").isNull(), itself).otherwise(F.concat(itself, "shares"))).alias("with"))
    dots = pairs.groupBy("key", F.col("with.template").alias("template")).agg(F.sum(F.col("weight") * F.col("with.share")).alias("dot"))
    best = F.max(F.when(F.col("template").isNotNull(), F.struct(F.round("dot", 9).alias("dot"), F.col("template.license").alias("license"))))
    compared = dots.groupBy("key").agg(best.alias("best"), F.max(F.when(F.col("template").isNull(), F.col("dot"))).alias("squared"))
    return compared.select("key", "best.license", (F.col("best.dot") / F.sqrt("squared")).alias("cosine")).where(F.col("cosine") >= least)


def own_licenses(files: DataFrame, templates: DataFrame, least: float) -> DataFrame:
    """``file, own`` for each of ``files(path, text)`` with a licence of its own; ``file`` is its path and text hash."""
    file = F.struct("path", F.xxhash64("text").alias("text_hash")).alias("file")
    said = F.regexp_replace("part.text", DENIED, "")
    found = files.select(file, F.explode(parts(F.col("path"), F.col("text"))).alias("part")).select(
        "file", "part.width", F.when(F.col("part.width") > 0, F.regexp_replace(said, OWNERS, "")).otherwise(said).alias("text")
    )
    found = stored(found.withColumn("key", F.md5("text")), "license-parts")
    judged = found.select("file", "width", "key").join(resembling(found.select("key", "text"), templates, least), "key").select("file", "width", "cosine", "license")
    names = F.broadcast(templates.select(F.col("license").alias("name")).distinct())
    tags = files.select(file, F.regexp_extract("text", TAG, 1).alias("tag")).where("tag != ''").join(names, F.lower("tag") == F.lower("name"), "left")
    stated = tags.select("file", F.lit(3).alias("width"), F.lit(1.0).alias("cosine"), F.coalesce("name", "tag").alias("license"))
    bare = lambda text: F.lower(F.regexp_replace(text, _AROUND_NAMES, ""))
    named = files.where(F.col("path").rlike(LICENSE_FILE) & (F.length("text") <= _LONGEST_NAME)).select(file, bare("text").alias("bare"))
    named = named.join(names, F.col("bare") == bare("name")).select("file", F.lit(2).alias("width"), F.lit(1.0).alias("cosine"), F.col("name").alias("license"))
    return judged.unionByName(stated).unionByName(named).groupBy("file").agg(F.max(F.struct("width", "cosine", "license")).alias("best")).select("file", F.col("best.license").alias("own"))


def folders(path: Column) -> Column:
    """All folders above a path, the root as an empty text."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def scan_licenses(files: DataFrame, templates: DataFrame, path_col: str = "path", text_col: str = "text", least: float = 0.8) -> DataFrame:
    """Add ``license`` and ``license_from`` to every file.

    ``templates(license, text)`` holds the texts, headers and notices to look
    for. A file's own licence is the one its SPDX tag states, else that of the
    widest part with a cosine of at least ``least``: the whole licence file, a
    passage, a line (among equals the most similar, then the last by name). Other files take the licence of the nearest folder above
    that holds a licence file, which is ``unknown`` if none there is recognised. ``license_from`` is the file's own path, the
    licence file inherited from (recognised ones first, then by path), or null where none is
    found. Files without a path inherit nothing; null texts hold no licence. Input columns of the
    new names are replaced; repeated rows each get their result.
    """
    files = files.drop("license", "license_from")
    plain = files.select(column(path_col).alias("path"), column(text_col).alias("text"))
    own = stored(own_licenses(plain, templates, least), "file-licenses")
    named = plain.where(F.col("path").rlike(LICENSE_FILE)).select(F.struct("path", F.xxhash64("text").alias("text_hash")).alias("file"))
    holder = F.struct(F.col("own").isNull().alias("unknown"), F.col("file.path").alias("holder"), F.coalesce("own", F.lit(UNKNOWN)).alias("license"))
    holders = named.join(own, "file", "left").groupBy(F.regexp_replace("file.path", r"/?[^/]*$", "").alias("folder")).agg(F.min(holder).alias("held"))
    # Folders are far fewer than files: look up each folder once, then hand its answer to the files in it.
    parents = plain.select(F.regexp_replace("path", r"/?[^/]*$", "").alias("parent")).where("parent is not null").distinct()
    above = parents.select("parent", F.explode(folders(F.concat("parent", F.lit("/")))).alias("folder")).unionByName(parents.withColumn("folder", F.col("parent"))).distinct()
    nearest = above.join(holders, "folder").groupBy("parent").agg(F.max_by("held", F.length("folder")).alias("held"))
    rows = files.select(
        packed(files, set()).alias("row"), column(path_col).alias("path"),
        F.struct(column(path_col).alias("path"), F.xxhash64(column(text_col)).alias("text_hash")).alias("file"),
        F.regexp_replace(column(path_col), r"/?[^/]*$", "").alias("parent"),
    )
    done = rows.join(own, "file", "left").join(nearest, "parent", "left")
    return done.select(
        *unpacked(files, "row", {}), F.coalesce("own", "held.license").alias("license"),
        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("held.holder")).alias("license_from"),
    )
