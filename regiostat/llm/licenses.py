"""Licences of files: from their own notices, else from the nearest licence file above them."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiostat.operators.joins import broadcast_if_small
from regiostat.session import materialize

GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by"
    " the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.
"""
BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."""
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
GNU = {"GPL": ("General Public License", ("2", "3")), "LGPL": ("Lesser General Public License", ("2.1", "3")), "AGPL": ("Affero General Public License", ("3",))}
SHORT_NAMES = ("MIT", "ISC", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0")

#: Notices, file headers and short licences as authors write them, each with the licence's usual short name.
NOTICES = (
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", MIT_TEXT),
    ("ISC", ISC_TEXT),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0"),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
        " You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-2-Clause", BSD_CONDITIONS + BSD_WARRANTY),
    ("BSD-3-Clause", BSD_CONDITIONS + BSD_NAMES + BSD_WARRANTY),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, version 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    # a notice may leave the version out
    *((name, f"GNU {title}") for name, (title, _) in GNU.items()),
    *((f"{name}-{float(version)}", f"{start} GNU {title}, version {version}") for name, (title, versions) in GNU.items() for version in versions for start in ("", "licensed under the")),
    *((f"{name}-{float(version)}", GNU_HEADER.format(title, version)) for name, (title, versions) in GNU.items() for version in versions),
    *((f"{name}-{float(version)}", f"License {name}v{version}") for name, (_, versions) in GNU.items() for version in versions),
    *((f"CC-{name}-4.0", f"Licensed under CC {name} 4.0") for name in CREATIVE_COMMONS),
    *((f"CC-{name}-4.0", f"Creative Commons {title} 4.0 International {end}") for name, title in CREATIVE_COMMONS.items() for end in ("License", "Public License")),
    *((name, text) for name in SHORT_NAMES for text in (f"License {name}", f"{name} License")),
)
#: Whole licences, a file each, named by the licence.
TEXTS = Path(__file__).parent / "licence_texts"
#: Notices start at, or lie around, one of these words.
WORD = r"licens|\bcc(?:0|\b)|domain|hereby|redistribution\b"
TERM = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
DECLARED = r"(?i:SPDX-License-Identifier):[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)(\.[a-z]+)?$"
#: Notices with more terms than this are compared by runs of three terms, since long texts share most single ones.
LONG = 30
#: The shape of whole texts.
WHOLE = -1


def licence_texts() -> list[tuple[str, str]]:
    """Whole licences with their short names."""
    texts = {path.stem: path.read_text("utf-8") for path in sorted(TEXTS.glob("*.txt"))}
    # the Affero licence is version 3 of the GPL under its own name, but for one section
    texts["AGPL-3.0"] = re.sub(r"(?i)(GNU) (General Public)", r"\1 Affero \2", texts["GPL-3.0"])
    return list(texts.items())


def scan_licenses(files: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, least: float = 0.5, path_column: str = "path", text_column: str = "text") -> DataFrame:
    """The licence of each file.

    An SPDX identifier names the licence by itself, without "only" or "or
    later". Else the words around each licence word, over line ends and comment
    marks, are compared with ``notices`` by the cosine of their TF-IDF weights,
    in windows as long as the notice. Licence files (``LICENSE``, ``COPYING``
    and the like) are also compared as a whole with whole licences. Of all that
    reach ``least``, the closest and longest match counts. A file without a
    notice of its own inherits from the nearest licence file in its directory
    or one above.

    Returns ``row`` (the columns of ``files``, as a struct), ``license``,
    ``score`` (of an own notice) and ``inherited_from`` (the directory of the
    licence file); all null where none is found. A null path has no
    directories, a null text no notice. If a directory has several licence
    files, the best score counts, then the first licence by name.
    """
    path = F.regexp_replace(F.coalesce(files[path_column], F.lit("")), "/+", "/")
    text = F.coalesce(files[text_column], F.lit(""))
    own = files.select(F.struct(*[files[c] for c in files.columns]).alias("row"), path.alias("path"), text.alias("text"), F.xxhash64(path, text).alias("key"))
    best = materialize(_best_notice(own, notices, least), "notices")
    roots = best.where(F.col("path").rlike(LICENCE_FILE)).groupBy(_directory(F.col("path")).alias("directory")).agg(F.min_by("license", F.struct(-F.col("score"), "license")).alias("granted"))
    roots = materialize(roots, "licenses")

    # each directory is looked up once, not each of its files
    homes = own.select(_directory(F.col("path")).alias("home")).distinct().withColumn("directory", F.explode(_ancestors(F.col("home"))))
    nearest = homes.join(broadcast_if_small(roots), "directory").groupBy("home").agg(F.max_by(F.struct("granted", "directory"), F.length("directory")).alias("root"))
    nearest = broadcast_if_small(materialize(nearest, "licenses"))

    joined = own.drop("text").join(broadcast_if_small(best.drop("path")), "key", "left").join(nearest, _directory(F.col("path")) == F.col("home"), "left")
    return joined.select(
        "row",
        F.coalesce("license", "root.granted").alias("license"),
        "score",
        F.when(F.col("license").isNull(), F.col("root.directory")).alias("inherited_from"),
    )


def _directory(path: Column) -> Column:
    """The path up to its last slash, without it; a file at the top lies in the empty directory."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def _ancestors(directory: Column) -> Column:
    """A directory and all above it, up to the empty one."""
    names = F.split(directory, "/")
    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.size(names)), lambda n: F.array_join(F.slice(names, 1, n), "/")))


def _plain(text: str) -> list[str]:
    return re.findall(TERM, text.lower().replace("licenc", "licens"))


def _best_notice(own: DataFrame, notices: Sequence[tuple[str, str]], least: float) -> DataFrame:
    """The licence that each file names itself, with its score; files without one are left out."""
    known, shapes = [], {}
    for name, notice in notices:
        terms = _plain(notice)
        at, word = next((i, found[0]) for i, term in enumerate(terms) if (found := re.search(WORD, term)))
        shape = shapes.setdefault((word, at, len(terms), 3 if len(terms) > LONG else 1), len(shapes))
        known.append((name, shape, 3 if len(terms) > LONG else 1, " ".join(terms)))
    known += [(name, WHOLE, 3, " ".join(_plain(text))) for name, text in licence_texts()]
    before = max(at for _, at, _, _ in shapes)
    span = before + max(length - at for _, at, length, _ in shapes)

    plain = F.regexp_replace(F.lower("text"), "licenc", "licens")
    terms = F.regexp_extract_all(plain, F.lit(TERM), F.lit(0))
    # a passage has its licence word at the same place, behind empty terms if the text starts too late
    likely = own.where(F.col("text").rlike("(?i)licenc|" + WORD)).select("key", "path", F.regexp_extract("text", DECLARED, 1).alias("declared"), F.concat(F.array_repeat(F.lit(""), before), terms).alias("terms"))
    around = F.transform("terms", lambda term, i: F.when(term.rlike(WORD), F.array_join(F.slice("terms", i - before + 1, span), " ")))
    whole = F.when(F.col("path").rlike(LICENCE_FILE), F.array_join(F.slice("terms", before + 1, F.size("terms")), " "))
    likely = materialize(likely.select("key", "path", "declared", F.array_distinct(F.filter(around, lambda passage: passage.isNotNull())).alias("passages"), whole.alias("whole")), "notices")

    # equal passages are scored once, however many files have them
    passages = likely.select(F.explode("passages").alias("passage")).distinct().select(F.xxhash64("passage").alias("id"), F.split("passage", " ").alias("terms"))
    forms = F.array(*[F.struct(F.lit(word).alias("word"), F.lit(before - at + 1).alias("start"), F.lit(length).alias("length"), F.lit(width).alias("width"), F.lit(shape).alias("shape")) for (word, at, length, width), shape in shapes.items()])
    forms = own.sparkSession.range(1).select(F.inline(forms))
    windows = passages.withColumn("word", F.regexp_extract(F.col("terms")[before], WORD, 0)).join(F.broadcast(forms), "word")
    windows = windows.select("id", "shape", "width", F.filter(F.slice("terms", F.col("start"), F.col("length")), lambda term: term != "").alias("terms"))
    texts = likely.where("whole IS NOT NULL").select("whole").distinct().select(F.xxhash64("whole").alias("id"), F.lit(WHOLE).alias("shape"), F.lit(3).alias("width"), F.split("whole", " ").alias("terms"))
    matches = materialize(_matches(windows.union(texts), known, least), "notices")

    ids = F.concat(F.transform("passages", lambda passage: F.xxhash64(passage)), F.array(F.xxhash64("whole")))
    found = likely.select("key", "path", "declared", F.explode(ids).alias("id")).join(broadcast_if_small(matches), "id", "left")
    best = found.groupBy("key", "path", "declared").agg(F.max(F.struct("weight", "score", "license")).alias("best"))
    declared = F.regexp_replace("declared", r"(?i)-only\b|-or-later\b|\+|[.]$", "")
    return best.select(
        "key",
        "path",
        F.when(declared != "", declared).otherwise(F.col("best.license")).alias("license"),
        F.when(declared != "", 1.0).otherwise(F.col("best.score")).alias("score"),
    ).where("license IS NOT NULL")


def _matches(pieces: DataFrame, known: Sequence[tuple[str, int, int, str]], least: float) -> DataFrame:
    """The licence of the best match of each id, with its cosine and weight.

    ``pieces`` has the ``terms`` of an ``id`` for each ``shape``, and is compared
    with the known texts of that shape. A term weighs the more the fewer texts
    have it, and most if none has. The weight of a match grows with that of the
    known text, so that a whole header counts more than a phrase in it.
    """
    rows = F.array(*[F.struct(F.lit(n).alias("notice"), *[F.lit(v).alias(c) for c, v in zip(("license", "shape", "width", "text"), row)]) for n, row in enumerate(known)])
    listed = pieces.sparkSession.range(1).select(F.inline(rows)).withColumn("terms", F.split("text", " ")).drop("text")
    listed = materialize(_grams(listed, "notice", "license", "shape"), "notices")
    weights = listed.groupBy("gram").agg(F.log(1 + len(known) / F.count("*")).alias("weight"))
    weight = F.col("n") * F.coalesce("weight", F.lit(math.log(1 + len(known))))

    theirs = listed.join(F.broadcast(weights), "gram").withColumn("theirs", weight).drop("n", "weight")
    mine = _grams(pieces, "id", "shape").join(F.broadcast(weights), "gram", "left").withColumn("mine", weight).drop("n", "weight")
    size = F.sqrt(F.sum(F.col("mine") * F.col("mine"))).alias("size")
    notice_size = F.sqrt(F.sum(F.col("theirs") * F.col("theirs"))).alias("notice_size")
    shared = mine.join(F.broadcast(theirs), ["shape", "gram"]).groupBy("id", "shape", "notice", "license").agg(F.sum(F.col("mine") * F.col("theirs")).alias("product"))
    sized = shared.join(mine.groupBy("id", "shape").agg(size), ["id", "shape"]).join(F.broadcast(theirs.groupBy("notice").agg(notice_size)), "notice")
    scored = sized.select("id", "license", "notice_size", F.least(F.lit(1.0), F.col("product") / F.col("size") / F.col("notice_size")).alias("score")).where(F.col("score") >= least)
    best = F.max(F.struct((F.col("score") * F.col("score") * F.col("notice_size")).alias("weight"), "score", "license")).alias("best")
    return scored.groupBy("id").agg(best).select("id", "best.*")


def _grams(table: DataFrame, *columns: str) -> DataFrame:
    """How often each term, or run of three terms where ``width`` is 3, occurs in ``terms``."""
    terms = F.col("terms")
    runs = F.transform(F.slice(terms, 1, F.greatest(F.size(terms) - 2, F.lit(0))), lambda term, i: F.concat_ws(" ", term, terms[i + 1], terms[i + 2]))
    return table.select(*columns, F.explode(F.when(F.col("width") == 1, terms).otherwise(runs)).alias("gram")).groupBy(*columns, "gram").agg(F.count("*").alias("n"))
