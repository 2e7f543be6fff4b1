"""Which licence covers each file: notices by TF-IDF cosine, else the nearest licence file above.

The notices of a file are its comment blocks that speak of a licence, the text
from the first line that does to the last, and each such line; of a licence file
also the whole text. Notices become sparse TF-IDF vectors over the words of the
templates and are compared with each template: full licence texts, standard file
headers, SPDX lines and one-line notices. An SPDX line counts before a longer
notice, and that before a single line, which may only mention a licence.
A file without a notice of its own takes the licence of the licence file in
its own directory or the nearest one above, found by joining on directories.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence
from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crustflow.llm.support import Scratch, column

#: Notices as projects write them, by SPDX identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("Proprietary", "Copyright. All rights reserved."),
)
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty
of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details.
You should have received a copy of the GNU {name} along with this {work}. If not, see <https://www.gnu.org/licenses/>."""
GNU_LICENCES = (
    ("GPL-2.0", "program", "General Public License", "2"),
    ("GPL-3.0", "program", "General Public License", "3"),
    ("LGPL-2.1", "library", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "library", "Lesser General Public License", "3"),
    ("LGPL-2.1", "program", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "program", "Lesser General Public License", "3"),
    ("AGPL-3.0", "program", "Affero General Public License", "3"),
)
#: What the Affero licence has beside the words of the GPL.
NETWORK_CLAUSE = """Remote Network Interaction. Notwithstanding any other provision of this License, if you modify the Program,
your modified version must prominently offer all users interacting with it remotely through a computer network an
opportunity to receive the Corresponding Source of your version by providing access to the Corresponding Source from a
network server at no charge, through some standard or customary means of facilitating copying of software."""


def _templates() -> tuple[tuple[str, str], ...]:
    """(licence, text) of one-line notices, file headers, SPDX lines and full texts."""
    headers = [("Apache-2.0", APACHE_HEADER)]
    headers += [(key, GNU_HEADER.format(work=work, name=name, version=version)) for key, work, name, version in GNU_LICENCES]
    folder = resources("crustflow.llm") / "license_texts"
    full = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in sorted(folder.iterdir(), key=lambda f: f.name)}
    affero = re.sub(r"(?i)GNU General", "GNU Affero General", full["GPL-3.0"])
    full["AGPL-3.0"] = f"{affero}\n{NETWORK_CLAUSE}"
    keys = sorted({key for key, _ in NOTICES if key != "Proprietary"} | set(full))
    spdx = [(key, key) for key in keys]
    spdx += [(key, key + end) for key in keys if "GPL" in key for end in ("-only", "-or-later")]
    return (*NOTICES, *headers, *((key, f"SPDX-License-Identifier: {name}") for key, name in spdx), *full.items())


TEMPLATES = _templates()
#: Long texts share their common words with any other; a template of so many words needs the higher similarity.
LONG_TEMPLATE, LEAST_LONG = 600, 0.9
SPEAKS_OF_LICENCE = r"[Ll]icen[cs]e|LICEN[CS]E|[Cc]opyright|COPYRIGHT|SPDX|[Pp]ermission is|[Rr]edistribut|public domain"
LICENCE_FILE = r"(?i)^(un)?licen[cs]e|^copying"
SPDX_LINE = r"SPDX-License-Identifier:"
#: A delimited comment or a run of lines with a comment mark; one that is never closed ends with the text.
COMMENT_BLOCK = (
    r"(?mid)^[ \t]*+(?:/\*[\s\S]*?(?:\*/|\z)|<!--[\s\S]*?(?:-->|\z)|\"\"\"[\s\S]*?(?:\"\"\"|\z)|'''[\s\S]*?(?:'''|\z))"
    r"|(?:^[ \t]*+(?:#|//|--|;|%|!|dnl\b|rem\b).*+\n?+)++"
)
TERM = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"


def _template_terms(templates: Sequence[tuple[str, str]]) -> tuple[list[tuple], float]:
    """(template, licence, term, weight, idf) with vectors of length one, and the idf of a word in no template."""
    counts = [Counter(re.findall(TERM, text.lower())) for _, text in templates]
    seen = Counter(term for c in counts for term in c)
    idf = {t: math.log((1 + len(templates)) / (1 + n)) + 1 for t, n in seen.items()}
    rows = []
    for place, ((licence, _), terms) in enumerate(zip(templates, counts)):
        length = math.sqrt(sum((n * idf[t]) ** 2 for t, n in terms.items()))
        rows += [(place, licence, t, n * idf[t] / length, idf[t]) for t, n in terms.items()]
    return rows, math.log(1 + len(templates)) + 1


def notice_licences(
    notices: DataFrame, least: float, templates: Sequence[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """(file, licence, similarity) of the best template for the ``notice`` texts of each ``file``, if similar enough.

    Each notice has a ``part`` number and a ``rank``; those of a higher rank count first. That all
    rights are reserved counts only where no licence is granted.
    """
    rows, unknown = _template_terms(templates)
    terms = notices.sparkSession.createDataFrame(
        rows, "template int, licence string, term string, weight double, idf double"
    )
    words = F.explode(F.regexp_extract_all(F.lower("notice"), F.lit(TERM), F.lit(0)))
    counted = notices.select("file", "rank", "part", words.alias("term")).groupBy("file", "rank", "part", "term").agg(F.count(F.lit(1)).alias("n"))
    weights = terms.groupBy("term").agg(
        F.first("idf").alias("idf"), F.collect_list(F.struct("template", "licence", "weight")).alias("in_templates")
    )
    weighted = counted.join(weights, "term", "left").withColumn("value", F.col("n") * F.coalesce("idf", F.lit(unknown)))
    lengths = weighted.groupBy("file", "rank", "part").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("length"))
    products = (
        weighted.select("file", "rank", "part", "value", F.explode("in_templates").alias("t"))
        .groupBy("file", "rank", "part", "t.template", "t.licence")
        .agg(F.sum(F.col("value") * F.col("t.weight")).alias("product"))
    )
    # rounded, so that the order of a sum does not decide between equals
    similar = products.join(lengths, ["file", "rank", "part"]).withColumn(
        "similarity", F.round(F.col("product") / F.col("length"), 9)
    )
    long = [place for place, (_, text) in enumerate(templates) if len(text.split()) >= LONG_TEMPLATE]
    enough = F.when(F.col("template").isin(long), F.lit(max(least, LEAST_LONG))).otherwise(F.lit(least))
    granted = (F.col("licence") != "Proprietary").alias("granted")
    best = F.max(F.struct(granted, "rank", "similarity", (-F.col("template")).alias("first"), "licence")).alias("best")
    return similar.filter(F.col("similarity") >= enough).groupBy("file").agg(best).select("file", "best.licence", "best.similarity")


def _directories(path: Column) -> Column:
    """The directory of a path and all above it, the root as an empty string."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))


def scan_licences(files: DataFrame, least: float = 0.6, path: str = "path", text: str = "text") -> DataFrame:
    """(path, licence, similarity, found_in) for each file path.

    ``found_in`` is the file itself, the licence file it inherits from, or
    NULL if neither has a known licence. Texts of repeated paths are taken
    together; files with a NULL path are left out. NULL and empty texts have
    no notice. If a directory has several licence files, the one most like a
    template counts.
    """
    scratch = Scratch(files.sparkSession, "licences")
    rows = files.select(column(files, path).alias("file"), F.coalesce(column(files, text), F.lit("")).alias("text")).filter(
        "file is not null"
    )
    is_licence = F.element_at(F.split("file", "/"), -1).rlike(LICENCE_FILE)
    speaks = F.col("text").rlike(SPEAKS_OF_LICENCE)
    lines = F.split("text", "\n")
    places = F.filter(F.transform(lines, lambda line, i: F.when(line.rlike(SPEAKS_OF_LICENCE), i)), lambda i: i.isNotNull())
    speaking = rows.filter(speaks).select("file", is_licence.alias("whole"), "text", lines.alias("lines"), places.alias("places"))
    first, last = F.element_at("places", 1), F.element_at("places", -1)
    blocks = F.filter(
        F.regexp_extract_all("text", F.lit(COMMENT_BLOCK), F.lit(0)), lambda block: block.rlike(SPEAKS_OF_LICENCE) & block.contains("\n")
    )
    span = F.array_join(F.slice("lines", first + 1, last - first + 1), "\n")
    long = F.concat(blocks, F.when(last > first, F.array(span)).otherwise(F.array()), F.when(F.col("whole"), F.array("text")).otherwise(F.array()))
    single = F.transform("places", lambda i: F.get("lines", i))
    # the lines taken together also count as one short notice, as it may be spread over other text
    short = F.array_distinct(F.when(F.col("whole"), single).otherwise(F.array_append(single, F.array_join(single, " "))))

    def ranked(notices: Column, rank) -> Column:
        return F.transform(notices, lambda n: F.struct(rank(n).cast("int").alias("rank"), n.alias("notice")))

    parts = F.concat(
        ranked(F.array_distinct(long), lambda n: F.lit(1)), ranked(short, lambda n: F.when(n.contains(SPDX_LINE), 2).otherwise(0))
    )
    notices = speaking.select("file", F.posexplode(parts).alias("part", "n")).select("file", "part", "n.rank", "n.notice")
    own = scratch.keep(notice_licences(notices, least), "own")
    directory = F.regexp_replace("file", r"/?[^/]*\z", "")
    above = own.filter(is_licence).groupBy(directory.alias("directory")).agg(
        F.max(F.struct("similarity", "licence", "file")).alias("from")
    )
    paths = rows.select("file").distinct()
    inherited = (
        paths.join(own, "file", "left_anti")
        .select("file", F.posexplode(_directories(F.col("file"))).alias("depth", "directory"))
        .join(above, "directory")
        .groupBy("file")
        .agg(F.max(F.struct("depth", "from")).alias("nearest"))
        .select("file", "nearest.from.licence", "nearest.from.similarity", F.col("nearest.from.file").alias("found_in"))
    )
    found = own.withColumn("found_in", F.col("file")).unionByName(inherited)
    return paths.join(found, "file", "left").withColumnRenamed("file", "path")
