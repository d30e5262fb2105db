"""Licences of files: texts compared with known licences, then inherited by folder.

An SPDX tag names the licence itself. Without one, a text that speaks of a licence
is compared as a whole with full licence texts and standard headers, and so is each
run of its paragraphs that do; the closest one decides. Only if none is close do
single sentences count, against short notices, and a bare reservation of rights
comes last. Licences share most of their words, so the words that name one must
agree as well: a text close to a known licence but under another name is neither. Texts are compared by the
cosine of sparse TF-IDF vectors, weighted by how many files in the whole corpus
hold a term where they speak of a licence. A file without a licence of its own
takes that of the nearest folder above it that has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files as package_files

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .common import whole_text

MATCH = 0.6  # for a sentence
WHOLE_MATCH = 0.75  # for a longer passage, which shares more common words by chance
_GNU_HEADER = """This {what} is free software: you can redistribute it and/or modify it under the terms of the
GNU {kind} Public License as published by the Free Software Foundation, {version}.
This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public License for more details.
You should have received a copy of the GNU {kind} Public License along with this {what}. {end}"""
_GNU_VERSIONS = ("either version {} of the License, or (at your option) any later version", "version {} of the License")
_GNU_ENDS = (
    "If not, see <https://www.gnu.org/licenses/>.",
    "If not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.",
)
_GNU = (
    ("GPL-2.0", "program", "General", "2"),
    ("GPL-3.0", "program", "General", "3"),
    ("LGPL-2.1", "library", "Lesser General", "2.1"),
    ("LGPL-3.0", "library", "Lesser General", "3"),
    ("AGPL-3.0", "program", "Affero General", "3"),
)
HEADERS = (
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.""",
    ),
    (
        "Apache-2.0",
        """Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the
NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF licenses this
file to You under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.""",
    ),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    *(
        (name, _GNU_HEADER.format(what=what, kind=kind, version=version.format(number), end=end))
        for name, what, kind, number in _GNU
        for version in _GNU_VERSIONS
        for end in _GNU_ENDS
    ),
)
# Short notices in common use, several per licence where wordings differ.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal"),
)
# Words that name a licence. Those of them that a notice has must be in a sentence taken for it.
NAMES = {
    "Apache-2.0": "apache 2.0",
    "MIT": "mit",
    "BSD-3-Clause": "bsd",
    "GPL-3.0": "gnu general 3",
    "GPL-2.0": "gnu general 2",
    "LGPL-3.0": "gnu lesser 3",
    "LGPL-2.1": "gnu lesser 2.1",
    "AGPL-3.0": "gnu affero 3",
    "MPL-2.0": "mozilla 2.0",
    "CC-BY-4.0": "cc by creative commons attribution 4.0",
    "CC-BY-SA-4.0": "cc by sa 4.0",
    "CC-BY-NC-4.0": "cc by nc 4.0",
    "CC0-1.0": "cc0 1.0",
}
RESERVED = (("Proprietary", "All rights reserved"),)
_CUES = ("licen", "copyright", "all rights reserved", "public domain", "permission is hereby", "redistribution and use")
_SENTENCE = re.compile(r"(?<=[.!?;])(?<!\b[vV]\.)\s+|\n+")  # "v. 2.0" is one version, not the end of a sentence
_BREAK = re.compile(r"\n(?:[^\w\n]*\n)+")  # lines of comment marks alone part paragraphs too
_TERM = re.compile(r"[a-z]+|[0-9]+(?:\.[0-9]+)*")
_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*\(?([\w.+-]+(?: (?:OR|AND|WITH) [\w.+-]+)*)", re.I)
_LATER = re.compile(r"(?:-only|-or-later|\+)(?= |$)")
_NOT_NAMED = ("NONE", "NOASSERTION")
_LICENCE_FILE = r"(?i)^(un)?(licen[sc]e|copying|copyright|notice)s?([._-].*)?$"


def full_texts() -> tuple[tuple[str, str], ...]:
    """The licence texts that come with this package, by name."""
    folder = package_files(__package__) / "licence_texts"
    return tuple((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in sorted(folder.iterdir(), key=lambda f: f.name))


def _speaks_of_licence(text: str) -> bool:
    low = text.lower()
    return any(cue in low for cue in _CUES)


def notices(text: str) -> list[str]:
    """Sentences of a text that speak of a licence."""
    return [s.strip() for s in _SENTENCE.split(text) if _speaks_of_licence(s)]


def passages(text: str) -> list[str]:
    """Runs of paragraphs that speak of a licence; a single one between them that does not belongs to the run."""
    paragraphs = _BREAK.split(text)
    runs: list[list[int]] = []
    for i in (i for i, p in enumerate(paragraphs) if _speaks_of_licence(p)):
        if runs and i - runs[-1][1] <= 2:
            runs[-1][1] = i
        else:
            runs.append([i, i])
    return ["\n".join(paragraphs[a : b + 1]) for a, b in runs]


def terms(notice: str) -> list[str]:
    return _TERM.findall(notice.lower())


def tagged(text: str) -> str | None:
    """The licence that a text's first SPDX tag names, without its remark on later versions."""
    tag = _TAG.search(text)
    return _LATER.sub("", tag[1]) if tag and tag[1].upper() not in _NOT_NAMED else None


def public_licence(words: list[str]) -> str | None:
    """Which public licence a text names first, such as ``mozilla`` or ``affero general``."""
    for i in range(1, len(words) - 1):
        if words[i] == "public" and words[i + 1] in ("license", "licence"):
            return " ".join(words[i - 2 : i]) if words[i - 1] == "general" else words[i - 1]
    return None


def same_name(name: str, known: str, found: str) -> bool:
    """Whether a text has the words that name the licence in the known wording."""
    words, wording = terms(found), terms(known)
    asked = public_licence(wording)
    return (asked is None or asked == public_licence(words)) and {*terms(NAMES.get(name, ""))} & {*wording} <= {*words}


class TemplateIndex:
    """TF-IDF vectors of known licences.

    ``seen`` has the number of files, of ``total`` that speak of a licence,
    whose passages on it hold each term.
    """

    def __init__(self, seen: dict[str, int], total: int, texts: tuple[tuple[str, str], ...]):
        # The licences count as files too, so that a small corpus still tells common words from telling ones.
        known = Counter(t for _, text in texts + HEADERS + NOTICES + RESERVED for t in set(terms(text)))
        total += len(texts + HEADERS + NOTICES + RESERVED)
        self.weights = {t: 1 + math.log((total + 1) / (n + seen.get(t, 0) + 1)) for t, n in known.items()}
        self.whole, self.short, self.last = ([(n, t, self.vector(t)) for n, t in k] for k in (texts + HEADERS, NOTICES, RESERVED))

    def vector(self, text: str) -> dict[str, float]:
        """Unit vector of a text. Terms of no licence, such as names of holders, have the least weight."""
        weights = {t: (1 + math.log(n)) * self.weights.get(t, 1.0) for t, n in Counter(terms(text)).items()}
        norm = math.sqrt(sum(w * w for w in weights.values())) or 1.0
        return {t: w / norm for t, w in weights.items()}

    def _closest(self, found: list[str], known: list[tuple[str, str, dict[str, float]]], least: float) -> tuple[str, float] | None:
        """Licence and cosine of the closest pair under the same name; ties go to the first name."""
        vectors = [(f, self.vector(f)) for f in found]
        scores = [(-sum(w * v.get(t, 0.0) for t, w in licence.items()), name, text, f) for name, text, licence in known for f, v in vectors]
        close = sorted(s for s in scores if -s[0] >= least)
        return next(((name, -score) for score, name, text, f in close if same_name(name, text, f)), None)

    def licence(self, text: str) -> tuple[str, float] | None:
        """The licence that a text is or names, and the cosine that decided."""
        if not _speaks_of_licence(text):
            return None
        if name := tagged(text):
            return name, 1.0
        sentences = notices(text)
        return (
            self._closest([text, *passages(text)], self.whole, WHOLE_MATCH)
            or self._closest(sentences, self.short, MATCH)
            or self._closest(sentences, self.last, MATCH)
        )


def _own_licences(files: DataFrame) -> DataFrame:
    """Each file with the licence its own text names, or null."""
    texts = full_texts()
    known = {t for _, text in texts + HEADERS + NOTICES + RESERVED for t in terms(text)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str | None] = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                if found := passages(text.as_py().decode(errors="replace")):
                    seen.update({None, *known.intersection(terms("\n".join(found)))})
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["term", "n"])

    counts = files.select(whole_text()).mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
    seen = {r["term"]: r["n"] for r in counts.collect()}
    index = TemplateIndex(seen, seen.get(None, 0), texts)

    @F.arrow_udf("struct<licence:string,score:double>")
    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("licence", pa.string()), ("score", pa.float64())])
        for batch in batches:
            best = (index.licence(t.as_py().decode(errors="replace")) for t in batch.cast(pa.binary()))
            yield pa.array([b and {"licence": b[0], "score": b[1]} for b in best], kind)

    return files.select("doc_id", "path", match(whole_text()).alias("own"))


def _folder(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def _folder_licences(files: DataFrame) -> DataFrame:
    """For every folder with files, the licence of the nearest folder at or above it that has a licence file."""
    licence_file = F.element_at(F.split("path", "/"), -1).rlike(_LICENCE_FILE)
    first = F.struct((-F.col("own.score")).alias("s"), "path", F.col("own.licence").alias("licence"))
    licensed = files.where(licence_file & F.col("own").isNotNull()).groupBy("folder").agg(F.min(first).alias("file"))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    climbs = files.select("folder").distinct().select("folder", F.explode(F.array_distinct(above)).alias("ancestor"))
    nearest = climbs.join(licensed.withColumnRenamed("folder", "ancestor"), "ancestor")
    return nearest.groupBy("folder").agg(F.max_by("file", F.length("ancestor")).alias("file"))


def file_licences(files: DataFrame) -> DataFrame:
    """The licence of every file and where it comes from.

    ``files`` has ``doc_id``, ``path`` (folders separated by slashes) and
    ``text``. Returns ``doc_id``, ``path``, ``licence`` (null if none applies),
    ``origin`` (``own`` or ``inherited``), ``score`` (cosine of the passage that
    decided) and ``licence_file`` for inherited ones. A null text has no notice;
    a file without a path inherits nothing; repeated rows are each returned.
    """
    ship_package(files.sparkSession)
    own = _own_licences(files).withColumn("folder", _folder(F.col("path"))).checkpoint()
    joined = own.join(_folder_licences(own), "folder", "left")
    inherited = F.col("own").isNull() & F.col("file").isNotNull()
    return joined.select(
        "doc_id",
        "path",
        F.coalesce("own.licence", "file.licence").alias("licence"),
        F.when(inherited, "inherited").when(F.col("own").isNotNull(), "own").alias("origin"),
        F.coalesce("own.score", -F.col("file.s")).alias("score"),
        F.when(inherited, F.col("file.path")).alias("licence_file"),
    )
