import re

import numpy as np
from pyspark.sql import functions as F

from changelake.llm.licenses import HEADERS, NOTICES, RESERVED, TemplateIndex, file_licences, full_texts
from changelake.llm.top_k import exact_top_k, scaled

BSD = """\
Copyright (c) The Regents of the University of California.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
3. Neither the name of the University nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS ``AS IS'' AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED.  IN NO EVENT SHALL THE REGENTS OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY
OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF
SUCH DAMAGE.
"""
APACHE_HEADER = """\
# Copyright 2004 The Authors. All rights reserved.
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
# See the License for the specific language governing permissions and
# limitations under the License.
"""
GPL_HEADER = """\
This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.

You should have received a copy of the GNU General Public License
along with this program.  If not, see <https://www.gnu.org/licenses/>.
"""


def test_top_k_equals_all_products(spark):
    r = np.random.default_rng(2)
    vectors = [(int(i), [float(x) for x in r.normal(size=6).round(1)]) for i in range(700)]
    vectors += [(700, vectors[0][1]), (5, vectors[5][1]), (701, None), (702, [1.0, None] * 3), (703, [float("nan")] * 6), (None, [1.0] * 6), (704, [])]
    table = spark.createDataFrame(vectors, "vec_id long, e array<float>").select("vec_id", scaled(F.col("e")).alias("v"))
    got = sorted(map(tuple, exact_top_k(table, F.col("vec_id") % 50 == 0, k=7, shard_rows=100, block_rows=5).collect()))
    whole = np.floor(np.array([v for _, v in vectors[:701]], np.float32).astype(float) * 1024)
    want = []
    for q in range(0, 701, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(701), -scores)) if i != q][:7]
        want += [(q, n, int(i), int(scores[i])) for n, i in enumerate(best, 1)]
    assert got == sorted(want)
    assert exact_top_k(table.limit(0), F.lit(True)).isEmpty()
    assert exact_top_k(table.where("vec_id < 3"), F.lit(True)).count() == 6


def test_licences_are_found_and_inherited(spark):
    files = [
        (1, "a/LICENSE", "Licensed under the Apache License, Version 2.0."),
        (2, "a/b/c/code.txt", "nothing here"),
        (3, "a/b/own.txt", "Some words.\nReleased under the MIT License."),
        (4, "a/d/COPYING.md", "This work is licensed under the GNU General Public License, version 3."),
        (5, "a/d/e/x.txt", None),
        (6, "z/x.txt", ""),
        (7, None, "plain"),
        (8, "a/b/talk.txt", "My fishing licence ran out last year and so did yours"),
        (8, "a/b/talk.txt", "My fishing licence ran out last year and so did yours"),
    ]
    table = spark.createDataFrame([(*f, "x") for f in files], "doc_id long, path string, text string, licence string")
    got = sorted((r["doc_id"], r["licence"], r["origin"], r["licence_file"]) for r in file_licences(table).collect())
    assert got == [
        (1, "Apache-2.0", "own", None),
        (2, "Apache-2.0", "inherited", "a/LICENSE"),
        (3, "MIT", "own", None),
        (4, "GPL-3.0", "own", None),
        (5, "GPL-3.0", "inherited", "a/d/COPYING.md"),
        (6, None, None, None),
        (7, None, None, None),
        (8, "Apache-2.0", "inherited", "a/LICENSE"),
        (8, "Apache-2.0", "inherited", "a/LICENSE"),
    ]
    assert file_licences(table.limit(0)).isEmpty()


def test_whole_texts_and_headers_decide_before_single_lines(spark):
    code = "\nimport os\n\n\ndef main():\n    return os.getcwd()\n" * 40
    whole = dict(full_texts())
    files = [
        (1, "bsd/LICENSE", BSD),
        (2, "bsd/src/code.py", code),
        (3, "apache/code.py", APACHE_HEADER + code),
        (4, "gpl/code.py", GPL_HEADER + code),
        (5, "gpl/COPYING", whole["GPL-2.0"]),
        (6, "own/LICENSE", "Copyright 2004 The Authors.\nAll rights reserved."),
        (7, "gpl/old.py", GPL_HEADER.replace("version 3", "version 2") + code),
    ]
    table = spark.createDataFrame(files, "doc_id long, path string, text string")
    want = {1: "BSD-3-Clause", 2: "BSD-3-Clause", 3: "Apache-2.0", 4: "GPL-3.0", 5: "GPL-2.0", 6: "Proprietary", 7: "GPL-2.0"}
    assert {r["doc_id"]: r["licence"] for r in file_licences(table).collect()} == want
    # The same holds in a corpus where nearly every file has one and the same header.
    many = spark.range(100, 3000).select("id", F.lit("apache/x.py"), F.lit(APACHE_HEADER))
    found = file_licences(table.unionAll(many)).groupBy("licence").count().collect()
    assert {r["licence"]: r["count"] for r in found} == {"BSD-3-Clause": 2, "Apache-2.0": 2901, "GPL-3.0": 1, "GPL-2.0": 2, "Proprietary": 1}


def test_licences_go_by_their_names():
    whole = dict(full_texts())
    index = TemplateIndex({}, 0, full_texts())
    affero = re.sub("(?i)gnu general public", "GNU Affero General Public", whole["GPL-3.0"])
    cases = {
        "SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
        "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "/* SPDX-License-Identifier: (MIT OR GPL-2.0+) */": "MIT OR GPL-2.0",
        "SPDX-License-Identifier: MPL-2.0": "MPL-2.0",
        "SPDX-License-Identifier: Proprietary": "Proprietary",
        "SPDX-License-Identifier: NOASSERTION": None,
        "Licensed under the Eclipse Public License, Version 2.0": None,
        "Licensed under the Apache License, Version 2.0": "Apache-2.0",
        "Licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License": "CC-BY-4.0",
        affero: "AGPL-3.0",
    }
    found = {text[:60]: index.licence(text) for text in cases}
    assert {k: v and v[0] for k, v in found.items()} == {text[:60]: name for text, name in cases.items()}
    assert all(index.licence(text)[0] == name for name, text in whole.items())
    assert all(index.licence(text)[0] == name for name, text in HEADERS + NOTICES + RESERVED)
