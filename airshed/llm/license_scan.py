"""Recognise licence texts by the digest of their canonical form."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spellings that licence texts use for the same words once punctuation is gone, and the one to compare by.
SPELLINGS = (
    ("licence", "license"),
    ("sub licens", "sublicens"),
    ("non commercial", "noncommercial"),
    ("non infringement", "noninfringement"),
    ("copyright owner", "copyright holder"),
    ("per cent", "percent"),
    ("favour", "favor"),
    ("whilst", "while"),
    ("https ", ""),
    ("http ", ""),
    ("www ", ""),
    ("version ", "v"),
)

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."""

BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_3 = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.
"""
BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
#: Longer licence texts, one file each, named by licence.
TEXTS = Path(__file__).parent / "license_texts"
#: What follows this line in a licence text is advice on its use, which copies often lack.
END = "END OF TERMS AND CONDITIONS"

#: Names that stand in one-line notices, and the licence each means.
NAMES = (
    ("the MIT License", "MIT"),
    ("the ISC License", "ISC"),
    ("the BSD 2-Clause License", "BSD-2-Clause"),
    ("the BSD 3-Clause License", "BSD-3-Clause"),
    ("the Apache License, Version 2.0", "Apache-2.0"),
    ("the Mozilla Public License, version 2.0", "MPL-2.0"),
    ("the GNU General Public License, version 2", "GPL-2.0"),
    ("the GNU General Public License, version 3", "GPL-3.0"),
    ("the GNU Lesser General Public License, version 3", "LGPL-3.0"),
    ("the GNU Affero General Public License, version 3", "AGPL-3.0"),
    ("CC0 1.0", "CC0-1.0"),
    *((f"CC {terms} {v}", f"CC-{terms}-{v}") for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND") for v in ("3.0", "4.0")),
)
#: Characters by which the beginning of a known text is recognised before its digest is taken.
HEAD = 8
OPENINGS = ("Licensed under", "Released under", "Distributed under", "Available under", "This work is licensed under", "This software is licensed under")


def known_licenses() -> list[tuple[str, str]]:
    """(licence, text) of the full texts, above and in files, and of every one-line notice."""
    full = [("MIT", MIT), ("ISC", ISC), ("Apache-2.0", APACHE_HEADER), ("BSD-2-Clause", BSD_2 + BSD_END), ("BSD-3-Clause", BSD_2 + BSD_3 + BSD_END)]
    for file in sorted(TEXTS.glob("*.txt")):
        text = file.read_text(encoding="utf-8")
        terms, end, _ = text.partition(END)
        full += [(file.stem, t) for t in ([text, terms, terms + end] if end else [text])]
    return full + [(license, f"{opening} {name}.") for opening in OPENINGS for name, license in NAMES]


_STATED = r"^[^\p{L}\p{N}\n©]*(?:copyright [^\n]*?[0-9]{4}|copyright \(c\)|\(c\) (?!you )|©|all rights reserved)"
_STATED_LATER = r"(?<=[.;|]) +(?:copyright (?:\(c\)|©|[0-9]{4})|\(c\) [0-9]{4}|© ?[0-9]{4})"
_NOTICE = r"\b(?:(?:licensed|released|distributed|available) under|this (?:work|software) is|permission (?:is hereby|to use)|redistribution and use)\b"


def canonical(text: Column) -> Column:
    """A text with its licence wording made comparable; lines stay apart.

    Case, punctuation and white space go, as do statements of copyright up to
    the end of the line or a notice on it, and equivalent spellings become one.
    """
    text = F.replace(F.lower(text), F.lit("&"), F.lit(" and "))
    text = F.regexp_replace(text, rf"(?md)(?:{_STATED}|{_STATED_LATER})[^\n]*?(?={_NOTICE}|$)", "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    # a line may end within a spelling
    text = F.regexp_replace(text, r"\b(sub|non|per|copyright|version) ?\n ?(?=licen[cs]|commercial|infringement|cent\b|owner|[0-9])", "$1 ")
    for spelling, common in SPELLINGS:
        text = F.replace(text, F.lit(spelling), F.lit(common))
    return text


def _flat(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def scan_licenses(docs: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``id_col``, license and notices.

    license names the known licence that the entire text is, else null;
    notices lists, sorted, the licences whose known texts stand in it as whole
    lines, however wrapped. A text of several lines that is one licence as a
    whole is no notice of it. ``known`` has columns license and text; the
    default is ``known_licenses``. Null and empty texts match nothing. Rows that
    share an id share their notices. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(known_licenses(), "license string, text string") if known is None else known
    flat = known.select("license", _flat(canonical(F.col("text"))).alias("text")).where("text <> ''")
    rows = flat.groupBy(F.xxhash64("text").alias("digest")).agg(F.min("license").alias("license"), F.first(F.left("text", F.lit(HEAD))).alias("head"), F.first(F.length("text")).alias("size")).collect()
    width, longest = min([HEAD, *(r["size"] for r in rows)]), max([0, *(r["size"] for r in rows)])
    heads = sorted({r["head"][:width] for r in rows})
    digests = F.broadcast(spark.createDataFrame([(r["digest"], r["license"], r["head"][:width], r["size"]) for r in rows], "digest long, license string, head string, size int"))

    text = canonical(F.coalesce(F.col(text_col), F.lit("")))
    lines = F.filter(F.transform(F.split(text, "\n"), lambda x: F.trim(x)), lambda x: x != "")
    texts = docs.select(F.col(id_col).alias("id"), lines.alias("lines"))

    def run(line: Column, i: Column) -> Column:
        """The text from a line on, as far as a known text can reach, if one begins like it."""
        start = F.left(F.array_join(F.slice("lines", i + 1, width // 2 + 1), " "), F.lit(width))
        return F.when(start.isin(heads), F.left(F.array_join(F.slice("lines", i + 1, longest // 2 + 2), "\n"), F.lit(longest + 2)))

    runs = texts.select("id", F.explode(F.array_distinct(F.array_compact(F.transform("lines", run)))).alias("run"))
    here = runs.join(digests, F.translate(F.left("run", F.lit(width)), "\n", " ") == F.col("head"))
    here = here.where("substr(run, size + 1, 1) in ('', '\\n') and xxhash64(translate(left(run, size), '\\n', ' ')) = digest")
    found = here.groupBy(F.col("id").alias("found_id")).agg(F.sort_array(F.collect_set("license")).alias("notices"))
    whole = texts.select("id", F.size("lines").alias("n"), F.xxhash64(F.array_join("lines", " ")).alias("digest")).join(digests.select("digest", "license"), "digest", "left")
    rows = whole.join(found, whole["id"].eqNullSafe(found["found_id"]), "left")
    notices = F.coalesce("notices", F.array().cast("array<string>"))
    notices = F.when((F.col("n") > 1) & F.col("license").isNotNull(), F.array_except(notices, F.array("license"))).otherwise(notices)
    return rows.select(F.col("id").alias(id_col), "license", notices.alias("notices"))
