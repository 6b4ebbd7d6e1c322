"""Find licence texts by canonical digest.

A text and each of its lines are brought to one canonical form; equal forms
have equal digests, and a hash join with the digests of known licences names them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.session import checked_broadcast
from panelkit.sources.tables import read_table

_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
)
_KEEP = (
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    "the Software."
)
_AS_IS = (
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO "
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
    "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS "
    "IN THE SOFTWARE."
)

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:\n1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer.\n2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_BSD_AS_IS = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies.\n"
    "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL "
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
    "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN "
    "AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR "
    "PERFORMANCE OF THIS SOFTWARE."
)

#: Licence texts and the notices that stand for them, as (SPDX identifier, text).
KNOWN_LICENCES = (
    ("MIT", f"MIT License\n{_GRANT}\n{_KEEP}\n{_AS_IS}"),
    ("MIT", f"{_GRANT}\n{_KEEP}\n{_AS_IS}"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("BSD-2-Clause", f"{_BSD}\n{_BSD_AS_IS}"),
    ("BSD-3-Clause", f"{_BSD}\n{_BSD_NAMES}\n{_BSD_AS_IS}"),
    ("ISC", f"ISC License\n{_ISC}"),
    ("ISC", _ISC),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
)

#: Longer licences, as (SPDX identifier, digest of the canonical text).
LONG_LICENCES = (
    ("Apache-2.0", "75acde0fb516a7ba4597dfc23680cf78281f7fae7f3b74a78e06ef83c1c375c6"),
    ("Artistic-1.0-Perl", "08f1dc258c8f9e175155356aa1dd0dead8cfdec586bc1bb4c8b1452699a91702"),
    ("BSD-3-Clause", "21ce5e311a0ef74591e636cf6d0a236029bcaa0ee86324ac68d5748657aa8651"),
    ("CC0-1.0", "96bdc7f63190fb4bd1ae584b890300ed7517d858b34c945642a3b9b2f1612a5f"),
    ("GFDL-1.2", "5379e6f33e826ba185b23fd11a414555c2161fda481478babd1e73a3ae098a71"),
    ("GFDL-1.3", "6f33c1fea6b4e2c3276ae8e374515f28815f379102edd5c8d33a05b42bed3883"),
    ("GPL-1.0", "8f586b09c093668e2db772bdcfc1d5dc0b03e0e862fccbff035e1bf134e9b224"),
    ("GPL-2.0", "efe73660e5476cf0368fc0fc143f624ff9d1b73c4484b14a9969dd20c5786821"),
    ("GPL-3.0", "a8cd54d6683aa630f0b8d05d56184ad91dc486756da2df61c94d3e4e8d5ecb68"),
    ("LGPL-2.0", "61af4dcea4e412e8ccfb8877fd2762bd6d962f8d42a9fa2c06cf7b4613f2c908"),
    ("LGPL-2.1", "4d55922bdeafabde164d75448bbfb0b474bf952bbb541325364010900acd9891"),
    ("LGPL-3.0", "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be"),
    ("MPL-1.1", "ca11016cfa35488a51cd96aafc50e735c7f8da97b6bbad8a2ae1c5c4f641fc6d"),
    ("MPL-2.0", "4e3ed3db421caff5beab12d8b5ed5c6f8edb888f5430801b1624448d4d7f04fe"),
)

#: Spellings that count as the same, applied in this order to lower-case text.
EQUIVALENT_SPELLINGS = (
    (r"licen[cs]", "licens"),
    (r"sub-licens", "sublicens"),
    (r"non-infring", "noninfring"),
    (r"organis", "organiz"),
    (r"creative commons attribution", "cc by"),
    (r"\bv(?:er(?:sion|\.)?)? ?(?=\d)", "version "),
)
#: A line that names a holder or a year; other lines may begin with "copyright notice" or with an item "(c)".
COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n(©]*(?:copyright *(?:\(c\)|©|[0-9<\[{])|\(c\) *[0-9<\[{]|©|all rights reserved).*$"


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form, without copyright lines and empty ones."""
    out = F.lower(F.coalesce(text, F.lit("")))
    out = F.when(out.rlike(r"copyright|\(c\)|©|all rights"), F.regexp_replace(out, COPYRIGHT_LINE, "")).otherwise(out)
    for spelling, usual in EQUIVALENT_SPELLINGS:
        out = F.regexp_replace(out, spelling, usual)
    out = F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")
    return F.filter(F.transform(F.split(out, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def text_digest(lines: Column) -> Column:
    """Digest of a whole text, given its canonical lines."""
    return F.sha2(F.array_join(lines, " "), 256)


def licence_digests(texts: DataFrame) -> DataFrame:
    """``(licence, digest)`` of known texts, given as ``licence`` and ``text``."""
    return texts.select("licence", text_digest(canonical_lines(F.col("text"))).alias("digest")).distinct()


def find_licences(docs: DataFrame, digests: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, licence, whole_text, n_lines)`` for every row and licence whose text it has.

    ``digests`` has columns ``licence`` and ``digest``.  ``whole_text``: the entire
    text is a known one; ``n_lines``: how many of its lines are.  Rows without a
    match, such as null and empty texts, give no row; repeated rows count together.
    """
    digest = lambda form: F.sha2(form, 256)
    lines = docs.select(F.col(key), canonical_lines(F.col(text)).alias("lines"))
    units = lines.select(key, F.explode(F.concat(
        F.array(F.struct(text_digest(F.col("lines")).alias("digest"), F.lit(True).alias("all"))),
        F.transform("lines", lambda line: F.struct(digest(line).alias("digest"), F.lit(False).alias("all"))),
    )).alias("unit"))
    return (
        units.select(key, "unit.*").join(checked_broadcast(digests), "digest")
        .groupBy(key, "licence").agg(F.max("all").alias("whole_text"), F.count_if(~F.col("all")).alias("n_lines"))
    )


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences found in the documents: one row for each document and licence."""
    texts = spark.createDataFrame(list(KNOWN_LICENCES), "licence string, text string")
    digests = licence_digests(texts).unionByName(spark.createDataFrame(list(LONG_LICENCES), "licence string, digest string"))
    return find_licences(read_table(spark, base_dir, "documents"), digests)
