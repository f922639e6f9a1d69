"""Finds texts that are known licences, whatever their spelling and layout, by the digest of a canonical form."""

from __future__ import annotations

import re
from collections.abc import Mapping
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Licence texts and one-line notices by identifier. Names of holders and years do not matter.
KNOWN_TEXTS = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""",
    ],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License 2.0."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "Licensed under the GNU General Public License, version 3."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
}

#: Titles that short licences often have above their text.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "Simplified BSD License", "BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "New BSD License", "BSD License"],
    "Unlicense": ["The Unlicense", "Unlicense"],
}

#: Spellings that the licence does not depend on, as (found, used), at the start of a word.
EQUIVALENT_WORDS = [
    ("licence", "license"), ("sublicence", "sublicense"), ("sub license", "sublicense"), ("acknowledgement", "acknowledgment"),
    ("authorisation", "authorization"), ("favour", "favor"), ("fulfil ", "fulfill "), ("initialise", "initialize"),
    ("judgement", "judgment"), ("labour", "labor"), ("modernise", "modernize"),
    ("noncommercial", "non commercial"), ("non infringement", "noninfringement"), ("organisation", "organization"),
    ("per cent", "percent"), ("programme", "program"), ("recognise", "recognize"), ("utilisation", "utilization"),
    ("copyright owner", "copyright holder"), ("version ", "v "),
]


#: A line that names a holder. "Copyright" or "(c)" alone also begin lines of the terms, so those need a year.
HOLDER_LINE = (r"(?m)^[^\p{L}\p{N}©(]*(?:(?:copyright[ \t]*)?©|copyright[ \t]*\(c\)|(?:copyright|\(c\))[^\n]*(?:\d{4}|yyyy))[^\n]*$"
               r"|^[^\p{L}\p{N}]*all rights reserved[^\p{L}\p{N}\n]*$")


def known_texts() -> dict[str, list[str]]:
    """``KNOWN_TEXTS`` and the full texts in ``license_texts``, in the forms in which they are handed on.

    That is with and without a usual title, the numbers of a short list, and the advice after the end of the terms.
    """
    known = {name: list(texts) for name, texts in KNOWN_TEXTS.items()}
    for file in files("kalends.llm").joinpath("license_texts").iterdir():
        whole = file.read_text(encoding="utf-8")
        terms = re.split(r"(END OF TERMS AND CONDITIONS)", whole)
        forms = [whole, terms[0], "".join(terms[:2])]
        if file.name.startswith("BSD"):
            forms.append(re.sub(r"(?m)^\d\. ", "* ", whole))
        known.setdefault(file.name.removesuffix(".txt"), []).extend(dict.fromkeys(forms))
    for name, titles in TITLES.items():
        known[name] += [f"{title}\n{text}" for title in titles for text in known[name] if len(text) > 400]
    return known


def canonical_text(text: Column) -> Column:
    """Lower case, without copyright lines and punctuation, one blank before each word and one of equivalent spellings."""
    plain = F.regexp_replace(F.lower(text), HOLDER_LINE, " ")
    spaced = F.concat(F.lit(" "), F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for found, used in EQUIVALENT_WORDS:
        spaced = F.replace(spaced, F.lit(f" {found}"), F.lit(f" {used}"))
    return F.trim(spaced)


def _mark(canonical: str) -> str:
    """A pattern that occurs in every spelling of a known text."""
    if " license" in f" {canonical}":
        return "licen[sc]e"
    varied = tuple(word for _, used in EQUIVALENT_WORDS for word in used.split())
    return max((word for word in canonical.split() if not word.startswith(varied)), key=len, default="")


def find_licenses(df: DataFrame, keep: list[str | Column], text: str = "text",
                  known: Mapping[str, list[str]] | None = None) -> DataFrame:
    """One row for each known licence that a text is, or has as a line.

    Returns the columns ``keep``, ``license`` (its identifier) and ``scope`` (``text`` where the whole text is that licence,
    else ``line``, once for each such line). Null, empty and unlicensed texts give no
    row. Only lines with a word that some known text has are looked up. The join's other side is made of ``known`` (``known_texts``).
    """
    spark = df.sparkSession
    texts = [(name, text) for name, own in (known_texts() if known is None else known).items() for text in own]
    forms = spark.createDataFrame(texts, "license string, _known string").select(
        "license", canonical_text(F.col("_known")).alias("_form")).where("_form != ''")
    marks = "|".join(sorted({_mark(row[0]) for row in forms.select("_form").collect()})) or "(?!)"
    digests = forms.select("license", F.sha2("_form", 256).alias("_digest")).dropDuplicates(["_digest"])
    body = F.coalesce(df[text], F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.lower(line).rlike(marks))
    units = F.concat(F.array(F.struct(F.lit("text").alias("scope"), body.alias("body"))),
                     F.when(F.instr(body, "\n") > 0, F.transform(lines, lambda line: F.struct(
                         F.lit("line").alias("scope"), line.alias("body")))).otherwise(F.array()))
    rows = df.select(F.struct(*keep).alias("_keep"), F.explode(units).alias("_unit"))
    digested = rows.select("_keep", "_unit.scope", F.sha2(canonical_text(F.col("_unit.body")), 256).alias("_digest"))
    return digested.join(digests, "_digest").select("_keep.*", "license", "scope")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The known licences of every document that names one, with the number of places."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = find_licenses(docs, ["doc_id"])
    return found.groupBy("doc_id", "license", "scope").agg(F.count("*").alias("n_places"))
