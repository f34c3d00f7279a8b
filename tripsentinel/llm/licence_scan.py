"""Licence scans by sentence rules.

Texts are cut into sentences, which may run over several lines and stand in
comments. A known sentence maps to its identifier, and the sequence of
identifiers is matched against ordered rules, each a run of sentences that
together state one licence. Longer rules come first and use up what they match,
so the grant of one licence isn't also read as a shorter notice. Everything is
a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsentinel.sources.tables import read_table

_UNDER = r"(?:(?:this|the) (?:\w+ ){1,3}is |is )?(?:licensed|released|distributed|available|published) under (?:the terms of )?(?:the |an? )?"
_GPL = "(?:gnu )?(?:general public license|gpl)(?: version)? v?"
_GPL_GRANT = (
    "(?:\\w+ ){1,4}is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation either version %d of the license or at your option any later version"
)
#: Patterns of normalised sentences (lower case, other than letters and digits
#: as one space) and their identifiers, in the order in which they are tried.
#: ``...`` stands for any words, up to LONGEST_GAP characters of them.
LONGEST_GAP = 1000
SENTENCES = {
    _UNDER + "apache license(?: version)? 2 0(?: the license)?": "apache2",
    "apache license version 2 0 january 2004": "apache2",
    "you may not use this file except in compliance with the license": "apacheUse",
    "you may obtain a copy of the license at": "apacheCopy",
    "https? www apache org licenses(?: license 2 0(?: txt)?)?": "apacheAddress",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied": "apacheWarranty",
    "see the license for the specific language governing permissions and limitations under the license": "apacheSee",
    _UNDER + "mit license": "mitName",
    "(?:the )?mit license(?: mit)?": "mitName",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction"
    "(?: including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions)?": "mitGrant",
    "the above copyright notice and this permission notice(?: including the next paragraph)? shall be included in all copies or substantial portions of the software": "mitNotice",
    _GPL_GRANT % 3: "gpl3Grant",
    _GPL_GRANT % 2: "gpl2Grant",
    _UNDER + _GPL + "3(?: 0)?": "gpl3Name",
    _UNDER + _GPL + "2(?: 0)?": "gpl2Name",
    "gnu general public license version 3 29 june 2007": "gpl3Name",
    "gnu general public license version 2 june 1991": "gpl2Name",
    "see the gnu general public license for more details": "gplSee",
    "you should have received a copy of the gnu general public license along with \\w+(?: \\w+)?": "gplCopy",
    "if not see https? www gnu org licenses": "gplCopy",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsdGrant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsdSource",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsdBinary",
    "all advertising materials mentioning features or use of this software must display the following acknowledge?ment(?: ...)?": "bsdAdvertising",
    "(?:neither )?the names? of ... may(?: not)? be used to endorse or promote products derived from this software without(?: specific)? prior written permission": "bsdNames",
    "this software is provided by ... copyright ... disclaimed": "disclaimer",
    "in no event shall ... copyright ... be liable ...": "disclaimer",
    _UNDER + "cc by nc 4 0": "ccByNc4",
    _UNDER + "cc by 4 0": "ccBy4",
    _UNDER + "cc by sa 4 0": "ccBySa4",
    _UNDER + "creative commons attribution 4 0 international license": "ccBy4",
    _UNDER + "creative commons attribution noncommercial 4 0 international license": "ccByNc4",
    _UNDER + "creative commons attribution sharealike 4 0 international license": "ccBySa4",
    "(?:copyright ... )?all rights reserved": "reserved",
    "copyright (?:c|[12][0-9]{3}|year|yyyy)(?: [^\n=]*)?": "copyright",
}
#: Licences and the runs of sentences that state them, in the order in which they are tried.
RULES = (
    ("Apache-2.0", "apache2 apacheUse apacheCopy apacheAddress apacheWarranty apacheSee"),
    ("Apache-2.0", "apache2 apacheUse apacheCopy apacheWarranty apacheSee"),
    ("MIT", "mitName mitGrant mitNotice"),
    *(
        (name, start + run)
        for name, run in (
            ("MIT", "mitGrant mitNotice"),
            ("BSD-4-Clause", "bsdGrant bsdSource bsdBinary bsdAdvertising bsdNames"),
            ("BSD-3-Clause", "bsdGrant bsdSource bsdBinary bsdNames"),
            ("BSD-2-Clause", "bsdGrant bsdSource bsdBinary"),
        )
        for start in ("reserved ", "")  # their texts may begin with these words
    ),
    ("Apache-2.0", "apache2"),
    ("MIT", "mitName"),
    ("MIT", "mitGrant"),
    ("GPL-3.0-or-later", "gpl3Grant"),
    ("GPL-2.0-or-later", "gpl2Grant"),
    ("GPL-3.0", "gpl3Name"),
    ("GPL-2.0", "gpl2Name"),
    ("CC-BY-NC-4.0", "ccByNc4"),
    ("CC-BY-SA-4.0", "ccBySa4"),
    ("CC-BY-4.0", "ccBy4"),
    ("all-rights-reserved", "reserved"),
)
#: Sentences end at full stops and at lines without letters and digits, such as those between paragraphs of a comment.
SENTENCE_ENDS = r"(?<=[.!?])\s+|\n[^\p{L}\p{N}\n]*\n"
#: Every known sentence has one of these; other sentences with one count as unknown notices.
CUES = r"(?i)licen[cs]e|copyright|rights reserved|permission is hereby|redistribut|free software|endorse or promote|all advertising materials"


def _identifiers(sentence: Column) -> Column:
    """Identifiers of the known sentences in a sentence as the text has it, and
    ``unknown`` for each rest with a cue. Headings and lines without a full stop
    run on into what follows, so a known sentence may begin and end at any line,
    colon or semicolon."""
    words = F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N};:\n]+", " ")
    marked = F.trim(F.regexp_replace(words, r" ?[;:\n][ ;:\n]*", "\n"))
    for known, name in SENTENCES.items():
        pattern = known.replace("...", f"[^=]{{0,{LONGEST_GAP}}}?").replace(" ", r"[ \n]")
        marked = F.regexp_replace(marked, rf"(?<![^\n=]){pattern}(?![^\n=])", f"={name}=")
    # Every second part is an identifier.
    parts = F.transform(
        F.split(marked, "="), lambda part, i: F.when(i % 2 == 1, part).when(part.rlike(CUES), F.lit("unknown"))
    )
    return F.filter(parts, lambda part: part.isNotNull())


def sentence_identifiers(text: Column) -> Column:
    """Identifiers of the sentences of a text that speak of licences, in order."""
    notices = F.filter(F.split(text, SENTENCE_ENDS), lambda s: s.rlike(CUES))
    return F.when(text.rlike(CUES), F.flatten(F.transform(notices, _identifiers))).otherwise(
        F.array().cast("array<string>")
    )


def licences(identifiers: Column) -> Column:
    """Licences that a sequence of sentence identifiers states, each once, in the order of the rules."""
    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(f" {run} ").alias("run")) for name, run in RULES))
    # Each identifier has a space on both sides of its own, so runs can follow each other.
    start = F.struct(
        F.concat(F.lit(" "), F.array_join(identifiers, " "), F.lit(" ")).alias("left"),
        F.array().cast("array<string>").alias("names"),
    )

    def apply(state: Column, rule: Column) -> Column:
        return F.struct(
            F.replace(state["left"], rule["run"], F.lit(" - ")).alias("left"),
            F.when(F.contains(state["left"], rule["run"]), F.array_union(state["names"], F.array(rule["name"])))
            .otherwise(state["names"])
            .alias("names"),
        )

    return F.aggregate(rules, start, apply, lambda state: state["names"])


def scan_licences(docs: DataFrame) -> DataFrame:
    """Per document its ``licences``, the identifiers of its licence sentences
    and whether all of those are known. Null and empty texts have none."""
    found = docs.select("doc_id", sentence_identifiers(F.coalesce("text", F.lit(""))).alias("sentences"))
    return found.select(
        "doc_id",
        licences(F.col("sentences")).alias("licences"),
        "sentences",
        (~F.array_contains("sentences", "unknown")).alias("all_known"),
    )


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan every document of the corpus for licences; see ``scan_licences``."""
    return scan_licences(read_table(spark, tables_dir, "documents"))
