"""License detection by ordered signature rules.

A text is read as lower-case words, so line breaks, comment signs and
punctuation inside a license do not matter.  Only at places where a keyword
stands are the signatures that start with it tried.  The first that matches is
the detection of that place; detections that lie inside each other are then
settled by confidence and length.  All of it runs in the JVM and inside the row
of the text, so nothing is shuffled.
"""

from __future__ import annotations

import json
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.license_rules import GROUPS

#: Whatever stands between words, which are made of letters A to Z, digits and everything outside ASCII.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Places of these phrases are counted on their own.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: No signature takes more words than this.
SPAN = 40
_RULES = "map<string,array<struct<level:int,confidence:double,label:string,pattern:string>>>"


def _rules() -> tuple[list[str], Column]:
    """All keywords, and the signatures of each as one constant map."""
    by_keyword: dict[str, list] = {phrase.split()[0]: [] for phrase in PHRASES}
    for level, (confidence, labels) in enumerate(GROUPS):
        for label, patterns in labels.items():
            for pattern in patterns:
                rule = {"level": level, "confidence": confidence, "label": label, "pattern": f"^(?:{pattern})(?= |$)"}
                by_keyword.setdefault(re.match("[a-z0-9]+", pattern).group(), []).append(rule)
    return sorted(by_keyword), F.from_json(F.lit(json.dumps(by_keyword)), _RULES)


def _detect(words: Column, at: Column, rules: Column) -> Column:
    """What starts at word ``at``: the phrase's label, and the first signature that matches with the word after its end."""
    window = F.array_join(F.slice(words, at + 1, F.lit(SPAN)), " ")

    def found(text: Column) -> Column:
        phrase = F.coalesce(*(F.when(F.concat(text, F.lit(" ")).startswith(f"{p} "), F.lit(label)) for p, label in PHRASES.items()))
        matching = F.filter(F.element_at(rules, F.substring_index(text, " ", 1)), lambda r: F.rlike(text, r["pattern"]))
        return F.struct(phrase.alias("phrase"), F.get(matching, F.lit(0)).alias("rule"), text.alias("text"))

    def placed(hit: Column) -> Column:
        matched = F.regexp_substr(hit["text"], hit["rule"]["pattern"])
        return F.struct(at.alias("start"), (at + F.size(F.split(matched, " "))).alias("end"), hit["phrase"].alias("phrase"),
                        *(hit["rule"][c].alias(c) for c in ("level", "confidence", "label")))

    return F.get(F.transform(F.transform(F.array(window), found), placed), F.lit(0))


def _settled(hits: Column) -> Column:
    """The hits whose signature is not set aside for another one that it holds or that holds it."""
    def beaten(hit: Column, i: Column) -> Column:
        near = F.slice(hits, F.greatest(i - SPAN + 2, F.lit(1)), F.lit(2 * SPAN))
        inside = lambda a, b: (a["start"] >= b["start"]) & (a["end"] <= b["end"]) & (a["start"] != b["start"])
        return F.exists(near, lambda other: F.coalesce(
            (inside(hit, other) & (other["level"] <= hit["level"])) | (inside(other, hit) & (other["level"] < hit["level"])), F.lit(False)))

    return F.filter(hits, lambda hit, i: hit["label"].isNotNull() & ~beaten(hit, i))


def scan(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with what licenses their texts name or hold.

    ``n_words`` counts all words.  ``n_base``, ``first_word`` and ``last_word``
    are the number of places of ``PHRASES`` and the first and last word, from 0,
    at which one starts (null without any); ``base_labels`` are their labels.
    ``labels`` adds those of the signatures that match, ``detections`` lists
    these as ``(start, end, label, confidence)`` by words, and ``score`` is the
    greatest confidence, 0 if nothing was found.  Labels are sorted and joined
    by commas.

    Of two signatures at one place the earlier rule counts.  Of two places, one
    of which lies inside the other, the surer signature counts, and of equally
    sure ones the longer; places that only overlap both stay.  Phrases always
    stay.  A null or empty text has no words and no labels.  Rows are kept as
    they are, repeated ones too; columns of the names above are replaced.
    """
    keywords, rules = _rules()
    made = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "detections")
    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns if c not in made)).alias("row"),
                            F.trim(F.regexp_replace(F.translate(F.col(f"`{text}`"), ascii_uppercase, ascii_lowercase), BETWEEN, " ")).alias("spaced"))
    rows = rows.select("row", F.when(F.col("spaced") != "", F.split("spaced", " ")).otherwise(F.array().cast("array<string>")).alias("words"))
    at = F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(keywords), i)))
    rows = rows.select("row", "words", F.size("words").cast("long").alias("n_words"), at.alias("places"))
    hits = F.filter(F.transform("places", lambda i: _detect(F.col("words"), i, rules)), lambda h: h["phrase"].isNotNull() | h["label"].isNotNull())
    rows = rows.select("row", "n_words", hits.alias("hits"))
    rows = rows.select("row", "n_words", F.filter("hits", lambda h: h["phrase"].isNotNull()).alias("phrases"), _settled(F.col("hits")).alias("signatures"))
    starts = F.transform("phrases", lambda h: h["start"].cast("long"))
    base, own = F.transform("phrases", lambda h: h["phrase"]), F.transform("signatures", lambda h: h["label"])
    sure = F.concat(F.transform("signatures", lambda h: h["confidence"]), F.transform("phrases", lambda h: F.coalesce(h["confidence"], F.lit(0.0))))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    detections = F.transform("signatures", lambda h: F.struct(h["start"].alias("start"), h["end"].alias("end"), h["label"].alias("label"),
                                                              h["confidence"].alias("confidence")))
    return rows.select("row.*", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                       F.array_max(starts).alias("last_word"), joined(base).alias("base_labels"), joined(F.concat(base, own)).alias("labels"),
                       F.coalesce(F.array_max(sure), F.lit(0.0)).alias("score"), detections.alias("detections"))
