"""Which licences texts state, found by the places of the rarest words of known licence notices."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.session import ensure_checkpoint_dir

#: What separates words in lower case; all characters beyond ASCII are parts of words.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Names of licences, each with its label.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices: label, wording, and the key phrase without which a text does not state the licence.
NOTICES = [
    ("agpl-3.0", "licensed under the gnu affero general public license version 3", "gnu affero general public license"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided"
            " that the following conditions are met", "redistribution and use in source and binary forms"),
    ("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general"
            " public license as published by the free software foundation", "terms of the gnu general public license"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is"
            " hereby granted", "with or without fee is hereby granted"),
    ("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
            " documentation files to deal in the software without restriction", "permission is hereby granted free of charge"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
]

#: Words of each notice that are looked up, and the share of their weight that must stand in place.
RAREST, IN_PLACE = 4, 0.5


def plain_text(text: Column) -> Column:
    """The words of a text with one space before, between and after them, A to Z in lower case."""
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, UPPER.lower())
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(lower, BETWEEN, " ")), F.lit(" "))


def word_weights(texts: DataFrame) -> dict[str, float]:
    """Inverse document frequency of the words in `vocabulary`, an array of different words for each text."""
    # The empty word stands for the number of texts. There is a row for each word of the notices at most.
    counts = texts.select(F.explode(F.concat(F.array(F.lit("")), "vocabulary")).alias("word")).groupBy("word").count().collect()
    found = {r["word"]: r["count"] for r in counts}
    texts_in_all = found.pop("", 0)
    return {w: math.log((texts_in_all + 1) / n) for w, n in found.items()}


def postings(notices: Sequence[tuple[str, str, str]], weights: dict[str, float]) -> list[tuple[str, int, int, float]]:
    """Word, notice, place and share of weight, for the rarest words of each notice that any text has."""
    found = []
    for k, (_, wording, _) in enumerate(notices):
        places = wording.split()
        rare = sorted({w for w in places if w in weights}, key=lambda w: (-weights[w], w))[:RAREST]
        total = sum(weights[w] for w in places if w in rare)
        found += [(w, k, at, weights[w] / total) for at, w in enumerate(places) if w in rare]
    return found


def _starts(phrase: str, label: str) -> Column:
    """Where the phrase starts among `words`, with its label."""
    first, *others = phrase.split()

    def place(word: Column, at: Column) -> Column:
        here = word == first
        for k, other in enumerate(others, 1):
            here &= F.get("words", at + k) == other
        return F.when(here, F.struct(at.cast("long").alias("at"), F.lit(label).alias("label")))

    return F.array_compact(F.transform("words", place))


def find_licences(docs: DataFrame, notices: Sequence[tuple[str, str, str]] = NOTICES) -> DataFrame:
    """Licences of every row of `docs` (`doc_id, text`), one row each.

    `n_words`; `places`: where licences are named, as word and label; `named`: the labels of these;
    `stated`: labels of the notices that the text has; `score`: the greatest share of a stated notice's
    rare words that stands in place, 0 if none does. A notice counts if half of the weight of its rarest words
    stands as far apart as in the notice and the text has its key phrase. Null and empty texts have
    no words and no licences. Equal rows get equal results. Other columns of `docs` are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select("doc_id", F.xxhash64("text").alias("hash"), plain_text(F.col("text")).alias("plain"))
    texts = texts.select("*", F.array_remove(F.split(F.trim("plain"), " "), "").alias("words"))
    known = F.array(*map(F.lit, sorted({w for _, wording, _ in notices for w in wording.split()})))
    phrases = sorted({*NAMES, *(key for *_, key in notices)})
    texts = texts.select(
        F.concat_ws(" ", "doc_id", "hash").alias("key"), "doc_id", F.size("words").cast("long").alias("n_words"), "words",
        F.array_intersect(known, "words").alias("vocabulary"),
        F.array_compact(F.array(*[F.when(F.contains("plain", F.lit(f" {p} ")), F.lit(p)) for p in phrases])).alias("met"),
    )
    # Texts are read once: only those with a name or key phrase keep their words.
    texts = texts.withColumn("words", F.when(F.size("met") > 0, F.col("words"))).checkpoint()
    index = postings(notices, word_weights(texts))
    none = F.expr("cast(array() as array<struct<at: bigint, label: string>>)")
    places = F.concat(*[F.when(F.array_contains("met", p), _starts(p, label)).otherwise(none) for p, label in NAMES.items()])
    rare = sorted({w for w, *_ in index})
    each = F.transform("words", lambda w, at: F.when(w.isin(rare), F.struct(at.cast("long").alias("at"), w.alias("word"))))
    hits = texts.where("size(met) > 0").dropDuplicates(["key"]).select("key", "met", F.explode(F.array_compact(each)).alias("hit"))
    rows = spark.createDataFrame(
        [(w, notices[k][0], notices[k][2], k, at, share) for w, k, at, share in index],
        "word string, label string, phrase string, notice int, place int, share double",
    )
    # The index has a few words for each notice, whatever the number of texts.
    fits = hits.join(F.broadcast(rows), (F.col("hit.word") == F.col("word")) & F.array_contains("met", F.col("phrase")))
    fits = fits.groupBy("key", "notice", "label", (F.col("hit.at") - F.col("place")).alias("start")).agg(F.sum("share").alias("share"))
    stated = fits.where(F.col("share") >= IN_PLACE).groupBy("key").agg(
        F.collect_set("label").alias("stated"), F.round(F.max("share"), 9).alias("score")
    )
    return texts.withColumn("places", places).join(stated, "key", "left").select(
        "doc_id", "n_words", "places", F.array_distinct("places.label").alias("named"),
        F.coalesce("stated", F.expr("cast(array() as array<string>)")).alias("stated"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often, from where to where, and under which labels every document names or states a licence."""
    found = find_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(found)), ",")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places.at").alias("first_word"),
        F.array_max("places.at").alias("last_word"), labels(F.col("named")).alias("base_labels"),
        labels(F.concat("named", "stated")).alias("labels"), "score",
    )
