"""Find license texts by diagonal voting.

Where a text quotes a template, the distance between equal word sequences of both is
constant: their matches lie on one diagonal. An inserted or missing word moves the rest to
a diagonal nearby. So matches are counted by diagonal, near diagonals are merged, and what
they cover of the template decides.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectorloom.llm import words as W

# Short phrases that name a license wherever they stand word for word.
PHRASES = {
    "mit": ["under the mit license"],
    "apache-2": ["apache license version 2"],
    "cc-by-nc": ["cc by nc"],
}
# Paragraphs of common licenses and notices, found even with small changes. Each is a text of its
# own, so that a document which quotes any one of them is found.
NOTICES = {
    "mit": ["permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction",
            "including without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
            "copies of the software and to permit persons to whom the software is furnished to do so",
            "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
            "of the software",
            "the software is provided as is without warranty of any kind express or implied including but not limited to the "
            "warranties of merchantability fitness for a particular purpose and noninfringement",
            "in no event shall the authors or copyright holders be liable for any claim damages or other liability whether "
            "in an action of contract tort or otherwise arising from out of or in connection with the software",
            "released under the mit license", "the mit license"],
    "isc": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
            "granted provided that the above copyright notice and this permission notice appear in all copies",
            "the software is provided as is and the author disclaims all warranties with regard to this software"],
    "apache-2": ["licensed under the apache license version 2 0 the license you may not use this file except in "
                 "compliance with the license",
                 "unless required by applicable law or agreed to in writing software distributed under the license is "
                 "distributed on an as is basis without warranties or conditions of any kind either express or implied",
                 "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable "
                 "copyright license to reproduce prepare derivative works of"],
    "gpl-3": ["this work is licensed under the gnu general public license version 3",
              "this program is free software you can redistribute it and or modify it under the terms of the gnu "
              "general public license",
              "this program is distributed in the hope that it will be useful but without any warranty without even the "
              "implied warranty of merchantability or fitness for a particular purpose"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met",
            "redistributions of source code must retain the above copyright notice this list of conditions and the following "
            "disclaimer",
            "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
            "following disclaimer in the documentation and or other materials provided with the distribution",
            "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
            "products derived from this software without specific prior written permission"],
    "mpl-2": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
    "cc-by-nc": ["licensed under a creative commons attribution noncommercial"],
    "cc-by-sa": ["licensed under a creative commons attribution sharealike"],
}
GRAM = 3
MAX_SHIFT = 3
MIN_COVER = 0.8


def license_matches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    phrases: Mapping[str, Sequence[str]] | None = None,
                    notices: Mapping[str, Sequence[str]] | None = None,
                    max_shift: int = MAX_SHIFT, min_cover: float = MIN_COVER) -> DataFrame:
    """Licenses named or quoted in each document.

    ``phrases`` and ``notices`` map labels to texts of at least three words. A phrase must
    stand word for word. A notice counts when matches on diagonals at most ``max_shift``
    apart cover ``min_cover`` of its words. Returns one row per input row: ``id``, ``n_words``,
    ``places`` (first word and label of every phrase, sorted), ``labels`` (all, distinct and
    sorted) and ``score``, the largest share of a template found (0 to 1). Null and empty
    texts have no words; repeated rows are judged each on its own; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = [(label, text, exact) for exact, group in ((True, phrases or PHRASES), (False, notices or NOTICES))
             for label, many in group.items() for text in many]
    templates = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)],
                                      "template int, label string, text string, exact boolean") \
        .withColumn("words", W.words(F.col("text"))).withColumn("hashes", W.word_hashes("words")) \
        .withColumn("gram", F.explode(W.packed_grams("hashes", GRAM))).withColumn("at", W.gram_position("gram")) \
        .select("template", "label", "exact", F.size("words").alias("length"), "at", W.gram_key("gram").alias("key"),
                W.joined("words", F.col("at"), GRAM).alias("gram_text"))
    mark = F.lit(W.DOCUMENT_MARK).cast("long")
    grams = templates.unionByName(spark.range(1).select(W.gram_key(mark).alias("key")), allowMissingColumns=True)

    rows = W.with_words(docs, id_col, text_col).withColumn("grams", W.packed_grams("hashes", GRAM))
    all_grams = rows.select("row", "id", "words", F.explode(F.concat(F.array(mark), "grams")).alias("gram"))
    position = W.gram_position("gram")
    matches = all_grams.withColumn("key", W.gram_key("gram")).join(F.broadcast(grams), "key") \
        .where((F.col("gram") == mark) & F.col("template").isNull()
               | (F.col("gram") != mark) & (W.joined("words", position, GRAM) == F.col("gram_text"))) \
        .select("row", "id", F.when(F.col("template").isNull(), F.size("words")).alias("n_words"),
                "template", "label", "exact", "length", "at", (position - F.col("at")).alias("diagonal"))

    votes = matches.groupBy("row", "id", "template", "label", "exact", "length", "diagonal") \
        .agg(F.max("n_words").alias("n_words"), F.collect_set("at").alias("at"))
    by_place = Window.partitionBy("row", "template").orderBy("diagonal")
    shifted = votes.withColumn("apart", (F.col("diagonal") - F.lag("diagonal").over(by_place) > max_shift).cast("int")) \
        .withColumn("place", F.sum(F.coalesce("apart", F.lit(0))).over(by_place))
    whole = F.size("at") == F.col("length") - (GRAM - 1)
    merged = shifted.groupBy("row", "id", "template", "label", "exact", "length", "place").agg(
        F.max("n_words").alias("n_words"), F.array_distinct(F.flatten(F.collect_list("at"))).alias("at"),
        F.collect_list(F.when(F.col("exact") & whole, F.struct(F.col("diagonal").alias("word"), "label"))).alias("places"))
    covered = F.size(F.array_distinct(F.flatten(F.transform("at", lambda i: F.sequence(i, i + GRAM - 1)))))
    scored = merged.withColumn("cover", F.when(F.col("exact"), (F.size("places") > 0).cast("double"))
                               .when(F.col("template").isNotNull(), covered / F.col("length")))
    return scored.groupBy("row", "id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("places"))).alias("places"),
        F.array_sort(F.collect_set(F.when(F.col("cover") >= min_cover, F.col("label")))).alias("labels"),
        F.coalesce(F.max("cover"), F.lit(0.0)).alias("score")).drop("row")
