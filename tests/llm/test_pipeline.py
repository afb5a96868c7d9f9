"""Stages of the corpus pipeline on rows without ids and on repeated rows.

All texts are made up for the tests.
"""

from collections import Counter

import corpus_pipeline


def test_one_row_of_each_group_of_near_copies_stays(spark):
    texts = ["the river runs past the old mill and under the stone bridge", "a letter came from the harbour with news of three ships",
             "bread needs flour water salt and a long quiet night", "they counted the stars until the lamp went out again",
             "nobody in the village remembers who planted the pear trees"]
    rows = [(None, texts[0], "x"), (None, texts[1], "x"), (None, texts[1], "x"),  # no ids, one text twice
            (7, texts[2], "x"), (7, texts[2], "x"), (9, texts[2], "x"),           # a repeated row and a copy
            (5, texts[3], "b"), (4, texts[3], "a"), (None, texts[3], "c"),        # the smallest id stays
            (7, texts[4], "x")]                                                   # another text under a used id
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter(
        [(None, texts[0], "x"), (None, texts[1], "x"), (7, texts[2], "x"), (4, texts[3], "a"), (7, texts[4], "x")])
