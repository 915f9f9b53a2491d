"""Whole documents against the targets of their sources. All texts are made up."""

import random
from collections import Counter

from laurel.llm.mixing import repeat_as_mixed


def test_sources_of_any_length_meet_their_targets(spark):
    r = random.Random(6)
    # Few documents, and many with some very long ones.
    sizes = {"a": [r.randint(50, 150) for _ in range(100)], "b": [r.randint(20, 60) for _ in range(980)] + [3000] * 20}
    rows = [(i, source, "w " * n) for i, (source, n) in enumerate((s, n) for s in sizes for n in sizes[s])]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    words = {s: sum(n) for s, n in sizes.items()}
    # Weights that make the target of either source 0.4 times its words.
    mixed = repeat_as_mixed(docs, weights=(words["a"], words["b"]), total=0.4).collect()
    taken, long_ones = Counter(), 0
    for row in mixed:
        taken[row["source"]] += len(row["text"].split())
        long_ones += len(row["text"]) == 6000
    for source, n in sizes.items():
        assert abs(taken[source] - 0.4 * words[source]) <= max(n)
    assert 7 <= long_ones <= 9
