"""Collocations against plain counting. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from kvitto.llm import collocations


def plain_collocations(rows, longest, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        within = {p[i:i + size] for p, a in found.items() for size in range(2, len(p))
                  for i in range(len(p) - size + 1) if 100 * a >= 80 * f[p[i:i + size]]}
        scored = []
        for p, a in found.items():
            if p not in within:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("longest,top", [(4, 2000), (2, 5), (5, 30)])
def test_phrases_equal_plain_counting(spark, longest, top):
    rng = random.Random(longest)
    words = ["New", "york", "the", "of", "É", "état", "a\x1cb", "x'y", "\0"] + [f"w{i}" for i in range(12)]
    rows = [("".join(w + rng.choice([" ", " ", " ", "\t", "  ", ", ", "\n", "."]) for w in rng.choices(words, range(21, 0, -1), k=rng.randrange(80))),
             rng.choice(["en", "fr", None, "x\ny"])) for _ in range(300)]
    rows += [("one same line that everyone holds", "en")] * 40 + [(None, "en"), ("", None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, f int").repartition(6)
    got = collocations.collocations(docs, longest=longest, min_count=8, top=top).collect()
    assert sorted(map(tuple, got)) == plain_collocations(rows, longest, 8, top) and len(got) > 10
    assert collocations.collocations(docs.limit(0), longest=longest).count() == 0
