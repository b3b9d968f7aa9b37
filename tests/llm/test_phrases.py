"""Phrases against counts in plain Python, over texts made up for the test."""

import random
import re
from collections import Counter

import pytest

from pitwall.llm import phrases

DOC = "text string, lang string, phrase string, words int"


def expected(rows, least, first=2000):
    counts, sizes = Counter(), Counter()
    for text, lang, *_ in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i:i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    covered = {(lang, longer[i:i + n]) for (lang, longer), f in found.items() for n in range(2, len(longer))
               for i in range(len(longer) - n + 1) if 100 * f >= 80 * found[lang, longer[i:i + n]]}
    out = {}
    for (lang, words), a in found.items():
        if (lang, words) not in covered:
            score, _, left, right = min(
                (2_000_000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k, counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words)))
            out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return sorted((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score) for lang, rows in out.items()
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:first], 1))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    words = ["new", "york", "city", "Hall", "the", "ünder", "über", "日本", "a", "b'c", "\x00x"]
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "? "]

    def text(n):
        made = "".join(rng.choice(words) + rng.choice(marks) for _ in range(n))
        return made + "New York City hall " * rng.randint(0, 2) + rng.choice(["", "!", " a"])

    made = [(text(rng.randint(0, 60)), rng.choice(["en", "de", None]), "x", 1) for _ in range(400)]
    return [*made, *made[:30], (None, "en", "x", 1), ("", None, "x", 1), ("...", "fr", "x", 1), (text(30_000), "en", "x", 1)]


@pytest.mark.parametrize("least,first", [(30, 2000), (8, 5)])
def test_equals_counts_in_plain_python(spark, rows, least, first):
    docs = spark.createDataFrame(rows, DOC).repartition(3)
    found = phrases.collocations(docs, least_count=least, first=first)
    wanted = expected(rows, least, first)
    assert len(wanted) >= 15 and sorted(map(tuple, found.collect())) == wanted


def test_shards_are_cut_by_size_and_empty_tables_have_no_phrases(spark, rows, monkeypatch):
    class Context:
        @staticmethod
        def get():
            return Context

        partitionId = staticmethod(lambda: 3)

    import pyarrow as pa
    monkeypatch.setattr(phrases, "TaskContext", Context)
    monkeypatch.setattr(phrases, "SHARD_BYTES", 5000)
    batch = pa.RecordBatch.from_pydict({"lang": [r[1] or "und" for r in rows], "text": [r[0] or "" for r in rows]})
    made = [b.to_pylist()[0] for b in phrases.build_indexes([batch])]
    assert len(made) > 10 and len({m["shard"] for m in made}) == len(made)
    assert sum(m["n_words"] for m in made if m["lang"] == "en") == next(
        e[6] for e in expected(rows, 30) if e[0] == "en")
    assert phrases.collocations(spark.createDataFrame([], DOC)).count() == 0


def test_memory_of_counting_does_not_grow_with_the_indexes_of_a_batch():
    import tracemalloc

    import pyarrow as pa
    text = " ".join(random.Random(5).choices(["new", "york", "city", "hall", "the"], k=100_000)).encode()
    vocabulary, numbers = phrases.word_numbers([text])
    row = {"lang": "en", "shard": 1, "vocabulary": vocabulary, "before": phrases.words_before(numbers).tobytes()}

    def peak(indexes):
        batch = pa.RecordBatch.from_pylist([row] * indexes)
        tracemalloc.start()
        for _ in phrases.count_short([batch]):
            pass
        found = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return found

    peak(1)
    assert peak(16) < 1.5 * peak(1)
