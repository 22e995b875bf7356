import random
from itertools import combinations

from clinseg.llm import decontaminate


def test_masks_fit_between_any_two_replaced_words():
    for replaced in combinations(range(decontaminate.WINDOW), 2):
        assert any(
            not set(replaced) & {start + x for x in mask}
            for mask in decontaminate.MASKS
            for start in range(decontaminate.WINDOW - mask[-1])
        )


def plain_overlaps(docs, items):
    """Every pair with an alignment that has a window of enough equal words; all alignments are tried."""
    pairs = set()
    for doc_id, text in docs:
        for item_id, item in items:
            words, wanted = text.lower().split(), item.lower().split()
            size = min(len(wanted), decontaminate.WINDOW)
            for shift in range(-len(wanted), len(words)):
                equal = [0 <= shift + i < len(words) and words[shift + i] == x for i, x in enumerate(wanted)]
                if any(sum(equal[i : i + size]) >= 0.8 * size for i in range(len(wanted) - size + 1)):
                    pairs.add((doc_id, item_id))
    return pairs


def test_replaced_words_against_all_alignments(spark, documents):
    draw = random.Random(3)
    word = lambda: f"w{draw.randrange(60)}"
    items = [(i, " ".join(word() for _ in range(draw.randint(12, 40)))) for i in range(12)]
    docs = []
    for doc_id in range(60):
        passage = items[draw.randrange(12)][1].split()
        passage = passage[draw.randrange(4) : len(passage) - draw.randrange(4)]
        for _ in range(draw.randrange(5)):
            passage[draw.randrange(len(passage))] = "other"
        docs.append((doc_id, " ".join([word() for _ in range(draw.randrange(30))] + passage + [word() for _ in range(9)])))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_overlaps(documents(docs), benchmark).collect()}
    assert found == plain_overlaps(docs, items)
    assert 20 < len(found) < 60


def test_short_items_with_every_replacement(spark, documents):
    items = [(size, " ".join(f"s{size}w{i}" for i in range(size))) for size in range(1, 12)]
    texts = []
    for _, item in items:
        words = item.split()
        for count in range(4):
            for places in combinations(range(len(words)), count):
                texts.append(" ".join("other" if i in places else x for i, x in enumerate(words)))
        texts += [" ".join(words[cut:]) for cut in (1, 2, 3)] + [" ".join(words[:-cut]) + " on" for cut in (1, 2, 3)]
    docs = [(i, text if i % 2 else f"before {text} after") for i, text in enumerate(texts)]
    found = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_overlaps(documents(docs), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found == plain_overlaps(docs, items)


def test_more_passes_find_the_same(spark, documents, monkeypatch):
    items = [(i, " ".join(f"item{i}word{j}" for j in range(20))) for i in range(6)]
    docs = [(i, f"before {items[i][1]} after") for i in range(6)]
    monkeypatch.setattr(decontaminate, "WORDS_PER_PASS", 40)
    rows = decontaminate.benchmark_overlaps(documents(docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(tuple, rows)) == [(i, i, 20, 20, 1) for i in range(6)]


def test_odd_rows(spark, documents):
    passage = " ".join(f"w{i}" for i in range(14))
    benchmark = spark.createDataFrame([(1, passage), (1, passage), (2, None), (3, ""), (None, passage), (4, "too short")], "item_id long, text string")
    docs = documents([(1, passage.upper()), (1, passage.upper()), (2, None), (3, ""), (None, passage), (5, "w1 w2 w3 w4 w5 w6 and on"), (6, "y " * 20000 + passage)])
    found = decontaminate.benchmark_overlaps(docs, benchmark)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 14, 14, 0), (6, 1, 14, 14, 20000)]
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [2, 3, 5, None]
    assert decontaminate.benchmark_overlaps(documents([]), benchmark).count() == 0
    assert decontaminate.benchmark_overlaps(docs, benchmark.limit(0)).count() == 0
