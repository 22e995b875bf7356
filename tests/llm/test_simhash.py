import random

from xxhash import xxh64_intdigest

from clinseg.llm import simhash


def plain_simhash(text, size=3):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(space, " ")
    words = [x for x in lowered.split(" ") if x]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits=2):
    """prints: {doc_id: fingerprint} -> {doc_id: smallest reachable doc_id}, comparing all pairs."""
    found = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and found[b] < found[a]:
                    found[a], changed = found[b], True
    return found


def test_fingerprint_of_odd_texts():
    texts = [None, "", " \n\t", "One", "one  TWO", "a b c d a b c", "Éa  b c d É", "x " * 3000, "Z\x0by\x0cw\x1fq r"]
    for text in texts:
        assert simhash.simhash(text) % 2**64 == plain_simhash(text)


def test_chains_keep_every_close_pair():
    draw = random.Random(5)
    budgets = simhash.chain_budgets(2)
    for _ in range(2000):
        flipped = sum(1 << b for b in draw.sample(range(64), draw.randint(0, 2)))
        assert any(all((flipped & mask).bit_count() <= most for mask, most in chains) for chains in budgets)


def test_components_equal_all_pairs(spark):
    draw = random.Random(7)
    prints = [draw.getrandbits(64) for _ in range(20)]
    for _ in range(60):  # chains of close fingerprints
        prints.append(prints[draw.randrange(len(prints))] ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64))
    family = draw.getrandbits(64)  # a bucket too large for pairs, around one value that isn't there
    prints += [family ^ 1 << b for b in range(40)] + [family ^ 7 << b for b in range(20, 50, 4)]
    nodes = {i: x for i, x in enumerate(dict.fromkeys(prints))}
    rows = spark.createDataFrame([(i, x - 2**64 if x >> 63 else x) for i, x in nodes.items()], "node long, fingerprint long")
    from clinseg.llm.components import connected_components

    found = {r.node: r.component for r in connected_components(simhash.close_fingerprints(rows)).collect()}
    assert {i: found.get(i, i) for i in nodes} == plain_components(nodes)


def test_near_duplicates_with_odd_rows(spark, documents):
    long_text = " ".join(f"word{i}" for i in range(3000))
    rows = [(9, long_text), (4, long_text), (5, long_text + " end"), (4, long_text), (1, None), (2, ""), (None, long_text), (None, "alone here"), (7, "some other text")]
    found = simhash.near_duplicates(documents(rows))
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    got = sorted(((r.doc_id, r.component_id) for r in found.collect()), key=str)
    assert got == sorted([(9, 4), (4, 4), (5, 4), (4, 4), (1, 1), (2, 1), (None, 4), (None, None), (7, 7)], key=str)
    kept = simhash.drop_near_duplicates(documents(rows))
    assert kept.columns == documents(rows).columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([1, 4, 7, None, None], key=str)
    assert simhash.near_duplicates(documents([])).count() == simhash.drop_near_duplicates(documents([])).count() == 0
