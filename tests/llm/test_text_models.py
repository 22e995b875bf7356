"""Models on small texts made up for the tests; words and credentials are invented."""

import random
import re

import numpy as np
import pytest

from clinseg.llm import quality_rules, resampling, secrets, toxicity

CALM = [f"{a}{b}" for a in ("ba", "do", "li", "mo", "ru", "te") for b in ("ka", "le", "ni", "po", "su")]


def calm(draw, n=40):
    return " ".join(draw.choice(CALM) for _ in range(n))


def toxic(draw):
    words = calm(draw).split()
    for _ in range(draw.randint(2, 6)):
        words.insert(draw.randrange(len(words)), draw.choice(["vilegrub", "vilegrubs", "rottweed"]))
    return " ".join(words)


def test_toxicity_on_held_out_texts():
    draw = random.Random(2)
    rows = [(toxic(draw), 1) if i % 3 == 0 else (calm(draw), 0) for i in range(600)]
    model = toxicity.fit(*zip(*rows[:400], strict=True))
    assert sum((model.above(text)[0] > 0.5) == bool(label) for text, label in rows[400:]) >= 196
    above = model.above("vilegrub " * 30)
    assert above == sorted(above, reverse=True) and above[0] > 0.9
    assert model.above(None)[0] == model.above("")[0] < 0.5
    assert toxicity.fit(["only", "one kind"], [0, 0]).above("anything") == [0.0] or toxicity.fit(["a"], [0]).above("a")[0] < 1e-9


def test_drop_toxic_keeps_the_rest(spark, documents):
    draw = random.Random(4)
    rows = [(i, toxic(draw) if i % 3 == 0 else calm(draw)) for i in range(300)] + [(1000, None), (None, ""), (1001, calm(draw, 20000))]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int")
    docs = documents(rows)
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {1000, 1001, None} <= ids and len({i for i in ids if i and i < 300} ^ {i for i in range(300) if i % 3}) <= 3
    assert toxicity.drop_toxic(documents([]), labels).count() == 0


@pytest.fixture(scope="module")
def tagger():
    """Fitted on texts of invented words, with made-up tokens and phone numbers."""
    draw = random.Random(3)
    value = lambda: "".join(draw.choices("0123456789abcdef", k=32))
    return secrets.fit_on_texts([f'{calm(draw)} token = "{value()}" {calm(draw, 5)} call 4155550{draw.randrange(100, 999)} now' for _ in range(300)])


def test_tagger_finds_what_patterns_miss(tagger):
    # made-up credentials
    for text, secret in (("my passphrase CorrectHorseBattery works", "CorrectHorseBattery"), ("the pwd is hunter2 and so on", "hunter2"), ("Bearer eyJhbGciOiJIUzI1NiJ9 was sent", "eyJhbGciOiJIUzI1NiJ9")):
        assert not secrets.fixed_spans(text)
        assert [text[start:end] for _, start, end in secrets.secret_spans(text, tagger)] == [secret]
    for text in ("please call 4155550777 now", "the token is valid until monday", "open the password reset page", "", None):
        assert secrets.secret_spans(text, tagger) == []


def test_every_token_is_tagged(tagger):
    # a made-up name without digits, far from words for credentials
    shaped = secrets.SecretTagger({"shape AaAa": [0.0, 5.0, 0.0]}, [[0.0] * 3] * 3)
    text = f"{calm(random.Random(2), 500)} CorrectHorse {calm(random.Random(3), 500)}"
    assert [text[start:end] for _, start, end in secrets.secret_spans(text, shaped)] == ["CorrectHorse"]
    draw = random.Random(6)
    for _ in range(30):
        text = secrets.with_made_up_secret(calm(draw, draw.randrange(60)), draw)[0] + draw.choice(("", " = x;", "(é)", "\n\n-"))
        tokens = secrets.tokens_of(text)
        assert [text[a:b] for a, b in zip(tokens.start, tokens.end, strict=True)] == tokens.items and "".join(text.split()) == "".join(tokens.items)
        features = [secrets.features_of(tokens, i) for i in range(len(tokens.items))]
        sums = [[sum(tagger.weights[x][tag] for x in names if x in tagger.weights) for tag in range(3)] for names in features]
        assert np.allclose(tagger.scores(tokens), sums)


def test_unknown_words_share_their_scores(tagger, monkeypatch):
    # many different words, made up for the test, must not each have their weights summed; what is found stays the same when words are forgotten
    draw, sums, plain = random.Random(9), [], secrets.SecretTagger._sum
    monkeypatch.setattr(secrets.SecretTagger, "_sum", lambda self, features: sums.append(1) or plain(self, features))
    fresh = secrets.SecretTagger(tagger.weights, tagger.moves)
    text = " ".join("".join(draw.choices("bdfglmnrst", k=draw.randint(5, 12))) + draw.choice(("", ",", ".")) for _ in range(5000)) + " the pwd is hunter2 now"
    spans = fresh.spans(text)
    assert [text[start:end] for _, start, end in spans] == ["hunter2"] and len(sums) < 1000
    monkeypatch.setattr(secrets, "_KNOWN_CHARS", 100)
    assert fresh.spans("some other words") == [] and fresh.spans(text) == spans


def test_tagger_on_held_out_texts(tagger):
    draw, found, wrong = random.Random(5), 0, 0
    for _ in range(300):
        text, (_, start, end) = secrets.with_made_up_secret(calm(draw), draw)
        spans = secrets.secret_spans(text, tagger)
        found += any(low <= start and end <= high for _, low, high in spans)
        wrong += sum(high <= start or end <= low for _, low, high in spans)
    assert found >= 270 and wrong <= 6


def test_fixed_secrets_against_plain_patterns():
    draw = random.Random(7)
    pieces = ["password", "PassWD", "token", "api_key", "APIKEY", '"', "'", " ", ":", "=", "AKIA", "A1B2" * 4, "0af" * 8, "abcdef", "x.y", "é", "\n", "Secret"]
    kinds = {
        "assign": (r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24),
    }
    for _ in range(3000):
        text = "".join(draw.choices(pieces, k=draw.randint(0, 14)))
        plain = [(kind, *m.span()) for kind, (pattern, valid) in kinds.items() for m in re.finditer(pattern, text) if valid(m)]
        assert secrets.fixed_spans(text) == plain


def test_secrets_of_odd_documents(spark, tmp_path, documents):
    # made-up credentials; repeated rows, null ids and texts, a long text and one with nothing but a secret
    rows = [(1, "the pwd is hunter2 now"), (1, "the pwd is hunter2 now"), (2, None), (None, ""), (3, calm(random.Random(1), 30000) + " passphrase CorrectHorseBattery"), (4, "AKIA" + "B" * 16)]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = {x.doc_id: x for x in secrets.document_secrets(spark, str(tmp_path)).collect()}
    assert set(found) == {1, 2, 3, 4, None} and found[2].spans == found[None].spans == ""
    assert found[4].spans == "access:0:20" and found[4].n_access == 1
    assert secrets.document_secrets(spark, str(tmp_path)).count() == len(rows)
    documents([]).write.parquet(f"{tmp_path}/empty/documents.parquet")
    assert secrets.document_secrets(spark, f"{tmp_path}/empty").count() == 0


def test_viterbi_finds_the_best_of_all_taggings():
    from itertools import product

    draw = random.Random(8)
    tagger = secrets.SecretTagger({x: [draw.gauss(0, 1) for _ in range(3)] for x in "abcd"}, [[draw.gauss(0, 1) for _ in range(3)] for _ in range(3)])
    for _ in range(50):
        run = [[draw.choice("abcd") for _ in range(2)] for _ in range(5)]
        score = lambda tags: sum(tagger.weights[x][t] for names, t in zip(run, tags, strict=True) for x in names) + sum(tagger.moves[a][b] for a, b in zip(tags, tags[1:], strict=False))
        assert abs(score(tagger.tags(run)) - max(map(score, product(range(3), repeat=5)))) < 1e-9


def test_fixed_secrets_and_redaction(spark, documents):
    text = 'é API_KEY: "abc123XYZ" AKIA' + "A1" * 8 + " and " + "0f" * 12 + " pwd token=short"
    assert secrets.fixed_spans(text) == [("assign", 2, 21), ("access", 23, 43), ("hex", 48, 72)]
    docs = documents([(1, text), (2, None), (3, ""), (None, "nothing"), (1, text)])
    clean = secrets.redact(docs)
    assert clean.columns == docs.columns
    got = sorted(((r.doc_id, r.text, r.n_chars) for r in clean.collect()), key=str)
    redacted = 'é [SECRET]" [SECRET] and [SECRET] pwd token=short'
    assert got == sorted([(1, redacted, len(redacted))] * 2 + [(2, None, None), (3, "", 0), (None, "nothing", 7)], key=str)


def test_text_statistics():
    assert quality_rules.text_statistics(None)[0] == quality_rules.text_statistics(" \n\t")[0] == [0, 0, 0, 0, 0]
    text = "a b c\né # c\na b c\n\n\na b c"
    assert quality_rules.text_statistics(text)[0] == [12, 12, 1, 2, 10]


def test_trees_are_monotonic_and_right():
    draw = np.random.default_rng(1)
    features = draw.random((3000, 3))
    good = (features[:, 0] + 0.3 * np.sin(9 * features[:, 1]) + 0.1 * draw.standard_normal(3000) < 0.6).astype(float)
    trees = quality_rules.fit_trees(features[:2000], good[:2000], [-1, 0, 0])
    assert ((trees.score(features[2000:]) > 0) == good[2000:]).mean() > 0.88
    for row in features[:50]:
        line = np.tile(row, (40, 1))
        line[:, 0] = np.linspace(0, 1, 40)
        assert (np.diff(trees.score(line)) <= 1e-9).all()


def test_resampling_prefers_target_text(spark, documents):
    draw = random.Random(6)
    rows = [(i, calm(draw) if i % 4 else calm(draw).upper()) for i in range(200)] + [(500, None), (501, "")]
    targets = spark.createDataFrame([(i,) for i in range(100) if i % 4], "doc_id long")
    found = resampling.resample(documents(rows), targets, 0.75).collect()
    kept = {r.doc_id for r in found if r.kept}
    assert len(found) == 202 and len(kept) == round(0.75 * 202)
    assert not any(i % 4 == 0 for i in kept if i < 200)
    assert {r.doc_id: r.log_weight for r in found}[500] == 0
    assert resampling.resample(documents([]), targets, 0.5).count() == 0


def test_kth_largest(spark):
    draw = random.Random(9)
    values = [draw.gauss(0, 1) * 10 ** draw.randrange(5) for _ in range(5000)] + [3.0] * 2500
    rows = spark.createDataFrame([(x,) for x in values], "x double").cache()
    for k in (1, 700, 2500, 4000, 7500):
        assert resampling.kth_largest(rows, "x", k) == sorted(values, reverse=True)[k - 1]
