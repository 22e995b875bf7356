"""Scans on texts made up for the tests: addresses, numbers and messages are invented."""

import math
import random
import re

from pyspark.sql import functions as F

from clinseg.llm import licenses, personal_data, quotations

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or kind == "ip" and all(int(x) <= 255 for x in match[0].split("."))
                or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits)
                or kind == "phone" and 10 <= len(digits) <= 15
            ):
                found.append((match.start(), rank, f"{kind}:{match.start()}:{match.end()}"))
    return ",".join(x[2] for x in sorted(found))


def test_personal_data_against_plain_patterns(spark, documents):
    draw = random.Random(1)
    parts = ["a@b.c", "é👍", "_d@e.f", "1.2.3.4", "256.1.1.1", "4465 7583 8288 9437", "4465758382889437", "+1 (415) 555-0123", "+", "@", ".", "-", " ", "7", "x"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(12))) for _ in range(800)]
    texts += [None, "", "a" * 50000, "1" * 50000, "a.b@" + "c." * 20000 + "d"]
    found = personal_data.find_personal_data(documents(list(enumerate(texts)))).select("doc_id", personal_data.joined(F.col("base")).alias("base"))
    assert {r.doc_id: r.base for r in found.collect()} == {i: plain_spans(x) for i, x in enumerate(texts)}


def test_terms_that_give_a_value_away(spark, documents):
    rows = [(i, f"case {chr(97 + i) * 4} of the zanzibar envoy, write to envoy@example.org about item {chr(97 + i) * 5}") for i in range(5)]
    rows += [(10 + i, f"the case of item {chr(97 + i) * 6} and what to write about other things") for i in range(15)]
    rows += [(30, None), (31, ""), (None, rows[0][1])]
    clean = {r.doc_id: r.clean for r in personal_data.find_personal_data(documents(rows)).collect()}
    assert clean[0] == clean[None] == "case aaaa of the [TERM] [TERM], write to [EMAIL] about item aaaaa"
    assert clean[10] == dict(rows)[10] and clean[30] is None and clean[31] == ""
    assert personal_data.find_personal_data(documents([])).count() == 0


def test_terms_against_plain_counts(spark, documents):
    """Made-up words beside made-up addresses; every text is short enough to be one context."""
    draw = random.Random(11)
    words, places = [a + b for a in ("bo", "ka", "li", "mu") for b in ("dan", "fer", "gol", "hin", "jus")], ["x1@y.org", "x2@y.org", "x3@y.org"]
    friends = dict(zip(places, ("zanzibar", "envoy", "tulip"), strict=True))
    texts = []
    for _ in range(300):
        place = draw.choice(places) if draw.random() < 0.1 else None
        near = [friends[place]] if place and draw.random() < 0.9 else draw.sample(sorted(friends.values()), draw.random() < 0.02)
        texts.append(" ".join(draw.sample(words, 5) + near + ([place] if place else [])))
    unique = set(texts)
    told = set()
    for place in places:
        having = {x for x in unique if place in x}
        for word in {w for x in having for w in re.findall("[a-z]{3,}", x.replace(place, " "))}:
            both, all_ = sum(word in x.split() for x in having), sum(word in re.findall("[a-z]{3,}", x) for x in unique)
            share = len(having) / len(unique)
            if both >= personal_data.LEAST_CONTEXTS and math.log(both / all_ / share) / -math.log(share) >= personal_data.MOST_DISCLOSED:
                told.add((place, word))
    docs = documents(list(enumerate(texts))).withColumn("text_hash", F.xxhash64("text"))
    mentions = docs.select("text_hash", F.inline(F.transform(personal_data.personal_spans(F.col("text")), lambda x: F.struct(x.value.alias("value"), F.substring("text", F.lit(1), x.start).alias("context")))))
    assert {tuple(x) for x in personal_data.disclosing_terms(docs, mentions).select("value", "term").collect()} == told
    assert len(told) >= 2


def test_copies_of_texts_dont_hide_terms(spark, documents):
    texts = [f"case {chr(97 + i) * 4} of the zanzibar envoy, write to envoy@example.org about item {chr(97 + i) * 5}" for i in range(5)]
    rows = list(enumerate(texts * 10 + [f"the case of item {chr(97 + i) * 6} and what to write about other things" for i in range(15)]))
    found = personal_data.find_personal_data(documents(rows)).collect()
    terms = {r.doc_id: [x.value for x in r.spans if x.kind == "term"] for r in found}
    assert terms == {i: ["zanzibar", "envoy"] if i < 50 else [] for i, _ in rows}


def test_license_places(spark, documents):
    mit = licenses.TEMPLATES[0][1].split()
    altered = " ".join([*mit[:9], "extra", *mit[9:]])
    rows = [
        (1, "Under the MIT License, and under the mit license"),
        (2, "x CC-BY-NC y Apache License, Version 2.0"),
        (3, "so " + altered.capitalize()),
        (4, None),
        (5, ""),
        (6, " ".join(mit[:9])),
        (7, "ééé K license"),
        (None, "cc by nc"),
        (8, "word " * 30000 + "under the mit license"),
    ]
    found = {r.doc_id: tuple(r)[1:7] for r in licenses.scan_licenses(documents(rows)).collect()}
    assert found == {
        1: (9, 2, 0, 5, "mit", "mit"),
        2: (10, 2, 1, 5, "apache-2,cc-by-nc", "apache-2,cc-by-nc"),
        3: (len(mit) + 2, 0, None, None, "", "mit"),
        4: (0, 0, None, None, "", ""),
        5: (0, 0, None, None, "", ""),
        6: (9, 0, None, None, "", ""),
        7: (3, 0, None, None, "", ""),
        None: (3, 1, 0, 0, "cc-by-nc", "cc-by-nc"),
        8: (30004, 1, 30000, 30000, "mit", "mit"),
    }
    assert licenses.scan_licenses(documents([])).count() == 0


def test_every_template_is_told_from_its_variants(spark, documents):
    changed, wanted = [], []
    for label, text in licenses.TEMPLATES:
        words = text.split()
        versions = [words, ["before", *words, "after"]]
        if len(words) > 9:
            versions += [[*words[:i], "changed", *words[i + 1 :]] for i in range(3, len(words) - 3) if label not in ("cc-by-sa", "cc-by-nc", "lgpl", "gpl")]
            versions += [[*words[:4], "one", "two", *words[4:]], [*words[:3], *words[4:]]]
        changed += [" ".join(x) for x in versions]
        wanted += [label] * len(versions)
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(documents(list(enumerate(changed)))).collect()}
    assert {i: (changed[i], x) for i, x in found.items() if x != wanted[i]} == {}


def test_repeated_notices_are_places_of_their_own(spark, documents):
    rows = [(i, "All rights reserved. " * i + "x") for i in range(9)] + [(10 + i, "All rights reserved by me\n" * i) for i in range(9)]
    rows += [(20, "Under the Creative Commons Attribution 3.0 International License, this work is licensed under a Creative Commons Attribution 3.0 International License.")]
    places = licenses.license_places(documents(rows)).filter("place is not null").groupBy("doc.doc_id", "template.label").count().collect()
    assert {(x.doc_id, x.label): x["count"] for x in places} == {(i + j, "all-rights-reserved"): i for i in range(1, 9) for j in (0, 10)} | {(20, "cc-by"): 1}


def test_conversations_from_quotes(spark):
    messages = [
        (1, "Shall we meet?\nOn Monday?"),
        (2, "> shall we MEET? On\n> Monday?\nYes, at ten"),
        (3, "> > Shall we meet?\n> > On Monday?\n> Yes, at ten\nFine"),
        (4, "Something else"),
        (5, "> never said\nhm"),
        (6, ">Something else\nreply"),
        (7, None),
        (8, "> Fine\nLate reply"),
        (8, "> Fine\nLate reply"),
        (None, "> Fine\nno id"),
    ]
    rows = spark.createDataFrame(messages, "message_id long, text string")
    found = sorted((tuple(r) for r in quotations.build_conversations(rows).collect()), key=lambda r: (r[0], r[1], r[2]))
    assert found == [
        (1, 0, 1, None, "Shall we meet?\nOn Monday?"),
        (1, 1, 2, 1, "Yes, at ten"),
        (1, 2, 3, 2, "Fine"),
        (1, 3, 8, 3, "Late reply"),
        (4, 0, 4, None, "Something else"),
        (4, 1, 6, 4, "reply"),
        (5, 0, 5, None, "hm"),
        (7, 0, 7, None, ""),
    ]
    assert quotations.build_conversations(rows.limit(0)).count() == 0


def test_replies_go_to_the_latest_message_with_the_passage(spark):
    messages = []
    for i in range(0, 900, 3):  # conversations that all begin alike
        messages += [(i, "Hello there"), (i + 1, f"> Hello there\nanswer {i}"), (i + 2, f"> > Hello there\n> answer {i}\nthanks")]
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")  # the passage then spreads over several partitions
    try:
        found = quotations.build_conversations(spark.createDataFrame(messages, "message_id long, text string")).collect()
    finally:
        spark.conf.unset(coalesce)
    assert {(r.message_id, r.conversation_id, r.depth) for r in found} == {(i, i - i % 3, i % 3) for i in range(900)}


def test_quotes_of_a_part_of_a_message(spark):
    messages = [
        (1, "Dear all,\n\nthe red boat leaves at nine.\nBring a coat.\n\nBest wishes"),
        (2, "Dear all,\n\nlunch is at noon.\n\nBest wishes"),
        (3, "> the red boat leaves\n> at nine. Bring a coat.\nI will"),
        (4, "> Dear all,\n>\n> lunch is at noon.\nGood"),
        (5, "> The red boat leaves at nine.\nWhich pier?"),
        (6, "> Dear all,\n>\n> this was never sent\nhm"),
    ]
    found = quotations.link_quotations(spark.createDataFrame(messages, "message_id long, text string")).collect()
    assert {r.message_id: r.parent_id for r in found} == {1: None, 2: None, 3: 1, 4: 2, 5: 1, 6: None}


def test_long_chain_of_replies(spark):
    messages = [(i, (f"> says {i - 1}\n" if i else "") + f"says {i}") for i in range(300)]
    found = quotations.build_conversations(spark.createDataFrame(messages, "message_id long, text string")).collect()
    assert {(r.conversation_id, r.depth - r.message_id) for r in found} == {(0, 0)}
