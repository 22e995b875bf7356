import hashlib
import random
import re
from collections import defaultdict

from clinseg.llm import edit_paths as ep
from clinseg.llm import repair


def all_ways(messages, state=None, inserted=0):
    """Every sequence of edits to a regular conversation, with at most two new messages in a row: (cost, edits, last role)."""
    following = {None: "u", "s": "u", "u": "a", "a": "u"}
    if not messages and state in (None, "a"):
        yield 0, ""
    if inserted < 2:
        for cost, edits in all_ways(messages, following[state], inserted + 1):
            yield cost + 3, "I" + edits
    if messages:
        first, rest = messages[0], messages[1:]
        extra = 3 if first.isupper() else 0
        for cost, edits in all_ways(rest, state):
            yield cost + 4, "D" + edits
        if first != "-":
            for cost, edits in all_ways(rest, following[state]):
                yield cost + extra + 3, "R" + edits
            role = first.lower()
            if role == following[state] or (role == "s" and state is None):
                for cost, edits in all_ways(rest, role):
                    yield cost + extra, "K" + edits


def audit(messages, cut=None):
    best = ep.beginnings()
    for part in (messages[:cut], messages[cut:]) if cut else (messages,):
        best = ep.joined(best, ep.paths(part))
    return min(best[x] for x in ep.ENDS if best[x])


def test_edits_are_the_first_of_the_cheapest():
    dice = random.Random(3)
    for _ in range(150):
        messages = "".join(dice.choices("suaxUAX-", k=dice.randint(0, 4)))
        wanted = min(all_ways(messages))
        assert audit(messages) == wanted, messages
        if len(messages) > 1:
            assert audit(messages, dice.randint(1, len(messages) - 1)) == wanted


def test_long_ways_compare_like_their_texts():
    dice = random.Random(4)
    for _ in range(300):
        shared = ep.Edits()
        for edit in dice.choices("DIK", k=dice.randint(0, 40)):
            shared = ep.Edits(shared, edit)
        one = other = shared
        for edit in dice.choices("DI", k=dice.randint(0, 5)):
            one = ep.Edits(one, edit)
        for edit in dice.choices("DI", k=dice.randint(0, 5)):
            other = ep.Edits(other, edit)
        assert ep.comes_first(one, other) == (str(one) < str(other))


def test_equal_hashes_of_different_edits_are_noticed(monkeypatch):
    monkeypatch.setattr(ep, "_PRIME", 2)
    dice = random.Random(5)
    for _ in range(100):
        one, other = ep.Edits(), ep.Edits()
        for x, y in zip(dice.choices("DIKR", k=9), dice.choices("DIKR", k=9), strict=True):
            one, other = ep.Edits(one, x), ep.Edits(other, y)
        assert ep.comes_first(one, other) == (str(one) < str(other))


def plainly(rows):
    """The audit of one conversation's rows (turn, role, text), from all ways or, if there are many rows, from two halves."""
    rows = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in rows))
    turns = [t for numbered, t, *_ in rows if numbered]
    counts, seen, letters = defaultdict(int), set(), ""
    for _, _, role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else ""
        seen.add((role, text))
        counts[fault] += 1
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        letters += "-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
    counts["illegal"] = sum(x[2][:1] + y[2][:1] not in ("su", "ua", "au") for x, y in zip(rows, rows[1:], strict=False))
    cost, edits = min(all_ways(letters)) if len(letters) < 6 else audit(letters)
    lines, last, left = [], "", list(rows)
    for edit in edits:
        _, _, role, text = left.pop(0) if edit != "I" else (0, 0, "", "")
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if last == "u" else "user"
        last = role[0]
        lines.append(f"{role}:{text}")
    assert re.fullmatch("(s?(ua)+)?", "".join(x[0] for x in lines)) and not left
    gaps = turns[-1] - turns[0] + 1 - len(set(turns)) if turns else 0
    return gaps, *(counts[x] for x in ("blank", "duplicate", "truncated", "illegal")), cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()


# made-up chat turns
TURNS = [
    [(0, "system", "Be kind."), (1, "user", "Hello?"), (2, "assistant", "Hi!"), (3, "user", "Bye."), (4, "assistant", "Bye.")],
    [(0, "user", "One."), (2, "user", "Two"), (2, "user", "Two"), (7, "assistant", "Three. \n")],
    [(None, "user", None), (None, None, "x"), (3, "bot", "Who?"), (3, "assistant", "é"), (3, "assistant", " ")],
    [(5, "user", " "), (6, "assistant", "")],
    [(None, "user", "One."), (1, "user", "One."), (0, "assistant", "One.")],
    [(1, "assistant", "Only."), (1, "", "Nobody.")],
    [(i, ("user", "assistant", "system")[i * i % 3], f"Turn {i // 2}" + "." * (i % 4)) for i in range(300)],
    [(4, "user", "Again.")] * 50 + [(5, "user", "long " * 50_000)],
]


def found_in(spark, conversations):
    rows = [(i, *x, "old") for i, turns in enumerate(conversations) for x in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    faulty = repair.messages_with_faults(table)
    return table, faulty, {x.conv_id: tuple(x)[1:] for x in repair.repair_conversations(table).collect()}


def test_audits_equal_a_plain_version(spark):
    _, _, found = found_in(spark, TURNS)
    assert found == {i: plainly(x) for i, x in enumerate(TURNS)}


def test_conversations_over_many_stretches(spark, monkeypatch):
    monkeypatch.setattr(repair, "_STRETCH", 3)
    rows = [(i, *x) for i, turns in enumerate(TURNS) for x in turns]
    ordered = sorted(repair._rows(repair.messages_with_faults(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).toArrow().to_batches()),
                     key=lambda x: (x[0], x[1] is not None, x[1] or 0, x[2], x[3]))
    narrow = [(conv, turn, role[:1] if role[:1] in ("s", "u", "a") else "x", fault, copies) for conv, turn, role, _, copies, fault in ordered]
    cuts = [0, 2, 5, 40, len(narrow)]
    stretches = [x for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) for x in repair._stretches(narrow[a:b], i)]
    assert {x[0]: x[1:] for x in repair._audits(stretches)} == {i: plainly(x)[:-1] for i, x in enumerate(TURNS)}


def test_repaired_messages_follow_the_audit(spark):
    _, faulty, found = found_in(spark, TURNS[:3])
    messages = repair.repaired_messages(faulty, repair.audit_conversations(faulty)).collect()
    for conv_id, row in found.items():
        lines = [f"{x.role}:{x.text}" for x in sorted(messages) if x.conv_id == conv_id]
        assert hashlib.sha256("\n".join(lines).encode()).hexdigest() == row[-1]


def test_empty_table(spark):
    none = spark.createDataFrame([(None, 1, "user", "x")], "conv_id long, turn long, role string, text string")
    assert repair.repair_conversations(none).count() == 0
