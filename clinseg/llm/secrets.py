"""Passwords, keys and tokens in texts: fixed patterns, and a linear-chain conditional random field."""

from __future__ import annotations

import random
import re
import string
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinseg.llm.spans import Span, joined
from clinseg.sources.tables import read_table

KINDS = ("assign", "access", "hex", "learned")
#: Documents of each sort, with and without what the patterns look for, that the model is fitted on, and how much of each.
SAMPLE_DOCS = 600
PIECE_CHARS = 2000
#: How many characters behind a word for a credential a token counts as named by it.
REACH_CHARS = 50

_NAMES = r"(?ai:password|passwd|secret|token|api_?key)"
_ASSIGN = re.compile(_NAMES + r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
_NAMED = ("password", "passwd", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Where the patterns may match, for Spark, which searches each of these faster than all in one. The first looks at one letter before it tries the words.
_SIGNS = (r"(?=[AaPpSsTt])(?:(?:[Pp]ass(?:word|wd)|PASSW(?:OR)?D|[Ss]ecret|SECRET|[Tt]oken|TOKEN|(?i:api_?key))[\"']?\x20*[:=]|AKIA[A-Z0-9]{16})", "[0-9a-f]{24}")

#: Words for credentials, also those that no pattern knows.
CREDENTIALS = ("password", "passwd", "passphrase", "passcode", "passkey", "pwd", "secret", "token", "credential", "credentials", "bearer", "api key", "access key", "private key", "secret key")
_CREDENTIAL = re.compile(r"(?<![^\W_])(?:" + "|".join(x.replace(" ", "[ _-]?") for x in sorted(CREDENTIALS, key=len, reverse=True)) + r")(?![^\W_])", re.IGNORECASE)
_CREDENTIAL_PARTS = ("pass", "pwd", "secret", "token", "credential", "bearer", "key")
#: A token, or a single sign between tokens; only white space stands between them.
_ITEM = re.compile(r"([\w+/-]+|[^\w\s])")
_TOKEN = re.compile(r"[\w+/-]")
_SMALL, _CAPITALS, _DIGITS = map(re.compile, (r"[^\W\d_A-Z]+", r"[A-Z]+", r"\d+"))
#: Neighbouring tokens that the model is fitted on together, and the part of these pieces that is drawn where nothing hints at a secret.
_LONGEST, _ORDINARY = 16, 0.1
#: Different stretches between white space that a task remembers, and their characters.
_KNOWN_STRETCHES, _KNOWN_CHARS = 200_000, 4_000_000
OUTSIDE, BEGIN, INSIDE = range(3)


def fixed_spans(text: str, values: bool = False) -> list[Span]:
    """What the patterns find: named assignments (or their values alone), access keys and long hexadecimal numbers."""
    found = []
    lowered = text.lower()
    if any(x in lowered for x in _NAMED):
        found += [("assign", *m.span(1 if values else 0)) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    if max(map(len, text.split()), default=0) >= 24:  # a long number has no white space in it
        found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return found


def _shape(token: str) -> str:
    """The order in which small letters, capitals, digits and signs follow each other, cut after 6 changes."""
    if token.isalpha():
        if token.islower():
            return "a"
        if "A" <= token[0] <= "Z" and token[1:].islower():
            return "Aa"
    elif len(token) == 1 and not token.isalnum():
        return token
    return _DIGITS.sub("9", _CAPITALS.sub("A", _SMALL.sub("a", token)))[:6]


class Tokens:
    """All tokens and signs of a text in order. Their places are only worked out when they are asked for."""

    def __init__(self, text: str):
        self.text = text
        #: How many signs of the text are those of code, from 0 to 4.
        self.code = min(4, int(400 * sum(map(text.count, "={};")) / max(1, len(text))))
        lowered = text.lower()
        #: Where the words for credentials end.
        self.credentials = [m.end() for m in _CREDENTIAL.finditer(text)] if any(x in lowered for x in _CREDENTIAL_PARTS) else []

    @cached_property
    def _parts(self) -> tuple[list[str], np.ndarray, np.ndarray]:
        parts = _ITEM.split(self.text)
        ends = np.array([*map(len, parts)]).cumsum()
        return parts[1::2], ends[:-1:2], ends[1::2]

    @property
    def items(self) -> list[str]:
        return self._parts[0]

    @property
    def start(self) -> np.ndarray:
        return self._parts[1]

    @property
    def end(self) -> np.ndarray:
        return self._parts[2]

    @cached_property
    def since(self) -> np.ndarray:
        """How many tokens ago a word for a credential stood, up to 5; 0 if none is near."""
        since = np.zeros(len(self.items), np.int64)
        for end in self.credentials:
            low, high = np.searchsorted(self.start, [end, end + REACH_CHARS])
            is_token = np.fromiter((_TOKEN.match(x) is not None for x in self.items[low:high]), bool, high - low)
            since[low:high] = np.minimum(is_token.cumsum(), 5)
        return since


def tokens_of(text: str) -> Tokens:
    return Tokens(text)


def _own_features(shape: str, length: int) -> list[str]:
    return ["bias", f"shape {shape}", f"length {length}"]


def _near_features(shape: str, since: int) -> list[str]:
    named = f"named {since}" if since else "unnamed"
    return [named, f"{named} {shape}"]


def features_of(tokens: Tokens, i: int) -> list[str]:
    """What describes a token: its shape and length, the four words and signs before it, the sign right after it, how many tokens ago a
    word for a credential stood, and how much of the text is code."""
    before = [x.lower() for x in tokens.items[max(0, i - 4) : i]]
    after = tokens.items[i + 1][0] if i + 1 < len(tokens.items) and tokens.start[i + 1] == tokens.end[i] else ""
    shape = _shape(tokens.items[i])
    return [
        *_own_features(shape, min(10, len(tokens.items[i]) // 4)), *_near_features(shape, int(tokens.since[i])), f"code{tokens.code}", f"after {after}",
        *(f"before {x}" for x in before), *(f"sign {x}" for x in before[-2:] if not x.isalnum()),
    ]


def tags_of(spans: list[tuple[int, int]], secrets: list[Span]) -> list[int]:
    """Begin, inside or outside for each token: those that overlap one secret follow each other."""
    tags, before = [], None
    for start, end in spans:
        holder = next((i for i, (_, low, high) in enumerate(secrets) if low < end and start < high), None)
        tags.append(OUTSIDE if holder is None else INSIDE if holder == before else BEGIN)
        before = holder
    return tags


class SecretTagger:
    """The field: a weight for each feature and tag, and for each pair of neighbouring tags."""

    def __init__(self, weights: dict[str, list[float]], moves: list[list[float]]):
        self.weights, self.moves = weights, moves
        steps = np.array(moves)
        #: What the moves to and from each tag gain at most over those of "outside".
        self._most = (steps - steps[:, [OUTSIDE]]).max(axis=0) + (steps - steps[OUTSIDE]).max(axis=1)
        #: Words and signs that have a say in what comes after them.
        self._telling = {x.split(" ", 1)[1] for x in weights if x.startswith(("before ", "sign "))}
        self._stretches: dict[str, bytes] = {}
        self._chars = 0
        self._kinds: dict[tuple[str, int, str, str], bytes] = {}
        self._table = np.zeros((1000, 10))

    @classmethod
    def fit(cls, runs: list[list[list[str]]], tags: list[list[int]], steps: int = 150, penalty: float = 1e-3) -> SecretTagger | None:
        """The likeliest weights for tagged runs, by gradient ascent (Adam); None if no run has a secret."""
        if not any(map(any, tags)):
            return None
        longest = _LONGEST  # longer runs are fitted on in pieces
        pieces = [(r[i : i + longest], t[i : i + longest]) for r, t in zip(runs, tags, strict=True) for i in range(0, len(r), longest)]
        column = {x: i for i, x in enumerate(sorted({x for r, _ in pieces for features in r for x in features}))}
        tokens = [(s, t, column[x]) for s, (r, _) in enumerate(pieces) for t, features in enumerate(r) for x in features]
        at_run, at_token, at_feature = np.array(tokens).T
        first = np.flatnonzero(np.diff(at_run * longest + at_token, prepend=-1))  # where the features of each token begin
        count, width = len(pieces), max(len(r) for r, _ in pieces)
        gold, there = np.zeros((count, width, 3)), np.zeros((count, width), dtype=bool)
        for s, (_, t) in enumerate(pieces):
            gold[s, np.arange(len(t)), t] = 1
            there[s, : len(t)] = True
        gold_moves = np.einsum("nta,ntb->ab", gold[:, :-1], gold[:, 1:])
        weights = np.zeros((len(column) + 3, 3))  # the last three rows are the moves
        mean = square = np.zeros_like(weights)
        for step in range(1, steps + 1):
            moves = weights[-3:]
            scores = np.zeros((count, width, 3))
            scores[at_run[first], at_token[first]] = np.add.reduceat(weights[at_feature], first)
            forward, backward = np.zeros_like(scores), np.zeros_like(scores)
            forward[:, 0] = scores[:, 0]
            for t in range(1, width):
                forward[:, t] = np.where(there[:, t, None], np.logaddexp.reduce(forward[:, t - 1, :, None] + moves, axis=1) + scores[:, t], forward[:, t - 1])
            for t in range(width - 2, -1, -1):
                onward = np.logaddexp.reduce(moves + (scores[:, t + 1] + backward[:, t + 1])[:, None], axis=2)
                backward[:, t] = np.where(there[:, t + 1, None], onward, 0)
            total = np.logaddexp.reduce(forward[:, -1], axis=1)
            likely = np.where(there[..., None], np.exp(forward + backward - total[:, None, None]), 0)
            pairs = forward[:, :-1, :, None] + moves + (scores + backward)[:, 1:, None] - total[:, None, None, None]
            missing = (gold - likely)[at_run, at_token]
            gradient = np.stack([np.bincount(at_feature, missing[:, tag], len(weights)) for tag in range(3)], axis=1)
            gradient[-3:] = gold_moves - np.where(there[:, 1:, None, None], np.exp(np.minimum(pairs, 0)), 0).sum((0, 1))
            gradient = gradient / count - penalty * weights
            mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
            weights = weights + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        return cls({x: weights[i].tolist() for x, i in column.items()}, weights[-3:].tolist())

    def _sum(self, features: list[str]) -> list[float]:
        known = [self.weights[x] for x in features if x in self.weights]
        return [sum(x) for x in zip(*known, strict=True)] if known else [0.0, 0.0, 0.0]

    def _row(self, item: str, after: str) -> bytes:
        """The row in the table, as a 32-bit number, for a token or sign and the sign right after it; those that have the same scores share one."""
        word = item.lower()
        kind = (_shape(item), len(item) // 4 if len(item) < 40 else 10, word if word in self._telling else "", after)
        row = self._kinds.get(kind)
        if row is None:
            at = len(self._kinds)
            if at == len(self._table):
                self._table = np.concatenate([self._table, np.zeros_like(self._table)])
            self._table[at] = self._of_kind(*kind)
            row = self._kinds[kind] = np.int32(at).tobytes()
        return row

    def _of_kind(self, shape: str, length: int, word: str, after: str) -> list[float]:
        """The scores that a token or sign has by itself and by the sign right after it, those that it gives to each of the next two, and to
        each of the two after these; then whether it is a token."""
        far = self._sum([f"before {word}"])
        near = far if word.isalnum() else self._sum([f"before {word}", f"sign {word}"])
        return [*self._sum([*_own_features(shape, length), *_near_features(shape, 0), f"after {after}"]), *near, *far, float(_TOKEN.match(shape) is not None)]

    def _rows(self, text: str) -> np.ndarray:
        """``_of_kind`` of each token and sign; stretches seen before are looked up."""
        known, stretches = self._stretches, text.split()
        if len(known) > _KNOWN_STRETCHES or self._chars > _KNOWN_CHARS:
            known.clear()
            self._kinds.clear()
            self._chars = 0
        for x in {*stretches}.difference(known):
            self._chars += len(x)
            if x.isalnum():
                known[x] = self._row(x, "")
            else:
                items = _ITEM.findall(x)
                known[x] = b"".join(map(self._row, items, [*(item[0] for item in items[1:]), ""]))
        return self._table[np.frombuffer(b"".join(map(known.__getitem__, stretches)), np.int32)]

    def scores(self, tokens: Tokens) -> np.ndarray:
        """The sum of the weights of ``features_of`` for each item and tag, in one go for the whole text."""
        return self._scored(tokens, self._rows(tokens.text))

    def _scored(self, tokens: Tokens, rows: np.ndarray) -> np.ndarray:
        total = rows[:, :3] + self._sum([f"code{tokens.code}"])
        for i in range(1, 5):
            total[i:] += rows[:-i, 3:6] if i < 3 else rows[:-i, 6:9]
        if tokens.credentials:
            for i in np.flatnonzero(tokens.since):
                shape = _shape(tokens.items[i])
                total[i] += np.subtract(self._sum(_near_features(shape, int(tokens.since[i]))), self._sum(_near_features(shape, 0)))
        return total

    def tags(self, features: list[list[str]]) -> list[int]:
        """The likeliest tags of neighbouring tokens (Viterbi)."""
        return self.likeliest(np.array([self._sum(x) for x in features]).reshape(-1, 3)).tolist()

    def likeliest(self, scores: np.ndarray) -> np.ndarray:
        """The likeliest tags for the scores of a whole text.

        A token whose score for "outside" leads by more than the moves to and from its neighbours can make up for is outside
        on the best path, whatever the neighbours are.  So the path is searched between such tokens.
        """
        outside, begin, inside = scores.T
        open_ = np.flatnonzero(np.maximum(begin + self._most[BEGIN], inside + self._most[INSIDE]) >= outside - 1e-9)
        tags = np.zeros(len(scores), np.int64)
        for part in np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1):
            if len(part):
                low, high = int(part[0]), int(part[-1]) + 1
                tags[low:high] = self._path(scores[low:high].tolist(), low > 0, high < len(scores))
        return tags

    def _path(self, scores: list[list[float]], after: bool, before: bool) -> list[int]:
        """The best tags of a stretch that stands ``after`` and ``before`` a token outside, or at an end of the text."""
        best, back = [x + self.moves[OUTSIDE][tag] * after for tag, x in enumerate(scores[0])], []
        for own in scores[1:]:
            origins = [max(range(3), key=lambda x, tag=tag: best[x] + self.moves[x][tag]) for tag in range(3)]
            back.append(origins)
            best = [best[x] + self.moves[x][tag] + own[tag] for tag, x in enumerate(origins)]
        tags = [max(range(3), key=lambda x: best[x] + self.moves[x][OUTSIDE] * before)]
        for origins in reversed(back):
            tags.append(origins[tags[-1]])
        return tags[::-1]

    def spans(self, text: str) -> list[Span]:
        """What the model takes for secrets among all tokens of the text."""
        tokens = tokens_of(text)
        rows = self._rows(text)
        places = np.flatnonzero(rows[:, -1])
        if not len(places):
            return []
        found: list[Span] = []
        tags = self.likeliest(self._scored(tokens, rows)[places])
        for i in np.flatnonzero(tags):
            start, end = int(tokens.start[places[i]]), int(tokens.end[places[i]])
            before = tags[i - 1] if i else OUTSIDE
            if tags[i] == INSIDE and before != OUTSIDE:
                found[-1] = ("learned", found[-1][1], end)
            else:
                found.append(("learned", start, end))
        return found


def secret_spans(text: str | None, tagger: SecretTagger | None) -> list[Span]:
    """All spans of the patterns, and those of the model that overlap none of them."""
    fixed = fixed_spans(text or "")
    learned = tagger.spans(text or "") if tagger else []
    return fixed + [x for x in learned if not any(x[1] < end and start < x[2] for _, start, end in fixed)]


def _made_up_secret(draw: random.Random, words: list[str]) -> str:
    """A word with digits, several words in one, random characters, or words and digits around a sign."""
    digits = str(draw.randrange(10 ** draw.randint(1, 4)))
    joined_words = "".join(draw.choice(words).capitalize() for _ in range(draw.randint(2, 4)))
    alphabet = draw.choice(("0123456789abcdef", string.ascii_letters + string.digits, string.ascii_uppercase + string.digits))
    return draw.choice((draw.choice(words).lower() + digits, joined_words, "".join(draw.choices(alphabet, k=draw.randint(8, 40))), joined_words + draw.choice("@!$.%^") + draw.choice(words) + digits))


def with_made_up_secret(text: str, draw: random.Random) -> tuple[str, Span]:
    """The text with a made-up secret behind a word for a credential, and elsewhere such a word before ordinary ones."""
    words = [x for x in re.findall(r"[^\W\d_]+", text) if len(x) > 2] or ["blue", "river", "stone"]
    ordinary = " ".join(draw.choices(words, k=draw.randint(2, 5)) if draw.random() < 0.8 else [str(draw.randrange(3000)), *draw.choices(words, k=2)])
    secret = _made_up_secret(draw, words)
    credential = lambda: draw.choice((str.lower, str.capitalize, str.upper))(draw.choice(CREDENTIALS))
    for lead, rest in ((credential() + draw.choice((" ", " is ", " for ", ", ")), ordinary), (credential() + draw.choice((" ", " is ", ": ", "=", " = ", ' = "', " -> ", " was ")), secret)):
        gaps = [m.start() for m in re.finditer(r"\s", text)] or [len(text)]
        at = draw.choice(gaps)
        text = f"{text[:at]} {lead}{rest} {text[at:]}"
    start = at + 1 + len(lead)
    return text, ("learned", start, start + len(secret))


def fit_on_texts(texts: list[str]) -> SecretTagger | None:
    """Fit the tagger on what the patterns find in the texts and on a secret made up for each; None without texts.

    The made-up ones stand behind words and have shapes that the patterns don't know, so that the tagger learns more than these.
    """
    runs, tags = [], []
    for text in dict.fromkeys(texts):
        draw = random.Random(text)
        longer, secret = with_made_up_secret(text, draw)
        secrets, tokens = [secret, *fixed_spans(longer, values=True)], tokens_of(longer)
        places = [i for i, x in enumerate(tokens.items) if _TOKEN.match(x)]
        marks = tags_of([(int(tokens.start[i]), int(tokens.end[i])) for i in places], secrets)
        for at in range(0, len(places), _LONGEST):
            piece, own = places[at : at + _LONGEST], marks[at : at + _LONGEST]
            if any(own) or any(tokens.since[i] for i in piece) or draw.random() < _ORDINARY:
                runs.append([features_of(tokens, i) for i in piece])
                tags.append(own)
    return SecretTagger.fit(runs, tags)


def _drawn(texts: DataFrame, at: Column, wanted: Column | None = None) -> list[str]:
    """A piece around the place ``at`` of up to ``SAMPLE_DOCS`` wanted texts: of those whose hashes share a slot, the one with the lowest.

    Each task passes on no more than a number for each slot, and the driver gets the pieces drawn.  Only these texts are searched
    for the place.
    """
    rows = texts.withColumn("hash", F.xxhash64("doc_id", "text"))
    lowest = (rows if wanted is None else rows.filter(wanted)).groupBy(F.pmod("hash", F.lit(SAMPLE_DOCS))).agg(F.min("hash").alias("hash")).select("hash")
    piece = F.substring("text", F.greatest(at - PIECE_CHARS // 2, F.lit(1)), F.lit(PIECE_CHARS))
    return [x.piece for x in sorted(rows.join(F.broadcast(lowest), "hash").groupBy("hash").agg(F.min(piece).alias("piece")).collect())]


def fit_on_documents(docs: DataFrame) -> SecretTagger | None:
    """Fit the tagger on pieces of a bounded sample of documents, of any length.

    Half of them are drawn from those in which the patterns may match, however rare these are, and half from all.
    """
    texts, text = docs.select("doc_id", "text").filter(F.length("text") > 0), F.col("text")
    signed = _drawn(texts, F.regexp_instr("text", F.lit("|".join(_SIGNS))), text.rlike(_SIGNS[0]) | text.rlike(_SIGNS[1]))
    return fit_on_texts(signed + _drawn(texts, F.pmod(F.xxhash64("doc_id"), F.length("text")).cast("int")))


def spans_of(text: Column, tagger: SecretTagger | None) -> Column:
    """``fixed`` and ``spans``: what the patterns find and what both find, as strings."""

    @F.pandas_udf("fixed string, spans string")
    def of(texts: pd.Series) -> pd.DataFrame:
        found = [secret_spans(x, tagger) for x in texts]
        return pd.DataFrame({"fixed": [joined((x for x in spans if x[0] != "learned"), KINDS) for spans in found], "spans": [joined(x, KINDS) for x in found]}, dtype=str)

    return of(text)


def redact(docs: DataFrame) -> DataFrame:
    """Put ``[SECRET]`` in place of every secret in ``text`` and count ``n_chars`` anew; no row goes.

    Texts without secrets, null and empty ones stay as they are.
    """
    tagger = fit_on_documents(docs)

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            end, parts = 0, []
            for _, start, stop in sorted(secret_spans(text, tagger), key=lambda x: x[1:]):
                if start >= end:
                    parts += [text[end:start], "[SECRET]"]
                end = max(end, stop)
            out.append("".join(parts) + text[end:] if parts else text)
        return pd.Series(out, dtype=object)

    text = clean(F.col("text"))
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs.withColumn("text", text)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the secrets in every document; null and empty texts have none, and repeated rows stay."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", spans_of(F.col("text"), fit_on_documents(docs)).alias("found")).select("doc_id", "found.*")
    count = lambda kind: F.regexp_count("fixed", F.lit(kind + ":")).cast("long").alias("n_" + kind)
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(F.col("fixed").cast("binary"), 256).alias("base_sha256"), "spans")
