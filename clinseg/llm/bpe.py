"""Byte-pair encoding and decoding of texts, sharing the work on common word beginnings."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinseg.sources.tables import read_table

#: Texts whose distinct words are encoded together, in bytes.  More share more prefixes and take more memory.
BLOCK_CHARS = 3_000_000
#: Token pairs, and encoded words, that a Python worker remembers; it forgets them when there are more.
MEMORY = 300_000

WORD_END = "</w>"


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: printable Latin-1 for itself, the others from U+0100 on, in order."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return {b: chr(b if b in shown else next(hidden)) for b in range(256)}


class WordEndBpe:
    """Encodes texts as a tokenizer file with word-end tokens asks, and decodes them."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END or spec["decoder"] or spec["post_processor"]:
            raise ValueError("the tokenizer file must be a BPE with word-end tokens and no decoder")
        split = next(x for x in spec["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")
        # The file's white space has no information separators, which Python counts as such.
        self._words = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self._special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self._cuts = regex.compile("(" + "|".join(map(regex.escape, sorted(self._special, key=len, reverse=True))) + ")") if self._special else None
        self._ids: dict[str, int] = model["vocab"]
        self._ranks = {tuple(x if isinstance(x, list) else x.split(" ")): i for i, x in enumerate(model["merges"])}
        self._longest = max(len(x.removesuffix(WORD_END)) for x in self._ids)
        self._letters = byte_letters()
        self._pairs: dict[int, bool] = {}
        self._encoded: dict[str, bytes] = {}  # ids as 32-bit numbers
        self.tokens = [""] * (1 + max(*self._ids.values(), *self._special.values(), -1))
        for token, i in chain(self._ids.items(), self._special.items()):
            self.tokens[i] = token
        self._sizes = [*(len(x.removesuffix(WORD_END)) for x in self.tokens), 0]  # the last one is for no token

    def words(self, text: str) -> list[str]:
        """The text's words in lower case, with special tokens as they are."""
        parts = self._cuts.split(text) if self._cuts else [text]
        found = []
        for i, part in enumerate(parts):
            if i % 2:
                found.append(part)
            elif part:
                found += self._words.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return found

    def _merged(self, symbols: list[str]) -> list[str]:
        """Textbook merging: join the pair of the lowest rank, the first of equals, until none is left."""
        rank, none = self._ranks.get, len(self._ranks)
        while len(symbols) > 1:
            ranks = [rank(pair, none) for pair in zip(symbols, symbols[1:], strict=False)]
            lowest = min(ranks)
            if lowest == none:
                break
            at = ranks.index(lowest)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def _stay_apart(self, left: int, right: int) -> bool:
        """If the encoding of both tokens' letters is these two tokens.  An encoding is one in which all neighbours do."""
        known = self._pairs.get(left << 32 | right)
        if known is None:
            if len(self._pairs) >= MEMORY:
                self._pairs.clear()
            tokens = [self.tokens[left], self.tokens[right]]
            symbols = [*tokens[0], *tokens[1].removesuffix(WORD_END)]
            if tokens[1].endswith(WORD_END):
                symbols[-1] += WORD_END
            known = self._pairs[left << 32 | right] = self._merged(symbols) == tokens
        return known

    def _last_token(self, spelled: str, end: int, suffix: str, last: list[int]) -> int:
        """The last token of the encoding of ``spelled[:end]``; ``last`` has those of all shorter beginnings."""
        ids, pairs = self._ids, self._pairs
        # Only one token fits, so that the order is free: most often one more letter makes the last token longer.
        begun = end - 1 - self._sizes[last[end - 1]]
        for start in chain((begun,), range(end - 1, max(-1, end - 1 - self._longest), -1)):
            token = ids.get(spelled[start:end] + suffix)
            if token is not None and (not start or pairs.get(last[start] << 32 | token) or self._stay_apart(last[start], token)):
                return token
        raise ValueError(f"no token for {spelled[end - 1]!r}")

    def encode_words(self, words: Iterable[str]) -> dict[str, tuple[int, ...]]:
        """The token ids of each distinct word.

        The words form a trie, visited depth first: in sorted order, each word goes on from where it leaves the word
        before.  A node's state is the last token of the encoding of the letters that lead to it.  It follows from
        the states above, so that a beginning that many words share is encoded once.  A word's end is a node of its
        own, as its last letter carries the word-end mark.
        """
        found = {x: (self._special[x],) for x in words if x in self._special}
        letters = [self._letters[b] for b in range(256)]
        table = {b: x for b, x in enumerate(letters)}
        spelled_as = {x.encode("utf-8", "surrogatepass").decode("latin-1").translate(table): x for x in words if x not in found}
        before, last = "", [-1]
        for spelled in sorted(spelled_as):
            shared, most = 0, min(len(last) - 1, len(spelled) - 1)
            while shared < most and spelled[shared] == before[shared]:
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(spelled)):
                last.append(self._last_token(spelled, end, "", last))
            token = self._last_token(spelled, len(spelled), WORD_END, last)
            encoded, at = [token], len(spelled) - self._sizes[token]
            while at:
                encoded.append(last[at])
                at -= self._sizes[last[at]]
            found[spelled_as[spelled]] = tuple(reversed(encoded))
            before = spelled
        return found

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        split = [self.words(x or "") for x in texts]
        words = set(chain.from_iterable(split))
        if len(self._encoded) + len(words) > MEMORY:
            self._encoded.clear()
        encoded = self._encoded
        encoded.update((word, np.array(ids, np.int32).tobytes()) for word, ids in self.encode_words(words.difference(encoded)).items())
        return [np.frombuffer(b"".join(map(encoded.__getitem__, x)), np.int32) for x in split]

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens with a space between, as a tokenizer file without a decoder asks."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def _tokenizer(tokenizer_json: str) -> WordEndBpe:
    """The same object for all tasks of a Python worker, which keeps what it has encoded."""
    return WordEndBpe(tokenizer_json)


def _blocks(sizes: Iterable[int], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring rows of about ``most`` in total, a row at least."""
    start = total = end = 0
    for end, size in enumerate(sizes, 1):
        total += size
        if total >= most:
            yield start, end
            start, total = end, 0
    if start < end:
        yield start, end


def tokenizer_file(path: str | None = None) -> str:
    """The content of a tokenizer file, by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer_json: str, with_text: bool = False) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs`` (``doc_id, text``; others are ignored).

    ``with_text`` adds the ``text`` that the ids decode to, which saves a way through ``decode``.  Null and empty texts
    give an empty list.  Special tokens that a text spells out are encoded as such; none are added.  The vocabulary, a
    few megabytes, is sent to every executor once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    names = ["doc_id", "ids", "text"][: 2 + with_text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(shared.value)
        for batch in batches:
            texts = batch.column("text")
            for start, end in _blocks(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), BLOCK_CHARS):
                ids = bpe.encode(texts[start:end].to_pylist())
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                columns = [batch.column("doc_id")[start:end], pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))]
                if with_text:
                    columns.append(pa.array([bpe.decode(x.tolist()) for x in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>" + ", text string" * with_text)


def decode(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id, ids, text`` for every row of ``encoded`` (``doc_id, ids``).  Null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(shared.value)
        for batch in batches:
            lists = batch.column("ids")
            for start, end in _blocks(np.diff(lists.offsets.to_numpy()), BLOCK_CHARS // 4):
                texts = [bpe.decode(x.values.tolist() if x.is_valid else ()) for x in lists[start:end]]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[start:end], lists[start:end], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    vocabulary = tokenizer_file(tokenizer_path)
    return encode(read_table(spark, tables_dir, "documents"), vocabulary, with_text=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
