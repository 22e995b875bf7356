import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from clinseg.llm import bpe


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def odd_texts():
    draw = random.Random(1)
    letters = "aabbcdeetthhiinn 'sΣσςéİKß\x1c\x1d\x85\xa0​　!?.,12½²你好👍🏽é<|endoftext|>\n\t_\x00\x7f\xad"
    texts = ["".join(draw.choice(letters) for _ in range(draw.randint(0, 60))) for _ in range(3000)]
    return [*texts, "", "<|endoftext|>It's<|startoftext|><|endoftext|> x", "a" * 3000, "the" * 500, "It is what it is. " * 4000]


def test_same_ids_as_the_library(library):
    own = bpe.WordEndBpe(bpe.tokenizer_file())
    texts = odd_texts()
    for text, ids in zip(texts, own.encode(texts), strict=True):
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected
        assert own.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_forgetting_changes_nothing(monkeypatch):
    texts = odd_texts()[:500]
    expected = [x.tolist() for x in bpe.WordEndBpe(bpe.tokenizer_file()).encode(texts)]
    monkeypatch.setattr(bpe, "MEMORY", 50)
    own = bpe.WordEndBpe(bpe.tokenizer_file())
    assert [own.encode([x])[0].tolist() for x in texts] == expected


def test_documents(spark, documents, library, tmp_path):
    rows = [(i, x) for i, x in enumerate(odd_texts()[-300:])] + [(1, None), (None, "No id"), (5, "twice"), (5, "twice")]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = bpe.document_tokens(spark, str(tmp_path)).collect()
    expected = []
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        digests = (" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))
        expected.append((doc_id, len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in digests)))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_empty_table(documents):
    vocabulary = bpe.tokenizer_file()
    assert bpe.decode(bpe.encode(documents([]), vocabulary), vocabulary).count() == 0
