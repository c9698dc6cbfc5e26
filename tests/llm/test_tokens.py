"""Token counts and ids against the tokenizers library. All texts are made up for the tests."""

import os
import random

from tokenizers import Tokenizer

from tagflow.llm import token_counts
from tagflow.llm.bpe_chunks import ChunkEncoder, encode_documents

FOLDER = os.environ["TOKENIZER_DIR"]
PARTS = ["a", "bc", " ", "  ", "\n", "\t", "'s", "'ll", "12", "é", "\u0301", "中文", "<|endoftext|>", "<|end", "!!", "\xa0", "\x85", "İ", "Hello", "x" * 30]


def texts(n, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 14))) for _ in range(n)]


def test_counts(documents, monkeypatch):
    path = f"{FOLDER}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    size = lambda t: len(library.encode(t or "", add_special_tokens=False).ids)
    counter = token_counts.Transducer(path)
    monkeypatch.setattr(token_counts, "CHUNK", 7)
    for t in texts(3000):
        assert counter.count(t) == size(t), t
    rows = list(enumerate([None, "", *texts(50, 2), "word " * 40_000]))
    got = token_counts.count_tokens(documents(rows), path).collect()
    assert {r.doc_id: r.n_tokens for r in got} == {i: size(t) for i, t in rows}


def test_ids(documents):
    path = f"{FOLDER}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    encoder, rng = ChunkEncoder(path), random.Random(3)
    for t in texts(2000, 4):
        raw = t.encode()
        cuts = sorted({c for c in (rng.randint(1, len(raw) + 1) for _ in range(3)) if c < len(raw) and raw[c] & 0xC0 != 0x80})
        ids = library.encode(t, add_special_tokens=False).ids
        found, text = encoder.encode(raw, cuts)
        assert [int.from_bytes(found[k : k + 4], "little") for k in range(0, len(found), 4)] == ids, t
        assert text == library.decode(ids, skip_special_tokens=False)
    rows = list(enumerate([None, "", *texts(50, 5), "Some longer text. " * 2000]))
    got = {r.doc_id: list(r.ids) for r in encode_documents(documents(rows), path).collect()}
    assert got == {i: library.encode(t or "", add_special_tokens=False).ids for i, t in rows}


def test_long_words_are_not_kept():
    """Texts without spaces count and encode as in the library, and leave little behind."""
    rng = random.Random(9)
    long = ["".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(1000)) for _ in range(40)]
    counter, encoder = token_counts.Transducer(f"{FOLDER}/byte_bpe_50k.json"), ChunkEncoder(f"{FOLDER}/word_bpe_49k.json")
    counts, words = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json"), Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    for t in long:
        assert counter.count(t) == len(counts.encode(t, add_special_tokens=False).ids)
        found, _ = encoder.encode(t.encode(), [])
        assert len(found) == 4 * len(words.encode(t, add_special_tokens=False).ids)
    assert sum(map(len, counter._words)) < 10_000 and sum(map(len, encoder._words)) < 10_000
