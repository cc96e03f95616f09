"""Tree concatenation against the tokenizers library; all texts are made up for the tests."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer, models

from reelrank.llm import bpe

FOLDER = os.environ["TOKENIZER_DIR"]


def definition(name):
    with open(os.path.join(FOLDER, name), "rb") as file:
        return file.read()


def odd_texts(seed):
    draw = random.Random(seed)
    long = lambda alphabet, n: "".join(draw.choices(alphabet, k=n))
    return [
        "", " ", "\n\t", "Hello, World's   best", "they'll" * 40, long("ab", 3000), long("aAbBcC'dst", 2000), "a" * 1001, "é" * 130, "é" * 90,
        long("日本語中文字漢", 800), long("ΣΑΣς", 300), "x<|endoftext|>y" * 20, "<|startoftext|>", "</w>" * 50, "1234567890" * 30, long("!?-_=<>|/w", 900),
        "a b　c " * 40, "\x85\x1c" * 50, long("🙂👩‍🎓a", 200), "of the and in " * 100, long("theandinof", 5000) + "'s", long("İıßſK", 300),
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("piece", [2, 7, 64])
def test_ids_and_texts_equal_the_library(name, piece):
    full, encoder = Tokenizer.from_buffer(definition(name)), bpe.TreeEncoder(definition(name), piece)
    texts = odd_texts(piece)
    want = [full.encode(t, add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in encoder.encode([t.encode() for t in texts])] == want
    assert encoder.decode(want) == [full.decode(ids, skip_special_tokens=False) for ids in want]


@pytest.mark.parametrize("suffix", [None, "</w>"])
def test_joins_hold_for_any_merges(suffix):
    """Merges of a few letters make tokens that depend on much of what stands around them."""
    draw = random.Random(6)
    for _ in range(60):
        vocabulary, merges = {}, []
        for letter in "ab":
            for end in ("", suffix or ""):
                vocabulary.setdefault(letter + end, len(vocabulary))
        while len(merges) < 25:
            left = draw.choice([t for t in vocabulary if not (suffix and t.endswith(suffix))])
            right = draw.choice(list(vocabulary))
            if left + right not in vocabulary:
                vocabulary[left + right] = len(vocabulary)
                merges.append((left, right))
        full = Tokenizer(models.BPE(vocabulary, merges, **({"end_of_word_suffix": suffix} if suffix else {})))
        text = "".join(draw.choices("ab", k=400))
        encoder = bpe.TreeEncoder(full.to_str().encode(), 5)
        assert encoder._joined([text]) == [full.encode(text).ids]


def test_only_windows_are_encoded_again():
    encoder, encoded = bpe.TreeEncoder(definition("word_bpe_49k.json")), []
    inner = encoder._encoded
    encoder._encoded = lambda pieces: encoded.extend(len(p) for p, _ in pieces) or inner(pieces)
    text = "".join(random.Random(1).choices(["the", "and", "ing", "berg", "ton", "ly"], k=30_000))
    list(encoder.encode([text.encode()]))
    assert sum(encoded) < 2 * len(text) and max(encoded) <= 200


def test_whole_table(spark):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    full = Tokenizer.from_file(path)
    rows = [(i, t, i) for i, t in enumerate(odd_texts(3))] + [(50, None, 0), (50, None, 0), (None, "a b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens int")
    want = {(i, tuple(full.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows}
    tokens = bpe.encode(docs, path)
    assert {(r.doc_id, tuple(r.tokens)) for r in tokens.collect()} == want
    texts = {i: full.decode(list(ids), skip_special_tokens=False) for i, ids in want}
    assert {r.doc_id: r.text for r in bpe.decode(tokens, path).collect()} == texts
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = bpe.round_trip(docs, path).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == {(i, len(ids), digest(" ".join(map(str, ids))), digest(texts[i])) for i, ids in want}
    assert bpe.round_trip(docs.limit(0), path).collect() == []
