import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelrank.llm import token_files as tf

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts() -> list[str | None]:
    """Invented texts, with characters that normalising, lower-casing or splitting could treat in a special way."""
    rng = random.Random(4)
    odd = ["", None, " \n", "İstanbul ΣΑΣ ς", "été", "don't we'LL 'tis", "a b c", "x²½Ⅷ 3.14", "한",
           "snake_case() {}", "日本語 テキスト", "🙂🙂 ok", "Å ﬁ", "<|endoftext|> </w>", "\x00\x1c\x85", "a" * 5000, "word, " * 20000]
    words = ["The", "größe", "über-", "end.", "(x)", "v1.2", "naïve;", "THE", "don't", "ﬀ", "Ǆ", "l'été"]
    letters = "abcdefghijklmnopqrstuvwxyzäéñ"
    for _ in range(300):
        odd.append(" ".join(rng.choice([rng.choice(words), "".join(rng.choices(letters, k=6))]) for _ in range(rng.randint(1, 300))))
    return odd


def test_round_trip_equals_plain_encoding(spark, scratch, monkeypatch):
    monkeypatch.setattr(tf, "FILE_DOCS", 60)
    monkeypatch.setattr(tf, "PACK_DOCS", 25)
    texts = made_up_texts()
    ids = random.Random(1).sample(range(-500, 5000), len(texts))
    rows = sorted(zip(ids, texts))
    frame = spark.createDataFrame(random.Random(2).sample(rows, len(rows)), "doc_id long, text string").repartition(5)
    tf.write_token_files(frame, f"{scratch}/ids", TOKENIZER)
    plain = Tokenizer.from_file(TOKENIZER)
    want = [plain.encode(t or "", add_special_tokens=False).ids + [2] for _, t in rows]
    starts = np.cumsum([0, *map(len, want)]).tolist()
    got = sorted(tf.read_token_files(spark, f"{scratch}/ids").collect())
    assert [(r.doc_id, r.start, r.tokens) for r in got] == [(i, s, w) for (i, _), s, w in zip(rows, starts, want)]
    sums = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in tf.token_digests(spark, f"{scratch}/ids").collect()}
    assert sums == {i: (s, len(w), zlib.crc32(np.array(w, "<u4").tobytes())) for (i, _), s, w in zip(rows, starts, want)}
    few = tf.read_token_files(spark, f"{scratch}/ids", [rows[7][0], rows[200][0], 10**9]).collect()
    assert sorted(r.tokens for r in few) == sorted([want[7], want[200]])
    dictionary = spark.read.parquet(f"{scratch}/ids/dictionary").first()
    assert len(dictionary.data) > 1000 and dictionary.id_bytes == 2


def test_empty_table_null_ids_and_repeated_rows(spark, scratch):
    schema = "doc_id long, text string, start string"
    tf.write_token_files(spark.createDataFrame([], schema), f"{scratch}/none", TOKENIZER)
    assert tf.token_digests(spark, f"{scratch}/none").count() == 0
    rows = [(4, "two words", "x"), (None, "the", "x"), (4, "two words", "x"), (None, None, None)]
    tf.write_token_files(spark.createDataFrame(rows, schema), f"{scratch}/odd", TOKENIZER)
    got = sorted(tf.token_digests(spark, f"{scratch}/odd").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, None, 4, 4]
    assert got[3].start == sum(r.n_tokens for r in got[:3])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json"])
def test_tokenizer_without_word_ends_uses_the_plain_way(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        assert not tf.WordEncoder(file.read()).fast
