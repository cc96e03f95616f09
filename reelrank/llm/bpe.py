"""Byte-pair encoding of whole texts, and decoding them again.

Encoding a long stretch that the tokenizer does not split (a word, for most)
takes a merge at a time over all of it. Here such a stretch is halved until the
pieces are short; all pieces are encoded together, and then joined pair by
pair, level by level up the tree. At each join only a window around it is
encoded again, grown until its first token is the one that the left side has
there and its last token the one that the right side has there.

Then the joined tokens are exactly those of the whole: byte-pair encoding is
fixed by neighbours, as a row of tokens is the encoding of its text if each
pair of neighbours is the encoding of theirs, and every such pair lies in one
of the two sides or in the window.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.texts import chunks, keyed, map_batches, utf8

#: Characters of a piece that is encoded as it is, and tokens on each side of a join that are encoded again at first.
PIECE, WINDOW = 64, 2
#: Distinct words whose ids a task remembers.
_CACHED_WORDS = 500_000


class TreeEncoder:
    """Encodes texts as the tokenizer of a definition for the ``tokenizers`` library does, without special tokens.

    Its truncation and padding are not used. If it drops white space, so that
    words don't touch each other, each distinct word is encoded once and remembered.
    """

    def __init__(self, definition: bytes, piece: int = PIECE):
        from tokenizers import Tokenizer

        self.full = Tokenizer.from_buffer(definition)
        self.full.no_truncation()
        self.full.no_padding()
        parts = json.loads(definition)
        model, self.piece, self.known = parts["model"], max(2, piece), {}
        if model["type"] != "BPE" or model.get("dropout") or model.get("continuing_subword_prefix"):
            raise ValueError("only plain byte-pair encodings can be joined from pieces")
        bare = {**parts, "normalizer": None, "pre_tokenizer": None, "post_processor": None, "added_tokens": [], "truncation": None, "padding": None}
        self.last = Tokenizer.from_str(json.dumps(bare))  # for pieces that end a stretch
        self.inner = Tokenizer.from_str(json.dumps({**bare, "model": {**model, "end_of_word_suffix": None}}))
        self.decimals = list(map(str, range(max(self.full.get_vocab().values()) + 1)))
        self.suffix = len(model.get("end_of_word_suffix") or "")
        # Tokens written in the text itself, which the tokenizer takes out first.
        own = sorted((t["content"] for t in parts["added_tokens"]), key=len, reverse=True)
        self.own = regex.compile("(" + "|".join(map(regex.escape, own)) + ")") if own else None
        self.spaced = self._texts([b"one  two"]) == [self._texts([b"one"])[0] + self._texts([b"two"])[0]]

    def encode(self, texts: list[bytes]) -> Iterator[array]:
        """The ids of each UTF-8 text."""
        for some in chunks(texts):
            if not self.spaced:
                yield from self._texts(some)
                continue
            words = [text.split() for text in some]
            if len(self.known) > _CACHED_WORDS:
                self.known = {}
            new = list(set().union(*words).difference(self.known))
            self.known.update(zip(new, map(array.tobytes, self._texts(new))))
            yield from (array("I", b"".join(map(self.known.__getitem__, own))) for own in words)

    def numbers(self, ids: array) -> str:
        """The ids as decimal numbers, joined by spaces."""
        return " ".join(map(self.decimals.__getitem__, ids))

    def decode(self, ids: list[list[int]]) -> list[str]:
        """The text of each list of ids, special tokens included."""
        return self.full.decode_batch(ids, skip_special_tokens=False)

    def _texts(self, texts: list[bytes]) -> list[array]:
        """Short texts are pieces of their own; long ones are split as the tokenizer splits them, and their stretches encoded."""
        short = [i for i, text in enumerate(texts) if len(text) <= self.piece]
        found = [array("I") for _ in texts]
        for i, encoded in zip(short, self.full.encode_batch_fast([texts[i].decode() for i in short], add_special_tokens=False)):
            found[i].extend(encoded.ids)
        stretches, owners = [], []
        for i in sorted(set(range(len(texts))).difference(short)):
            for stretch in self._stretches(texts[i].decode()):
                owners.append(i)
                stretches.append(stretch)
        written = [n for n, stretch in enumerate(stretches) if isinstance(stretch, str)]
        for n, ids in zip(written, self._joined([stretches[n] for n in written])):
            stretches[n] = ids
        for i, ids in zip(owners, stretches):
            found[i].extend(ids)
        return found

    def _stretches(self, text: str) -> Iterator[str | list[int]]:
        """What the tokenizer encodes separately, in order: stretches of text, and the ids of tokens written in it."""
        for n, part in enumerate(self.own.split(text) if self.own else [text]):
            if n % 2:
                yield [self.full.token_to_id(part)]
            elif part:
                part = self.full.normalizer.normalize_str(part) if self.full.normalizer else part
                splits = self.full.pre_tokenizer.pre_tokenize_str(part) if self.full.pre_tokenizer else [(part, None)]
                yield from (stretch for stretch, _ in splits)

    def _joined(self, stretches: list[str]) -> list[list[int]]:
        """The ids of each stretch, by joining those of its pieces; all stretches climb their trees together."""
        pieces, rows = [], []
        for stretch in stretches:
            cuts = range(0, len(stretch), self.piece)
            rows.append(range(len(pieces), len(pieces) + len(cuts)))
            pieces += [(stretch[c : c + self.piece], c == cuts[-1]) for c in cuts]
        ids = self._encoded(pieces)
        levels = [[(ids[n], pieces[n][1]) for n in row] for row in rows]
        while any(len(level) > 1 for level in levels):
            pairs = [(level[n], level[n + 1]) for level in levels for n in range(0, len(level) - 1, 2)]
            joined = iter(self._join(pairs))
            levels = [[next(joined) for _ in range(0, len(level) - 1, 2)] + level[len(level) & ~1 :] for level in levels]
        return [level[0][0] if level else [] for level in levels]

    def _encoded(self, pieces: list[tuple[str, bool]]) -> list[list[int]]:
        """The ids of each piece, given whether it ends its stretch."""
        found: list[list[int]] = [[] for _ in pieces]
        for model, ending in ((self.inner, False), (self.last, True)):
            places = [n for n, (_, last) in enumerate(pieces) if last == ending]
            for n, encoded in zip(places, model.encode_batch_fast([pieces[n][0] for n in places], add_special_tokens=False)):
                found[n] = encoded.ids
        return found

    def _join(self, pairs: list[tuple]) -> list[tuple[list[int], bool]]:
        """Each pair of neighbours as one row of ids, and whether it ends its stretch."""
        found: list = [None] * len(pairs)
        waiting, size = list(range(len(pairs))), WINDOW
        while waiting:
            windows = []
            for n in waiting:
                (left, _), (right, last) = pairs[n]
                ending = last and size >= len(right)
                windows.append((self._written(left[-size:] + right[:size], ending), ending))
            again = []
            for n, middle in zip(waiting, self._encoded(windows)):
                (left, _), (right, last) = pairs[n]
                same_start = size >= len(left) or middle[0] == left[-size]
                same_end = size >= len(right) or middle[-1] == right[size - 1]
                if same_start and same_end:
                    found[n] = left[:-size] + middle + right[size:], last
                else:
                    again.append(n)
            waiting, size = again, 2 * size
        return found

    def _written(self, ids: list[int], ending: bool) -> str:
        text = "".join(map(self.full.id_to_token, ids))
        return text[: len(text) - self.suffix] if ending else text


@functools.lru_cache(maxsize=2)
def _encoder(definition: bytes) -> TreeEncoder:
    """One encoder for each worker process, which keeps the words it has seen from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TreeEncoder(definition)


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, tokens`` of every row of ``docs``: the ids of its whole text, none for a null or empty one.

    ``tokenizer`` is the path of a definition for the ``tokenizers`` library.
    """
    return _mapped(keyed(docs, id_col, text_col), tokenizer, "tokens array<int>", lambda encoder, texts: ((i.tolist(),) for i in encoder.encode(texts)))


def decode(tokens: DataFrame, tokenizer: str, id_col: str = "doc_id", tokens_col: str = "tokens") -> DataFrame:
    """``doc_id, text`` of every row of ``tokens``, special tokens included; null ids are no ids."""
    shared = tokens.sparkSession.sparkContext.broadcast(_read(tokenizer))

    def rows(batch: pa.RecordBatch) -> Iterable[tuple]:
        ids = [i or [] for i in batch.column(1).to_pylist()]
        return zip(batch.column(0).to_pylist(), _encoder(shared.value).decode(ids))

    return map_batches(tokens.select(F.col(id_col).cast("long").alias("doc_id"), F.col(tokens_col).alias("tokens")), rows, "doc_id long, text string")


def round_trip(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every row of ``docs``, encoded and decoded again.

    Digests of the ids as decimal numbers, joined by spaces, and of the decoded
    text in UTF-8: enough to compare two tokenizers, or two versions of one,
    without keeping either's output.
    """

    def rows(encoder: TreeEncoder, texts: list[bytes]) -> Iterator[tuple]:
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for ids in encoder.encode(texts):
            yield len(ids), digest(encoder.numbers(ids)), digest(encoder.decode([ids.tolist()])[0])

    return _mapped(keyed(docs, id_col, text_col), tokenizer, "n_tokens long, ids_sha256 string, decoded_sha256 string", rows)


def _mapped(texts: DataFrame, tokenizer: str, columns: str, values) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(_read(tokenizer))

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        found = values(_encoder(shared.value), utf8(batch.column(1)))
        yield from ((doc, *row) for doc, row in zip(batch.column(0).to_pylist(), found))

    return map_batches(texts, rows, f"doc_id long, {columns}")


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()
