"""Byte-pair encoding by dynamic programming over prefixes.

Every prefix of a word has one encoding, and so one last token. An automaton over
the vocabulary gives the tokens that end at each position; the last token of a
prefix is the one among them that may follow the last token of what is before it.
Two tokens may stand side by side if no merge across their border comes first.
Following the last tokens back from the end gives the ids, the same ones that
merging by rank finds, in time linear in the word.

Reads tokenizer files of the `tokenizers` library that hold a byte-level BPE model
in which merged tokens are numbered in merge order.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Words whose encoding a task remembers at a time.
REMEMBERED = 400_000
END = "\0"
NEVER = 1 << 40


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: itself where it is printable, else
    the next one after 255."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class Encoder:
    """Encodes and decodes text with one tokenizer file, given as its text."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, steps = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        suffix = model.get("end_of_word_suffix") or ""
        self.names = {i: token for token, i in model["vocab"].items()}
        self.specials = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.names |= {i: token for token, i in self.specials.items()}
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None
        self.pieces = regex.compile(next(x["pattern"]["Regex"] for x in steps if x["type"] == "Split"))
        self.library = Tokenizer.from_str(definition)
        self.packed = {i: i.to_bytes(4, "little") for i in self.names}
        self.letters, self.end = _byte_letters(), END if suffix else ""
        self.bytes = {ord(letter): byte for byte, letter in self.letters.items()}
        ids = model["vocab"]
        self.merges = {(ids[a], ids[b]): ids[a + b.removesuffix(suffix) + suffix if suffix and b.endswith(suffix) else a + b] for a, b in model["merges"]}
        self.parts = {merged: pair for pair, merged in self.merges.items()}
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            last = bool(suffix) and token.endswith(suffix) and token != suffix
            letters = token.removesuffix(suffix) if last else token
            self.automaton.add_word(letters + END * last, (i, len(letters)))
        self.automaton.make_automaton()
        self.fits: dict[int, bool] = {}
        self.known: dict[str, tuple[bytes, str]] = {}

    def _fit(self, left: int, right: int) -> bool:
        """Whether `left` and `right` stay apart. Undoes the two tokens' merges,
        latest first; the tokens then at the border must not have merged before
        the merge undone on either side. Of equal merges the left comes first."""
        until_left, until_right = NEVER, NEVER
        while True:
            merged = self.merges.get((left, right), NEVER)
            if merged < until_left and merged <= until_right and merged != NEVER:
                return False
            if left > right and left in self.parts or right not in self.parts:
                if left not in self.parts:
                    return True
                until_left, left = left, self.parts[left][1]
            else:
                until_right, right = right, self.parts[right][0]

    def word(self, piece: str) -> tuple[bytes, str]:
        """Ids of one word, as little-endian 32-bit integers, and its decoding."""
        letters = piece.encode().decode("latin-1").translate(self.letters)
        n, fits, end = len(letters), self.fits, len(self.end)
        last, back = [-1] * (n + 1), [0] * (n + 1)
        for at, (token, size) in self.automaton.iter(letters + self.end):
            # With an end mark, the whole word is matched only together with it.
            stop = at + 1 if at < n else n
            if last[stop] >= 0 or end and at == n - 1:
                continue
            start = stop - size
            if start:
                pair = last[start] << 32 | token
                fit = fits.get(pair)
                if fit is None:
                    fit = fits[pair] = self._fit(last[start], token)
                if not fit:
                    continue
            last[stop], back[stop] = token, start
        ids = []
        while n:
            ids.append(last[n])
            n = back[n]
        ids.reverse()
        return b"".join([self.packed[i] for i in ids]), " ".join([self.names[i] for i in ids])

    def words(self, text: str) -> list[str]:
        """The words that are encoded on their own."""
        if text and max(text) >= "\u0370":
            # Newer scripts and signs: their classes depend on the Unicode version
            # that the tokenizer was built with.
            text = self.library.normalizer.normalize_str(text)
            pieces = self.library.pre_tokenizer.pre_tokenize_str(text)
            return [x.translate(self.bytes).encode("latin-1").decode() for x, _ in pieces]
        return self.pieces.findall(unicodedata.normalize("NFC", text).lower())

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids of a text, packed, and the text that they decode to."""
        known, ids, decoded = self.known, [], []
        for i, part in enumerate(self.special.split(text) if self.special else [text]):
            if i % 2:
                special = self.specials[part]
                ids.append(self.packed[special])
                decoded.append(part)
                continue
            words = self.words(part)
            for word in set(words).difference(known):
                known[word] = self.word(word)
            found = [known[word] for word in words]
            ids += [x for x, _ in found]
            decoded += [x for _, x in found]
            if len(known) > REMEMBERED:
                known.clear()
                self.fits.clear()
        return b"".join(ids), " ".join(decoded)


@lru_cache(maxsize=2)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def encode_texts(docs: DataFrame, tokenizer_file: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ids, decoded) for every row: the token ids as packed little-endian
    unsigned 32-bit integers, and the text they decode to.

    NULL text counts as empty, which has no ids. Special tokens are found where a
    text spells them; none are added. The file is read once on the driver (default:
    word_bpe_49k.json in the folder that TOKENIZER_DIR names) and sent along.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                found = [encoder.encode(x.as_py() or "") for x in part.column("text")]
                yield pa.record_batch({"id": part.column("id"), "ids": pa.array([x for x, _ in found], pa.binary()), "decoded": pa.array([x for _, x in found], pa.string())})

    columns = [F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")]
    return docs.select(*columns).mapInArrow(encode, "id long, ids binary, decoded string").withColumnRenamed("id", id_column)
