"""Byte-pair encoding by forced boundaries.

Some byte pairs occur inside no token of a vocabulary, so that no merge can ever join them:
a text may be cut there, the fragments encoded by themselves, and the ids put together again.
White space always gives such cuts. As fragments repeat, most are encoded only once.

Both kinds of public vocabulary files are read: those with an end-of-word mark (lower case,
white space dropped) and byte-level ones (white space kept).
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands for the end of a word in byte form; UTF-8 never uses this byte.
WORD_END = b"\xff"
#: Fragments whose ids a Python worker keeps.
KEPT = 300_000

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
SPACED = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE_THEN_WHITE, WHITE_THEN_SPACE = re.compile(r" \s"), re.compile(r"[^\S ] ")


def vocabulary_text(name: str, folder: str | None = None) -> str:
    """The vocabulary file's text, read where this runs and sent to the tasks with their code."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """A vocabulary file: tokens by id, and merges as tiktoken applies them."""

    def __init__(self, spec: dict) -> None:
        letters, suffix = byte_letters(), spec["model"]["end_of_word_suffix"] or ""
        self.ranks: dict[bytes, int] = {}
        for token, i in spec["model"]["vocab"].items():
            ends = bool(suffix) and token.endswith(suffix) and token != suffix
            self.ranks[bytes(letters[c] for c in (token[:-len(suffix)] if ends else token)) + WORD_END * ends] = i
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.tokens = {i: t for t, i in (spec["model"]["vocab"] | self.special).items()}
        self.merges = tiktoken.Encoding("merges", pat_str=SPACED, mergeable_ranks=self.ranks, special_tokens={})
        self.kept: dict[str | bytes, bytes] = {}

    def encode(self, text: str) -> bytes:
        """All ids of a text as little-endian 32-bit integers. Strings of special tokens become these."""
        if "<" not in text:
            return self.encode_plain(text)
        return b"".join(self.special[part].to_bytes(4, "little") if part in self.special else self.encode_plain(part)
                        for part in self.special_pattern.split(text))

    def encode_plain(self, text: str) -> bytes:
        raise NotImplementedError


class WordVocabulary(Vocabulary):
    """Lower case, white space dropped, tokens that end a word marked."""

    def __init__(self, spec: dict) -> None:
        super().__init__(spec)
        self.joined = np.zeros(1 << 16, dtype=bool)
        for token in self.ranks:
            for a, b in zip(token, token[1:]):
                self.joined[a << 8 | b] = True

    def fragments(self, words: list[str]) -> list[bytes]:
        """Cut the words, each followed by its end mark, at every byte pair that no token contains."""
        data = "\n".join([*words, ""]).encode().replace(b"\n", WORD_END)
        codes = np.frombuffer(data, np.uint8).astype(np.uint16)
        cuts = (np.flatnonzero(~self.joined[codes[:-1] << 8 | codes[1:]]) + 1).tolist()
        return [data[a:b] for a, b in zip([0, *cuts], [*cuts, len(data)])]

    def encode_plain(self, text: str) -> bytes:
        # Letter by letter: the final form of sigma is not used.
        words = WORDS.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        if not words:
            return b""
        fragments, kept, encode = self.fragments(words), self.kept, self.merges._encode_single_piece
        if len(kept) > KEPT:
            kept.clear()
        for new in set(fragments).difference(kept):
            kept[new] = array("I", encode(new)).tobytes()
        return b"".join(map(kept.__getitem__, fragments))

    def decode(self, ids: bytes) -> str:
        """The tokens as the vocabulary writes them, joined by spaces: the file names no decoder."""
        return " ".join(map(self.tokens.__getitem__, array("I", ids)))


class ByteVocabulary(Vocabulary):
    """White space kept; a space before a letter belongs to the next token."""

    def __init__(self, spec: dict) -> None:
        super().__init__(spec)
        self.lengths = np.zeros(max(self.ranks.values()) + 1, dtype=np.int64)
        for token, i in self.ranks.items():
            self.lengths[i] = len(token)

    def encode_plain(self, text: str) -> bytes:
        if SPACE_THEN_WHITE.search(text) or WHITE_THEN_SPACE.search(text) or text[:1] == " " or text[-1:] == " ":
            return array("I", self.merges.encode_ordinary(text)).tobytes()
        # No token holds a space after another letter, so the text can be cut before each space.
        first, *rest = text.split(" ")
        kept = self.kept
        if len(kept) > KEPT:
            kept.clear()
        if new := list(set(rest).difference(kept)):
            ids = np.array(self.merges.encode_ordinary(" " + " ".join(new)), "<u4")
            sizes = np.fromiter((len(x.encode()) for x in new), np.int64, len(new)) + 1
            ends = 4 * (np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum(sizes)) + 1)
            data = ids.tobytes()
            kept.update(zip(new, [data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]))
        return array("I", self.merges.encode_ordinary(first)).tobytes() + b"".join(map(kept.__getitem__, rest))


@lru_cache(maxsize=2)
def encoder(text: str) -> WordVocabulary | ByteVocabulary:
    """One encoder per vocabulary and Python worker."""
    spec = json.loads(text)
    return (WordVocabulary if spec["model"]["end_of_word_suffix"] else ByteVocabulary)(spec)


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, one row per document.

    ``vocabulary`` is the text of a word vocabulary file. Reads doc_id and text; a null text
    counts as empty and has no tokens. Strings of special tokens in a text become these tokens.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary)
        for batch in batches:
            n, ids_sha, text_sha = [], [], []
            for text in batch["text"]:
                ids = bpe.encode(text.as_py() or "")
                n.append(len(ids) // 4)
                ids_sha.append(hashlib.sha256(ids).hexdigest())
                text_sha.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), pa.array(ids_sha, pa.string()),
                                              pa.array(text_sha, pa.string())], out.names)

    out = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
                     ("decoded_sha256", pa.string())])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
