"""Hashes of words and of runs of words, computed for a whole text at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Bytes that make up words after lower-casing: letters, digits and all bytes of other scripts.
WORD_BYTE = np.zeros(256, dtype=bool)
WORD_BYTE[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
#: Bytes hashed at a time.
PIECE = 1 << 22
#: Bytes of short texts that are hashed together.
TOGETHER = 1 << 20
#: Powers of an odd number, by which the letters of a word are weighted; they repeat in longer words.
POWERS = np.multiply.accumulate(np.full(1024, 0x9E3779B97F4A7C15, dtype=np.uint64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pieces(data: bytes) -> Iterator[bytes]:
    """Parts of about ``PIECE`` bytes, cut at spaces."""
    at = 0
    while at < len(data):
        end = data.find(b" ", at + PIECE) if len(data) - at > PIECE else -1
        end = len(data) if end < 0 else end
        yield data[at:end]
        at = end


def hashes_in(piece: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a lower-case text starts, and its hash."""
    codes = np.frombuffer(piece, np.uint8)
    word = WORD_BYTE[codes]
    # Dashes, quotes, ellipsis and ideographic full stops are punctuation too.
    wide = np.flatnonzero(((codes[:-2] == 0xE2) & ((codes[1:-1] | 1) == 0x81)) | ((codes[:-2] == 0xE3) & (codes[1:-1] == 0x80)))
    latin = np.flatnonzero((codes[:-1] == 0xC2) & (codes[1:] < 0xC0))
    for at in (wide, wide + 1, wide + 2, latin, latin + 1):
        word[at] = False
    edges = np.flatnonzero(np.diff(np.concatenate([[0], word.view(np.int8), [0]])))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    letters = codes[word].astype(np.uint64) + np.uint64(1)
    first = np.concatenate([[0], np.cumsum(ends - starts)[:-1]])
    place = np.arange(len(letters)) - np.repeat(first, ends - starts)
    return starts, mixed(np.add.reduceat(letters * POWERS[place % len(POWERS)], first) + (ends - starts).astype(np.uint64))


def word_hashes(text: str) -> np.ndarray:
    """One hash per word, in order. Words are runs of letters and digits, without regard to case."""
    return np.concatenate([np.zeros(0, np.uint64), *(hashes_in(piece)[1] for piece in pieces(text.lower().encode()))])


def words_by_text(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words of many texts, some texts at a time: all hashes, and where each text starts and the last ends."""
    group, size = [], 0
    for text in texts:
        data = (text or "").lower().encode()
        if group and size + len(data) > TOGETHER:
            yield joined_hashes(group)
            group, size = [], 0
        group.append(data)
        size += len(data) + 1
    if group:
        yield joined_hashes(group)


def joined_hashes(group: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    if len(group) == 1:
        hashes = np.concatenate([np.zeros(0, np.uint64), *(hashes_in(piece)[1] for piece in pieces(group[0]))])
        return hashes, np.array([0, len(hashes)])
    starts, hashes = hashes_in(b"\n".join(group))
    return hashes, np.searchsorted(starts, np.concatenate([[0], np.cumsum([len(x) + 1 for x in group])]))


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """A hash for each run of ``size`` words; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        total = total * POWERS[0] + words[k:len(words) - size + 1 + k]
    return mixed(total)


def hashed_words(texts: list[bytes], between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of several texts, and where each text starts and the last ends.

    Words are the longest runs of bytes for which ``between`` holds False; it holds True for line ends.
    """
    codes = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    outside = between[codes]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], outside])))
    starts, ends = edges[::2], edges[1::2]
    words = np.zeros(0, np.uint64)
    if len(starts):
        letters = codes[~outside].astype(np.uint64) + np.uint64(1)
        first = np.concatenate([[0], np.cumsum(ends - starts)[:-1]])
        place = np.arange(len(letters)) - np.repeat(first, ends - starts)
        words = mixed(np.add.reduceat(letters * POWERS[place % len(POWERS)], first) + (ends - starts).astype(np.uint64))
    return words, np.searchsorted(starts, np.cumsum([0, *(len(x) + 1 for x in texts)]))


#: A to Z in lower case, all else as it is.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
