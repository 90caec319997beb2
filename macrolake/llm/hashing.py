"""Normalising and hashing words inside tasks. Hashes are the same on every machine."""

import unicodedata
from collections.abc import Iterable

import numpy as np
from xxhash import xxh3_64_intdigest

# Turns every ASCII character but letters, digits and the line feed into a space.
_SYMBOLS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() or chr(byte) == "\n" else 32
    for byte in range(256)
)


def fold(text: str) -> bytes:
    """The text in UTF-8 without case, compatibility forms or ASCII punctuation; lines stay."""
    return (
        unicodedata.normalize("NFKC", text)
        .lower()
        .encode()
        .translate(_SYMBOLS_TO_SPACES)
    )


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64)


def hash_folded_words(folded: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of a folded text, and the number of words on each line.

    Unlike `hash_words` this makes no Python object for a word of up to 16 bytes, which its first
    and last eight bytes and its length determine.
    """
    padded = b" %b\n%b" % (folded, bytes(8))
    data = np.frombuffer(padded, np.uint8)
    eights = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    edges = np.flatnonzero(np.diff(data > ord(" "))) + 1
    starts, ends = edges.reshape(-1, 2).T.copy()
    lengths = (ends - starts).view(np.uint64)
    surplus = 64 - 8 * np.minimum(lengths, 8)
    heads = eights[starts] << surplus
    tails = eights[np.maximum(ends - 8, starts)] << surplus
    hashes = mix64(mix64(heads) + tails) + lengths
    long = np.flatnonzero(lengths > 16)
    hashes[long] = hash_words(padded[a:b] for a, b in zip(starts[long], ends[long]))
    return hashes, np.diff(
        np.searchsorted(starts, np.flatnonzero(data == ord("\n"))), prepend=0
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the constants of SplitMix64."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
