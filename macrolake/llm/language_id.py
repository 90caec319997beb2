"""Language identification with bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions and
are interleaved by slot, so a few lookups give the bitmask of all languages containing an n-gram.
"""

from collections import defaultdict
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrolake.llm.batches import Batches, map_batches, slice_by_text_size
from macrolake.llm.corpus import select_texts, exclude_by_ids
from macrolake.llm.hashing import fold, mix64
from macrolake.llm.workspace import Workspace, materialize_result

UNDETERMINED = "und"
# Caps the broadcast model at 128 MiB with the default filter size.
MAX_LANGUAGES = 256

_DIGITS_TO_SPACES = bytes.maketrans(b"0123456789", b" " * 10)
_PADDING = bytes(8)


@dataclass(frozen=True)
class FilterSettings:
    """Settings for the per-language Bloom filters. `orders` lists the n-gram lengths in bytes.

    An n-gram needs a relative frequency of at least `min_rate` in a language, which caps a filter
    at 1 / `min_rate` entries regardless of corpus size. That frequency must also be at least
    `min_share` of its highest frequency in any language, which excludes quoted foreign text.
    Each filter has 2 ** `slot_bits` slots and uses `hashes` hash functions.
    """

    orders: tuple[int, ...] = (3, 5)
    min_rate: float = 2e-6
    min_share: float = 0.1
    slot_bits: int = 22
    hashes: int = 2

    def __post_init__(self):
        if (
            not all(1 <= order <= 7 for order in self.orders)
            or not 6 <= self.slot_bits <= 30
        ):
            raise ValueError(
                f"Orders must be 1 to 7 bytes, and slot bits 6 to 30: {self}"
            )

    def slots(self, ngrams: np.ndarray) -> list[np.ndarray]:
        """Return the slot indices of the n-grams, one array per hash function."""
        multipliers = mix64(np.arange(self.hashes, dtype=np.uint64)) | 1
        return [
            ((ngrams * m) >> (64 - self.slot_bits)).view(np.int64) for m in multipliers
        ]


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for `languages`, most common first. Bit b of `planes[p]` is language 8p + b."""

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray
    settings: FilterSettings

    def shares(self, texts: list[str]) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that belong to each language.

        To correct for false positives, solve hits = m + (n - m) * rate for m, where n is the
        number of n-grams, m the number of true members and rate the false positive rate.
        """
        encoded_texts = [_normalise_and_pad(text) for text in texts]
        bin_offsets = np.repeat(
            256 * np.arange(len(texts)), list(map(len, encoded_texts))
        )
        bit_table = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        )
        hits = np.zeros((len(texts), len(self.planes), 8))
        totals = np.zeros((len(texts), 1))
        for order in self.settings.orders:
            ngrams, is_valid = _extract_ngrams(b"".join(encoded_texts), order)
            slots = self.settings.slots(ngrams)
            for plane_index, plane in enumerate(self.planes):
                masks = (
                    np.bitwise_and.reduce([plane.take(indices) for indices in slots])
                    * is_valid
                )
                counts = np.bincount(bin_offsets + masks, minlength=256 * len(texts))
                hits[:, plane_index] += counts.reshape(-1, 256) @ bit_table.astype(
                    float
                )
            totals[:, 0] += [
                max(len(encoded) - len(_PADDING) - order + 1, 0)
                for encoded in encoded_texts
            ]
        hits = hits.reshape(len(texts), -1)[:, : len(self.languages)]
        rates = self.false_positive_rates
        return np.clip(
            (hits / np.maximum(totals, 1) - rates) / np.maximum(1 - rates, 1e-9), 0, 1
        )

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and its score for each text."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        scores = self.shares(texts)
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        predictions = np.array(self.languages, object)[scores.argmax(axis=1)]
        return (
            np.where(has_letter, predictions, UNDETERMINED),
            scores.max(axis=1) * has_letter,
        )


def train_filters(
    docs: DataFrame, settings: FilterSettings = FilterSettings()
) -> LanguageFilters:
    """Train the filters on the full text of every row with non-null `text` and `lang`.

    Spark counts the n-grams and sets the bits; only the finished filters are collected. Rows are
    not deduplicated. If there are no labelled rows, the model contains no languages.
    """
    labelled = select_texts(
        docs.filter(F.col("text").isNotNull()), F.col("lang")
    ).dropna(subset="lang")
    language_counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    languages = tuple(row["lang"] for row in language_counts.take(MAX_LANGUAGES + 1))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"More than {MAX_LANGUAGES} languages; is `lang` the right column?"
        )

    bitsets = np.zeros((len(languages), 1 << (settings.slot_bits - 6)), "<i8")
    with Workspace(docs.sparkSession) as workspace:
        counts = workspace.keep(_count_ngrams(labelled, languages, settings))
        word_table = _filter_words(
            _select_filter_ngrams(counts, settings), settings
        ).toArrow()
    bitsets[word_table["language"].to_numpy(), word_table["word"].to_numpy()] = (
        word_table["bits"].to_numpy()
    )

    planes = np.zeros((-(-len(languages) // 8), 1 << settings.slot_bits), np.uint8)
    for index, bitset in enumerate(bitsets):
        planes[index // 8] |= (
            np.unpackbits(bitset.view(np.uint8), bitorder="little") << index % 8
        )
    fill_ratios = np.bitwise_count(bitsets.view(np.uint64)).sum(axis=1) / (
        1 << settings.slot_bits
    )
    return LanguageFilters(languages, planes, fill_ratios**settings.hashes, settings)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each row, based only on its full text.

    The score is the fraction of the text's n-grams that belong to the language, from 0 to 1. Ties
    go to the more common language. Texts that are null or have no letters get "und" with score 0,
    as do all texts if the model contains no languages.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(filters)
    )

    def predict_batches(batches: Batches):
        model = cloudpickle.loads(broadcast_model.value)
        for batch in slice_by_text_size(batches, 1 << 16):
            yield batch["doc_id"], *model.predict(batch["text"].to_pylist())

    return map_batches(
        select_texts(docs),
        predict_batches,
        "doc_id long, lang_pred string, score double",
    )


def drop_unidentified(
    docs: DataFrame, filters: LanguageFilters, min_score: float
) -> DataFrame:
    """Drop rows whose language is undetermined or scores below `min_score`, keeping all columns."""
    is_rejected = (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < min_score)
    return exclude_by_ids(
        docs, materialize_result(identify_languages(docs, filters).filter(is_rejected))
    )


def _normalise_and_pad(text: str) -> bytes:
    """Normalise to single-spaced words and zero-pad so that n-grams cannot span two texts."""
    return b" %b %b" % (
        b" ".join(fold(text).translate(_DIGITS_TO_SPACES).split()),
        _PADDING,
    )


def _extract_ngrams(encoded: bytes, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram at each byte offset as an integer, and whether it lies within one text."""
    padded, size = encoded + _PADDING, len(encoded)
    windows = np.ndarray(size, "<u8", padded, strides=1)
    is_text = np.frombuffer(padded, np.uint8) != 0
    return (
        windows & np.uint64(256**order - 1),
        is_text[:size] & is_text[order - 1 :][:size],
    )


def _count_ngrams(
    labelled: DataFrame, languages: tuple[str, ...], settings: FilterSettings
) -> DataFrame:
    def count_per_batch(batches: Batches):
        for batch in slice_by_text_size(batches, 4 << 20):
            texts_by_lang = defaultdict(list)
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                texts_by_lang[lang].append(_normalise_and_pad(text))
            for lang, order in product(texts_by_lang, settings.orders):
                ngrams, is_valid = _extract_ngrams(b"".join(texts_by_lang[lang]), order)
                ngrams, counts = np.unique(ngrams[is_valid], return_counts=True)
                yield np.full(len(ngrams), languages.index(lang)), ngrams.view(
                    np.int64
                ), counts

    partial_counts = map_batches(
        labelled, count_per_batch, "language int, gram long, n long"
    )
    return partial_counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))


def _select_filter_ngrams(counts: DataFrame, settings: FilterSettings) -> DataFrame:
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    return (
        counts.join(F.broadcast(totals), "language")
        .withColumn("rate", F.col("n") / F.col("total"))
        .filter(F.col("rate") >= settings.min_rate)
        .withColumn("highest", F.max("rate").over(Window.partitionBy("gram")))
        .filter(F.col("rate") >= settings.min_share * F.col("highest"))
        .select("language", "gram")
    )


def _filter_words(ngrams: DataFrame, settings: FilterSettings) -> DataFrame:
    """Compute the non-zero 64-bit words of each language's Bloom filter."""

    def set_bits(batches: Batches):
        for batch in batches:
            for slots in settings.slots(batch["gram"].to_numpy().view(np.uint64)):
                yield batch["language"], slots >> 6, 1 << (slots & 63)

    bit_masks = map_batches(ngrams, set_bits, "language int, word int, bits long")
    return bit_masks.groupBy("language", "word").agg(F.bit_or("bits").alias("bits"))
