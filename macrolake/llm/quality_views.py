"""Feature extraction for the quality classifier's content and metadata views."""

import math
from collections.abc import Iterable, Sequence
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolake.llm.batches import Batches, map_batches, run_starts, slice_by_text_size
from macrolake.llm.corpus import select_texts
from macrolake.llm.hashing import fold, hash_words
from macrolake.llm.logistic import FEATURE_SLOTS

VIEWS = ("content", "metadata")

# Translation table that maps every byte except ASCII punctuation to a space.
_ONLY_SYMBOLS = bytes(
    b if 32 < b < 127 and not chr(b).isalnum() else 32 for b in range(256)
)
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))


def document_views(docs: DataFrame, metadata_cols: Sequence[str]) -> DataFrame:
    """Return each row's `doc_id` with its hashed `content` and `metadata` features.

    The content view covers words, punctuation runs and the rate of consecutive repeated words.
    The metadata view uses no words from the text. It covers `metadata_cols`, as categorical
    features, and layout statistics: size, line length, spacing and uppercase ratio.
    """
    tag_cols = [
        F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
        for name in metadata_cols
    ]
    tags = F.array_compact(F.array(*tag_cols).cast("array<string>")).alias("tags")

    def extract_features(batches: Batches):
        for batch in slice_by_text_size(batches):
            texts, tag_lists = batch["text"].to_pylist(), batch["tags"].to_pylist()
            metadata = (
                doc_tags + layout_features(text)
                for text, doc_tags in zip(texts, tag_lists)
            )
            yield (
                batch["doc_id"],
                [_pack_features(content_features(text)) for text in texts],
                [_pack_features(map(str.encode, features)) for features in metadata],
            )

    schema = "doc_id long, content binary, metadata binary"
    return map_batches(select_texts(docs, tags), extract_features, schema)


def content_features(text: str) -> set[bytes]:
    words = fold(text).split()
    repeat_rate = sum(map(eq, words, words[1:])) / max(len(words), 1)
    repeat_features = [b"stutter %d" % level for level in range(int(10 * repeat_rate))]
    return {*words, *text.encode().translate(_ONLY_SYMBOLS).split(), *repeat_features}


def layout_features(text: str) -> list[str]:
    """Bucket each layout statistic on a log2 scale, with bucket widths of 1/2 and 1/4."""
    data = text.encode()
    stats = {
        "bytes": len(data),
        "bytes per line": len(data) / (data.count(b"\n") + 1),
        "bytes per space": len(data) / (data.count(b" ") + 1),
        "bytes per capital": len(data)
        / (len(data) - len(data.translate(None, _CAPITALS)) + 1),
    }
    return [
        f"{name}/{resolution}:{int(resolution * math.log2(1 + value))}"
        for name, value in stats.items()
        for resolution in (2, 4)
    ]


def _pack_features(features: Iterable[bytes]) -> bytes:
    slots = np.sort((hash_words(features) % FEATURE_SLOTS).astype("<u4"))
    return slots[run_starts(slots)].tobytes()
