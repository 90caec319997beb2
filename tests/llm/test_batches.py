import pyarrow as pa
from pyspark.sql import functions as F

from macrolake.llm.batches import coalesce_batches, map_batches
from macrolake.llm.tokenization import TextEncoder, WordEncoder, resolve_tokenizer_path
from macrolake.llm.workspace import Workspace
from tests.llm.support import generate_text


def test_coalesce_batches_merges_in_order_up_to_size_limit():
    ranges = [range(0, 2), range(2, 4), range(4, 5), range(5, 15), range(15, 16)]
    batches = (pa.record_batch({"n": list(values)}) for values in ranges)
    coalesced = [batch["n"].to_pylist() for batch in coalesce_batches(batches, 4 * 8)]
    assert coalesced == [[0, 1, 2, 3], [4], list(range(5, 15)), [15]]
    assert list(coalesce_batches(iter([]), 1)) == []


def test_map_batches_limits_batch_size_and_preserves_session_config(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    texts_df = spark.range(200, numPartitions=1).select(
        F.repeat(F.lit("x"), 100_000).alias("text")
    )
    counts_df = map_batches(
        texts_df, lambda batches: ([[len(batch)]] for batch in batches), "n long"
    )
    with Workspace(spark) as workspace:
        batch_sizes = [row.n for row in workspace.keep(counts_df).collect()]
    assert sum(batch_sizes) == 200 and max(batch_sizes) < 30
    assert spark.conf.get(conf_key) == original_value


def test_word_encoder_matches_text_encoder():
    tokenizer_json = resolve_tokenizer_path("byte_bpe_50k.json").read_text(
        encoding="utf-8"
    )
    sentences = [f"{generate_text(n, n % 90)}, é." for n in range(600)]
    texts = pa.array([*sentences, *[""] * 600, "a b. " * 70_000, ""])
    assert WordEncoder(tokenizer_json).encode(texts) == TextEncoder(
        tokenizer_json
    ).encode(texts)
