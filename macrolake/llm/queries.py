"""Report queries that run the corpus operators on a directory of Parquet tables.

The directory contains `documents`, `embeddings`, `benchmark` and `labels`, each as NAME.parquet.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolake.llm import kd_search
from macrolake.llm.decontamination import find_contamination
from macrolake.llm.identifiers import PII_TYPES
from macrolake.llm.language_id import identify_languages, train_filters
from macrolake.llm.license_rules import RULES
from macrolake.llm.licenses import scan_licenses
from macrolake.llm.line_dedup import remove_duplicate_lines
from macrolake.llm.minhash import MinHashSettings, near_duplicate_groups
from macrolake.llm.packing import PackingSettings, pack_pieces
from macrolake.llm.quality import score_documents
from macrolake.llm.sanitisation import sanitise
from macrolake.llm.substring_dedup import remove_repeated_spans
from macrolake.llm.tokenization import tokenize_and_chunk, resolve_tokenizer_path

BENCHMARK_WINDOW_WORDS = 10

# The license report counts every match of these rules, even when another rule overrides it.
_BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence spans that occur earlier in the corpus from each document."""
    cleaned = remove_repeated_spans(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_removed_chars")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for each `vec_id` divisible by 50.

    Embeddings are quantised in steps of 1/256.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    quantised = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = embeddings.filter(kd_search.is_finite(F.col("embedding"))).select(
        "vec_id", quantised.alias("embedding")
    )
    queries = vectors.filter(F.col("vec_id") % 50 == 0)
    return kd_search.top_k(queries, vectors, kd_search.SearchSettings(k=5))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and a hash of matched benchmark item ids."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
        BENCHMARK_WINDOW_WORDS,
    )
    return contamination.select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        F.sha2(
            _join_sorted_distinct(F.col("item_ids").cast("array<string>")), 256
        ).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, with the match count and positions of the base phrases."""
    findings = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    base_rule_ids = [
        index for index, rule in enumerate(RULES) if rule.pattern in _BASE_PHRASES
    ]
    base_matches = F.filter(
        "detections", lambda detection: detection["rule"].isin(base_rule_ids)
    )
    return findings.select(
        "doc_id",
        "n_words",
        _array_size(base_matches).alias("n_base"),
        F.array_min(base_matches["first_word"]).cast("long").alias("first_word"),
        F.array_max(base_matches["first_word"]).cast("long").alias("last_word"),
        _join_sorted_distinct(base_matches["label"]).alias("base_labels"),
        _join_sorted_distinct(F.concat(base_matches["label"], "labels")).alias(
            "labels"
        ),
        "score",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII counts by type, a hash of its PII spans, and all spans to redact."""
    sanitised = sanitise(read_corpus_table(spark, data_dir, "documents"))
    pii_kinds = [kind.name for kind in PII_TYPES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return sanitised.select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in pii_kinds),
        F.sha2(format_spans(filter_spans(*pii_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities, with a `keep` flag."""
    scores = score_documents(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "labels"),
        targets=("quality", "toxic"),
    )
    return scores.selectExpr("*", "quality_score >= 0.5 AND toxic_score <= 0.5 AS keep")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 25% `held_out` from training to measure accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predictions = identify_languages(docs, train_filters(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    settings = PackingSettings(capacity=2048)
    chunks = tokenize_and_chunk(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), settings.capacity, end_id=0
    )
    with_checksums = chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop(
        "token_ids"
    )
    return pack_pieces(with_checksums, settings)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `sequence_layout` of the `documents` table."""
    return sequence_layout(read_corpus_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    cleaned = remove_duplicate_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "text", "n_lines", _array_size("removed_lines").alias("n_removed")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a word-bigram Jaccard similarity of at least 0.8."""
    settings = MinHashSettings(shingle_words=2, similarity=0.8)
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), settings
    )


def _array_size(values: Column | str) -> Column:
    return F.size(values).cast("long")


def _join_sorted_distinct(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")
