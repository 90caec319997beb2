"""Compression and encoding options for Parquet writes."""

# Parquet v2 pages delta-encode increasing IDs and dates, so each value takes only a few bits.
COMPRESSION_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}
