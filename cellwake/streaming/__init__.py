"""Tables updated incrementally by Structured Streaming as files arrive.

Rows can arrive days late and must never be dropped, so Spark's operator state could not be
evicted with a watermark. State is stored in the Parquet tables instead. Each micro-batch is
pre-aggregated and then merged into the affected day partitions or buckets, using the batch ID
to ensure the merge is applied exactly once.
"""
