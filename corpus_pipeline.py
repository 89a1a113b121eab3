"""Build a training mix from raw documents in five stages.

Each stage takes a session, the previous stage's output and the input table directory. All but the
last preserve their input columns. The first stage drops texts that are null or contain no letters;
later stages drop rows with a null ``doc_id`` and deduplicate on ``doc_id``. Texts are read in full
regardless of length, extra columns pass through regardless of name, and empty input produces empty
output at every stage.
"""

import argparse
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from cellwake.llm import decontamination, language, mixing, simhash, suffixes
from cellwake.llm.corpus import read_table
from cellwake.llm.settings import configure_session
from cellwake.session import build_session
from cellwake.workspace import materialize


def identify_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Train on the labelled documents, set ``lang`` to the predicted language and filter on it.

    Drop documents that match no learned language or, if ``languages`` is given, none of those.
    """
    configure_session(spark)
    return language.filter_by_language(docs, language.learn_prototypes(docs), languages)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group with similar SimHash fingerprints."""
    configure_session(spark)
    return simhash.remove_near_duplicates(docs)


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate spans of 400+ bytes or over 50 words at word boundaries, keeping the first."""
    configure_session(spark)
    return suffixes.remove_repeated_text(docs, least_words=suffixes.MIN_REPEAT_WORDS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    configure_session(spark)
    return decontamination.remove_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Return one row per copy, with ``copy_no``."""
    configure_session(spark)
    return mixing.replicate_documents(docs, mixing.plan_mix(docs))


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_spans),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mix", mix_sources),
]


def run(
    spark: SparkSession, sf_dir: str, languages: Collection[str] | None = None
) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        options = {"languages": languages} if stage is identify_languages else {}
        docs = materialize(stage(spark, docs, sf_dir, **options))
    return docs


def main() -> None:
    """Run the pipeline from a shell or ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="a new Parquet folder for the mix")
    parser.add_argument(
        "--languages", nargs="+", help="keep only these; by default all"
    )
    args = parser.parse_args()
    run(build_session(), args.data, args.languages).write.parquet(args.out)


if __name__ == "__main__":
    main()
