"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage is a function of (spark, docs, data folder) and consumes the previous stage's full
output. All but the last preserve their input columns, whatever their names. The first stage drops
null and empty texts, but every stage accepts them, as well as nulls in other columns, duplicate
rows and an empty table; see each operator for how it handles them. No stage truncates long texts.
"""

import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from ebbline.llm import bpe, corpus
from ebbline.llm.credentials import redact_secrets
from ebbline.llm.mixing import mix
from ebbline.llm.near_duplicates import drop_near_duplicates
from ebbline.llm.quality import drop_low_quality
from ebbline.llm.texts import sanitized_text
from ebbline.session import (
    Materializer,
    ensure_min_partitions,
    build_session,
    job_spools,
    new_scratch_path,
)
from ebbline.sources.files import Location

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or by the model trained on the folder's labels.

    Each text is evaluated in full and independently; a text exactly at a threshold is kept.
    """
    return drop_low_quality(
        ensure_min_partitions(docs), corpus.build_quality_model(spark, sf_dir)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose full texts share 80% of their five-word shingles.

    The document with the smallest id is kept; if several rows have that id, only one is kept.
    """
    return drop_near_duplicates(ensure_min_partitions(docs))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets of any length, keeping all rows. Overlapping secrets share one placeholder."""
    return redact_secrets(ensure_min_partitions(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights, and interleave the sources.

    Documents are never split. Ties in the interleaving order are broken by source.
    """
    return mix(docs, corpus.build_mix_recipe(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's doc_id, source and token ids, and whether they decode back to its text."""
    return bpe.encode(docs, corpus.load_bpe_ranks(), with_decoded=True).select(
        "doc_id",
        "source",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (col("decoded") == sanitized_text().cast("binary")).alias("decodes_to_text"),
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", hide_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run `STAGES` on the documents in ``sf_dir``, materializing the result of each stage.

    The final result goes to the new folder ``output``, by default under ``spark.checkpoint.dir``.
    Each intermediate result is deleted once the next is written, to limit storage use. Every
    contiguous range of the mix has the target proportions, so the files can be read in any order.
    """
    output = str(
        Location(spark, output or new_scratch_path(spark, "corpus")).require_unused()
    )

    def write_output(df: DataFrame) -> DataFrame:
        df.write.parquet(output)
        return spark.read.parquet(output)

    return _run_stages(spark, STAGES, sf_dir, write_output)


def _run_stages(
    spark: SparkSession, stages: Sequence[Stage], sf_dir: str, store: Materializer
) -> DataFrame:
    """Run ``stages``, materialize the final result with ``store`` and delete intermediate data."""
    if not stages:
        return corpus.read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = stages
    with job_spools(spark) as temp_store:
        return store(
            last_stage(
                spark, _run_stages(spark, upstream_stages, sf_dir, temp_store), sf_dir
            )
        )


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit("Usage: corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER")
    run(build_session(), *sys.argv[1:])
