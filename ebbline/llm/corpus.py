"""Table readers and preparation settings for a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.llm.bpe import Ranks, read_ranks
from ebbline.llm.mixing import MixRecipe, assign_cyclic_weights
from ebbline.llm.quality import QualityModel, train_quality_model
from ebbline.llm.vocabularies import tokenizer_path
from ebbline.sources.files import Location
from ebbline.sources.tables import table_path

SOURCE_WEIGHTS = (3, 1, 2)
RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory.

    The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
    ``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url, html).
    """
    path = table_path(data_dir, name)
    Location(spark, path).require(f"The table {name}")
    return spark.read.parquet(path)


def build_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the labeled documents in the corpus directory."""
    tables = [
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    ]
    return train_quality_model(*tables)


def build_mix_recipe(docs: DataFrame) -> MixRecipe:
    """Build a `SOURCE_WEIGHTS` mix with a budget of 1.5x the words in ``docs`` and at most two epochs."""
    return MixRecipe(assign_cyclic_weights(docs, SOURCE_WEIGHTS), budget=1.5, epochs=2)


def load_bpe_ranks() -> Ranks:
    """Load the BPE vocabulary used to encode the prepared corpus."""
    return read_ranks(tokenizer_path(RANKS_FILE))
