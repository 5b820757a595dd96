"""Queries that run each operator on a corpus directory and reduce large outputs to digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    zeroifnull,
)

from ebbline.llm import bpe, corpus, warc
from ebbline.llm.credentials import SECRET_KINDS, find_secrets
from ebbline.llm.embedding_duplicates import find_embedding_duplicates
from ebbline.llm.mixing import mix_report
from ebbline.llm.near_duplicates import SimilarityConfig, near_duplicates
from ebbline.llm.periodic import collapse_runs, most_repeated_run
from ebbline.llm.quality import assess_quality
from ebbline.llm.repeats import remove_repeats
from ebbline.llm.sharding import assign_shards, byte_size, link_by_key
from ebbline.llm.texts import WHITESPACE_PATTERN, digest, sanitized_text
from ebbline.llm.token_counts import count_prefix_tokens, max_prefix_length
from ebbline.llm.token_files import read_token_files, write_token_files
from ebbline.llm.vocabularies import tokenizer_path
from ebbline.llm.whitening import (
    QuantizationGrid,
    fit_whitening,
    identity_error,
    whiten,
)
from ebbline.session import ensure_min_partitions, materialize, new_scratch_path

SHARDS = 8
END_ID = 1
TOKEN_LIMIT = 1024
COMPONENTS = 32
EMBEDDING_GRID = QuantizationGrid(scale=64, offset=1_000_000)


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating exact duplicates."""
    docs = materialize(
        corpus.read_corpus_table(spark, data_dir, "documents").select(
            "doc_id",
            byte_size().alias("size"),
            zeroifnull(crc32("text")).alias("text_crc32"),
            digest(sanitized_text()).alias("text_key"),
        )
    )
    rows = docs.drop("text_key").withColumn("law", lit("bytes"))
    sharded = assign_shards(
        rows, link_by_key(docs, col("text_key")), SHARDS, col("size")
    )
    return sharded.withColumn("grown_shard", lit(None).cast("int"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, predicted probability and keep/drop decision."""
    model = corpus.build_quality_model(spark, data_dir)
    return assess_quality(_read_texts(spark, data_dir), model).drop("text")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    path = new_scratch_path(spark, "tokens")
    write_token_files(
        _read_texts(spark, data_dir), path, tokenizer_path("word_bpe_49k.json"), END_ID
    )
    stored = read_token_files(spark, path, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and how many characters fit in `TOKEN_LIMIT` tokens."""
    return count_prefix_tokens(
        _read_texts(spark, data_dir), tokenizer_path("byte_bpe_50k.json")
    ).select(
        "doc_id",
        octet_length(sanitized_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        max_prefix_length(TOKEN_LIMIT).alias("fitting_chars"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.8."""
    return near_duplicates(
        _read_texts(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``; count and hash the fixed-pattern ones.

    Fixed-pattern spans cover the whole match, so an ``assign`` span includes the credential's name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_sortable_span(secret: Column) -> Column:
        kind = secret["kind"]
        start = secret["match_start"]
        span = concat_ws(":", kind, start, secret["end"]).alias("span")
        return struct(start, array_position(lit(list(SECRET_KINDS)), kind), span)

    def format_spans(secrets: Column) -> Column:
        return array_join(sort_array(transform(secrets, to_sortable_span))["span"], ",")

    fixed_kinds = [kind for kind in SECRET_KINDS if kind != "guess"]
    return find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in fixed_kinds
        ],
        sha2(format_spans(filter_by_kind(*fixed_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        array_max("secrets.guess_bits").alias("most_guess_bits"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's degree and component, linking same-label vectors with cosine >= 0.93."""
    return find_embedding_duplicates(
        corpus.read_corpus_table(spark, data_dir, "embeddings")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as repeats of earlier documents, and hash the rest."""
    return remove_repeats(_read_texts(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", _words_digest().alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the source mix samples from each document, and at which positions."""
    docs = corpus.read_corpus_table(spark, data_dir, "documents")
    return mix_report(docs, corpus.build_mix_recipe(docs))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's BPE token ids and of the bytes they decode to."""
    decimal_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return bpe.encode(
        _read_texts(spark, data_dir), corpus.load_bpe_ranks(), with_decoded=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(decimal_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per whitened coordinate of each valid vector, with the fit statistics."""
    vectors = corpus.read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    model = fit_whitening(vectors, COMPONENTS, EMBEDDING_GRID)
    coordinates = whiten(vectors, model).select(
        "vec_id", "deviation", posexplode("whitened")
    )
    return coordinates.select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        lit(model.explained)[col("pos")].alias("explained"),
        lit(identity_error(vectors, model)).alias("identity_error"),
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's run count, most repeated run, and run and collapsed-text digests."""

    def format_run(run: Column) -> Column:
        return concat(
            concat_ws(",", run["start"], run["length"], run["period"]), lit("\n")
        )

    summary = collapse_runs(docs.select("doc_id", "text")).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        most_repeated_run(col("runs")).alias("strongest"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        _words_digest().alias("collapsed_sha256"),
    )
    exponent = expr("1000 * strongest.length DIV strongest.period").alias(
        "exponent_milli"
    )
    digest_columns = ["runs_sha256", "collapsed_sha256"]
    return summary.select("doc_id", "n_runs", "strongest.*", exponent, *digest_columns)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC files, with duplicates as revisit records, then read them back."""
    pages = corpus.read_corpus_table(spark, data_dir, "pages")
    path = new_scratch_path(spark, "warc")
    warc.write_archives(warc.build_page_chunks(pages), path)
    return warc.extract_captures(warc.read_archives(spark, path, with_data=False))


def _words_digest() -> Column:
    """Return the SHA-256 of the text's words joined by single spaces."""
    return sha2(trim(regexp_replace(sanitized_text(), WHITESPACE_PATTERN, " ")), 256)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = corpus.read_corpus_table(spark, data_dir, "documents")
    return ensure_min_partitions(docs.select("doc_id", "text"))
