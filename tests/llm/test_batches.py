import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lpad

from ebbline.llm.batches import BATCH_BYTES, apply_arrow_udf, map_partitions


def create_long_texts_df(spark):
    return spark.range(200, numPartitions=1).select(
        lpad("id", 100_000, "x").alias("text")
    )


def test_map_partitions_limits_batch_size_for_long_texts(spark):
    sizes_df = map_partitions(
        create_long_texts_df(spark),
        lambda batches: ([[b.nbytes]] for b in batches),
        "size long",
    )
    assert sizes_df.select(F.max("size")).first()[0] < 4 * 2**20


def test_arrow_udf_processes_all_rows_in_bounded_batches(spark):
    def get_batch_sizes(texts):
        return [[pc.sum(pc.binary_length(texts)).as_py()] * len(texts)]

    size_column = apply_arrow_udf(get_batch_sizes, col("text"), "size long")["size"]
    sizes = [
        row[0] for row in create_long_texts_df(spark).select(size_column).collect()
    ]
    assert len(sizes) == 200 and max(sizes) <= BATCH_BYTES + 100_000
