"""Replay an existing table through a streaming job, for example to backfill."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, lit, rand
from pyspark.sql.types import StructType

from cladewise.storage import Location, new_scratch_path
from cladewise.streaming.jobs import StreamingJob

DEFAULT_DELIVERIES = 3
MAX_BATCH_BYTES = 64 << 30


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet files under a folder as a stream with size-limited micro-batches."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def replay(
    df: DataFrame, job: StreamingJob, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Replay ``df`` through the job in ``deliveries`` batches and return the final result.

    Rows are assigned to batches at random. The job stops after each batch and resumes from its
    checkpoint for the next, like a scheduled incremental job.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, "replay")
    batched_df = df.withColumn("delivery", floor(rand(seed=0) * deliveries))
    batched_df.write.partitionBy("delivery").parquet(f"{folder}/waiting")
    Location(spark, f"{folder}/arrived").make_folder()
    for batch_index in range(deliveries):
        pending_dir = Location(spark, f"{folder}/waiting/delivery={batch_index}")
        if pending_dir.exists():
            pending_dir.move_to(Location(spark, f"{folder}/arrived/{batch_index}"))
        else:
            df.filter(lit(False)).write.parquet(f"{folder}/arrived/{batch_index}")
        job.start(
            read_parquet_stream(spark, f"{folder}/arrived", df.schema)
        ).awaitTermination()
    return job.result()
