"""Write a stream to a store with exactly-once semantics.

Jobs keep their state in store tables rather than in Spark's state store. Quotes can arrive over a
year late, so no watermark could safely evict that state, and a stateful operator would send all of
a hot symbol's ticks to one task. ``foreachBatch`` lets jobs use the skew-resistant batch operators.
"""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from troygram.runtime import coalesce_for_sketching, materialize, create_scratch_dir
from troygram.sources.files import FileSystem
from troygram.sources.store import Store, Table


class CheckpointMismatchError(Exception):
    """The stream's checkpoint does not match the store, so continuing would lose rows."""


def watch_folder(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, oldest first."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.load(
        input_dir, "parquet", schema, recursiveFileLookup=True, **options
    )


def run_stream(
    stream: DataFrame,
    root: str,
    job_name: str,
    process_batch: Callable[[DataFrame, Store], None],
) -> None:
    """Call ``process_batch`` for each available micro-batch and publish its changes, then stop.

    The batch ID is committed atomically with the changes. If Spark replays a batch after a failure,
    it has either published nothing or is recognised and skipped. ``job_name`` namespaces the
    progress of jobs that run sequentially against the same root. The run fails if the checkpoint
    did not produce the stored batch ID, or is ahead of the store.
    """
    spark = stream.sparkSession
    checkpoint = f"{root}/_checkpoints/{job_name}"
    batch_id_key = f"{job_name}_batch_no"
    query_id_key = f"{job_name}_query_id"

    def read_query_id() -> str | None:
        fs = FileSystem(spark, checkpoint)
        path = f"{checkpoint}/metadata"
        return json.loads(fs.read_text(path))["id"] if fs.exists(path) else None

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, root)
        if batch_id > store.notes.get(batch_id_key, -1):
            process_batch(batch_df, store)
            store.publish(**{batch_id_key: batch_id, query_id_key: read_query_id()})

    metadata = Store(spark, root).notes
    fs = FileSystem(spark, checkpoint)
    last_planned, last_committed = (
        max(
            map(int, filter(str.isdigit, fs.list_names(f"{checkpoint}/{log}"))),
            default=-1,
        )
        for log in ("offsets", "commits")
    )
    query_id_matches = metadata.get(query_id_key) in (None, read_query_id())
    if not (
        query_id_matches
        and last_committed <= metadata.get(batch_id_key, -1) <= last_planned
    ):
        raise CheckpointMismatchError(
            f"{checkpoint} does not match the tables under {root}"
        )
    writer = stream.writeStream.foreachBatch(commit_batch).trigger(availableNow=True)
    writer.start(checkpointLocation=checkpoint).awaitTermination()


def deduplicate_across_batches(
    batch_df: DataFrame, store: Store, seen_table: Table
) -> DataFrame:
    """Return distinct quotes not seen in earlier batches; add their ``seq`` to ``seen_table``."""
    new_quotes = materialize(
        filter_unseen(batch_df, store, seen_table).distinct(), "first-seen"
    )
    store.append(seen_table, new_quotes.select("seq"))
    return new_quotes


def filter_unseen(quotes: DataFrame, store: Store, seen_table: Table) -> DataFrame:
    """Return quotes whose ``seq`` is not in ``seen_table``, scanning only their ``seq`` range."""
    if not store.has(seen_table):
        return quotes
    low, high = quotes.agg(F.min("seq"), F.max("seq")).first()
    return quotes.join(
        store.read(seen_table).where(F.col("seq").between(low, high)), "seq", "anti"
    )


def replay(
    df: DataFrame,
    order_col: str,
    job: Callable[[DataFrame, str], None],
    n_deliveries: int = 3,
) -> Store:
    """Replay a static table through a streaming job and return the resulting scratch store.

    Rows are split into roughly equal deliveries, ascending by the numeric column ``order_col``.
    The job is restarted as ``job(stream, root)`` for each delivery to simulate scheduled runs.
    """
    spark = df.sparkSession
    tmp_dir = create_scratch_dir(spark, "replay")
    staging_dir = f"{tmp_dir}/waiting"
    input_dir = f"{tmp_dir}/inbox"
    root = f"{tmp_dir}/store"
    fs = FileSystem(spark, tmp_dir)

    probabilities = [i / n_deliveries for i in range(1, n_deliveries + 1)]
    if upper_bounds := coalesce_for_sketching(df).approxQuantile(
        order_col, probabilities, 0.01
    ):
        delivery_id = sum(
            (F.col(order_col) > bound).cast("int") for bound in upper_bounds
        )
        df.withColumn("delivery", delivery_id).write.parquet(
            staging_dir, partitionBy="delivery"
        )
    else:
        df.write.parquet(f"{staging_dir}/delivery=0")

    fs.make_folder(input_dir)
    for i in range(n_deliveries):
        if fs.exists(delivery_dir := f"{staging_dir}/delivery={i}"):
            fs.move(delivery_dir, f"{input_dir}/{i}")
            job(watch_folder(spark, input_dir, df.schema), root)
    return Store(spark, root)
