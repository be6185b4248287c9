"""Spark steps that the corpus operators share."""

from collections.abc import Callable, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from troygram.llm.arrays import BLOCK_BYTES, iter_text_slices
from troygram.operators.skew import salted_join
from troygram.runtime import fits_broadcast, materialize, get_shuffle_partitions

DOC_KEY_COLUMNS = ("doc_rank", "doc_digest")
NULL_ID_RANK = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BUCKETS_PER_PARTITION = 4
_MAX_SPLIT_FACTOR = 32

Built = TypeVar("Built")


def materialize_with_cleanup(
    rows: DataFrame, label: str, switches: Sequence[str] = ()
) -> DataFrame:
    """The rows written to the shared folder. The shuffles behind them are released at once.

    ``switches`` are further settings that are turned on for just this job.
    """
    settings = rows.sparkSession.conf
    before = {name: settings.get(name) for name in (_SHUFFLE_CLEANUP_CONF, *switches)}
    for name in before:
        settings.set(name, "true")
    try:
        return materialize(rows, label)
    finally:
        for name, value in before.items():
            settings.set(name, value)


def join_materialized(
    rows: DataFrame,
    table: DataFrame,
    on: str | list[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join with a stored table: broadcast if its files are small, else with hot keys salted."""
    keys = [on] if isinstance(on, str) else on
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), keys, how)
    return salted_join(rows, table.hint("shuffle_hash"), keys, how, like=like)


def doc_key_columns() -> list[Column]:
    """Two columns that tell documents apart and order them.

    The order is by ``doc_id`` with nulls last, then by a hash of the text. Rows that agree in id
    and text are one document that was delivered more than once.
    """
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_RANK)).alias("doc_rank"),
        F.xxhash64("text").alias("doc_digest"),
    ]


def attach_findings(docs: DataFrame, findings: DataFrame, finding: Column) -> DataFrame:
    """Each document as the struct ``doc``, beside the sorted array of its ``findings``.

    Findings carry their document's identity, and its length bounds their number.
    """
    per_document = findings.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_set(finding).alias("findings")
    )
    return (
        docs.select(F.struct("*").alias("doc"), *doc_key_columns())
        .join(per_document.hint("shuffle_hash"), list(DOC_KEY_COLUMNS), "left")
        .select(
            "doc", F.sort_array(F.coalesce("findings", F.array())).alias("findings")
        )
    )


def flatten_structs(rows: DataFrame, *structs: str) -> DataFrame:
    """The fields of the structs as columns; a later field replaces an earlier one of its name."""
    fields = {
        name.lower(): F.col(struct)[name].alias(name)
        for struct in structs
        for name in rows.schema[struct].dataType.names
    }
    return rows.select(*fields.values())


def apply_trimmed_text(rows: DataFrame) -> DataFrame:
    """The fields of ``doc`` with the shorter ``result.text``, less the documents left blank."""
    text = F.col("result.text")
    changed = [text.alias("text")]
    if "n_chars" in rows.schema["doc"].dataType.names:
        changed.append(F.length(text).cast("long").alias("n_chars"))
    stays = text.eqNullSafe(F.col("doc.text")) | text.rlike(r"\S")
    # Unlike a filter, this is not pushed below the cut, which would then be worked out twice.
    cut = F.explode(F.when(stays, F.array(F.struct(*changed))))
    return flatten_structs(rows.select("doc", cut.alias("cut")), "doc", "cut")


def batched_text_udf(
    compute: Callable[[pa.Array], pa.Array], returns: str, max_bytes: int = BLOCK_BYTES
) -> Callable[[Column | str], Column]:
    """A column function that hands ``compute`` whole texts, about ``max_bytes`` at a time."""

    def in_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[part]) for part in iter_text_slices(texts, max_bytes)]
        )

    in_blocks.__name__ = compute.__name__
    return F.arrow_udf(in_blocks, returns)


def cache_per_worker(
    spark: SparkSession, build: Callable[..., Built], *arguments
) -> Callable[[], Built]:
    """A getter for tasks that builds its object once per Python worker, not once per task."""
    shipped = spark.sparkContext.broadcast({"arguments": arguments})

    def get() -> Built:
        held = shipped.value
        if "built" not in held:
            held["built"] = build(*held["arguments"])
        return held["built"]

    return get


def compute_bucket_count(spark: SparkSession, total: int, per_cell: int) -> int:
    """How many groups keep each to about ``per_cell`` and still give every partition a few."""
    return max(
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(spark), total // per_cell + 1
    )


def compute_max_group_size(spark: SparkSession, total: int, most: int) -> int:
    """The size from which to split a group: ``most``, or less if that evens out many partitions."""
    return min(
        most, max(most // _MAX_SPLIT_FACTOR, total // get_shuffle_partitions(spark), 1)
    )


def salted_cogroup(
    left: DataFrame, right: DataFrame, max_size: int, size: Column | None = None
) -> PandasCogroupedOps:
    """Two tables cogrouped by ``cell``, so that no group holds much over ``max_size`` of either.

    A crowded cell becomes a grid of tiles, in exactly one of which each left row meets each right
    row. A row counts for ``size``, by default for one.
    """
    sides = ("left_part", "right_part")
    left_sizes, right_sizes = (
        rows.select("cell", (F.lit(1) if size is None else size).alias(side))
        for rows, side in zip((left, right), sides)
    )
    crowded = materialize_with_cleanup(
        left_sizes.unionByName(right_sizes, allowMissingColumns=True)
        .groupBy("cell")
        .agg(*(F.ceil(F.sum(side) / max_size).alias(side) for side in sides))
        .where(F.greatest(*sides) > 1),
        "crowded-cells",
    )

    def tiled(rows: DataFrame, order: Sequence[str]):
        own, other = (F.greatest(side, F.lit(1)) for side in order)
        return (
            join_materialized(rows, crowded, "cell")
            .withColumn(order[0], F.pmod(F.xxhash64(*rows.columns), own))
            .withColumn(order[1], F.explode(F.sequence(F.lit(0), other - 1)))
            .select(*(F.col(name).alias(name) for name in (*rows.columns, *sides)))
            .groupBy("cell", *sides)
        )

    return tiled(left, sides).cogroup(tiled(right, sides[::-1]))
