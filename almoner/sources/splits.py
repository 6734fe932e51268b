"""Read a Parquet table in pages of bounded size with limited concurrency.

A page is a Spark file split, sized for the target row count but never smaller than a row group.
Each page runs as its own task, so losing an executor only requires rereading that page.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from almoner.files import get_first_row_group_size
from almoner.scratch import materialize_sequentially
from almoner.sizes import get_input_bytes
from almoner.sources.store import Throttle


def read_in_pages(
    spark: SparkSession,
    build_scan: Callable[[SparkSession], DataFrame],
    throttle: Throttle,
) -> DataFrame:
    """Run a throttled scan. `build_scan` must plan the same read in any session it is given.

    Multi-page reads are materialized in the shared folder so later steps don't reread the source.
    """
    df = build_scan(spark)
    concurrency = throttle.connections or max(
        spark.sparkContext.defaultParallelism // 2, 1
    )
    group_rows, group_bytes = get_first_row_group_size(df)
    page_bytes = group_bytes * max(throttle.page_rows // max(group_rows, 1), 1)
    if not group_rows or get_input_bytes(df) <= page_bytes:
        return df.coalesce(concurrency)

    # Split size is a session config, so use a new session to avoid affecting other jobs.
    paging_session = spark.newSession()
    paging_session.conf.set("spark.sql.files.maxPartitionBytes", page_bytes)
    pages_rdd = build_scan(paging_session)._jdf.rdd()
    jvm = spark.sparkContext._jvm

    def read_page_batch(start: int) -> DataFrame:
        partition_ids = jvm.PythonUtils.toSeq(
            list(range(start, start + concurrency))
        ).toSet()
        pruned_rdd = getattr(jvm, "org.apache.spark.rdd.PartitionPruningRDD").create(
            pages_rdd, partition_ids
        )
        return DataFrame(
            spark._jsparkSession.createDataFrame(pruned_rdd, df._jdf.schema()), spark
        )

    batch_starts = range(0, max(pages_rdd.getNumPartitions(), 1), concurrency)
    return materialize_sequentially(spark, map(read_page_batch, batch_starts))
