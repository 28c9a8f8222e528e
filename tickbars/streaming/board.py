"""The latest price of every symbol, kept current from the live feed in any sink.

Every micro-batch is reduced to the latest tick per symbol and handed to a sink
that the caller chooses. A tick carries its place in the order of ticks: event
time, then topic partition and offset. A sink that keeps the later of two ticks
ends with the same board however the feed is cut into micro-batches, in whatever
order these arrive and even if one comes twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickbars.functions.decode import with_ticks
from tickbars.plans.feed import MESSAGE_KEY, TICK_ORDER
from tickbars.sources.catalog import table_path
from tickbars.sources.feed import archived_feed_stream
from tickbars.sources.store import latest_version, new_version
from tickbars.sources.workdir import fresh_dir
from tickbars.streaming.jobs import AVAILABLE_NOW, await_all

BOARD_SCHEMA = "symbol string, timestamp timestamp, rateUsd double, topic_partition int, msg_offset bigint"
BOARD_COLUMNS = [field.split()[0] for field in BOARD_SCHEMA.split(", ")]

# Takes the latest tick per symbol of a micro-batch, in BOARD_COLUMNS, and the micro-batch's number.
Sink = Callable[[DataFrame, int], None]


def latest_per_symbol(ticks: DataFrame) -> DataFrame:
    """The last tick of each symbol in the order of ticks."""
    last = F.max_by(F.struct(*BOARD_COLUMNS), F.struct(*TICK_ORDER))
    return ticks.groupBy("symbol").agg(last.alias("last")).select("last.*")


def start_board(records: DataFrame, sink: Sink, checkpoint: str, trigger: dict = AVAILABLE_NOW,
                spread: int | None = None, name: str = "price_board") -> StreamingQuery:
    """Hand the latest tick per symbol of every micro-batch of a feed stream to ``sink``.

    Ticks need a symbol, a time and a price. After a failure the last
    micro-batch may be handed over again. How much one takes is set where the
    stream is opened (files or offsets per trigger).
    """
    def update(batch: DataFrame, number: int) -> None:
        values = batch.select(*MESSAGE_KEY, "value")
        ticks = with_ticks(values.repartition(spread) if spread else values)
        whole = F.col("symbol").isNotNull() & F.col("timestamp").isNotNull() & F.col("rateUsd").isNotNull()
        sink(latest_per_symbol(ticks.where(whole).select(*BOARD_COLUMNS)), number)

    writer = records.writeStream.queryName(name).option("checkpointLocation", checkpoint)
    return writer.trigger(**trigger).foreachBatch(update).start()


def board_folder(spark: SparkSession, path: str) -> Sink:
    """A sink that keeps the board as Parquet under ``path``, to be read with :func:`read_board`.

    Each micro-batch writes the whole board, one row per symbol, as a new
    version. Readers see the last complete one. One query may write at a time.
    """
    def merge(changes: DataFrame, number: int) -> None:
        merged = latest_per_symbol(read_board(spark, path).unionByName(changes))
        merged.coalesce(1).write.parquet(new_version(path))

    return merge


def read_board(spark: SparkSession, path: str) -> DataFrame:
    """The board that :func:`board_folder` keeps, empty before its first micro-batch."""
    version = latest_version(spark, path)
    return spark.createDataFrame([], BOARD_SCHEMA) if version == path else spark.read.schema(BOARD_SCHEMA).parquet(version)


def live_price_board(spark: SparkSession, root: str, board: str | None = None, checkpoint: str | None = None,
                     files_per_batch: int | None = None) -> DataFrame:
    """Replay the archived feed into a board folder; return each symbol's latest price."""
    work = fresh_dir(spark, "price-board")
    board = board or f"{work}/board"
    records = archived_feed_stream(spark, table_path(root, "feed_records"), files_per_batch)
    query = start_board(records, board_folder(spark, board), checkpoint or f"{work}/checkpoint",
                        spread=spark.sparkContext.defaultParallelism)
    await_all(spark, [query])
    return read_board(spark, board).select("symbol", "timestamp", "rateUsd")
