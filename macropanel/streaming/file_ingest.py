"""Clean delivered files and load them into the panel store as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from macropanel.plans.panel_store import PanelStore
from macropanel.streaming.job import StreamJob
from macropanel.workspace import cache_scope


class FileIngestStream(StreamJob):
    """Load files into a ``PanelStore`` and return its ledger as the result.

    The store skips files it has already ingested, so replaying a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.panel_store = PanelStore(spark, f"{folder}/store")

    def plan(self, stream: DataFrame) -> DataFrame:
        return stream.select("source_format", "file_id", "file_path", "body")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cache_scope() as cache:
            self.panel_store.load(cache(batch_df))
        self.output.commit(batch_id, {})

    def result(self) -> DataFrame:
        return self.panel_store.ledger()
