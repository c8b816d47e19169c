"""Temporary storage for plan outputs."""

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.archive import Archive
from footfall.sources.folders import Folder
from footfall.sources.stores import ParquetViews
from footfall.sources.topic import FolderTopic
from footfall.sources.views import View
from footfall.streaming.runner import StreamRunner
from footfall.workspace import new_temp_path


def create_temp_archive(spark: SparkSession) -> Archive:
    """Create an empty temporary archive."""
    return Archive(spark, new_temp_path(spark, "archive"))


def create_temp_topic(spark: SparkSession) -> FolderTopic:
    """Create an empty temporary topic."""
    folder = Folder(spark, new_temp_path(spark, "topic"))
    folder.create()
    return FolderTopic(folder.path)


def create_temp_view_store(spark: SparkSession) -> ParquetViews:
    """Create an empty temporary view store."""
    return ParquetViews(spark, new_temp_path(spark, "views"))


def new_streams(spark: SparkSession) -> StreamRunner:
    """Create a stream runner whose queries process all available data and then stop."""
    return StreamRunner(new_temp_path(spark, "checkpoints"), drain=True)


def publish_and_read(view: View, df: DataFrame) -> DataFrame:
    """Write `df` to the view in a temporary store and read it back."""
    store = create_temp_view_store(df.sparkSession)
    store.replace(view, df)
    return store.read(view)
