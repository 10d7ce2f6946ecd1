"""Readers for a data directory's input tables and commonly used derived datasets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from picturemill.functions.names import IMAGE_FOLDER, SIDECAR_FOLDER
from picturemill.operators.colors import NamedColor, load_color_names
from picturemill.operators.downloads import flatten_bindings, parse_responses
from picturemill.operators.favorites import select_favorites
from picturemill.operators.records import to_records
from picturemill.scratch import scratch_folder
from picturemill.sources.filesystem import exists, qualify
from picturemill.sources.folders import read_images, read_sidecars
from picturemill.sources.tables import read_table
from picturemill.sources.web import RecordedWeb

_FOLDERS = {"image_files": IMAGE_FOLDER, "sidecar_files": SIDECAR_FOLDER}


@dataclass(frozen=True)
class Inputs:
    spark: SparkSession
    data_dir: str

    def archive(self, table_name: str) -> str:
        return f"{self.data_dir}/{table_name}.parquet"

    def path(self, table_name: str) -> str:
        """Return a table's Parquet path. Images and sidecars fall back to their raw file folder if it is missing."""
        if table_name in _FOLDERS and not exists(
            qualify(self.spark, self.archive(table_name))
        ):
            return f"{self.data_dir}/{_FOLDERS[table_name]}"
        return self.archive(table_name)

    def paths(self, *table_names: str) -> list[str]:
        return [self.path(table_name) for table_name in table_names]

    def table(self, table_name: str) -> DataFrame:
        return read_table(self.spark, self.path(table_name), table_name)

    def images(self) -> DataFrame:
        return read_images(self.spark, self.path("image_files"))

    def sidecars(self) -> DataFrame:
        return read_sidecars(self.spark, self.path("sidecar_files"))

    def records(self) -> DataFrame:
        return to_records(self.sidecars())

    def favorites(self) -> DataFrame:
        return select_favorites(self.table("selections"))

    def bindings(self) -> DataFrame:
        return flatten_bindings(parse_responses(self.table("catalog_responses")))

    def color_names(self) -> list[NamedColor]:
        return load_color_names(self.table("color_names"))

    def web(self) -> RecordedWeb:
        return RecordedWeb(self.table("http_responses"))

    def new_folder(self, purpose: str = "output") -> str:
        return scratch_folder(self.spark, purpose)
