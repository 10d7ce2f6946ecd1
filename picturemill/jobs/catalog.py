"""Build the catalog from a graph dump and update it incrementally from batches of responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from picturemill.operators import catalog, downloads
from picturemill.sources.stored import BatchLog, KeyedTable, store
from picturemill.sources.tables import read_table

_TIMESTAMPED_LABEL_TYPE = (
    "struct<received_at:timestamp_ntz,response_id:bigint,position:int,text:string>"
)
_CATALOG_SCHEMA = (
    f"item string, url string, country string, item_label {_TIMESTAMPED_LABEL_TYPE}, country_label {_TIMESTAMPED_LABEL_TYPE}, "
    "first_seen timestamp_ntz, last_seen timestamp_ntz, n_responses bigint"
)


def catalog_from_graph(
    spark: SparkSession,
    triples: str,
    country_labels: str,
    output: str,
    root: str = catalog.ROOT_CLASS,
    language: str = catalog.LANGUAGE,
) -> DataFrame:
    """Write every item under the root class, with its images, countries and labels, to ``output/catalog``."""
    catalog_df = catalog.build_catalog(
        read_table(spark, triples, "graph_triples"),
        read_table(spark, country_labels, "country_labels"),
        root,
        language,
    )
    return store(catalog_df, f"{output}/catalog")


class MergedCatalog:
    """A persistent catalog that upserts response batches in any order, counting each response exactly once."""

    def __init__(self, spark: SparkSession, location: str):
        self._rows = KeyedTable(
            spark, f"{location}/catalog", _CATALOG_SCHEMA, downloads.CATALOG_KEY
        )
        self._merged = BatchLog(
            spark, f"{location}/merged_responses", "response_id bigint"
        )

    def merge(self, responses: DataFrame) -> None:
        batch_id = self._rows.next_batch()
        new_responses = responses.join(
            self._merged.read(before=batch_id), "response_id", "left_anti"
        )
        # These ids count as merged only after the catalog rows of the same batch are committed.
        self._merged.write(new_responses.select("response_id"), batch_id)
        incoming = downloads.build_catalog_rows(
            downloads.flatten_bindings(downloads.parse_responses(new_responses))
        )
        existing = self._rows.read(near=incoming).join(
            incoming, list(downloads.CATALOG_KEY), "left_semi"
        )
        self._rows.merge(
            downloads.combine_catalog_rows(incoming.unionByName(existing)), batch_id
        )

    def read(self) -> DataFrame:
        return self._rows.read().withColumns(
            {name: col(name)["text"] for name in downloads.CATALOG_LABELS}
        )


def merge_catalog(spark: SparkSession, responses: str, output: str) -> DataFrame:
    """Merge responses into the catalog stored at ``output``, committing one calendar month at a time."""
    responses_df = read_table(spark, responses, "catalog_responses")
    merged_catalog = MergedCatalog(spark, output)
    months = responses_df.selectExpr(
        "string(trunc(date(received_at), 'month'))"
    ).distinct()
    for (month,) in sorted(months.collect()):
        start = f"TIMESTAMP_NTZ '{month}'"
        merged_catalog.merge(
            responses_df.filter(
                f"received_at >= {start} AND received_at < {start} + INTERVAL 1 MONTH"
            )
        )
    return merged_catalog.read()
