import os

from pyspark import TaskContext

from picturemill.operators import images
from picturemill.sources.folders import write_folder
from tests.support.pictures import plain, encode_png
from tests.support.settings import configured
from tests.support.tables import read_files, collect_rows

FILES = {f"{shade}.png": encode_png(plain(2, 1, (shade,))) for shade in range(40)}
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}


def make_files_df_failing_once(spark):
    def fail_once_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    files_df = spark.createDataFrame(
        list(FILES.items()), "file_name string, file_bytes binary"
    )
    return files_df.mapInArrow(fail_once_after_last_batch, files_df.schema)


def test_retried_write_task_leaves_complete_files_and_no_temp_files(spark, tmp_path):
    with configured(spark, SMALL_BATCH_CONF):
        assert write_folder(make_files_df_failing_once(spark), str(tmp_path)) == len(
            FILES
        )
    assert read_files(tmp_path) == FILES
    assert len(os.listdir(tmp_path)) == len(FILES)


def test_retried_decode_task_returns_one_row_per_file(spark):
    with configured(spark, SMALL_BATCH_CONF):
        decoded_df = images.decode(make_files_df_failing_once(spark))
    assert sorted(collect_rows(decoded_df.select("mean_r", "file_name"))) == list(
        enumerate(FILES)
    )
