"""Context manager for temporarily setting Spark session configuration."""

import contextlib


@contextlib.contextmanager
def configured(spark, settings):
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)
