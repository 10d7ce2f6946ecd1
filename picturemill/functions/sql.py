"""SQL UDFs for file names, orientation and colours, which Spark inlines into the calling query."""

from __future__ import annotations

from pyspark.sql import SparkSession

from picturemill.functions.colors import HEX_COLOR, HEX_FORMAT
from picturemill.functions.names import is_safe_name_sql, stem_sql, url_file_name_sql

# Maps each function signature to its body.
SQL_FUNCTIONS = {
    "url_file_name(url STRING) RETURNS STRING": url_file_name_sql("url"),
    "is_safe_name(name STRING) RETURNS BOOLEAN": is_safe_name_sql("name"),
    "file_stem(path STRING) RETURNS STRING": stem_sql("path"),
    "image_orientation(width INT, height INT) RETURNS STRING": """
        CASE WHEN width > 0 AND height > 0 THEN
            CASE WHEN width > height THEN 'landscape' WHEN width < height THEN 'portrait' ELSE 'square' END
        END""",
    "hex_to_rgb(color STRING) RETURNS STRUCT<r: INT, g: INT, b: INT>": f"""
        CASE WHEN color RLIKE r'{HEX_COLOR}' THEN named_struct(
            'r', int(conv(substring(color, 2, 2), 16, 10)),
            'g', int(conv(substring(color, 4, 2), 16, 10)),
            'b', int(conv(substring(color, 6, 2), 16, 10)))
        END""",
    "rgb_to_hex(r DOUBLE, g DOUBLE, b DOUBLE) RETURNS STRING": f"""
        CASE WHEN r + g + b IS NOT NULL THEN format_string('{HEX_FORMAT}', int(r), int(g), int(b)) END""",
}


def register_sql_functions(spark: SparkSession) -> None:
    """Register the SQL UDFs as temporary functions in this session. Each returns null for null input."""
    for signature, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
