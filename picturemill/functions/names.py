"""Derive file names and image ids from URLs and paths.

The logic is defined as SQL strings so that the DataFrame functions here and the SQL functions share one definition.
Every argument is a column name or a SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

IMAGE_FOLDER = "images"
SIDECAR_FOLDER = "datas"
SIDECAR_SUFFIX = ".json"
TAGGABLE_EXTENSIONS = ("png", "jpg", "jpeg")
MAX_NAME_BYTES = 255


def _base_name_sql(path: str) -> str:
    return f"substring_index({path}, '/', -1)"


def _extension_sql(name: str) -> str:
    """Build SQL for the extension after the last dot, or null if there is none. Leading dots are ignored."""
    return (
        f"if(contains(ltrim('.', {name}), '.'), substring_index({name}, '.', -1), NULL)"
    )


def stem_sql(path: str) -> str:
    name = _base_name_sql(path)
    return f"coalesce(string(left(binary({name}), octet_length({name}) - octet_length({_extension_sql(name)}) - 1)), {name})"


def url_file_name_sql(url: str) -> str:
    escaped = f"replace(regexp_replace({_base_name_sql(url)}, '%(?![0-9A-Fa-f]{{2}})', '%25'), '+', '%2B')"
    # Java decodes the three bytes of an encoded surrogate as one U+FFFD, whereas Unicode calls for three.
    return f"url_decode(regexp_replace({escaped}, '(?i)%ED(?=%[AB][0-9A-F])', '%FF'))"


def is_safe_name_sql(name: str) -> str:
    max_bytes = MAX_NAME_BYTES - len(SIDECAR_SUFFIX)
    return rf"{name} NOT IN ('', '.', '..') AND {name} NOT RLIKE r'[/\\\x00]' AND octet_length({name}) <= {max_bytes}"


def stem(path: str) -> Column:
    """Return the file stem, used as the image id: ``x/a.b.jpg`` becomes ``a.b``, and ``.png`` is unchanged."""
    return expr(stem_sql(path))


def extension(path: str) -> Column:
    """Return the lowercase file extension without the dot, or null if ``stem`` strips nothing."""
    return expr(f"lower({_extension_sql(_base_name_sql(path))})")


def url_file_name(url: str) -> Column:
    """Return the last URL segment, percent-decoded once. Preserves ``+``, query strings and invalid ``%`` escapes."""
    return expr(url_file_name_sql(url))


def is_safe_name(name: str) -> Column:
    """Check that an untrusted name allows no path traversal on any platform and leaves room for the sidecar suffix."""
    return expr(is_safe_name_sql(name))


def is_writable_name(name: str) -> Column:
    """Check that the name is a valid file name."""
    return expr(
        rf"{name} NOT IN ('', '.', '..') AND {name} NOT RLIKE r'[/\x00]' AND octet_length({name}) <= {MAX_NAME_BYTES}"
    )


def is_taggable(name: str) -> Column:
    return expr(rf"{name} RLIKE r'(?i)\.({'|'.join(TAGGABLE_EXTENSIONS)})\z'")


def sidecar_name(image_id: str) -> Column:
    return expr(f"{image_id} || '{SIDECAR_SUFFIX}'")


def sidecar_path(image_id: str) -> Column:
    return expr(f"'{SIDECAR_FOLDER}/' || {image_id} || '{SIDECAR_SUFFIX}'")
