"""Escape file names that are invalid on a file system or could be mistaken for marker files.

Unsafe names are percent-encoded and placed in a subfolder: ``north/b.xlsx`` is stored as
``escaped~/north%2Fb.xlsx~``. All other names are used as paths unchanged.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    try_url_decode,
    url_encode,
    when,
)

_ESCAPE_DIR = "escaped~"
_MAX_NAME_BYTES = 240
_UNSAFE_NAME_PATTERN = (
    rf"(?s)[/:\x00-\x1F]|\A(\.{{0,2}}|_SUCCESS|\..*\.(crc|pending)|{_ESCAPE_DIR})\z"
)


def encode_file_name(name: Column) -> Column:
    """Return the relative path for a file or folder called ``name``. Paths never collide."""
    encoded_path = regexp_replace(url_encode(name), f"(.{{{_MAX_NAME_BYTES}}})", "$1/")
    is_unsafe = name.rlike(_UNSAFE_NAME_PATTERN) | (
        octet_length(name) > _MAX_NAME_BYTES
    )
    return when(
        is_unsafe, concat(lit(f"{_ESCAPE_DIR}/"), encoded_path, lit("~"))
    ).otherwise(name)


def decode_file_name(path: Column) -> Column:
    """Invert `encode_file_name`. Paths that it could not have produced are returned unchanged."""
    encoded = regexp_extract(path, rf"\A{_ESCAPE_DIR}/(.*)~\z", 1)
    name = try_url_decode(replace(encoded, lit("/")))
    return when(encode_file_name(name) == path, name).otherwise(path)
