"""Sheet rows are written to the file in batches rather than individually."""

import io

import pyarrow as pa

from ebbline.functions.volumes import VolumeLabel
from ebbline.sources.xlsx_writer import write_archive


def test_output_bytes_are_independent_of_batch_size():
    rows = [f"<row><c><v>{n * n}</v></c></row>".encode() for n in range(30_000)]
    files = io.BytesIO(), io.BytesIO()
    for file, size in zip(files, (1, 10_000), strict=True):
        batches = [
            (0, size, b"".join(rows[start : start + size]))
            for start in range(0, len(rows), size)
        ]
        assert write_archive(
            file, batches, [("Data", ["n"])], VolumeLabel("set", 1, 1)
        ) == len(rows)
    assert files[0].getvalue() == files[1].getvalue()
