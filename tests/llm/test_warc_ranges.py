"""Tests for reading large WARC archives in parallel splits. All records and corruption are synthetic."""

import gzip
import random
from collections import Counter

import pytest

from routeshift.llm.warc import format_record, read_archives
from routeshift.llm.warc_ranges import compute_record_ranges, walk_split


def resource(block: bytes) -> bytes:
    return format_record([("WARC-Type", "resource")], block)


def members(records: list[bytes], level: int = 6) -> bytes:
    return b"".join(gzip.compress(record, level, mtime=0) for record in records)


RANDOM = random.Random(5)
REGULAR_RECORDS = [resource(RANDOM.randbytes(RANDOM.randrange(300))) for _ in range(40)]
# Payloads containing nested archives. One is truncated after a Content-Length that points far past its end.
FALSE_BOUNDARY_RECORDS = [
    resource(b"".join(REGULAR_RECORDS[:9])),
    resource(members(REGULAR_RECORDS[:9])),
    resource(b"." * 900 + b"\r\nWARC/1.1\r\nContent-Length: 3000\r\n\r\n"),
]
RECORDS = [
    *REGULAR_RECORDS[:10],
    FALSE_BOUNDARY_RECORDS[0],
    *REGULAR_RECORDS[:10],
    *FALSE_BOUNDARY_RECORDS[1:],
    resource(b""),
    *REGULAR_RECORDS[10:],
]
UNCOMPRESSED_WARC = b"".join(RECORDS)

FILES = {
    "plain.warc": (UNCOMPRESSED_WARC, RECORDS),
    "noisy.warc": (
        b"noise\r\n" * 200 + b"noise\r\n".join(RECORDS)[:-9],
        [*RECORDS[:-1], RECORDS[-1][:-9]],
    ),
    "members.warc.gz": (members(RECORDS), RECORDS),
    "stored.warc.gz": (members(RECORDS, level=0), RECORDS),
    "one-member.warc.gz": (members([UNCOMPRESSED_WARC], level=0), RECORDS),
    "blocks.warc.gz": (
        members(
            [
                UNCOMPRESSED_WARC[offset : offset + 333]
                for offset in range(0, len(UNCOMPRESSED_WARC), 333)
            ]
        ),
        RECORDS,
    ),
    "damaged.warc.gz": (
        members(RECORDS[:30]) + b"damage" + members(RECORDS[30:]),
        [*RECORDS[:30], None],
    ),
    "cut.warc.gz": (
        members(RECORDS) + members(FALSE_BOUNDARY_RECORDS[:1])[:25],
        [*RECORDS, None],
    ),
    "small.warc": (REGULAR_RECORDS[0], REGULAR_RECORDS[:1]),
    "empty.warc": (b"", []),
}


@pytest.mark.parametrize("split_bytes", [97, 700, 10**6])
def test_reads_each_record_exactly_once_for_any_split_size(
    spark, tmp_path, split_bytes
):
    for name, (content, _) in FILES.items():
        (tmp_path / name).write_bytes(content)
    rows = read_archives(spark, str(tmp_path), split_bytes=split_bytes).collect()
    record_counts = Counter((row.file.rpartition("/")[2], row.record) for row in rows)
    assert record_counts == Counter(
        (name, record) for name, (_, records) in FILES.items() for record in records
    )


@pytest.mark.parametrize("name", ["plain.warc", "stored.warc.gz"])
def test_split_scanned_in_isolation_starts_at_false_boundary(tmp_path, name):
    content = FILES[name][0]
    false_boundary_record = FALSE_BOUNDARY_RECORDS[name.endswith(".gz")]
    (tmp_path / name).write_bytes(content)
    start = content.index(false_boundary_record) + 1
    entry_offset, _ = walk_split(str(tmp_path / name), start, len(content), None)
    assert start < entry_offset < start + len(false_boundary_record) // 2


def test_large_file_is_covered_by_contiguous_ranges_near_split_size(spark, tmp_path):
    size = (tmp_path / "crawl.warc.gz").write_bytes(members(REGULAR_RECORDS))
    files_df = spark.range(1).selectExpr(
        f"'{tmp_path}/crawl.warc.gz' AS file", f"{size}L AS size"
    )
    ranges = sorted(
        compute_record_ranges(files_df, 1000)
        .selectExpr("entry", "exit", "spark_partition_id()")
        .collect()
    )
    entry_offsets, exit_offsets, partition_ids = zip(*ranges)
    assert (*entry_offsets, size) == (0, *exit_offsets)
    assert max(stop - start for start, stop in zip(entry_offsets, exit_offsets)) < 1400
    assert len(set(partition_ids)) > 1 or spark.sparkContext.defaultParallelism == 1
    with pytest.raises(ValueError, match="at least one byte"):
        compute_record_ranges(files_df, 0)
