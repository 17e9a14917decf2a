"""Test WARC archives and fixity audits. All pages and file corruption are synthetic."""

import gzip
import random
import shutil
from datetime import datetime, timezone
from types import SimpleNamespace

import pytest

from hopgauge.llm.fixity import MerkleTrees, audit_replica
from hopgauge.llm.warc import hash_records, write_archives
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.building import table

PAGE_SCHEMA = "url string, html string"
CAPTURED_AT = datetime(2024, 1, 2, 3, 4, 5, tzinfo=timezone.utc)


def build_merkle_trees(spark, archive_dir):
    return MerkleTrees.build(
        hash_records(spark, str(archive_dir)), f"{archive_dir}-trees"
    )


@pytest.fixture(scope="module")
def primary(spark, tmp_path_factory):
    rng = random.Random(1)
    archive_dir = tmp_path_factory.mktemp("fixity") / "primary 100%"
    sizes = [0, 1_500_000, *(rng.randint(1, 9000) for _ in range(500))]
    pages = [
        (f"http://example.com/{i}", rng.randbytes(size).hex())
        for i, size in enumerate(sizes)
    ]
    write_archives(
        table(spark, PAGE_SCHEMA, pages).coalesce(1),
        str(archive_dir),
        CAPTURED_AT,
        2_000_000,
    )
    trees = build_merkle_trees(spark, archive_dir)
    locations = collect_sorted_rows(
        trees.levels[0].select("archive", "offset", "length")
    )
    return SimpleNamespace(folder=archive_dir, trees=trees, places=locations)


def test_records_are_contiguous_and_decompress_independently(primary):
    end_offsets = {}
    for i, (archive, offset, length) in enumerate(primary.places):
        assert offset == end_offsets.get(archive, 0)
        end_offsets[archive] = offset + length
        with open(primary.folder / archive, "rb") as file:
            file.seek(offset)
            assert f"example.com/{i}\r\n".encode() in gzip.decompress(file.read(length))
    assert end_offsets == {
        path.name: path.stat().st_size for path in primary.folder.iterdir()
    }
    assert (len(primary.places), len(end_offsets)) == (502, 4)


def test_audit_flags_exactly_the_corrupted_records(spark, primary, tmp_path):
    archives = sorted({archive for archive, *_ in primary.places})
    target_locations = [
        location for location in primary.places if location[0] == archives[2]
    ]
    replica_dir = shutil.copytree(
        primary.folder, tmp_path / "copy", ignore=lambda *_: archives[:1]
    )
    content = bytearray((replica_dir / archives[2]).read_bytes())
    for position in (
        target_locations[3][1] + 40,
        target_locations[4][1] + 40,
        target_locations[90][1],
        target_locations[150][1] + 9,
    ):
        content[position] ^= 1
    (replica_dir / archives[2]).write_bytes(content[: target_locations[-2][1] + 5])
    original_size = (replica_dir / archives[3]).stat().st_size
    with open(replica_dir / archives[3], "ab") as file:
        file.write(b"trailing")

    trusted_trees = MerkleTrees.load(spark, f"{primary.folder}-trees")
    findings_df = audit_replica(
        trusted_trees, build_merkle_trees(spark, replica_dir)
    ).select("archive", "offset", "finding")
    assert collect_sorted_rows(findings_df) == sort_rows(
        [
            *(
                (*location[:2], "missing")
                for location in [*primary.places[:2], target_locations[-1]]
            ),
            (archives[1], 0, "intact"),
            *((*target_locations[i][:2], "altered") for i in (3, 4, 90, 150, -2)),
            (archives[3], original_size, "unexpected"),
        ]
    )


def test_audit_skips_subtrees_with_matching_hashes(primary):
    leaves_df, *upper_levels = primary.trees.levels
    trees_without_leaves = MerkleTrees((leaves_df.limit(0), *upper_levels))
    assert (
        collect_sorted_rows(
            audit_replica(primary.trees, trees_without_leaves).select("finding")
        )
        == [("intact",)] * 4
    )


def test_handles_null_and_duplicate_pages_and_uncompressed_archives(spark, tmp_path):
    rows = [
        (None, None),
        ("a\r\nb", "é\r\n\r\nWARC/1.1\r\n"),
        ("c", "same"),
        ("c", "same"),
    ]
    pages_df = (
        table(spark, PAGE_SCHEMA, rows)
        .selectExpr("*", "1 AS record", "1 AS block")
        .coalesce(1)
    )
    ((archive, n_records),) = collect_sorted_rows(
        write_archives(pages_df, str(tmp_path), CAPTURED_AT)
    )
    uncompressed = gzip.decompress((tmp_path / archive).read_bytes())
    assert n_records == uncompressed.count(b"WARC-Date: 2024-01-02T03:04:05Z\r\n") == 4
    (tmp_path / "plain.warc").write_bytes(uncompressed)
    (tmp_path / "torn.warc").write_bytes(
        uncompressed.replace(b"Length: 4", b"Length: 7", 1)
    )

    actual = collect_sorted_rows(
        hash_records(spark, str(tmp_path)).select("archive", "offset", "target_uri")
    )
    uris = ["", "a%0D%0Ab", "c", "c"]
    assert [uri for *_, uri in actual] == [*uris, *uris, *uris[:2], None, "c"]


def test_handles_empty_input(spark, tmp_path):
    assert write_archives(
        table(spark, PAGE_SCHEMA, []), str(tmp_path / "none"), CAPTURED_AT
    ).isEmpty()
    trees = build_merkle_trees(spark, tmp_path / "none")
    assert audit_replica(trees, trees).isEmpty()
