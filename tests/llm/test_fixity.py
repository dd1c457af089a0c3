"""Test that the fixity audit reports exactly the injected faults. All test data is synthetic."""

from __future__ import annotations

import gzip
import hashlib
from datetime import datetime, timezone
from itertools import accumulate

import pytest

from shelfcast.llm import fixity, warc
from tests.building import make_df, collect_sorted_tuples
from tests.llm.corpora import prose, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2024, 1, 1, tzinfo=timezone.utc)


def make_warc_record(body: str) -> bytes:
    digest = hashlib.sha256(body.encode()).hexdigest()
    header = (
        f"WARC/1.0\r\nWARC-Block-Digest: sha256:{digest}\r\nContent-Length: {len(body)}"
    )
    return f"{header}\r\n\r\n{body}\r\n\r\n".encode()


RECORDS = [make_warc_record(prose(seed, 20)) for seed in range(60)]
OFFSETS = list(accumulate(map(len, RECORDS), initial=0))


def write_replicas(
    base_dir, contents: dict[str, dict[str, list[bytes]]]
) -> dict[str, str]:
    for replica, files in contents.items():
        (base_dir / f"site {replica}").mkdir()
        for name, records in files.items():
            path = base_dir / f"site {replica}" / name
            path.parent.mkdir(exist_ok=True)
            path.write_bytes(b"".join(records))
    return {replica: str(base_dir / f"site {replica}") for replica in contents}


def replace_records(replacements: dict[int, bytes]) -> list[bytes]:
    return [replacements.get(i, record) for i, record in enumerate(RECORDS)]


def test_audit_reports_replica_and_offset_for_each_fault_type(spark, tmp_path):
    corrupt = RECORDS[7][:-9] + b"#" + RECORDS[7][-8:]
    altered = make_warc_record(prose(30, 20).upper())
    conflicting = make_warc_record(prose(30, 20).title())
    files = {"sub/é ok.warc": RECORDS, "x.warc": RECORDS, "y.warc": RECORDS}
    replicas = write_replicas(
        tmp_path,
        {
            "a": files
            | {"x.warc": replace_records({7: corrupt}), "only.warc": RECORDS[:1]},
            "b": files
            | {
                "x.warc": replace_records({30: altered}),
                "y.warc": replace_records({30: altered}),
            },
            "c": files
            | {"x.warc": RECORDS[:-1], "y.warc": replace_records({30: conflicting})},
        },
    )
    audit = fixity.audit_replicas(spark, replicas, range_bytes=1_000, fanout=4)
    assert collect_sorted_tuples(
        audit.faults, "archive", "replica", "offset", "fault"
    ) == [
        ("only.warc", "a", 0, "unexpected"),
        ("x.warc", "a", OFFSETS[7], "corrupt"),
        ("x.warc", "b", OFFSETS[30], "altered"),
        ("x.warc", "c", OFFSETS[59], "missing"),
        *[("y.warc", replica, OFFSETS[30], "disputed") for replica in "abc"],
    ]
    roots = collect_sorted_tuples(audit.roots, "archive", "n_records", "roots_agree")
    assert roots[:6] == [
        *[("only.warc", n, False) for n in (0, 0, 1)],
        *[("sub/é ok.warc", 60, True)] * 3,
    ]


def test_merkle_traversal_visits_only_mismatched_subtrees(spark):
    leaves = [
        (r, "f", n, bytes([n, r == "b" and n == 37])) for r in "ab" for n in range(64)
    ]
    records_df = make_df(
        spark, leaves, "replica string, archive string, offset long, digest binary"
    )
    forest = fixity.build_forest(records_df, range_bytes=4, fanout=4)
    assert [level.count() for level in forest.levels] == [128, 32, 8, 2]

    # A leaf mismatch is never visited unless its ancestors' hashes also differ.
    tampered_levels = [
        forest.levels[0].filter("replica = 'a' OR offset != 3"),
        *forest.levels[1:],
    ]
    mismatched_df = fixity.find_mismatched_records(
        fixity.MerkleForest(tampered_levels, forest.widths), n_replicas=2
    )
    assert collect_sorted_tuples(mismatched_df, "replica", "offset") == [
        ("a", 37),
        ("b", 37),
    ]


def test_scanned_records_are_independent_of_file_splits(spark, tmp_path):
    uncompressed = [
        b"junk",
        *RECORDS[:20],
        make_warc_record("x" * 5_000_000),
        RECORDS[20],
    ]
    files = {
        "a.warc": uncompressed,
        "b.warc.gz": list(map(gzip.compress, RECORDS)),
        "empty.warc": [],
    }
    replicas = write_replicas(tmp_path, {"a": files})
    expected = [
        (name, offset, len(raw_record), hashlib.sha256(raw_record).digest())
        for name, records in files.items()
        for offset, raw_record in zip(accumulate(map(len, records), initial=0), records)
    ]
    hashed_df = warc.hash_records(spark, replicas, split_bytes=700_001)
    assert (
        collect_sorted_tuples(hashed_df, "archive", "offset", "length", "digest")
        == expected
    )
    path = f"{replicas['a']}/b.warc.gz"
    scanned = [
        record
        for start in range(0, 20_000, 97)
        for record in warc._scan_records(path, start, start + 97)
    ]
    assert scanned == [record[1:] for record in expected if record[0] == "b.warc.gz"]


def test_archives_contain_each_page_exactly_once(spark, tmp_path):
    pages = [(n, f"https://example.org/{n}", prose(n, 300)) for n in range(20)]
    pages += [
        (None, None, None),
        (1, "https://example.org/a\r\nb", "é\r\n\r\nWARC/1.0\r\n"),
        pages[0],
    ]
    pages_df = with_conflicting_columns(make_df(spark, pages, PAGE_SCHEMA).coalesce(2))
    archives_df = warc.write_archives(
        pages_df, str(tmp_path), CAPTURED_AT, max_bytes=3_000
    )
    assert (
        sum(n for (n,) in collect_sorted_tuples(archives_df, "n_records")) == len(pages)
        and archives_df.count() > 2
    )

    bodies = []
    for row in warc.hash_records(spark, {"only": str(tmp_path)}).collect():
        raw_record = (tmp_path / row.archive).read_bytes()[
            row.offset : row.offset + row.length
        ]
        bodies.append(warc.parse_record(raw_record)[1].decode())
        for corrupt in (
            raw_record[:-1],
            raw_record + b"x",
            raw_record[:40] + b"\xff\x00" + raw_record[42:],
        ):
            with pytest.raises(ValueError):
                warc.parse_record(corrupt)
    assert sorted(bodies) == sorted(html or "" for *_, html in pages)


def test_empty_input_produces_empty_audit(spark, tmp_path):
    replicas = write_replicas(tmp_path, {"a": {}, "b": {}})
    assert warc.write_archives(
        make_df(spark, [], PAGE_SCHEMA), replicas["a"], CAPTURED_AT
    ).isEmpty()
    assert [df.count() for df in fixity.audit_replicas(spark, replicas)] == [0, 0]
