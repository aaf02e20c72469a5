"""Tests for reading bundles in parallel splits. All archives are synthetic; some are deliberately corrupt or ambiguous."""

import bz2
import hashlib
import io
import random
import re
from collections import Counter

import pytest

from citeloom.plans import store as jobs
from citeloom.sources import store
from citeloom.sources.stretches import ArchiveSplit
from tests.support import builders as b
from tests.support.sessions import assert_same_rows, create_no_broadcast_session


def compress_multistream(data: bytes, bytes_per_stream: int) -> bytes:
    return b"".join(
        bz2.compress(data[start : start + bytes_per_stream])
        for start in range(0, len(data), bytes_per_stream)
    )


def members(seed: int) -> list[tuple[str, bytes]]:
    rng = random.Random(seed)
    paths = [f"0704/{'long' * rng.choice([0, 40])}{number}.pdf" for number in range(40)]
    return [(path, rng.randbytes(rng.choice([0, 90, 9000]))) for path in paths]


@pytest.mark.parametrize("stream_bytes", [333, 512, 5_000, 10**6])
@pytest.mark.parametrize("stretch_bytes", [700, 20_000])
def test_splits_are_contiguous_and_read_each_member_once_for_any_stream_size(
    stream_bytes, stretch_bytes
):
    archive = compress_multistream(
        b.build_tar(("0704/", None), *members(1)), stream_bytes
    )
    splits = [
        ArchiveSplit(io.BytesIO(archive), offset, offset + stretch_bytes)
        for offset in range(0, len(archive), stretch_bytes)
    ]
    members_by_split = [
        list(split.members(lambda content: content.read())) for split in splits
    ]
    assert [
        member for split_members in members_by_split for member in split_members
    ] == members(1)
    assert Counter(split.entry for split in splits) == Counter(
        split.exit for split in splits
    )
    assert max(map(len, members_by_split)) <= 15 or stream_bytes > len(archive)


def test_split_reads_match_sequential_reads_for_ambiguous_and_corrupt_bundles(
    spark, tmp_path
):
    nested_members = [
        *members(2)[:5],
        ("0704/inner.tar", b.build_tar(*members(3))),
        *members(2)[5:],
    ]
    members_by_bundle = {
        "plain.tbz": [*members(4), (members(4)[0][0], b"again")],
        "nested.tbz": nested_members,
    }
    valid_bundles = {
        name: compress_multistream(b.build_tar(*files), 3_000)
        for name, files in members_by_bundle.items()
    }
    intact_bundle = valid_bundles["plain.tbz"]
    corrupt_bundles = {
        "altered.tbz": intact_bundle[:50_000]
        + bytes([intact_bundle[50_000] ^ 1])
        + intact_bundle[50_001:],
        "trailing.tbz": intact_bundle + b"x",
        "cut.tbz": compress_multistream(
            b.build_tar(*members(4), ("0704/last.pdf", bytes(50_000)))[:-30_000], 3_000
        ),
    }
    session = spark.newSession()
    session.conf.set(store.BYTES_PER_SPLIT, "10000")
    files_df, unreadable_df = store.read_store(
        session, b.write_files(tmp_path, valid_bundles | corrupt_bundles)
    )
    expected = [
        (name, path, len(content), hashlib.sha256(content).hexdigest())
        for name in members_by_bundle
        for path, content in dict(members_by_bundle[name]).items()
    ]
    assert_same_rows(files_df, expected)
    assert_same_rows(unreadable_df.select("object_path"), zip(corrupt_bundles))


def test_pdf_bytes_are_shuffled_once_and_never_materialized(
    spark, tmp_path, monkeypatch
):
    materialized_dfs = []
    original_materialize = store.materialize_counting

    def materialize_spy(df, *condition):
        materialized_dfs.append(df)
        return original_materialize(df, *condition)

    monkeypatch.setattr(store, "materialize_counting", materialize_spy)
    session = create_no_broadcast_session(spark)
    store.read_store(
        session,
        b.write_files(tmp_path, {"pdfs/a.pdf": b.pdf([b""])}),
        jobs._with_pdf_text,
    )
    (files_df,) = (df for df in materialized_dfs if df.sparkSession is session)
    plan_after_read = re.split(
        "MapInArrow run", files_df._jdf.queryExecution().executedPlan().toString()
    )[0]
    assert plan_after_read.count("Exchange") == 1 and "content" not in files_df.columns
