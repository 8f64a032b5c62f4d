"""Test that corrupt messages and archives do not fail a job. All input is synthetic and deliberately corrupted."""

import json
import random
import zipfile
from io import BytesIO

from tests.rows import make_df
from tramline.operators.telemetry import parse_messages
from tramline.sources.archives import list_members

VALUES = [
    None,
    True,
    0,
    -7,
    2**31,
    2**63,
    1.5,
    7.0,
    "",
    "7",
    "NaN",
    'é\\"',
    [],
    [1, {"lat": 2}],
    {},
    {"lon": [3]},
]


def generate_mutations(content: bytes, count: int) -> list[bytes]:
    rng, mutations = random.Random(9), []
    for _ in range(count):
        mutated = bytearray(content)
        for _ in range(rng.randint(1, 4)):
            mutated[rng.randrange(len(mutated))] = rng.choice(
                [0, 255, rng.randrange(256), *b'"\\{}[],:']
            )
        mutations.append(bytes(mutated))
    return mutations


def matches_data_type(value, data_type: str) -> bool:
    bits = {"int": 31, "bigint": 63}.get(data_type)
    return (
        type(value) is int and -(2**bits) <= value < 2**bits
        if bits
        else type(value) in (int, float)
    )


def test_corrupt_archives_do_not_raise(spark):
    valid_zip = BytesIO()
    with zipfile.ZipFile(valid_zip, "w") as archive:
        for compression in (
            zipfile.ZIP_STORED,
            zipfile.ZIP_DEFLATED,
            zipfile.ZIP_BZIP2,
            zipfile.ZIP_LZMA,
        ):
            archive.writestr(
                zipfile.ZipInfo(f"arrêts{compression}.txt"),
                "stop_id\n1\n" * 5,
                compression,
            )
    rows = [
        {"archive_id": i, "content": content}
        for i, content in enumerate(generate_mutations(valid_zip.getvalue(), 5000))
    ]
    members = (
        list_members(make_df(spark, "feed_archives", rows))
        .select("archive_id", "readable")
        .distinct()
        .collect()
    )
    assert len(members) == len(rows) and {row.readable for row in members} == {
        True,
        False,
    }
