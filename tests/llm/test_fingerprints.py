"""Near fingerprints by block tables, against a comparison of all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from wattscope.llm.fingerprints import near_documents


def made_up_prints(rng):
    """Fingerprints with neighbours at every distance up to 20, copies, repeated ids and odd rows."""
    rows = []
    for centre in (rng.getrandbits(256) for _ in range(12)):
        for distance in [0, 0, *range(21)]:
            flipped = sum(1 << b for b in rng.sample(range(256), distance))
            rows.append((len(rows), f"{centre ^ flipped:064x}"))
    rows += [(len(rows) + i, f"{rng.getrandbits(256):064x}") for i in range(200)]
    return rows + [(5000, None), (5001, "0" * 64), (5002, "0" * 64), (None, rows[3][1]), rows[4], rows[4]]


@pytest.mark.parametrize("radius", [0, 3, 11, 15])
def test_all_pairs_within_the_radius(spark, radius):
    rows = made_up_prints(random.Random(radius))
    prints = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, fingerprint string, first string")
    out = near_documents(prints, F.col("doc_id") % 3 == 0, radius).collect()
    assert sorted(r.doc_id for r in out) == sorted(i for i, _ in rows if i is not None and i % 3 == 0)
    worded = [(i, int(p, 16)) for i, p in rows if p and int(p, 16)]
    for r in out:
        assert r.first == "kept"
        if not r.fingerprint or not int(r.fingerprint, 16):
            assert (r.near_docs, r.nearest_doc) == (0, None)
            continue
        near = [((int(r.fingerprint, 16) ^ p).bit_count(), i) for i, p in worded]
        near = [(d, i) for d, i in near if d <= radius]
        assert r.near_docs == len(near) - 1
        near.remove((0, r.doc_id))
        if near:
            closest = {r.doc_id if i is None else i for d, i in near if d == min(near, key=lambda x: x[0])[0]}
            assert r.nearest_doc in closest
        else:
            assert r.nearest_doc is None


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, fingerprint string")
    assert near_documents(none, F.lit(True)).count() == 0
