"""The Merkle manifest against a plain version of it.  All texts are made up for the test."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabflow.llm import hash_tree as ht
from tabflow.llm.jobs import proven_documents

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, tree string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def hashed_levels(row: list[str]) -> list[list[str]]:
    levels = [row]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][k:k + 16]) for k in range(0, len(levels[-1]), 16)])
    return levels


def siblings(levels: list[list[str]], k: int) -> list[str]:
    out = []
    for row in levels[:-1]:
        first = k - k % 16
        out += [d for j, d in enumerate(row[first:first + 16], first) if j != k]
        k //= 16
    return out


def plain_proofs(leaves: dict) -> dict:
    """``{source: [(key, leaf)]}`` to ``{(source, key): (leaf, subroot, root, proof)}``."""
    order = sorted(leaves, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: hashed_levels([leaf for _, leaf in sorted(leaves[s])]) for s in order}
    top = hashed_levels([trees[s][-1][0] for s in order])
    return {(s, key): (leaf, trees[s][-1][0], top[-1][0],
                       digest(*siblings(trees[s], k), *siblings(top, order.index(s))))
            for s in order for k, (key, leaf) in enumerate(sorted(leaves[s]))}


@pytest.mark.parametrize("levels", [1, 2, 3, 4, 5])
def test_every_node_has_a_place_of_its_own(levels):
    places = np.concatenate([ht.address(level, np.arange(16 ** level), levels)
                             for level in range(levels)])
    assert sorted(places) == list(range(ht.tree_size(levels)))
    if levels == 4:  # the subtree of a node two levels above the leaves is stored in one piece
        inside = [ht.address(2, np.array([7]), 4), ht.address(3, np.arange(112, 128), 4)]
        assert np.ptp(np.concatenate(inside)) == 16


@pytest.mark.parametrize("height", [1, 2, 3])
def test_proofs_equal_a_plain_tree(spark, height):
    sizes = {None: 1, "": 2, "a": 17, "é": 300, "z": 16, **{f"s{k}": 1 for k in range(20)}}
    leaves = {s: [(k * 3, digest(str(s), str(k))) for k in range(n)] for s, n in sizes.items()}
    rows = [(s, key, leaf) for s in leaves for key, leaf in leaves[s]]
    frame = spark.createDataFrame(rows, "source string, key long, digest string").repartition(5)
    claim = F.when(F.col("key") == 3, F.sha2("digest", 256)).otherwise(F.col("digest"))
    got = ht.prove(ht.build_manifest(frame, height), claim).collect()
    want = sorted((key, *found) for (_, key), found in plain_proofs(leaves).items())
    assert sorted((r["key"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in got) == want
    assert all(r["verified"] == (r["folded_root"] == r["root"]) == (r["key"] != 3) for r in got)


def test_documents_with_nulls_and_changed_texts(spark, tmp_path):
    rows = [(k, ["Text ß", None, "", "text " * 50_000][k % 4], "en" if k % 3 else None,
             "web" if k % 5 else None, k if k % 7 else None, "own column") for k in range(60)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in proven_documents(spark, str(tmp_path)).collect()}
    leaves: dict = {}
    for k, text, lang, source, n_chars, _ in rows:
        fields = [None if v is None else str(v) for v in (k, source, lang, n_chars, text)]
        leaves.setdefault(source, []).append((k, digest(
            *["-" if v is None else f"{len(v.encode())}:{v}" for v in fields])))
    for (_, k), (leaf, subroot, root, proof) in plain_proofs(leaves).items():
        r = got[k]
        assert (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) == (leaf, subroot, root, proof)
        if not r["verified"]:
            assert k % 4 == 0 and r["folded_root"] != root
    assert 0 < sum(not r["verified"] for r in got.values()) < 15


def test_repeated_rows_and_no_rows(spark, tmp_path):
    frame = spark.createDataFrame([("s", 1, "aa" * 32)] * 3 + [("s", None, "bb" * 32)],
                                  "source string, key long, digest string")
    manifest = ht.build_manifest(frame)
    got = ht.prove(manifest, F.col("digest")).collect()
    assert len(got) == 4 and all(r["verified"] for r in got)
    assert got[0]["root"] == digest("bb" * 32, *["aa" * 32] * 3)
    assert ht.prove(ht.build_manifest(frame.where("key > 5")), F.col("digest")).count() == 0
