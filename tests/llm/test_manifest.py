"""The hash tree equals one built level by level in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest

from bizlens.llm import manifest


def plain(parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return plain("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def plain_tree(nodes):
    """Top node and, per leaf, the siblings up to it."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, p in enumerate(at):
            if p ^ 1 < len(nodes):
                paths[k].append(nodes[p ^ 1])
        at = [p // 2 for p in at]
        nodes = [plain(nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], paths


def expected(rows):
    """``doc_id -> (leaf, subroot, root, siblings)`` of (doc_id, source, lang, n_chars, text) rows."""
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: r[0])
        trees[lang] = own, *plain_tree([plain_leaf(r) for r in own])
    root, upper = plain_tree([trees[x][1] for x in langs])
    return {r[0]: (plain_leaf(r), top, root, path + above) for (own, top, paths), above in zip(trees.values(), upper) for r, path in zip(own, paths)}


def made_up(n):
    text = lambda k: None if k % 11 == 0 else "" if k % 13 == 0 else f"text {k} é" * (1 + k % 3)
    lang = lambda k: ["en", "en", "en", "de", None, "Ж"][k % 6] if k != 7 else "alone"
    return [(k * 3, None if k % 5 == 0 else "web", lang(k), None if k % 17 == 0 else k, text(k)) for k in range(n)]


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.mark.parametrize("n,levels", [(1, 10), (60, 2), (300, 10)])
def test_equals_a_plain_tree(spark, n, levels):
    rows = made_up(n)
    docs = spark.createDataFrame([(*r, r[3] + 1 if r[0] % 4 == 0 and r[3] is not None else r[3], "x") for r in rows], SCHEMA + ", seen long, node string")
    got = {r.doc_id: r for r in manifest.dataset_manifest(docs, received={"n_chars": "seen"}, block_levels=levels).collect()}
    want = expected(rows)
    assert got.keys() == want.keys()
    for row in rows:
        r, (leaf, top, root, siblings) = got[row[0]], want[row[0]]
        assert (r.leaf, r.subroot, r.root) == (leaf, top, root)
        assert r.proof.translate(str.maketrans("", "", "<>.")) == "".join(siblings)
        changed = row[0] % 4 == 0 and row[3] is not None
        offered = plain_leaf((*row[:3], row[3] + 1, row[4])) if changed else leaf
        assert r.folded_root == manifest.root_from_proof(offered, r.proof)
        assert r.verified == (r.folded_root == root) == (not changed)


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(None, None, None, None, None)] * 2 + [(5, "a", "en", 1, "x")] * 3
    found = manifest.dataset_manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 5 and all(r.verified for r in found) and len({r.root for r in found}) == 1
    assert manifest.dataset_manifest(spark.createDataFrame([], SCHEMA)).collect() == []
