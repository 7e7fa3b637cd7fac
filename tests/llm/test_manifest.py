"""The manifest against a plain Merkle tree, on small documents made up for the test."""

import hashlib
import zlib

import pytest

from fleetcast.llm import queries
from fleetcast.llm.manifest import merkle_manifest

FIELDS = "doc_id long, text string, lang string, source string, n_chars long"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    values = [row[0], row[3], row[2], row[4], row[1]]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root and each leaf's (left, right) siblings."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(place):
            run, k = nodes[at // 8 * 8:at // 8 * 8 + 8], at % 8
            paths[i].append(("".join(run[:k]), "".join(run[k + 1:])))
            place[i] = at // 8
        nodes = [sha("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0], leaf(r)))
        trees[lang] = own, *tree([leaf(r) for r in own])
    root, tops = tree([trees[lang][1] for lang in langs])
    found = []
    for lang, top in zip(langs, tops):
        own, subroot, paths = trees[lang]
        for row, path in zip(own, paths):
            path = path + top
            changed = row[1] and zlib.crc32(str(row[0]).encode()) % 3 == 0
            text = "".join(c.lower() if c.isascii() else c for c in row[1]) if changed else row[1]
            node = leaf((row[0], text, *row[2:]))
            for left, right in path:
                node = sha(left + node + right)
            found.append((row[0], leaf(row), subroot, root, sha("".join(a + b for a, b in path)), node, node == root))
    return sorted(found)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, "de": 9}, {"en": 1200, None: 65, "ö": 1, "de": 512, "z": 513}])
def test_proofs_equal_those_of_a_plain_tree(spark, tmp_path, sizes):
    rows, n = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            n += 1
            rows.append((n * 7 % 5000, [f"Text {n}", "ÄB c", "lower", None, ""][n % 5], lang, [None, "web"][n % 2], n))
    rows.append((3, "X" * 300_000, "en", "web", 1))
    spark.createDataFrame(rows, FIELDS).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.dataset_manifest(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_repeated_rows_clashing_names_and_no_rows(spark):
    frame = spark.createDataFrame([(1, sha("a"), "k", "p")] * 3 + [(None, sha("b"), None, "q")], "rank long, digest string, tree string, path string")
    found = merkle_manifest(frame, "tree", ["rank"], "digest", ["rank"]).collect()
    assert len(found) == 4 and len({r["root"] for r in found}) == 1 and len({r["subroot"] for r in found}) == 2
    assert merkle_manifest(frame.limit(0), "tree", ["rank"], "digest", ["rank"]).count() == 0
