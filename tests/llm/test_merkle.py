import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from wxframe.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root int, _x int"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def tree(leaves, fanout):
    """Root and, per leaf, its siblings level by level: the definition, on one list."""
    proofs, places = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for k, at in enumerate(places):
            first = at - at % fanout
            proofs[k].append(("".join(leaves[first:at]), "".join(leaves[at + 1:first + fanout])))
        leaves = [h(*leaves[i:i + fanout]) for i in range(0, len(leaves), fanout)]
        places = [at // fanout for at in places]
    return leaves[0], proofs


def expected(rows, fanout):
    order = sorted(((r[2] is not None, (r[2] or "").encode()), (r[0] is not None, r[0] or 0), leaf_of(r))
                   for r in rows)
    groups = [[x for x in g] for _, g in groupby(order, key=lambda x: x[0])]
    trees = [tree([x[2] for x in g], fanout) for g in groups]
    root, upper = tree([t[0] for t in trees], fanout)
    return sorted((x[1][1] if x[1][0] else -1, x[2], subroot, root, str(proof + above))
                  for g, (subroot, proofs), above in zip(groups, trees, upper)
                  for x, proof in zip(g, proofs))


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_equals_the_definition(spark, fanout):
    rows = [(i, "s", "en", i * 7, f"text {i}", 1, 1) for i in range(37)]
    rows += [(i, None, "", None, "é" * i, 1, 1) for i in range(5)]
    rows += [(9, "a", "é", 1, None, 1, 1), (None, None, None, None, None, 1, 1)]
    rows += [(50, "s", "de", 3, "copy", 1, 1)] * 6 + [(50, "s", "de", 3, "other", 1, 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    leaves = merkle.document_leaves(docs).withColumns({"root": F.lit(1), "_x": F.lit(2)})
    out = merkle.build_manifest(leaves, fanout=fanout)
    assert out.columns == ["doc_id", "lang", "leaf", "_x", "subroot", "root", "proof"]
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.leaf, r.subroot, r.root,
                  str([tuple(s) for s in r.proof])) for r in out.collect())
    assert got == expected(rows, fanout)
    folded = out.select((merkle.fold_proof(F.col("leaf"), F.col("proof")) == F.col("root")).alias("ok"),
                        (merkle.fold_proof(F.sha2("leaf", 256), F.col("proof")) == F.col("root"))
                        .alias("forged"))
    assert all(r.ok and not r.forged for r in folded.collect())


def test_smallest_tables(spark):
    docs = spark.createDataFrame([(1, "s", "en", 4, "text", 0, 0)], SCHEMA)
    (row,) = merkle.build_manifest(merkle.document_leaves(docs)).collect()
    assert row.leaf == row.subroot == row.root and row.proof == []
    assert merkle.build_manifest(merkle.document_leaves(docs.where("false"))).count() == 0
    with pytest.raises(ValueError):
        merkle.build_manifest(merkle.document_leaves(docs), fanout=1)
