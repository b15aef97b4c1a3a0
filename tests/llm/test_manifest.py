"""The manifest against a plain construction of the same trees."""

import hashlib

import pytest
from pyspark.sql import functions as F

from quarry.llm.manifest import check_copies, fold, leaf_digest, sign_documents

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row):
    parts = []
    for name in FIELDS:
        value = row[name]
        parts.append("-" if value is None else f"{len(str(value).encode())}:{value}")
    return sha("".join(parts))


def plain_tree(nodes):
    """Root, and for every leaf the digests before and after it on each level."""
    paths, under = [[] for _ in nodes], [[at] for at in range(len(nodes))]
    while len(nodes) > 1:
        parents, groups = [], []
        for start in range(0, len(nodes), 3):
            run = nodes[start : start + 3]
            for slot, members in enumerate(under[start : start + 3]):
                for leaf in members:
                    paths[leaf].append(("".join(run[:slot]), "".join(run[slot + 1 :])))
            parents.append(sha("".join(run)))
            groups.append(sum(under[start : start + 3], []))
        nodes, under = parents, groups
    return nodes[0], paths


def plain_manifest(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row["source"], []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees, signed = [], []
    for source in order:
        key = lambda row: (row["doc_id"] is not None, row["doc_id"] or 0, plain_leaf(row))
        members = sorted(sources[source], key=key)
        trees.append((members, *plain_tree([plain_leaf(row) for row in members])))
    root, upper = plain_tree([subroot for _, subroot, _ in trees])
    for (members, subroot, paths), above in zip(trees, upper):
        for row, path in zip(members, paths):
            proof = sha("".join(before + after for before, after in path + above))
            signed.append((row["doc_id"], plain_leaf(row), subroot, root, proof))
    return signed


def signed_rows(docs):
    checked = check_copies(docs, "text").collect()
    assert all(row.verified and row.folded_root == row.root for row in checked)
    return [tuple(row)[:5] for row in checked]


def in_order(rows):
    return sorted(rows, key=repr)


def test_equals_plain_trees(documents):
    rows = [row.asDict() for row in documents.select(*FIELDS).collect()]
    assert in_order(signed_rows(documents)) == in_order(plain_manifest(rows))


@pytest.mark.parametrize("size", [1, 2, 3, 4, 9, 10, 28])
def test_every_length_of_the_last_run(spark, size):
    rows = [(i, f"s{i % 2}" if size > 4 else "s", "en", i, f"text {i}") for i in range(size)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    assert in_order(signed_rows(docs)) == in_order(plain_manifest([row.asDict() for row in docs.collect()]))


def test_odd_rows(odd_documents):
    rows = [row.asDict() for row in odd_documents.collect()]
    assert in_order(signed_rows(odd_documents)) == in_order(plain_manifest(rows))


def test_empty_table(documents):
    assert sign_documents(documents.limit(0)).count() == 0


def test_finds_altered_copies(documents):
    copied = F.when(F.col("doc_id") % 3 == 0, F.concat("text", F.lit(" "))).otherwise(F.col("text"))
    checked = check_copies(documents.withColumn("copy", copied), "copy").collect()
    altered = {row.doc_id for row in documents.filter("doc_id % 3 = 0 and text is not null").collect()}
    assert {row.doc_id for row in checked if not row.verified} == altered


def test_a_proof_needs_no_other_document(documents):
    one = sign_documents(documents).filter("doc_id = 17")
    own = documents.filter("doc_id = 17").select(leaf_digest([F.col(name) for name in FIELDS]).alias("own"))
    row = one.crossJoin(own).select(fold(F.col("own"), F.col("path")).alias("folded"), "root").first()
    assert row.folded == row.root
