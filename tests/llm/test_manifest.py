"""The data set manifest against a tree built by hand over small invented rows."""

from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import pytest

from roadwx.llm.manifest import audit, document_manifest, row_digest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, parent string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS])


def climb(leaves, at):
    """Root over leaves, and the levels' (left, right) siblings of the leaf at one place."""
    path = []
    while len(leaves) > 1:
        run = leaves[at // 2 * 2:at // 2 * 2 + 2]
        path.append(("".join(run[:at % 2]), "".join(run[at % 2 + 1:])))
        leaves = [digest(*leaves[i:i + 2]) for i in range(0, len(leaves), 2)]
        at //= 2
    return leaves[0], path


def expected(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["lang"]].append(row)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: sorted(groups[lang], key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0, leaf_of(row))) for lang in order}
    subroots = [climb([leaf_of(row) for row in trees[lang]], 0)[0] for lang in order]
    found = []
    for at, lang in enumerate(order):
        leaves = [leaf_of(row) for row in trees[lang]]
        for place, row in enumerate(trees[lang]):
            subroot, path = climb(leaves, place)
            root, upper = climb(subroots, at)
            changed = row["doc_id"] is not None and crc32(str(row["doc_id"]).encode()) % 7 == 0 and row["n_chars"] is not None
            folded = leaf_of(row | {"n_chars": row["n_chars"] + 1}) if changed else leaves[place]
            for left, right in path + upper:
                folded = digest(left, folded, right)
            proof = digest(*[part for pair in path + upper for part in pair])
            found.append((row["doc_id"], leaves[place], subroot, root, proof, folded, folded == root))
    return found


def made_up_rows():
    names = ["doc_id", "text", "lang", "source", "n_chars", "tree", "parent"]
    rows = [(i * 5, f"text é {i}", ["en", "de", "Ünd", None, ""][i % 5 if i % 3 else 0], None if i % 11 == 0 else f"s{i % 4}",
             None if i % 13 == 0 else i, "t", "p") for i in range(300)]
    rows += [(7, None, "one", "s", 4, "t", "p"), (35, "", "zz", "s", 0, None, None), (None, "no id", "en", None, 5, "t", "p")]
    rows += rows[10:13] + [(50, "another text under a known id", "en", "s", 3, "t", "p")]
    return [dict(zip(names, row)) for row in rows]


def answers(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("count", [0, 1, 2, 3, 307])
def test_documents(spark, tmp_dir, count):
    rows = made_up_rows()[:count]
    spark.createDataFrame([tuple(row.values()) for row in rows], SCHEMA).write.parquet(f"{tmp_dir}/documents.parquet")
    assert answers(document_manifest(spark, tmp_dir)) == sorted(expected(rows), key=str)


@pytest.mark.parametrize("levels", [1, 3])
def test_more_stored_stages_give_the_same_tree(spark, levels):
    rows = made_up_rows()
    df = spark.createDataFrame([tuple(row.values()) for row in rows], SCHEMA)
    leaf = row_digest(*[df[c] for c in COLUMNS])
    got = audit(df.select(df.doc_id.alias("id"), df.lang.alias("group"), leaf.alias("digest"), leaf.alias("present")), levels)
    got = [(r.id, r.leaf.hex(), r.subroot.hex(), r.root.hex(), digest(r.proof.hex()), r.folded == r.root) for r in got.collect()]
    assert sorted(got, key=str) == sorted([(*row[:5], True) for row in expected(rows)], key=str)
