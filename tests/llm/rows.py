"""Small tables of odd documents for the operators' tests. All texts are made up."""

from __future__ import annotations

import os

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that operators use for results or inside; documents may bring such columns.
CLASHING = ("size", "kept", "n", "gram", "middle", "root", "b", "value", "copies", "key")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts, clashing=False, **columns):
    """One document for each text, with ids from 1 and optional other columns."""
    rows = [(i, text, columns.get("lang", "en"), f"s{i % 3}", len(text or ""))
            for i, text in enumerate(texts, start=1)]
    docs = spark.createDataFrame(rows, COLUMNS)
    if clashing:
        docs = docs.selectExpr("*", *(f"'mine' as `{name}`" for name in CLASHING))
    return docs


def odd_documents(spark):
    """Null, empty, blank, very long and repeated texts, nulls in every column, clashing columns."""
    plain = "the small boat left the quiet harbour before dawn and came back with the evening tide"
    docs = documents(spark, [None, "", " \n\t ", plain, plain, "é" * 300_000, "word " * 60_000,
                             "a\x0bb   c"], clashing=True)
    repeated = docs.where("doc_id = 4")
    nothing = docs.where("doc_id = 5").selectExpr(
        *(f"cast(null as {kind}) as `{name}`" for name, kind in docs.dtypes))
    return docs.unionByName(repeated).unionByName(nothing)
