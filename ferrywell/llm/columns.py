"""Taking the columns that an operator does not read past it, whatever their names."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

READ = ("doc_id", "text", "lang", "source")


def with_other_columns(docs: DataFrame, operator: Callable[[DataFrame], DataFrame], added: Sequence[str] = ()) -> DataFrame:
    """``operator`` applied to the documents, with all their columns and those it ``added``.

    It sees the columns in ``READ`` and the others as one struct, so none of them can
    clash with a name that it uses itself. A column of the documents that has the name of
    an added one comes out as ``own_<name>``.
    """
    others = [c for c in docs.columns if c not in READ]
    if others:
        packed = docs.select(*[c for c in docs.columns if c in READ], F.struct(*[F.col(f"`{c}`").alias(c) for c in others]).alias("other_columns"))
    else:
        packed = docs
    taken = {a.lower() for a in added}
    name = lambda c: f"own_{c}" if c.lower() in taken else c
    return operator(packed).select(*[F.col(c) if c in READ else F.col("other_columns")[c].alias(name(c)) for c in docs.columns], *added)
