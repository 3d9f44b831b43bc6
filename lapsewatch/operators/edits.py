"""Similarity self-join on edit distance 1 that avoids an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.session import task_count


def find_one_edit_pairs(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return row pairs, as structs ``first`` and ``second``, whose distinct texts are 1 edit apart.

    Two texts differ by a substitution if deleting the same position from both makes them equal, and
    by an insertion if deleting a position from one gives the other (Bocek et al., "Fast similarity
    search in large dictionaries", 2007). Only hashes of these deletions are shuffled. Barring hash
    collisions, which the last step filters out, every match is a true pair, however similar the
    texts. ``df`` is read several times, so it should be materialized.
    """
    deletions = (
        df.selectExpr(f"{id_col} AS id", f"{text_col} AS text")
        .repartition(task_count(df.sparkSession), "id")
        .selectExpr("*", "explode(sequence(1, length(text))) AS gap")
        .selectExpr(
            "id", "gap", "xxhash64(overlay(text PLACING '' FROM gap FOR 1)) AS rest"
        )
    )
    # A full text matches a deletion at any position; two deletions must share the same position.
    full_text_hashes = df.selectExpr(
        f"{id_col} AS id", f"xxhash64({text_col}) AS signature"
    )
    index_entries = deletions.selectExpr(
        "id", "xxhash64(rest, gap) AS signature"
    ).union(full_text_hashes)
    probes = deletions.selectExpr(
        "id AS other_id", "explode(array(rest, xxhash64(rest, gap))) AS signature"
    )
    # Force a sort-merge join: Spark estimates exploded rows at their source's size, so it could
    # broadcast far more data than it expects.
    candidates = (
        index_entries.hint("shuffle_merge")
        .join(probes, "signature")
        .filter("id <> other_id")
        .selectExpr("least(id, other_id) AS a_id", "greatest(id, other_id) AS b_id")
        .distinct()
    )
    for side in "ab":
        side_df = df.selectExpr(f"{id_col} AS {side}_id", f"struct(*) AS {side}")
        candidates = candidates.join(side_df, f"{side}_id")
    is_ordered = f"a.{text_col} < b.{text_col}"
    return candidates.filter(
        F.levenshtein(f"a.{text_col}", f"b.{text_col}", 1) == 1
    ).selectExpr(
        f"IF({is_ordered}, a, b) AS first", f"IF({is_ordered}, b, a) AS second"
    )
