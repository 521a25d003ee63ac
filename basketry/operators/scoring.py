"""The best items of each user by the product of their factors, over all items."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A task holds the factors of this many users and items.
USERS_PER_BLOCK = 32_768
ITEMS_PER_BLOCK = 262_144
# Scores formed at once: those of some users for some items.
_USERS, _ITEMS = 256, 8192

_BEST = "user_code int, item_code int, score float"


def _matrix(factors: pa.ChunkedArray) -> np.ndarray:
    return factors.combine_chunks().flatten().to_numpy().reshape(len(factors), -1)


def _best_of_block(users: pa.Table, items: pa.Table, top_n: int) -> pa.Table:
    """The ``top_n`` best items of this block that each user doesn't hold."""
    found = []
    if users.num_rows and items.num_rows:
        factors = _matrix(items["features"])
        # Long factors tend to score high, so most later items fall below the best ones at once.
        order = np.argsort(-np.linalg.norm(factors, axis=1), kind="stable")
        factors, codes = factors[order], items["item_code"].to_numpy()[order]
        by_code = np.argsort(codes)
        for start in range(0, users.num_rows, _USERS):
            part = users.slice(start, _USERS)
            own, held = _matrix(part["features"]), part["held"].combine_chunks()
            holder = np.repeat(np.arange(len(own)), held.value_lengths().to_numpy())
            held = held.flatten().to_numpy()
            at = by_code[np.minimum(np.searchsorted(codes, held, sorter=by_code), len(codes) - 1)]
            holder, at = holder[codes[at] == held], at[codes[at] == held]
            row, item, score = np.empty(0, np.int64), np.empty(0, codes.dtype), np.empty(0, np.float32)
            lowest = np.full(len(own), -np.inf, np.float32)
            first, width = 0, _USERS
            while first < len(codes):
                scores = own @ factors[first : first + width].T
                inside = (at >= first) & (at < first + width)
                scores[holder[inside], at[inside] - first] = np.nan
                r, c = np.nonzero(scores >= lowest[:, None])
                row, item, score = np.append(row, r), np.append(item, codes[first + c]), np.append(score, scores[r, c])
                ranked = np.lexsort((item, -score, row))
                row, item, score = row[ranked], item[ranked], score[ranked]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                last = place == top_n - 1
                lowest[row[last]] = score[last]
                row, item, score = row[place < top_n], item[place < top_n], score[place < top_n]
                first, width = first + width, min(2 * width, _ITEMS)
            found.append(pa.table({"user_code": part["user_code"].to_numpy()[row], "item_code": item, "score": score}))
    empty = pa.schema([("user_code", pa.int32()), ("item_code", pa.int32()), ("score", pa.float32())]).empty_table()
    return pa.concat_tables([empty, *found])


def best_items(users: DataFrame, items: DataFrame, top_n: int) -> DataFrame:
    """The ``top_n`` items with the highest scores that each user doesn't hold yet; ties by item_code.

    ``users`` has user_code, features and ``held`` (codes of items), ``items`` item_code and features.  Every
    block of users meets every block of items, and a task returns no more than the best items of a block.
    Returns user_code, item_code, score and rank.
    """
    last_user, last_item = users.agg(F.max("user_code")).first()[0] or 0, items.agg(F.max("item_code")).first()[0] or 0
    i, j = F.floor(F.col("user_code") / USERS_PER_BLOCK).alias("i"), F.floor(F.col("item_code") / ITEMS_PER_BLOCK).alias("j")
    left = users.select("user_code", "features", "held", i, F.explode(F.expr(f"sequence(0L, {last_item // ITEMS_PER_BLOCK}L)")).alias("j"))
    right = items.select("item_code", "features", F.explode(F.expr(f"sequence(0L, {last_user // USERS_PER_BLOCK}L)")).alias("i"), j)

    def best(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        return _best_of_block(ours, theirs, top_n)

    found = left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInArrow(best, _BEST)
    order = Window.partitionBy("user_code").orderBy(F.col("score").desc(), "item_code")
    return found.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top_n)
