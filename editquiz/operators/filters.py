"""Filters over the edit log: bots, page kinds, titles, activity thresholds, the core.

Title patterns are evaluated once per catalog row and turned into a doc set;
edits then meet that set in a single semi or anti join on ``doc_id``, so a
hot page is handled by AQE's skew-join splitting rather than by one task.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# List-like titles, searched in the lowercased title.
LIST_TITLE_PATTERN = r"lists? of |index of |rosters? of |glossary of |discography|line-up"

# Dated or numeric titles, case-sensitive, each an unanchored search.
DATED_TITLE_PATTERNS = (
    r"(^|\?)[0-9]",
    r"(Jan(uary)?|Feb(ruary)?|Mar(ch)?|Apr(il)?|May|June?|July?|Aug(ust)?|Sep(tember)?|Oct(ober)?|Nov(ember)?|Dec(ember)?)\s+[0-9]",
    r"\s(in|before|at the)\s+[0-9]{4}",
    r",\s+[0-9]",
)

CONTENT_NAMESPACES = (0,)
MAX_BOT_LIST_ROWS = 5_000_000


def is_list_title(title: Column) -> Column:
    return F.coalesce(F.lower(title).rlike(LIST_TITLE_PATTERN), F.lit(False))


def is_dated_title(title: Column) -> Column:
    hit = F.lit(False)
    for p in DATED_TITLE_PATTERNS:
        hit = hit | F.coalesce(title.rlike(p), F.lit(False))
    return hit


def _small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only after checking the row count."""
    return F.broadcast(df) if df.count() <= max_rows else df


def remove_bots(edits: DataFrame, bots: DataFrame) -> DataFrame:
    """Drop edits whose user_name equals a listed bot name exactly (case-sensitive)."""
    names = _small(bots.select("user_name").distinct(), MAX_BOT_LIST_ROWS)
    return edits.join(names, "user_name", "left_anti")


def keep_content_pages(edits: DataFrame, catalog: DataFrame,
                       namespaces: Iterable[int] | None = CONTENT_NAMESPACES) -> DataFrame:
    """Keep edits of catalogued pages; with ``namespaces`` only those namespaces."""
    docs = catalog
    if namespaces is not None:
        docs = docs.filter(F.col("namespace").isin(list(namespaces)))
    return edits.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")


def drop_list_titles(edits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Drop edits of docs whose cleaned title is list-like; unlisted docs stay."""
    listy = catalog.filter(is_list_title(F.col("title"))).select("doc_id")
    return edits.join(listy, "doc_id", "left_anti")


def drop_dated_titles(edits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Drop edits of docs whose cleaned title matches a dated pattern; unlisted docs stay."""
    dated = catalog.filter(is_dated_title(F.col("title"))).select("doc_id")
    return edits.join(dated, "doc_id", "left_anti")


def drop_anonymous(edits: DataFrame, anonymous_id: int | None = 0) -> DataFrame:
    """Remove the anonymous user's edits; ``None`` keeps them."""
    if anonymous_id is None:
        return edits
    return edits.filter(F.col("user_id") != F.lit(anonymous_id))


def discard_ids(df: DataFrame, ids: DataFrame, on: str) -> DataFrame:
    return df.join(ids.select(on).distinct(), on, "left_anti")


def keep_ids(df: DataFrame, ids: DataFrame, on: str) -> DataFrame:
    return df.join(ids.select(on).distinct(), on, "left_semi")


def content_doc_set(catalog: DataFrame, namespaces: Iterable[int] | None = CONTENT_NAMESPACES,
                    drop_lists: bool = True, drop_dated: bool = True) -> DataFrame:
    """Docs that pass the catalog checks of ``clean_edits``, as one doc_id column."""
    docs = catalog
    if namespaces is not None:
        docs = docs.filter(F.col("namespace").isin(list(namespaces)))
    if drop_lists:
        docs = docs.filter(~is_list_title(F.col("title")))
    if drop_dated:
        docs = docs.filter(~is_dated_title(F.col("title")))
    return docs.select("doc_id").distinct()


EDIT_COLUMNS = ["rev_id", "doc_id", "rev_ts", "user_id", "user_name"]


def clean_edits(revisions: DataFrame, catalog: DataFrame, bots: DataFrame | None,
                namespaces: Iterable[int] | None = CONTENT_NAMESPACES,
                drop_lists: bool = True, drop_dated: bool = True) -> DataFrame:
    """One-pass cleaning: no listed bots, catalogued content pages, no list-like or dated titles.

    Each filter judges a row on its own, so the catalog checks fold into one
    semi join against the surviving doc set, which is broadcast up to a checked
    size so that the log is not shuffled.  Of ``EDIT_COLUMNS``, the result has
    those that ``revisions`` has.
    """
    columns = [c for c in EDIT_COLUMNS if c in revisions.columns]
    edits = revisions.select(*columns)
    if bots is not None:
        edits = remove_bots(edits, bots)
    docs = _small(content_doc_set(catalog, namespaces, drop_lists, drop_dated), MAX_BROADCAST_KEYS)
    return edits.join(docs, "doc_id", "left_semi").select(*columns)


def clean_edits_report(revisions: DataFrame, catalog: DataFrame, bots: DataFrame,
                       namespaces: Iterable[int] | None = CONTENT_NAMESPACES) -> DataFrame:
    """One row: input rows, rows removed by each filter (judged alone) and rows kept."""
    flags = catalog.select(
        "doc_id",
        (F.col("namespace").isin(list(namespaces)) if namespaces is not None else F.lit(True)).alias("_ns"),
        is_list_title(F.col("title")).alias("_list"),
        is_dated_title(F.col("title")).alias("_dated"),
    )
    botset = _small(bots.select("user_name").distinct().withColumn("_bot", F.lit(True)), MAX_BOT_LIST_ROWS)
    e = revisions.select("doc_id", "user_name").join(flags, "doc_id", "left").join(botset, "user_name", "left")
    bot = F.coalesce(F.col("_bot"), F.lit(False))
    listed = F.col("_ns").isNotNull()
    not_content = ~F.coalesce(F.col("_ns"), F.lit(False))
    lst = F.coalesce(F.col("_list"), F.lit(False))
    dated = F.coalesce(F.col("_dated"), F.lit(False))
    kept = ~bot & listed & ~not_content & ~lst & ~dated

    def n(c: Column) -> Column:
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    return e.agg(
        F.count(F.lit(1)).alias("input_rows"),
        n(bot).alias("removed_bots"),
        n(not_content).alias("removed_not_content"),
        n(lst).alias("removed_list_titles"),
        n(dated).alias("removed_dated_titles"),
        n(kept).alias("kept_rows"),
    )


def filter_by_count(edits: DataFrame, on: str, thresh: int, distinct_of: str | None = None,
                    bound: str = "lower") -> DataFrame:
    """Keep keys whose edit count (or distinct count of ``distinct_of``) passes the threshold.

    ``bound='lower'`` keeps counts >= thresh, ``'upper'`` keeps counts <= thresh.
    Counting is a partial-then-final hash aggregate, so a hot key never sits in one task.
    """
    if distinct_of is None:
        agg = F.count(F.lit(1))
    else:
        agg = F.countDistinct(distinct_of)
    counts = edits.groupBy(on).agg(agg.alias("_c"))
    keep = counts.filter(F.col("_c") >= thresh if bound == "lower" else F.col("_c") <= thresh)
    return edits.join(keep.select(on), on, "left_semi")


def filter_active_rows(cells: DataFrame, thresh: int = 20, distinct: bool = True,
                       row: str = "user_id", value: str = "n") -> DataFrame:
    """Keep matrix rows with at least ``thresh`` stored cells (or a sum of ``value`` >= thresh)."""
    agg = F.count(F.lit(1)) if distinct else F.sum(value)
    keep = cells.groupBy(row).agg(agg.alias("_c")).filter(F.col("_c") >= thresh).select(row)
    return cells.join(keep, row, "left_semi")


@dataclass
class CoreResult:
    """Outcome of ``core_filter``: surviving cells and the rounds it took."""

    cells: DataFrame
    rounds: int
    history: list = field(default_factory=list)


def _checkpoint(df: DataFrame) -> DataFrame:
    from editquiz.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


MAX_BROADCAST_KEYS = 5_000_000


def _drop_keys(cells: DataFrame, bad: DataFrame, key: str, held: list) -> tuple[DataFrame, int]:
    """Anti-join the keys in ``bad``; a removal set under the bound is broadcast, so cells stay put.

    The set is cached (and added to ``held``) so counting it and applying it
    compute it once; the caller releases it after the next checkpoint.
    """
    bad = bad.persist()
    held.append(bad)
    n_bad = bad.count()
    if n_bad == 0:
        return cells, 0
    side = F.broadcast(bad) if n_bad <= MAX_BROADCAST_KEYS else bad
    return cells.join(side, key, "left_anti"), n_bad


def _release(held: list) -> None:
    for df in held:
        df.unpersist()
    held.clear()


def core_filter(cells: DataFrame, min_doc: int = 20, min_user: int = 20, max_user_docs: int | None = 200_000,
                max_rounds: int = 100, user: str = "user_id", doc: str = "doc_id", weight: str = "n") -> CoreResult:
    """The largest sub-matrix where every doc and every user has enough edits.

    ``cells`` is a weighted edge list (user, doc, n): n edits of one pair.  Users
    with more than ``max_user_docs`` distinct docs are dropped once; then docs
    below ``min_doc`` total edits and users below ``min_user`` are removed in
    turn until a full round removes nothing.  The result is the unique fixed
    point (removing a violating key never helps another key pass).

    Totals are partial-then-final aggregates; what a round removes is a set of
    failing keys, usually small after the first round, which is broadcast
    (below a checked size) and anti-joined, so the cells are not reshuffled.
    Each round's cells are checkpointed, so lineage stays one round deep and
    a lost executor recomputes one round at most.  A threshold of 0 disables
    its side.  ``history`` lists (docs removed, users removed) per round.
    """
    cur = cells
    held: list = []
    if max_user_docs is not None and max_user_docs > 0:
        heavy = cur.groupBy(user).agg(F.count(F.lit(1)).alias("_d")).filter(F.col("_d") > max_user_docs)
        cur, _ = _drop_keys(cur, heavy.select(user), user, held)
    cur = _checkpoint(cur)
    _release(held)
    history = []
    rounds = 0
    while True:
        if rounds >= max_rounds:
            raise RuntimeError(f"core filter did not converge within {max_rounds} rounds")
        rounds += 1
        n_docs = n_users = 0
        if min_doc > 0:
            low = cur.groupBy(doc).agg(F.sum(weight).alias("_t")).filter(F.col("_t") < min_doc).select(doc)
            cur, n_docs = _drop_keys(cur, low, doc, held)
        if min_user > 0:
            low = cur.groupBy(user).agg(F.sum(weight).alias("_t")).filter(F.col("_t") < min_user).select(user)
            cur, n_users = _drop_keys(cur, low, user, held)
        history.append((n_docs, n_users))
        if n_docs == 0 and n_users == 0:
            _release(held)
            break
        cur = _checkpoint(cur)
        _release(held)
    return CoreResult(cells=cur, rounds=rounds, history=history)


def filter_once(cells: DataFrame, discard_docs: DataFrame | None = None, discard_users: DataFrame | None = None,
                min_doc: int = 20, min_user: int = 20, max_user_docs: int = 200_000) -> DataFrame:
    """One pass over weighted cells (user_id, doc_id, n): discard lists, then one threshold per side.

    The steps follow one another, each counting what the one before left: the
    listed docs go, then the listed users (without a list, those with more than
    ``max_user_docs`` docs), then docs below ``min_doc`` edits, then users below
    ``min_user``.  Nothing is repeated, so docs may end below their threshold.
    """
    held: list = []
    cur = _checkpoint(cells)
    if discard_docs is not None:
        cur, _ = _drop_keys(cur, discard_docs.select("doc_id").distinct(), "doc_id", held)
    if discard_users is None:
        discard_users = cur.groupBy("user_id").agg(F.count(F.lit(1)).alias("_d")).filter(F.col("_d") > max_user_docs)
    cur, _ = _drop_keys(cur, discard_users.select("user_id").distinct(), "user_id", held)
    for key, least in (("doc_id", min_doc), ("user_id", min_user)):
        low = cur.groupBy(key).agg(F.sum("n").alias("_t")).filter(F.col("_t") < least)
        cur, _ = _drop_keys(cur, low.select(key), key, held)
    cur = _checkpoint(cur)
    _release(held)
    return cur


def filter_by_percentile(edits: DataFrame, on: str = "doc_id", p: float = 0.9) -> DataFrame:
    """Keep edits of the keys ranked (by edit count, then key) at or above the p-th percentile."""
    counts = edits.groupBy(on).agg(F.count(F.lit(1)).alias("_c"))
    return edits.join(top_percentile(counts, on, "_c", p).select(on), on, "left_semi")


def top_percentile(counts: DataFrame, key: str, value: str, p: float = 0.9) -> DataFrame:
    """Rows ranked (by value, then key, ascending) at position r >= p * n."""
    from editquiz.operators.indexing import dense_index

    n = counts.count()
    ranked = dense_index(counts, [value, key], name="_r", n_rows=n)
    return ranked.filter(F.col("_r") >= F.lit(p * n)).drop("_r")
