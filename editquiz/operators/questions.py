"""Questionnaires and answers.

A question is one topic (a factor dimension), shown as its highest docs
against its lowest.  Answers come from a user's visible history, either as
projections of raw counts, stratified levels, or majority votes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editquiz.functions import vectors as V
from editquiz.operators.quantiles import exact_quantiles


def explode_topics(factors: DataFrame, n_topics: int, vec: str = "vec", value: str = "value") -> DataFrame:
    """(doc_id, topic, value) for topics 0..n_topics-1."""
    return factors.select("doc_id", F.posexplode(F.slice(vec, 1, n_topics)).alias("topic", value)).select(
        "doc_id", F.col("topic").cast("int").alias("topic"), value)


def topic_extremes(factors: DataFrame, n_topics: int, width: int = 20, value: str = "value") -> DataFrame:
    """(topic, side, rank, doc_id, value): per topic the ``width`` largest and smallest docs.

    The per-topic windows carry a rank limit, so Spark keeps only the leading
    rows of each partition before the shuffle; a topic never brings all docs
    into one task.  Ties go to the smaller doc_id.
    """
    long = explode_topics(factors, n_topics, value=value)
    top_w = Window.partitionBy("topic").orderBy(F.desc(value), F.asc("doc_id"))
    bot_w = Window.partitionBy("topic").orderBy(F.asc(value), F.asc("doc_id"))
    top = long.withColumn("rank", F.row_number().over(top_w)).filter(F.col("rank") <= width).withColumn("side", F.lit("top"))
    bot = long.withColumn("rank", F.row_number().over(bot_w)).filter(F.col("rank") <= width).withColumn("side", F.lit("bottom"))
    cols = ["topic", "side", F.col("rank").cast("int").alias("rank"), "doc_id", value]
    return top.select(*cols).unionByName(bot.select(*cols))


def attach_titles(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left-join cleaned titles; the catalog is first cut to the docs present (semi-join reduction)."""
    ids = rows.select("doc_id").distinct()
    titles = catalog.join(ids, "doc_id", "left_semi").select("doc_id", "title")
    return rows.join(titles, "doc_id", "left")


def build_questions(normalized: DataFrame, catalog: DataFrame, n_topics: int, width: int = 20) -> DataFrame:
    """(topic, side, rank, doc_id, weight, title) from column-normalised factors."""
    ext = topic_extremes(normalized, n_topics, width, value="weight")
    return attach_titles(ext, catalog).select("topic", "side", "rank", "doc_id", "weight", "title")


def avoid_list(questions: DataFrame) -> DataFrame:
    """(doc_id, title): docs shown in any question, once each."""
    return questions.groupBy("doc_id").agg(F.first("title", ignorenulls=True).alias("title"))


def questions_map(questions: DataFrame) -> DataFrame:
    """One row: a map from topic to its ordered top and bottom title lists."""
    per = questions.groupBy("topic").agg(
        F.sort_array(F.collect_list(F.when(F.col("side") == "top", F.struct("rank", "title")))).alias("_t"),
        F.sort_array(F.collect_list(F.when(F.col("side") == "bottom", F.struct("rank", "title")))).alias("_b"),
    )
    entries = per.select(F.struct(
        F.col("topic").cast("string").alias("key"),
        F.struct(F.transform("_t", lambda x: x["title"]).alias("top"),
                 F.transform("_b", lambda x: x["title"]).alias("bottom")).alias("value")).alias("e"))
    return entries.agg(F.map_from_entries(F.collect_list("e")).alias("questions"))


def questions_text(questions: DataFrame) -> DataFrame:
    """Readable lines: one per topic, top titles against bottom titles."""
    per = questions.groupBy("topic").agg(
        F.sort_array(F.collect_list(F.when(F.col("side") == "top", F.struct("rank", F.coalesce("title", F.col("doc_id").cast("string")).alias("t"))))).alias("_t"),
        F.sort_array(F.collect_list(F.when(F.col("side") == "bottom", F.struct("rank", F.coalesce("title", F.col("doc_id").cast("string")).alias("t"))))).alias("_b"),
    )
    return per.select("topic", F.format_string(
        "Question %d\n  more like: %s\n  less like: %s", F.col("topic"),
        F.array_join(F.transform("_t", lambda x: x["t"]), "; "),
        F.array_join(F.transform("_b", lambda x: x["t"]), "; ")).alias("text")).orderBy("topic")


def projection_answers(seen: DataFrame, factors: DataFrame, users: DataFrame, n_q: int,
                       sign: bool = False) -> DataFrame:
    """(user_id, topic, answer): sum of n * Q[doc, topic] over seen docs, rounded to 9 decimals.

    Users without seen docs answer 0 everywhere.  ``sign=True`` keeps only the sign.
    """
    j = seen.select("user_id", "doc_id", "n").join(factors.select("doc_id", "vec"), "doc_id")
    sums = j.groupBy("user_id").agg(*V.component_sums("vec", n_q, F.col("n").cast("double")))
    vecs = users.select("user_id").distinct().join(sums, "user_id", "left").select("user_id", V.assemble(n_q).alias("_a"))
    long = vecs.select("user_id", F.posexplode("_a").alias("topic", "answer"))
    ans = F.round(F.col("answer"), 9)
    if sign:
        ans = F.signum(ans)
    return long.select("user_id", F.col("topic").cast("int").alias("topic"), ans.cast("double").alias("answer"))


def answers_to_vectors(answers: DataFrame, n_q: int, value: str = "answer") -> DataFrame:
    """(user_id, vec): answers of topics 0..n_q-1 as one vector (missing topics are 0)."""
    sums = answers.groupBy("user_id").agg(*[F.sum(F.when(F.col("topic") == t, F.col(value))).alias(f"_s{t}") for t in range(n_q)])
    return sums.select("user_id", V.assemble(n_q).alias("vec"))


@dataclass
class Stratified:
    levels: DataFrame
    cuts: list


def level_count(levels: int) -> int:
    """An even count becomes odd; fewer than 3 is rejected."""
    L = levels + 1 if levels % 2 == 0 else levels
    if L < 3:
        raise ValueError("at least 3 answer levels are needed")
    return L


def approx_quantiles(values: DataFrame, col: str, fractions: list[float], accuracy: int = 10000) -> list[float]:
    """Pooled quantiles from a mergeable sketch (rank error at most n / accuracy)."""
    row = values.agg(F.percentile_approx(col, fractions, accuracy).alias("q")).first()
    return [float(x) for x in (row["q"] or [0.0] * len(fractions))]


def apply_cuts(answers: DataFrame, cuts: list[float], L: int, value: str = "answer",
               int_division: bool = False) -> DataFrame:
    """(user_id, topic, level): b = cuts strictly below the answer, level = (b - m) / m."""
    b = F.lit(0)
    for c in cuts:
        b = b + F.when(F.col(value) > F.lit(float(c)), 1).otherwise(0)
    m = (L - 1) // 2 if int_division else (L - 1) / 2
    level = F.floor((b - F.lit(m)) / F.lit(m)) if int_division else (b - F.lit(m)) / F.lit(m)
    return answers.select("user_id", "topic", level.cast("double").alias("level"))


def stratify_answers(answers: DataFrame, levels: int = 7, approximate: bool = False,
                     accuracy: int = 10000, int_division: bool = False) -> Stratified:
    """Bin answers into L levels in [-1, 1] by quantiles pooled over all users and topics.

    ``int_division=True`` floors the cut percentages (100 i / L) and the levels
    as integer arithmetic would, which collapses seven levels to
    -1, -1, -1, 0, 0, 0, 1.
    """
    L = level_count(levels)
    fractions = [((100 * i) // L) / 100 if int_division else i / L for i in range(1, L)]
    if approximate:
        cuts = approx_quantiles(answers, "answer", fractions, accuracy)
    else:
        row = exact_quantiles(answers, "answer", fractions).first()
        cuts = row["cuts"] if row else [0.0] * len(fractions)
    return Stratified(levels=apply_cuts(answers, cuts, L, int_division=int_division), cuts=cuts)


def majority_answers(seen: DataFrame, extremes: DataFrame, users: DataFrame, n_q: int) -> DataFrame:
    """(user_id, topic, answer): sign of seen top docs minus seen bottom docs, on binarised history.

    ``extremes`` has n_q * 2 * width rows, a bounded table, so it is broadcast.
    """
    sides = extremes.select("topic", "doc_id", F.when(F.col("side") == "top", 1).otherwise(-1).alias("_s"))
    seen_docs = seen.select("user_id", "doc_id").distinct()
    votes = seen_docs.join(F.broadcast(sides), "doc_id").groupBy("user_id", "topic").agg(F.sum("_s").alias("_v"))
    grid = users.select("user_id").distinct().select("user_id", F.explode(F.sequence(F.lit(0), F.lit(n_q - 1))).alias("topic"))
    out = grid.join(votes, ["user_id", "topic"], "left")
    return out.select("user_id", F.col("topic").cast("int").alias("topic"),
                      F.signum(F.coalesce(F.col("_v"), F.lit(0))).cast("int").alias("answer"))


def side_centroids(extremes: DataFrame, vectors: DataFrame, dim: int) -> DataFrame:
    """(topic, side, vec): mean doc vector of each question side (bounded rows)."""
    j = extremes.select("topic", "side", "doc_id").join(vectors.select("doc_id", "vec"), "doc_id")
    means = j.groupBy("topic", "side").agg(*[F.avg(F.col("vec")[i]).alias(f"_s{i}") for i in range(dim)])
    return means.select("topic", "side", V.assemble(dim).alias("vec"))


def latent_profiles(answers: DataFrame, centroids: DataFrame, dim: int, value: str = "level") -> DataFrame:
    """(user_id, vec): sum over topics of max(a,0) * top centroid + max(-a,0) * bottom centroid."""
    top = centroids.filter(F.col("side") == "top").select("topic", F.col("vec").alias("_top"))
    bot = centroids.filter(F.col("side") == "bottom").select("topic", F.col("vec").alias("_bot"))
    c = F.broadcast(top.join(bot, "topic", "full"))
    a = F.col(value)
    j = answers.join(c, "topic", "left")
    pos = F.greatest(a, F.lit(0.0))
    neg = F.greatest(-a, F.lit(0.0))
    contrib = [pos * F.coalesce(F.col("_top")[i], F.lit(0.0)) + neg * F.coalesce(F.col("_bot")[i], F.lit(0.0)) for i in range(dim)]
    sums = j.groupBy("user_id").agg(*[F.sum(x).alias(f"_s{i}") for i, x in enumerate(contrib)])
    return sums.select("user_id", V.assemble(dim).alias("vec"))


def pooled_levels(answers: DataFrame, by: str, levels: int = 7) -> DataFrame:
    """Stratify whole answer vectors ``vec``; the rows of each ``by`` value are pooled and cut on their own."""
    L = level_count(levels)
    cuts = exact_quantiles(answers.select(by, F.explode("vec").alias("answer")), "answer", [i / L for i in range(1, L)], [by])
    m = F.lit((L - 1) / 2)
    level = F.transform("vec", lambda a: (F.size(F.filter("cuts", lambda c: c < a)) - m) / m)
    return answers.join(F.broadcast(cuts), by).withColumn("vec", level).select(answers.columns)


def levels_by_length(answers: DataFrame, n_q: int, levels: int = 7) -> DataFrame:
    """(user_id, questions, vec): every user's stratified answers to the first 1, 2, ... n_q questions.

    ``answers`` is (user_id, vec).  Each length has its own cuts, pooled over
    its questions; questions that are not asked count as 0.
    """
    asked = answers.select("user_id", "vec", F.explode(F.sequence(F.lit(1), F.lit(n_q))).alias("questions"))
    each = pooled_levels(asked.withColumn("vec", F.slice("vec", 1, F.col("questions"))), "questions", levels)
    return each.select("user_id", "questions", F.concat("vec", F.array_repeat(F.lit(0.0), F.lit(n_q) - F.col("questions"))).alias("vec"))
