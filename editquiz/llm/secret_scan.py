"""Secrets, with weak candidates confirmed by the credential parts around them.

Strong patterns (assigned secrets, access keys, long hexadecimal strings) are
always reported.  A bare random-looking key, an account identifier or a service
endpoint says little alone: each is reported only when parts that complete a
credential lie within the same scope.  Parts are linked by an interval join.
Everything is expressed in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editquiz.llm.tables import free_name, stored

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in the order in which spans of one start are listed: pattern, role in a credential, cheap precondition.
PATTERNS = {
    "assign": (ASSIGN, "secret", "contains(text, '=') or contains(text, ':')"),
    "access": (r"AKIA[A-Z0-9]{16,}", "identifier", "contains(text, 'AKIA')"),
    "hex": (r"[0-9a-f]{24,}", "secret", "true"),
    "key": (r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z0-9+/]{0,39}[A-Z])(?=[A-Za-z0-9+/]{0,39}[a-z])(?=[A-Za-z0-9+/]{0,39}[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])", "secret", "true"),
    "account": (r"""(?i)\b(?:client_?id|account_?id|user_?name|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@+/_.-]{3,}""", "identifier", "contains(text, '=') or contains(text, ':')"),
    "endpoint": (r"(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[A-Za-z0-9._~:/?#@%&=+-]+", "endpoint", "contains(text, '://')"),
}
STRONG = ("assign", "access", "hex")
#: A web address without a login completes a credential, but is none itself.
ADDRESS = "address"
LOGIN = r"://[^/?#@]+@"
#: Shortest value of an assigned secret.
MIN_VALUE = 6
#: Characters between two parts of one credential at most.
SCOPE = 300
MASK = "[SECRET]"


def _pieces(kind: str) -> Column:
    """Lengths of the text between matches, each with the match after it (null for the last)."""
    pattern, _, condition = PATTERNS[kind]
    text = F.col("text")
    between = F.transform(F.split(text, pattern, -1), lambda p: F.length(p).alias("before"))
    found = F.arrays_zip(between.alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    return F.when(F.expr(condition) & text.rlike(pattern), found).alias(kind)


def _value_length(match: Column) -> Column:
    return F.length(F.regexp_extract(match, ASSIGN, 2))


def find_parts(docs: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, kind, rank, role, start, end) of every part of a credential in ``text``; positions count characters."""
    ranks = {kind: i for i, kind in enumerate(PATTERNS)}
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(ranks[k]).alias("rank"), F.lit(PATTERNS[k][1]).alias("role"), F.col(k).alias("pieces")) for k in PATTERNS])
    by_kind = docs.select(*keys, F.explode(kinds).alias("k")).select(*keys, "k.*").filter(F.col("pieces").isNotNull())
    rows = by_kind.select(*keys, "kind", "rank", "role", F.posexplode("pieces").alias("at", "piece")).select(*keys, "kind", "rank", "role", "at", F.col("piece.before").alias("before"), F.col("piece.match").alias("match"))
    # Summing the lengths of all that comes before gives each match its place.
    so_far = "sum(before + coalesce(length(match), 0)) over (partition by {} order by at rows unbounded preceding)".format(", ".join([*keys, "rank"]))
    placed = rows.withColumn("end", F.expr(so_far)).filter(F.col("match").isNotNull())
    long_enough = (F.col("kind") != "assign") | (_value_length(F.col("match")) >= MIN_VALUE)
    harmless = (F.col("kind") == "endpoint") & F.col("match").rlike("^https?:") & ~F.col("match").rlike(LOGIN)
    kind = F.when(harmless, ADDRESS).otherwise(F.col("kind")).alias("kind")
    return placed.filter(long_enough).select(*keys, kind, "rank", "role", (F.col("end") - F.length("match")).alias("start"), "end")


def link_parts(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Strong parts, and weak ones with a complementary part within ``SCOPE`` characters.

    A weak secret needs an identifier or an endpoint near it, and a weak
    identifier or endpoint needs a secret.  Plain web addresses complete others
    only.  The text is cut into blocks of
    ``SCOPE`` characters: a part is in every block that it touches, and a weak
    one meets those of every block that its scope touches.
    """
    strong = F.col("kind").isin(*STRONG)

    def blocks(first: Column, last: Column) -> Column:
        return F.explode(F.sequence(F.floor(first / SCOPE), F.floor(last / SCOPE))).alias("block")

    weak = parts.filter(~strong & (F.col("kind") != ADDRESS)).select("*", blocks(F.col("start") - SCOPE, F.col("end") + SCOPE))
    other = parts.select(*keys, blocks(F.col("start"), F.col("end")), F.col("role").alias("other_role"), F.col("start").alias("other_start"), F.col("end").alias("other_end"))
    near = (F.col("start") <= F.col("other_end") + SCOPE) & (F.col("other_start") <= F.col("end") + SCOPE)
    completes = (F.col("role") == "secret") != (F.col("other_role") == "secret")
    on = [F.col(f"w.{k}") == F.col(f"o.{k}") for k in [*keys, "block"]]
    linked = weak.alias("w").join(other.alias("o"), [*on, near, completes], "left_semi")
    return parts.filter(strong).unionByName(linked.drop("block").distinct())


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of each row: (id, row_key, spans), spans an array of (start, rank, kind, end) in text order.

    ``row_key`` is a digest of id and text.  A null or empty text has no
    secrets; rows that are equal in id and text have equal results, one each.
    An empty table gives an empty result, and other columns are ignored.
    """
    source = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))
    keyed = source.select("id", row_key("id", "text").alias("row_key"), *[_pieces(k) for k in PATTERNS])
    keyed = stored(keyed, "secret-parts")
    parts = find_parts(keyed.filter(F.coalesce(*PATTERNS).isNotNull()).dropDuplicates(["row_key"]), ["row_key"])
    parts = stored(parts, "credential-parts")
    span = F.struct("start", "rank", "kind", "end")
    spans = link_parts(parts, ["row_key"]).groupBy("row_key").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    none = F.array().cast(spans.schema["spans"].dataType)
    return keyed.select("id", "row_key").join(spans, "row_key", "left").select(F.col("id").alias(id_col), "row_key", F.coalesce("spans", none).alias("spans"))


def row_key(id_col: str, text_col: str) -> Column:
    """A digest of a row's id and text."""
    return F.concat_ws("-", F.hex(F.xxhash64(id_col, text_col)), F.hex(F.hash(text_col, id_col)))


def mask_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The same rows and columns, with every reported secret replaced by a mask.

    Null and empty texts stay as they are, and so do repeated rows and tables
    without rows.
    """
    key, spans = free_name(docs, "row_key"), free_name(docs, "spans")
    found = scan_secrets(docs, id_col, text_col).filter(F.size("spans") > 0).select(F.col("row_key").alias(key), F.col("spans").alias(spans)).dropDuplicates([key])
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    text = F.col(text_col).cast("string")

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), F.greatest(span["start"] - state["at"], F.lit(0)).cast("int"))
        mask = F.when(span["end"] <= state["at"], "").when(span["start"] < state["at"], "").otherwise(MASK)
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], gap, mask).alias("out"))

    masked = F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))
    keyed = docs.withColumn(key, row_key(id_col, F.coalesce(F.col(text_col).cast("string"), F.lit(""))))
    joined = keyed.join(found, key, "left")
    return joined.withColumn(text_col, F.when(F.col(spans).isNull(), F.col(text_col)).otherwise(masked)).select(docs.columns)
