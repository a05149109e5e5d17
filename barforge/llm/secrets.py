"""Secret scan with corpus-wide ownership frequency.

Candidates come from patterns. Their hashes are then counted over the distinct
repositories and owners that hold them: a value many owners share is a copied
example, one that a single owner holds looks like a live credential. Of a private
key the body counts, as all keys of a type begin with the same line.

Spans are code points, end exclusive. Null and empty texts have none; repeated
rows are judged each; an empty table gives no rows; a null owner or repository
counts as one of its own; further columns are ignored. Hot values are counted in
part before the shuffle, and the join back is a plain one that Spark can split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.llm.stored import stored, unused

# Kind: pattern, group that holds the value, least length of that group. In order of listing.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    "github": (r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 40),
    # The key itself: all up to its END line or, if that is missing, the lines of base64.
    "pem": (r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----(?:\s|\\[rn])*"
            r"((?:[^-\s]|-(?!----))++(?:\s++(?:[^-\s]|-(?!----))++)*+(?=\s*-----END )"
            r"|[A-Za-z0-9+/=]{16,}(?:(?:\s|\\[rn]){1,9}[A-Za-z0-9+/=]{16,})*+"
            r"(?:(?:\s|\\[rn]){1,9}[A-Za-z0-9+/]+={0,2}(?=\s*(?:\n|$)))?)", 1, 1),
}
MASK = "<SECRET>"


def _matches(text: Column, kind: str) -> Column:
    """All matches of one kind with their spans, from the lengths of gaps and matches."""
    pattern, group, least = PATTERNS[kind]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    gaps = F.split(text, pattern, -1)
    steps = F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), value.alias("value"))
    # The running end is kept beside the matches found so far.
    start = F.struct(F.lit(0).alias("at"), F.expr(
        "cast(array() as array<struct<start:int,end:int,value:string>>)").alias("found"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.char_length(part["gap"])
        end = begin + F.coalesce(F.char_length(part["whole"]), F.lit(0))
        hit = F.struct(begin.alias("start"), end.alias("end"), part["value"].alias("value"))
        keep = F.coalesce(F.char_length(part["value"]) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["found"], F.array(hit)))
                        .otherwise(state["found"]).alias("found"))

    found = F.aggregate(steps, start, step, lambda s: s["found"])
    tagged = F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(list(PATTERNS).index(kind)).alias("rank"),
        m["end"].alias("end"), F.lit(kind).alias("kind"), F.sha2(m["value"], 256).alias("hash")))
    return F.when(text.rlike(pattern), tagged).otherwise(F.expr(
        "cast(array() as array<struct<start:int,rank:int,end:int,kind:string,hash:string>>)"))


def candidates(text: Column) -> Column:
    """Every candidate of a text, by start and then kind."""
    text = F.coalesce(text, F.lit(""))
    return F.sort_array(F.concat(*(_matches(text, kind) for kind in PATTERNS)))


def scan(docs: DataFrame, owner: Column, repository: Column, shared_owners: int = 3,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its candidate spans and the hashes that look live.

    ``live`` holds the values found with fewer than ``shared_owners`` owners;
    ``widest`` is the largest number of repositories that hold one of its values.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                       owner.cast("string").alias("owner"), repository.cast("string").alias("repository"),
                       candidates(F.col(text_col)).alias("spans")), "secret_candidates")
    held = rows.where("size(spans) > 0").select(
        "row", "owner", "repository", F.explode(F.array_distinct(F.col("spans.hash"))).alias("hash"))
    spread = (held.groupBy("hash", "owner", "repository").agg(F.lit(1).alias("one"))
              .groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
              .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    judged = held.select("row", "hash").join(spread, "hash").groupBy("row").agg(
        F.array_sort(F.collect_list(F.when(F.col("owners") < shared_owners, F.col("hash")))).alias("live"),
        F.max("repositories").alias("widest"))
    return rows.join(judged, "row", "left").select(
        "row", "doc_id", "spans", F.coalesce("live", F.expr("cast(array() as array<string>)")).alias("live"),
        F.coalesce("widest", F.lit(0)).alias("widest"))


def digest(found: DataFrame) -> DataFrame:
    """Counts and span digests of scanned rows."""
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))

    def joined(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}")
              for k in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"),
                        F.size("live").cast("long").alias("n_live"), "widest")


def _mask_kind(text: Column, live: Column, pattern: str, group: int) -> Column:
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value"))

    def rebuilt(p: Column) -> Column:  # a value ends its match
        name = p["whole"].substr(F.lit(1), F.char_length(p["whole"]) - F.char_length(p["value"]))
        hidden = F.array_contains(live, F.sha2(p["value"], 256))
        return F.concat(p["gap"], F.coalesce(F.when(hidden, F.concat(name, F.lit(MASK)))
                                             .otherwise(p["whole"]), F.lit("")))

    return F.when(text.rlike(pattern), F.concat_ws("", F.transform(parts, rebuilt))).otherwise(text)


def mask(text: Column, live: Column) -> Column:
    """The text with its live-looking values replaced; shared examples stay."""
    # Keys go first: another kind's mask inside a key would change its hash.
    for kind in sorted(PATTERNS, key=lambda k: k != "pem"):
        pattern, group, _ = PATTERNS[kind]
        # The lambda's variable holds each kind's result, which is used several times.
        text = F.transform(F.array(text), lambda t: _mask_kind(t, live, pattern, group))[0]
    return text


def without_live(docs: DataFrame, owner: Column, repository: Column, shared_owners: int = 3,
                 text_col: str = "text", length_col: str | None = None) -> DataFrame:
    """All documents, their live-looking secrets replaced; ``length_col`` follows a changed text.

    Only rows with some candidate are stored and joined with the counts; all others pass as they are.
    """
    suspect = F.coalesce(reduce(lambda a, b: a | b, [
        F.col(text_col).rlike(pattern) for pattern, _, _ in PATTERNS.values()]), F.lit(False))
    row, live = unused(docs, "row"), unused(docs, "live")
    rows = stored(docs.where(suspect).withColumn(row, F.monotonically_increasing_id()), "suspect_documents")
    found = scan(rows, owner, repository, shared_owners, row, text_col).where("size(live) > 0").select(
        F.col("doc_id").alias(row), F.col("live").alias(live))
    judged = rows.join(found, row, "left")
    text = F.when(F.col(live).isNull(), F.col(text_col)).otherwise(mask(F.col(text_col), F.col(live)))
    judged = judged.withColumn(text_col, text)
    if length_col:
        judged = judged.withColumn(length_col, F.when(F.col(live).isNull(), F.col(length_col)).otherwise(
            F.char_length(text_col).cast(docs.schema[length_col].dataType)))
    return docs.where(~suspect).unionByName(judged.drop(row, live))
