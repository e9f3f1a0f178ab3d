"""Finding personal data in texts by weak supervision, in built-in functions only.

Strict patterns with a check (number ranges, digit counts, the Luhn sum) give the base spans,
which always count. Looser patterns give further candidates. Several labelers vote on every
candidate: the check, lists of known endings, codes and prefixes, the word before it, and what it
touches. Expectation-maximisation estimates from their agreements alone how reliable each
labeler is. The resulting probabilities train a logistic classifier, which decides on the
further candidates. Both fits run over the counts of equal votes, a table of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repotrace.llm.common import documents, written

KINDS = ["email", "ip", "card", "phone"]

# The base patterns find the same matches as the plain ones in the comments, but try each run of
# characters once: they start only where a run starts (or where the last match ended) and never
# give characters back.
BASE = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+ with 16 to 19 digits
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}(?![\x20-]?[0-9])",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9])[A-Za-z0-9._-]{1,64}+ ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]{1,63}+"
             r"(?: ?[\[(](?:dot|DOT)[\])] ?|\.)[A-Za-z]{2,24}+",
    "phone": r"(?<![0-9+().-])(?<![0-9+()] )(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
             r"(?![.-]?[0-9])",
}
VALID_IP = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

ENDINGS = ["com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "it", "nl", "uk",
           "eu", "ch", "at", "be", "pl", "se", "ca", "us", "au", "jp", "br", "in"]
CUES = {"email": "e?mail|contact|write|address", "ip": "ip|host|server|address|from",
        "card": "card|visa|mastercard|credit|payment", "phone": "phone|tel|telephone|call|fax|mobile"}
COUNTER_CUES = "version|build|release|isbn|issn|order|ref|serial|token|section"
VOTES = ["check", "known", "cue", "edge"]


def running_sums(steps: Column, block: int = 512) -> Column:
    """The running sums of an integer array. Sums are built block by block, as appending to one
    long array copies it every time."""
    count = F.floor((F.size(steps) + block - 1) / block).cast("int")
    none = F.array().cast("array<int>")
    blocks = F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1))), lambda b: F.aggregate(
        F.slice(steps, (b - 1) * block + 1, block),
        F.struct(F.lit(0).alias("sum"), none.alias("sums")),
        lambda a, x: F.struct((a["sum"] + x).alias("sum"),
                              F.concat(a["sums"], F.array(a["sum"] + x)).alias("sums"))))
    return F.aggregate(
        blocks, F.struct(F.lit(0).alias("sum"), none.alias("sums")),
        lambda a, b: F.struct((a["sum"] + b["sum"]).alias("sum"), F.concat(
            a["sums"], F.transform(b["sums"], lambda x: x + a["sum"])).alias("sums")),
        lambda a: a["sums"])


def find_all(df: DataFrame, text: str, pattern: str, out: str) -> DataFrame:
    """Add ``out``: the matches of a pattern as (start, end, hit, before, after), with positions
    in code points, the end exclusive, and up to 24 characters around each match."""
    some = F.size("__hits") > 0
    steps = F.transform(F.sequence(F.lit(0), F.size("__hits") - 1), lambda i: (
        F.char_length(F.get("__gaps", i))
        + F.when(i > 0, F.char_length(F.get("__hits", i - 1))).otherwise(0)))
    spans = F.transform("__starts", lambda start, i: F.struct(
        start.alias("start"), (start + F.char_length(F.get("__hits", i))).alias("end"),
        F.get("__hits", i).alias("hit"), F.right(F.get("__gaps", i), F.lit(24)).alias("before"),
        F.left(F.get("__gaps", i + 1), F.lit(24)).alias("after")))
    return (df.withColumn("__hits", F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
            .withColumn("__gaps", F.when(some, F.split(text, pattern, -1)))
            .withColumn("__steps", F.when(some, steps))
            .withColumn("__starts", F.when(some, running_sums(F.col("__steps"))))
            .withColumn(out, F.when(some, spans).otherwise(F.array()))
            .drop("__hits", "__gaps", "__steps", "__starts"))


def _judged(kind: str, span: Column, strict: bool) -> Column:
    """A candidate with its votes: 1 for, -1 against, 0 for no opinion."""
    hit, vote = span["hit"], lambda yes, no=-1: F.when(yes, F.lit(1)).otherwise(F.lit(no))
    digits = F.regexp_replace(hit, "[^0-9]", "")
    count = F.length(digits)
    if kind == "email":
        valid, check = F.lit(True), vote(F.lower(hit).rlike(r"[.\])\x20][a-z]{2,24}$"))
        known = vote(F.regexp_extract(F.lower(hit), "([a-z]+)$", 1).isin(ENDINGS), 0)
    elif kind == "ip":
        valid = hit.rlike(VALID_IP)
        check, known = vote(valid), vote(~hit.rlike(r"^0*(?:0|22[4-9]|2[3-5][0-9])\."), 0)
    elif kind == "card":
        valid = F.call_function("luhn_check", digits)
        check, known = vote(valid), vote(digits.rlike("^(?:3[47]|4|5[1-5]|2[2-7]|6)"), 0)
    else:
        valid = count.between(8, 15)
        check = vote(count.between(10, 15), -1)
        known = vote(digits.rlike("^(?:1|7|20|27|3[0-469]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])")
                     & hit.startswith("+"), 0)
    before = F.lower(F.regexp_extract(span["before"], r"([A-Za-z]+)[^A-Za-z]*$", 1))
    cue = (F.when(before.rlike(f"^(?:{CUES[kind]})$"), 1)
           .when(before.rlike(f"^(?:{COUNTER_CUES})$"), -1).otherwise(0))
    edge = F.when(span["before"].rlike("[A-Za-z0-9]$") | span["after"].rlike("^[A-Za-z0-9]"),
                  -1).otherwise(0)
    return F.struct(F.lit(KINDS.index(kind)).alias("kind"), span["start"].alias("start"),
                    span["end"].alias("end"), (valid if strict else F.lit(False)).alias("base"),
                    check.alias("check"), known.alias("known"), cue.alias("cue"),
                    edge.alias("edge"))


def _judge(kind: str, strict: bool) -> Callable[[Column], Column]:
    return lambda span: _judged(kind, span, strict)


def candidates(df: DataFrame, text_col: str, out: str = "candidates") -> DataFrame:
    """Add all candidates of all kinds, base spans included, with their votes."""
    df = df.withColumn("__text", F.coalesce(F.col(text_col), F.lit("")))
    parts = []
    for strict, patterns in ((True, BASE), (False, LOOSE)):
        for kind, pattern in patterns.items():
            name = f"__{kind}_{int(strict)}"
            df = find_all(df, "__text", pattern, name)
            parts.append((name, F.transform(name, _judge(kind, strict))))
    return df.withColumn(out, F.concat(*[p for _, p in parts])).drop(
        "__text", *[name for name, _ in parts])


def reliabilities(patterns: list[dict], rounds: int = 25) -> list[float]:
    """Expectation-maximisation over (kind, votes, n): the probability that each pattern's
    candidates are personal data. Labelers err independently; each has one reliability,
    which starts at 0.8 and keeps the weight of ten such votes."""
    right = {v: 0.8 for v in VOTES}
    prior = {k: 0.5 for k in range(len(KINDS))}
    chance = [0.5] * len(patterns)
    for _ in range(rounds):
        for i, p in enumerate(patterns):
            odds = math.log(prior[p["kind"]] / (1 - prior[p["kind"]])) + sum(
                p[v] * math.log(right[v] / (1 - right[v])) for v in VOTES)
            chance[i] = 1 / (1 + math.exp(-odds))
        for v in VOTES:
            cast = sum(p["n"] for p in patterns if p[v])
            agreed = sum(p["n"] * (c if p[v] > 0 else 1 - c)
                         for p, c in zip(patterns, chance) if p[v])
            right[v] = (agreed + 8) / (cast + 10)
        for k in prior:
            n = sum(p["n"] for p in patterns if p["kind"] == k)
            prior[k] = (sum(p["n"] * c for p, c in zip(patterns, chance) if p["kind"] == k) + 1) / (n + 2)
    return chance


def span_classifier(patterns: list[dict], chance: list[float], steps: int = 300) -> dict[str, float]:
    """Logistic regression from votes and kind to the estimated probabilities, by gradient
    descent over the patterns, each weighted by the logarithm of its count."""
    names = [*VOTES, *(f"kind{k}" for k in range(len(KINDS)))]
    rows = [([p[v] for v in VOTES] + [float(p["kind"] == k) for k in range(len(KINDS))],
             math.log1p(p["n"]), c) for p, c in zip(patterns, chance)]
    weights, total = [0.0] * len(names), sum(w for _, w, _ in rows) or 1.0
    for _ in range(steps):
        slope = [0.01 * w for w in weights]
        for x, w, c in rows:
            miss = w / total * (1 / (1 + math.exp(-sum(a * b for a, b in zip(weights, x)))) - c)
            slope = [s + miss * a for s, a in zip(slope, x)]
        weights = [w - s for w, s in zip(weights, slope)]
    return dict(zip(names, weights))


def find_personal_data(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       keep: list[str] | None = None, sure: float = 0.9) -> DataFrame:
    """One row for each input row: the id, the ``keep`` columns, ``base`` and ``spans``, arrays of
    (kind, start, end) in the order of kind and start. ``kind`` is an index into ``KINDS``.

    Spans beyond the base ones pass their check, have a probability of ``sure`` and touch no other
    span. NULL text
    counts as empty and has no spans. Other columns are ignored; repeated rows give repeated
    results.
    """
    columns = list(dict.fromkeys([id_col, *(keep or [])]))
    found = written(candidates(df.select(*dict.fromkeys([*columns, text_col])), text_col)
                    .select(*columns, "candidates"), "personal-data")
    patterns = [r.asDict() for r in found.select(F.inline("candidates"))
                .groupBy("kind", *VOTES).agg(F.count("*").alias("n"))
                .orderBy("kind", *VOTES).collect()]
    model = span_classifier(patterns, reliabilities(patterns))
    score = lambda c: sum((c[v] * F.lit(model[v]) for v in VOTES), F.element_at(
        F.array(*[F.lit(model[f"kind{k}"]) for k in range(len(KINDS))]), c["kind"] + 1))
    bare = lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"),
                              c["end"].alias("end"))
    meets = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    more = F.filter("__more", lambda c, i: ~F.exists("base", lambda b: meets(b, c)) & ~F.exists(
        F.slice("__more", 1, i), lambda b: meets(b, c)))
    return (found
            .withColumn("base", F.array_sort(F.transform(
                F.filter("candidates", lambda c: c["base"]), bare)))
            .withColumn("__more", F.array_sort(F.transform(F.filter(
                "candidates", lambda c: ~c["base"] & (c["check"] > 0) & (
                    score(c) >= math.log(sure / (1 - sure)))), bare)))
            .withColumn("spans", F.when(F.size("__more") == 0, F.col("base")).otherwise(
                F.array_sort(F.concat("base", more))))
            .drop("candidates", "__more"))


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans count from
    where the earlier one ends."""
    tags = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    step = lambda a, s: F.when(s["end"] <= a["at"], a).otherwise(F.struct(
        s["end"].alias("at"), F.concat(a["out"], F.array(
            F.substring(text, a["at"] + 1, F.greatest(s["start"] - a["at"], F.lit(0))),
            F.element_at(tags, s["kind"] + 1))).alias("out")))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        by_start, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out")),
        step, lambda a: F.concat(F.array_join(a["out"], ""), F.substring(
            text, a["at"] + 1, F.char_length(text)))))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"], s["end"])), ",")


def run_document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: base counts by kind, a digest of the base spans, and
    all spans."""
    found = find_personal_data(documents(spark, folder))
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)],
                        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
