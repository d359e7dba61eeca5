"""URL filtering by rules and, where no rule fits, by character statistics.

URLs that a rule allows or blocks are the examples.  Two Markov models of
characters, smoothed over contexts of two, one and no characters, give every URL
a log-likelihood ratio per character, and a threshold calibrated on held-out
examples turns it into a verdict.  Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.graph import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Characters that the models tell apart; digits count as one, and so do all others.
SYMBOLS = LOWER + "0-./"
#: Size of the alphabet: these, "other" and the start.  A model has 32**3 = 32,768 rows, whatever the corpus.
BASE = 32
#: One labelled URL in so many calibrates the threshold and is not learned from.
HELD_OUT = 5


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both are empty without a ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = F.translate(F.regexp_extract(rest, r"(?s)^[^/?#]*", 0), UPPER, LOWER)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, such as ``example.com/en/``, that fits a host or its subdomains and begins the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _grams(text: Column) -> Column:
    """Every character with the two before it, as a number below ``BASE ** 3``."""
    plain = F.regexp_replace(F.translate(text, UPPER, LOWER), "[0-9]", "0")
    characters = F.filter(F.split(plain, ""), lambda c: c != "")
    # 0 stands for the start, 1 for any character that is not told apart.
    codes = F.transform(characters, lambda c: F.instr(F.lit(SYMBOLS), c) + 1)
    one_before, two_before = F.concat(F.array(F.lit(0)), codes), F.concat(F.array(F.lit(0), F.lit(0)), codes)
    pairs = F.zip_with(codes, one_before, lambda c, b: b * BASE + c)
    return F.filter(F.zip_with(pairs, two_before, lambda p, a: a * BASE**2 + p), lambda g: g.isNotNull())


def _with_probability(table: DataFrame, n: str, name: str) -> DataFrame:
    """Add the Witten-Bell estimate of each gram's last character from the counts in column ``n``.

    A context that has seen u different characters in N places leaves the share
    u / (N + u) to the next shorter context.
    """
    gram = F.col("gram")
    table = table.withColumn(name, F.lit(1 / BASE))
    for length in (1, 2, 3):
        own = gram % BASE**length
        context = Window.partitionBy(F.floor(own / BASE))
        copies = BASE ** (3 - length)  # rows of the table in which each shorter gram stands
        table = table.withColumn("count", F.sum(n).over(Window.partitionBy(own)))
        table = table.withColumn("total", F.sum(n).over(context))
        table = table.withColumn("kinds", F.sum((F.col("count") > 0).cast("int")).over(context) / copies)
        known = (F.col("count") + F.col("kinds") * F.col(name)) / (F.col("total") + F.col("kinds"))
        table = table.withColumn(name, F.when(F.col("total") > 0, known).otherwise(F.col(name)))
    return table.drop("count", "total", "kinds")


def train_url_model(examples: DataFrame) -> DataFrame:
    """Log-likelihood ratio of accepted to rejected URLs for every gram: ``gram`` and ``ratio``.

    ``examples`` has ``text`` and ``verdict`` ("allow" or "block") and is counted whole.
    """
    counts = (
        examples.select("verdict", F.explode(_grams(F.col("text"))).alias("gram"))
        .groupBy("gram")
        .agg(F.count_if(F.col("verdict") == "allow").alias("allow"), F.count_if(F.col("verdict") == "block").alias("block"))
    )
    table = examples.sparkSession.range(BASE**3).select(F.col("id").cast("int").alias("gram"))
    table = table.join(counts, "gram", "left").fillna(0)
    table = _with_probability(_with_probability(table, "allow", "allowed"), "block", "blocked")
    return table.select("gram", F.ln(F.col("allowed") / F.col("blocked")).alias("ratio"))


def calibrated_threshold(scored: DataFrame) -> float:
    """The score that best divides allowed from blocked examples, each kind weighing the same.

    Looks at steps of a hundredth; 0 if one kind is missing.
    """
    steps = (
        scored.groupBy(F.round("score", 2).alias("step"))
        .agg(F.count_if(F.col("rule_verdict") == "allow").alias("allow"), F.count_if(F.col("rule_verdict") == "block").alias("block"))
    )
    # Scores lie between two fixed logarithms, so there are a few thousand steps at most.
    up_to, everything = Window.orderBy("step"), Window.partitionBy()
    errors = F.sum("allow").over(up_to) / F.sum("allow").over(everything) - F.sum("block").over(up_to) / F.sum("block").over(everything)
    both = (F.sum("allow").over(everything) > 0) & (F.sum("block").over(everything) > 0)
    best = steps.select("step", F.when(both, errors).alias("errors")).where("errors is not null")
    row = best.orderBy("errors", "step").first()
    return row["step"] + 0.005 if row else 0.0


def filter_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Judge the ``url`` of every page.

    ``rules`` maps rules, a host and the beginning of a path such as
    ``example.com/en/``, to "allow" or "block".  Returns ``page_id``, ``host``,
    ``path``, ``rule`` (the one that decided, or null), ``verdict`` and ``score``
    (log-likelihood ratio per character; null without host and path, which the
    statistics allow).
    """
    host, path = url_parts(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.lit(None).cast("string")
    for rule, decision in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(decision)).otherwise(verdict)

    urls = judged.select("host", "path", verdict.alias("rule_verdict")).distinct()
    urls = urls.withColumn("text", F.concat("host", "path"))
    held_out = F.pmod(F.xxhash64("text"), F.lit(HELD_OUT)) == 0
    model = train_url_model(urls.where(F.col("rule_verdict").isNotNull() & ~held_out).withColumnRenamed("rule_verdict", "verdict"))
    scores = stored(
        urls.select("host", "path", "rule_verdict", held_out.alias("held_out"), F.explode(_grams(F.col("text"))).alias("gram"))
        .join(F.broadcast(model), "gram")
        .groupBy("host", "path", "rule_verdict", "held_out")
        .agg(F.avg("ratio").alias("score")),
        "url-scores",
    )
    threshold = calibrated_threshold(scores.where("held_out and rule_verdict is not null"))
    by_method = F.when(F.col("score") < threshold, "block").otherwise("allow")
    return judged.join(scores.select("host", "path", "score"), ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce(verdict, by_method).alias("verdict"), "score"
    )
