"""Allow or block web addresses by rules, and by a model where no rule fits.

Rules name a host and the beginning of a path, such as ``example.org/en/``; they
also hold for all subdomains, and the longest fitting rule decides.  Addresses
that no rule covers are judged by a logistic regression on hashed runs of
characters of host and path.  It learns from a small labelled table, by default
the addresses that the rules cover.

Only DataFrame functions and Spark ML are used, so no address leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.operators.joins import materialize

RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
# Most labelled addresses the model is fitted on.
SAMPLE_ADDRESSES = 20_000
_RUN_LENGTHS = (3, 4, 5)
_BUCKETS = 1 << 14


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both are empty if it is null or has no ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, letters, letters.lower()), path


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that covers the address, or null."""
    cases = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, start = rule.partition("/")
        covers = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        cases = F.when(covers, F.lit(rule)).otherwise(cases)
    return cases


def _runs(host: Column, path: Column) -> Column:
    """All runs of three to five characters of the host and of the path, marked by where they stand."""

    def of(text: Column, mark: str) -> Column:
        framed = F.concat(F.lit("^"), text, F.lit("$"))
        # Looking ahead finds runs that overlap, in one pass over the text.
        runs = [F.regexp_extract_all(framed, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in _RUN_LENGTHS]
        return F.transform(F.concat(*runs), lambda run: F.concat(F.lit(mark), run))

    return F.concat(of(host, "h"), of(path, "p"))


def judge_addresses(pages: DataFrame, rules: Mapping[str, str] = RULES, labelled: DataFrame | None = None,
                    most: int = SAMPLE_ADDRESSES) -> DataFrame:
    """One row ``(page_id, host, path, rule, verdict, blocked_score)`` per row of ``pages(page_id, url, ...)``.

    ``labelled(url, verdict)`` may supply other training addresses.  At most
    ``most`` are used, chosen by a hash of the address.  If they all have the same
    verdict, it holds for every address without a rule; without any, such
    addresses are allowed.  An address that is null or has no host is judged
    like any other, with an empty host and path.
    """
    def parsed(frame: DataFrame, *more: str | Column) -> DataFrame:
        host, path = host_and_path(F.col("url"))
        return frame.select(*more, host.alias("host"), path.alias("path"))

    judged = parsed(pages, "page_id").withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.create_map()
    known = F.element_at(by_rule, F.col("rule")) if rules else F.lit(None).cast("string")
    if labelled is None:
        examples = judged.where("rule is not null").select("host", "path", known.alias("verdict"))
    else:
        examples = parsed(labelled.where("verdict in ('allow', 'block')"), "verdict")
    examples = materialize(examples.distinct().orderBy(F.xxhash64("host", "path"), "host", "path", "verdict").limit(most))
    verdicts = sorted(r.verdict for r in examples.select("verdict").distinct().collect())
    if len(verdicts) < 2:
        only = verdicts[0] if verdicts else "allow"
        return judged.select("page_id", "host", "path", "rule", F.coalesce(known, F.lit(only)).alias("verdict"),
                             F.lit(float(only == "block")).alias("blocked_score"))

    hashing = HashingTF(inputCol="runs", outputCol="features", numFeatures=_BUCKETS, binary=True)
    features = lambda frame: hashing.transform(frame.withColumn("runs", _runs(F.col("host"), F.col("path")))).drop("runs")
    model = LogisticRegression(regParam=0.001, maxIter=30).fit(
        features(examples).withColumn("label", (F.col("verdict") == "block").cast("double"))
    )
    scored = model.transform(features(judged)).withColumn("blocked_score", F.get(vector_to_array("probability"), F.lit(1)))
    guess = F.when(F.col("blocked_score") > 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce(known, guess).alias("verdict"), "blocked_score")
