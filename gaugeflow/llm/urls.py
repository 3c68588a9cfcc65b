"""Filtering pages by their address.

Rules for hosts and paths judge the addresses they fit. From these, two character
models are learned, one of accepted and one of blocked addresses. The other
addresses go by which model finds them likelier, per character, with the line drawn
where it separates the judged addresses best.

The models predict a character from up to two before it, falling back to shorter
contexts where long ones are rare. Characters are reduced to a small alphabet, so a
model has at most ``len(ALPHABET) ** 3`` entries however many addresses there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.session import materialize

#: Characters that the models tell apart; digits count as 0, all others as *.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0/.-_?=&%*^$"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
VERDICTS = ("allow", "block")

#: Longest fitting rule wins. A rule fits its host, all hosts below it, and paths that begin with its path.
RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z lower-cased; empty for other texts."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, UPPER.lower()), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judged(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Adds ``host``, ``path``, and the ``rule`` and ``ruled`` verdict of the longest fitting rule, else null."""
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = text.partition("/")
        fits = ((F.col("host") == name) | F.endswith("host", F.lit("." + name))) & F.startswith("path", F.lit(slash + rest))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    found = pages.withColumn("host", host(F.col("url"))).withColumn("path", path(F.col("url")))
    return found.withColumn("rule", rule).withColumn("ruled", verdict)


def groups(url: Column) -> Column:
    """Each character of an address after its scheme with the two before it, as a number below ``len(ALPHABET) ** 3``."""
    text = F.lower(F.regexp_replace(url, r"(?s)^.*?://", ""))
    text = F.regexp_replace(F.regexp_replace(text, "[0-9]", "0"), r"[^a-z0/.\-_?=&%]", "*")
    whole = F.concat(F.lit("^^"), text, F.lit("$"))
    one = F.transform(F.filter(F.split(whole, ""), lambda c: c != ""), lambda c: F.position(c, F.lit(ALPHABET)) - 1)
    k = len(ALPHABET)
    return F.transform(
        F.slice(one, 3, F.size(one) - 2), lambda c, i: (F.get(one, i) * k + F.get(one, i + 1)) * k + c
    )


def character_ratios(known: DataFrame, strength: float = 4.0) -> Column:
    """For each group of three characters, the log ratio of the last one's chance in accepted and blocked addresses.

    ``known`` has the columns grams and ruled. The result is a constant array, one entry for every
    possible group; those that no address has stay 0.
    """
    k = len(ALPHABET)
    counts = known.select("ruled", F.explode("grams").alias("gram")).groupBy("gram").agg(*_per_verdict())
    table = counts.withColumns(
        {"long": F.floor(F.col("gram") / k), "short": F.floor(F.col("gram") / k) % k, "last": F.col("gram") % k}
    )
    everything = Window.partitionBy(F.lit(0))
    for v in VERDICTS:

        def total(*by: str, v: str = v) -> Column:
            return F.sum(v).over(Window.partitionBy(*by) if by else everything)

        chance = (total("last") + 1) / (total() + k)
        chance = (total("short", "last") + strength * chance) / (total("short") + strength)
        table = table.withColumn(f"{v} chance", (F.col(v) + strength * chance) / (total("long") + strength))
    ratios = ["0"] * k**3
    for r in table.select("gram", F.log(F.col("allow chance") / F.col("block chance")).alias("ratio")).collect():
        ratios[r.gram] = f"{r.ratio:.4f}"
    return F.split(F.lit(",".join(ratios)), ",").cast("array<double>")


def _per_verdict() -> list[Column]:
    return [F.count_if(F.col("ruled") == v).alias(v) for v in VERDICTS]


def best_cut(scores: DataFrame, width: float = 0.01, limit: int = 1000) -> float:
    """The score that separates the rules' own verdicts best: highest sum of the shares on their right sides.

    Scores are counted in at most ``2 * limit + 1`` bins, whatever the number of addresses.
    """
    place = F.greatest(F.lit(-limit), F.least(F.lit(limit), F.round(F.col("score") / width)))
    bins = scores.where("ruled is not null").groupBy(place.alias("bin")).agg(*_per_verdict())
    whole = Window.partitionBy(F.lit(0))
    below = whole.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)

    def share(v: str) -> Column:
        return F.coalesce(F.try_divide(F.sum(v).over(below), F.sum(v).over(whole)), F.lit(0))

    middle = (F.col("bin") + F.coalesce(F.lag("bin").over(whole.orderBy("bin")), F.col("bin") - 1)) / 2
    best = bins.select(middle.alias("cut"), (share("block") - share("allow")).alias("gain")).orderBy(F.desc("gain"), "cut").first()
    return best.cut * width if best else 0.0


def address_verdicts(pages: DataFrame, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """The pages with ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (allow or block).

    The rule's verdict holds where one fits; elsewhere that of the character models. Addresses that
    are null or have no ``://`` have an empty host and path and no rule; a null address is blocked.
    Rows repeat as in the input; existing columns with the names of results are replaced.
    """
    known = judged(pages, rules)
    grams = groups(F.col("url"))
    learned = materialize(known.select("ruled", grams.alias("grams")))
    ratios = character_ratios(learned)

    def score(of: Column) -> Column:
        return F.aggregate(of, F.lit(0.0), lambda s, g: s + F.get(ratios, g)) / F.greatest(F.size(of), F.lit(1))

    cut = best_cut(learned.where("ruled is not null").select("ruled", score(F.col("grams")).alias("score")))
    scored = known.withColumn("grams", grams).withColumn("score", score(F.col("grams")))
    own = F.when(F.col("score") >= cut, "allow").otherwise("block")
    return scored.withColumn("verdict", F.coalesce("ruled", own)).drop("ruled", "grams")


def page_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the address of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return address_verdicts(pages).select("page_id", "host", "path", "rule", "verdict", "score")
