"""URL filtering: a rule list first, and association rules mined from it for the rest."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.llm.columns import ascii_lower

FIT_URLS = 50_000      # labelled urls that the rules are mined from, at most
MIN_SUPPORT = 0.01     # share of the labelled urls that hold a combination of tokens
MIN_CONFIDENCE = 0.9   # share of a combination's urls that are blocked

BLOCKED = "verdict=block"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of a url; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(text, parts, 1)), F.regexp_extract(text, parts, 2)


def listed_rule(host: Column, path: Column, rules: list[tuple[str, str, str]], field: int | None = None) -> Column:
    """The longest fitting rule of ``(verdict, host, path)``, as text or as one of its fields."""
    longest_first = sorted(rules, key=lambda r: (-len(r[1] + r[2]), -len(r[1]), r))
    return F.coalesce(*[
        F.when(((host == h) | host.endswith("." + h)) & path.startswith(p), F.lit(h + p if field is None else (verdict, h, p)[field]))
        for verdict, h, p in longest_first], F.lit(None).cast("string"))


def _tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of a url: each part of the host, its dashed words, and path parts without digits."""
    words = F.split(F.concat_ws(".", host, F.translate(host, "-", ".")), r"\.")
    folders = F.filter(F.split(path, "/"), lambda x: ~x.rlike("[0-9]"))
    tokens = F.concat(F.transform(words, lambda x: F.concat(F.lit("host="), x)),
                      F.transform(folders, lambda x: F.concat(F.lit("path="), x)))
    return F.array_sort(F.array_distinct(F.filter(tokens, lambda x: ~x.endswith("="))))


def _blocking_combinations(labelled: DataFrame) -> DataFrame:
    """``needs``: token combinations that predict a block, mined by FP-growth."""
    sample = labelled.orderBy(F.xxhash64("tokens", "row"), "row").limit(FIT_URLS)
    items = sample.select(F.when(F.col("listed") == "block", F.array_append("tokens", F.lit(BLOCKED)))
                          .otherwise(F.col("tokens")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=MIN_SUPPORT, minConfidence=MIN_CONFIDENCE).fit(items)
    return (model.associationRules.where(F.col("consequent") == F.array(F.lit(BLOCKED)))
            .select(F.array_sort("antecedent").alias("needs")).distinct())


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Allow or block every page by its url.

    ``rules`` are ``(verdict, host, path)``; a rule fits its host and all subdomains where the
    url's path starts with the rule's, and the longest one wins. Urls that fit no rule are judged
    by association rules: FP-growth mines the token combinations that go with a block among the
    urls that the list decides, and a url that holds one whole combination is blocked.

    Reads ``page_id`` and ``url``; returns ``page_id, host, path, rule, verdict``, one row per
    input row. Null urls and urls without ``://`` have an empty host and path and are allowed.
    """
    host, path = host_and_path(F.col("url").cast("string"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = split.select("*", listed_rule(F.col("host"), F.col("path"), rules).alias("rule"),
                          listed_rule(F.col("host"), F.col("path"), rules, 0).alias("listed"),
                          _tokens(F.col("host"), F.col("path")).alias("tokens"))
    needs = _blocking_combinations(judged.where("listed is not null").withColumn("row", F.col("page_id")))
    # Inverted index: each combination is filed under one of its tokens; a url looks up its own
    # tokens and then checks the whole combination. Equal token sets are looked up once.
    index = needs.select(F.element_at("needs", -1).alias("token"), "needs")
    open_sets = judged.where("listed is null").select("tokens").distinct()
    hits = (open_sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
            .where(F.size(F.array_except("needs", "tokens")) == 0)
            .select("tokens", F.lit("block").alias("mined")).distinct())
    return judged.join(hits, "tokens", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("listed", "mined", F.lit("allow")).alias("verdict"))
