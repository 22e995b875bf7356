"""Web addresses judged by pattern rules, which are looked up by their rarest word."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinseg.llm.joins import broadcast_if_small
from clinseg.session import cut_lineage
from clinseg.sources.tables import read_table

#: Rules for known sites; they come before all others.
SITE_RULES = ("@@||com/", "||example.com/en/", "@@||www.example.com/en/", "||net/es/", "||net/fr/")
#: Words that mark junk wherever they stand in a host or path.
JUNK_WORDS = (
    "ads", "adserver", "bets", "betting", "casino", "clickbait", "doorway", "escort", "jackpot", "linkfarm", "payday", "phishing",
    "pills", "poker", "popunder", "porn", "slots", "spam", "viagra", "warez", "xxx",
)

_WORD = "[A-Za-z0-9]+"
_EDGE = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, and from there up to ``?``, ``#`` or the end.

    A-Z is lower-cased in the host.  Both are empty for a null and for a text without ``://``.
    """
    start = F.coalesce(F.instr(url, "://"), F.lit(0))
    address = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.regexp_extract(address, r"\A[^/?#]*", 0)
    path = F.regexp_extract(address, r"\A[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def compiled_rules(rules: DataFrame) -> DataFrame:
    """``rule, priority`` with ``verdict``, ``pattern`` (the rule without its marks), ``regex`` and ``words``.

    ``words`` are those that every fitting address has as whole words.  A run of letters and digits beside a ``*`` or an
    open end may be a part of a longer word, so it isn't one of them.
    """
    allow = F.col("rule").startswith("@@")
    body = F.when(allow, F.substr("rule", F.lit(3))).otherwise(F.col("rule"))
    site = body.startswith("||")
    pattern = F.when(site, F.substr(body, F.lit(3))).otherwise(body)
    quoted = F.replace(pattern, F.lit("\\E"), F.lit("\\E\\\\E\\Q"))
    quoted = F.replace(F.replace(quoted, F.lit("*"), F.lit("\\E.*\\Q")), F.lit("^"), F.lit(f"\\E{_EDGE}\\Q"))
    regex = F.concat(F.when(site, r"(?s)\A(?:[^/]*\.)?\Q").otherwise(r"(?s)\Q"), quoted, F.lit("\\E"))
    closed = F.concat(F.when(site, "^").otherwise("*"), pattern, F.lit("*"))
    words = F.regexp_extract_all(closed, F.lit(f"(?<![A-Za-z0-9*]){_WORD}(?![A-Za-z0-9*])"), F.lit(0))
    return rules.filter(pattern != "").select(
        "rule", "priority", F.when(allow, "allow").otherwise("block").alias("verdict"), pattern.alias("pattern"), regex.alias("regex"), words.alias("words")
    )


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``priority`` and ``verdict`` of the ``url`` of each row.

    ``rules`` has ``rule`` and ``priority`` (a number).  A rule is a text to be found in host and path.  ``*`` stands for any
    characters and ``^`` for the edge of a word.  With ``||`` before it, it has to begin at the host or at one of the host's
    parent domains.  Rules that begin with ``@@`` allow, others block.  The rule of the smallest priority decides, of these
    the longest, then the one that allows.  An address without a fitting rule is allowed; its ``rule`` is null.

    An address fetches only rules whose rarest word it has, counted over all addresses, and only these run their regular
    expression.  A rule without a whole word is tried on every address.  Each address is judged once, however many rows have
    it.  All rows are kept, repeated ones too; columns of ``pages`` with a name of the result are replaced.  Null urls and
    those without ``://`` have an empty address.  Null and empty rules are ignored.
    """
    host, path = host_and_path(F.col("url"))
    found = ["host", "path", "rule", "priority", "verdict"]
    placed = pages.drop(*(x for x in pages.columns if x.lower() in found)).withColumns({"host": host, "path": path})
    addresses = cut_lineage(placed.select("host", "path").distinct())
    seen = F.array_append(F.array_distinct(F.regexp_extract_all(F.concat("host", "path"), F.lit(_WORD), F.lit(0))), F.lit(""))
    seen_words = addresses.select("host", "path", F.explode(seen).alias("word"))

    compiled = cut_lineage(compiled_rules(rules).distinct())
    choices = compiled.select("rule", "priority", F.explode("words").alias("word"))
    counts = seen_words.join(broadcast_if_small(choices.select("word").distinct()), "word").groupBy("word").count()
    rarest = choices.join(counts, "word", "left").groupBy("rule", "priority").agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "word")).alias("rarest"))
    index = cut_lineage(compiled.join(rarest, ["rule", "priority"], "left").withColumn("word", F.coalesce("rarest.word", F.lit(""))).drop("words", "rarest"))

    order = F.struct("priority", -F.length("pattern"), "verdict", "rule")
    decided = cut_lineage(
        seen_words.join(broadcast_if_small(index), "word")
        .filter(F.rlike(F.concat("host", "path"), F.col("regex")))
        .groupBy("host", "path")
        .agg(F.min(order).alias("first"))
        .select("host", "path", "first.rule", "first.priority", "first.verdict")
    )
    return placed.join(decided, ["host", "path"], "left").select(
        *(x for x in placed.columns), "rule", "priority", F.coalesce("verdict", F.lit("allow")).alias("verdict")
    )


def standard_rules(spark: SparkSession) -> DataFrame:
    """Rules for known sites, then those for junk words."""
    return spark.createDataFrame([(x, 0) for x in SITE_RULES] + [(f"^{x}^", 1) for x in JUNK_WORDS], "rule string, priority int")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each page, by its address: ``page_id, host, path, rule, verdict, junk_rule``.

    ``rule`` is the deciding one for known sites, without its marks, and ``junk_rule`` the one for junk words.
    """
    judged = judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), standard_rules(spark))
    site = F.when(F.col("priority") == 0, F.regexp_replace("rule", r"^(@@)?\|\|", ""))
    return judged.select("page_id", "host", "path", site.alias("rule"), "verdict", F.when(F.col("priority") == 1, F.col("rule")).alias("junk_rule"))
