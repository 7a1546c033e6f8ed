"""Judge web addresses by site rules and by the words in their names.

Host names often join words without a gap. A unigram model of the words in page
titles splits them: Viterbi picks the most probable split. A multinomial naive
Bayes model then scores the words of host and path.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table

# (verdict, rule). A rule is a host, which includes its subdomains, and the
# beginning of a path.
SITE_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

# Words that mark a host as one to block when the model is trained.
BLOCK_WORDS = (
    "adult", "ads", "bet", "bets", "betting", "bingo", "casino", "cheap", "dating", "escort", "farm", "free", "gambling", "jackpot",
    "loan", "loans", "lottery", "nude", "pharmacy", "pills", "poker", "porn", "replica", "sex", "slots", "spam", "torrent",
    "track", "tracker", "viagra", "warez", "win", "xxx",
)

# Added to the found and the expected count of each word.
UNSEEN = 0.25

# Letters in the longest word that a host name is searched for: a whole label.
LONGEST_WORD = 63


def split_url(url: str) -> tuple[Column, Column]:
    """Lower-cased host, and path without query and fragment; empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), upper, lower)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def site_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; NULL if none does."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def title_words(pages: DataFrame, html: str = "html") -> DataFrame:
    """How often each word occurs in page titles: ``word``, ``n``."""
    title = F.lower(F.regexp_extract(F.coalesce(F.col(html), F.lit("")), r"(?is)<title[^>]*>([^<]*)", 1))
    words = F.explode(F.regexp_extract_all(title, F.lit("[a-z]+"), F.lit(0)))
    return pages.select(words.alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def best_split(name: str, counts: dict[str, int], total: float) -> list[str]:
    """Viterbi: the split of ``name`` into words with the highest product of probabilities.

    An unknown word of n letters counts as 10 / (total * 10^n), so that it is
    rather kept whole than split into letters.
    """
    best, start = [0.0], [0]
    for end in range(1, len(name) + 1):
        options = []
        for at in range(max(0, end - LONGEST_WORD), end):
            seen = counts.get(name[at:end])
            score = math.log(seen / total) if seen else math.log(10 / total) - (end - at) * math.log(10)
            options.append((best[at] + score, -at))
        score, at = max(options)
        best.append(score)
        start.append(-at)
    words, end = [], len(name)
    while end:
        words.append(name[start[end] : end])
        end = start[end]
    return words[::-1]


def segment(names: DataFrame, words: DataFrame) -> DataFrame:
    """``name`` and its ``words``, for distinct lower-case names.

    Each name is joined with the counts of those of its substrings that are words,
    so no task needs the whole vocabulary.
    """
    total = float((words.agg(F.sum("n")).first()[0] or 0) + 1)
    substrings = F.expr(
        f"explode(flatten(transform(sequence(1, length(name)), i -> transform(sequence(1, least({LONGEST_WORD}, "
        "length(name) - i + 1)), n -> substring(name, i, n)))))"
    )
    parts = names.where("name != ''").select("name", substrings.alias("word")).distinct()
    known = parts.join(words, "word").groupBy("name").agg(F.collect_list(F.struct("word", "n")).alias("known"))

    def split(batches):
        for batch in batches:
            found = [
                best_split(name, {k["word"]: k["n"] for k in known or []}, total)
                for name, known in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], names=["name", "words"])

    return names.where("name != ''").join(known, "name", "left").mapInArrow(split, "name string, words array<string>")


def word_weight(bad: Column, good: Column, all_bad: int, all_good: int) -> Column:
    """How much a word speaks for blocking: the log of its odds between the two classes.

    In each class, the word's count is compared with the count that its share of all
    words leads to expect, and both are raised by ``UNSEEN``. So a rare word that no
    example to block has says next to nothing, however large the table is.
    """
    share = all_bad / ((all_bad + all_good) or 1)
    excess = lambda n, part: F.log((n + UNSEEN) / ((bad + good) * part + UNSEEN))
    return excess(bad, share) - excess(good, 1 - share)


def judge_urls(
    pages: DataFrame, words: DataFrame, url: str = "url", rules=SITE_RULES, block_words: Sequence[str] = BLOCK_WORDS
) -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that fits and the ``verdict``.

    Where no rule fits, naive Bayes decides. It is trained on all addresses, with
    those as examples to block whose host has one of ``block_words``. NULL
    addresses and those without ``://`` have no words and are allowed. Columns of
    the same names are replaced.
    """
    host, path = split_url(url)
    letters = lambda c: F.array_join(F.regexp_extract_all(F.lower(c), F.lit("[a-z]+"), F.lit(0)), " ")
    added = ("host", "path", "rule", "verdict")
    kept = [c for c in pages.columns if c.lower() not in added]
    parsed = pages.select(*[F.col(f"`{c}`") for c in kept], host.alias("host"), path.alias("path"))

    # Addresses that differ in digits or query only have the same words.
    kinds = materialize(parsed.select("host", letters(F.col("path")).alias("__words")).groupBy("host", "__words").agg(F.count("*").alias("n")))
    hosts = kinds.select("host").distinct().withColumn("name", F.explode(F.regexp_extract_all("host", F.lit("[a-z]+"), F.lit(0))))
    lexicon = words.union(words.sparkSession.createDataFrame([(w, 10) for w in block_words], "word string, n bigint"))
    lexicon = lexicon.groupBy("word").agg(F.sum("n").alias("n"))
    split = segment(hosts.select("name").distinct(), lexicon)
    host_words = hosts.join(split, "name").groupBy("host").agg(F.flatten(F.collect_list("words")).alias("host_words"))
    kinds = kinds.join(host_words, "host", "left").select(
        "host", "__words", "n",
        F.concat(F.coalesce("host_words", F.array().cast("array<string>")), F.filter(F.split("__words", " "), lambda w: w != "")).alias("tokens"),
        F.coalesce(F.arrays_overlap("host_words", F.lit(list(block_words))), F.lit(False)).alias("bad"),
    )
    kinds = materialize(kinds)

    tokens = kinds.select("host", "__words", "n", "bad", F.explode("tokens").alias("token"))
    counts = materialize(tokens.groupBy("token").agg(
        F.sum(F.when(F.col("bad"), F.col("n")).otherwise(0)).alias("b"), F.sum(F.when(F.col("bad"), 0).otherwise(F.col("n"))).alias("a")
    ))
    b, a = counts.agg(F.sum("b"), F.sum("a")).first()
    bad, good = kinds.agg(F.sum(F.when(F.col("bad"), F.col("n"))), F.sum(F.when(~F.col("bad"), F.col("n")))).first()
    prior = math.log(((bad or 0) + 1) / ((good or 0) + 1))
    weights = counts.select("token", word_weight(F.col("b"), F.col("a"), b or 0, a or 0).alias("weight"))
    scores = tokens.join(weights, "token").groupBy("host", "__words").agg((F.sum("weight") + prior).alias("score"))

    ruled = parsed.withColumn("__rule", site_rule(F.col("host"), F.col("path"), rules)).withColumn("__words", letters(F.col("path")))
    verdict = F.when(F.col("score") > 0, F.lit("block")).otherwise(F.lit("allow"))
    return ruled.join(scores, ["host", "__words"], "left").select(
        *[f"`{c}`" for c in kept], "host", "path", F.col("__rule.rule").alias("rule"), F.coalesce("__rule.verdict", verdict).alias("verdict")
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's address."""
    pages = read_table(spark, tables_dir, "pages")
    return judge_urls(pages.select("page_id", "url"), title_words(pages)).select("page_id", "host", "path", "rule", "verdict")
