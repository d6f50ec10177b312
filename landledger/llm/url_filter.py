"""URL filters: rules for known sites, and a classifier for all others.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

GRAM_SIZES = (3, 4, 5)
HASHED_GRAMS = 1 << 14

#: Verdict, host and path: the path may be cut short; the longest fitting rule wins.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

#: Invented URLs of the kinds a corpus should leave out.
BLOCKED_URLS = """
http://cheap-pills.example/buy
https://www.cheap-pills-online.example/order-now
http://pills-discount.example/viagra
https://pharmacy-cheap.example/pills
http://cheap-watches.example/sale
https://best-casino.example/bonus
http://online-casino-win.example/play
https://www.poker-casino.example/jackpot
http://spam-farm.example/
https://link-farm.example/links
http://www.spam-links.example/
https://content-farm.example/generated
http://free-money.example/win
http://win-free-prize.example/claim
https://adult-xxx.example/video
http://xxx-porn.example/
https://hot-porn-tube.example/watch
http://fast-loans.example/payday
https://payday-loans-cheap.example/apply
http://crypto-doubler.example/invest
""".split()

#: Invented URLs of the kinds a corpus should keep.
ALLOWED_URLS = """
https://www.riverton-herald.example/local/flood
http://news.harbour.example/politics
https://blog.anderson.example/travel/
http://m.theatre.example/programme
https://library.orton.example/catalogue
https://www.stationhotel.example/rooms
http://gardening.example/roses.html
https://physics.northern-university.example/papers
https://blog.thornton.example/about
http://weather.example/today
https://recipes.hearth.example/soup
http://www.townhall.example/council
https://m.reading.example/books
http://history.easton.example/
https://docs.engineering.example/manual.html
http://blog.stone.example/masonry
https://www.hanover-times.example/sport
http://thread.example/sewing
https://museum.weston.example/exhibitions
http://health.clinic.example/advice
https://www.athens-tours.example/walks
http://nation.example/
https://forum.another.example/questions
http://herring.example/fishing.html
https://m.tinsley.example/
http://edinborough.example/map
https://blog.orchard.example/apples
http://therapy.example/courses
https://inland.example/canals.html
http://www.shelton.example/parish/
""".split()


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The small training table: url, and label 1 for URLs to block."""
    return spark.createDataFrame([(x, 1.0) for x in BLOCKED_URLS] + [(x, 0.0) for x in ALLOWED_URLS], "url string, label double")


def host_of(url: Column) -> Column:
    """From the first "://" to the next "/", "?", "#" or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """From the end of the host to the next "?", "#" or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path; the marks around them show where each one ends."""
    text = F.concat(F.lit("^"), host, F.lit("$"), path, F.lit("$"))
    return F.flatten(F.array(*[
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - (n - 1), F.lit(1))), lambda i, n=n: F.substring(text, i, n))
        for n in GRAM_SIZES]))


def train(labelled: DataFrame) -> PipelineModel:
    """Fits the classifier on ``labelled`` (url, label 1 to block). Rows with nulls are left out."""
    rows = labelled.dropna(subset=["url", "label"])
    rows = rows.select(F.col("label").cast("double"), _grams(host_of(F.col("url")), path_of(F.col("url"))).alias("grams"))
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=HASHED_GRAMS, binary=True)
    return Pipeline(stages=[hashing, LogisticRegression(regParam=0.01, maxIter=100)]).fit(rows)


def judge(pages: DataFrame, model: PipelineModel, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Adds to ``pages`` (page_id, url) the host, path, fitting rule, block score and verdict.

    A rule fits its host and all subdomains, where the path starts with the rule's.
    Without one the classifier decides: "block" from a score of 0.5. A null URL, or
    one without "://", has an empty host and path. ``rules`` is a short list that a
    person keeps; every row is held against all of it.
    """
    host, path = F.col("host"), F.col("path")
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    fitting = [F.when(((host == site) | host.endswith(f".{site}")) & path.startswith(start), F.struct(
        F.lit(site + start).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, site, start in sorted(rules, key=lambda r: -len(r[1] + r[2]))]
    none = F.lit(None).cast("struct<rule: string, verdict: string>")
    scored = model.transform(split.withColumns({"fit": F.coalesce(*fitting, none), "grams": _grams(host, path)}))
    score = vector_to_array("probability")[1]
    return scored.select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                         F.coalesce("fit.verdict", F.when(score >= 0.5, "block").otherwise("allow")).alias("verdict"),
                         score.alias("score"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether a corpus should take each page, by its URL alone."""
    return judge(spark.read.parquet(f"{sf_dir}/pages.parquet"), train(labelled_urls(spark)))
