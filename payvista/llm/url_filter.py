"""URL filter: fixed rules first, then logistic regression on character n-grams.

A rule names a host and the beginning of a path, and holds for all subdomains.
Where no rule fits, a classifier decides. It hashes the runs of three to five
characters of host and path, and is trained from a small table of labelled URLs. All
steps are DataFrame functions and Spark's own estimators.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payvista.llm.staging import texts

# (rule, verdict); a rule is a host, a slash and the beginning of a path.
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"),
         ("com/de/", "block"))

# Invented examples of sites to leave out (gambling, pills, adverts, link farms, adult) and of ordinary ones.
UNWANTED = """
casino-royal.example.com/play best-casino.example.net/bonus online-casino-games.example.org/en/slots
casinowinner.example.com/ mega-win.example.net/jackpot/77 win-big-casino.example.com/en/12 www.poker-bets.example.org/join
free-bets-now.example.net/tips sport-bets.example.com/odds/3 bets24.example.org/live m.free-spins.example.com/go
free-slots.example.net/en/8 cheap-pills-online.example.com/buy www.pills-discount.example.net/order/5
cheap-meds.example.org/pills cheap-watches.example.com/replica buy-cheap.example.net/pills/blue diet-pills.example.com/
ads-server.example.com/click/9 track-ads.example.net/pixel www.ad-track.example.org/t/44 adstracker.example.com/en/1
click-track.example.net/ads popads.example.org/banner spam-links.example.com/a/b link-farm.example.net/page/9
www.spamfarm.example.org/seo seo-farm.example.com/links/22 content-farm.example.net/en/5 spam-blog.example.com/post
adult-videos.example.com/watch www.adult-dating.example.net/xxx xxx-adult.example.org/cams adult-x-cams.example.com/en/2
hot-xxx.example.net/free m.adultcams.example.com/live payday-loans.example.com/cash free-money.example.net/win
""".split()
ORDINARY = """
www.library.example.org/catalogue/12 blog.gardening.example.com/en/roses news.example.net/world/2024/05
m.weather.example.com/en/oslo www.university.example.org/research recipes.example.com/en/bread docs.python-notes.example.net/
history.example.org/fr/rome blog.travelling.example.com/es/peru museum.example.net/de/kunst www.thornton.example.com/en/671
shop.bicycles.example.com/de/123 hospital.example.org/contact m.railways.example.net/timetable www.election.example.org/results
another-story.example.com/en/45.html theatre.example.net/en/308 blog.mathematics.example.org/en/primes
physics.example.com/en/waves/ translation.example.net/fr/240 northern-lights.example.com/en/9?page=2 www.choir.example.org/
wiki.example.net/en/Moon the-reader.example.com/es/512 m.thesis.example.net/en/25 www.orchestra.example.com/en/148.html
kitchen.example.org/en/soup blog.history-of-art.example.net/en/960 letters.example.com/en/853/ city-council.example.org/en/7
forest.example.net/de/612 www.station.example.com/en/334/ essays.example.org/en/618 river.example.com/en/785.html
chess.example.net/en/231 blog.shipping.example.com/de/925 www.farmers-market.example.org/en/6 trackandfield.example.com/en/3
""".split()


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path, of a column of URLs; both empty without ``://``."""
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, group), F.lit("")) for group in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _with_ngrams(urls: DataFrame) -> DataFrame:
    grams = ", ".join(f"transform(sequence(1, greatest(length(_site) - {n - 1}, 1)), i -> substring(_site, i, {n}))"
                      for n in (3, 4, 5))
    return urls.withColumn("_site", F.concat(F.lit("^"), "host", "path", F.lit("$"))) \
        .withColumn("_ngrams", F.expr(f"concat({grams})")).drop("_site")


def train(labelled: DataFrame, buckets: int = 1 << 14) -> PipelineModel:
    """Fit the classifier on a small table of ``url`` and ``unwanted`` (1 or 0)."""
    host, path = host_and_path("url")
    steps = [HashingTF(inputCol="_ngrams", outputCol="_features", numFeatures=buckets, binary=True),
             LogisticRegression(featuresCol="_features", labelCol="unwanted", probabilityCol="_probability",
                                rawPredictionCol="_raw", predictionCol="_prediction", regParam=0.01)]
    return Pipeline(stages=steps).fit(_with_ngrams(labelled.select(host.alias("host"), path.alias("path"),
                                                                   F.col("unwanted").cast("double"))))


def example_urls(spark: SparkSession) -> DataFrame:
    """The library's own labelled URLs."""
    rows = [(f"https://{u}", 1) for u in UNWANTED] + [(f"https://{u}", 0) for u in ORDINARY]
    return spark.createDataFrame(rows, "url string, unwanted int").coalesce(1)


def filter_urls(pages: DataFrame, model: PipelineModel, rules: tuple = RULES) -> DataFrame:
    """``host``, ``path``, ``rule``, ``verdict`` and ``score`` for every row's ``url``.

    ``rules`` is a short list; the longest one that fits decides, whatever its
    verdict. ``rule`` is null where the classifier decided, which blocks from a
    ``score`` of 0.5 on. Null URLs and those without ``://`` have an empty host and
    path. Of the columns of ``pages`` only ``page_id`` is returned.
    """
    host, path = host_and_path("url")
    sites = _with_ngrams(pages.select("page_id", host.alias("host"), path.alias("path")))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        name, _, start = text.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith(f".{name}")) & F.col("path").startswith(f"/{start}")
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return (model.transform(sites).withColumn("score", vector_to_array("_probability")[1])
            .select("page_id", "host", "path", rule.alias("rule"),
                    F.coalesce(verdict, F.when(F.col("score") >= 0.5, "block").otherwise("allow")).alias("verdict"),
                    "score"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL may be used."""
    return filter_urls(texts(spark, root, "pages"), train(example_urls(spark)))
