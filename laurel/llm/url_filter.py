"""URL filter: explicit rules first, then a classifier on character n-grams.

A rule names a host and a path prefix. It fits its host and every subdomain
when the URL's path starts with the prefix; of the rules that fit, the longest
decides. A URL without a rule is judged by a logistic regression on the hashed
character n-grams of its host and path, trained with Spark ML from a small
table of labelled URLs. Judging is one pass over the table without a shuffle.

Defined cases: a null URL, or one without ``://``, has an empty host and path;
no rule fits it and the classifier judges the empty text.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SIZES = (2, 3, 4)  # lengths of the n-grams
FEATURES = 2**14
ALLOW, BLOCK = "allow", "block"

# Made-up URLs in the style of unwanted and of ordinary sites, for training.
_UNWANTED = (
    "spam-farm cheap-pills free-casino casino-bonus best-casino pills-online buy-pills cheap-meds poker-win "
    "xxx-videos adult-cams hot-singles free-porn win-prize click-bait link-farm seo-links payday-loans "
    "quick-loans fake-watches replica-bags crack-download free-warez torrent-hub lottery-win spam-blog "
    "viagra-shop bet-now slot-games get-rich-fast").split()
_ORDINARY = (
    "news weather library museum university garden kitchen travel history science music cinema health school "
    "city-council public-library open-data research-lab daily-news book-club bird-watch town-hall green-energy "
    "river physics journal theatre cooking mountain").split()


class Rule(NamedTuple):
    """Verdict for a host, its subdomains and the paths below a prefix."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def example_labels(spark: SparkSession) -> DataFrame:
    """A small labelled URL table (``url``, ``unwanted``) to start from."""
    places = ("www.{}.example.com/en/12", "{}.example.org/de/345.html", "m.{}.example.net/fr/6?page=2", "{}.com/")
    rows = [(f"https://{place.format(name)}", float(bad)) for bad, names in ((1, _UNWANTED), (0, _ORDINARY))
            for name in names for place in places]
    return spark.createDataFrame(rows, "url string, unwanted double").coalesce(1)


def split_url(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (urls.withColumn("host", lowered)
            .withColumn("path", F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)))


def _with_grams(split: DataFrame) -> DataFrame:
    return split.withColumn("_site", F.concat("host", "path"))


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the classifier on labelled URLs (``url``, ``unwanted`` 0 or 1)."""
    letters = RegexTokenizer(inputCol="_site", outputCol="_letters", pattern="(?s).", gaps=False)
    grams = [NGram(n=n, inputCol="_letters", outputCol=f"_grams{n}") for n in SIZES]
    hashed = [HashingTF(inputCol=f"_grams{n}", outputCol=f"_tf{n}", numFeatures=FEATURES, binary=True) for n in SIZES]
    joined = VectorAssembler(inputCols=[f"_tf{n}" for n in SIZES], outputCol="_features")
    model = LogisticRegression(featuresCol="_features", labelCol="unwanted", regParam=0.01, maxIter=50,
                               probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_predicted")
    return Pipeline(stages=[letters, *grams, *hashed, joined, model]).fit(_with_grams(split_url(labelled)))


def judge(urls: DataFrame, rules: Sequence[Rule], model: PipelineModel, threshold: float = 0.5) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``unwanted`` (probability) and ``verdict`` to every row."""
    kept = urls.drop("host", "path", "rule", "unwanted", "verdict")
    scored = model.transform(_with_grams(split_url(kept)))
    rule, verdict = F.lit(None).cast("string"), F.when(F.col("unwanted") >= threshold, BLOCK).otherwise(ALLOW)
    for r in sorted(rules, key=lambda r: len(r.name)):
        # The longest rule comes last and so is asked first.
        fits = (((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path))
        rule, verdict = F.when(fits, r.name).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    return (scored.withColumn("unwanted", vector_to_array("_probability")[1])
            .select(*[F.col(f"`{c}`") for c in kept.columns], "host", "path", rule.alias("rule"), "unwanted",
                    verdict.alias("verdict")))
