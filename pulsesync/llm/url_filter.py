"""Allow or block pages by their address.

Rules name a host and the start of a path.  A rule fits its host, all
subdomains and every path that starts with its own; the longest fitting rule
decides.  Other pages are judged by a logistic regression on hashed character
n-grams of host and path, trained from a small table of labelled addresses.

Defined cases: an address that is null or has no ``://`` has an empty host and
path, and only the model judges it.  A label table without both classes is an
error.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (start of the address, verdict)
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)

GRAM_SIZES = (3, 4, 5)
FEATURES = 1 << 14
MAX_LABELS = 100_000  # labelled addresses the model is fitted on
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: str) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a column of addresses."""
    text = F.coalesce(F.col(url), F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(text, pattern, 1), UPPER, LOWER), F.regexp_extract(text, pattern, 2)


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; both null if none does."""

    def fits(rule: str) -> Column:
        rule_host, _, rule_path = rule.partition("/")
        return F.endswith(F.concat(F.lit("."), host), F.lit(f".{rule_host}")) & F.startswith(path, F.lit(f"/{rule_path}"))

    longest_first = sorted(rules, key=lambda r: (-len(r[0]), r[0]))
    return (
        F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule, _ in longest_first]),
        F.coalesce(*[F.when(fits(rule), F.lit(verdict)) for rule, verdict in longest_first]),
    )


def _grams(part: str, mark: str) -> Column:
    """Character n-grams of host or path, marked with where they come from."""
    text = F.concat(F.lit("^"), F.col(part), F.lit("$"))
    sizes = [
        F.when(F.length(text) >= n, F.transform(F.sequence(F.lit(1), F.length(text) - n + 1), lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n)))))
        .otherwise(F.array().cast("array<string>"))
        for n in GRAM_SIZES
    ]
    return F.concat(*sizes)


def _features(frame: DataFrame) -> DataFrame:
    grams = frame.withColumn("_grams", F.concat(_grams("host", "h"), _grams("path", "p")))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="_grams", outputCol="_features").transform(grams).drop("_grams")


def fit_url_model(labels: DataFrame, url_col: str = "url", blocked_col: str = "blocked") -> LogisticRegressionModel:
    """Fit on up to MAX_LABELS rows of an address and whether it is blocked."""
    host, path = url_parts(url_col)
    rows = labels.where(F.col(blocked_col).isNotNull()).select(host.alias("host"), path.alias("path"), F.col(blocked_col).cast("double").alias("label"))
    rows = _features(rows.orderBy(F.xxhash64("host", "path"), "label").limit(MAX_LABELS)).cache()
    classes = rows.select("label").distinct().count()
    if classes != 2:
        raise ValueError("the label table needs blocked and allowed addresses")
    model = LogisticRegression(featuresCol="_features", labelCol="label", regParam=0.01, maxIter=60).fit(rows)
    rows.unpersist()
    return model


def judged_pages(pages: DataFrame, model: LogisticRegressionModel, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Id, host, path, the fitting rule and the verdict of every page."""
    host, path = url_parts(url_col)
    parts = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    rule, ruled = fitting_rule(F.col("host"), F.col("path"))
    scored = model.setPredictionCol("_blocked").transform(_features(parts))
    learned = F.when(F.col("_blocked") == 1, "block").otherwise("allow")
    return scored.select(id_col, "host", "path", rule.alias("rule"), F.coalesce(ruled, learned).alias("verdict"))
