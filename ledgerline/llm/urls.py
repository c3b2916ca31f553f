"""URL filter: allow and block rules by domain and path, and gradient-boosted trees for URLs that no rule fits.

The trees see only how a URL is written. They learn from the URLs that rules
decide. All of it runs as DataFrame expressions and Spark's own tree learner.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.arrowtext import read_columns
from ledgerline.session import shared_path
from ledgerline.sources.tables import read_table

#: Verdicts by domain and start of the path; the longest rule that fits decides.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
FEATURES = ("length", "host_length", "depth", "labels", "digit_share", "entropy", "parameters", "hyphens", "suffix_blocked", "suffix_share")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, lower-cased in A-Z, and path; both empty for null and where there is no `://`."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    before_query = F.regexp_extract(rest, r"(?s)^[^?#]*", 0)
    host = F.regexp_extract(before_query, r"(?s)^[^/]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.substr(before_query, F.length(host) + 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose domain is the host or above it and whose path begins the URL's; null if none is."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):  # the last that fits counts
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.when(fits, rule).otherwise(found)
    return found


def entropy(text: Column) -> Column:
    """Bits per character of a short text."""
    n = F.length(text)
    share = lambda c: (n - F.length(F.replace(text, c, F.lit("")))) / n
    return F.when(n > 0, F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda sum, c: F.when(c == "", sum).otherwise(
        sum - share(c) * F.log2(share(c))))).otherwise(0.0)


def lexical_features(rows: DataFrame, suffixes: dict[str, tuple[float, float]]) -> DataFrame:
    """Add FEATURES to rows with url, host and path; suffixes tells, per last part of a host, how often it is blocked and occurs."""
    url = F.coalesce("url", F.lit(""))
    n = F.greatest(F.length(url), F.lit(1))
    suffix = F.substring_index("host", ".", -1)

    def known(i: int, other: float) -> Column:
        pairs = [F.lit(x) for name, values in suffixes.items() for x in (name, float(values[i]))]
        return F.coalesce(F.try_element_at(F.create_map(*pairs), suffix), F.lit(other)) if pairs else F.lit(other)

    count = lambda text, what: F.coalesce(F.regexp_count(text, F.lit(what)), F.lit(0)).cast("double")
    values = (F.length(url), F.length("host"), count(F.col("path"), "/"), count(F.col("host"), r"\."), count(url, "[0-9]") / n, entropy(url),
              count(url, "[?&][^=&]+="), count(url, "-"), known(0, 0.5), known(1, 0.0))
    return rows.withColumns({f"_{name}": value.cast("double") for name, value in zip(FEATURES, values)})


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None, id_col: str = "page_id", url_col: str = "url",
               most_examples: int = 20_000, most_suffixes: int = 500) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict and block_score (null where a rule decides).

    The trees learn from at most about most_examples different URLs that a rule
    decides, and from the most_suffixes most frequent last parts of hosts. If
    the rules allow or block all of them, there is nothing to tell apart, and
    other URLs get that same verdict; `allow` if no rule fits any.
    """
    spark = pages.sparkSession
    rules = RULES if rules is None else rules
    host, path = split_url(F.col("url"))
    rows = read_columns(pages, page_id=id_col, url=url_col).withColumns({"host": host, "path": path})
    rows = rows.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    blocking = [rule for rule, verdict in rules.items() if verdict == "block"]
    rows = rows.withColumn("blocked", F.when(F.col("rule").isNotNull(), F.col("rule").isin(blocking).cast("double")))

    ruled = rows.where("rule is not null")
    by_suffix = (ruled.groupBy(F.substring_index("host", ".", -1).alias("suffix")).agg(F.avg("blocked").alias("blocked"), F.count("*").alias("n"))
                 .orderBy(F.desc("n"), "suffix").limit(most_suffixes).collect())
    total = sum(row.n for row in by_suffix)
    suffixes = {row.suffix: (row.blocked, row.n / total) for row in by_suffix}
    share = min(1.0, most_examples / max(total, 1))
    order = F.pmod(F.xxhash64("url"), F.lit(1_000_003)) < share * 1_000_003
    examples = shared_path(spark, "urls")
    assembler = VectorAssembler(inputCols=[f"_{name}" for name in FEATURES], outputCol="_features")
    (lexical_features(ruled.where(order).select("url", "host", "path", "blocked").distinct(), suffixes)
     .select("blocked", *assembler.getInputCols()).repartition(4).write.parquet(examples))
    known = spark.read.parquet(examples)
    classes = {row.blocked for row in known.select("blocked").distinct().collect()}
    columns = ("page_id", "host", "path", "rule", "verdict", "block_score")
    by_rule = F.when(F.col("blocked") == 1, "block").when(F.col("blocked") == 0, "allow")
    if len(classes) < 2:
        other = "block" if classes == {1.0} else "allow"
        return rows.withColumns({"verdict": F.coalesce(by_rule, F.lit(other)), "block_score": F.lit(None).cast("double")}).select(*columns)
    learner = GBTClassifier(labelCol="blocked", featuresCol="_features", predictionCol="_block", maxIter=15, maxDepth=4, stepSize=0.2, seed=1)
    trees = learner.fit(assembler.transform(known)).setProbabilityCol("_chances").setRawPredictionCol("_raw")
    judged = trees.transform(assembler.transform(lexical_features(rows, suffixes)))
    score = F.when(F.col("rule").isNull(), vector_to_array("_chances")[1])
    return judged.withColumns({"verdict": F.coalesce(by_rule, F.when(F.col("_block") == 1, "block").otherwise("allow")), "block_score": score}).select(*columns)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page under root may be used, by its URL."""
    return judge_urls(read_table(spark, root, "pages"))
