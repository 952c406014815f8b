"""Statistics over daily returns: correlation, beta, clustering and next-bar prediction.

Returns are the close-to-previous-close percent change per symbol, numeric
values only, one per symbol and UTC day (the later instant when a day is
stored twice). Every statistic is a set of aggregates (counts, sums,
covariances) over grouped rows; only bounded objects reach the driver: the
k centroids of the clustering and the fitted coefficients of the model.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.columns import is_number, number_or_null, percent_change, utc_date


def numeric_daily_returns(bars: DataFrame) -> DataFrame:
    """(symbol, day, ts, ret): numeric returns, one per symbol and UTC day (latest instant)."""
    w = Window.partitionBy("symbol").orderBy("trading_date")
    rows = (bars.select("symbol", "trading_date", "close")
            .withColumn("ret", percent_change("close", F.lag("close").over(w)))
            .filter(is_number("ret"))
            .withColumn("day", utc_date("trading_date")))
    per_day = rows.groupBy("symbol", "day").agg(F.max_by("ret", "trading_date").alias("ret"))
    return per_day


def top_volume_symbols(bars: DataFrame, n: int = 100) -> DataFrame:
    """The n symbols with the largest sum of numeric volume, ties by symbol."""
    sums = bars.groupBy("symbol").agg(F.sum(number_or_null("volume")).alias("vol"))
    return sums.orderBy(F.col("vol").desc_nulls_last(), F.col("symbol").asc()).limit(n).select("symbol")


def return_correlation(bars: DataFrame, n: int = 100, min_days: int = 20) -> DataFrame:
    """Pearson correlation of daily returns for every pair of the n most traded symbols.

    The set has a fixed size n, so a day contributes at most n (n - 1) / 2
    pairs however large the table grows; pairs are joined on the day and
    aggregated with combinable moments. Pairs without a common day have 0 days.
    """
    chosen = F.broadcast(top_volume_symbols(bars, n))
    every = (chosen.select(F.col("symbol").alias("symbol_a"))
             .join(chosen.select(F.col("symbol").alias("symbol_b")), F.col("symbol_a") < F.col("symbol_b")))
    rets = numeric_daily_returns(bars).join(chosen, "symbol", "left_semi")
    a = rets.select(F.col("symbol").alias("symbol_a"), "day", F.col("ret").alias("x"))
    b = rets.select(F.col("symbol").alias("symbol_b"), "day", F.col("ret").alias("y"))
    pairs = a.join(b, "day").filter(F.col("symbol_a") < F.col("symbol_b"))
    agg = pairs.groupBy("symbol_a", "symbol_b").agg(
        F.count(F.lit(1)).alias("days"), F.covar_pop("x", "y").alias("cov"),
        F.stddev_pop("x").alias("sx"), F.stddev_pop("y").alias("sy"))
    corr = F.when(F.col("days") >= min_days, F.try_divide("cov", F.col("sx") * F.col("sy")))
    return (every.join(agg, ["symbol_a", "symbol_b"], "left")
            .select("symbol_a", "symbol_b", F.coalesce("days", F.lit(0)).alias("days"), corr.alias("corr")))


def market_beta(bars: DataFrame, min_days: int = 20) -> DataFrame:
    """Each symbol's beta, alpha and r-squared against the equal-weight market return.

    The market series has one row per day, which AQE broadcasts back to the
    returns; the regression is a set of per-symbol moments.
    """
    rets = numeric_daily_returns(bars)
    market = rets.groupBy("day").agg(F.avg("ret").alias("m"))
    joined = rets.join(market, "day")
    agg = joined.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("days"), F.covar_pop("ret", "m").alias("cov"),
        F.var_pop("m").alias("vm"), F.avg("ret").alias("mr"), F.avg("m").alias("mm"),
        F.var_pop("ret").alias("vr"))
    ok = (F.col("days") >= min_days) & (F.col("vm") > 0)
    beta = F.try_divide("cov", "vm")
    return agg.select("symbol", "days",
                      F.when(ok, beta).alias("beta"),
                      F.when(ok, F.col("mr") - beta * F.col("mm")).alias("alpha"),
                      F.when(ok, F.try_divide(F.col("cov") * F.col("cov"), F.col("vm") * F.col("vr"))).alias("r2"))


FEATURES = ["f_mean", "f_vol", "f_size"]


def cluster_features(bars: DataFrame, min_returns: int = 20) -> DataFrame:
    """Standardized (mean return, return volatility, log mean volume) per qualifying symbol."""
    rets = numeric_daily_returns(bars).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), F.avg("ret").alias("mean_ret"), F.stddev_samp("ret").alias("sd_ret"))
    vols = bars.groupBy("symbol").agg(F.avg(number_or_null("volume")).alias("mean_vol"))
    raw = (rets.filter(F.col("n") >= min_returns).join(vols, "symbol")
           .select("symbol", F.col("mean_ret").alias("x0"), F.col("sd_ret").alias("x1"),
                   F.log1p("mean_vol").alias("x2")))
    raw = raw.na.drop(subset=["x0", "x1", "x2"]).persist()
    moments = raw.agg(*[F.avg(f"x{i}").alias(f"m{i}") for i in range(3)],
                      *[F.stddev_samp(f"x{i}").alias(f"s{i}") for i in range(3)]).first()
    cols = []
    for i, name in enumerate(FEATURES):
        mean, sd = moments[f"m{i}"], moments[f"s{i}"]
        if mean is None or sd is None or not sd > 0:
            cols.append(F.lit(0.0).alias(name))
        else:
            cols.append(((F.col(f"x{i}") - F.lit(mean)) / F.lit(sd)).alias(name))
    return raw.select("symbol", *cols)


def _nearest(centroids: list[tuple[int, list[float]]]):
    """Expression for the index of the nearest centroid (first on ties)."""
    dist = [(cid, sum((F.col(f) - F.lit(c[j])) ** 2 for j, f in enumerate(FEATURES)))
            for cid, c in centroids]
    best = F.least(*[d for _, d in dist]) if len(dist) > 1 else dist[0][1]
    expr = None
    for cid, d in dist:
        expr = F.when(d == best, F.lit(cid)) if expr is None else expr.when(d == best, F.lit(cid))
    return expr


def kmeans_fixed_point(features: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Assign symbols to at most k clusters at a fixed point of the k-means rule.

    Spark ML's k-means|| gives the starting centres; Lloyd rounds then run
    until no symbol changes cluster, so every centroid is the mean of its
    members and every member is nearest its own centroid. Should rounding make
    the centroids come back to an earlier state, that is an error. Only the k
    centroids are collected per round; the assignment stays distributed and
    is checkpointed every few rounds to keep the plan short.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    features = features.persist()
    distinct = features.select(*FEATURES).distinct().count()
    if distinct == 0:
        features.unpersist()
        return features.select("symbol", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")).limit(0)
    k = max(1, min(k, distinct))
    vec = VectorAssembler(inputCols=FEATURES, outputCol="v").transform(features)
    model = KMeans(k=k, seed=seed, featuresCol="v", maxIter=50, tol=1e-9).fit(vec)
    centroids = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    assigned = features.withColumn("cluster", _nearest(centroids))
    earlier = set()
    for round_no in itertools.count():
        means = assigned.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in FEATURES]).collect()
        centroids = sorted((int(r["cluster"]), [float(r[f]) for f in FEATURES]) for r in means)
        nxt = assigned.withColumn("next", _nearest(centroids))
        state = repr(centroids)
        if round_no % 5 == 4:
            nxt = nxt.checkpoint()
        changed = nxt.filter(F.col("next") != F.col("cluster")).limit(1).count()
        assigned = nxt.drop("cluster").withColumnRenamed("next", "cluster")
        if changed == 0:
            break
        if state in earlier:
            raise RuntimeError("the clusters do not settle")
        earlier.add(state)
    cmap = {cid: c for cid, c in centroids}
    dist = None
    for cid, c in cmap.items():
        d = F.sqrt(sum((F.col(f) - F.lit(c[j])) ** 2 for j, f in enumerate(FEATURES)))
        dist = F.when(F.col("cluster") == cid, d) if dist is None else dist.when(F.col("cluster") == cid, d)
    out = assigned.select("symbol", F.col("cluster").cast("int"), dist.alias("distance"))
    return out


def symbol_clusters(bars: DataFrame, k: int = 8) -> DataFrame:
    """Eight clusters of symbols by return, volatility and traded volume."""
    return kmeans_fixed_point(cluster_features(bars), k)


LAGS = 5


def usable_bar_rows(bars: DataFrame) -> DataFrame:
    """Bars whose four prices are positive numbers, with lagged features and next-bar labels."""
    prices = ["open", "high", "low", "close"]
    ok = None
    for p in prices:
        cond = is_number(p) & (F.col(p) > 0)
        ok = cond if ok is None else ok & cond
    rows = bars.select("symbol", "trading_date", *prices).filter(ok)
    w = Window.partitionBy("symbol").orderBy("trading_date")
    rows = rows.withColumn("idx", F.row_number().over(w)).withColumn(
        "n_rows", F.count(F.lit(1)).over(Window.partitionBy("symbol")))
    lc = F.log("close")
    feats = [(lc - F.log(F.lag("close", i).over(w))).alias(f"r{i}") for i in range(1, LAGS + 1)]
    rows = rows.select("*", *feats,
                       (F.log("high") - F.log("low")).alias("range"),
                       (lc - F.log("open")).alias("body"),
                       (F.log(F.lead("close").over(w)) - lc).alias("y_close"),
                       (F.log(F.lead("open").over(w)) - lc).alias("y_open"),
                       F.lead("close").over(w).alias("next_close"))
    return rows


FEATURE_COLS = [f"r{i}" for i in range(1, LAGS + 1)] + ["range", "body"]


def _fit(train: DataFrame, label: str):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression
    vec = VectorAssembler(inputCols=FEATURE_COLS, outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol=label, predictionCol=f"p_{label}",
                          regParam=1e-4, elasticNetParam=0.0, standardization=True)
    return vec, lr.fit(vec.transform(train))


def _predict(vec, models, rows: DataFrame) -> DataFrame:
    out = vec.transform(rows)
    for m in models:
        out = m.transform(out)
    return out.drop("features")


def _close_errors(scored: DataFrame, weight: float):
    """Mean absolute percentage errors of close, with the model at ``weight`` and with the previous close."""
    predicted = F.col("close") * F.exp(F.lit(weight) * F.col("p_y_close"))
    model, base = (F.abs(p - F.col("next_close")) / F.col("next_close") for p in (predicted, F.col("close")))
    return scored.select("trading_date", model.alias("model"), base.alias("base"))


WEIGHTS = (0.25, 0.5, 0.75, 1.0)
#: How many standard errors a weight's gain on the validation days must exceed.
CLEAR_GAIN = 3.0


def _clear_weight(scored: DataFrame) -> float:
    """The weight with the surest gain over the previous close, or 0 where none is clear.

    Symbols move together on a day, so the gain is averaged by day first and
    its noise is taken from the differences between days.
    """
    best = (CLEAR_GAIN, 0.0)
    for weight in WEIGHTS:
        days = _close_errors(scored, weight).groupBy("trading_date").agg(F.avg(F.col("base") - F.col("model")).alias("gain"))
        n, mean, sd = days.agg(F.count("*"), F.avg("gain"), F.stddev_samp("gain")).first()
        if n > 1 and sd and mean / (sd / math.sqrt(n)) > best[0]:
            best = (mean / (sd / math.sqrt(n)), weight)
    return best[1]


def _labelled(rows: DataFrame) -> DataFrame:
    need = FEATURE_COLS + ["y_close", "y_open"]
    return rows.na.drop(subset=need)


def predict_next_bar(bars: DataFrame, holdout: int = 20, min_rows: int = 20):
    """Next-day high, low, open and close per symbol, and the held-out error report.

    A linear model of the next log return of close and of open on five
    lagged returns, the day's range and body. Its predictions are shrunk
    toward the previous close by a weight chosen on a validation window that
    precedes the held-out window. The weight is 0, which predicts the previous
    close, unless the model beats that rule there by more than chance would. High and low
    extend the predicted open and close by the average wicks, which keeps
    low <= open, close <= high and every price positive.

    Returns ``(predictions, report)``; the report holds the held-out mean
    absolute percentage error of close beside the previous-close baseline.
    """
    rows = usable_bar_rows(bars).filter(F.col("n_rows") >= min_rows).persist()
    labelled = _labelled(rows)
    cut = F.col("n_rows") - holdout
    pre = labelled.filter(F.col("idx") + 1 <= cut)
    fit_part = pre.filter(F.col("idx") + 1 <= cut - holdout)
    valid_part = pre.filter(F.col("idx") + 1 > cut - holdout)
    test_part = labelled.filter(F.col("idx") + 1 > cut)

    n_fit, n_valid, n_test = labelled.agg(*[F.count_if(part) for part in (
        F.col("idx") + 1 <= cut - holdout, (F.col("idx") + 1 > cut - holdout) & (F.col("idx") + 1 <= cut),
        F.col("idx") + 1 > cut)]).first()
    weight = 0.0
    if n_fit and n_valid:
        vec, mc = _fit(fit_part, "y_close")
        weight = _clear_weight(_predict(vec, [mc], valid_part))

    model_mape = baseline = None
    if n_test and n_fit + n_valid:
        vec, mc = _fit(pre, "y_close")
        model_mape, baseline = _close_errors(_predict(vec, [mc], test_part), weight).agg(F.avg("model"), F.avg("base")).first()

    spark = bars.sparkSession
    report = spark.createDataFrame([(weight, model_mape, baseline)],
                                   "weight double, model_mape double, baseline_mape double")

    last = rows.filter(F.col("idx") == F.col("n_rows"))
    if weight > 0:
        vec, mc = _fit(labelled, "y_close")
        _, mo = _fit(labelled, "y_open")
        scored = _predict(vec, [mc, mo], last.na.fill(0.0, subset=FEATURE_COLS))
    else:
        scored = last.withColumn("p_y_close", F.lit(0.0)).withColumn("p_y_open", F.lit(0.0))
    wick = labelled.agg(
        F.avg(F.greatest(F.log("high") - F.log(F.greatest("open", "close")), F.lit(0.0))).alias("up"),
        F.avg(F.greatest(F.log(F.least("open", "close")) - F.log("low"), F.lit(0.0))).alias("down")).first()
    up, down = (wick["up"] or 0.0), (wick["down"] or 0.0)
    close_hat = F.col("close") * F.exp(F.lit(weight) * F.col("p_y_close"))
    open_hat = F.col("close") * F.exp(F.lit(weight) * F.col("p_y_open"))
    preds = scored.select("symbol", close_hat.alias("close"), open_hat.alias("open"))
    preds = preds.select("symbol",
                         (F.greatest("open", "close") * F.lit(math.exp(up))).alias("high"),
                         (F.least("open", "close") * F.lit(math.exp(-down))).alias("low"),
                         "open", "close")
    return preds, report
