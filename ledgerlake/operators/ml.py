"""Models: churn and loan-default classifiers, isolation-forest fraud
scores and k-means customer segments.

Features are built with DataFrame aggregates; models are MLlib estimators,
except the isolation forest, which MLlib lacks: its trees are grown per tree
with ``applyInPandas`` on small seeded samples and every transaction is
scored with ``mapInPandas`` against the broadcast forest (a size fixed by
the number of trees and the sample size, not by the data).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.expressions import DEFAULT_AS_OF, attach_scalars, conform, dround, is_weekend, lit_date, whole_days_between
from ledgerlake.functions.ranking import global_row_number
from ledgerlake.operators.fraud import amount_z, customer_amount_stats, rolling_window_stats

CHURN_FEATURES = (
    "txn_count", "volume", "avg_ticket", "std_ticket", "days_since_last", "tenure_days", "age_years", "account_count",
)
DEFAULT_FEATURES = (
    "principal", "rate", "term_months", "age_at_origination", "loan_age_days",
    "ltype_mortgage", "ltype_personal", "ltype_student",
)


def churn_features(ct: DataFrame, customers: DataFrame, accounts: DataFrame, window_days: int = 90,
                   as_of=DEFAULT_AS_OF) -> DataFrame:
    """Point-in-time features from activity up to the cutoff (latest
    transaction minus ``window_days``) and label 1 for no activity after it."""
    cut = ct.agg((F.max("transaction_date") - F.expr(f"INTERVAL {window_days} DAYS")).alias("_cut"))
    x = attach_scalars(ct.select("customer_id", "transaction_date", F.col("amount").cast("double").alias("a")), cut)
    before = F.col("transaction_date") <= F.col("_cut")
    per = x.groupBy("customer_id", "_cut").agg(
        F.count_if(before).alias("txn_count"),
        F.sum(F.when(before, F.col("a"))).alias("volume"),
        F.avg(F.when(before, F.col("a"))).alias("avg_ticket"),
        F.stddev_samp(F.when(before, F.col("a"))).alias("std_ticket"),
        F.max(F.when(before, F.col("transaction_date"))).alias("_last"),
        F.min(F.when(before, F.col("transaction_date"))).alias("_first"),
        F.count_if(~before).alias("_after"),
    )
    accts = accounts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("account_count"))
    c = customers.select(
        "customer_id",
        F.coalesce(F.floor(F.datediff(lit_date(as_of), "date_of_birth") / 365), F.lit(0)).cast("int").alias("age_years"),
    )
    out = c.join(per, "customer_id", "left").join(accts, "customer_id", "left")
    out = out.select(
        "customer_id",
        F.coalesce("txn_count", F.lit(0)).alias("txn_count"),
        F.coalesce("volume", F.lit(0.0)).alias("volume"),
        F.coalesce("avg_ticket", F.lit(0.0)).alias("avg_ticket"),
        F.coalesce("std_ticket", F.lit(0.0)).alias("std_ticket"),
        F.coalesce(whole_days_between("_last", "_cut"), F.lit(9999)).alias("days_since_last"),
        F.coalesce(whole_days_between("_first", "_last"), F.lit(0)).alias("tenure_days"),
        "age_years",
        F.coalesce("account_count", F.lit(0)).alias("account_count"),
        F.when(F.coalesce("_after", F.lit(0)) > 0, 0).otherwise(1).alias("label"),
    )
    return conform(
        out,
        "customer_id bigint, txn_count bigint, volume double, avg_ticket double, std_ticket double, "
        "days_since_last int, tenure_days int, age_years int, account_count bigint, label int",
    )


def stratified_split(df: DataFrame, key: str = "customer_id", label: str = "label", test: float = 0.25,
                     seed: int = 42) -> DataFrame:
    """Add ``is_test``: within each label, the rows with the smallest seeded
    hash of the key, round(test x class size) of them. Depends only on the
    seed and the key, never on partitioning."""
    h = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    numbered = global_row_number(h, [F.col("_h").asc(), F.col(key).asc()], "_r", group=[label])
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_size"))
    out = numbered.join(F.broadcast(sizes), label).withColumn(
        "is_test", F.col("_r") <= dround(F.col("_size") * test)
    )
    return out.drop("_h", "_r", "_size")


def _assembler(features) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")


def train_gbt(train: DataFrame, features, label: str = "label", seed: int = 42) -> PipelineModel:
    gbt = GBTClassifier(
        featuresCol="features", labelCol=label, maxIter=100, maxDepth=3, stepSize=0.1, seed=seed
    )
    return Pipeline(stages=[_assembler(features), gbt]).fit(train.withColumn(label, F.col(label).cast("double")))


def predict_proba(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add ``probability_1``; scoring without a fitted model is an error."""
    if model is None:
        raise ValueError("no trained model: fit the classifier before scoring")
    scored = model.transform(df)
    return scored.withColumn("probability_1", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction"
    )


def binary_metrics(scored: DataFrame, label: str = "label", threshold: float = 0.5) -> DataFrame:
    """AUC (exact, every distinct score a threshold), accuracy, precision and recall."""
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="probability_1", labelCol=label, metricName="areaUnderROC", numBins=0
    ).evaluate(scored.withColumn(label, F.col(label).cast("double")))
    pred = F.col("probability_1") >= threshold
    y = F.col(label) == 1
    m = scored.agg(
        F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"), F.count(F.lit(1)).alias("n"),
    )
    return m.select(
        F.lit(float(auc)).alias("auc"),
        F.when(F.col("n") > 0, (F.col("n") - F.col("fp") - F.col("fn")) / F.col("n")).otherwise(0.0).alias("accuracy"),
        F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(0.0).alias("precision"),
        F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).otherwise(0.0).alias("recall"),
    )


def fit_classifier(features_df: DataFrame, features, min_positives: int = 1, seed: int = 42):
    """Split, train and evaluate. Returns (model or None, metrics row, split)."""
    split = stratified_split(features_df, key=features_df.columns[0], seed=seed).checkpoint()
    train = split.where(~F.col("is_test"))
    test = split.where(F.col("is_test"))
    counts = split.agg(
        F.count_if(~F.col("is_test")).alias("train_rows"),
        F.count_if(F.col("is_test")).alias("test_rows"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_distinct(F.when(~F.col("is_test"), F.col("label"))).alias("_classes"),
    ).first()
    spark = features_df.sparkSession
    sizes = spark.createDataFrame(
        [(counts["train_rows"], counts["test_rows"], counts["positives"])],
        "train_rows bigint, test_rows bigint, positives bigint",
    )
    if counts["_classes"] < 2 or counts["positives"] < min_positives:
        metrics = spark.createDataFrame([(0.5, 0.0, 0.0, 0.0)], "auc double, accuracy double, precision double, recall double")
        return None, attach_scalars(metrics, sizes), split
    model = train_gbt(train, features, seed=seed)
    metrics = binary_metrics(predict_proba(model, test))
    return model, attach_scalars(metrics, sizes), split


def default_features(loans: DataFrame, customers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Loan default features with loan-type indicators (all but Auto, the
    alphabetically first type) and label 1 for Defaulted."""
    c = customers.select("customer_id", "date_of_birth")
    x = loans.join(c, "customer_id", "left")
    out = x.select(
        "loan_id",
        F.col("principal_amount").cast("double").alias("principal"),
        F.col("interest_rate").cast("double").alias("rate"),
        "term_months",
        F.coalesce(F.floor(F.datediff("start_date", "date_of_birth") / 365), F.lit(0)).cast("int").alias("age_at_origination"),
        F.datediff(lit_date(as_of), "start_date").alias("loan_age_days"),
        *[F.coalesce((F.col("loan_type") == t).cast("int"), F.lit(0)).alias(f"ltype_{t.lower()}") for t in ("Mortgage", "Personal", "Student")],
        F.coalesce((F.col("status") == "Defaulted").cast("int"), F.lit(0)).alias("label"),
    )
    return conform(
        out,
        "loan_id bigint, principal double, rate double, term_months int, age_at_origination int, loan_age_days int, "
        "ltype_mortgage int, ltype_personal int, ltype_student int, label int",
    )


# ---- fraud features and isolation forest -------------------------------------------

FRAUD_FEATURES = ("amount", "z", "window5_volume", "window5_branches", "is_weekend")


def fraud_features(ct: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Features of every transaction, with the columns of ``ct`` to ``keep``.

    The customer's statistics are joined to the rows that already have their
    windows, so transactions are never joined to themselves.
    """
    needed = ("transaction_id", "customer_id", "branch_id", "amount", "transaction_date")
    rolled = rolling_window_stats(ct.select(*dict.fromkeys([*needed, *keep])), 5)
    rows = amount_z(rolled.join(customer_amount_stats(ct), "customer_id"))
    return rows.select(
        F.col("transaction_id").cast("string").alias("transaction_id"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("amount").cast("double").alias("amount"),
        "z",
        F.col("window_sum").cast("double").alias("window5_volume"),
        F.col("window_branches").cast("bigint").alias("window5_branches"),
        is_weekend("transaction_date").cast("int").alias("is_weekend"),
        *keep,
    )


def _c(n: float) -> float:
    """Average path length of an unsuccessful search in a binary tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + 0.5772156649) - 2.0 * (n - 1) / n


def _grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int):
    """Arrays (feature, threshold, left, right, size) of one isolation tree."""
    feat, thr, left, right, size = [], [], [], [], []

    def node(rows: np.ndarray, depth: int) -> int:
        idx = len(feat)
        feat.append(-1), thr.append(0.0), left.append(-1), right.append(-1), size.append(len(rows))
        if depth >= max_depth or len(rows) <= 1:
            return idx
        sub = x[rows]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            return idx
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        feat[idx], thr[idx] = f, t
        mask = sub[:, f] < t
        l_idx = node(rows[mask], depth + 1)
        r_idx = node(rows[~mask], depth + 1)
        left[idx], right[idx] = l_idx, r_idx
        return idx

    node(np.arange(len(x)), 0)
    return feat, thr, left, right, size


def _path_lengths(x: np.ndarray, tree) -> np.ndarray:
    feat, thr, left, right, size = (np.asarray(a) for a in tree)
    cur = np.zeros(len(x), dtype=np.int64)
    depth = np.zeros(len(x), dtype=np.float64)
    active = feat[cur] >= 0
    while active.any():
        f = feat[cur[active]]
        go_left = x[active, f] < thr[cur[active]]
        nxt = np.where(go_left, left[cur[active]], right[cur[active]])
        cur[active] = nxt
        depth[active] += 1
        active = feat[cur] >= 0
    leaf_c = np.array([_c(s) for s in size])
    return depth + leaf_c[cur]


def isolation_scores(features: DataFrame, trees: int = 200, sample_size: int = 256, seed: int = 42,
                     contamination: float = 0.01) -> DataFrame:
    """Isolation-forest score per row (Liu, Ting and Zhou, 2008) and a flag
    for the top ``contamination`` share by score."""
    spark = features.sparkSession
    cols = list(FRAUD_FEATURES)
    n = features.count()
    max_depth = int(math.ceil(math.log2(max(sample_size, 2))))
    # Seeded hashes give every row as many tickets as it takes to draw ~1.5x the
    # needed rows, each for one tree; small tables thus serve several trees with
    # one row. Each tree then keeps its sample_size lowest-hash rows.
    wanted = 1.5 * trees * sample_size / max(n, 1)
    tickets = math.ceil(wanted)
    h = F.xxhash64(F.lit(seed), F.col("transaction_id"), F.col("_ticket"))
    u = (F.abs(h % 1_000_003) / 1_000_003.0)
    sample = (
        features.select("transaction_id", *cols, F.explode(F.sequence(F.lit(1), F.lit(tickets))).alias("_ticket"))
        .where(u < wanted / tickets)
        .withColumn("tree", F.abs(F.xxhash64(F.lit(seed + 1), F.col("transaction_id"), F.col("_ticket")) % trees))
        .dropDuplicates(["tree", "transaction_id"])
        .select("tree", F.xxhash64(F.lit(seed + 2), F.col("tree"), F.col("transaction_id")).alias("_h"), *cols)
    )
    sample = sample.withColumn("_r", F.row_number().over(Window.partitionBy("tree").orderBy("_h"))).where(
        F.col("_r") <= sample_size
    )

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        x = pdf[cols].to_numpy(dtype=np.float64)
        rng = np.random.default_rng(seed * 100_003 + t)
        feat, thr, left, right, size = _grow_tree(x, rng, max_depth)
        return pd.DataFrame({"tree": [t], "feat": [feat], "thr": [thr], "left": [left], "right": [right], "size": [size]})

    forest_df = sample.groupBy("tree").applyInPandas(
        grow, "tree int, feat array<int>, thr array<double>, left array<int>, right array<int>, size array<int>"
    )
    # The forest has at most trees x (2^(depth+1)) nodes: bounded, so it is
    # collected once and broadcast to the scoring tasks.
    forest = [(r["feat"], r["thr"], r["left"], r["right"], r["size"]) for r in forest_df.collect()]
    bc = spark.sparkContext.broadcast(forest)
    c_n = _c(max(2, min(sample_size, n)))

    def score(batches):
        trees_ = bc.value
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=np.float64)
            total = np.zeros(len(x))
            for tree in trees_:
                total += _path_lengths(x, tree)
            mean = total / max(len(trees_), 1)
            yield pd.DataFrame({"transaction_id": pdf["transaction_id"], "anomaly_score": np.power(2.0, -mean / c_n)})

    scored = features.select("transaction_id", *cols).mapInPandas(score, "transaction_id string, anomaly_score double")
    scored = scored.checkpoint()
    cut = scored.agg(F.percentile_approx("anomaly_score", 1 - contamination, 1_000_000).alias("_cut"))
    out = attach_scalars(scored, cut).withColumn("is_anomaly", F.col("anomaly_score") >= F.col("_cut"))
    return conform(out, "transaction_id string, anomaly_score double, is_anomaly boolean")


# ---- segmentation ---------------------------------------------------------------------

SEGMENT_NAMES = ("Champions", "Loyal", "Potential", "At Risk", "Hibernating")
# Next best offer per segment, and the offer for any other segment.
OFFERS = {
    "Champions": "Premium wealth advisory + co-branded credit card",
    "Loyal": "Loyalty rewards uplift + savings rate boost",
    "Potential": "Cross-sell savings + personal loan pre-approval",
    "At Risk": "Win-back campaign with fee waivers",
    "Hibernating": "Reactivation incentive (cashback on next 3 txns)",
}
DEFAULT_OFFER = "Standard relationship review"


def rfm_features(ct: DataFrame) -> DataFrame:
    """Recency (whole days to the latest transaction overall), frequency and monetary."""
    latest = ct.agg(F.max("transaction_date").alias("_latest"))
    per = ct.groupBy("customer_id").agg(
        F.max("transaction_date").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("amount").alias("monetary"),
    )
    out = attach_scalars(per, latest).withColumn("recency", whole_days_between("_last", "_latest"))
    return conform(out, "customer_id bigint, recency int, frequency bigint, monetary decimal(28,2)")


def segment_customers(rfm: DataFrame, k: int = 5, runs: int = 10, seed: int = 42) -> DataFrame:
    """k-means on standardised recency, frequency and monetary; best of
    ``runs`` seeded starts; clusters named by descending mean monetary."""
    x = rfm.select("customer_id", *[F.col(c).cast("double").alias(c) for c in ("recency", "frequency", "monetary")])
    stats = x.agg(*[F.avg(c).alias(f"m_{c}") for c in ("recency", "frequency", "monetary")],
                  *[F.stddev_pop(c).alias(f"s_{c}") for c in ("recency", "frequency", "monetary")])
    z = attach_scalars(x, stats)
    for c in ("recency", "frequency", "monetary"):
        s = F.col(f"s_{c}")
        z = z.withColumn(f"z_{c}", F.when(s > 0, (F.col(c) - F.col(f"m_{c}")) / s).otherwise(0.0))
    z = VectorAssembler(inputCols=["z_recency", "z_frequency", "z_monetary"], outputCol="features").transform(z)
    z = z.select("customer_id", "monetary", "features").checkpoint()
    best, best_cost = None, None
    for i in range(runs):
        model = KMeans(k=k, seed=seed + i, featuresCol="features", predictionCol="cluster").fit(z)
        cost = model.summary.trainingCost
        if best_cost is None or cost < best_cost:
            best, best_cost = model, cost
    assigned = best.transform(z).select("customer_id", "monetary", "cluster")
    means = assigned.groupBy("cluster").agg(F.avg("monetary").alias("_mean"))
    names = F.array(*[F.lit(s) for s in SEGMENT_NAMES])
    rank = F.row_number().over(Window.orderBy(F.col("_mean").desc(), F.col("cluster")))
    named = means.withColumn("_pos", rank).withColumn(
        "segment",
        F.when(F.col("_pos") <= len(SEGMENT_NAMES), names[F.col("_pos") - 1]).otherwise(
            F.concat(F.lit("Segment_"), F.col("cluster").cast("string"))
        ),
    )
    out = assigned.join(F.broadcast(named.select("cluster", "segment")), "cluster")
    return conform(out, "customer_id bigint, segment string")


def next_best_offer(segments: DataFrame) -> DataFrame:
    mapping = F.create_map(*[F.lit(x) for kv in OFFERS.items() for x in kv])
    out = segments.withColumn("offer", F.coalesce(mapping[F.col("segment")], F.lit(DEFAULT_OFFER)))
    return conform(out, "customer_id bigint, segment string, offer string")
