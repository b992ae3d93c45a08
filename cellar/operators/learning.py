"""Models over customers: purchase propensity, activity-type imputation, segments.

Features are per-customer aggregates built with grouped aggregations (partial
aggregation map-side, so a customer holding a large share of the writes is
reduced before any shuffle), never with per-customer windows or collected
lists.  Training and scoring use Spark ML's distributed estimators.

Activity types are free text; a type is *readable* when, trimmed and
upper-cased, it is one of ``ACTIVITY_TYPES``.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.functions.cells import ACTIVITY_TYPES, readable_type
from cellar.operators.cells import family_rows, unique_valid_puts

PURCHASE = "PURCHASE"


def _type_column(t: str) -> str:
    return f"n_{t.lower()}"


def type_history(puts: DataFrame, families: list[str]) -> DataFrame:
    """Per row key over its distinct valid puts: activity counts per type and write totals.

    Columns: ``row_key, n_<type>..., n_other, activities, puts, last_seq,
    last_type, has_email, has_channel``.  ``last_type`` is the readable type
    of the highest-seq activity (``OTHER`` when unreadable).
    """
    writes = unique_valid_puts(puts, families)
    is_type = (F.col("family") == "activity") & (F.col("qualifier") == "type")
    canon = F.coalesce(readable_type(F.col("value")), F.lit("OTHER"))
    counts = [F.count(F.when(is_type & (canon == t), 1)).cast("long").alias(_type_column(t))
              for t in ACTIVITY_TYPES]
    return writes.groupBy("row_key").agg(
        *counts,
        F.count(F.when(is_type & (canon == "OTHER"), 1)).cast("long").alias("n_other"),
        F.count(F.when(is_type, 1)).cast("long").alias("activities"),
        F.count(F.lit(1)).cast("long").alias("puts"),
        F.max(F.when(is_type, F.struct(F.col("seq"), canon.alias("t")))).alias("_last"),
        F.max((F.col("qualifier") == "email").cast("int")).alias("has_email"),
        F.max((F.col("qualifier") == "channel").cast("int")).alias("has_channel"),
    ).select("*", F.col("_last.seq").alias("last_seq"), F.col("_last.t").alias("last_type")).drop("_last")


def _share_features(prefix: str, counts: dict[str, Column], total: Column) -> list[Column]:
    safe = F.greatest(total, F.lit(1)).cast("double")
    return [(c.cast("double") / safe).alias(f"{prefix}{name}") for name, c in counts.items()]


# ---------------------------------------------------------------- propensity


def propensity_frames(history: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
    """Training rows (history before each customer's last activity, labelled by it)
    and scoring rows (the whole history), with the feature names.

    Features count activities only.  The other cells that an activity writes
    would tell the model about the very activity it is to predict.
    """
    names = [_type_column(t) for t in ACTIVITY_TYPES] + ["n_other"]
    last_is = {n: (F.col("last_type") == (n[2:].upper() if n != "n_other" else "OTHER")).cast("long")
               for n in names}

    def features(before_last: bool) -> list[Column]:
        counts = {n: (F.col(n) - last_is[n]) if before_last else F.col(n) for n in names}
        total = (F.col("activities") - 1) if before_last else F.col("activities")
        return _share_features("share_", counts, total) + [
            F.log1p(total.cast("double")).alias("log_activities"),
        ]

    feature_names = [f"share_{n}" for n in names] + ["log_activities"]
    train = history.filter(F.col("activities") >= 2).select(
        "row_key", *features(True), (F.col("last_type") == PURCHASE).cast("double").alias("label")
    )
    shown = F.greatest(F.col("activities"), F.lit(1))
    score = history.select(
        "row_key", "activities", (F.col(_type_column(PURCHASE)) / shown).alias("purchase_share"),
        *features(False),
    )
    return train, score, feature_names


def purchase_propensity(history: DataFrame, reg: float = 0.01, max_iter: int = 50,
                        train_filter: Column | None = None):
    """Fit a logistic model of "the next activity is a purchase" and score every customer.

    Returns ``(scores, model, assembler, train)``; scores hold ``row_key,
    activities, purchase_share, purchase_probability``.  ``train_filter``
    restricts the training rows (for held-out evaluation).
    """
    train, score, names = propensity_frames(history)
    if train_filter is not None:
        train = train.filter(train_filter)
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    model = LogisticRegression(regParam=reg, maxIter=max_iter, featuresCol="features",
                               labelCol="label").fit(assembler.transform(train))
    scored = model.transform(assembler.transform(score))
    out = scored.select(
        "row_key", "activities", "purchase_share",
        vector_to_array("probability").getItem(1).alias("purchase_probability"),
    )
    return out, model, assembler, train


# ---------------------------------------------------------------- imputation


def imputation_tokens(rows: DataFrame) -> DataFrame:
    """Tokens describing a family row's cells other than ``activity:type``.

    Product words, channel, city, and the hour and weekday of the activity
    time (read leniently: ``T`` or space, optional fraction).
    """
    product_words = F.split(F.lower(F.coalesce(F.col("activity")["product"], F.lit(""))), r"[^\p{L}\p{N}]+")
    words = F.transform(F.filter(product_words, lambda w: w != ""), lambda w: F.concat(F.lit("p="), w))
    ts = F.coalesce(
        F.try_to_timestamp(F.regexp_replace(F.col("activity")["timestamp"], "T", " "),
                           F.lit("yyyy-MM-dd HH:mm:ss")),
        F.try_to_timestamp(F.regexp_replace(F.col("activity")["timestamp"], "T", " ")),
    )
    extras = F.array(
        F.concat(F.lit("c="), F.lower(F.trim(F.col("activity")["channel"]))),
        F.concat(F.lit("city="), F.lower(F.trim(F.col("profile")["city"]))),
        F.concat(F.lit("h="), F.hour(ts).cast("string")),
        F.concat(F.lit("d="), F.dayofweek(ts).cast("string")),
        F.when(F.col("activity")["product"].isNull(), F.lit("no_product")),
    )
    tokens = F.concat(words, F.filter(extras, lambda t: t.isNotNull()))
    return rows.select(
        F.col("row_key").alias("customer_id"),
        F.col("activity")["type"].alias("observed_type"),
        readable_type(F.col("activity")["type"]).alias("known_type"),
        tokens.alias("tokens"),
    )


def impute_types(cells: DataFrame, families: list[str], num_features: int = 1 << 14,
                 holdout: Column | None = None):
    """Predict the type of rows whose ``activity:type`` is absent or unreadable.

    A multinomial naive Bayes model is fitted on rows with a readable type
    (minus ``holdout`` rows when given).  Returns ``(predictions, labelled)``:
    predictions hold ``customer_id, observed_type, predicted_type,
    confidence`` for every row lacking a readable type; ``labelled`` holds
    the labelled rows with their prediction, for evaluation.
    """
    tokens = imputation_tokens(family_rows(cells, families))
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features)
    vectors = tf.transform(tokens)
    labelled = vectors.filter(F.col("known_type").isNotNull())
    indexer = StringIndexer(inputCol="known_type", outputCol="label", stringOrderType="alphabetAsc")
    index = indexer.fit(labelled)
    train = index.transform(labelled)
    if holdout is not None:
        train = train.filter(~holdout)
    model = NaiveBayes(modelType="multinomial", smoothing=1.0).fit(train)
    labels = F.array(*[F.lit(x) for x in index.labels])

    def predicted(df: DataFrame) -> DataFrame:
        out = model.transform(df)
        return out.select(
            "*",
            F.element_at(labels, F.col("prediction").cast("int") + 1).alias("predicted_type"),
            F.array_max(vector_to_array("probability")).alias("confidence"),
        )

    targets = predicted(vectors.filter(F.col("known_type").isNull())).select(
        "customer_id", "observed_type", "predicted_type", "confidence"
    )
    checked = predicted(index.transform(labelled)).select(
        "customer_id", "known_type", "predicted_type", "confidence"
    )
    return targets, checked


# ---------------------------------------------------------------- segments


def segment_features(puts: DataFrame, families: list[str]) -> DataFrame:
    """Per row key: type mix, write frequency and current city (trimmed, lower case).

    Write frequency is distinct valid puts per active device-clock day.  One
    two-level aggregation (row key and day, then row key) yields the counts,
    the active days and the latest city together, so no customer's writes
    are gathered in one list and the puts are de-duplicated only once.
    """
    writes = unique_valid_puts(puts, families)
    is_type = (F.col("family") == "activity") & (F.col("qualifier") == "type")
    is_city = (F.col("family") == "profile") & (F.col("qualifier") == "city")
    canon = F.coalesce(readable_type(F.col("value")), F.lit("OTHER"))
    names = [_type_column(t) for t in ACTIVITY_TYPES] + ["n_other"]
    labels = ACTIVITY_TYPES + ["OTHER"]
    per_day = writes.groupBy("row_key", F.to_date("client_ts").alias("_day")).agg(
        *[F.count(F.when(is_type & (canon == t), 1)).alias(n) for t, n in zip(labels, names)],
        F.count(F.when(is_type, 1)).alias("activities"),
        F.count(F.lit(1)).alias("puts"),
        F.max(F.when(is_city, F.struct("seq", "value"))).alias("_city"),
    )
    per_customer = per_day.groupBy("row_key").agg(
        *[F.sum(n).cast("long").alias(n) for n in names + ["activities", "puts"]],
        F.count("_day").cast("long").alias("active_days"),
        F.max("_city").getField("value").alias("_city"),
    )
    shares = _share_features("share_", {n: F.col(n) for n in names}, F.col("activities"))
    return per_customer.select(
        "row_key",
        F.lower(F.trim(F.col("_city"))).alias("city"),
        "puts", "activities", "active_days",
        (F.col("puts") / F.greatest(F.col("active_days"), F.lit(1))).alias("writes_per_active_day"),
        *shares,
    )


def segment_customers(features: DataFrame, k: int = 8, seed: int = 7, city_weight: float = 0.5, city_width: int = 32):
    """K-means segments over standardised mix and frequency plus a weighted city.

    A city enters as a vector of ``city_width`` signs taken from its hash.  Any two
    cities are about equally far apart, vectors and centres stay short however many
    cities exist, and no list of cities is gathered on the driver.  Returns
    ``(segments, model, vectors)``; segments hold the features and ``segment``;
    ``vectors`` carries the exact vectors the model saw.
    """
    share_cols = [c for c in features.columns if c.startswith("share_")]
    city, size = F.xxhash64(F.coalesce("city", F.lit(""))), city_weight / city_width ** 0.5
    signs = {f"_city_{i}": F.when(F.getbit(city, F.lit(i)) == 1, size).otherwise(-size) for i in range(city_width)}
    base = features.withColumns(
        {"log_puts": F.log1p("puts"), "log_rate": F.log1p("writes_per_active_day"), **signs})
    numeric = VectorAssembler(inputCols=share_cols + ["log_puts", "log_rate"], outputCol="_numeric")
    assembled = numeric.transform(base)
    scaled = StandardScaler(inputCol="_numeric", outputCol="_scaled", withMean=True, withStd=True)
    with_scaled = scaled.fit(assembled).transform(assembled)
    vectors = VectorAssembler(inputCols=["_scaled", *signs], outputCol="features").transform(with_scaled).drop(*signs)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment", maxIter=40).fit(vectors)
    out = model.transform(vectors).select(*features.columns, F.col("segment").cast("int").alias("segment"))
    return out, model, vectors
